"""Payroll roster and salary summaries on a hand-made roster."""

import pytest

from helpers import assert_same_as_sql, duckdb_rows
from tablewright.operators.stats import correlation
from tablewright.plans import payroll


def frames(spark):
    # Invented players, teams and salaries for the test.
    salaries = spark.createDataFrame(
        [("Ace", 1, "lhp", 570500.0), ("Bo", 2, "rhp", None), ("Cy", 3, "lhp-s", 1_000_000.0),
         ("Di", 4, "rhp", 2_000_000.0), ("Ed", 5, "rhp-s", 700_000.0)],
        "name string, player_id bigint, position string, salary double")
    player_teams = spark.createDataFrame(
        [("Ace", 1, "Red"), ("Ace", 1, "Blue"), ("Bo", 2, "Red"), ("Cy", 3, "Blue"),
         ("Di", 4, "Blue")], "player_name string, player_id bigint, team string")
    teams = spark.createDataFrame([("Red", "American"), ("Blue", "National")],
                                  "team_name string, league string")
    return salaries, player_teams, teams


def test_roster_counts_players_on_two_teams_twice(spark):
    roster = payroll.build_roster(*frames(spark))
    rows = sorted((r.player_id, r.team) for r in roster.collect())
    assert rows == [(1, "Blue"), (1, "Red"), (2, "Red"), (3, "Blue"), (4, "Blue"), (5, None)]


def test_team_payroll_zero_for_null_only_cells_null_for_absent(spark):
    roster = payroll.build_roster(*frames(spark))
    out = {r.team: r for r in payroll.team_payroll_by_position(roster).collect()}
    red = out["Red"]
    assert red.reliever_l == 570500.0 and red.reliever_r == 0.0 and red.starter_l is None
    assert red.total_salary == 570500.0 and red.rank == 1 and red.league == "American"
    assert out["Blue"].total_salary == 570500.0 + 1_000_000.0 + 2_000_000.0


def test_floor_counts_and_profiles(spark):
    roster = payroll.build_roster(*frames(spark))
    counts = payroll.minimum_salary_count(roster).collect()[0]
    assert (counts.null_salary, counts.at_floor, counts.at_or_below) == (1, 2, 3)
    by_role = {r.position: r for r in payroll.salary_by_position(roster).collect()}
    assert by_role["Reliever (R)"].national_max == 2_000_000.0
    assert by_role["Reliever (R)"].american_mean is None
    prof = {r.column_name: (r.nulls, r.duplicate_rows)
            for r in payroll.roster_quality_profile(roster).collect()}
    assert prof["salary"] == (1, 0) and prof["team"] == (1, 0)


def test_salaries_and_measures_match_reference_sql(spark, sf001):
    assert_same_as_sql(payroll.salary_vs_performance_job(spark, sf001), sf001,
                       payroll.SALARY_VS_PERFORMANCE_SQL)
    assert_same_as_sql(payroll.salary_performance_correlation_job(spark, sf001), sf001,
                       payroll.SALARY_PERFORMANCE_CORRELATION_SQL)


def test_correlation_needs_two_rows_and_varying_measures(spark):
    nan = float("nan")
    rows = spark.createDataFrame(
        [("rising", 1.0, 2.0), ("rising", 2.0, 4.0), ("rising", nan, 9.0), ("rising", 3.0, None),
         ("single", 1.0, 1.0), ("constant", 1.0, 5.0), ("constant", 2.0, 5.0)],
        "kind string, a double, b double")
    n, r = correlation("a", "b")
    out = {x.kind: (x.n, x.r) for x in rows.groupBy("kind").agg(n.alias("n"), r.alias("r")).collect()}
    assert out["rising"][0] == 2 and abs(out["rising"][1] - 1) < 1e-12
    assert out["single"] == (1, None) and out["constant"] == (2, None)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_team_payroll_value_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = payroll.team_payroll_value_job(spark, folder).collect()
    want = {row[:3]: row[3:] for row in duckdb_rows(folder, payroll.TEAM_PAYROLL_VALUE_SQL)}
    assert len(got) == len(want)
    for row in got:  # means of doubles may differ in their last digits
        assert tuple(row)[3:] == pytest.approx(want[tuple(row)[:3]])


def test_pitchers_without_a_named_team_and_teams_without_pitchers(spark):
    # Invented pitchers and teams.
    salaries = spark.createDataFrame(
        [(1, 1, 10), (1, 1, 10), (2, 1, 5), (3, 2, None), (4, 3, 7), (5, None, 9)],
        "entry_id long, player_id long, salary long")
    runs = spark.createDataFrame([(1, 0.5), (1, 0.5), (2, float("nan")), (3, None)],
                                 "player_id long, runs_scored double")
    teams = spark.createDataFrame(
        [(1, "RED", "Reds", "N"), (1, "RED", "Reds", "N"), (2, "RED", "Reds", "N"), (2, "BLU", None, "N"),
         (9, "TAN", "Tans", "N")], "player_id long, team string, team_name string, league string")
    rows = payroll.team_payroll_value(salaries, runs, teams).orderBy("team").collect()
    assert [tuple(r) for r in rows] == [
        (None, None, None, 2, 7, None, None, None), ("RED", "Reds", "N", 2, 15, 0.5, 1, 1),
        ("TAN", "Tans", "N", 0, 0, None, 2, None)]
