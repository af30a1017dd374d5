"""Home-run cleaning, binning and statistics on hand-made rows and against DuckDB SQL."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_as_sql
from tablewright.operators.stats import box_stats, centred_bins, interval_bins
from tablewright.plans import home_runs
from tablewright.sources.tables import read_table

RAW = ("RECORDID bigint, GAME_DATE string, BATTER string, BALLPARK string, "
       "TRUE_DISTANCE double, EXIT_VELOCITY double, ELEVATION_ANGLE double, "
       "HORIZONTAL_ANGLE double, APEX double, NUM_OF_PARKS int, VIDEO string, PATH string")


# Invented batters, parks and measurements for the tests.
def hr_row(rid, angle, velocity=100.0, distance=400.0, park="Park A", batter="Doe, Jo",
           date="2016-05-01", parks=10):
    return (rid, date, batter, park, distance, velocity, angle, 45.0, 90.0, parks, None, None)


def test_contact_types_and_failed_measurements(spark):
    rows = [hr_row(i, float(a)) for i, a in enumerate([9.9, 10, 25, 25.1, 50, 50.1])]
    rows += [hr_row(6, 30.0, velocity=0.0), hr_row(7, 30.0, distance=None),
             hr_row(5, 50.1)]  # a repeated record id
    raw = spark.createDataFrame(rows, RAW)
    clean = home_runs.clean_home_runs(raw)
    assert clean.columns == home_runs.CLEAN_COLUMNS
    got = sorted((r.launch_angle, r.contact_type) for r in clean.collect())
    assert got == [(9.9, "Ground Ball"), (10.0, "Line Drive"), (25.0, "Line Drive"),
                   (25.1, "Fly Ball"), (50.0, "Fly Ball"), (50.1, "Pop Up")]


def test_bins(spark):
    df = spark.createDataFrame([(59.9,), (60.0,), (64.9,), (65.0,), (150.0,)], "x double")
    label, low = interval_bins(F.col("x"), 60, 150, 5)
    out = [tuple(r) for r in df.select(label, low).collect()]
    assert out == [(None, None), ("[60,65)", 60.0), ("[60,65)", 60.0), ("[65,70)", 65.0),
                   (None, None)]
    c = spark.createDataFrame([(22.5,), (22.6,), (27.5,)], "x double").select(
        centred_bins(F.col("x"), 5).alias("c"))
    assert [r.c for r in c.collect()] == [20.0, 25.0, 25.0]


def test_quartiles_and_box(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (30.0,)], "v double")
    box = box_stats(df, "v").collect()[0]
    assert (box.q1, box.median, box.q3) == (2.0, 4.0, 9.0)
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (1.0, 9.0, 1)
    four = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "v double")
    q = four.agg(F.percentile("v", 0.25), F.percentile("v", 0.5), F.percentile("v", 0.75))
    assert tuple(q.collect()[0]) == (1.75, 3.0, 5.25)


SQL = [
    ("home_runs_clean", lambda hr: hr, home_runs.HOME_RUNS_CLEAN_SQL),
    ("batter_leaderboard", home_runs.batter_leaderboard, home_runs.BATTER_LEADERBOARD_SQL),
    ("contact_type_summary", home_runs.contact_type_summary,
     home_runs.CONTACT_TYPE_SUMMARY_SQL),
    ("distance_by_velocity", home_runs.distance_by_velocity,
     home_runs.DISTANCE_BY_VELOCITY_SQL),
    ("launch_angle_histogram", home_runs.launch_angle_histogram,
     home_runs.LAUNCH_ANGLE_HISTOGRAM_SQL),
    ("exit_velocity_summary", home_runs.exit_velocity_summary,
     home_runs.EXIT_VELOCITY_SUMMARY_SQL),
    ("parks_reached_box_stats", home_runs.parks_reached_box_stats,
     home_runs.PARKS_REACHED_BOX_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL, ids=[s[0] for s in SQL])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    hr = home_runs.clean_home_runs(read_table(spark, sf001, "batted_balls"))
    assert_same_as_sql(job(hr), sf001, sql)


def test_weather_join_matches_reference_sql(spark, sf001):
    hr = home_runs.clean_home_runs(read_table(spark, sf001, "batted_balls"))
    out = home_runs.attach_weather(hr, read_table(spark, sf001, "park_games"))
    assert_same_as_sql(out, sf001, home_runs.HOME_RUNS_WITH_WEATHER_SQL)


def test_approximate_deciles_are_observed_values_within_rank_error(spark, sf001):
    hr = home_runs.clean_home_runs(read_table(spark, sf001, "batted_balls"))
    approx = home_runs.approx_distance_deciles_by_park(hr).collect()
    values = {}
    for r in hr.select("ballpark", "true_distance").collect():
        values.setdefault(r.ballpark, []).append(r.true_distance)
    assert approx
    for r in approx:
        xs = sorted(values[r.ballpark])
        assert r.home_runs == len(xs)
        target = math.ceil(r.decile / 10 * len(xs))
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.distance]
        assert ranks, "distance must be an observed value"
        assert min(abs(k - target) for k in ranks) <= 0.01 * len(xs) + 1e-9


def test_park_friendliness_sections(spark, sf001):
    hr = home_runs.clean_home_runs(read_table(spark, sf001, "batted_balls"))
    out = home_runs.park_friendliness(hr).collect()
    counts = {r.ballpark: r.total_home_runs for r in home_runs.park_counts(hr).collect()}
    busy = sorted((n, p) for p, n in counts.items() if n > 10)
    ranked = [p for _, p in sorted(busy, key=lambda t: (-t[0], t[1]))]
    top = [r.ballpark for r in sorted(out, key=lambda r: r.place) if r.section == "top"]
    bottom = [r.ballpark for r in sorted(out, key=lambda r: r.place) if r.section == "bottom"]
    assert top == ranked[:5]
    assert bottom == ranked[-5:]


def test_shares_compare_both_sides(spark, sf001):
    hr = home_runs.clean_home_runs(read_table(spark, sf001, "batted_balls"))
    games = read_table(spark, sf001, "park_games")
    merged = home_runs.attach_weather(hr, games)
    temps = home_runs.temperature_shares(merged, games).collect()
    assert all(65 <= r.temperature <= 75 for r in temps)
    for r in temps:
        if r.hr_pct is not None and r.games_pct is not None:
            assert r.difference == pytest.approx(r.hr_pct - r.games_pct)
    sky = home_runs.sky_condition_shares(merged, games).collect()
    assert sum(r.hr_pct is not None for r in sky) <= 11
    assert sum(r.games_pct is not None for r in sky) <= 11


@pytest.mark.parametrize("job,sql", [
    (home_runs.temperature_shares, home_runs.TEMPERATURE_SHARES_SQL),
    (home_runs.sky_condition_shares, home_runs.SKY_CONDITION_SHARES_SQL),
], ids=["temperature", "sky"])
def test_shares_match_reference_sql(spark, sf001, job, sql):
    hr = home_runs.clean_home_runs(read_table(spark, sf001, "batted_balls"))
    games = read_table(spark, sf001, "park_games")
    assert_same_as_sql(job(home_runs.attach_weather(hr, games), games), sf001, sql)


def test_park_friendliness_matches_reference_sql(spark, sf001):
    hr = home_runs.clean_home_runs(read_table(spark, sf001, "batted_balls"))
    assert_same_as_sql(home_runs.park_friendliness(hr), sf001, home_runs.PARK_FRIENDLINESS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_home_runs_per_game_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_as_sql(home_runs.home_runs_per_game_job(spark, folder), folder,
                       home_runs.HOME_RUNS_PER_GAME_SQL)


def test_parks_with_equal_rates_share_a_rank(spark):
    # Invented parks and days.
    hits = spark.createDataFrame(
        [("Elm", "2016-05-01"), ("ELM", "2016-05-02"), ("Oak", "2016-05-01"), ("Ash", "2016-05-01"),
         ("Oak", "soon"), ("Fir", "2016-05-01")], "ballpark string, game_date string")
    games = spark.createDataFrame(
        [("elm", "2016-05-01"), ("elm", "2016-05-02"), ("Oak", "2016-05-01"), ("Ash", "2016-05-01"),
         ("Ash", "2016-05-01"), ("Ash", "soon")], "venue_name string, game_date string")
    rows = home_runs.home_runs_per_game(hits, games).orderBy("ballpark").collect()
    assert [tuple(r) for r in rows] == [
        ("ash", 3, 1, 0, pytest.approx(1 / 3), 3), ("elm", 2, 2, 0, 1.0, 1), ("fir", 0, 0, 1, None, None),
        ("oak", 1, 1, 1, 1.0, 1)]


def test_distance_effects_cover_all_measured_home_runs(spark, sf001):
    rows = home_runs.home_run_distance_effects_job(spark, sf001).collect()
    merged = home_runs.home_runs_with_weather_job(spark, sf001)
    assert {r.observations for r in rows} == {merged.count()}
    assert [r.term for r in rows] == ["intercept", "exit_velocity", "launch_angle", "temperature"]
