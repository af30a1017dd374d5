"""Payroll: join pitcher salaries, player teams and team leagues into a roster, then total and
compare salaries by team, role and league; relate salaries to pitching measures.

A player on two teams counts in full for each of them. Role codes are ``lhp``/``rhp`` (relievers)
and ``lhp-s``/``rhp-s`` (starters).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import dict_lookup
from tablewright.operators.ordering import rank_rows
from tablewright.operators.stats import correlation, duplicate_rows, null_counts
from tablewright.sources.tables import read_tables

# Readable labels for the role codes, in report order.
ROLE_LABELS = {"lhp": "Reliever (L)", "rhp": "Reliever (R)", "lhp-s": "Starter (L)",
               "rhp-s": "Starter (R)"}
ROLE_COLUMNS = {"lhp": "reliever_l", "lhp-s": "starter_l", "rhp": "reliever_r",
                "rhp-s": "starter_r"}
LEAGUES = {"American": "american", "National": "national"}
ROSTER_COLUMNS = ["player_id", "name", "position", "salary", "team", "league"]
TEAM = ["team", "team_name", "league"]
MEASURES = ["salary", "spin_mean", "velocity_mean", "runs_scored"]


def build_roster(salaries: DataFrame, player_teams: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per player and matching team; a player with no team appears once with nulls.

    ``salaries``: name, player_id, position, salary. ``player_teams``: player_id, team.
    ``teams``: team_name, league. Lookup sides are small dimensions joined by the planner.
    """
    rows = salaries.join(player_teams.select("player_id", "team"), "player_id", "left")
    rows = rows.join(teams.select(F.col("team_name").alias("team"), "league"), "team", "left")
    return rows.select(*ROSTER_COLUMNS)


def team_payroll_by_position(roster: DataFrame) -> DataFrame:
    """Salary totals per team and role, a team total and league, smallest total first.

    A role with players whose salaries are all null sums to 0; a role with no player is null.
    """
    rows = roster.where(F.col("team").isNotNull())
    aggs = []
    for code, name in ROLE_COLUMNS.items():
        is_role = F.col("position") == code
        aggs.append(F.when(F.count_if(is_role) > 0,
                           F.coalesce(F.sum(F.when(is_role, F.col("salary"))), F.lit(0.0)))
                    .alias(name))
    per_team = rows.groupBy("team").agg(*aggs, F.min("league").alias("league"))
    total = sum(F.coalesce(F.col(n), F.lit(0.0)) for n in ROLE_COLUMNS.values())
    per_team = per_team.withColumn("total_salary", total)
    return rank_rows(per_team, [F.col("total_salary"), F.col("team")]).select(
        "rank", "team", "league", *ROLE_COLUMNS.values(), "total_salary")


def minimum_salary_count(roster: DataFrame, floor: float = 570_500) -> DataFrame:
    """Roster rows with no salary, rows paid exactly the floor, and their sum."""
    counts = roster.agg(F.count_if(F.col("salary").isNull()).alias("null_salary"),
                        F.count_if(F.col("salary") == floor).alias("at_floor"))
    return counts.withColumn("at_or_below", F.col("null_salary") + F.col("at_floor"))


def salary_by_position(roster: DataFrame) -> DataFrame:
    """Mean and maximum salary per role with leagues as columns and readable role labels."""
    rows = roster.where(F.col("league").isNotNull())
    aggs = []
    for league, prefix in LEAGUES.items():
        in_league = F.col("league") == league
        aggs += [F.avg(F.when(in_league, F.col("salary"))).alias(f"{prefix}_mean"),
                 F.max(F.when(in_league, F.col("salary"))).alias(f"{prefix}_max")]
    per_role = rows.groupBy("position").agg(*aggs)
    labelled = dict_lookup(per_role, "position", ROLE_LABELS, "label")
    return labelled.withColumn("position", F.coalesce("label", "position")).select(
        "position", *[f"{p}_{s}" for p in LEAGUES.values() for s in ("mean", "max")])


def roster_quality_profile(roster: DataFrame) -> DataFrame:
    """Null count per roster column and the number of repeated rows."""
    repeated = duplicate_rows(roster).first()["duplicate_rows"]
    return null_counts(roster).withColumn("duplicate_rows", F.lit(repeated).cast("bigint"))


def salary_vs_performance(salaries: DataFrame, performance: DataFrame) -> DataFrame:
    """Every payroll entry with a salary beside its player's spin, velocity and runs allowed.

    Measures are null where the player has none. Repeated rows of either table count once.
    """
    entries = salaries.where(F.col("salary").isNotNull()).select(
        "entry_id", "player_id", "player_name", "salary").dropDuplicates(["entry_id"])
    measured = performance.select("player_id", *MEASURES[1:]).dropDuplicates(["player_id"])
    return entries.join(measured, "player_id", "left").select(
        "entry_id", "player_id", "player_name", *MEASURES,
        (F.col("salary") / 100_000.0).alias("salary_100k"))


def salary_performance_correlation(rows: DataFrame) -> DataFrame:
    """Correlation of every two measures over the rows of :func:`salary_vs_performance`."""
    pairs = [(a, b, *correlation(a, b)) for a, b in combinations(MEASURES, 2)]
    totals = rows.agg(F.array(*[
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), n.alias("entries"),
                 r.alias("correlation")) for a, b, n, r in pairs]).alias("pairs"))
    return totals.select(F.inline("pairs"))


def team_payroll_value(salaries: DataFrame, performance: DataFrame, player_teams: DataFrame
                       ) -> DataFrame:
    """Per team: payroll and mean runs allowed of its pitchers, each ranked within the league.

    A pitcher counts in full for each of their teams. Those without a fully named team form a row
    with null names and ranks. Repeated rows of any table count once. Runs are added up as decimals,
    so that teams with equal means share a rank whatever the order of rows; NaN and infinite values
    are left out.
    """
    named = F.lit(True)
    for column in TEAM:
        named = named & F.col(column).isNotNull()
    listed = player_teams.select("player_id", *[F.when(named, F.col(c)).alias(c) for c in TEAM]
                                 ).distinct()
    pay = salaries.where("player_id is not null").dropDuplicates(["entry_id"]).groupBy(
        "player_id").agg(F.coalesce(F.sum("salary"), F.lit(0)).alias("salary"))
    runs = performance.dropDuplicates(["player_id"]).select(
        "player_id", F.col("runs_scored").try_cast("decimal(28,12)").alias("runs"))
    pitchers = pay.join(runs, "player_id", "left").join(listed, "player_id", "left")
    idle = listed.where("team is not null").select(*TEAM).distinct()
    teams = pitchers.unionByName(idle, allowMissingColumns=True).groupBy(*TEAM).agg(
        F.count("player_id").alias("pitchers"), F.coalesce(F.sum("salary"), F.lit(0)).alias("payroll"),
        F.try_divide(F.sum("runs").cast("double"), F.count("runs")).alias("runs_allowed"))

    def place(order) -> Column:
        return F.rank().over(Window.partitionBy("league").orderBy(order)).cast("long")

    return teams.select(
        "*", F.when(F.col("team").isNotNull(), place(F.desc("payroll"))).alias("payroll_rank"),
        F.when(F.col("team").isNotNull() & F.col("runs_allowed").isNotNull(),
               place(F.asc_nulls_last("runs_allowed"))).alias("runs_rank"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (pitcher_salaries, pitcher_performance, player_teams)
# ---------------------------------------------------------------------------------------------

def salary_vs_performance_job(spark, folder: str) -> DataFrame:
    return salary_vs_performance(*read_tables(spark, folder, "pitcher_salaries",
                                              "pitcher_performance"))


def team_payroll_value_job(spark, folder: str) -> DataFrame:
    return team_payroll_value(*read_tables(spark, folder, "pitcher_salaries", "pitcher_performance",
                                           "player_teams"))


def salary_performance_correlation_job(spark, folder: str) -> DataFrame:
    return salary_performance_correlation(salary_vs_performance_job(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

SALARY_VS_PERFORMANCE_SQL = """
SELECT entry_id, player_id, s.player_name, salary, spin_mean, velocity_mean, runs_scored,
       salary / 100000 AS salary_100k
FROM (SELECT DISTINCT * FROM pitcher_salaries) s
LEFT JOIN (SELECT DISTINCT * FROM pitcher_performance) p USING (player_id)
WHERE salary IS NOT NULL
"""

SALARY_PERFORMANCE_CORRELATION_SQL = f"WITH entries AS ({SALARY_VS_PERFORMANCE_SQL})"
SALARY_PERFORMANCE_CORRELATION_SQL += " UNION ALL ".join(
    f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS entries, corr({a}, {b}) AS correlation
FROM entries WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(MEASURES, 2))

TEAM_PAYROLL_VALUE_SQL = """
WITH listings AS (SELECT DISTINCT player_id, team, team_name, league FROM player_teams),
named AS (SELECT * FROM listings WHERE team IS NOT NULL AND team_name IS NOT NULL
                                   AND league IS NOT NULL),
entries AS (SELECT DISTINCT * FROM pitcher_salaries WHERE player_id IS NOT NULL),
placed AS (
    SELECT e.player_id, e.salary, n.team, n.team_name, n.league
    FROM entries e JOIN named n USING (player_id)
    UNION ALL
    SELECT player_id, salary, NULL, NULL, NULL FROM entries e
    WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.player_id = e.player_id)
       OR EXISTS (SELECT 1 FROM listings l WHERE l.player_id = e.player_id
                  AND (team IS NULL OR team_name IS NULL OR league IS NULL))),
runs AS (SELECT DISTINCT player_id, TRY_CAST(runs_scored AS DECIMAL(28, 12)) AS runs_scored
         FROM pitcher_performance),
pay AS (SELECT team, team_name, league, count(DISTINCT player_id) AS pitchers,
               coalesce(sum(salary), 0)::BIGINT AS payroll
        FROM (SELECT * FROM placed UNION ALL
              SELECT NULL, NULL, team, team_name, league FROM named) GROUP BY ALL),
allowed AS (SELECT team, team_name, league,
                   sum(runs_scored)::DOUBLE / nullif(count(runs_scored), 0) AS runs_allowed
            FROM (SELECT DISTINCT player_id, team, team_name, league FROM placed)
            JOIN runs USING (player_id) GROUP BY ALL)
SELECT p.*, runs_allowed,
       CASE WHEN p.team IS NOT NULL THEN rank() OVER (PARTITION BY p.league ORDER BY payroll DESC) END
           AS payroll_rank,
       CASE WHEN p.team IS NOT NULL AND runs_allowed IS NOT NULL
            THEN rank() OVER (PARTITION BY p.league ORDER BY runs_allowed NULLS LAST) END AS runs_rank
FROM pay p LEFT JOIN allowed a ON p.team IS NOT DISTINCT FROM a.team
     AND p.team_name IS NOT DISTINCT FROM a.team_name AND p.league IS NOT DISTINCT FROM a.league
"""
