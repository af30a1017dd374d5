"""Home runs and game weather: tidy the batted-ball table, profile it, and compare the weather of
home-run days with that of all games."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import rank_rows, rank_ties
from tablewright.operators.quantiles import quantiles
from tablewright.operators.regression import linear_fit
from tablewright.operators.stats import box_stats, centred_bins, interval_bins, shares
from tablewright.sources.tables import read_table

CLEAN_COLUMNS = ["game_date", "batter", "ballpark", "true_distance", "exit_velocity",
                 "launch_angle", "horizontal_angle", "apex", "num_of_parks", "contact_type"]


def contact_type(angle):
    """Contact by launch angle: < 10 Ground Ball, 10-25 Line Drive, (25, 50] Fly Ball, > 50 Pop Up."""
    return (F.when(angle < 10, "Ground Ball")
            .when(angle <= 25, "Line Drive")
            .when(angle <= 50, "Fly Ball")
            .when(angle > 50, "Pop Up"))


def clean_home_runs(raw: DataFrame) -> DataFrame:
    """One row per record: tidy lower-case names, contact type, failed measurements dropped."""
    # Copies of a record are identical, so failed measurements can be dropped before copies are
    # collapsed: the checks then reach the Parquet scan, and the trajectory text is never read.
    valid = F.lit(True)
    for m in ["EXIT_VELOCITY", "ELEVATION_ANGLE", "APEX", "TRUE_DISTANCE", "HORIZONTAL_ANGLE"]:
        valid = valid & F.col(m).isNotNull() & (F.col(m) != 0)
    kept = [c for c in raw.columns if c not in ("VIDEO", "PATH")]
    deduped = raw.select(*kept).where(valid).dropDuplicates(["RECORDID"]).drop("RECORDID")
    renamed = deduped.toDF(*[c.lower() for c in deduped.columns]).withColumnRenamed(
        "elevation_angle", "launch_angle")
    return (renamed.withColumn("contact_type", contact_type(F.col("launch_angle")))
            .select(*CLEAN_COLUMNS))


def batter_leaderboard(hr: DataFrame) -> DataFrame:
    """Home runs per batter, most first; the row count is the number of distinct hitters."""
    counts = hr.groupBy("batter").agg(F.count(F.lit(1)).alias("home_runs"))
    return rank_rows(counts, [F.col("home_runs").desc(), F.col("batter")])


def park_counts(hr: DataFrame) -> DataFrame:
    return hr.groupBy("ballpark").agg(F.count(F.lit(1)).alias("total_home_runs"))


def park_friendliness(hr: DataFrame, min_home_runs: int = 10, k: int = 5) -> DataFrame:
    """Tier parks by the quartiles of their home-run counts, then list the ``k`` most and ``k``
    least productive parks with more than ``min_home_runs`` home runs."""
    counts = park_counts(hr)
    q25, q50, q75 = quantiles(counts, ["total_home_runs"], [0.25, 0.5, 0.75])["total_home_runs"]
    n = F.col("total_home_runs")
    tiered = counts.withColumn(
        "friendliness",
        F.when(n > F.lit(q75), "Very Friendly").when(n > F.lit(q50), "Friendly")
        .when(n > F.lit(q25), "Not Friendly").otherwise("Unfriendly"))
    busy = tiered.where(n > min_home_runs).select("ballpark", "total_home_runs", "friendliness")
    top = busy.orderBy(n.desc(), F.col("ballpark")).limit(k)
    bottom = busy.orderBy(n.asc(), F.col("ballpark").desc()).limit(k)
    top = top.withColumn("section", F.lit("top")).withColumn(
        "place", F.row_number().over(Window.orderBy(n.desc(), F.col("ballpark"))))
    bottom = bottom.withColumn("section", F.lit("bottom")).withColumn(
        "place", F.row_number().over(Window.orderBy(n.desc(), F.col("ballpark"))))
    return top.unionByName(bottom).select(
        "section", F.col("place").cast("int").alias("place"), "ballpark", "total_home_runs",
        "friendliness")


def contact_type_summary(hr: DataFrame) -> DataFrame:
    return hr.groupBy("contact_type").agg(F.count(F.lit(1)).alias("home_runs"),
                                          F.avg("launch_angle").alias("mean_launch_angle"))


def distance_by_velocity(hr: DataFrame, low: float = 60, high: float = 150,
                         width: float = 5) -> DataFrame:
    """Count and mean distance per exit-velocity bin, with overall 90th percentiles."""
    label, lo = interval_bins(F.col("exit_velocity"), low, high, width)
    binned = hr.withColumns({"bin": label, "bin_low": lo})
    per_bin = binned.groupBy("bin", "bin_low").agg(
        F.count(F.lit(1)).alias("home_runs"), F.avg("true_distance").alias("mean_distance"))
    p90 = quantiles(hr, ["exit_velocity", "true_distance"], [0.9])
    return per_bin.withColumns({
        "velocity_p90": F.lit(p90["exit_velocity"][0]).cast("double"),
        "distance_p90": F.lit(p90["true_distance"][0]).cast("double")})


def launch_angle_histogram(hr: DataFrame, width: float = 5) -> DataFrame:
    return hr.groupBy(centred_bins(F.col("launch_angle"), width).alias("bin_centre")).agg(
        F.count(F.lit(1)).alias("home_runs"))


def parks_reached_box_stats(hr: DataFrame) -> DataFrame:
    return box_stats(hr, "num_of_parks")


def exit_velocity_summary(hr: DataFrame) -> DataFrame:
    v = F.col("exit_velocity")
    q1, median, q3 = quantiles(hr, ["exit_velocity"], [0.25, 0.5, 0.75])["exit_velocity"]
    return hr.agg(F.count(v).alias("count"), F.min(v).alias("min"),
                  F.lit(q1).cast("double").alias("q1"),
                  F.lit(median).cast("double").alias("median"),
                  F.avg(v).alias("mean"), F.lit(q3).cast("double").alias("q3"),
                  F.max(v).alias("max"))


def approx_distance_deciles_by_park(hr: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of distance per park (observed values, bounded rank error).

    ``percentile_approx`` keeps a fixed-size sketch per park, so very large parks need neither a
    full sort nor all their values in memory; the rank error is at most n / ``accuracy``.
    """
    levels = [d / 10 for d in range(1, 10)]
    per_park = hr.groupBy("ballpark").agg(
        F.count(F.lit(1)).alias("home_runs"),
        F.percentile_approx("true_distance", levels, accuracy).alias("_d"))
    return per_park.select("ballpark", F.posexplode("_d").alias("_i", "distance"),
                           "home_runs").select(
        "ballpark", (F.col("_i") + 1).cast("int").alias("decile"), "home_runs", "distance")


def games_with_dates(games: DataFrame) -> DataFrame:
    return games.withColumn("game_date", F.try_to_date(F.col("game_date"), "yyyy-MM-dd"))


def attach_weather(hr: DataFrame, games: DataFrame) -> DataFrame:
    """Each home run beside the weather of every game at its park that day, fully filled rows
    only (two games at the park that day give two rows)."""
    h = hr.withColumns({"game_date": F.try_to_date(F.col("game_date"), "yyyy-MM-dd"),
                        "_park": F.lower(F.col("ballpark"))})
    g = games_with_dates(games).select(
        F.col("game_date").alias("_g_date"), F.lower(F.col("venue_name")).alias("_g_park"),
        "game_id", "home_team", "away_team", "temperature", "other_weather", "wind",
        "attendance")
    joined = h.join(g, (F.col("game_date") == F.col("_g_date"))
                    & (F.col("_park") == F.col("_g_park")))
    cols = ["game_date", "ballpark", "batter", "true_distance", "exit_velocity", "launch_angle",
            "horizontal_angle", "apex", "num_of_parks", "contact_type", "game_id", "home_team",
            "away_team", "temperature", "other_weather", "wind", "attendance"]
    return joined.select(*cols).na.drop(how="any")


def _compare_shares(merged: DataFrame, games: DataFrame, column: str) -> tuple[DataFrame,
                                                                                DataFrame]:
    return shares(merged, column, "hr_pct"), shares(games, column, "games_pct")


def temperature_shares(merged: DataFrame, games: DataFrame, low: int = 65,
                       high: int = 75) -> DataFrame:
    """Share of home runs and of games at each temperature, compared within [low, high]."""
    hr_s, g_s = _compare_shares(merged, games, "temperature")
    both = hr_s.join(g_s, "temperature", "full").where(
        F.col("temperature").between(low, high))
    return both.select("temperature", "hr_pct", "games_pct",
                       (F.col("hr_pct") - F.col("games_pct")).alias("difference"))


def _top_shares(s: DataFrame, column: str, share: str, k: int) -> DataFrame:
    return s.orderBy(F.col(share).desc(), F.col(column)).limit(k)


def sky_condition_shares(merged: DataFrame, games: DataFrame, k: int = 11) -> DataFrame:
    """The ``k`` most common sky conditions on each side, compared; a value kept on one side only
    has a null share and difference on the other."""
    hr_s, g_s = _compare_shares(merged, games, "other_weather")
    both = _top_shares(hr_s, "other_weather", "hr_pct", k).join(
        _top_shares(g_s, "other_weather", "games_pct", k), "other_weather", "full")
    return both.select("other_weather", "hr_pct", "games_pct",
                       (F.col("hr_pct") - F.col("games_pct")).alias("difference"))


def home_runs_per_game(hr: DataFrame, games: DataFrame) -> DataFrame:
    """Parks ranked by home runs per game played there, whatever the number of seasons.

    Home runs on days without a listed game at the park are counted apart. Both tables are reduced
    to parks and days in one aggregate, without a join.
    """
    day = F.try_to_date(F.col("game_date"), "yyyy-MM-dd").alias("day")
    hits = hr.select(F.lower("ballpark").alias("ballpark"), day, F.lit(0).alias("game"),
                     F.lit(1).alias("hit"))
    played = games.select(F.lower("venue_name").alias("ballpark"), day, F.lit(1).alias("game"),
                          F.lit(0).alias("hit"))
    days = hits.unionByName(played).groupBy("ballpark", "day").agg(
        F.sum("game").alias("games"), F.sum("hit").alias("hits"))
    matched = F.when(F.col("day").isNotNull() & (F.col("games") > 0), F.col("hits")).otherwise(0)
    parks = days.groupBy("ballpark").agg(
        F.sum("games").alias("games"), F.sum(matched).alias("home_runs"),
        F.sum(F.col("hits") - matched).alias("unmatched_home_runs"))
    rated = parks.withColumn("home_runs_per_game", F.try_divide("home_runs", "games"))
    return rank_ties(rated, "home_runs_per_game").select(*rated.columns, "rank")


def distance_effects(merged: DataFrame) -> DataFrame:
    """What temperature adds to a home run's distance, exit velocity and launch angle being equal."""
    return linear_fit(merged, "true_distance", ["exit_velocity", "launch_angle", "temperature"])


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (batted_balls, park_games)
# ---------------------------------------------------------------------------------------------

def _hr(spark, folder: str) -> DataFrame:
    return clean_home_runs(read_table(spark, folder, "batted_balls"))


def _kept_hr(spark, folder: str) -> DataFrame:
    """Cleaned home runs, persisted for reports that read them in more than one pass."""
    return _hr(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)


def home_runs_clean_job(spark, folder: str) -> DataFrame:
    return _hr(spark, folder)


def batter_leaderboard_job(spark, folder: str) -> DataFrame:
    return batter_leaderboard(_hr(spark, folder))


def park_friendliness_job(spark, folder: str) -> DataFrame:
    return park_friendliness(_kept_hr(spark, folder))


def contact_type_summary_job(spark, folder: str) -> DataFrame:
    return contact_type_summary(_hr(spark, folder))


def distance_by_velocity_job(spark, folder: str) -> DataFrame:
    return distance_by_velocity(_kept_hr(spark, folder))


def launch_angle_histogram_job(spark, folder: str) -> DataFrame:
    return launch_angle_histogram(_hr(spark, folder))


def parks_reached_box_stats_job(spark, folder: str) -> DataFrame:
    return parks_reached_box_stats(_kept_hr(spark, folder))


def exit_velocity_summary_job(spark, folder: str) -> DataFrame:
    return exit_velocity_summary(_kept_hr(spark, folder))


def approx_distance_deciles_by_park_job(spark, folder: str) -> DataFrame:
    return approx_distance_deciles_by_park(_hr(spark, folder))


def home_runs_with_weather_job(spark, folder: str) -> DataFrame:
    return attach_weather(_hr(spark, folder), read_table(spark, folder, "park_games"))


def temperature_shares_job(spark, folder: str) -> DataFrame:
    games = read_table(spark, folder, "park_games")
    return temperature_shares(attach_weather(_kept_hr(spark, folder), games), games)


def sky_condition_shares_job(spark, folder: str) -> DataFrame:
    games = read_table(spark, folder, "park_games")
    return sky_condition_shares(attach_weather(_kept_hr(spark, folder), games), games)


def home_runs_per_game_job(spark, folder: str) -> DataFrame:
    return home_runs_per_game(_hr(spark, folder), read_table(spark, folder, "park_games"))


def home_run_distance_effects_job(spark, folder: str) -> DataFrame:
    return distance_effects(home_runs_with_weather_job(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

HOME_RUNS_SQL = """
WITH hr AS (
    SELECT GAME_DATE AS game_date, BATTER AS batter, BALLPARK AS ballpark,
           TRUE_DISTANCE AS true_distance, EXIT_VELOCITY AS exit_velocity,
           ELEVATION_ANGLE AS launch_angle, HORIZONTAL_ANGLE AS horizontal_angle, APEX AS apex,
           NUM_OF_PARKS AS num_of_parks,
           CASE WHEN ELEVATION_ANGLE < 10 THEN 'Ground Ball'
                WHEN ELEVATION_ANGLE <= 25 THEN 'Line Drive'
                WHEN ELEVATION_ANGLE <= 50 THEN 'Fly Ball'
                WHEN ELEVATION_ANGLE > 50 THEN 'Pop Up' END AS contact_type
    FROM (SELECT DISTINCT ON (RECORDID) * FROM batted_balls)
    WHERE EXIT_VELOCITY <> 0 AND ELEVATION_ANGLE <> 0 AND APEX <> 0 AND TRUE_DISTANCE <> 0
      AND HORIZONTAL_ANGLE <> 0)
"""

HOME_RUNS_CLEAN_SQL = HOME_RUNS_SQL + "SELECT * FROM hr"

BATTER_LEADERBOARD_SQL = HOME_RUNS_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, batter) AS rank, batter, count(*) AS home_runs
FROM hr GROUP BY batter
"""

CONTACT_TYPE_SUMMARY_SQL = HOME_RUNS_SQL + """
SELECT contact_type, count(*) AS home_runs, avg(launch_angle) AS mean_launch_angle
FROM hr GROUP BY contact_type
"""

DISTANCE_BY_VELOCITY_SQL = HOME_RUNS_SQL + """
, b AS (SELECT *, CASE WHEN exit_velocity >= 60 AND exit_velocity < 150
                       THEN 60 + 5 * floor((exit_velocity - 60) / 5) END AS lo FROM hr)
SELECT CASE WHEN lo IS NOT NULL THEN '[' || CAST(lo AS INTEGER) || ',' || CAST(lo + 5 AS INTEGER)
            || ')' END AS bin, lo::DOUBLE AS bin_low, count(*) AS home_runs,
       avg(true_distance) AS mean_distance,
       (SELECT quantile_cont(exit_velocity, 0.9) FROM hr) AS velocity_p90,
       (SELECT quantile_cont(true_distance, 0.9) FROM hr) AS distance_p90
FROM b GROUP BY lo
"""

LAUNCH_ANGLE_HISTOGRAM_SQL = HOME_RUNS_SQL + """
SELECT (5 * ceil(launch_angle / 5 - 0.5))::DOUBLE AS bin_centre, count(*) AS home_runs
FROM hr GROUP BY 1
"""

EXIT_VELOCITY_SUMMARY_SQL = HOME_RUNS_SQL + """
SELECT count(exit_velocity) AS count, min(exit_velocity) AS min,
       quantile_cont(exit_velocity, 0.25) AS q1, quantile_cont(exit_velocity, 0.5) AS median,
       avg(exit_velocity) AS mean, quantile_cont(exit_velocity, 0.75) AS q3,
       max(exit_velocity) AS max
FROM hr
"""

PARKS_REACHED_BOX_STATS_SQL = HOME_RUNS_SQL + """
, q AS (SELECT quantile_cont(num_of_parks, 0.25) AS q1, quantile_cont(num_of_parks, 0.5) AS median,
               quantile_cont(num_of_parks, 0.75) AS q3, avg(num_of_parks) AS mean,
               count(num_of_parks) AS count FROM hr),
  f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q1, median, q3,
       (SELECT min(num_of_parks) FROM hr WHERE num_of_parks BETWEEN lo AND hi)::DOUBLE
           AS lower_whisker,
       (SELECT max(num_of_parks) FROM hr WHERE num_of_parks BETWEEN lo AND hi)::DOUBLE
           AS upper_whisker,
       (SELECT count(*) FROM hr WHERE num_of_parks NOT BETWEEN lo AND hi) AS outliers,
       mean, count
FROM f
"""

MERGED_SQL = HOME_RUNS_SQL + """
, m AS (
    SELECT TRY_STRPTIME(h.game_date, '%Y-%m-%d')::DATE AS game_date, h.ballpark, h.batter,
           h.true_distance, h.exit_velocity, h.launch_angle, h.horizontal_angle, h.apex,
           h.num_of_parks, h.contact_type, g.game_id, g.home_team, g.away_team, g.temperature,
           g.other_weather, g.wind, g.attendance
    FROM hr h JOIN park_games g
      ON TRY_STRPTIME(h.game_date, '%Y-%m-%d')::DATE = TRY_STRPTIME(g.game_date, '%Y-%m-%d')::DATE
     AND lower(h.ballpark) = lower(g.venue_name)),
merged AS (SELECT * FROM m WHERE COLUMNS(*) IS NOT NULL)
"""

HOME_RUNS_WITH_WEATHER_SQL = MERGED_SQL + "SELECT * FROM merged"

TEMPERATURE_SHARES_SQL = MERGED_SQL + """
, h AS (SELECT temperature, count(*)::DOUBLE * 100 / (SELECT count(*) FROM merged) AS hr_pct
        FROM merged GROUP BY temperature),
  g AS (SELECT temperature,
               count(*)::DOUBLE * 100 / (SELECT count(temperature) FROM park_games) AS games_pct
        FROM park_games WHERE temperature IS NOT NULL GROUP BY temperature)
SELECT temperature, hr_pct, games_pct, hr_pct - games_pct AS difference
FROM h FULL JOIN g USING (temperature) WHERE temperature BETWEEN 65 AND 75
"""

SKY_CONDITION_SHARES_SQL = MERGED_SQL + """
, h AS (SELECT other_weather, count(*)::DOUBLE * 100 / (SELECT count(*) FROM merged) AS hr_pct
        FROM merged GROUP BY other_weather ORDER BY hr_pct DESC, other_weather LIMIT 11),
  g AS (SELECT other_weather,
               count(*)::DOUBLE * 100 / (SELECT count(other_weather) FROM park_games) AS games_pct
        FROM park_games WHERE other_weather IS NOT NULL GROUP BY other_weather
        ORDER BY games_pct DESC, other_weather LIMIT 11)
SELECT other_weather, hr_pct, games_pct, hr_pct - games_pct AS difference
FROM h FULL JOIN g USING (other_weather)
"""

PARK_FRIENDLINESS_SQL = HOME_RUNS_SQL + """
, c AS (SELECT ballpark, count(*) AS n FROM hr GROUP BY ballpark),
  q AS (SELECT quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50,
               quantile_cont(n, 0.75) AS q75 FROM c),
  t AS (SELECT c.*, CASE WHEN n > q75 THEN 'Very Friendly' WHEN n > q50 THEN 'Friendly'
                         WHEN n > q25 THEN 'Not Friendly' ELSE 'Unfriendly' END AS friendliness
        FROM c, q),
  b AS (SELECT *, row_number() OVER (ORDER BY n DESC, ballpark) AS pos, count(*) OVER () AS total
        FROM t WHERE n > 10)
SELECT 'top' AS section, pos::INTEGER AS place, ballpark, n AS total_home_runs, friendliness
FROM b WHERE pos <= 5
UNION ALL
SELECT 'bottom', (pos - greatest(total - 5, 0))::INTEGER, ballpark, n, friendliness
FROM b WHERE pos > total - 5
"""

HOME_RUNS_PER_GAME_SQL = HOME_RUNS_SQL + """
, g AS (SELECT lower(venue_name) AS ballpark, TRY_STRPTIME(game_date, '%Y-%m-%d')::DATE AS day
        FROM park_games),
  h AS (SELECT lower(ballpark) AS ballpark, EXISTS (
            SELECT 1 FROM g WHERE g.ballpark = lower(hr.ballpark)
            AND g.day = TRY_STRPTIME(hr.game_date, '%Y-%m-%d')::DATE) AS matched FROM hr),
  parks AS (
    SELECT ballpark, coalesce(games, 0) AS games, coalesce(home_runs, 0) AS home_runs,
           coalesce(unmatched, 0) AS unmatched_home_runs
    FROM (SELECT ballpark, count(*) AS games FROM g GROUP BY ballpark)
    FULL JOIN (SELECT ballpark, count(*) FILTER (matched) AS home_runs,
                      count(*) FILTER (NOT matched) AS unmatched FROM h GROUP BY ballpark)
    USING (ballpark)),
  rated AS (SELECT *, CASE WHEN games > 0 THEN home_runs / games END AS home_runs_per_game
            FROM parks)
SELECT *, CASE WHEN games > 0 THEN rank() OVER (ORDER BY home_runs_per_game DESC NULLS LAST) END
              AS rank
FROM rated
"""
