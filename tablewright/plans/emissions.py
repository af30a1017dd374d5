"""Plant emissions: attach each generating unit's yearly coordinates to its monthly emission rows,
audit the join, and select regional and per-state views of the located rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import count_within, join_with_indicator
from tablewright.operators.stats import SUMMARY_STATS, describe_long, describe_wide, null_profile
from tablewright.session import scratch_path
from tablewright.sources.csv_text import column_misfits, csv_records, is_whole, typed_field
from tablewright.sources.tables import read_table

UNIT_YEAR = ["facility_id", "unit_id", "year", "state"]
CHECKED_COLUMNS = ["facility_id", "year", "so2_mass_short_tons", "co2_mass_short_tons",
                   "gross_load_mwh"]


def emission_rows(emissions: DataFrame) -> DataFrame:
    """Monthly rows with exact repeats counted once (repeats agree on unit, year and month).

    State is part of the key too (copies agree on it), so filters on state, year and month pass
    below the de-duplication and reach the Parquet scan.
    """
    return emissions.dropDuplicates(["facility_id", "unit_id", "year", "month", "state"])


def in_months(months: Sequence[str]) -> Column:
    """Rows of the given ``YYYY-MM`` months, as a predicate on year and month columns."""
    cond = F.lit(False)
    for m in months:
        y, mo = (int(x) for x in m.split("-"))
        cond = cond | ((F.col("year") == y) & (F.col("month") == mo))
    return cond


def in_years(months: Sequence[str]) -> Column:
    return F.col("year").isin(*sorted({int(m.split("-")[0]) for m in months}))


def locate_emissions(emissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Emission rows with a month date, the unit-year's coordinates, a match flag and a point."""
    rows = emission_rows(emissions).select(
        "facility_id", "unit_id", "state", "year", F.make_date("year", "month", F.lit(1)).alias(
            "date"), "so2_mass_short_tons", "co2_mass_short_tons", "primary_fuel_type",
        "gross_load_mwh")
    coords = facilities.select(*UNIT_YEAR, "latitude", "longitude")
    located = join_with_indicator(rows, coords, UNIT_YEAR, "left", "merge")
    point = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
                   F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")))
    return located.withColumn("point", point).select(
        "facility_id", "unit_id", "state", "year", "date", "so2_mass_short_tons",
        "co2_mass_short_tons", "primary_fuel_type", "gross_load_mwh", "latitude", "longitude",
        "merge", "point")


def facility_match_audit(located: DataFrame) -> DataFrame:
    """Located rows per join outcome; all three outcomes appear."""
    counts = located.agg(*[F.count_if(F.col("merge") == m).alias(m)
                           for m in ("both", "left_only", "right_only")])
    return counts.select(F.expr(
        "stack(3, 'both', both, 'left_only', left_only, 'right_only', right_only) "
        "as (merge, rows)"))


def unit_year_coverage(emissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every unit and year of either table, with its months and load, and which table has it.

    Shows units that report emissions without a facility record ('left_only') and recorded ones
    without emissions ('right_only'). Identical repeated emission rows count once.
    """
    months = emissions.distinct().groupBy(*UNIT_YEAR).agg(
        F.count(F.lit(1)).alias("months"), F.sum("gross_load_mwh").alias("gross_load_mwh"))
    joined = join_with_indicator(months, facilities.select(*UNIT_YEAR).distinct(), UNIT_YEAR, "full")
    return joined.select(*UNIT_YEAR, "merge", F.coalesce("months", F.lit(0)).alias("months"),
                         "gross_load_mwh")


def fuel_mix_trend(emissions: DataFrame) -> DataFrame:
    """Units, load, share of load and carbon dioxide per state, year and fuel.

    A unit that changes fuel within a year counts under each; rows without a fuel form a group.
    """
    per_fuel = ["state", "year", "primary_fuel_type"]
    units = emission_rows(emissions).groupBy(*per_fuel, "facility_id", "unit_id").agg(
        F.sum("gross_load_mwh").alias("load"), F.sum("co2_mass_short_tons").alias("co2"))
    fuels = units.groupBy(*per_fuel).agg(
        F.count(F.lit(1)).alias("units"), F.sum("load").alias("gross_load_mwh"),
        F.sum("co2").alias("co2_mass_short_tons"))
    # One row per fuel is left here, so the window holds a handful of rows per state and year.
    total = F.sum("gross_load_mwh").over(Window.partitionBy("state", "year"))
    return fuels.withColumn("load_share", F.try_divide("gross_load_mwh", total)).select(
        *per_fuel, "units", "gross_load_mwh", "load_share", "co2_mass_short_tons")


def emissions_merge_check(before: DataFrame, after: DataFrame,
                          columns: Sequence[str] = CHECKED_COLUMNS) -> DataFrame:
    """Summaries of the original columns before and after the join, and whether they agree."""
    b = describe_long(before, columns).withColumnRenamed("value", "before")
    a = describe_long(after, columns).withColumnRenamed("value", "after")
    both = b.join(a, ["column_name", "statistic"])
    # Counts, extremes and quantiles must be identical. Sums of doubles depend on the order that rows
    # are added in, so means and deviations may differ in the last bits.
    before, after = F.col("before"), F.col("after")
    close = (F.col("statistic").isin("mean", "std")
             & (F.abs(before - after) <= F.lit(1e-9) * F.greatest(F.abs(before), F.abs(after))))
    agree = before.eqNullSafe(after) | F.coalesce(close, F.lit(False))
    return both.select("column_name", "statistic", "before", "after", agree.alias("equal"))


def units_per_state(located: DataFrame, month: str = "2022-08",
                    excluded: Sequence[str] = ("HI", "AK")) -> DataFrame:
    """One month's located rows, each with its state's row count (null for excluded states)."""
    day = F.to_date(F.lit(month + "-01"))
    rows = located.where(F.col("date") == day).select("facility_id", "unit_id", "state", "date")
    counted = count_within(rows, ["state"], "_n")
    return counted.withColumn(
        "units_in_state",
        F.when(~F.coalesce(F.col("state").isin(*excluded), F.lit(False)), F.col("_n"))).drop("_n")


def regional_snapshot(located: DataFrame, states: Sequence[str] = ("PA", "DE", "MD", "VA", "WV",
                                                                     "NJ", "NY"),
                      months: Sequence[str] = ("2000-08", "2022-08"),
                      lon: tuple[float, float] = (-85, -65),
                      lat: tuple[float, float] = (30, 50)) -> DataFrame:
    """A region's units with fuel and position inside the map window, for the given months."""
    days = [F.to_date(F.lit(m + "-01")) for m in months]
    return located.where(
        F.col("state").isin(*states) & F.col("date").isin(*days)
        & F.col("longitude").between(*lon) & F.col("latitude").between(*lat)
    ).select("facility_id", "unit_id", "state", "date", "primary_fuel_type", "longitude",
             "latitude")


def facility_fuel_mix(located: DataFrame, state: str = "VA",
                      months: Sequence[str] = ("2022-08", "2000-08")) -> DataFrame:
    """One state's units for the given months, each with the number of located rows that month
    at its facility with the same fuel, and its load in thousands of MWh."""
    days = [F.to_date(F.lit(m + "-01")) for m in months]
    month_rows = located.where(F.col("date").isin(*days))
    counted = count_within(month_rows, ["date", "facility_id", "primary_fuel_type"], "_n")
    return counted.where(F.col("state") == state).select(
        "date", "facility_id", "unit_id", "primary_fuel_type",
        F.when(F.col("primary_fuel_type").isNotNull(), F.col("_n")).alias("fuel_units"),
        (F.col("gross_load_mwh") * 0.001).alias("load_thousands"), "longitude", "latitude")


def facility_profile(facilities: DataFrame,
                     columns: Sequence[str] = ("facility_id", "year", "latitude",
                                               "longitude")) -> DataFrame:
    """Summary of the numeric facility columns and the number of distinct states."""
    wide = describe_wide(facilities, list(columns))
    states = facilities.agg(F.count_distinct("state")).first()[0]
    return wide.withColumn("distinct_states", F.lit(states).cast("bigint")).select(
        "column_name", *SUMMARY_STATS, "distinct_states")


# Columns of the combined export table, with their types.
EXPORT_COLUMNS = {
    "state": "string", "facility_name": "string", "facility_id": "bigint", "unit_id": "string",
    "year": "int", "quarter": "int", "gross_load_mwh": "double", "so2_mass_short_tons": "double",
    "co2_mass_short_tons": "double", "nox_mass_short_tons": "double",
    "primary_fuel_type": "string"}


def combined_exports(records: DataFrame) -> DataFrame:
    """One typed table of all whole export records, each with its file and number."""
    return records.where(is_whole(records)).select(
        "file_name", "record_no", *[typed_field(n, kind) for n, kind in EXPORT_COLUMNS.items()])


def save_exports(records: DataFrame, path: str) -> None:
    """Write the combined table, and aside of it the records that don't fit their headings."""
    combined_exports(records).write.parquet(f"{path}/records")
    records.where(~is_whole(records)).select("file_name", "record_no", "fields").write.parquet(
        f"{path}/set_aside")


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (unit_emissions, facility_years)
# ---------------------------------------------------------------------------------------------

def _located(spark, folder: str, months: Sequence[str] | None = None,
             states: Sequence[str] | None = None) -> DataFrame:
    """Located rows; restricting months or states up front lets the scans skip other rows."""
    emissions = read_table(spark, folder, "unit_emissions")
    facilities = read_table(spark, folder, "facility_years")
    if months is not None:
        emissions = emissions.where(in_months(months))
        facilities = facilities.where(in_years(months))
    if states is not None:
        emissions = emissions.where(F.col("state").isin(*states))
        facilities = facilities.where(F.col("state").isin(*states))
    return locate_emissions(emissions, facilities)


def emissions_locate_job(spark, folder: str) -> DataFrame:
    return _located(spark, folder)


def facility_match_audit_job(spark, folder: str) -> DataFrame:
    return facility_match_audit(_located(spark, folder))


def unit_year_coverage_job(spark, folder: str) -> DataFrame:
    return unit_year_coverage(read_table(spark, folder, "unit_emissions"),
                              read_table(spark, folder, "facility_years"))


def fuel_mix_trend_job(spark, folder: str) -> DataFrame:
    return fuel_mix_trend(read_table(spark, folder, "unit_emissions"))


def emissions_merge_check_job(spark, folder: str) -> DataFrame:
    # Each side is summarised in several passes (distinct estimate, quantiles, moments).
    before = emission_rows(read_table(spark, folder, "unit_emissions")).persist(
        StorageLevel.MEMORY_AND_DISK)
    after = _located(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return emissions_merge_check(before, after)


def units_per_state_job(spark, folder: str) -> DataFrame:
    return units_per_state(_located(spark, folder, months=["2022-08"]))


def regional_snapshot_job(spark, folder: str) -> DataFrame:
    states = ["PA", "DE", "MD", "VA", "WV", "NJ", "NY"]
    return regional_snapshot(_located(spark, folder, months=["2000-08", "2022-08"],
                                      states=states))


def facility_fuel_mix_job(spark, folder: str) -> DataFrame:
    return facility_fuel_mix(_located(spark, folder, months=["2022-08", "2000-08"]))


def facility_profile_job(spark, folder: str) -> DataFrame:
    facilities = read_table(spark, folder, "facility_years").persist(StorageLevel.MEMORY_AND_DISK)
    return facility_profile(facilities)


def emissions_null_profile_job(spark, folder: str) -> DataFrame:
    return null_profile(read_table(spark, folder, "unit_emissions"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

LOCATED_SQL = """
WITH e AS (SELECT DISTINCT ON (facility_id, unit_id, year, month) * FROM unit_emissions),
located AS (
    SELECT e.facility_id, e.unit_id, e.state, e.year, make_date(e.year, e.month, 1) AS date,
           e.so2_mass_short_tons, e.co2_mass_short_tons, e.primary_fuel_type, e.gross_load_mwh,
           f.latitude, f.longitude,
           CASE WHEN f.facility_id IS NULL THEN 'left_only' ELSE 'both' END AS merge
    FROM e LEFT JOIN facility_years f
      ON e.facility_id = f.facility_id AND e.unit_id = f.unit_id AND e.year = f.year
     AND e.state = f.state)
"""

FACILITY_MATCH_AUDIT_SQL = LOCATED_SQL + """
SELECT m.merge, count(l.merge) AS rows
FROM (VALUES ('both'), ('left_only'), ('right_only')) m(merge)
LEFT JOIN located l USING (merge) GROUP BY m.merge
"""

UNITS_PER_STATE_SQL = LOCATED_SQL + """
SELECT facility_id, unit_id, state, date,
       CASE WHEN state NOT IN ('HI', 'AK') OR state IS NULL
            THEN count(*) OVER (PARTITION BY state) END AS units_in_state
FROM located WHERE date = DATE '2022-08-01'
"""

REGIONAL_SNAPSHOT_SQL = LOCATED_SQL + """
SELECT facility_id, unit_id, state, date, primary_fuel_type, longitude, latitude
FROM located
WHERE state IN ('PA', 'DE', 'MD', 'VA', 'WV', 'NJ', 'NY')
  AND date IN (DATE '2000-08-01', DATE '2022-08-01')
  AND longitude BETWEEN -85 AND -65 AND latitude BETWEEN 30 AND 50
"""

FACILITY_FUEL_MIX_SQL = LOCATED_SQL + """
, m AS (SELECT *, count(*) OVER (PARTITION BY date, facility_id, primary_fuel_type) AS n
        FROM located WHERE date IN (DATE '2022-08-01', DATE '2000-08-01'))
SELECT date, facility_id, unit_id, primary_fuel_type,
       CASE WHEN primary_fuel_type IS NOT NULL THEN n END AS fuel_units,
       gross_load_mwh * 0.001 AS load_thousands, longitude, latitude
FROM m WHERE state = 'VA'
"""

EMISSIONS_LOCATE_SQL = LOCATED_SQL + """
SELECT *, CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
               THEN {'x': longitude, 'y': latitude} END AS point
FROM located
"""

FACILITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25,
       quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max,
       (SELECT count(DISTINCT state) FROM facility_years) AS distinct_states
FROM facility_years"""
    for c in ("facility_id", "year", "latitude", "longitude"))

FUEL_MIX_TREND_SQL = """
WITH fuels AS (
    SELECT state, year, primary_fuel_type, count(DISTINCT (facility_id, unit_id)) AS units,
           sum(gross_load_mwh) AS gross_load_mwh, sum(co2_mass_short_tons) AS co2_mass_short_tons
    FROM (SELECT DISTINCT * FROM unit_emissions) GROUP BY ALL)
SELECT state, year, primary_fuel_type, units, gross_load_mwh,
       gross_load_mwh / nullif(sum(gross_load_mwh) OVER (PARTITION BY state, year), 0) AS load_share,
       co2_mass_short_tons
FROM fuels
"""

UNIT_YEAR_COVERAGE_SQL = """
WITH e AS (SELECT facility_id, unit_id, year, state, count(*) AS months,
                  sum(gross_load_mwh) AS gross_load_mwh
           FROM (SELECT DISTINCT * FROM unit_emissions) GROUP BY ALL),
     f AS (SELECT DISTINCT facility_id, unit_id, year, state, TRUE AS listed FROM facility_years)
SELECT facility_id, unit_id, year, state,
       CASE WHEN months IS NULL THEN 'right_only' WHEN listed IS NULL THEN 'left_only'
            ELSE 'both' END AS merge,
       coalesce(months, 0) AS months, gross_load_mwh
FROM e FULL JOIN f USING (facility_id, unit_id, year, state)
"""


def _export_records(spark, folder: str) -> DataFrame:
    files = read_table(spark, folder, "emission_exports")
    return csv_records(files, "file_name", "content").persist()


def emission_exports_load_job(spark, folder: str) -> DataFrame:
    path = scratch_path(spark, "emission_exports")
    save_exports(_export_records(spark, folder), path)
    return spark.read.parquet(f"{path}/records")


def emission_exports_misfits_job(spark, folder: str) -> DataFrame:
    return column_misfits(_export_records(spark, folder), "file_name")
