"""Epidemic rates: case, death and vaccination reports by location and day.

Counts arrive as text; they are read as integers after trimming, and blank or non-integer text
becomes null. A location-day reported twice as identical rows counts once. Countries are the rows
with a continent; rows without one are aggregates (continents, income groups, the world).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import int_from_text
from tablewright.operators.ordering import rank_rows
from tablewright.operators.windows import running_sum
from tablewright.sources.tables import read_table

TEXT_COUNTS = ["total_cases", "total_deaths", "new_deaths"]


def _pct(num, den):
    """num / den x 100 as a double; null when either is null or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double") * 100.0)


def typed_cases(cases: DataFrame) -> DataFrame:
    """Case reports with repeats removed and text counts as integers.

    Repeats are whole-row copies, so the continent can join the de-duplication key; filters on
    location, date and continent then reach the Parquet scan.
    """
    deduped = cases.dropDuplicates(["location", "date", "continent"])
    return deduped.withColumns({c: int_from_text(c) for c in TEXT_COUNTS})


def countries(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("continent").isNotNull())


def country_case_series(cases: DataFrame) -> DataFrame:
    """Countries' daily cases, deaths and population with counts stored as integers."""
    return countries(typed_cases(cases)).select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population")


def fatality_rate_by_date(cases: DataFrame, pattern: str = "states") -> DataFrame:
    """Deaths as a percentage of cases by date, for countries whose name contains ``pattern``
    (case not mattering)."""
    rows = countries(typed_cases(cases)).where(
        F.lower(F.col("location")).contains(pattern.lower()))
    return rows.select("location", "date", "total_cases", "total_deaths",
                       _pct(F.col("total_deaths"), F.col("total_cases")).alias("death_percentage"))


def infection_rate_by_date(cases: DataFrame) -> DataFrame:
    """Cases as a percentage of population by date, for every location including aggregates."""
    return typed_cases(cases).select(
        "location", "date", "population",
        _pct(F.col("total_cases"), F.col("population")).alias("percent_infected"))


def peak_infection_by_location(cases: DataFrame) -> DataFrame:
    """Highest case count and infected share per (location, population), ranked by share."""
    peaks = typed_cases(cases).groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_cases"))
    peaks = peaks.withColumn("percent_infected",
                             _pct(F.col("highest_cases"), F.col("population")))
    ranked = rank_rows(peaks, [F.col("percent_infected").desc_nulls_last(), F.col("location"),
                               F.col("population").asc_nulls_first()])
    return ranked.select("rank", "location", "population", "highest_cases", "percent_infected")


def death_toll_by_country(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per country, ranked (a raw count, not per head)."""
    tolls = countries(typed_cases(cases)).groupBy("location").agg(
        F.max("total_deaths").alias("total_death_count"))
    return rank_rows(tolls, [F.col("total_death_count").desc_nulls_last(), F.col("location")])


def death_toll_by_continent(cases: DataFrame) -> DataFrame:
    """Per continent, the worst toll of any of its countries (not a sum), ranked."""
    tolls = countries(typed_cases(cases)).groupBy("continent").agg(
        F.max("total_deaths").alias("total_death_count"))
    return rank_rows(tolls, [F.col("total_death_count").desc_nulls_last(), F.col("continent")])


def global_case_totals(cases: DataFrame) -> DataFrame:
    """Summed new cases and new deaths over all countries and days, and their ratio."""
    rows = countries(typed_cases(cases))
    totals = rows.agg(F.sum("new_cases").alias("total_cases"),
                      F.sum("new_deaths").alias("total_deaths"))
    return totals.select("total_cases", "total_deaths",
                         _pct(F.col("total_deaths"), F.col("total_cases")).alias(
                             "death_percentage"))


def rolling_doses(cases: DataFrame, doses: DataFrame, countries_only: bool) -> DataFrame:
    """Running vaccination doses per location by date and their share of the population.

    Cases and doses are joined on exact location and date; the running total is split by month
    so a location with most of the rows still spreads over many window tasks.
    """
    typed = typed_cases(cases)
    if countries_only:
        typed = countries(typed)
    dose_rows = doses.dropDuplicates(["location", "date"]).select(
        "location", "date", int_from_text("new_vaccinations").alias("new_vaccinations"))
    joined = typed.select("continent", "location", "date", "population").join(
        dose_rows, ["location", "date"])
    running = running_sum(joined, ["location"], "date", "new_vaccinations", "rolling_doses",
                          bucket=F.trunc("date", "month"))
    return running.select(
        "continent", "location", "date", "population", "new_vaccinations", "rolling_doses",
        _pct(F.col("rolling_doses"), F.col("population")).alias("percent_vaccinated"))


def rolling_doses_countries(cases: DataFrame, doses: DataFrame,
                            view_name: str = "percent_population_vaccinated") -> DataFrame:
    """Countries' running doses, published as the temporary view ``view_name``."""
    out = rolling_doses(cases, doses, countries_only=True)
    out.createOrReplaceTempView(view_name)
    return out


def monthly_deaths_and_doses(cases: DataFrame, doses: DataFrame) -> DataFrame:
    """Per country and month: new cases and deaths, deaths per case, and the vaccinated share.

    The share is the last one known by the end of the month, so months without dose reports keep it.
    """
    month = F.trunc("date", "month").alias("month")
    monthly = countries(typed_cases(cases)).groupBy("location", month).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    shares = rolling_doses(cases, doses, countries_only=True).where(
        "percent_vaccinated is not null").groupBy("location", month).agg(
        F.max_by("percent_vaccinated", "date").alias("share"))
    # One row per month is left, so a location's window is short.
    known = F.last("share", ignorenulls=True).over(Window.partitionBy("location").orderBy("month"))
    fatality = F.when(F.col("new_cases") > 0, F.col("new_deaths") / F.col("new_cases") * 100)
    return monthly.join(shares, ["location", "month"], "left").select(
        "location", "month", "new_cases", "new_deaths", fatality.alias("fatality_pct"),
        known.alias("percent_vaccinated"))


def rolling_doses_table(cases: DataFrame, doses: DataFrame, path: str) -> DataFrame:
    """Every location's running doses stored as a typed table at ``path`` (replacing it).

    Population, doses and running doses are whole decimals (population rounded half away from
    zero) and the date is a timestamp at midnight.
    """
    out = rolling_doses(cases, doses, countries_only=False)
    pop = F.round(F.col("population"), 0).cast("decimal(18,0)")
    typed = out.select(
        "continent", "location",
        F.col("date").cast("timestamp_ntz").alias("date"),
        pop.alias("population"),
        F.col("new_vaccinations").cast("decimal(18,0)").alias("new_vaccinations"),
        F.col("rolling_doses").cast("decimal(18,0)").alias("rolling_doses"),
        _pct(F.col("rolling_doses"), pop).alias("percent_vaccinated"))
    typed.write.mode("overwrite").parquet(path)
    return out.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (case_reports, dose_reports)
# ---------------------------------------------------------------------------------------------

def country_case_series_job(spark, folder: str) -> DataFrame:
    return country_case_series(read_table(spark, folder, "case_reports"))


def fatality_rate_by_date_job(spark, folder: str) -> DataFrame:
    return fatality_rate_by_date(read_table(spark, folder, "case_reports"))


def infection_rate_by_date_job(spark, folder: str) -> DataFrame:
    return infection_rate_by_date(read_table(spark, folder, "case_reports"))


def peak_infection_by_location_job(spark, folder: str) -> DataFrame:
    return peak_infection_by_location(read_table(spark, folder, "case_reports"))


def death_toll_by_country_job(spark, folder: str) -> DataFrame:
    return death_toll_by_country(read_table(spark, folder, "case_reports"))


def death_toll_by_continent_job(spark, folder: str) -> DataFrame:
    return death_toll_by_continent(read_table(spark, folder, "case_reports"))


def global_case_totals_job(spark, folder: str) -> DataFrame:
    return global_case_totals(read_table(spark, folder, "case_reports"))


def rolling_doses_countries_job(spark, folder: str) -> DataFrame:
    return rolling_doses_countries(read_table(spark, folder, "case_reports"),
                                   read_table(spark, folder, "dose_reports"))


def monthly_deaths_and_doses_job(spark, folder: str) -> DataFrame:
    return monthly_deaths_and_doses(read_table(spark, folder, "case_reports"),
                                    read_table(spark, folder, "dose_reports"))


def rolling_doses_all_locations_job(spark, folder: str) -> DataFrame:
    from tablewright.session import scratch_path
    return rolling_doses_table(read_table(spark, folder, "case_reports"),
                               read_table(spark, folder, "dose_reports"),
                               scratch_path(spark, "rolling_doses"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the stored tables
# ---------------------------------------------------------------------------------------------

TYPED_CASES_SQL = """
WITH typed AS (
    SELECT DISTINCT ON (location, date) iso_code, continent, location, date, population,
           TRY_CAST(trim(total_cases) AS BIGINT) AS total_cases, new_cases,
           TRY_CAST(trim(total_deaths) AS BIGINT) AS total_deaths,
           TRY_CAST(trim(new_deaths) AS BIGINT) AS new_deaths
    FROM case_reports),
countries AS (SELECT * FROM typed WHERE continent IS NOT NULL)
"""

COUNTRY_CASE_SERIES_SQL = TYPED_CASES_SQL + """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM countries
"""

FATALITY_RATE_BY_DATE_SQL = TYPED_CASES_SQL + """
SELECT location, date, total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths::DOUBLE / total_cases * 100 END
           AS death_percentage
FROM countries WHERE contains(lower(location), 'states')
"""

INFECTION_RATE_BY_DATE_SQL = TYPED_CASES_SQL + """
SELECT location, date, population,
       CASE WHEN population <> 0 THEN total_cases::DOUBLE / population * 100 END
           AS percent_infected
FROM typed
"""

PEAK_INFECTION_BY_LOCATION_SQL = TYPED_CASES_SQL + """
, p AS (SELECT location, population, max(total_cases) AS highest_cases FROM typed
        GROUP BY location, population),
  q AS (SELECT *, CASE WHEN population <> 0 THEN highest_cases::DOUBLE / population * 100 END
                  AS percent_infected FROM p)
SELECT row_number() OVER (ORDER BY percent_infected DESC NULLS LAST, location,
                          population ASC NULLS FIRST) AS rank,
       location, population, highest_cases, percent_infected
FROM q
"""

DEATH_TOLL_BY_COUNTRY_SQL = TYPED_CASES_SQL + """
, t AS (SELECT location, max(total_deaths) AS total_death_count FROM countries
        GROUP BY location)
SELECT row_number() OVER (ORDER BY total_death_count DESC NULLS LAST, location) AS rank,
       location, total_death_count FROM t
"""

DEATH_TOLL_BY_CONTINENT_SQL = TYPED_CASES_SQL + """
, t AS (SELECT continent, max(total_deaths) AS total_death_count FROM countries
        GROUP BY continent)
SELECT row_number() OVER (ORDER BY total_death_count DESC NULLS LAST, continent) AS rank,
       continent, total_death_count FROM t
"""

GLOBAL_CASE_TOTALS_SQL = TYPED_CASES_SQL + """
, t AS (SELECT sum(new_cases) AS total_cases, CAST(sum(new_deaths) AS BIGINT) AS total_deaths
        FROM countries)
SELECT total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths / total_cases * 100 END AS death_percentage
FROM t
"""

ROLLING_DOSES_COUNTRIES_SQL = TYPED_CASES_SQL + """
, d AS (SELECT DISTINCT ON (location, date) location, date,
               TRY_CAST(trim(new_vaccinations) AS BIGINT) AS new_vaccinations
        FROM dose_reports),
  j AS (SELECT c.continent, c.location, c.date, c.population, d.new_vaccinations,
               CAST(sum(d.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date)
                    AS BIGINT) AS rolling_doses
        FROM countries c JOIN d ON c.location = d.location AND c.date = d.date)
SELECT *, CASE WHEN population <> 0 THEN rolling_doses::DOUBLE / population * 100 END
              AS percent_vaccinated
FROM j
"""

MONTHLY_DEATHS_AND_DOSES_SQL = f"""
WITH rolling AS ({ROLLING_DOSES_COUNTRIES_SQL}),
monthly AS (
    SELECT location, date_trunc('month', date)::DATE AS month, sum(new_cases) AS new_cases,
           sum(new_deaths)::BIGINT AS new_deaths
    FROM ({TYPED_CASES_SQL} SELECT * FROM countries) GROUP BY ALL)
SELECT location, month, new_cases, new_deaths,
       CASE WHEN new_cases > 0 THEN new_deaths / new_cases * 100 END AS fatality_pct,
       (SELECT arg_max(percent_vaccinated, date) FROM rolling r
        WHERE r.location = m.location AND r.date < m.month + INTERVAL 1 MONTH
          AND percent_vaccinated IS NOT NULL) AS percent_vaccinated
FROM monthly m
"""

ROLLING_DOSES_ALL_LOCATIONS_SQL = TYPED_CASES_SQL + """
, d AS (SELECT DISTINCT ON (location, date) location, date,
               TRY_CAST(trim(new_vaccinations) AS BIGINT) AS new_vaccinations
        FROM dose_reports),
  j AS (SELECT c.continent, c.location, c.date, round(c.population)::DECIMAL(18, 0) AS population,
               d.new_vaccinations,
               sum(d.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date)
                   AS rolling_doses
        FROM typed c JOIN d ON c.location = d.location AND c.date = d.date)
SELECT continent, location, date::TIMESTAMP AS date, population,
       new_vaccinations::DECIMAL(18, 0) AS new_vaccinations,
       rolling_doses::DECIMAL(18, 0) AS rolling_doses,
       CASE WHEN population <> 0 THEN rolling_doses::DOUBLE / population::DOUBLE * 100 END
           AS percent_vaccinated
FROM j
"""
