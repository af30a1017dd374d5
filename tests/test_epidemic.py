"""Epidemic rates: hand-made reports and the DuckDB reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_as_sql
from tablewright.plans import epidemic
from tablewright.sources.tables import read_table

CASES = ("iso_code string, continent string, location string, date date, population double, "
         "total_cases string, new_cases double, total_deaths string, new_deaths string")


def d(day):
    return dt.date(2021, 1, day)


def test_fatality_rate_and_repeats(spark):
    # Made-up counts for the test; the place names only exercise the name pattern.
    rows = [("USA", "North America", "United States", d(1), 1000.0, "200", 5.0, " 5 ", "1"),
            ("USA", "North America", "United States", d(1), 1000.0, "200", 5.0, " 5 ", "1"),
            ("USA", "North America", "United States", d(2), 1000.0, "0", None, "0", ""),
            ("OWID", None, "North America States", d(1), 5000.0, "10", 1.0, "1", "1"),
            ("FRA", "Europe", "France", d(1), 0.0, "12.5", 2.0, None, None)]
    cases = spark.createDataFrame(rows, CASES)
    out = {r.date: r for r in epidemic.fatality_rate_by_date(cases).collect()}
    assert set(out) == {d(1), d(2)}
    assert out[d(1)].death_percentage == 2.5
    assert out[d(2)].death_percentage is None
    series = epidemic.country_case_series(cases).collect()
    assert len(series) == 3
    france = [r for r in series if r.location == "France"][0]
    assert france.total_cases is None
    infection = {(r.location, r.date): r.percent_infected
                 for r in epidemic.infection_rate_by_date(cases).collect()}
    assert infection[("France", d(1))] is None
    assert infection[("North America States", d(1))] == pytest.approx(0.2)
    totals = epidemic.global_case_totals(cases).collect()[0]
    assert (totals.total_cases, totals.total_deaths) == (7.0, 1)


def test_running_doses_follow_the_worked_example(spark):
    cases = spark.createDataFrame(
        [("X", "Asia", "Xland", d(i), 100.0, "1", 1.0, "0", "0") for i in range(1, 5)], CASES)
    doses = spark.createDataFrame(
        [("X", "Xland", d(1), None, None), ("X", "Xland", d(2), "1", None),
         ("X", "Xland", d(3), "2", None), ("X", "Xland", d(4), None, None)],
        "iso_code string, location string, date date, new_vaccinations string, "
        "total_vaccinations string")
    out = epidemic.rolling_doses(cases, doses, countries_only=True).orderBy("date").collect()
    assert [r.rolling_doses for r in out] == [None, 1, 3, 3]
    assert out[2].percent_vaccinated == 3.0


SQL = [
    (epidemic.country_case_series, epidemic.COUNTRY_CASE_SERIES_SQL),
    (epidemic.fatality_rate_by_date, epidemic.FATALITY_RATE_BY_DATE_SQL),
    (epidemic.infection_rate_by_date, epidemic.INFECTION_RATE_BY_DATE_SQL),
    (epidemic.peak_infection_by_location, epidemic.PEAK_INFECTION_BY_LOCATION_SQL),
    (epidemic.death_toll_by_country, epidemic.DEATH_TOLL_BY_COUNTRY_SQL),
    (epidemic.death_toll_by_continent, epidemic.DEATH_TOLL_BY_CONTINENT_SQL),
    (epidemic.global_case_totals, epidemic.GLOBAL_CASE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_as_sql(job(read_table(spark, sf001, "case_reports")), sf001, sql)


def test_rolling_doses_match_reference_sql(spark, sf001):
    out = epidemic.rolling_doses_countries(read_table(spark, sf001, "case_reports"),
                                           read_table(spark, sf001, "dose_reports"))
    assert_same_as_sql(out, sf001, epidemic.ROLLING_DOSES_COUNTRIES_SQL)
    assert spark.table("percent_population_vaccinated").count() == out.count()


def test_typed_table_is_stored_with_decimal_columns(spark, sf001, tmp_path):
    out = epidemic.rolling_doses_table(read_table(spark, sf001, "case_reports"),
                                       read_table(spark, sf001, "dose_reports"),
                                       str(tmp_path / "doses"))
    types = dict(out.dtypes)
    assert types["population"] == "decimal(18,0)"
    assert types["rolling_doses"] == "decimal(18,0)"
    assert types["date"] == "timestamp_ntz"


def test_typed_table_matches_reference_sql(spark, sf001, tmp_path):
    out = epidemic.rolling_doses_table(read_table(spark, sf001, "case_reports"),
                                       read_table(spark, sf001, "dose_reports"),
                                       str(tmp_path / "doses_sql"))
    assert_same_as_sql(out, sf001, epidemic.ROLLING_DOSES_ALL_LOCATIONS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_monthly_deaths_and_doses_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_as_sql(epidemic.monthly_deaths_and_doses_job(spark, folder), folder,
                       epidemic.MONTHLY_DEATHS_AND_DOSES_SQL)


def test_months_without_doses_keep_the_last_known_share(spark):
    # Invented reports of one country.
    cases = spark.createDataFrame(
        [("Asia", "Oz", f"2021-0{month}-{day}", 100.0, new, "1", "1", "1")
         for month, day, new in [(1, 10, 4.0), (2, 10, None), (2, 20, -2.0), (3, 10, None)]],
        "continent string, location string, date string, population double, new_cases double, "
        "total_cases string, total_deaths string, new_deaths string").withColumn(
        "date", F.to_date("date"))
    doses = spark.createDataFrame([("Oz", "2021-02-10", "30"), ("Oz", "2021-02-20", None)],
                                  "location string, date string, new_vaccinations string")
    doses = doses.withColumn("date", F.to_date("date"))
    rows = epidemic.monthly_deaths_and_doses(cases, doses).orderBy("month").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (4.0, 1, 25.0, None), (-2.0, 2, None, 30.0), (None, 1, None, 30.0)]
