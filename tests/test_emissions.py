"""Emissions: locating unit rows, audits and per-state views."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_as_sql
from tablewright.plans import emissions
from tablewright.sources.tables import read_table

EMIS = ("state string, facility_name string, facility_id bigint, unit_id string, year int, "
        "month int, operating_time double, gross_load_mwh double, so2_mass_short_tons double, "
        "co2_mass_short_tons double, nox_mass_short_tons double, heat_input_mmbtu double, "
        "primary_fuel_type string, unit_type string")
FAC = ("facility_id bigint, facility_name string, unit_id string, state string, county string, "
       "year int, latitude double, longitude double, owner_operator string, "
       "primary_fuel_type string")


def test_two_units_of_one_fuel_count_two(spark):
    # Invented facilities for the test.
    e = spark.createDataFrame([
        ("VA", "F", 1, "1", 2022, 8, 1.0, 1000.0, 1.0, 1.0, 1.0, 1.0, "Coal", "T"),
        ("VA", "F", 1, "2", 2022, 8, 1.0, 2000.0, 1.0, 1.0, 1.0, 1.0, "Coal", "T"),
        ("VA", "F", 1, "2", 2022, 8, 1.0, 2000.0, 1.0, 1.0, 1.0, 1.0, "Coal", "T"),
        ("VA", "F", 1, "3", 2022, 8, 1.0, 500.0, 1.0, 1.0, 1.0, 1.0, None, "T"),
    ], EMIS)
    f = spark.createDataFrame([(1, "F", "1", "VA", "A", 2022, 37.0, -78.0, None, "Coal"),
                               (1, "F", "2", "VA", "B", 2022, 37.1, -78.1, None, "Coal")], FAC)
    located = emissions.locate_emissions(e, f)
    assert located.count() == 3
    merge = {r.merge: r.rows for r in emissions.facility_match_audit(located).collect()}
    assert merge == {"both": 2, "left_only": 1, "right_only": 0}
    mix = {r.unit_id: (r.fuel_units, r.load_thousands)
           for r in emissions.facility_fuel_mix(located).collect()}
    assert mix == {"1": (2, 1.0), "2": (2, 2.0), "3": (None, 0.5)}
    point = located.where(F.col("unit_id") == "1").collect()[0].point
    assert (point.x, point.y) == (-78.0, 37.0)


SQL = [
    (emissions.facility_match_audit, emissions.FACILITY_MATCH_AUDIT_SQL),
    (emissions.units_per_state, emissions.UNITS_PER_STATE_SQL),
    (emissions.regional_snapshot, emissions.REGIONAL_SNAPSHOT_SQL),
    (emissions.facility_fuel_mix, emissions.FACILITY_FUEL_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
def test_matches_reference_sql(spark, sf001, job, sql):
    located = emissions.locate_emissions(read_table(spark, sf001, "unit_emissions"),
                                         read_table(spark, sf001, "facility_years"))
    assert_same_as_sql(job(located), sf001, sql)


def test_merge_check_and_null_profile_laws(spark, odd_dir):
    raw = read_table(spark, odd_dir, "unit_emissions")
    located = emissions.locate_emissions(raw, read_table(spark, odd_dir, "facility_years"))
    check = emissions.emissions_merge_check(emissions.emission_rows(raw), located).collect()
    assert len(check) == 5 * 8 and all(r.equal for r in check)
    prof = emissions.null_profile(raw).collect()
    n = raw.count()
    assert [r.column_name for r in prof] == raw.columns
    assert all(r.non_null + r.nulls == n for r in prof)


def test_facility_profile(spark, odd_dir):
    fac = read_table(spark, odd_dir, "facility_years")
    prof = {r.column_name: r for r in emissions.facility_profile(fac).collect()}
    assert set(prof) == {"facility_id", "year", "latitude", "longitude"}
    lat = [r.latitude for r in fac.collect() if r.latitude is not None]
    assert prof["latitude"]["count"] == len(lat)
    assert prof["latitude"].max == max(lat)
    states = {r.state for r in fac.collect() if r.state is not None}
    assert prof["year"].distinct_states == len(states)


def test_locate_and_profile_match_reference_sql(spark, sf001):
    located = emissions.locate_emissions(read_table(spark, sf001, "unit_emissions"),
                                         read_table(spark, sf001, "facility_years"))
    assert_same_as_sql(located, sf001, emissions.EMISSIONS_LOCATE_SQL)
    assert_same_as_sql(emissions.facility_profile(read_table(spark, sf001, "facility_years")),
                       sf001, emissions.FACILITY_PROFILE_SQL)


def test_unit_year_coverage_agrees_with_sql(spark, sf001):
    assert_same_as_sql(emissions.unit_year_coverage_job(spark, sf001), sf001,
                       emissions.UNIT_YEAR_COVERAGE_SQL)


def test_fuel_mix_trend_matches_reference_sql(spark, sf001):
    assert_same_as_sql(emissions.fuel_mix_trend(read_table(spark, sf001, "unit_emissions")), sf001,
                       emissions.FUEL_MIX_TREND_SQL)
