"""Property-sale cleaning on hand-made sales and against DuckDB reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_as_sql
from tablewright.plans import housing
from tablewright.sources.tables import read_table

SALES = ("unique_id bigint, parcel_id string, land_use string, property_address string, "
         "sale_date timestamp_ntz, sale_price double, legal_reference string, "
         "sold_as_vacant string, owner_name string, owner_address string, acreage double, "
         "tax_district string, land_value bigint, building_value bigint, total_value bigint, "
         "year_built int, bedrooms int, full_bath int, half_bath int")


def sale(uid, parcel, address, price=100.0, ref="R1", vacant="N", owner=None):
    return (uid, parcel, "HOME", address, dt.datetime(2016, 1, 1), price, ref, vacant, None,
            owner, None, "D1", None, None, None, None, None, None, None)


def test_fill_from_siblings_then_deduplicate(spark):
    # Invented parcels and addresses for the test.
    rows = [sale(1, "P1", None, price=1.0), sale(2, "P1", "A, TOWN", price=2.0),
            sale(3, "P1", "B, TOWN", price=3.0),
            sale(10, "P2", None, ref="R9", vacant="Y", owner="1 N. Elm St, Dover, TN"),
            sale(11, "P2", "C, CITY", ref="R9", vacant="Yes")]
    sales = spark.createDataFrame(rows, SALES)
    clean = {r.unique_id: r for r in housing.clean_housing(sales).collect()}
    assert clean[1].property_split_address == "A"
    assert clean[1].property_split_city == " TOWN"
    assert clean[3].property_split_address == "B"
    # Sales 10 and 11 are equal once 10 takes 11's address: the lower id survives.
    assert 10 in clean and 11 not in clean
    assert clean[10].sold_as_vacant == "Yes"
    assert clean[10].owner_split_address == " Elm St"
    dups = [tuple(r) for r in housing.duplicate_sales(sales).collect()]
    assert dups == [(11, 10, 2)]
    donors = sorted(tuple(r) for r in housing.parcel_address_donors(sales).collect())
    assert donors == [(1, "P1", 2, "A, TOWN", "A, TOWN"), (1, "P1", 3, "B, TOWN", "B, TOWN"),
                      (10, "P2", 11, "C, CITY", "C, CITY")]


def test_vacant_flag_counts_null_group_counts_zero(spark):
    rows = [sale(1, "P", "a", vacant="Y"), sale(2, "P", "a", vacant="Y"),
            sale(3, "P", "a", vacant=None), sale(4, "P", "a", vacant="No")]
    out = [tuple(r) for r in housing.vacant_flag_counts(
        spark.createDataFrame(rows, SALES)).orderBy("rank").collect()]
    assert out == [(1, None, 0), (2, "No", 1), (3, "Y", 2)]


SQL = [
    (housing.duplicate_sales, housing.HOUSING_DUPLICATE_SALES_SQL),
    (housing.parcel_address_donors, housing.PARCEL_ADDRESS_DONORS_SQL),
    (housing.vacant_flag_counts, housing.VACANT_FLAG_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_as_sql(job(read_table(spark, sf001, "parcel_sales")), sf001, sql)


def test_clean_keeps_one_row_per_group(spark, sf001, tmp_path):
    sales = read_table(spark, sf001, "parcel_sales")
    out = housing.publish_clean_housing(sales, str(tmp_path / "clean"))
    removed = housing.duplicate_sales(sales).count()
    assert out.count() == sales.count() - removed
    assert out.select("unique_id").distinct().count() == out.count()


def test_clean_matches_reference_sql(spark, sf001):
    assert_same_as_sql(housing.clean_housing(read_table(spark, sf001, "parcel_sales")), sf001,
                       housing.HOUSING_CLEAN_SQL)


def test_resale_price_changes_match_reference_sql(spark, sf001):
    cleaned = housing.clean_housing(read_table(spark, sf001, "parcel_sales"))
    changes = housing.resale_price_changes(cleaned)
    assert_same_as_sql(changes, sf001, housing.RESALE_PRICE_CHANGES_SQL)
    assert changes.count() == cleaned.count() - cleaned.select("parcel_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_assessment_ratios_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_as_sql(housing.assessment_ratio_study_job(spark, folder), folder,
                       housing.ASSESSMENT_RATIO_STUDY_SQL)


def test_assessment_ratios_of_two_sales(spark):
    # Invented sales; those without a price, value or finite price don't count.
    sales = spark.createDataFrame(
        [(1, "HOME", 50, 100.0), (2, "HOME", 300, 300.0), (3, "HOME", 5, 0.0), (4, "HOME", 0, 5.0),
         (5, "HOME", 5, float("inf")), (6, "HOME", 5, float("nan")), (7, None, 7, 7.0)],
        "unique_id long, land_use string, total_value long, sale_price double").withColumn(
        "sale_date_converted", F.lit("2015-06-30").cast("date"))
    none, home = housing.assessment_ratios(sales).orderBy("land_use").collect()
    assert tuple(none) == (None, 2015, 1, 1.0, 1.0, 0.0, 1.0)
    assert tuple(home) == ("HOME", 2015, 2, 0.75, 0.875, pytest.approx(100 / 3),
                           pytest.approx(6 / 7))
