"""Customer retention and product pairs, by worked examples and reference SQL."""

from datetime import date, datetime

import pytest

from helpers import assert_same_as_sql
from tablewright.plans import shopping

SCHEMA = "first string, last string, address string, zip string, invoice_ts timestamp, prod_id long"


def purchases(spark, rows):
    """Accepted feed rows of (customer, day, product); the customers are made up for the test."""
    return spark.createDataFrame([(who, "Doe", "1 Elm St", "00001", datetime.fromisoformat(day), product)
                                  for who, day, product in rows], SCHEMA)


def test_months_without_returning_customers_are_listed(spark):
    rows = purchases(spark, [("Ann", "2020-03-01", 1), ("Ann", "2019-12-31", 1), ("Bob", "2019-12-02", 1),
                             ("Bob", "2019-12-02", 2), ("Cid", "2020-02-29", 3)])
    got = {(r.cohort, r.months_since): (r.customers, r.active, r.retention)
           for r in shopping.customer_retention(rows).collect()}
    won, later = date(2019, 12, 1), date(2020, 2, 1)
    assert got == {(won, 0): (2, 2, 1.0), (won, 1): (2, 0, 0.0), (won, 2): (2, 0, 0.0),
                   (won, 3): (2, 1, 0.5), (later, 0): (1, 1, 1.0), (later, 1): (1, 0, 0.0)}


def test_pairs_count_invoices_not_lines(spark):
    rows = purchases(spark, [("Ann", "2020-01-01", 2), ("Ann", "2020-01-01", 1), ("Ann", "2020-01-01", 1),
                             ("Bob", "2020-01-01", 1), ("Bob", "2020-01-01", 2), ("Cid", "2020-01-01", 1),
                             ("Dee", "2020-01-01", 3)])
    row, = shopping.product_pairs(rows).collect()
    assert tuple(row)[:5] == (1, 2, 2, 3, 2)
    assert row.lift == pytest.approx(4 / 3)


def test_no_purchases_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shopping.customer_retention(empty).collect() == []
    assert shopping.product_pairs(empty).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (shopping.customer_retention_job, shopping.CUSTOMER_RETENTION_SQL),
    (shopping.product_pairs_job, shopping.PRODUCT_PAIRS_SQL)])
def test_matches_reference_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, folder), folder, sql)
