"""Retail store rules on hand-made feeds, and the reports against DuckDB reference SQL."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_as_sql
from tablewright.plans import retail
from tablewright.sources.tables import read_tables

FEED = ("source_file string, line_no bigint, date timestamp_ntz, first string, last string, "
        "address string, city string, state_id string, zip string, prod_id bigint, "
        "prod_desc string, unit_price bigint, qty bigint, total bigint")


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture
def masters(spark):
    states = spark.createDataFrame([("MA", "Massachusetts"), ("NY", "New York")],
                                   "state_id string, state string")
    zips = spark.createDataFrame([("02134",), ("10001",)], "zip string")
    products = spark.createDataFrame([(1, "Hammer", 1099), (2, "Nails", 500), (3, "Tack", 99)],
                                     "prod_id bigint, prod_desc string, unit_price bigint")
    return states, zips, products


def line(file, no, when, first, state, zip_, pid, desc, price, qty, last="Lee",
         address="1 Elm", city="Boston"):
    return (file, no, ts(when), first, last, address, city, state, zip_, pid, desc, price, qty,
            None)


def test_statuses_ids_and_first_row_wins(spark, masters, tmp_path):
    jan, feb = "Sales_201501_000.csv", "Sales_201502_000.csv"
    # Invented customers and addresses for the test.
    rows = [
        line(jan, 2, "2015-01-05 10:00:00", "Ann", "MA", "02134", 1, "Hammer", 1099, 2),
        line(jan, 3, "2015-01-05 10:00:00", "Ann", "MA", "02134", 1, "Hammer", 1099, 5),
        line(jan, 4, "2015-01-05 11:00:00", "Cy", "XX", "02134", 1, "Hammer", 1099, 1),
        line(jan, 5, "2015-01-05 12:00:00", "Di", "MA", "2134", 1, "Hammer", 1099, 1),
        line(jan, 6, "2015-01-05 13:00:00", "Ed", "MA", "02134", 1, "Hammer", 999, 1),
        line(jan, 7, "2015-01-05 14:00:00", None, "MA", "02134", 1, "Hammer", 1099, 1),
        line(jan, 8, "2015-01-06 09:00:00", "Bob", "NY", "10001", 2, "Nails", 500, 2,
             address="2 Oak", city="New York"),
        line(feb, 2, "2015-02-01 08:00:00", "Ann", "MA", "02134", 2, "Nails", 500, 1),
    ]
    feed = spark.createDataFrame(rows, FEED)
    out = retail.normalize_sales(feed, *masters, out_path=str(tmp_path / "store"))
    got = {(r.source_file, r.line_no): (r.status, r.cust_id, r.invoice_id) for r in out.collect()}
    assert got == {
        (jan, 2): ("loaded", 1, 1), (jan, 3): ("ignored_repeat", 1, 1),
        (jan, 4): ("unknown_state", None, None), (jan, 5): ("unknown_zip", None, None),
        (jan, 6): ("bad_product", None, None), (jan, 7): ("missing_value", None, None),
        (jan, 8): ("loaded", 2, 2), (feb, 2): ("loaded", 1, 3),
    }
    detail = spark.read.parquet(str(tmp_path / "store" / "invoice_detail"))
    assert sorted(map(tuple, detail.collect())) == [(1, 1, 2), (2, 2, 2), (3, 2, 1)]
    zips = {r.zip: (r.city, r.state_id) for r in
            spark.read.parquet(str(tmp_path / "store" / "zip")).collect()}
    assert zips == {"02134": ("Boston", "MA"), "10001": ("New York", "NY")}
    rejected = spark.read.parquet(str(tmp_path / "store" / "rejected"))
    assert rejected.count() == 4


def test_whole_dollars_before_ratios_and_worst_month_tie(spark, masters):
    rows = [
        line("Sales_201501_000.csv", 2, "2015-01-03 10:00:00", "Ann", "MA", "02134", 3, "Tack",
             99, 1),
        line("Sales_201501_000.csv", 3, "2015-01-04 10:00:00", "Ann", "MA", "02134", 2, "Nails",
             500, 2),
        line("Sales_201502_000.csv", 2, "2015-02-03 10:00:00", "Ann", "MA", "02134", 2, "Nails",
             500, 2),
        line("Sales_201502_000.csv", 3, "2015-02-03 11:00:00", "Ann", "MA", "02134", 3, "Tack",
             99, 1),
    ]
    feed = spark.createDataFrame(rows, FEED)
    lines = retail.kept_lines(feed, *masters)
    kpis = {(r.year, r.month): r for r in retail.monthly_kpis(lines).collect()}
    jan = kpis[(2015, 1)]
    assert (jan.sales, jan.num_invoices, jan.num_customers) == (10, 2, 1)
    assert jan.sales_per_invoice == 5.0
    worst = retail.worst_month_per_year(lines).collect()
    assert [tuple(r) for r in worst] == [(2015, 1, 10)]


def test_weakest_state_needs_sales_last_month(spark, masters):
    rows = [
        line("Sales_201501_000.csv", 2, "2015-01-03 10:00:00", "Ann", "MA", "02134", 1, "Hammer",
             1099, 1),
        line("Sales_201502_000.csv", 2, "2015-02-03 10:00:00", "Bob", "NY", "10001", 2, "Nails",
             500, 9, city="New York"),
        line("Sales_201502_000.csv", 3, "2015-02-04 10:00:00", "Cy", "NY", "10001", 3, "Tack",
             99, 1, city="New York"),
    ]
    feed = spark.createDataFrame(rows, FEED)
    classified = retail.classify_feed(feed, *masters)
    lines = retail.loaded_lines(classified)
    out = retail.unsold_in_weakest_state(lines, retail.zip_homes(classified), masters[2])
    # MA had no sale in February, so NY is the weakest state; it bought nails and tacks.
    assert sorted(r.prod_id for r in out.collect()) == [1]
    split = {r.customer_group: r.customers for r in retail.last_month_buyer_split(lines).collect()}
    assert split == {"buyer": 2, "non_buyer": 1}


REPORTS = [
    ("monthly_kpis", lambda c, p: retail.monthly_kpis(retail.loaded_lines(c)),
     retail.MONTHLY_KPIS_SQL),
    ("worst_month_per_year", lambda c, p: retail.worst_month_per_year(retail.loaded_lines(c)),
     retail.WORST_MONTH_PER_YEAR_SQL),
    ("unsold_product_months",
     lambda c, p: retail.unsold_product_months(retail.loaded_lines(c), p),
     retail.UNSOLD_PRODUCT_MONTHS_SQL),
    ("top_products", lambda c, p: retail.top_products(retail.loaded_lines(c), p),
     retail.TOP_PRODUCTS_SQL),
    ("lapsed_customers",
     lambda c, p: retail.lapsed_customers(retail.loaded_lines(c), retail.zip_homes(c)),
     retail.LAPSED_CUSTOMERS_SQL),
    ("last_month_buyer_split", lambda c, p: retail.last_month_buyer_split(retail.loaded_lines(c)),
     retail.LAST_MONTH_BUYER_SPLIT_SQL),
    ("top_customer_purchases",
     lambda c, p: retail.top_customer_purchases(retail.loaded_lines(c)),
     retail.TOP_CUSTOMER_PURCHASES_SQL),
    ("never_purchased_pairs",
     lambda c, p: retail.never_purchased_pairs(retail.loaded_lines(c), p),
     retail.NEVER_PURCHASED_PAIRS_SQL),
    ("latest_invoice_totals",
     lambda c, p: retail.latest_invoice_totals(retail.loaded_lines(c), retail.invoice_ids(c)),
     retail.LATEST_INVOICE_TOTALS_SQL),
    ("unsold_in_weakest_state",
     lambda c, p: retail.unsold_in_weakest_state(retail.loaded_lines(c), retail.zip_homes(c), p),
     retail.UNSOLD_IN_WEAKEST_STATE_SQL),
    ("customer_identity_merge",
     lambda c, p: retail.customer_identity_merge(retail.loaded_lines(c)),
     retail.CUSTOMER_IDENTITY_MERGE_SQL),
    ("state_month_sales",
     lambda c, p: retail.state_month_sales(retail.loaded_lines(c), retail.zip_homes(c)),
     retail.STATE_MONTH_SALES_SQL),
]


@pytest.mark.parametrize("name,build,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_reference_sql(spark, sf001, name, build, sql):
    feed, states, zips, products = read_tables(
        spark, sf001, "store_feed", "store_states", "store_zips", "store_products")
    classified = retail.classify_feed(feed, states, zips, products)
    assert_same_as_sql(build(classified, products), sf001, sql)


def test_rejects_by_reason_match_reference_sql(spark, sf001):
    tables = read_tables(spark, sf001, "store_feed", "store_states", "store_zips",
                         "store_products")
    assert_same_as_sql(retail.rejects_by_reason(retail.validate_feed(*tables)), sf001,
                       retail.FEED_REJECTS_BY_REASON_SQL)


def test_constraint_counts_match_reference_sql(spark, sf001):
    tables = read_tables(spark, sf001, "store_feed", "store_states", "store_zips",
                         "store_products")
    assert_same_as_sql(retail.feed_constraint_counts(*tables), sf001,
                       retail.FEED_CONSTRAINT_COUNTS_SQL)


def test_approx_distinct_counts_within_error(spark, sf001):
    tables = read_tables(spark, sf001, "store_feed", "store_states", "store_zips",
                         "store_products")
    lines = retail.kept_lines(*tables)
    exact = retail.monthly_kpis(lines).select("year", "month", "num_invoices", "num_customers")
    approx = retail.approx_monthly_distinct_counts(lines)
    both = exact.join(approx, ["year", "month"], "full").collect()
    assert both
    for r in both:
        for e, a in ((r.num_invoices, r.approx_invoices), (r.num_customers, r.approx_customers)):
            assert a is not None and e is not None
            assert abs(a - e) <= 0.05 * e
            assert e != 1 or a == 1


def test_status_counts_add_up_on_odd_rows(spark, odd_dir):
    folder = odd_dir
    tables = read_tables(spark, folder, "store_feed", "store_states", "store_zips",
                         "store_products")
    classified = retail.classify_feed(*tables)
    assert classified.count() == tables[0].count()
    assert classified.where(F.col("status").isNull()).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    tables = read_tables(spark, sf001, "store_feed", "store_states", "store_zips",
                         "store_products")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            feed = tables[0].repartition(int(n))
            status = retail.normalize_sales(feed, *tables[1:], out_path=str(tmp_path / n))
            kpis = retail.monthly_kpis(retail.kept_lines(feed, *tables[1:]))
            outs.append((sorted(map(tuple, status.collect())), sorted(map(tuple, kpis.collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]


def test_letter_case_and_outer_blanks_do_not_make_new_people(spark, masters):
    # Invented customers for the test.
    rows = [("Ada", "1 Elm St", 3), (" ADA", "1 elm st ", 2), ("Ada", "1  Elm St", 1)]
    lines = spark.createDataFrame(
        [("f", n, first, "Lee", address, "10001", dt.datetime(2020, 1, n), 150)
         for first, address, n in rows],
        "source_file string, line_no bigint, first string, last string, address string, "
        "zip string, invoice_ts timestamp_ntz, cents bigint")
    out = sorted(map(tuple, retail.customer_identity_merge(lines).collect()))
    assert out == [(1, "Ada", "Lee", "1  Elm St", "10001", 1, 1, 1.5),
                   (2, " ADA", "Lee", "1 elm st ", "10001", 2, 2, 3.0)]


@pytest.mark.parametrize("job, cached", [
    (retail.never_purchased_pairs_job, [*retail.CUSTOMER_KEY, "prod_id"]),
    (retail.unsold_product_months_job, ["prod_id", "year", "month"]),
    (retail.last_month_buyer_split_job, [*retail.CUSTOMER_KEY, "year", "month"])])
def test_reports_cache_only_the_columns_that_they_use(spark, sf001, job, cached):
    plan = job(spark, sf001)._jdf.queryExecution().withCachedData().toString()
    columns = {re.sub(r"#\d+L?", "", part)
               for part in re.findall(r"InMemoryRelation \[([^\]]*)\]", plan)}
    assert columns == {", ".join(cached)}


def test_never_purchased_over_several_ranges_of_product_ids(spark):
    lines = spark.createDataFrame(
        [("a", 1), ("a", 32768), ("b", 32769), ("b", 32769), ("c", 7_000_000_000)],
        "name string, prod_id long").select(*[F.col("name").alias(c) for c in retail.CUSTOMER_KEY],
                                            "prod_id")
    ids = [1, 32768, 32769, 7_000_000_000, 5]
    products = spark.createDataFrame([(i, str(i), 1) for i in ids],
                                     "prod_id long, prod_desc string, unit_price long")
    got = sorted((r["first"], r.prod_id) for r in
                 retail.never_purchased_pairs(lines, products).collect())
    sold = {("a", 1), ("a", 32768), ("b", 32769), ("c", 7_000_000_000)}
    assert got == sorted({(c, i) for c in "abc" for i in ids[:4]} - sold)
