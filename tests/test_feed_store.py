"""The incremental store: loads, what they read of the store, and merged folders."""

import pytest
from pyspark.sql import functions as F

from tablewright.plans import retail
from tablewright.sources.tables import read_tables
from tablewright.streaming import feed_ingest as ingest


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, f"{data_root}/sf0.001", "store_feed", "store_states", "store_zips",
                       "store_products")


@pytest.fixture(scope="module")
def files(tables):
    return sorted(r[0] for r in tables[0].select("source_file").distinct().collect())


@pytest.fixture(scope="module")
def store(spark, tables, files, tmp_path_factory):
    """A store of three loads."""
    path = str(tmp_path_factory.mktemp("store") / "store")
    third = len(files) // 3
    for number, first in enumerate((0, third, 2 * third)):
        last = files[first + third - 1] if number < 2 else files[-1]
        rows = tables[0].where(F.col("source_file").between(files[first], last))
        ingest.normalize_batch(rows, number, path, *tables[1:])
    return path


def details(spark, store):
    return sorted(map(tuple, ingest.final_details(spark, store).collect()))


def scanned(df):
    """Folder filters in the plan's scans."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "5000")
    text = df._jdf.queryExecution().executedPlan().toString()
    return [part.split("]")[0] for part in text.split("PartitionFilters: [")[1:]]


def test_loads_give_the_rows_and_ids_of_a_single_pass(spark, tables, store, tmp_path):
    retail.normalize_sales(*tables, out_path=str(tmp_path / "batch"))
    invoices = spark.read.parquet(str(tmp_path / "batch" / "invoice"))
    lines = spark.read.parquet(str(tmp_path / "batch" / "invoice_detail"))
    want = lines.join(invoices, "invoice_id").select(
        "invoice_id", "cust_id", "year", "month", "day", "time", "prod_id", "qty")
    assert details(spark, store) == sorted(map(tuple, want.collect()))


def test_a_load_reads_only_its_months_of_invoices(spark, store):
    invoices = ingest.stored(spark, store, "invoice")
    month = invoices.agg(F.max("month_id")).first()[0]
    wanted = spark.createDataFrame([(month,), (month,)], "month_id int")
    read = ingest.in_months_of(invoices, wanted)
    assert any("month_id" in part and str(month) in part for part in scanned(read))
    assert [r[0] for r in read.select("month_id").distinct().collect()] == [month]
    assert len(read.inputFiles()) <= len(invoices.inputFiles())


def test_customers_are_looked_for_in_buckets_that_may_hold_them(spark, store):
    customers = ingest.stored(spark, store, "customer")
    bits = ingest.stored(spark, store, "customer_bits")
    for row in customers.limit(5).collect():
        one = customers.where(F.col("cust_id") == row.cust_id)
        found = ingest.known_customers(ingest.stored(spark, store, "customer"), bits, one)
        assert any("bucket" in part for part in scanned(found))
        assert {r.bucket for r in found.select("bucket").distinct().collect()} == {row.bucket}
        assert found.where(F.col("cust_id") == row.cust_id).count() == 1
    # Made-up people who never bought: nearly all find a bucket without their bit.
    strangers = spark.range(20).select(*[F.concat(F.lit(name), "id").alias(name)
                                         for name in ("first", "last", "address", "zip")])
    found = ingest.known_customers(customers, bits, strangers)
    assert found.select("bucket").distinct().count() < ingest.BUCKETS / 2


def test_merged_folders_hold_the_same_store_at_any_time(spark, store, tables, monkeypatch):
    before = details(spark, store)
    written = []
    write = ingest._write

    def watched(table, rows, path):
        write(table, rows, path)
        written.append(table)
        if table in ("invoice", "rejected"):  # readers in the middle of the merge
            assert details(spark, store) == before

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "_write", watched)
        assert ingest.compact_store(spark, store) == 2
    assert set(written) == set(ingest.STORE_SCHEMAS)
    assert details(spark, store) == before
    files_read = ingest.stored(spark, store, "invoice").inputFiles()
    assert files_read and all("/_compacted/" in f or "/batch_id=" in f for f in files_read)
    # A load on top of the merged folders: repeated rows change nothing.
    ingest.normalize_batch(tables[0], 3, store, *tables[1:])
    assert details(spark, store) == before


def test_files_are_admitted_in_name_order_in_bounded_loads(spark, tmp_path):
    landed = spark.createDataFrame([(f, i) for f, n in (("b", 3), ("a", 2), ("d", 9), ("c", 1))
                                    for i in range(n)], "source_file string, line_no int")
    store = str(tmp_path / "store")
    loads = ingest.admitted_loads(spark, store, 0, landed, load_rows=4)
    assert loads == [(0, "a", "b"), (1, "c", "d")]
    # The same micro-batch again has the same loads, whatever is committed or asked for by then.
    assert ingest.admitted_loads(spark, store, 0, landed, load_rows=1) == loads
    assert ingest.admitted_loads(spark, store, 1, landed.limit(0), load_rows=4) == []


def test_landed_rows_get_their_lines_without_a_shuffle(spark, tables, tmp_path):
    rows = tables[0].select(*ingest.FEED_SCHEMA.names).limit(300).coalesce(1)
    for file in ("b", "a"):  # several splits each
        rows.write.options(**ingest.CSV_OPTIONS).option("quoteAll", "true").csv(
            str(tmp_path / "incoming" / f"source_file={file}"))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        batch = spark.read.schema(ingest.FEED_SCHEMA).options(**ingest.CSV_OPTIONS).csv(
            str(tmp_path / "incoming")).select(*ingest.file_columns())
        assert batch.select("_path", "_split").distinct().count() > 4
        landed = ingest.land_rows(batch, str(tmp_path / "store"), *tables[1:])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert "hashpartitioning" not in landed._jdf.queryExecution().executedPlan().toString()
    got = landed.orderBy("arrival").select("source_file", "line_no", "arrival", "prod_id", "qty").collect()
    want = [(r.prod_id, r.qty) for r in rows.collect()]
    assert [(r.source_file, r.line_no) for r in got] == [(f, n) for f in "ab" for n in range(2, 302)]
    assert [r.arrival for r in got] == list(range(600))
    assert [(r.prod_id, r.qty) for r in got] == want + want
