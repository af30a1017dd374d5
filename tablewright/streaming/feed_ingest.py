"""Incremental loading of monthly sales files into the normalised store, on Structured Streaming.

Files land in an incoming folder as CSV with a header line and twelve columns in a fixed order
(``FEED_SCHEMA``). A file-source stream picks up what has arrived. Spark orders files by their time of
change, but ids follow file names; so each micro-batch is first checked and landed as Parquet, and a
manifest then admits its files in name order, in loads of bounded size. Each load is normalised with the
store rules of :mod:`tablewright.plans.retail` against what earlier loads stored:

* rows are validated against the three master tables and rejected rows are quarantined with file,
  line and reason;
* only state, zip, product, customer and invoice keys not yet stored are inserted; new customer
  and invoice ids continue from the stored maxima in arrival order (file name, then line);
* detail rows are appended only for (invoice, product) pairs that are new, first row wins.

A load reads little of the store. Customers lie in hash buckets, each with a bitmap of its keys'
hashes, and only buckets that may hold one of the load's customers are read. Invoices and their lines
lie in folders per month, and only the load's months are read. The highest ids stand in the last commit
marker.

Replay safety without transactions: every table's rows from load ``N`` are written under
``batch_id=N`` with overwrite, and a commit marker for ``N`` is written last. Readers, including the
next load, only see loads with a marker, so a load that failed half way is recomputed from the
same committed state and overwrites its partial output. Files are archived by the file source
(``cleanSource=archive``) only after all their loads commit, so a failed file stays in place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.joins import small_side
from tablewright.operators.ordering import number_rows
from tablewright.plans.retail import CUSTOMER_KEY, INVOICE_KEY, validate_feed
from tablewright.session import checkpoint_dir

FEED_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_id", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("prod_id", T.LongType()),
    T.StructField("prod_desc", T.StringType()),
    T.StructField("unit_price", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("total", T.LongType()),
])

# CSV options shared by the writer of feed files and the stream reader: keep blanks and padding
# exactly as written, read a doubled quote as one, and tell empty text apart from a missing value.
CSV_OPTIONS = {
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "\u0000",
    "emptyValue": "",
}

BUCKETS = 16  # of stored customers
LOAD_ROWS = 5_000_000  # a load ends with the file that reaches this many rows

STORE_SCHEMAS = {
    "state": "state_id string, state_name string",
    "zip": "zip string, city string, state_id string",
    "product": "prod_id bigint, prod_desc string, unit_price bigint",
    "customer": "cust_id bigint, first string, last string, address string, zip string",
    "invoice": ("invoice_id bigint, cust_id bigint, first string, last string, address string, "
                "zip string, invoice_ts timestamp_ntz, year int, month int, day int, time string"),
    "invoice_detail": "invoice_id bigint, prod_id bigint, qty bigint",
    "rejected": "source_file string, line_no bigint, reason string",
    "customer_bits": "bits binary",
}
# Folders inside each load's part of a table; readers that filter on them skip the others.
PARTITIONS = {"customer": "bucket int", "customer_bits": "bucket int", "invoice": "month_id int",
              "invoice_detail": "month_id int"}
COMMIT_SCHEMA = "batch_id int, customers bigint, invoices bigint"


def _read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A Parquet folder, or None if it is missing. Files that can't be read stop the caller."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_committed(spark: SparkSession, store: str) -> int:
    """The highest committed load, or -1 before the first.

    Loads commit one after another, so all lower ones are committed too. Only a missing folder of
    markers counts as an empty store.
    """
    marks = _read_if_there(spark, f"{store}/_commits", COMMIT_SCHEMA)
    if marks is None:
        return -1
    # Reading the column itself, not only the folder names, finds damaged markers.
    return marks.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def stored(spark: SparkSession, store: str, table: str,
           last: int | None = None) -> DataFrame:
    """A store table up to load ``last``, by default the last committed one (empty with its schema
    before the first). Tables of ``PARTITIONS`` have their folder's column too."""
    last = last_committed(spark, store) if last is None else last
    schema = ", ".join(part[table] for part in (STORE_SCHEMAS, PARTITIONS) if table in part)
    if last < 0:
        return spark.createDataFrame([], schema)
    merged = _read_if_there(spark, f"{store}/_compactions", "batch_id int")
    base = -1 if merged is None else merged.where(F.col("batch_id") <= last).agg(
        F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    loads = spark.read.schema(f"{schema}, batch_id int").parquet(f"{store}/{table}").where(
        (F.col("batch_id") > base) & (F.col("batch_id") <= last))
    if base >= 0:
        whole = spark.read.schema(f"{schema}, batch_id int").parquet(f"{store}/_compacted/{table}")
        loads = whole.where(F.col("batch_id") == base).unionByName(loads)
    return loads.drop("batch_id")


def _write(table: str, rows: DataFrame, path: str) -> None:
    """Write a part of a store table, with one file per folder of ``PARTITIONS``."""
    if table in PARTITIONS:
        folder = PARTITIONS[table].split()[0]
        rows.repartition(folder).write.mode("overwrite").partitionBy(folder).parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def compact_store(spark: SparkSession, store: str) -> int:
    """Merge the folders of all committed loads into one per table; returns the last load merged.

    Readers use the merged folders once all are written and marked, and see the same rows before,
    meanwhile and after. The folders of single loads stay for those that still read them.
    """
    last = last_committed(spark, store)
    if last >= 0:
        for table in STORE_SCHEMAS:
            _write(table, stored(spark, store, table, last),
                   f"{store}/_compacted/{table}/batch_id={last}")
        spark.createDataFrame([(last,)], "batch_id int").write.mode("overwrite").parquet(
            f"{store}/_compactions/batch_id={last}")
    return last


def _source_file(path: Column) -> Column:
    """A feed file's name: its own, or that of the ``source_file=...`` folder that it lies in."""
    return F.coalesce(F.nullif(F.regexp_extract(path, "/source_file=([^/]+)/[^/]+$", 1), F.lit("")),
                      F.regexp_extract(path, "([^/]+)$", 1))


def file_columns() -> list[Column | str]:
    """The feed's columns, and the file and file split that a row is read from."""
    path = F.col("_metadata.file_path")
    return [*FEED_SCHEMA.names, _source_file(path).alias("source_file"), path.alias("_path"),
            F.col("_metadata.file_block_start").alias("_split")]


def _check(rows: DataFrame, states: DataFrame, zips: DataFrame, products: DataFrame) -> DataFrame:
    """Feed rows with ``reason`` (null when accepted), ``invoice_ts`` and ``month_id``."""
    return validate_feed(rows, states, zips, products).withColumn(
        "month_id", F.year("invoice_ts") * 100 + F.month("invoice_ts"))


def land_rows(batch: DataFrame, store: str, states: DataFrame, zips: DataFrame,
              products: DataFrame) -> DataFrame:
    """Check a micro-batch and store it as it is read; returns it with ``line_no`` and ``arrival``.

    ``batch`` has the columns of :func:`file_columns`. ``arrival`` numbers all rows by file name and
    line. A task reads each of its file splits in one go, so a row's place in its split is the distance
    from the split's first row. What comes before a split is added up over the splits, which are few; the
    rows themselves are neither shuffled nor sorted.
    """
    spark = batch.sparkSession
    tagged = batch.withColumn("_pos", F.monotonically_increasing_id())
    _check(tagged, states, zips, products).drop("date", "total").write.mode("overwrite").parquet(
        f"{store}/_landed")
    landed = spark.read.parquet(f"{store}/_landed")
    in_file = Window.partitionBy("source_file").orderBy("_split", "_first")
    in_all = Window.orderBy("source_file", "_split", "_first")
    splits = landed.groupBy("source_file", "_path", "_split").agg(
        F.min("_pos").alias("_first"), (F.max("_pos") - F.min("_pos") + 1).alias("_rows"))
    splits.select("_path", "_split", "_first", *[
        (F.sum("_rows").over(window) - F.col("_rows")).alias(name)
        for name, window in (("_before_in_file", in_file), ("_before", in_all))
    ]).write.mode("overwrite").parquet(f"{store}/_splits")
    place = F.col("_pos") - F.col("_first")
    # The header is line 1, so the first data row is line 2.
    placed = landed.join(F.broadcast(spark.read.parquet(f"{store}/_splits")), ["_path", "_split"])
    return placed.withColumns({
        "line_no": F.col("_before_in_file") + place + 2, "arrival": F.col("_before") + place}).drop(
        "_path", "_split", "_pos", "_first", "_before_in_file", "_before")


def _customer_place() -> tuple[Column, Column]:
    """A customer's bucket and its place among the 32,768 bits of the bucket's bitmap."""
    key = F.xxhash64(*CUSTOMER_KEY)
    return (F.pmod(key, F.lit(BUCKETS)).cast("int"),
            F.pmod(F.shiftright(key, 16), F.lit(1 << 15)).cast("int"))


def known_customers(customers: DataFrame, bits: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``customers`` in buckets that may hold one of the ``wanted`` keys.

    ``bits`` has the bitmaps of all buckets; a bit is set where some key has that place.
    """
    bucket, place = _customer_place()
    merged = bits.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))  # 4 kB per bucket
    byte = F.hex(F.substring("bits", (F.col("place") / 8).cast("int") + 1, F.lit(1)))
    is_set = F.getbit(F.conv(byte, 16, 10).cast("int"), F.col("place") % 8) == 1
    hit = (wanted.select(bucket.alias("bucket"), place.alias("place"))
           .join(F.broadcast(merged), "bucket").where(is_set).select("bucket").distinct().collect())
    return customers.where(F.col("bucket").isin([row["bucket"] for row in hit]))


def in_months_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of a monthly ``table`` in the months that ``rows`` have."""
    months = [row["month_id"] for row in rows.select("month_id").distinct().collect()]
    return table.where(F.col("month_id").isin(months))


def normalize_batch(rows: DataFrame, batch_id: int, store: str, states: DataFrame,
                    zips: DataFrame, products: DataFrame) -> None:
    """Normalise one load of feed rows, with file and line, into the store (see the module notes)."""
    checkpoint_dir(rows.sparkSession)
    files = rows.select("source_file").distinct().withColumn(
        "_file", F.row_number().over(Window.orderBy("source_file")))
    placed = rows.join(F.broadcast(files), "source_file").withColumn(
        "arrival", F.shiftleft(F.col("_file").cast("long"), 40) + F.col("line_no"))
    checked = _check(placed, states, zips, products).checkpoint(eager=True)
    normalize_checked(checked, batch_id, store, states)


def normalize_checked(checked: DataFrame, batch_id: int, store: str, states: DataFrame) -> None:
    """Normalise one load of checked rows into the store.

    First rows are found by ``arrival``, a single number, so that Spark can aggregate by hashing.
    """
    spark = checked.sparkSession
    checkpoint_dir(spark)
    last = min(last_committed(spark, store), batch_id - 1)
    ids = {"customers": 0, "invoices": 0} if last < 0 else spark.read.schema(COMMIT_SCHEMA).parquet(
        f"{store}/_commits").where(F.col("batch_id") == last).first()
    accepted = checked.where(F.col("reason").isNull())
    invoices = accepted.groupBy(*INVOICE_KEY, "month_id").agg(
        F.min("arrival").alias("arrival")).checkpoint(eager=True)
    customers = invoices.groupBy(*CUSTOMER_KEY).agg(F.min("arrival").alias("arrival"))

    def with_new_ids(seen: DataFrame, known: DataFrame, key: list[str], name: str, start: int
                     ) -> DataFrame:
        fresh = seen.join(known.select(*key), key, "left_anti")
        return number_rows(fresh, ["arrival"], name, start=start + 1)

    old_customers = known_customers(stored(spark, store, "customer", last),
                                    stored(spark, store, "customer_bits", last), customers)
    new_customers = with_new_ids(customers, old_customers, CUSTOMER_KEY, "cust_id",
                                 ids["customers"])
    all_customers = old_customers.select("cust_id", *CUSTOMER_KEY).unionByName(
        new_customers.select("cust_id", *CUSTOMER_KEY))
    old_invoices = in_months_of(stored(spark, store, "invoice", last), invoices).join(
        invoices.select(*INVOICE_KEY), INVOICE_KEY, "left_semi")
    new_invoices = with_new_ids(invoices, old_invoices, INVOICE_KEY, "invoice_id", ids["invoices"])
    highest = [table.agg(F.coalesce(F.max(name), F.lit(before))).first()[0] for table, name, before in (
        (new_customers, "cust_id", ids["customers"]), (new_invoices, "invoice_id", ids["invoices"]))]
    columns = ["month_id", "invoice_id", *INVOICE_KEY]
    all_invoices = old_invoices.select(*columns).unionByName(new_invoices.select(*columns))

    first_lines = accepted.groupBy(*INVOICE_KEY, "prod_id").agg(F.min_by("qty", "arrival").alias("qty"))
    # Only invoices that were stored before can have stored lines, which are few unless files come again.
    old_details = in_months_of(stored(spark, store, "invoice_detail", last), invoices).join(
        old_invoices.select("invoice_id"), "invoice_id", "left_semi").select("invoice_id", "prod_id")
    # A load's invoices are few enough to hash, which saves sorting both sides by their long keys.
    details = (first_lines.join(all_invoices.hint("shuffle_hash"), INVOICE_KEY)
               .select("month_id", "invoice_id", "prod_id", "qty")
               .join(small_side(old_details), ["invoice_id", "prod_id"], "left_anti"))

    def first_values(key: str, values: list[str], table: str) -> DataFrame:
        # Equal values are merged first, which leaves few rows to compare.
        best = accepted.groupBy(key, *values).agg(F.min("arrival").alias("_first")).groupBy(key).agg(
            F.min_by(F.struct(*values), "_first").alias("_v"))
        best = best.select(key, *[F.col(f"_v.{v}").alias(v) for v in values])
        return best.join(stored(spark, store, table, last), key, "left_anti")

    new_states = accepted.select("state_id").distinct().join(
        states.select("state_id", F.col("state").alias("state_name")), "state_id").join(
        stored(spark, store, "state", last), "state_id", "left_anti")

    bucket, place = _customer_place()
    outputs = {  # the largest first
        "invoice_detail": details,
        "state": new_states,
        "zip": first_values("zip", ["city", "state_id"], "zip"),
        "product": first_values("prod_id", ["prod_desc", "unit_price"], "product"),
        "customer": new_customers.select("cust_id", *CUSTOMER_KEY, bucket.alias("bucket")),
        "customer_bits": new_customers.groupBy(bucket.alias("bucket")).agg(
            F.bitmap_construct_agg(place).alias("bits")),
        "invoice": new_invoices.join(all_customers, CUSTOMER_KEY).select(
            "invoice_id", "cust_id", *INVOICE_KEY, F.year("invoice_ts").alias("year"),
            F.month("invoice_ts").alias("month"), F.dayofmonth("invoice_ts").alias("day"),
            F.date_format("invoice_ts", "HH:mm:ss").alias("time"), "month_id"),
        "rejected": checked.where(F.col("reason").isNotNull()).select(
            "source_file", "line_no", "reason"),
    }

    def write(table: str) -> None:
        # The load's number lives in the folder name only; readers see it as a partition column.
        _write(table, outputs[table], f"{store}/{table}/batch_id={batch_id}")

    with ThreadPoolExecutor(max_workers=4) as pool:  # most tables are small and leave cores idle
        list(pool.map(inheritable_thread_target(spark)(write), outputs))
    spark.createDataFrame([(batch_id, *highest)], COMMIT_SCHEMA).write.mode("overwrite").parquet(
        f"{store}/_commits/batch_id={batch_id}")


def admitted_loads(spark: SparkSession, store: str, stream_batch: int, landed: DataFrame,
                   load_rows: int) -> list[tuple[int, str, str]]:
    """Number, first and last file of each load of a micro-batch, in file name order.

    They are written to the store's manifest once, so that a repeated micro-batch has the same loads.
    """
    schema = "load int, first_file string, last_file string"
    path = f"{store}/_manifest"
    known = _read_if_there(spark, path, f"{schema}, stream_batch int")
    found = [] if known is None else known.where(F.col("stream_batch") == stream_batch).collect()
    if found:
        return sorted((row["load"], row["first_file"], row["last_file"]) for row in found)
    loads: list[tuple[int, str, str]] = []
    number, rows = last_committed(spark, store) + 1, load_rows
    files = landed.groupBy("source_file").count().orderBy("source_file")
    for file, count in files.toLocalIterator():
        if rows >= load_rows:
            loads.append((number + len(loads), file, file))
            rows = 0
        loads[-1] = (*loads[-1][:2], file)
        rows += count
    spark.createDataFrame(loads, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/stream_batch={stream_batch}")
    return loads


def start_feed_ingest(spark: SparkSession, incoming: str, store: str, checkpoint: str,
                      archive: str, states: DataFrame, zips: DataFrame, products: DataFrame,
                      available_now: bool = True, load_rows: int = LOAD_ROWS) -> StreamingQuery:
    """Start the stream from ``incoming`` into ``store``; ``checkpoint`` holds its progress.

    With ``available_now`` the query loads every pending file and stops; restarted on the same
    checkpoint it resumes after the last committed load without reloading. ``load_rows`` bounds how
    much is normalised at a time; a single larger file is one load.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).options(**CSV_OPTIONS).option(
        "cleanSource", "archive").option("sourceArchiveDir", archive)
    source = reader.csv(incoming).select(*file_columns())

    def run(batch: DataFrame, stream_batch: int) -> None:
        landed = land_rows(batch, store, states, zips, products)
        done = last_committed(spark, store)
        for number, first, last in admitted_loads(spark, store, stream_batch, landed, load_rows):
            if number > done:
                rows = landed.where(F.col("source_file").between(first, last))
                normalize_checked(rows, number, store, states)

    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def final_details(spark: SparkSession, store: str) -> DataFrame:
    """The stored invoice detail with each invoice's customer and date parts."""
    inv = stored(spark, store, "invoice")
    det = stored(spark, store, "invoice_detail")
    return det.join(inv.select("invoice_id", "cust_id", "year", "month", "day", "time"),
                    "invoice_id").select("invoice_id", "cust_id", "year", "month", "day",
                                         "time", "prod_id", "qty")
