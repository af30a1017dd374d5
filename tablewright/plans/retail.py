"""Retail store: normalise the flat monthly sales feed and report on the resulting store.

Store rules
-----------
* Feed rows arrive in file-name order, then line order (``source_file``, ``line_no``).
* A row is accepted when its state id is in the state master, its zip (as text) is in the zip
  master, its (prod_id, prod_desc, unit_price) equals a product master row exactly, and first,
  last, address, city and qty are present. Otherwise it is rejected with the first failing reason.
* Customer = (first, last, address, zip); invoice = (customer, date truncated to the second).
* A repeated (invoice, prod_id) keeps its first accepted row; later ones are ignored repeats.
* Sales are qty x unit_price, in integer cents.
* Customer and invoice ids are 1, 2, ... in order of their first accepted row.

Scale notes
-----------
Every per-key "first row" is found with a map-side combined ``min`` of the arrival position and
joined back on that position, which is unique, so a hot customer or a large group of copies never
lands in one window task. Master tables are broadcast only behind a row-count check. Ids come from
the distributed numbering in :mod:`tablewright.operators.ordering`.
"""

from __future__ import annotations

from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import small_side
from tablewright.operators.ordering import number_rows
from tablewright.sources.tables import read_tables

ARRIVAL = ["source_file", "line_no"]
CUSTOMER_KEY = ["first", "last", "address", "zip"]
INVOICE_KEY = CUSTOMER_KEY + ["invoice_ts"]
ZIP_HOME = ["city", "state_id", *ARRIVAL]  # what zip_homes reads beside the zip
REQUIRED = ["first", "last", "address", "city", "qty"]

# What a kept line carries besides its invoice and product.
LINE_VALUES = ["qty", "unit_price", "prod_desc", "city", "state_id", "source_file", "line_no"]

# Rejection reasons in the order the checks run; the first failing one is reported.
REJECT_REASONS = ["unknown_state", "unknown_zip", "bad_product", "missing_value"]
FEED_COLUMNS = ["date", "first", "last", "address", "city", "state_id", "zip", "prod_id",
                "prod_desc", "unit_price", "qty", "total"]


def _arrival() -> Column:
    return F.struct(*ARRIVAL)


def _master_flags(feed: DataFrame, states: DataFrame, zips: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Left-join the three masters and keep one flag column per check.

    Each master holds its key once (state id, zip, product id), so the left joins never repeat a
    feed row.
    """
    st = small_side(states.select(F.col("state_id").alias("_m_state")))
    zp = small_side(zips.select(F.col("zip").alias("_m_zip")))
    pr = small_side(products.select(F.col("prod_id").alias("_m_pid"),
                                    F.col("prod_desc").alias("_m_desc"),
                                    F.col("unit_price").alias("_m_price")))
    out = feed.join(st, F.col("state_id") == F.col("_m_state"), "left")
    out = out.join(zp, F.col("zip") == F.col("_m_zip"), "left")
    out = out.join(pr, (F.col("prod_id") == F.col("_m_pid"))
                   & (F.col("prod_desc") == F.col("_m_desc"))
                   & (F.col("unit_price") == F.col("_m_price")), "left")
    return (out.withColumn("_state_ok", F.col("_m_state").isNotNull())
            .withColumn("_zip_ok", F.col("_m_zip").isNotNull())
            .withColumn("_product_ok", F.col("_m_pid").isNotNull())
            .drop("_m_state", "_m_zip", "_m_pid", "_m_desc", "_m_price"))


def validate_feed(feed: DataFrame, states: DataFrame, zips: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Feed rows with ``reason`` (first failing check, null when accepted) and ``invoice_ts``."""
    flagged = _master_flags(feed, states, zips, products)
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    reason = (F.when(~F.col("_state_ok"), "unknown_state")
              .when(~F.col("_zip_ok"), "unknown_zip")
              .when(~F.col("_product_ok"), "bad_product")
              .when(missing, "missing_value"))
    return (flagged.withColumn("reason", reason)
            .withColumn("invoice_ts", F.date_trunc("second", F.col("date")))
            .drop("_state_ok", "_zip_ok", "_product_ok"))


def classify_feed(feed: DataFrame, states: DataFrame, zips: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Every feed row with ``status``: a reject reason, 'ignored_repeat' or 'loaded'."""
    checked = validate_feed(feed, states, zips, products)
    accepted = checked.where(F.col("reason").isNull())
    # First accepted row of each (invoice, product): a partial aggregate, joined back on the
    # arrival position, which identifies one feed row.
    firsts = (accepted.groupBy(*INVOICE_KEY, "prod_id")
              .agg(F.min(_arrival()).alias("_first"))
              .select(F.col("_first.source_file").alias("_f_file"),
                      F.col("_first.line_no").alias("_f_line"),
                      F.lit(True).alias("_is_first")))
    marked = checked.join(firsts, (F.col("source_file") == F.col("_f_file"))
                          & (F.col("line_no") == F.col("_f_line")), "left")
    status = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("_is_first").isNull(), "ignored_repeat")
              .otherwise("loaded"))
    return (marked.withColumn("status", status)
            .withColumn("year", F.year("invoice_ts"))
            .withColumn("month", F.month("invoice_ts"))
            .drop("_f_file", "_f_line", "_is_first"))


def loaded_lines(classified: DataFrame) -> DataFrame:
    """The kept detail rows, each with its sales in cents."""
    return (classified.where(F.col("status") == "loaded")
            .withColumn("cents", F.col("qty") * F.col("unit_price")))


def kept_lines(feed: DataFrame, states: DataFrame, zips: DataFrame,
               products: DataFrame) -> DataFrame:
    """The kept detail rows alone, each with its sales in cents.

    One aggregate picks the first accepted row of every invoice and product, so the feed is read
    and shuffled once, and columns that a report doesn't use never leave the scan. The first row of
    a customer, invoice or zip is always a kept one.
    """
    accepted = validate_feed(feed, states, zips, products).where(F.col("reason").isNull())
    firsts = accepted.groupBy(*INVOICE_KEY, "prod_id").agg(
        *[F.min_by(c, _arrival()).alias(c) for c in LINE_VALUES])
    return (firsts.withColumn("year", F.year("invoice_ts"))
            .withColumn("month", F.month("invoice_ts"))
            .withColumn("cents", F.col("qty") * F.col("unit_price")))


def _accepted(rows: DataFrame) -> DataFrame:
    """Rows that passed validation; kept lines, which have no reason column, all did."""
    return rows.where(F.col("reason").isNull()) if "reason" in rows.columns else rows


def zip_homes(classified: DataFrame) -> DataFrame:
    """Each stored zip with the city and state id of its first accepted row."""
    return (_accepted(classified).groupBy("zip")
            .agg(F.min_by(F.struct("city", "state_id"), _arrival()).alias("_home"))
            .select("zip", F.col("_home.city").alias("city"),
                    F.col("_home.state_id").alias("state_id")))


def customer_ids(classified: DataFrame) -> DataFrame:
    """Store customers with ``cust_id`` in order of their first accepted row."""
    firsts = (_accepted(classified).groupBy(*CUSTOMER_KEY).agg(F.min(_arrival()).alias("_first"))
              .select(*CUSTOMER_KEY, F.col("_first.source_file").alias("first_file"),
                      F.col("_first.line_no").alias("first_line")))
    return number_rows(firsts, ["first_file", "first_line"], "cust_id")


def invoice_ids(classified: DataFrame) -> DataFrame:
    """Store invoices with ``invoice_id`` in order of their first accepted row."""
    firsts = (_accepted(classified).groupBy(*INVOICE_KEY).agg(F.min(_arrival()).alias("_first"))
              .select(*INVOICE_KEY, F.col("_first.source_file").alias("first_file"),
                      F.col("_first.line_no").alias("first_line")))
    return number_rows(firsts, ["first_file", "first_line"], "invoice_id")


def customer_identity_merge(lines: DataFrame) -> DataFrame:
    """People behind the store's customers, with invoices and sales restated per person.

    Customers of one zip whose names and address differ only in letter case or outer blanks are one
    person, shown as the customer with the lowest id.
    """
    invoices = lines.groupBy(*INVOICE_KEY).agg(F.sum("cents").alias("cents"),
                                               F.min(_arrival()).alias("arrival"))
    customers = number_rows(
        invoices.groupBy(*CUSTOMER_KEY).agg(F.sum("cents").alias("cents"),
                                            F.count(F.lit(1)).alias("invoices"),
                                            F.min("arrival").alias("arrival")),
        ["arrival"], "cust_id")
    same = [F.lower(F.trim(c)).alias(f"same_{c}") for c in ("first", "last", "address")]
    people = customers.groupBy("zip", *same).agg(
        F.min("cust_id").alias("cust_id"),
        *[F.min_by(c, "cust_id").alias(c) for c in ("first", "last", "address")],
        F.count(F.lit(1)).alias("entries"), F.sum("invoices").alias("invoices"),
        (F.sum("cents") / 100.0).cast("double").alias("total_sales"))
    return people.select("cust_id", *CUSTOMER_KEY, "entries", "invoices", "total_sales")


def last_month(lines: DataFrame) -> DataFrame:
    """One row: the latest (year, month) that has an invoice."""
    return lines.agg(F.max(F.struct("year", "month")).alias("_m")).select(
        F.col("_m.year").alias("last_year"), F.col("_m.month").alias("last_month"))


def _in_last_month(lines: DataFrame) -> DataFrame:
    year, month = last_month(lines).first()
    return lines.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def _whole_dollars(cents: str) -> Column:
    # Integer division truncates toward zero, as the reports define whole-dollar sales.
    return F.expr(f"`{cents}` div 100")


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------

def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Per month: whole-dollar sales, distinct invoices and customers, and their ratios.

    Aggregates to invoices, then to customer-months, then to months: each step is a partial
    aggregate, and the distinct counts become plain counts of the finer grain.
    """
    per_invoice = lines.groupBy("year", "month", *INVOICE_KEY).agg(F.sum("cents").alias("cents"))
    per_customer = per_invoice.groupBy("year", "month", *CUSTOMER_KEY).agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("invoices"))
    per_month = per_customer.groupBy("year", "month").agg(
        F.sum("cents").alias("cents"), F.sum("invoices").alias("num_invoices"),
        F.count(F.lit(1)).alias("num_customers"))
    sales = _whole_dollars("cents")
    return per_month.select(
        "year", "month", sales.alias("sales"), "num_invoices", "num_customers",
        (F.col("num_invoices") / F.col("num_customers")).alias("invoices_per_customer"),
        (sales / F.col("num_customers")).alias("sales_per_customer"),
        (sales / F.col("num_invoices")).alias("sales_per_invoice"))


def worst_month_per_year(lines: DataFrame) -> DataFrame:
    """Per year, the month with the lowest whole-dollar sales; ties go to the earlier month."""
    monthly = lines.groupBy("year", "month").agg(F.sum("cents").alias("cents")).withColumn(
        "sales", _whole_dollars("cents"))
    worst = monthly.groupBy("year").agg(
        F.min_by(F.struct("month", "sales"), F.struct("sales", "month")).alias("_w"))
    return worst.select("year", F.col("_w.month").alias("month"), F.col("_w.sales").alias("sales"))


def _store_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products on at least one kept row, with their master description and price."""
    sold = lines.select("prod_id").distinct()
    return sold.join(products.select("prod_id", "prod_desc", "unit_price"), "prod_id")


def unsold_product_months(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every (store product, invoiced month) with no kept row of that product in that month.

    The output is inherently products x months; the month list (one row per calendar month with
    an invoice) is broadcast behind a size check and the sold pairs are removed by an anti join.
    """
    months = lines.select("year", "month").distinct()
    pairs = _store_products(lines, products).join(small_side(months), how="cross")
    sold = lines.select("prod_id", "year", "month").distinct()
    return (pairs.join(sold, ["prod_id", "year", "month"], "left_anti")
            .select("prod_id", "prod_desc", (F.col("unit_price") / 100.0).alias("unit_price"),
                    "year", "month"))


def top_products(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest sales (cents kept), ties to the lower prod_id."""
    totals = lines.groupBy("prod_id").agg(F.sum("qty").alias("total_qty"),
                                          F.sum("cents").alias("cents"))
    top = totals.orderBy(F.col("cents").desc(), F.col("prod_id")).limit(k)
    top = top.join(products.select("prod_id", "prod_desc"), "prod_id", "left")
    return top.select(
        F.row_number().over(Window.orderBy(F.col("cents").desc(), "prod_id")).cast("int")
        .alias("rank"),
        "prod_id", "prod_desc", "total_qty", (F.col("cents") / 100.0).alias("total_sales"))


def store_customers(lines: DataFrame) -> DataFrame:
    """Distinct store customers (every customer has at least one kept row)."""
    return lines.select(*CUSTOMER_KEY).distinct()


def lapsed_customers(lines: DataFrame, homes: DataFrame) -> DataFrame:
    """Customers with no invoice in the last month, with the city and state of their zip."""
    buyers = _in_last_month(lines).select(*CUSTOMER_KEY).distinct()
    lapsed = store_customers(lines).join(buyers, CUSTOMER_KEY, "left_anti")
    return lapsed.join(homes, "zip", "left").select(
        "first", "last", "address", "city", "state_id", "zip")


def last_month_buyer_split(lines: DataFrame) -> DataFrame:
    """Counts of customers who bought in the last month and of those who did not."""
    buyers = _in_last_month(lines).select(*CUSTOMER_KEY).distinct()
    marked = store_customers(lines).join(
        buyers.withColumn("_bought", F.lit(True)), CUSTOMER_KEY, "left")
    counts = marked.agg(F.count_if(F.col("_bought").isNotNull()).alias("buyer"),
                        F.count_if(F.col("_bought").isNull()).alias("non_buyer"))
    return counts.select(F.expr(
        "stack(2, 'buyer', buyer, 'non_buyer', non_buyer) as (customer_group, customers)"))


def top_customer_purchases(lines: DataFrame) -> DataFrame:
    """For the customer with the highest total sales (ties: earlier first row), sales per product."""
    totals = lines.groupBy(*CUSTOMER_KEY).agg(F.sum("cents").alias("cents"),
                                              F.min(_arrival()).alias("_first"))
    top = totals.orderBy(F.col("cents").desc(), F.col("_first")).limit(1).select(*CUSTOMER_KEY)
    bought = lines.join(F.broadcast(top), CUSTOMER_KEY, "left_semi")
    per_product = bought.groupBy(*CUSTOMER_KEY, "prod_id").agg(
        F.first("prod_desc").alias("prod_desc"), F.sum("qty").alias("total_qty"),
        F.sum("cents").alias("cents"))
    return per_product.select(*CUSTOMER_KEY, "prod_id", "prod_desc", "total_qty",
                              (F.col("cents") / 100.0).alias("total_sales"))


def never_purchased_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every (customer, store product) pair with no kept row of that product for that customer.

    The result is customers x products minus purchases by definition. Each customer carries bitmaps of
    the products bought, one per range of 32,768 product ids, and meets the products of a range whose
    bits are unset, so neither the pairs nor a list of all products is ever moved or held as a whole.
    """
    place = F.bitmap_bit_position("prod_id")
    bought = lines.groupBy(*CUSTOMER_KEY, F.bitmap_bucket_number("prod_id").alias("_range")).agg(
        F.bitmap_construct_agg(place).alias("_bits"))
    catalogue = small_side(_store_products(lines, products).select(
        "prod_id", "prod_desc", F.bitmap_bucket_number("prod_id").alias("_range"),
        place.alias("_place")))
    ranges = small_side(catalogue.select("_range").distinct())
    known = store_customers(lines).join(ranges, how="cross").join(bought, [*CUSTOMER_KEY, "_range"],
                                                                  "left")
    byte = F.hex(F.substring("_bits", (F.col("_place") / 8).cast("int") + 1, F.lit(1)))
    is_set = F.getbit(F.conv(byte, 16, 10).cast("int"), (F.col("_place") % 8).cast("int")) == 1
    return known.join(catalogue, "_range").where(~F.coalesce(is_set, F.lit(False))).select(
        *CUSTOMER_KEY, "prod_id", "prod_desc")


def latest_invoice_totals(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per customer, the invoice with the highest id and its total in dollars."""
    totals = lines.groupBy(*INVOICE_KEY).agg(F.sum("cents").alias("cents"))
    with_ids = totals.join(invoices.select(*INVOICE_KEY, "invoice_id"), INVOICE_KEY)
    latest = with_ids.groupBy(*CUSTOMER_KEY).agg(
        F.max_by(F.struct("invoice_id", "cents"), F.col("invoice_id")).alias("_l"))
    return latest.select(*CUSTOMER_KEY, F.col("_l.invoice_id").alias("invoice_id"),
                         (F.col("_l.cents") / 100.0).alias("total_sales"))


def unsold_in_weakest_state(lines: DataFrame, homes: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Store products with no kept row last month in that month's lowest-selling state.

    Only states with a kept row last month can be the weakest; ties go to the smaller state id.
    """
    recent = _in_last_month(lines).join(
        homes.select("zip", F.col("state_id").alias("home_state")), "zip", "left")
    by_state = recent.where(F.col("home_state").isNotNull()).groupBy("home_state").agg(
        F.sum("cents").alias("cents"))
    weakest = by_state.orderBy("cents", "home_state").limit(1).select(
        F.col("home_state").alias("_weakest"))
    sold_there = recent.join(F.broadcast(weakest), F.col("home_state") == F.col("_weakest"),
                             "left_semi").select("prod_id").distinct()
    catalogue = _store_products(lines, products).select("prod_id", "prod_desc")
    return catalogue.join(sold_there, "prod_id", "left_anti")


def state_month_sales(lines: DataFrame, homes: DataFrame) -> DataFrame:
    """Whole-dollar sales, invoices and customers per state and month, a sale's state being that
    of its customer's zip (the zip's first accepted row)."""
    located = lines.join(homes.select("zip", F.col("state_id").alias("home_state")), "zip", "left")
    per_invoice = located.groupBy("home_state", "year", "month", *INVOICE_KEY).agg(
        F.sum("cents").alias("cents"))
    per_customer = per_invoice.groupBy("home_state", "year", "month", *CUSTOMER_KEY).agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("invoices"))
    per_state = per_customer.groupBy("home_state", "year", "month").agg(
        F.sum("cents").alias("cents"), F.sum("invoices").alias("invoices"),
        F.count(F.lit(1)).alias("customers"))
    return per_state.select(F.col("home_state").alias("state_id"), "year", "month",
                            _whole_dollars("cents").alias("sales"), "invoices", "customers")


def approx_monthly_distinct_counts(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketched distinct invoices and customers per month, for stores too large for exact counts.

    Each month keeps two HyperLogLog sketches (``2**lg_config_k`` buckets, relative standard error
    about ``1.04 / sqrt(2**lg_config_k)``, 0.8% at the default; small months are counted exactly
    because the sketch keeps a plain list until it fills). Sketches are built map-side and merged,
    so no key set is ever shuffled or held in one task. Keys enter as 64-bit hashes of their
    columns.
    """
    def sketch(cols: list[str]) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*cols), lg_config_k))

    return lines.groupBy("year", "month").agg(
        sketch(INVOICE_KEY).alias("approx_invoices"),
        sketch(CUSTOMER_KEY).alias("approx_customers"))


def feed_constraint_counts(feed: DataFrame, states: DataFrame, zips: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Rows that would break each store constraint if the feed were loaded unchecked."""
    flagged = _master_flags(feed, states, zips, products)
    not_null_cols = ["first", "last", "address", "city", "state_id", "zip", "prod_id",
                     "prod_desc", "unit_price", "qty", "date"]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null_cols]
    aggs += [
        F.count_if(F.col("state_id").isNotNull() & ~F.col("_state_ok")).alias("fk_state"),
        F.count_if(F.col("zip").isNotNull() & ~F.col("_zip_ok")).alias("fk_zip"),
        F.count_if(F.col("prod_id").isNotNull() & ~F.col("_product_ok")).alias(
            "product_mismatch"),
    ]
    counts = flagged.agg(*aggs)
    detail_key = ["first", "last", "address", "zip", "date", "prod_id"]
    repeats = feed.groupBy(*detail_key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).first()[0]
    both = counts.withColumn("pk_detail", F.lit(repeats).cast("bigint"))
    names = [f"not_null_{c}" for c in not_null_cols] + ["fk_state", "fk_zip",
                                                        "product_mismatch", "pk_detail"]
    stack = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return both.select(F.expr(f"stack({len(names)}, {stack}) as (constraint_name, violations)"))


def rejects_by_reason(classified: DataFrame) -> DataFrame:
    """Quarantine audit: rejected feed rows per source file and reason, with the file's rows."""
    per_file = classified.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_rows"))
    rejected = classified.where(F.col("reason").isNotNull()).groupBy(
        "source_file", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return rejected.join(per_file, "source_file").select(
        "source_file", "reason", "rejected_rows", "file_rows")


# ---------------------------------------------------------------------------------------------
# Batch normalisation into store tables
# ---------------------------------------------------------------------------------------------

def normalize_sales(feed: DataFrame, states: DataFrame, zips: DataFrame, products: DataFrame,
                    out_path: str) -> DataFrame:
    """Normalise the whole feed into store tables under ``out_path`` and return feed outcomes.

    Writes ``state``, ``zip``, ``product``, ``customer``, ``invoice``, ``invoice_detail`` and
    ``rejected`` (file, line, reason), plus ``feed_status``: one row per feed row with its status
    and, for accepted rows, its customer and invoice ids. Returns ``feed_status`` read back.
    """
    classified = classify_feed(feed, states, zips, products)
    classified = classified.checkpoint(eager=True)
    accepted = classified.where(F.col("reason").isNull())
    customers = customer_ids(classified)
    invoices = invoice_ids(classified)
    homes = zip_homes(classified)

    def save(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{out_path}/{name}")

    save(accepted.select("state_id").distinct().join(
        states.select("state_id", F.col("state").alias("state_name")), "state_id"), "state")
    save(homes, "zip")
    save(accepted.groupBy("prod_id").agg(
        F.min_by(F.struct("prod_desc", "unit_price"), _arrival()).alias("_p")).select(
        "prod_id", F.col("_p.prod_desc").alias("prod_desc"),
        F.col("_p.unit_price").alias("unit_price")), "product")
    save(customers.select("cust_id", *CUSTOMER_KEY), "customer")
    inv = invoices.join(customers.select(*CUSTOMER_KEY, "cust_id"), CUSTOMER_KEY)
    save(inv.select("invoice_id", "cust_id", F.year("invoice_ts").alias("year"),
                    F.month("invoice_ts").alias("month"),
                    F.dayofmonth("invoice_ts").alias("day"),
                    F.date_format("invoice_ts", "HH:mm:ss").alias("time")), "invoice")
    kept = loaded_lines(classified).join(invoices.select(*INVOICE_KEY, "invoice_id"), INVOICE_KEY)
    save(kept.select("invoice_id", "prod_id", "qty"), "invoice_detail")
    save(classified.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason"), "rejected")

    ids = (classified
           .join(customers.select(*CUSTOMER_KEY, "cust_id"), CUSTOMER_KEY, "left")
           .join(invoices.select(*INVOICE_KEY, "invoice_id"), INVOICE_KEY, "left"))
    ok = F.col("reason").isNull()
    status = ids.select("source_file", "line_no", "status",
                        F.when(ok, F.col("cust_id")).alias("cust_id"),
                        F.when(ok, F.col("invoice_id")).alias("invoice_id"))
    save(status, "feed_status")
    return feed.sparkSession.read.parquet(f"{out_path}/feed_status")


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (store_feed, store_states, store_zips, store_products)
# ---------------------------------------------------------------------------------------------

def _inputs(spark, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(read_tables(spark, folder, "store_feed", "store_states", "store_zips",
                             "store_products"))


def _lines(spark, folder: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Kept lines and products. For reports that read the lines repeatedly, the named columns are
    persisted; the others are left out."""
    feed, states, zips, products = _inputs(spark, folder)
    lines = kept_lines(feed, states, zips, products)
    if columns:
        lines = lines.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    return lines, products


def monthly_kpis_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder)
    return monthly_kpis(lines)


def worst_month_per_year_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder)
    return worst_month_per_year(lines)


def unsold_product_months_job(spark, folder: str) -> DataFrame:
    lines, products = _lines(spark, folder, "prod_id", "year", "month")
    return unsold_product_months(lines, products)


def top_products_job(spark, folder: str) -> DataFrame:
    lines, products = _lines(spark, folder)
    return top_products(lines, products)


def lapsed_customers_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder, *CUSTOMER_KEY, "year", "month", *ZIP_HOME)
    return lapsed_customers(lines, zip_homes(lines))


def last_month_buyer_split_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder, *CUSTOMER_KEY, "year", "month")
    return last_month_buyer_split(lines)


def top_customer_purchases_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder, *CUSTOMER_KEY, "prod_id", "prod_desc", "qty", "cents", *ARRIVAL)
    return top_customer_purchases(lines)


def never_purchased_pairs_job(spark, folder: str) -> DataFrame:
    lines, products = _lines(spark, folder, *CUSTOMER_KEY, "prod_id")
    return never_purchased_pairs(lines, products)


def latest_invoice_totals_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder, *INVOICE_KEY, "cents", *ARRIVAL)
    return latest_invoice_totals(lines, invoice_ids(lines))


def unsold_in_weakest_state_job(spark, folder: str) -> DataFrame:
    lines, products = _lines(spark, folder, "zip", "prod_id", "year", "month", "cents", *ZIP_HOME)
    return unsold_in_weakest_state(lines, zip_homes(lines), products)


def approx_monthly_distinct_counts_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder)
    return approx_monthly_distinct_counts(lines)


def customer_identity_merge_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder)
    return customer_identity_merge(lines)


def feed_constraint_counts_job(spark, folder: str) -> DataFrame:
    return feed_constraint_counts(*_inputs(spark, folder))


def state_month_sales_job(spark, folder: str) -> DataFrame:
    lines, _ = _lines(spark, folder, *INVOICE_KEY, "year", "month", "cents", *ZIP_HOME)
    return state_month_sales(lines, zip_homes(lines))


def feed_rejects_by_reason_job(spark, folder: str) -> DataFrame:
    return rejects_by_reason(validate_feed(*_inputs(spark, folder)))


def normalize_sales_job(spark, folder: str) -> DataFrame:
    """Normalise the stored feed into a fresh store under the shared checkpoint folder."""
    from tablewright.session import scratch_path
    return normalize_sales(*_inputs(spark, folder), out_path=scratch_path(spark, "store"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, over views named after the stored tables.
# ---------------------------------------------------------------------------------------------

STORE_LINES_SQL = Path(__file__).with_name("retail_reference.sql").read_text()

MONTHLY_KPIS_SQL = STORE_LINES_SQL + """
, m AS (
    SELECT year, month, CAST(sum(cents) AS BIGINT) // 100 AS sales,
           count(DISTINCT (first, last, address, zip, invoice_ts)) AS num_invoices,
           count(DISTINCT (first, last, address, zip)) AS num_customers
    FROM lines GROUP BY year, month)
SELECT year, month, sales, num_invoices, num_customers,
       num_invoices / num_customers AS invoices_per_customer,
       sales / num_customers AS sales_per_customer, sales / num_invoices AS sales_per_invoice
FROM m
"""

WORST_MONTH_PER_YEAR_SQL = STORE_LINES_SQL + """
, m AS (SELECT year, month, CAST(sum(cents) AS BIGINT) // 100 AS sales
        FROM lines GROUP BY year, month)
SELECT year, arg_min(month, (sales, month)) AS month, min(sales) AS sales FROM m GROUP BY year
"""

UNSOLD_PRODUCT_MONTHS_SQL = STORE_LINES_SQL + """
, sp AS (SELECT p.prod_id, p.prod_desc, p.unit_price FROM store_products p
         WHERE p.prod_id IN (SELECT prod_id FROM lines)),
  mo AS (SELECT DISTINCT year, month FROM lines)
SELECT sp.prod_id, sp.prod_desc, sp.unit_price / 100.0 AS unit_price, mo.year, mo.month
FROM sp CROSS JOIN mo
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.prod_id = sp.prod_id AND l.year = mo.year
                  AND l.month = mo.month)
"""

TOP_PRODUCTS_SQL = STORE_LINES_SQL + """
, t AS (SELECT prod_id, sum(qty) AS total_qty, sum(cents) AS cents FROM lines GROUP BY prod_id)
SELECT CAST(row_number() OVER (ORDER BY cents DESC, t.prod_id) AS INTEGER) AS rank, t.prod_id,
       p.prod_desc, CAST(total_qty AS BIGINT) AS total_qty, cents / 100.0 AS total_sales
FROM t LEFT JOIN store_products p USING (prod_id)
ORDER BY cents DESC, t.prod_id LIMIT 5
"""

_LAST_MONTH_SQL = """
, lm AS (SELECT year, month FROM lines ORDER BY year DESC, month DESC LIMIT 1),
  buyers AS (SELECT DISTINCT first, last, address, zip FROM lines JOIN lm USING (year, month)),
  customers AS (SELECT DISTINCT first, last, address, zip FROM lines),
  homes AS (SELECT zip, arg_min(city, (source_file, line_no)) AS city,
                   arg_min(state_id, (source_file, line_no)) AS state_id
            FROM checked WHERE reason IS NULL GROUP BY zip)
"""

LAPSED_CUSTOMERS_SQL = STORE_LINES_SQL + _LAST_MONTH_SQL + """
SELECT c.first, c.last, c.address, h.city, h.state_id, c.zip
FROM customers c LEFT JOIN homes h USING (zip)
WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.first = c.first AND b.last = c.last
                  AND b.address = c.address AND b.zip = c.zip)
"""

LAST_MONTH_BUYER_SPLIT_SQL = STORE_LINES_SQL + _LAST_MONTH_SQL + """
SELECT 'buyer' AS customer_group, (SELECT count(*) FROM buyers) AS customers
UNION ALL
SELECT 'non_buyer', (SELECT count(*) FROM customers) - (SELECT count(*) FROM buyers)
"""

TOP_CUSTOMER_PURCHASES_SQL = STORE_LINES_SQL + """
, tot AS (SELECT first, last, address, zip, sum(cents) AS cents,
                 min((source_file, line_no)) AS first_row
          FROM lines GROUP BY first, last, address, zip),
  top AS (SELECT first, last, address, zip FROM tot ORDER BY cents DESC, first_row LIMIT 1)
SELECT l.first, l.last, l.address, l.zip, l.prod_id, any_value(l.prod_desc) AS prod_desc,
       CAST(sum(l.qty) AS BIGINT) AS total_qty, sum(l.cents) / 100.0 AS total_sales
FROM lines l JOIN top USING (first, last, address, zip)
GROUP BY l.first, l.last, l.address, l.zip, l.prod_id
"""

NEVER_PURCHASED_PAIRS_SQL = STORE_LINES_SQL + """
, customers AS (SELECT DISTINCT first, last, address, zip FROM lines),
  sp AS (SELECT prod_id, prod_desc FROM store_products
         WHERE prod_id IN (SELECT prod_id FROM lines)),
  bought AS (SELECT DISTINCT first, last, address, zip, prod_id FROM lines)
SELECT c.first, c.last, c.address, c.zip, sp.prod_id, sp.prod_desc
FROM customers c CROSS JOIN sp
ANTI JOIN bought b ON b.first = c.first AND b.last = c.last AND b.address = c.address
                  AND b.zip = c.zip AND b.prod_id = sp.prod_id
"""

LATEST_INVOICE_TOTALS_SQL = STORE_LINES_SQL + """
, inv AS (SELECT first, last, address, zip, invoice_ts, sum(cents) AS cents,
                 min((source_file, line_no)) AS first_row
          FROM lines GROUP BY first, last, address, zip, invoice_ts),
  ids AS (SELECT *, row_number() OVER (ORDER BY first_row) AS invoice_id FROM inv)
SELECT first, last, address, zip, max(invoice_id) AS invoice_id,
       arg_max(cents, invoice_id) / 100.0 AS total_sales
FROM ids GROUP BY first, last, address, zip
"""

CUSTOMER_IDENTITY_MERGE_SQL = STORE_LINES_SQL + """
, customers AS (
    SELECT first, last, address, zip, sum(cents) AS cents, count(DISTINCT invoice_ts) AS invoices,
           row_number() OVER (ORDER BY min((source_file, line_no))) AS cust_id
    FROM lines GROUP BY first, last, address, zip)
SELECT min(cust_id) AS cust_id, arg_min(first, cust_id) AS first, arg_min(last, cust_id) AS last,
       arg_min(address, cust_id) AS address, zip, count(*) AS entries,
       CAST(sum(invoices) AS BIGINT) AS invoices, CAST(sum(cents) AS DOUBLE) / 100 AS total_sales
FROM customers
GROUP BY zip, lower(trim(customers.first)), lower(trim(customers.last)),
         lower(trim(customers.address))
"""

UNSOLD_IN_WEAKEST_STATE_SQL = STORE_LINES_SQL + _LAST_MONTH_SQL + """
, recent AS (SELECT l.*, h.state_id AS home_state FROM lines l JOIN lm USING (year, month)
             LEFT JOIN homes h USING (zip)),
  weakest AS (SELECT home_state FROM recent WHERE home_state IS NOT NULL
              GROUP BY home_state ORDER BY sum(cents), home_state LIMIT 1),
  sp AS (SELECT prod_id, prod_desc FROM store_products
         WHERE prod_id IN (SELECT prod_id FROM lines))
SELECT prod_id, prod_desc FROM sp
WHERE prod_id NOT IN (SELECT prod_id FROM recent JOIN weakest USING (home_state))
"""

FEED_CONSTRAINT_COUNTS_SQL = """
WITH f AS (
    SELECT f.*, s.state_id IS NOT NULL AS state_ok, z.zip IS NOT NULL AS zip_ok,
           p.prod_id IS NOT NULL AS product_ok
    FROM store_feed f
    LEFT JOIN (SELECT DISTINCT state_id FROM store_states) s ON f.state_id = s.state_id
    LEFT JOIN (SELECT DISTINCT zip FROM store_zips) z ON f.zip = z.zip
    LEFT JOIN (SELECT DISTINCT prod_id, prod_desc, unit_price FROM store_products) p
           ON f.prod_id = p.prod_id AND f.prod_desc = p.prod_desc AND f.unit_price = p.unit_price
), c AS (
    SELECT count(*) FILTER (first IS NULL) AS not_null_first,
           count(*) FILTER (last IS NULL) AS not_null_last,
           count(*) FILTER (address IS NULL) AS not_null_address,
           count(*) FILTER (city IS NULL) AS not_null_city,
           count(*) FILTER (state_id IS NULL) AS not_null_state_id,
           count(*) FILTER (zip IS NULL) AS not_null_zip,
           count(*) FILTER (prod_id IS NULL) AS not_null_prod_id,
           count(*) FILTER (prod_desc IS NULL) AS not_null_prod_desc,
           count(*) FILTER (unit_price IS NULL) AS not_null_unit_price,
           count(*) FILTER (qty IS NULL) AS not_null_qty,
           count(*) FILTER (date IS NULL) AS not_null_date,
           count(*) FILTER (state_id IS NOT NULL AND NOT state_ok) AS fk_state,
           count(*) FILTER (zip IS NOT NULL AND NOT zip_ok) AS fk_zip,
           count(*) FILTER (prod_id IS NOT NULL AND NOT product_ok) AS product_mismatch,
           (SELECT count(*) FROM store_feed) - (SELECT count(*) FROM (
               SELECT DISTINCT first, last, address, zip, date, prod_id FROM store_feed))
               AS pk_detail
    FROM f)
UNPIVOT c ON COLUMNS(*) INTO NAME constraint_name VALUE violations
"""

FEED_REJECTS_BY_REASON_SQL = STORE_LINES_SQL + """
SELECT c.source_file, c.reason, count(*) AS rejected_rows,
       (SELECT count(*) FROM store_feed f WHERE f.source_file = c.source_file) AS file_rows
FROM checked c WHERE c.reason IS NOT NULL GROUP BY c.source_file, c.reason
"""

STATE_MONTH_SALES_SQL = STORE_LINES_SQL + _LAST_MONTH_SQL + """
SELECT h.state_id, l.year, l.month, CAST(sum(l.cents) AS BIGINT) // 100 AS sales,
       count(DISTINCT (l.first, l.last, l.address, l.zip, l.invoice_ts)) AS invoices,
       count(DISTINCT (l.first, l.last, l.address, l.zip)) AS customers
FROM lines l LEFT JOIN homes h USING (zip)
GROUP BY h.state_id, l.year, l.month
"""
