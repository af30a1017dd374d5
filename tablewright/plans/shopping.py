"""How the store's customers shop: whether they come back, and which products they buy together.

Both reports read the accepted rows of the sales feed once, with one shuffle of the raw rows. What is
kept per customer (the months with an invoice) and per basket (its products) is a set, which repeated
rows don't enlarge: a customer or invoice with very many rows is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import small_side
from tablewright.plans.retail import CUSTOMER_KEY, INVOICE_KEY, STORE_LINES_SQL, validate_feed
from tablewright.sources.tables import read_tables


def customer_retention(accepted: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: the share of its customers who bought again.

    Months without a returning customer are listed too, up to the store's latest month.
    """
    month = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    customers = accepted.select(*CUSTOMER_KEY, month.alias("month")).groupBy(*CUSTOMER_KEY).agg(
        F.min("month").alias("won"), F.collect_set("month").alias("months"))
    active = customers.select("won", F.explode("months").alias("month")).groupBy(
        "won", (F.col("month") - F.col("won")).alias("since")).agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per calendar month.
    cohorts = active.groupBy("won").agg(
        F.map_from_entries(F.collect_list(F.struct("since", "active"))).alias("active"),
        F.max(F.col("won") + F.col("since")).alias("latest"))
    cohorts = cohorts.withColumn("latest", F.max("latest").over(Window.partitionBy()))
    rows = cohorts.select(
        F.make_date((F.col("won") / 12).cast("int"), F.col("won") % 12 + 1, F.lit(1)).alias("cohort"),
        F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("won"))).alias("months_since"),
        F.col("active").getItem(0).alias("customers"), F.col("active").alias("by_month"))
    returned = F.coalesce(F.try_element_at("by_month", F.col("months_since")), F.lit(0))
    return rows.select("cohort", "months_since", "customers", returned.alias("active"),
                       (returned / F.col("customers")).alias("retention"))


def product_pairs(accepted: DataFrame) -> DataFrame:
    """Every two products that share an invoice, and how much oftener they do than by chance.

    ``lift`` is the number of shared invoices over the number expected if products were bought
    independently. Pairs are counted in the tasks that list them, so only their counts are shuffled.
    """
    baskets = accepted.groupBy(*INVOICE_KEY).agg(
        F.array_sort(F.collect_set("prod_id")).alias("products"))
    # Each product also meets itself, which counts its invoices; the first one does so once a basket.
    firsts = baskets.select("products", F.posexplode("products").alias("place", "prod_a"))
    pairs = firsts.select(
        "place", "prod_a", F.explode(F.slice("products", F.col("place") + 1, F.size("products")))
        .alias("prod_b"))
    counts = pairs.groupBy("prod_a", "prod_b").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.count_if((F.col("place") == 0) & (F.col("prod_a") == F.col("prod_b"))).alias("leads")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    alone = counts.where("prod_a = prod_b")
    invoices = alone.agg(F.sum("leads")).first()[0]
    singles = small_side(alone.select("prod_a", F.col("baskets").alias("baskets_a")))
    others = small_side(alone.select("prod_b", F.col("baskets").alias("baskets_b")))
    both = counts.where("prod_a < prod_b").join(singles, "prod_a").join(others, "prod_b")
    lift = (F.col("baskets") * F.lit(invoices).cast("double")
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
    return both.select("prod_a", "prod_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (store_feed, store_states, store_zips, store_products)
# ---------------------------------------------------------------------------------------------

def _accepted(spark, folder: str) -> DataFrame:
    return validate_feed(*read_tables(spark, folder, "store_feed", "store_states", "store_zips",
                                      "store_products")).where("reason is null")


def customer_retention_job(spark, folder: str) -> DataFrame:
    return customer_retention(_accepted(spark, folder))


def product_pairs_job(spark, folder: str) -> DataFrame:
    return product_pairs(_accepted(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

CUSTOMER_RETENTION_SQL = STORE_LINES_SQL + """
, visits AS (SELECT DISTINCT first, last, address, zip, date_trunc('month', invoice_ts)::DATE AS month
             FROM lines),
  won AS (SELECT first, last, address, zip, min(month) AS cohort FROM visits GROUP BY ALL),
  sizes AS (SELECT cohort, count(*) AS customers FROM won GROUP BY cohort),
  spans AS (SELECT cohort, customers, unnest(range(date_diff(
                'month', cohort, (SELECT max(month) FROM visits)) + 1))::INTEGER AS months_since
            FROM sizes),
  returns AS (SELECT cohort, date_diff('month', cohort, month) AS months_since, count(*) AS active
              FROM visits JOIN won USING (first, last, address, zip) GROUP BY ALL)
SELECT cohort, months_since, customers, coalesce(active, 0) AS active,
       coalesce(active, 0) / customers AS retention
FROM spans LEFT JOIN returns USING (cohort, months_since)
"""

PRODUCT_PAIRS_SQL = STORE_LINES_SQL + """
, baskets AS (SELECT (first, last, address, zip, invoice_ts) AS invoice, prod_id FROM lines),
  singles AS (SELECT prod_id, count(*) AS baskets FROM baskets GROUP BY prod_id),
  pairs AS (SELECT a.prod_id AS prod_a, b.prod_id AS prod_b, count(*) AS baskets
            FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.prod_id < b.prod_id
            GROUP BY ALL)
SELECT prod_a, prod_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       p.baskets * (SELECT count(DISTINCT invoice) FROM baskets) / (a.baskets * b.baskets) AS lift
FROM pairs p JOIN singles a ON a.prod_id = prod_a JOIN singles b ON b.prod_id = prod_b
"""
