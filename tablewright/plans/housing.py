"""Property-sale cleaning: fill missing addresses from sibling sales, split addresses, recode the
vacancy flag and remove resubmitted sales.

The steps run in this order inside one lazy plan: fill, split, recode, deduplicate, drop. Filling
comes before deduplication, so two sales that are equal only once the address is filled count as
duplicates.

Scale: the donor address and the surviving sale of each duplicate group are found with map-side
combined ``min_by`` / ``min`` aggregates; the survivors are then picked by a semi join on the
unique sale id, so a parcel or a group of copies holding much of the table is never sorted in a
single window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import after_first, before_first, part_from_right
from tablewright.operators.ordering import number_rows, rank_rows
from tablewright.sources.tables import read_table

DUPLICATE_KEY = ["parcel_id", "filled_address", "sale_price", "sale_date", "legal_reference"]
DROPPED = ["owner_address", "tax_district", "property_address", "sale_date"]
VACANT_CODES = {"Y": "Yes", "N": "No"}


def address_donors(sales: DataFrame) -> DataFrame:
    """Per parcel, the address of its lowest-id sale that has one."""
    with_address = sales.where(F.col("property_address").isNotNull())
    return with_address.groupBy("parcel_id").agg(
        F.min_by("property_address", "unique_id").alias("donor_address"))


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Add ``filled_address``: the sale's own address, else its parcel's donor address."""
    donors = address_donors(sales)
    return sales.join(donors, "parcel_id", "left").withColumn(
        "filled_address", F.coalesce(F.col("property_address"), F.col("donor_address"))
    ).drop("donor_address")


def duplicate_groups(filled: DataFrame) -> DataFrame:
    """Per duplicate group (nulls equal): the kept (lowest) id and the group size."""
    return filled.groupBy(*DUPLICATE_KEY).agg(F.min("unique_id").alias("kept_id"),
                                              F.count(F.lit(1)).alias("group_size"))


def clean_housing(sales: DataFrame) -> DataFrame:
    """The cleaned sale table (one row per surviving sale)."""
    filled = fill_addresses(sales)
    recode = F.col("sold_as_vacant")
    for raw, label in VACANT_CODES.items():
        recode = F.when(F.col("sold_as_vacant") == raw, label).otherwise(recode)
    shaped = filled.withColumns({
        "sale_date_converted": F.to_date("sale_date"),
        "property_split_address": before_first("filled_address"),
        "property_split_city": after_first("filled_address"),
        "owner_split_address": part_from_right("owner_address", 3),
        "owner_split_city": part_from_right("owner_address", 2),
        "owner_split_state": part_from_right("owner_address", 1),
        "sold_as_vacant": recode,
    })
    kept = duplicate_groups(filled).select(F.col("kept_id").alias("unique_id"))
    survivors = shaped.join(kept, "unique_id", "left_semi")
    return survivors.drop(*DROPPED, "filled_address").select(
        "unique_id", "parcel_id", "land_use", "sale_price", "legal_reference", "sold_as_vacant",
        "owner_name", "acreage", "land_value", "building_value", "total_value", "year_built",
        "bedrooms", "full_bath", "half_bath", "sale_date_converted", "property_split_address",
        "property_split_city", "owner_split_address", "owner_split_city", "owner_split_state")


def publish_clean_housing(sales: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table to ``path`` in place of any earlier version and read it back."""
    clean_housing(sales).write.mode("overwrite").parquet(path)
    return sales.sparkSession.read.parquet(path)


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Sales removed as duplicates, each with the kept sale's id and its group size."""
    filled = fill_addresses(sales)
    groups = duplicate_groups(filled)
    keyed = groups.select(*[F.col(k).alias(f"_g_{k}") for k in DUPLICATE_KEY],
                          "kept_id", "group_size")
    cond = [filled[k].eqNullSafe(keyed[f"_g_{k}"]) for k in DUPLICATE_KEY]
    joined = filled.join(keyed.where(F.col("group_size") > 1), cond)
    return joined.where(F.col("unique_id") != F.col("kept_id")).select(
        "unique_id", "kept_id", "group_size")


def parcel_address_donors(sales: DataFrame) -> DataFrame:
    """Each sale missing its address beside every other sale of the same parcel.

    This lists pairs by definition; it is bounded by the number of sales per parcel, and only
    address-less sales form the left side.
    """
    missing = sales.where(F.col("property_address").isNull()).select(
        F.col("unique_id").alias("a_id"), "parcel_id")
    others = sales.select(F.col("unique_id").alias("b_id"), F.col("parcel_id").alias("_p"),
                          F.col("property_address").alias("b_address"))
    pairs = missing.join(others, (F.col("parcel_id") == F.col("_p"))
                         & (F.col("a_id") != F.col("b_id")))
    return pairs.select("a_id", "parcel_id", "b_id", "b_address",
                        F.col("b_address").alias("filled_address"))


def resale_price_changes(cleaned: DataFrame) -> DataFrame:
    """Every sale that follows an earlier one of its parcel: days held and price change.

    ``cleaned`` is the cleaned table. Sales are numbered by parcel, date and id over the whole table
    and joined with the number before, so a parcel with very many sales is spread over tasks.
    """
    order = ["parcel_id", "sale_date_converted", "unique_id"]
    sales = number_rows(cleaned.select(*order, "sale_price"), order, "position")
    earlier = sales.select(
        (F.col("position") + 1).alias("position"), F.col("parcel_id").alias("previous_parcel"),
        F.col("unique_id").alias("previous_id"), F.col("sale_price").alias("previous_price"),
        F.col("sale_date_converted").alias("previous_date"))
    pairs = sales.join(earlier, "position").where(F.col("parcel_id") == F.col("previous_parcel"))
    return pairs.select(
        "unique_id", "parcel_id", "previous_id",
        F.datediff("sale_date_converted", "previous_date").alias("days_held"), "previous_price",
        "sale_price", F.try_divide("sale_price", "previous_price").alias("price_ratio"))


def assessment_ratios(cleaned: DataFrame) -> DataFrame:
    """How evenly property is assessed: assessed value over sale price, per land use and year.

    ``dispersion`` is the mean distance from the median ratio in percent of it, and a
    ``price_differential`` above 1 means that dear property is assessed lower. Medians are exact:
    sales are numbered in order of group and ratio over the whole table, so a group that holds most
    sales is still spread over tasks.
    """
    group = F.struct("land_use", F.year("sale_date_converted").alias("sale_year"))
    sales = cleaned.where("total_value > 0 and sale_price > 0").where(
        F.col("sale_price") < float("inf")).select(
        group.alias("group"), "unique_id", "total_value", "sale_price",
        (F.col("total_value") / F.col("sale_price")).alias("ratio"))
    placed = number_rows(sales, ["group", "ratio", "unique_id"], "position")
    totals = placed.groupBy("group").agg(
        F.count(F.lit(1)).alias("sales"), F.min("position").alias("start"),
        F.avg("ratio").alias("mean_ratio"),
        (F.sum("total_value") / F.sum("sale_price")).alias("weighted_ratio"))
    middle = [F.col("start") + F.floor((F.col("sales") - F.lit(i)) / 2) for i in (1, 0)]
    medians = placed.join(totals.select("group", "sales", "start"), "group").where(
        F.col("position").between(*middle)).groupBy("group").agg(
        F.avg("ratio").alias("median_ratio"))
    distances = placed.join(medians, "group").groupBy("group", "median_ratio").agg(
        F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))).alias("distance"))
    return totals.join(distances, "group").select(
        "group.*", "sales", "median_ratio", "weighted_ratio",
        (100 * F.col("distance") / F.col("median_ratio")).alias("dispersion"),
        (F.col("mean_ratio") / F.col("weighted_ratio")).alias("price_differential"))


def vacant_flag_counts(sales: DataFrame) -> DataFrame:
    """Sales per raw vacancy flag value before recoding, smallest count first."""
    counts = sales.groupBy("sold_as_vacant").agg(F.count("sold_as_vacant").alias("sales"))
    return rank_rows(counts, [F.col("sales"), F.col("sold_as_vacant").asc_nulls_first()])


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of stored tables (parcel_sales)
# ---------------------------------------------------------------------------------------------

def resale_price_changes_job(spark, folder: str) -> DataFrame:
    return resale_price_changes(clean_housing(read_table(spark, folder, "parcel_sales")))


def assessment_ratio_study_job(spark, folder: str) -> DataFrame:
    return assessment_ratios(clean_housing(read_table(spark, folder, "parcel_sales")))


def housing_clean_job(spark, folder: str) -> DataFrame:
    from tablewright.session import scratch_path
    return publish_clean_housing(read_table(spark, folder, "parcel_sales"),
                                 scratch_path(spark, "parcel_sales_clean"))


def housing_duplicate_sales_job(spark, folder: str) -> DataFrame:
    return duplicate_sales(read_table(spark, folder, "parcel_sales"))


def parcel_address_donors_job(spark, folder: str) -> DataFrame:
    return parcel_address_donors(read_table(spark, folder, "parcel_sales"))


def vacant_flag_counts_job(spark, folder: str) -> DataFrame:
    return vacant_flag_counts(read_table(spark, folder, "parcel_sales"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

_FILLED_SQL = """
WITH donors AS (
    SELECT parcel_id, arg_min(property_address, unique_id) AS donor
    FROM parcel_sales WHERE property_address IS NOT NULL GROUP BY parcel_id),
filled AS (
    SELECT s.*, coalesce(s.property_address, d.donor) AS filled_address
    FROM parcel_sales s LEFT JOIN donors d USING (parcel_id)),
grouped AS (
    SELECT *, min(unique_id) OVER (PARTITION BY parcel_id, filled_address, sale_price, sale_date,
                                                legal_reference) AS kept_id,
              count(*) OVER (PARTITION BY parcel_id, filled_address, sale_price, sale_date,
                                          legal_reference) AS group_size
    FROM filled)
"""

HOUSING_DUPLICATE_SALES_SQL = _FILLED_SQL + """
SELECT unique_id, kept_id, group_size FROM grouped WHERE unique_id <> kept_id
"""

PARCEL_ADDRESS_DONORS_SQL = """
SELECT a.unique_id AS a_id, a.parcel_id, b.unique_id AS b_id, b.property_address AS b_address,
       b.property_address AS filled_address
FROM parcel_sales a JOIN parcel_sales b
  ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

VACANT_FLAG_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(sold_as_vacant), sold_as_vacant NULLS FIRST) AS rank,
       sold_as_vacant, count(sold_as_vacant) AS sales
FROM parcel_sales GROUP BY sold_as_vacant
"""

HOUSING_CLEAN_SQL = """
WITH donors AS (
    SELECT parcel_id, arg_min(property_address, unique_id) AS donor
    FROM parcel_sales WHERE property_address IS NOT NULL GROUP BY parcel_id),
filled AS (
    SELECT s.*, coalesce(s.property_address, d.donor) AS filled_address
    FROM parcel_sales s LEFT JOIN donors d USING (parcel_id)),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY parcel_id, filled_address, sale_price, sale_date,
                                              legal_reference ORDER BY unique_id) AS rn
    FROM filled),
parts AS (SELECT *, string_split_regex(owner_address, '[,.]') AS op FROM kept WHERE rn = 1)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
       CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END
           AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms,
       full_bath, half_bath, CAST(sale_date AS DATE) AS sale_date_converted,
       CASE WHEN strpos(filled_address, ',') > 0
            THEN substr(filled_address, 1, strpos(filled_address, ',') - 1)
            ELSE filled_address END AS property_split_address,
       CASE WHEN strpos(filled_address, ',') > 0
            THEN substr(filled_address, strpos(filled_address, ',') + 1) END
           AS property_split_city,
       CASE WHEN len(op) <= 4 AND len(op) >= 3 AND op[len(op) - 2] <> ''
            THEN op[len(op) - 2] END AS owner_split_address,
       CASE WHEN len(op) <= 4 AND len(op) >= 2 AND op[len(op) - 1] <> ''
            THEN op[len(op) - 1] END AS owner_split_city,
       CASE WHEN len(op) <= 4 AND op[len(op)] <> '' THEN op[len(op)] END AS owner_split_state
FROM parts
"""

RESALE_PRICE_CHANGES_SQL = f"""
WITH cleaned AS ({HOUSING_CLEAN_SQL}),
paired AS (
    SELECT unique_id, parcel_id, lag(unique_id) OVER sales AS previous_id,
           date_diff('day', lag(sale_date_converted) OVER sales, sale_date_converted) AS days_held,
           lag(sale_price) OVER sales AS previous_price, sale_price
    FROM cleaned
    WINDOW sales AS (PARTITION BY parcel_id ORDER BY sale_date_converted, unique_id))
SELECT *, sale_price / nullif(previous_price, 0) AS price_ratio
FROM paired WHERE previous_id IS NOT NULL
"""

ASSESSMENT_RATIO_STUDY_SQL = f"""
WITH rated AS (
    SELECT *, total_value / sale_price AS ratio, year(sale_date_converted)::INTEGER AS sale_year
    FROM ({HOUSING_CLEAN_SQL}) WHERE total_value > 0 AND sale_price > 0 AND isfinite(sale_price)),
medians AS (SELECT *, median(ratio) OVER (PARTITION BY land_use, sale_year) AS middle FROM rated)
SELECT land_use, sale_year, count(*) AS sales, min(middle) AS median_ratio,
       sum(total_value) / sum(sale_price) AS weighted_ratio,
       100 * avg(abs(ratio - middle)) / min(middle) AS dispersion,
       avg(ratio) / (sum(total_value) / sum(sale_price)) AS price_differential
FROM medians GROUP BY land_use, sale_year
"""
