"""CSV files held as text in a column, each read by its own headings.

Spark's reader needs one schema for all files. Files exported over many years differ in the order,
spelling and number of their columns; here every record is matched with the headings of its own file,
and columns are found by clean name. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import clean_name
from tablewright.operators.joins import small_side

# Text outside quotes and whole quoted parts; a doubled quote is two quoted parts side by side.
_RECORD = r'(?:[^"\n]++|"[^"]*+")++'
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
NUMBER_PATTERNS = {"bigint": r"^-?[0-9]+$", "double": r"^-?[0-9]+(\.[0-9]+)?$"}


def _fields(record: Column) -> Column:
    """The record's fields without quotes and outer blanks."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    return F.transform(found, lambda field: F.trim(F.when(
        field.rlike('(?s)^".*"$'), F.replace(field.substr(F.lit(2), F.length(field) - 2),
                                             F.lit('""'), F.lit('"'))).otherwise(field)))


def csv_records(files: DataFrame, name_col: str, content_col: str) -> DataFrame:
    """``name_col``, ``record_no``, ``headings`` and ``fields`` of all records below the headings.

    Lines end in LF or CRLF, and empty lines don't count. Quoted fields may hold commas, line breaks
    and doubled quotes. ``record_no`` starts at 1 in every file. Headings are clean names. Null and
    empty texts have no records.
    """
    records = F.regexp_extract_all(F.col(content_col), F.lit(_RECORD), F.lit(0))
    records = F.filter(F.transform(records, lambda r: F.regexp_replace(r, "\r$", "")),
                       lambda r: r != "")
    headings = F.transform(_fields(F.get("records", F.lit(0))), lambda name: clean_name(name))
    return (files.select(name_col, records.alias("records")).where(F.size("records") > 1)
            .select(name_col, headings.alias("headings"), F.posexplode("records"))
            .where("pos > 0")
            .select(name_col, F.col("pos").cast("long").alias("record_no"), "headings",
                    _fields(F.col("col")).alias("fields")))


def is_whole(records: DataFrame) -> Column:
    """Whether a record has as many fields as its file has headings."""
    return F.size(records["fields"]) == F.size(records["headings"])


def typed_field(name: str, kind: str) -> Column:
    """The field under the first heading ``name``: null if it is missing, empty or no such number."""
    field = F.get("fields", (F.array_position("headings", F.lit(name)) - 1).cast("int"))
    if kind == "string":
        return F.nullif(field, F.lit("")).alias(name)
    pattern = NUMBER_PATTERNS["double" if kind == "double" else "bigint"]
    return F.when(field.rlike(pattern), field).try_cast(kind).alias(name)


def column_misfits(records: DataFrame, name_col: str, min_percent: int = 95) -> DataFrame:
    """Values that don't fit their column's type, and records that don't fit their headings.

    A column is one clean name over all files. Its type is the first of ``bigint``, ``double`` and
    ``string`` that fits at least ``min_percent`` of its non-empty values, by one aggregate over all
    values. Output: ``name_col``, ``record_no``, ``column_name``, ``problem`` (``type`` or
    ``length``), ``column_type`` and ``value``; the last two and the column are null for ``length``.
    """
    values = (records.where(is_whole(records))
              .select(name_col, "record_no", "headings",
                      F.posexplode(F.arrays_zip(F.col("headings").alias("name"),
                                                F.col("fields").alias("value"))))
              .where((F.col("col.value") != "")
                     & (F.array_position("headings", F.col("col.name")) == F.col("pos") + 1))
              .select(name_col, "record_no", F.col("col.name").alias("column_name"),
                      F.col("col.value").alias("value")))
    fits = {kind: F.col("value").rlike(pattern) for kind, pattern in NUMBER_PATTERNS.items()}

    def enough(kind: str) -> Column:
        return F.count_if(fits[kind]) * 100 >= F.count(F.lit(1)) * min_percent

    types = values.groupBy("column_name").agg(
        F.when(enough("bigint"), "bigint").when(enough("double"), "double").alias("column_type"))
    fit = F.when(F.col("column_type") == "bigint", fits["bigint"]).otherwise(fits["double"])
    wrong = values.join(small_side(types.where("column_type is not null")), "column_name").where(~fit)
    no_text = F.lit(None).cast("string")
    broken = records.where(~is_whole(records)).select(
        name_col, "record_no", no_text.alias("column_name"), F.lit("length").alias("problem"),
        no_text.alias("column_type"), no_text.alias("value"))
    return wrong.select(name_col, "record_no", "column_name", F.lit("type").alias("problem"),
                        "column_type", "value").unionByName(broken)
