"""CSV files in and out: header or positional reads, file-tagged multi-file reads, and a sink
that keeps text exactly as it is (no trimming of leading or trailing blanks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keep padding, blanks and backslashes as written, on both sides of the round trip. A quote inside a
# quoted field is doubled, as spreadsheets and statistics packages do.
KEEP_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV files. With ``schema`` columns are taken by position (a header line, when
    ``header`` is set, is skipped, not used for names); without it names come from the header and
    every column is text, so no type guessing happens on large inputs."""
    reader = spark.read.options(**KEEP_TEXT).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_tagged_csv(spark: SparkSession, folder: str, pattern: str,
                    schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Read every file in ``folder`` matching ``pattern`` (for example ``Sales_*.csv``), keeping
    each row's file name in ``source_file`` and its file split start in ``split_start``."""
    rows = (spark.read.options(**KEEP_TEXT).option("header", header)
            .option("pathGlobFilter", pattern).schema(schema).csv(folder))
    return rows.select("*", F.col("_metadata.file_name").alias("source_file"),
                       F.col("_metadata.file_block_start").alias("split_start"))


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save ``df`` as CSV with a header, replacing ``path``; text is written unchanged."""
    writer = df.write.mode("overwrite").options(**KEEP_TEXT).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
