"""Reading source CSV files straight from a folder into typed bronze rows.

Files are read as numbered lines, the form in which delivered files are kept,
so both ways of loading share one set of rules and every line, blank ones
included, is either loaded or rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources import feeds


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the CSV file(s) at or below ``path``: ``(file_name, received_at, line_no, line)``.

    Large files are read in blocks by many tasks. Spark numbers the lines of a
    task in order, so a line's number follows from its block's first number
    and the lines of the blocks before; no line is shuffled.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(path)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                     F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines")).withColumn(
        "_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    return lines.join(blocks, ["file_name", "_block"]).select(
        "file_name", "received_at", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "line")


def ingest_csv(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of the CSV file(s) at ``path``, all of them in the layout of ``table``."""
    parsed = feeds.parse_feed_lines(read_csv_lines(spark, path), earliest_copy_only=False, table=table)
    return feeds.typed_rows(parsed, table), feeds.rejected_lines(parsed)
