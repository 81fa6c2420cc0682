"""Reading delivered feed files from a folder.

Files lie in ``file_name=<name>/delivered_at=<time>/`` below one folder, so a
delivery keeps its name and time.  A large file is read by several tasks; its
lines are numbered from the number of lines in the blocks before theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's bytes with its file, its block and its place among the
    lines that the task read.  Store the result before numbering the lines:
    another scan may share the blocks out differently."""
    lines = spark.read.schema("value string, file_name string, delivered_at timestamp").text(folder, lineSep="\n")
    return lines.select(
        "file_name",
        "delivered_at",
        F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, delivered_at, line_no, line`` from the stored lines."""
    # One row per block of a file, tens of megabytes of lines each.
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(blocks, ["path", "block"]).select("file_name", "delivered_at", number.alias("line_no"), "line")
