"""Comma-separated exports and imports of whole tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}
CSV_OPTIONS |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for a quoted empty field while reading; an unquoted one is NULL.
EMPTY = "\x00"


def write_single_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as exactly one comma-separated UTF-8 file with a header
    into ``folder``, replacing an earlier export there.

    Decimals are written in plain notation, NULL as an empty field, quotes
    doubled inside quoted fields.  One file is written by one task, so ``df``
    should be stored rows: that task then reads their packed columns, a fraction
    of what a shuffle would send it, and repeats none of the work behind them.
    """
    out = df.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).option("dateFormat", "yyyy-MM-dd").csv(folder)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text of ``df`` goes over several lines."""
    texts = [F.coalesce(F.col(name).rlike("[\\r\\n]"), F.lit(False)) for name, kind in df.dtypes if kind == "string"]
    return bool(texts) and not df.where(reduce(or_, texts)).isEmpty()


def read_csv_typed(spark: SparkSession, folder: str, schema_ddl: str, line_breaks: bool = True) -> DataFrame:
    """Read an export back as text, then cast each column by name to the
    given types (an explicit schema would bind by position instead).

    A file whose fields hold line breaks is read by one task; without
    ``line_breaks`` many tasks share it."""
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(line_breaks).lower()).option("inferSchema", "false").option("emptyValue", EMPTY).csv(folder)
    cols = []
    for part in schema_ddl.split(", "):
        name, type_name = part.split(" ", 1)
        text = F.when(F.col(f"`{name}`") == EMPTY, "").otherwise(F.col(f"`{name}`"))
        cols.append(text.cast(type_name).alias(name))
    return raw.select(*cols)
