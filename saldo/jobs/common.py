"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from saldo.operators.files import SharedFiles
from saldo.operators.storage import Warehouse
from saldo.plans.runlog import RunLog
from saldo.schemas import SOURCE_TABLES
from saldo.session import TASK_SIZES, configure, shuffle_parts
from saldo.sources.tables import Tables

TURNOVER_MART = "dm/account_turnover"
BALANCE_MART = "dm/account_balance"
REPORT_MART = "dm/f101_report"

# The warehouse covers the first quarter of 2018; the snapshot is taken on the
# last day of 2017.
QUARTER_START = dt.date(2018, 1, 1)
QUARTER_END = dt.date(2018, 3, 31)
SNAPSHOT_DATE = dt.date(2017, 12, 31)


def setup(spark: SparkSession, source_dir: str, job: str, warehouse: Warehouse | None):
    files = SharedFiles(spark, source_dir.rstrip("/"))
    size = sum(files.size(f"{table}.parquet") for table in SOURCE_TABLES)
    parts = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_parts(spark, size))}
    configure(spark, TASK_SIZES | parts)
    wh = warehouse or Warehouse.for_run(spark, job)
    return Tables(spark, source_dir), wh, RunLog(wh)


def ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def current_table(wh: Warehouse, table: str, fallback: DataFrame) -> DataFrame:
    """The warehouse's copy of ``table`` if it has one, else ``fallback``
    (the source table it starts from)."""
    df = wh.read(table)
    return fallback if df is None else df
