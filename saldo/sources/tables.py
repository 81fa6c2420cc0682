"""Reading the warehouse's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.schemas import SOURCE_TABLES, TableSpec
from saldo.session import configure


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order with the spec's types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


class Tables:
    """Lazily read Parquet tables ``<folder>/<name>.parquet``.

    Scans are lazy, so only the columns and rows a plan uses are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        spec = SOURCE_TABLES.get(name)
        return conform(df, spec) if spec else df
