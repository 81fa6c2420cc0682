"""Writing tables: full refresh, date-slice replacement and appends.

Tables are Parquet folders below one root, which must be shared storage on a
cluster (see :func:`saldo.session.shared_root`).  Every replacement is written to
a folder of its own.  Then a new list of the folders that make up the table is
put in place with a single rename.  So a reader, or a job that was stopped at any
point, finds the table as it was before or after a write, never in between; a
write can read the table that it replaces; and a load that fails its checks
leaves the table alone.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from saldo.functions.columns import as_date
from saldo.operators.files import SharedFiles
from saldo.session import configure, shared_root

# Lists of a table's folders, by number; the newest one counts.
VERSIONS = "_versions"


class LimitExceeded(ValueError):
    """A load breaks more rules than it may; its table was not replaced."""


class Warehouse:
    """Parquet tables below ``root``; one writer at a time and table is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark, self.root)
        self.made: list[str] = []

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "run") -> "Warehouse":
        """A fresh warehouse folder below the session's shared root."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{shared_root(spark)}/saldo/{name}-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version(self, table: str) -> tuple[int, dict | None]:
        """The number and content of the table's newest list of folders."""
        names = self.files.names(f"{table}/{VERSIONS}")
        return (int(names[-1][:8]), json.loads(self.files.read(f"{table}/{VERSIONS}/{names[-1]}"))) if names else (0, None)

    def read(self, table: str) -> DataFrame | None:
        """The table, or None when it has never been written."""
        _, listed = self.version(table)
        if listed is not None:
            return self.read_parts(table, listed["parts"], StructType.fromJson(listed["schema"]))
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as exc:
            # A table whose every slice was empty has a folder but no files.
            if any(x in str(exc) for x in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
                return None
            raise

    def read_parts(self, table: str, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        return reader.parquet(*[f"{self.path(table)}/{part}" for part in parts]).select(*schema.names)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a new staging name and return the written rows.
        This cuts the plan's lineage: a lost executor's work is repeated from here."""
        place = f"_staging/{name}/{uuid.uuid4().hex}"
        self.made.append(place)
        df.write.mode("overwrite").parquet(self.path(place))
        return self.spark.read.parquet(self.path(place))

    def write(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | list[str] | None = None,
        replaced: Callable[[dict[str, str]], bool] | None = None,
        limits: dict[str, tuple[Column, int]] | None = None,
    ) -> DataFrame:
        """Replace the table with ``df``, which may read it; return the rows written.

        With ``replaced`` only the partitions go for whose values (as in their
        folder names) it is true.  ``limits`` names rules, each with a condition
        and how many rows may meet it.  They are counted while the rows are
        written; beyond a limit the table stays as it was.
        """
        keys = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        number, listed = self.version(table)
        part = f"write={uuid.uuid4().hex}"
        self.made.append(f"{table}/{part}")
        schema, watched = df.schema, None
        if limits:
            watched = Observation()
            df = df.observe(watched, *[F.count(F.when(broken, 1)).alias(rule) for rule, (broken, _) in limits.items()])
        # Adaptive execution groups small partitions into one task and splits
        # large ones, so files stay near the advisory size.
        df = df.hint("rebalance", *keys) if keys else df
        df.write.partitionBy(*keys).parquet(f"{self.path(table)}/{part}")
        if watched is not None:
            broken = {rule: n for rule, n in watched.get.items() if n > limits[rule][1]}
            if broken:
                raise LimitExceeded(f"{table} was not replaced, as too many rows break its rules: {broken}")
        kept = self.left(table, listed["parts"], keys, replaced) if listed and replaced else []
        new = [part] if not keys or self.files.names(f"{table}/{part}") else []
        self.files.put(f"{table}/{VERSIONS}/{number + 1:08d}.json", json.dumps({"schema": schema.jsonValue(), "parts": kept + new}))
        return self.read_parts(table, new, schema)

    def left(self, table: str, parts: list[str], keys: list[str], replaced: Callable[[dict[str, str]], bool]) -> list[str]:
        """The folders of ``parts`` without the replaced partitions."""
        out = []
        for part in parts:
            inside = [part]
            for _ in range(len(keys) - part.count("/")):
                inside = [f"{folder}/{name}" for folder in inside for name in self.files.names(f"{table}/{folder}")]
            kept = [p for p in inside if not replaced(dict(x.split("=", 1) for x in p.split("/")[1:]))]
            out += [part] if len(kept) == len(inside) else kept
        return out

    def start(self, df: DataFrame, table: str) -> DataFrame:
        """The table, first written from ``df`` if the warehouse lacks it."""
        current = self.read(table)
        return self.write(df, table) if current is None else current

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Add the rows of ``df`` as new files, none if there are no rows; return them."""
        staged = self.stage(df, table)
        return staged if staged.isEmpty() else self.write(staged, table, replaced=lambda values: False)

    def replace_dates(self, df: DataFrame, table: str, date_col: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
        """Replace the table's rows dated start..end with ``df``'s rows, all days at
        once; return them.  Days that ``df`` leaves empty end with no rows, and other
        days are not touched.  ``df`` may be computed from the table itself."""
        start, end = as_date(start), as_date(end)
        inside = lambda values: start.isoformat() <= values[date_col] <= end.isoformat()
        return self.write(df.where(F.col(date_col).between(start, end)), table, date_col, inside)

    def replace_days(self, df: DataFrame, table: str, date_col: str, days: list) -> DataFrame:
        """Replace the table's rows on the listed days with ``df``'s rows."""
        days = {as_date(day) for day in days}
        names = {day.isoformat() for day in days}
        return self.write(df.where(F.col(date_col).isin(*days)), table, date_col, lambda values: values[date_col] in names)

    def clean(self) -> None:
        """Delete what this object staged, and what it wrote for tables that have
        been replaced since.  Call it when no result of the run is read any more."""
        for place in self.made:
            table, _, part = place.rpartition("/")
            listed = self.version(table)[1] if part.startswith("write=") else None
            if not any(p.startswith(part) for p in (listed or {"parts": []})["parts"]):
                self.files.delete(place)
        self.made = []
