"""Run log: jobs append start, end and error events; the history is a query.

Events are appended, never updated, so a failed run keeps its error event and
a run that died keeps its start event with no end.  An event is one small file,
written without a Spark job.  Once a log has written many, it merges them into one.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.storage import Warehouse

NEW_EVENTS = "logs/new_run_events"
MERGED_EVENTS = "logs/run_events"
EVENT_SCHEMA = (
    "run_id string, job string, event string, log_level string, message string, event_ts timestamp_ntz"
)
# Event files that are merged into one.
MERGED_AT = 200


class RunLog:
    """Appends run events to the warehouse's log."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.written: list[str] = []
        self.merging = threading.Lock()

    def event(self, run_id: str, job: str, event: str, level: str, message: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")
        name = f"{NEW_EVENTS}/{uuid.uuid4().hex}.json"
        row = {"run_id": run_id, "job": job, "event": event, "log_level": level, "message": message, "event_ts": now}
        self.warehouse.files.put(name, json.dumps(row))
        with self.merging:
            self.written.append(name)
            if len(self.written) >= MERGED_AT:
                self.merge()

    def merge(self) -> None:
        """Put the events that this log wrote into one file.  Between the write and
        the removal they are there twice, which :meth:`events` evens out."""
        self.read(self.written).coalesce(1).write.parquet(self.warehouse.path(f"{MERGED_EVENTS}/part={uuid.uuid4().hex}"))
        for name in self.written:
            self.warehouse.files.delete(name)
        self.written = []

    def read(self, names: list[str]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(EVENT_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return reader.json([self.warehouse.path(name) for name in names])

    @contextmanager
    def run(self, job: str, message: str = ""):
        """Log the start of ``job``, then its end or its error (re-raised)."""
        run_id = uuid.uuid4().hex
        self.event(run_id, job, "start", "INFO", message or f"{job} started")
        try:
            yield run_id
        except Exception as exc:
            self.event(run_id, job, "error", "ERROR", f"{type(exc).__name__}: {exc}")
            raise
        self.event(run_id, job, "end", "INFO", f"{job} finished")

    def events(self) -> DataFrame:
        events = self.warehouse.spark.createDataFrame([], EVENT_SCHEMA)
        if self.warehouse.files.names(NEW_EVENTS):
            events = events.union(self.read([NEW_EVENTS]))
        merged = self.warehouse.read(MERGED_EVENTS)
        return events.union(merged.select(*events.columns)).distinct() if merged is not None else events


def run_history(events: DataFrame) -> DataFrame:
    """One row per run: start and end times, final level and message.

    The end is the time of the end or error event, NULL while none exists;
    level and message come from the run's latest event.
    """
    finished = F.col("event").isin("end", "error")
    return events.groupBy("run_id", "job").agg(
        F.min(F.when(F.col("event") == "start", F.col("event_ts"))).alias("start_timestamp"),
        F.max(F.when(finished, F.col("event_ts"))).alias("end_timestamp"),
        F.max_by("log_level", F.struct("event_ts", finished)).alias("log_level"),
        F.max_by("message", F.struct("event_ts", finished)).alias("log_message"),
    ).select(
        F.col("run_id").alias("log_id"),
        F.col("job").alias("table_name"),
        "start_timestamp",
        "end_timestamp",
        "log_level",
        "log_message",
    )
