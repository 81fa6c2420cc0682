"""Writes: slice replacement, full refresh and the CSV export round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from comparing import rows_of
from handmade import D, money
from pyspark.sql import functions as F

from saldo.operators.storage import LimitExceeded, Warehouse
from saldo.plans import runlog
from saldo.plans.runlog import RunLog, run_history
from saldo.sources.csv_files import read_csv_typed, write_single_csv

SCHEMA = "on_date date, account_rk bigint, amount decimal(23,8), note string"


def test_replace_dates_clears_empty_days_and_keeps_others(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    first = spark.createDataFrame([(D(2018, 1, d), 1, money(d), "x") for d in (1, 2, 3)], SCHEMA)
    wh.replace_dates(first, "mart", "on_date", "2018-01-01", "2018-01-03")
    second = spark.createDataFrame([(D(2018, 1, 2), 2, money(20), "y")], SCHEMA)
    wh.replace_dates(second, "mart", "on_date", "2018-01-02", "2018-01-03")
    got = sorted((r.on_date.day, r.account_rk) for r in wh.read("mart").collect())
    assert got == [(1, 1), (2, 2)]
    wh.replace_dates(second, "mart", "on_date", "2018-01-02", "2018-01-03")
    assert sorted((r.on_date.day, r.account_rk) for r in wh.read("mart").collect()) == [(1, 1), (2, 2)]


def test_overwrite_reads_and_writes_the_same_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    df = spark.createDataFrame([(D(2018, 1, 1), 1, money(1), "a")], SCHEMA)
    wh.write(df, "t")
    wh.write(wh.read("t").unionByName(df), "t")
    assert wh.read("t").count() == 2


def test_csv_round_trip_is_exact(spark):
    folder = tempfile.mkdtemp(prefix="saldo-csv-") + "/export"
    # made-up text with commas, quotes, a line break, Cyrillic and NULLs
    df = spark.createDataFrame(
        [
            (D(2018, 1, 1), 1, money(0), 'a, "quoted"\nline'),
            (D(2018, 1, 2), 2, None, "Кредит"),
            (None, 3, money("-12.5"), None),
        ],
        SCHEMA,
    )
    write_single_csv(df, folder)
    back = read_csv_typed(spark, folder, SCHEMA)
    assert rows_of(back) == rows_of(df)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1


def test_run_history_keeps_failed_and_unfinished_runs(spark):
    log = RunLog(Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-")))
    with log.run("finished_job"):
        pass
    with pytest.raises(ValueError):
        with log.run("failing_job"):
            raise ValueError("made-up failure for the test")
    log.event("run-without-end", "crashed_job", "start", "INFO", "crashed_job started")
    rows = {r.table_name: r for r in run_history(log.events()).collect()}
    assert rows["finished_job"].log_level == "INFO" and rows["finished_job"].end_timestamp is not None
    assert rows["failing_job"].log_level == "ERROR" and "made-up failure" in rows["failing_job"].log_message
    assert rows["crashed_job"].end_timestamp is None
    assert rows["finished_job"].start_timestamp <= rows["finished_job"].end_timestamp


def test_a_stopped_write_leaves_the_table_as_it_was(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    days = lambda amount: spark.createDataFrame([(D(2018, 1, d), 1, money(amount), "x") for d in (1, 2, 3)], SCHEMA)
    amounts = lambda: [r.amount for r in wh.read("mart").orderBy("on_date").collect()]
    wh.replace_dates(days(1), "mart", "on_date", "2018-01-01", "2018-01-03")
    open_reader = wh.read("mart")

    def stop(*args):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:  # all files are written, but the table is not switched yet
        patched.setattr(wh.files, "put", stop)
        with pytest.raises(RuntimeError):
            wh.replace_dates(days(2), "mart", "on_date", "2018-01-02", "2018-01-03")
    assert amounts() == [1, 1, 1]
    wh.replace_dates(days(3), "mart", "on_date", "2018-01-02", "2018-01-03")
    assert amounts() == [1, 3, 3]
    assert open_reader.agg({"amount": "sum"}).first()[0] == 3  # who was reading goes on with the old rows
    wh.clean()
    assert amounts() == [1, 3, 3]


def test_a_load_over_its_limit_does_not_replace_the_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    rows = spark.createDataFrame([(D(2018, 1, 1), 1, None, "a"), (D(2018, 1, 1), 2, None, "b"), (D(2018, 1, 1), 3, money(1), "c")], SCHEMA)
    unknown = F.col("amount").isNull()
    assert wh.write(rows, "t", limits={"unknown amount": (unknown, 2)}).count() == 3
    with pytest.raises(LimitExceeded, match="unknown amount"):
        wh.write(rows.limit(2), "t", limits={"unknown amount": (unknown, 1)})
    assert wh.read("t").count() == 3


def test_empty_slices_and_empty_tables_stay_readable(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    one = spark.createDataFrame([(D(2018, 1, 1), 1, money(1), "a")], SCHEMA)
    wh.write(one, "t", "on_date")
    assert wh.replace_days(one.limit(0), "t", "on_date", ["2018-01-01"]).count() == 0
    assert wh.read("t").count() == 0 and wh.read("t").columns == one.columns
    assert wh.append(one.limit(0), "u").count() == 0 and wh.read("u") is None


def test_many_runs_leave_few_files_and_the_same_history(spark, monkeypatch):
    monkeypatch.setattr(runlog, "MERGED_AT", 40)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    log = RunLog(wh)
    for i in range(65):
        with log.run(f"job{i}"):
            pass
    files = [f for d, _, names in os.walk(wh.path("logs")) for f in names if f[0] not in "._"]
    assert len(files) == 3 + 130 - 120
    rows = run_history(log.events()).collect()
    assert len(rows) == 65 and all(r.end_timestamp >= r.start_timestamp for r in rows)
