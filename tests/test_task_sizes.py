"""What one task holds stays the same as tables grow."""

from __future__ import annotations

import datetime as dt

import pytest
from comparing import explain, rows_of
from handmade import month_tables

from saldo.jobs import accounting
from saldo.jobs.common import setup
from saldo.operators.storage import Warehouse
from saldo.plans import balances as B
from saldo.plans import quality as Q
from saldo.plans import turnover as T


def test_jobs_read_tables_in_small_splits(spark, sf001):
    setup(spark, sf001, "task_sizes", None)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "8m"


def test_shuffles_start_with_more_parts_for_larger_tables(spark, tmp_path):
    def parts():
        setup(spark, str(tmp_path), "task_sizes", None)
        return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))

    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts() == least
    # Holes instead of rows: only the size of the table counts here.
    with open(tmp_path / "postings.parquet", "wb") as file:
        file.truncate(1 << 30)
    assert parts() > 1024 // 8 > least
    (tmp_path / "postings.parquet").unlink()
    assert parts() == least


def test_account_days_are_dealt_by_their_number(spark, monkeypatch):
    m = month_tables(spark)
    turnover = T.turnover(m["postings"], m["accounts"], m["rates"], "2018-01-01", "2018-01-31")
    seed = B.seed_balances(m["balances"], m["rates"], "2017-12-31")

    def balances():
        return B.balance_range(turnover, m["accounts"], seed, "2018-01-01", "2018-01-31")

    expected = rows_of(balances())
    monkeypatch.setattr(B, "DAYS_PER_TASK", 5)
    parts = m["accounts"].count() * 31 // 5 + 1
    assert B._parts(m["accounts"], dt.date(2018, 1, 1), dt.date(2018, 1, 31)) == parts
    assert f", {parts}), REPARTITION_BY_NUM" in explain(balances())
    assert rows_of(balances()) == expected
    legacy = B.balance_range_compat(turnover, m["accounts"], seed, "2018-01-01", "2018-01-31")
    assert f", {parts}), REPARTITION_BY_NUM" in explain(legacy)


def test_legs_are_totalled_before_they_meet_accounts(spark):
    m = month_tables(spark)
    assert "LeftAnti" not in explain(Q.unknown_posting_accounts(m["postings"], m["accounts"]))


def test_anchored_balances_are_written_once(spark, sf001):
    wh = Warehouse.for_run(spark, "anchored")
    accounting.snapshot_anchored_balances(spark, sf001, warehouse=wh)
    assert not [place for place in wh.made if place.startswith("_staging/anchored")]
