"""Empty results, awkward feed lines and exact CSV exports."""

from __future__ import annotations

import datetime as dt

import pytest

from saldo.jobs import accounting
from saldo.operators.storage import Warehouse
from saldo.sources.csv_files import read_csv_typed, write_single_csv
from saldo.sources.feeds import PRODUCT_FEED, parse_feed


@pytest.mark.parametrize(
    "job, days",
    [
        (accounting.account_turnover_range, ("2018-02-01", "2018-01-01")),
        (accounting.account_balance_range, ("2018-02-01", "2018-01-01")),
        (accounting.ledger_report, ("2016-02-01",)),
        (accounting.opening_balances_seed, ("2016-01-01",)),
    ],
)
def test_empty_result_in_a_new_warehouse(spark, sf001, job, days):
    assert job(spark, sf001, *days).count() == 0


def lines(spark, name: str, rows: list[bytes]):
    at = dt.datetime(2022, 1, 1)
    made = [(name, at, i, bytearray(line)) for i, line in enumerate(rows, 1)]
    return spark.createDataFrame(made, "file_name string, delivered_at timestamp, line_no int, line binary")


def test_long_quoted_fields_are_read(spark):
    header = b"product_rk,product_name,effective_from_date,effective_to_date"
    long, quotes = "x" * 20_000, '""' * 5_000
    made = lines(spark, "product_info/20220101_a_01.csv", [header, *(f'1,"{v}",2022-01-01,2999-12-31'.encode() for v in (long, quotes))])
    got = parse_feed(made, PRODUCT_FEED).where("reason is null").orderBy("line_no").select("product_name").collect()
    assert [r[0] for r in got] == [long, '"' * 5_000]


def test_undefined_byte_rejects_its_line_only(spark):
    header = b"product_rk,product_name,effective_from_date,effective_to_date"
    made = lines(spark, "product_info/20220101_a_01.csv", [header, b"1,\x98,2022-01-01,2999-12-31", b"2,\xc0,2022-01-01,2999-12-31"])
    got = parse_feed(made, PRODUCT_FEED).orderBy("line_no").select("product_name", "reason").collect()
    assert got[0]["reason"] == "bad_value"
    assert tuple(got[1]) == ("А", None)


def test_csv_export_keeps_blanks_empty_text_and_null(spark):
    rows = [(1, " a "), (2, " "), (3, ""), (4, None), (5, 'say "x", y')]
    store = Warehouse.for_run(spark, "csv")
    write_single_csv(spark.createDataFrame(rows, "k int, v string"), store.path("out"))
    assert sorted(map(tuple, read_csv_typed(spark, store.path("out"), "k int, v string").collect())) == rows
