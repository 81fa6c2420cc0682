"""Source appends on made-up feed lines: only new files are written."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from comparing import rows_of
from handmade import D

from saldo.jobs import feeds
from saldo.operators.merge import first_seen_rows
from saldo.operators.storage import Warehouse
from saldo.operators.temporal import effective_segments
from saldo.schemas import PRODUCTS

END = D(2999, 12, 31)


@pytest.fixture
def source(spark, tmp_path):
    lines = ["product_name,PRODUCT_RK,effective_from_date,effective_to_date"]
    lines += ["Вклад,2,2023-01-01,2999-12-31", '"Кредит, новый",3,2023-02-01,2999-12-31', "Карта,4,2023-02-01,2999-12-31", "x,y,2023-03-01,NA"]
    rows = [("product_info/1.csv", dt.datetime(2023, 3, 1), i + 1, bytearray(x.encode("cp1251"))) for i, x in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no bigint, line binary").write.parquet(f"{tmp_path}/feed_lines.parquet")
    spark.createDataFrame([(1, "Ипотека", D(2023, 1, 1), END)], PRODUCTS.ddl).write.parquet(f"{tmp_path}/products.parquet")
    return str(tmp_path)


def test_product_append_leaves_earlier_files_alone(spark, source):
    wh = Warehouse.for_run(spark, "appends")
    want = [(1, "Ипотека", D(2023, 1, 1), END), (3, "Кредит, новый", D(2023, 2, 1), END), (4, "Карта", D(2023, 2, 1), END)]
    assert rows_of(feeds.append_new_product_dates(spark, source, warehouse=wh)) == want
    before = files_of(wh, "rd/products")
    assert rows_of(feeds.append_new_product_dates(spark, source, warehouse=wh)) == want
    assert len(before) >= 2 and files_of(wh, "rd/products") == before


def files_of(wh: Warehouse, table: str) -> dict[str, int]:
    """The table's data files, with the time they were written."""
    found = [os.path.join(d, f) for d, _, names in os.walk(wh.path(table)) for f in names if f.startswith("part-")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_dictionary_top_up_appends_new_codes_only(spark, tmp_path):
    def deliver(name: str, day: int, *lines: str) -> None:
        lines = ("currency_cd,currency_name,effective_from_date,effective_to_date", *lines)
        rows = [(f"dict_currency/{name}.csv", dt.datetime(2023, 3, day), i + 1, bytearray(x.encode())) for i, x in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no bigint, line binary").write.mode("append").parquet(
            f"{tmp_path}/feed_lines.parquet"
        )

    wh = Warehouse.for_run(spark, "appends")
    codes = lambda: sorted(r.currency_cd or "-" for r in feeds.append_new_currency_codes(spark, str(tmp_path), warehouse=wh).collect())
    deliver("1", 1, "0300,Euro,2023-01-01,2999-12-31", "NA,unnamed,2023-01-01,2999-12-31")
    assert codes() == ["-", "0300"]
    first = files_of(wh, "dm/dict_currency")
    assert codes() == ["-", "0300"] and files_of(wh, "dm/dict_currency") == first
    deliver("2", 2, "300,Euro,2023-01-01,2999-12-31", "400,Yuan,2023-01-01,2999-12-31", "400,Yuan,2023-01-01,2999-12-31")
    assert codes() == ["-", "0300", "400", "400"]
    assert first.items() < files_of(wh, "dm/dict_currency").items()


def test_codes_come_from_the_first_file_that_holds_them(spark):
    rows = [(1, "a", 1), (1, "a", 2), (2, "a", 3), (2, "b", 4), (2, "b", 5), (3, "b", 6), (3, None, 7)]
    got = first_seen_rows(spark.createDataFrame(rows, "file int, code string, id int"), "code", ["file"])
    assert sorted(r.id for r in got.collect()) == [1, 2, 4, 5, 7]


def test_a_version_is_valid_on_the_last_date(spark):
    versions = spark.createDataFrame([(1, D(2018, 1, 1), D(9999, 12, 31), "x")], "k int, a date, b date, v string")
    got = effective_segments(versions, ["k"], "a", "b", ["v"]).collect()
    assert [tuple(r) for r in got] == [(1, D(2018, 1, 1), D(9999, 12, 31), "x")]
