"""Feed parsing, validation and the merge strategies of the loads.

Feed files written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest
from comparing import rows_of
from handmade import D, money
from pyspark.sql import functions as F

from saldo.jobs import accounting, feeds
from saldo.jobs.feeds import load_accounts, load_balances, nightly_feed_load
from saldo.operators.merge import append_new_dates
from saldo.operators.storage import LimitExceeded, Warehouse
from saldo.plans import balances as B
from saldo.plans import loads as LD
from saldo.plans.runlog import RunLog
from saldo.schemas import ACCOUNTS, FEED_LINES, LEDGER_ACCOUNTS, OPENING_BALANCES, PRODUCTS
from saldo.sources import feeds as FD
from saldo.sources.tables import Tables


def feed(spark, files):
    """feed_lines rows from {file_name: (delivered_at, [text lines], charset)}."""
    rows = []
    for name, (when, lines, charset) in files.items():
        for i, text in enumerate(lines, start=1):
            rows.append((name, when, i, bytearray(text.encode(charset))))
    return spark.createDataFrame(rows, FEED_LINES.ddl)


T1 = dt.datetime(2018, 1, 2, 0, 5)
T2 = dt.datetime(2018, 1, 3, 0, 5)


def test_balance_feed_parsing_and_reasons(spark):
    lines = feed(
        spark,
        {
            "ft_balance_f/20180102_a.csv": (
                T1,
                [
                    "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
                    "31.12.2017;1;34;10.5",
                    "1.1.2018;2;34;NA",
                    '01.01.2018;3;"34";"7"',
                    "2017-12-31;4;34;1",
                    "31.12.2017;;34;1",
                    "31.12.2017;5;34",
                    "31.12.2017;6;34;abc",
                ],
                "utf-8",
            ),
            "ft_balance_f/20180103_b.csv": (T2, ["account_rk;on_date;balance_out;currency_rk", "1;31.12.2017;;44"], "utf-8"),
            "ft_balance_f/20180104_c.csv": (T2, ["ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"], "utf-8"),
        },
    )
    parsed = FD.parse_feed(lines, FD.BALANCE_FEED)
    got = {(r.file_name[-5], r.line_no): (r.on_date, r.account_rk, r.currency_rk, r.balance_out, r.reason) for r in parsed.collect()}
    assert got == {
        ("a", 2): (D(2017, 12, 31), 1, 34, money(10.5), None),
        ("a", 3): (D(2018, 1, 1), 2, 34, None, None),
        ("a", 4): (D(2018, 1, 1), 3, 34, money(7), None),
        ("a", 5): (None, 4, 34, money(1), "bad_value"),
        ("a", 6): (D(2017, 12, 31), None, 34, money(1), "missing_required"),
        ("a", 7): (D(2017, 12, 31), 5, 34, None, "bad_value"),
        ("a", 8): (D(2017, 12, 31), 6, 34, None, "bad_value"),
        ("b", 2): (D(2017, 12, 31), 1, 44, None, None),
    }
    target = spark.createDataFrame([(D(2017, 12, 31), 1, 34, money(99)), (D(2017, 12, 31), 9, 34, money(1))], OPENING_BALANCES.ddl)
    once = LD.upsert_feed(lines, FD.BALANCE_FEED, target).table.cache()
    table = {(r.on_date, r.account_rk): (r.currency_rk, r.balance_out) for r in once.collect()}
    # the later file's row wins and its NULL balance overwrites the value
    assert table[(D(2017, 12, 31), 1)] == (44, None)
    assert table[(D(2017, 12, 31), 9)] == (34, money(1))
    assert len(table) == 4
    assert rows_of(LD.upsert_feed(lines, FD.BALANCE_FEED, once).table) == rows_of(once)


def test_quoted_fields_keep_separators_and_quotes(spark):
    text = 'А;Chapter;1;"Sec; with ""quotes""";Sub;301;Name;30110;"Long, name ";А;2018-01-01;'
    header = "CHAPTER;CHAPTER_NAME;SECTION_NUMBER;SECTION_NAME;SUBSECTION_NAME;LEDGER1_ACCOUNT;LEDGER1_ACCOUNT_NAME;LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME;CHARACTERISTIC;START_DATE;END_DATE"
    lines = feed(spark, {"md_ledger_account_s/x.csv": (T1, [header, text], "utf-8")})
    r = FD.parse_feed(lines, FD.LEDGER_FEED).collect()[0]
    assert r.reason is None
    assert r.section_name == 'Sec; with "quotes"'
    assert r.ledger_account_name == "Long, name "
    assert r.end_date is None


def test_legacy_encodings_decode_intact(spark):
    name = "Потребительский кредит «Щит»"
    lines = feed(
        spark,
        {"product_info/x.csv": (T1, ["product_rk,product_name,effective_from_date,effective_to_date", f"7,{name},2022-10-01,2022-12-31"], "cp1251")},
    )
    r = FD.parse_feed(lines, FD.PRODUCT_FEED).collect()[0]
    assert r.product_name == name and "�" not in r.product_name
    cur = feed(spark, {"md_currency_d/x.csv": (T1, ["CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR", "61;2017-01-01;;036;AUD", "62;2017-01-01;;978;€UR"], "cp1252")})
    got = {r.currency_rk: (r.currency_code, r.code_iso_char) for r in FD.parse_feed(cur, FD.CURRENCY_FEED).collect()}
    assert got == {61: ("036", "AUD"), 62: ("978", "€UR")}


def test_posting_refresh_takes_newest_delivery_day(spark):
    header = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"
    lines = feed(
        spark,
        {
            "ft_posting_f/1.csv": (T1, [header, "9-1-2018;1;2;5;5"], "utf-8"),
            "ft_posting_f/2.csv": (T2, [header, "10-1-2018;1;2;6;6", "10-1-2018;1;2;6;6"], "utf-8"),
            "ft_posting_f/3.csv": (T2 + dt.timedelta(hours=1), [header, "11-01-2018;3;4;7;7"], "utf-8"),
        },
    )
    rows = sorted(tuple(r) for r in LD.refresh_postings(lines).table.collect())
    assert rows == [(D(2018, 1, 10), 1, 2, money(6), money(6))] * 2 + [(D(2018, 1, 11), 3, 4, money(7), money(7))]
    newest_empty = lines.unionByName(feed(spark, {"ft_posting_f/4.csv": (dt.datetime(2018, 1, 5), [header], "utf-8")}))
    assert LD.refresh_postings(newest_empty).table.count() == 0


def test_insert_if_absent_blocks_whole_dates(spark):
    target = spark.createDataFrame([(1, "a", D(2022, 7, 1), D(2022, 9, 30))], PRODUCTS.ddl)
    incoming = spark.createDataFrame(
        [(2, "b", D(2022, 7, 1), D(2022, 9, 30)), (3, "c", D(2022, 10, 1), None), (3, "c", D(2022, 10, 1), None)], PRODUCTS.ddl
    )
    new = append_new_dates(target, incoming, "effective_from_date")
    assert sorted(r.product_rk for r in new.collect()) == [3, 3]
    assert append_new_dates(target.unionByName(new), incoming, "effective_from_date").count() == 0


def test_load_job_rerun_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    expected = rows_of(LD.upsert_feed(t.feed_lines, FD.BALANCE_FEED, t.opening_balances).table)
    assert rows_of(load_balances(spark, sf001, warehouse=wh)) == expected
    assert rows_of(load_balances(spark, sf001, warehouse=wh)) == expected
    expected = rows_of(LD.upsert_feed(t.feed_lines, FD.ACCOUNT_FEED, t.accounts).table)
    assert rows_of(load_accounts(spark, sf001, warehouse=wh)) == expected
    assert rows_of(load_accounts(spark, sf001, warehouse=wh)) == expected


def test_posting_feed_drift_counts_copies_both_ways(spark):
    header = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"
    # made-up delivery and table
    lines = feed(spark, {"ft_posting_f/1.csv": (T1, [header, "9-1-2018;1;2;5;5", "10-1-2018;3;4;;7"], "utf-8")})
    table = spark.createDataFrame(
        [(D(2018, 1, 9), 1, 2, money(5), money(5))] * 3, "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)"
    )
    got = sorted((r.side, r.oper_date.day, r.copies) for r in LD.posting_feed_drift(table, lines).collect())
    assert got == [("feed_only", 10, 1), ("table_only", 9, 2)]


def delivered(spark, folder, tables, files):
    """A source folder with the given tables and feed lines."""
    for spec, rows in tables:
        spark.createDataFrame(rows, spec.ddl).write.parquet(f"{folder}/{spec.name}.parquet")
    made = {f"{spec.prefix}/1.csv": (T1, [";".join(spec.table.names), *lines], spec.charset) for spec, lines in files}
    feed(spark, made).write.parquet(f"{folder}/feed_lines.parquet")


def test_second_load_keeps_the_files_of_untouched_dates(spark, tmp_path):
    old, new = D(2017, 12, 31), D(2018, 1, 31)
    balances = [(old, 1, 34, money(1)), (new, 1, 34, money(2))]
    delivered(spark, tmp_path / "in", [(OPENING_BALANCES, balances)], [(FD.BALANCE_FEED, ["31.12.2017;1;34;5", "31.12.2017;2;34;6"])])
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def load():
        rows = rows_of(load_balances(spark, str(tmp_path / "in"), warehouse=wh))
        assert rows == sorted([(old, 1, 34, money(5)), (old, 2, 34, money(6)), (new, 1, 34, money(2))], key=repr)
        files = wh.read("ds/opening_balances").inputFiles()
        return {f for f in files if str(old) in f}, {f for f in files if str(new) in f}

    (touched, kept), (touched_again, kept_again) = load(), load()
    assert kept and kept == kept_again
    assert touched and touched.isdisjoint(touched_again)


def test_nightly_load_finishes_the_other_loads_when_one_fails(spark, tmp_path):
    # The rate table is missing, so the load of rates fails.
    tables = [(OPENING_BALANCES, [(D(2017, 12, 31), 9, 34, money(1))]), (ACCOUNTS, []), (LEDGER_ACCOUNTS, [])]
    files = [
        (FD.BALANCE_FEED, ["31.12.2017;1;34;10.5", "31.12.2017;2;34;x"]),
        (FD.POSTING_FEED, ["9-1-2018;1;2;5;5", "9-1-2018;1;2;5;5"]),
        (FD.ACCOUNT_FEED, ["2018-01-01;2018-12-31;1;30110810300000000001;А;34;643"]),
        (FD.CURRENCY_FEED, ["34;2018-01-01;;643;RUB", "34;2018-01-01;;643;RUR"]),
        (FD.RATE_FEED, ["2018-01-01;2018-12-31;34;1.5;643"]),
        (FD.LEDGER_FEED, ["А;Name;1;Section;Sub;301;Ledger;30110;Name;А;2018-01-01;"]),
    ]
    delivered(spark, tmp_path / "in", tables, files)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = {tuple(r) for r in nightly_feed_load(spark, str(tmp_path / "in"), warehouse=wh).collect()}
    assert got == {
        ("opening_balances", 2, 1, 2),
        ("postings", 2, 0, 2),
        ("accounts", 1, 0, 1),
        ("currencies", 2, 0, 1),
        ("exchange_rates", None, None, None),
        ("ledger_accounts", 1, 0, 1),
    }
    events = [r.event for r in RunLog(wh).events().collect()]
    assert (events.count("start"), events.count("end"), events.count("error")) == (6, 5, 1)


def test_damaged_files_are_refused_whole(spark, sf001):
    wh = Warehouse.for_run(spark, "refused")
    t = Tables(spark, sf001)
    got = {r.target: r for r in feeds.all_or_nothing_feed_load(spark, sf001, warehouse=wh).collect()}
    bad = {r.file_name for r in LD.quarantine(t.feed_lines).collect()}
    for spec in FD.DETAIL_FEEDS:
        source, table, _ = feeds.DETAIL_TARGETS[spec.prefix]
        files = {r.file_name: r.day for r in FD.feed_files(t.feed_lines, spec).selectExpr("file_name", "to_date(delivered_at) as day").distinct().collect()}
        refused = {f for f in files if f in bad}
        if source == "postings":
            refused = {f for f in files if files[f] in {files[b] for b in refused}}
        assert (got[source].files_refused, got[source].files_loaded) == (len(refused), len(files) - len(refused))
        good = t.feed_lines.where(~F.col("file_name").isin(*refused, ""))
        if source == "postings":
            want = LD.refresh_postings(good).table if len(refused) < len(files) else t.postings
        else:
            start = spark.createDataFrame([], spec.table.ddl) if source == "currencies" else t.read(source)
            want = LD.upsert_feed(good, spec, start).table
        assert got[source].rows_after == want.count()
        if len(refused) < len(files):
            assert rows_of(wh.read(table).select(*want.columns)) == rows_of(want)


def test_a_load_with_too_many_rejected_lines_stops_early(spark):
    wh = Warehouse.for_run(spark, "limits")
    lines = ["on_date;account_rk;currency_rk;balance_out", "31.12.2017;1;34;5", "someday;2;34;5"]
    delivered = feed(spark, {"ft_balance_f/1.csv": (T1, lines, "utf-8")})
    t = SimpleNamespace(read=lambda name: spark.createDataFrame([], OPENING_BALANCES.ddl))
    with pytest.raises(LimitExceeded):
        feeds.load_detail(t, wh, FD.BALANCE_FEED, delivered, most_rejected=0)
    assert wh.read("ds/opening_balances") is None
    assert feeds.load_detail(t, wh, FD.BALANCE_FEED, delivered, most_rejected=1).table.count() == 1


def test_dates_and_rates_of_the_seed(spark, sf001):
    t = Tables(spark, sf001)
    dotted = accounting.opening_balances_seed(spark, sf001, seed_date="2017.12.31", rate_date="2018.03.15")
    same_day = t.opening_balances.where("on_date = date'2017-12-31'").withColumn("on_date", F.lit(D(2018, 3, 15)))
    want = B.seed_balances(same_day, t.exchange_rates, "2018-03-15").withColumn("on_date", F.lit(D(2017, 12, 31)))
    assert rows_of(dotted) == rows_of(want)
    assert rows_of(dotted) != rows_of(accounting.opening_balances_seed(spark, sf001))
