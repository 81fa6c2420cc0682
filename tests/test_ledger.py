"""Form 101: the DuckDB statement, the hand-worked month in both modes and
the report's internal consistency."""

from __future__ import annotations

import datetime as dt

from comparing import duck, rows_of, rows_of_sql
from handmade import money, month_tables
from pyspark.sql import functions as F

from saldo.functions.columns import month_period
from saldo.plans import balances as B
from saldo.plans import ledger as L
from saldo.plans import turnover as T
from saldo.sources.tables import Tables


def _marts(t_postings, accounts, rates, snapshot, to_date, compat=False):
    if compat:
        turnover = T.turnover_compat(t_postings, snapshot, rates, "2018-01-01", to_date)
        seed = B.seed_balances(snapshot, rates, "2017-12-31")
        return turnover, seed.unionByName(B.balance_range_compat(turnover, accounts, seed, "2018-01-01", to_date))
    turnover = T.turnover(t_postings, accounts, rates, "2018-01-01", to_date)
    seed = B.seed_balances(snapshot, rates, "2017-12-31")
    return turnover, seed.unionByName(B.balance_range(turnover, accounts, seed, "2018-01-01", to_date))


def test_report_matches_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        t = Tables(spark, folder)
        turnover, balances = _marts(t.postings, t.accounts, t.exchange_rates, t.opening_balances, "2018-01-31")
        got = rows_of(L.ledger_report(balances, turnover, t.accounts, t.ledger_accounts, "2018-02-01"))
        assert got == rows_of_sql(duck(folder), L.LEDGER_REPORT_SQL)


def _lines(df):
    out = {}
    for r in df.collect():
        out[r.LEDGER_ACCOUNT] = tuple(
            tuple(r[f"{m}_{c}"] for c in ("RUB", "VAL", "TOTAL")) for m in ("BALANCE_IN", "TURN_DEB", "TURN_CRE", "BALANCE_OUT")
        )
    return out


def _m(*xs):
    return tuple(money(x) for x in xs)


def test_hand_worked_month_both_modes(spark):
    m = month_tables(spark)
    turnover, balances = _marts(m["postings"], m["accounts"], m["rates"], m["balances"], "2018-01-31")
    report = L.ledger_report(balances, turnover, m["accounts"], m["ledger"], "2018-02-01")
    assert _lines(report) == {
        "30110": (_m(1000, 500, 1500), _m(300, 120, 420), _m(40, 0, 40), _m(1260, 620, 1880)),
        "30111": (_m(500, 0, 500), _m(40, 0, 40), _m(420, 0, 420), _m(880, 0, 880)),
    }
    turnover, balances = _marts(m["postings"], m["accounts"], m["rates"], m["balances"], "2018-01-31", compat=True)
    compat = L.ledger_report_compat(balances, turnover, m["accounts"], m["ledger"], "2018-02-01")
    assert _lines(compat) == {
        "30110": (_m(1000, 500, 1500), _m(300, 0, 300), _m(80, 0, 80), _m(1220, 500, 1720)),
        "30111": (_m(500, 0, 500), _m(80, 0, 80), _m(300, 0, 300), _m(720, 0, 720)),
    }


def test_period_bounds_subtract_month_then_day():
    assert month_period("2018-03-01") == (dt.date(2018, 2, 1), dt.date(2018, 2, 28), dt.date(2018, 1, 31))
    assert month_period("2018-03-31") == (dt.date(2018, 2, 28), dt.date(2018, 3, 30), dt.date(2018, 2, 27))


def test_classes_add_up_and_drill_down_sums_to_report(spark, sf001):
    t = Tables(spark, sf001)
    turnover, balances = _marts(t.postings, t.accounts, t.exchange_rates, t.opening_balances, "2018-02-28")
    report = L.ledger_report(balances, turnover, t.accounts, t.ledger_accounts, "2018-03-01").cache()
    for m in L.MEASURES:
        assert report.where(F.col(f"{m}_RUB") + F.col(f"{m}_VAL") != F.col(f"{m}_TOTAL")).count() == 0
    accounts = L.ledger_report_accounts(balances, turnover, t.accounts, t.ledger_accounts, "2018-03-01")
    sums = accounts.groupBy("LEDGER_ACCOUNT", "CHARACTERISTIC").agg(
        F.coalesce(F.sum("balance_in"), F.lit(0)).cast("decimal(23,8)").alias("bi"),
        F.coalesce(F.sum("turn_deb"), F.lit(0)).cast("decimal(23,8)").alias("td"),
        F.coalesce(F.sum("balance_out"), F.lit(0)).cast("decimal(23,8)").alias("bo"),
    )
    joined = report.join(sums, ["LEDGER_ACCOUNT", "CHARACTERISTIC"])
    assert joined.count() == report.count()
    bad = joined.where(
        (F.col("bi") != F.col("BALANCE_IN_TOTAL")) | (F.col("td") != F.col("TURN_DEB_TOTAL")) | (F.col("bo") != F.col("BALANCE_OUT_TOTAL"))
    )
    assert bad.count() == 0


def test_march_and_april_reports_match_duckdb(spark, odd):
    t = Tables(spark, odd)
    turnover, balances = _marts(t.postings, t.accounts, t.exchange_rates, t.opening_balances, "2018-03-31")
    con = duck(odd)
    for r in ("2018-03-01", "2018-04-01"):
        got = rows_of(L.ledger_report(balances, turnover, t.accounts, t.ledger_accounts, r))
        assert got == rows_of_sql(con, L.ledger_report_sql(r))
