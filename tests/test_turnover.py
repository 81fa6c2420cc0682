"""Daily turnover in both modes: DuckDB statements, the hand-worked month and
properties of the range operator."""

from __future__ import annotations

import datetime as dt

from comparing import duck, explain, rows_of, rows_of_sql
from handmade import D, money, month_tables
from pyspark.sql import functions as F

from saldo.plans import turnover as T
from saldo.sources.tables import Tables


def test_turnover_matches_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        t = Tables(spark, folder)
        got = rows_of(T.turnover(t.postings, t.accounts, t.exchange_rates, "2018-01-01", "2018-03-31"))
        assert got == rows_of_sql(duck(folder), T.ACCOUNT_TURNOVER_RANGE_SQL)


def test_compat_turnover_matches_literal_double_join(spark, sf001, odd):
    for folder in (sf001, odd):
        t = Tables(spark, folder)
        got = rows_of(T.turnover_compat(t.postings, t.opening_balances, t.exchange_rates, "2018-01-01", "2018-03-31"))
        assert got == rows_of_sql(duck(folder), T.ACCOUNT_TURNOVER_RANGE_COMPAT_SQL)


def test_hand_worked_month(spark):
    m = month_tables(spark)
    got = {
        (r.on_date, r.account_rk): (r.credit_amount, r.debet_amount, r.debet_amount_rub)
        for r in T.turnover(m["postings"], m["accounts"], m["rates"], "2018-01-01", "2018-01-31").collect()
    }
    assert got == {
        (D(2018, 1, 9), 1): (money(40), money(300), money(300)),
        (D(2018, 1, 9), 3): (money(300), money(40), money(40)),
        (D(2018, 1, 10), 2): (money(0), money(2), money(120)),
        (D(2018, 1, 10), 3): (money(120), money(0), money(0)),
    }
    compat = {
        (r.on_date, r.account_rk): (r.credit_amount, r.debet_amount)
        for r in T.turnover_compat(m["postings"], m["balances"], m["rates"], "2018-01-01", "2018-01-31").collect()
    }
    assert compat == {(D(2018, 1, 9), 1): (money(80), money(300)), (D(2018, 1, 9), 3): (money(300), money(80))}


def test_range_equals_days_united(spark, sf001):
    t = Tables(spark, sf001)
    start = dt.date(2018, 1, 10)
    days = [start + dt.timedelta(days=i) for i in range(4)]
    united = None
    for d in days:
        one = T.turnover(t.postings, t.accounts, t.exchange_rates, d, d)
        united = one if united is None else united.unionByName(one)
    assert rows_of(united) == rows_of(T.turnover(t.postings, t.accounts, t.exchange_rates, days[0], days[-1]))


def test_reversed_range_is_empty(spark, sf001):
    t = Tables(spark, sf001)
    assert T.turnover(t.postings, t.accounts, t.exchange_rates, "2018-02-01", "2018-01-01").count() == 0


def test_null_amounts_and_same_account_legs(spark):
    m = month_tables(spark)
    extra = spark.createDataFrame(
        [(D(2018, 1, 5), 1, 1, None, money(7)), (D(2018, 1, 5), 1, 1, money(3), None)], m["postings"].schema
    )
    rows = T.turnover(extra, m["accounts"], m["rates"], "2018-01-05", "2018-01-05").collect()
    assert [(r.credit_amount, r.debet_amount) for r in rows] == [(money(3), money(7))]
    compat = T.turnover_compat(extra, m["balances"], m["rates"], "2018-01-05", "2018-01-05").collect()
    # two credit legs (one NULL) and two debit legs (one NULL): each sum doubles
    assert [(r.credit_amount, r.debet_amount) for r in compat] == [(money(6), money(14))]


def test_plan_pushes_date_filter_and_has_no_python(spark, sf001):
    t = Tables(spark, sf001)
    df = T.turnover(t.postings, t.accounts, t.exchange_rates, "2018-01-01", "2018-01-31")
    plan = explain(df)
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert df.where(F.col("on_date") > F.lit(dt.date(2018, 1, 31))).count() == 0
