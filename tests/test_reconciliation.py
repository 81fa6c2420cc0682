"""Reconciliation jobs against their DuckDB statements and a hand-worked month."""

from __future__ import annotations

import pytest
from comparing import duck, rows_of, rows_of_sql
from handmade import D, money, month_tables

from saldo.jobs import reconciliation as jobs
from saldo.plans import balances as B
from saldo.plans import reconciliation as R
from saldo.plans import turnover as T

STATEMENTS = {
    jobs.unrated_turnover: R.UNRATED_TURNOVER_SQL,
    jobs.currency_revaluation: R.CURRENCY_REVALUATION_SQL,
    jobs.snapshot_balance_check: R.SNAPSHOT_BALANCE_CHECK_SQL,
    jobs.ledger_balance_reconciliation: R.LEDGER_BALANCE_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_jobs_match_duckdb(spark, sf001, odd, job):
    for folder in (sf001, odd):
        assert rows_of(job(spark, folder)) == rows_of_sql(duck(folder), STATEMENTS[job])


def _month(m, accounts):
    turnover = T.turnover(m["postings"], accounts, m["rates"], "2018-01-01", "2018-01-31")
    seed = B.seed_balances(m["balances"], m["rates"], "2017-12-31")
    return turnover, seed.unionByName(B.balance_range(turnover, accounts, seed, "2018-01-01", "2018-01-31"))


def test_revaluation_of_the_hand_worked_month(spark):
    m = month_tables(spark)
    _, balances = _month(m, m["accounts"])
    got = [tuple(r) for r in R.currency_revaluation(balances, m["accounts"], m["rates"], ["2018-01-31"]).collect()]
    # 12 units carried at 10 x 50 + 2 x 60 are worth 12 x 60.
    assert got == [(D(2018, 1, 31), 2, 44, money(12), money(620), money(60), money(720), money(100))]


def test_turnover_without_a_rate(spark):
    m = month_tables(spark)
    rates = m["rates"].where("data_actual_date < '2018-01-10'")
    got = R.unrated_turnover(T.turnover_detailed(m["postings"], m["accounts"], rates, "2018-01-01", "2018-01-31"))
    assert [tuple(r) for r in got.collect()] == [(D(2018, 1, 10), 44, 1, money(0), money(2))]


def test_only_a_reset_chain_is_reported(spark):
    m = month_tables(spark)
    turnover, balances = _month(m, m["accounts"])
    assert R.ledger_balance_reconciliation(balances, turnover, m["accounts"], "2018-02-01").count() == 0
    # Account 1 has an unknown side (a Latin letter) on 5 January only.
    parts = [(D(2018, 1, 1), D(2018, 1, 4), "А"), (D(2018, 1, 5), D(2018, 1, 5), "A"), (D(2018, 1, 6), D(2018, 1, 31), "А")]
    split = spark.createDataFrame([(a, b, 1, "30110643000000000001", side, 34, "643") for a, b, side in parts], m["accounts"].schema)
    accounts = m["accounts"].where("account_rk <> 1").unionByName(split)
    turnover, balances = _month(m, accounts)
    got = [tuple(r) for r in R.ledger_balance_reconciliation(balances, turnover, accounts, "2018-02-01").collect()]
    assert got == [(1, money(1000), money(260), money(260), money(1000))]
