"""Reconciliation jobs: what the marts hold against rates, snapshots and turnover."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs.accounting import report_marts, rolled_balances
from saldo.jobs.common import QUARTER_END, QUARTER_START, setup
from saldo.operators.storage import Warehouse
from saldo.plans import reconciliation as R
from saldo.plans.ledger import ledger_report
from saldo.plans.loads import refresh_postings
from saldo.plans.turnover import turnover_detailed


def unrated_turnover(
    spark: SparkSession, source_dir: str, start_date=QUARTER_START, end_date=QUARTER_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Foreign-currency turnover that entered the marts at rate 1 because no
    exchange rate applied, per day and currency."""
    t = setup(spark, source_dir, "unrated_turnover", warehouse)[0]
    return R.unrated_turnover(turnover_detailed(t.postings, t.accounts, t.exchange_rates, start_date, end_date))


def currency_revaluation(
    spark: SparkSession,
    source_dir: str,
    days=("2018-01-31", "2018-02-28", "2018-03-31"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Month-end exchange differences: foreign-currency balances at the day's
    rate against the roubles they are carried at."""
    t = setup(spark, source_dir, "currency_revaluation", warehouse)[0]
    return R.currency_revaluation(rolled_balances(t, QUARTER_START, QUARTER_END), t.accounts, t.exchange_rates, days)


def snapshot_balance_check(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshots delivered during the quarter against the balances rolled
    forward from the first one."""
    t = setup(spark, source_dir, "snapshot_balance_check", warehouse)[0]
    balances = rolled_balances(t, QUARTER_START, QUARTER_END)
    return R.snapshot_balance_check(t.opening_balances, balances, QUARTER_START, QUARTER_END)


def ledger_balance_reconciliation(
    spark: SparkSession, source_dir: str, report_date="2018-02-01", warehouse: Warehouse | None = None
) -> DataFrame:
    """Accounts whose opening balance plus the month's signed turnover is not
    their closing balance."""
    t, wh, log = setup(spark, source_dir, "ledger_balance_reconciliation", warehouse)
    with log.run("ledger_balance_reconciliation", str(report_date)):
        turnover, balances = report_marts(t, wh, [report_date])
        found = wh.stage(R.ledger_balance_reconciliation(balances, turnover, t.accounts, report_date), "ledger_balance_reconciliation")
    return found


def posting_delivery_impact(
    spark: SparkSession, source_dir: str, report_date="2018-02-01", warehouse: Warehouse | None = None
) -> DataFrame:
    """What replacing all postings with the newest delivery would change in Form
    101, line by line.  Postings, marts and report stay as they are."""
    t, wh, log = setup(spark, source_dir, "posting_delivery_impact", warehouse)

    def report(postings: DataFrame) -> DataFrame:
        detail = SimpleNamespace(
            postings=postings, accounts=t.accounts, exchange_rates=t.exchange_rates, opening_balances=t.opening_balances
        )
        turnover, balances = report_marts(detail, wh, [report_date])
        return ledger_report(balances, turnover, t.accounts, t.ledger_accounts, report_date)

    with log.run("posting_delivery_impact", str(report_date)):
        return wh.stage(R.report_changes(report(t.postings), report(refresh_postings(t.feed_lines).table)), "posting_delivery_impact")
