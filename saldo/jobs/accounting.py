"""Accounting jobs: turnover, balances and the Form 101 ledger report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.columns import MONEY, as_date, ledger_prefix, month_period
from saldo.jobs.common import (
    BALANCE_MART,
    QUARTER_START,
    REPORT_MART,
    SNAPSHOT_DATE,
    TURNOVER_MART,
    ordered,
    setup,
)
from saldo.operators.storage import Warehouse
from saldo.plans import balances as B
from saldo.plans import ledger as L
from saldo.plans import statements as S
from saldo.plans import turnover as T
from saldo.plans.runlog import RunLog

ONE_DAY = dt.timedelta(days=1)


def account_turnover_range(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Turnover per account and day over a range; replaces the range's dates
    in the turnover mart, clearing dates that come out empty."""
    t, wh, log = setup(spark, source_dir, "account_turnover_range", warehouse)
    with log.run("account_turnover_range", f"{start_date}..{end_date}"):
        df = T.turnover(t.postings, t.accounts, t.exchange_rates, start_date, end_date)
        staged = wh.replace_dates(df, TURNOVER_MART, "on_date", start_date, end_date)
    return ordered(staged, T.TURNOVER_COLUMNS)


def account_turnover_day(
    spark: SparkSession, source_dir: str, on_date="2018-01-15", warehouse: Warehouse | None = None
) -> DataFrame:
    """Turnover of one day; replaces only that day in the turnover mart."""
    t, wh, log = setup(spark, source_dir, "account_turnover_day", warehouse)
    with log.run("account_turnover_day", str(on_date)):
        df = T.turnover(t.postings, t.accounts, t.exchange_rates, on_date, on_date)
        staged = wh.replace_dates(df, TURNOVER_MART, "on_date", on_date, on_date)
    return ordered(staged, T.TURNOVER_COLUMNS)


def account_turnover_range_compat(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The legacy turnover over a range (multiplied sums, one-sided days
    dropped, snapshot currencies), for reconciliation."""
    t, wh, log = setup(spark, source_dir, "account_turnover_range_compat", warehouse)
    with log.run("account_turnover_range_compat", f"{start_date}..{end_date}"):
        df = T.turnover_compat(t.postings, t.opening_balances, t.exchange_rates, start_date, end_date)
        staged = wh.replace_dates(df, TURNOVER_MART + "_compat", "on_date", start_date, end_date)
    return ordered(staged, T.TURNOVER_COLUMNS)


def account_turnover_day_compat(
    spark: SparkSession, source_dir: str, on_date="2018-01-15", warehouse: Warehouse | None = None
) -> DataFrame:
    """The legacy single-day turnover; replaces only that day."""
    t, wh, log = setup(spark, source_dir, "account_turnover_day_compat", warehouse)
    with log.run("account_turnover_day_compat", str(on_date)):
        df = T.turnover_compat(t.postings, t.opening_balances, t.exchange_rates, on_date, on_date)
        staged = wh.replace_dates(df, TURNOVER_MART + "_compat", "on_date", on_date, on_date)
    return ordered(staged, T.TURNOVER_COLUMNS)


def opening_balances_seed(
    spark: SparkSession, source_dir: str, seed_date="2017-12-31", warehouse: Warehouse | None = None, rate_date=None
) -> DataFrame:
    """Seed the balance mart from the snapshot of ``seed_date`` with rouble
    values at the rates of ``rate_date`` (default: the same day); a rerun
    replaces the seed day instead of appending to it."""
    t, wh, log = setup(spark, source_dir, "opening_balances_seed", warehouse)
    with log.run("opening_balances_seed", str(seed_date)):
        df = B.seed_balances(t.opening_balances, t.exchange_rates, seed_date, rate_date=rate_date)
        staged = wh.replace_dates(df, BALANCE_MART, "on_date", seed_date, seed_date)
    return ordered(staged, B.BALANCE_COLUMNS)


def rolled_balances(t, start, end) -> DataFrame:
    """Daily balances from the snapshot of the day before ``start``."""
    return B.roll_forward(t.postings, t.accounts, t.exchange_rates, t.opening_balances, start, end).select(*B.BALANCE_COLUMNS)


def account_balance_range(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Daily balances rolled forward over a range, idle days included; writes
    the range into the balance mart."""
    t, wh, log = setup(spark, source_dir, "account_balance_range", warehouse)
    with log.run("account_balance_range", f"{start_date}..{end_date}"):
        staged = wh.replace_dates(rolled_balances(t, start_date, end_date), BALANCE_MART, "on_date", start_date, end_date)
    return ordered(staged, B.BALANCE_COLUMNS)


def account_balance_day(
    spark: SparkSession,
    source_dir: str,
    on_date="2018-01-31",
    start_date="2018-01-01",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """One day of the roll-forward: the previous day's balance plus the day's
    signed turnover, for every account valid that day.

    The previous day comes from the balance mart when it holds that day,
    else from the snapshot (first day) or a roll-forward from ``start_date``.
    Replaces only ``on_date`` in the mart.
    """
    t, wh, log = setup(spark, source_dir, "account_balance_day", warehouse)
    day, start = as_date(on_date), as_date(start_date)
    with log.run("account_balance_day", str(day)):
        prev = None
        stored = wh.read(BALANCE_MART)
        if stored is not None:
            prev = wh.stage(stored.where(F.col("on_date") == F.lit(day - ONE_DAY)), "balance_prev")
            if prev.limit(1).count() == 0:
                prev = None
        if prev is None and day == start:
            prev = B.seed_balances(t.opening_balances, t.exchange_rates, start - ONE_DAY)
        elif prev is None:
            prev = rolled_balances(t, start, day - ONE_DAY).where(F.col("on_date") == F.lit(day - ONE_DAY))
        turnover_day = T.turnover(t.postings, t.accounts, t.exchange_rates, day, day)
        df = B.balance_step(day, prev, turnover_day, t.accounts)
        staged = wh.replace_dates(df, BALANCE_MART, "on_date", day, day)
    return ordered(staged, B.BALANCE_COLUMNS)


def account_balance_day_compat(
    spark: SparkSession, source_dir: str, on_date="2018-01-01", warehouse: Warehouse | None = None
) -> DataFrame:
    """The legacy one-day balance step from the snapshot: every account
    version emits rows, valid or not."""
    t, wh, log = setup(spark, source_dir, "account_balance_day_compat", warehouse)
    day = as_date(on_date)
    with log.run("account_balance_day_compat", str(day)):
        prev = B.seed_balances(t.opening_balances, t.exchange_rates, day - ONE_DAY)
        turnover_day = T.turnover_compat(t.postings, t.opening_balances, t.exchange_rates, day, day)
        staged = wh.stage(B.balance_step_compat(day, prev, turnover_day, t.accounts), "account_balance_day_compat")
    return ordered(staged, B.BALANCE_COLUMNS)


def account_balance_range_compat(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The legacy roll-forward over a range: one chain per account version,
    rows on every day whether the version is valid or not."""
    t, wh, log = setup(spark, source_dir, "account_balance_range_compat", warehouse)
    start, end = as_date(start_date), as_date(end_date)
    with log.run("account_balance_range_compat", f"{start}..{end}"):
        turnover = T.turnover_compat(t.postings, t.opening_balances, t.exchange_rates, start, end)
        seed = B.seed_balances(t.opening_balances, t.exchange_rates, start - ONE_DAY)
        df = B.balance_range_compat(turnover, t.accounts, seed, start, end)
        staged = wh.replace_dates(df, BALANCE_MART + "_compat", "on_date", start, end)
    return ordered(staged, B.BALANCE_COLUMNS)


def report_marts(t, wh: Warehouse, report_dates, balances_from: dt.date = QUARTER_START):
    """Staged turnover from ``balances_from`` on, and the balances of the days
    that the reports of ``report_dates`` open and close with; both are read by
    the report, so they are written once instead of recomputed."""
    periods = [month_period(r) for r in report_dates]
    to_date = max(p[1] for p in periods)
    days = [day for p in periods for day in p[1:]]
    turnover = wh.stage(T.turnover(t.postings, t.accounts, t.exchange_rates, balances_from, to_date), "report_turnover")
    seed = B.seed_balances(t.opening_balances, t.exchange_rates, balances_from - ONE_DAY)
    balances = B.balance_range(turnover, t.accounts, seed, balances_from, to_date)
    balances = wh.stage(seed.unionByName(balances).where(F.col("on_date").isin(days)), "report_balances")
    return turnover, balances


def _report_job(name, plan, spark, source_dir, report_date, warehouse, write=True) -> DataFrame:
    t, wh, log = setup(spark, source_dir, name, warehouse)
    _, to_date, _ = month_period(report_date)
    with log.run(name, str(report_date)):
        turnover, balances = report_marts(t, wh, [report_date])
        df = plan(balances, turnover, t.accounts, t.ledger_accounts, report_date)
        if write:
            staged = wh.replace_dates(df, REPORT_MART, "TO_DATE", to_date, to_date)
        else:
            staged = wh.stage(df, name)
    return staged


def ledger_report(spark: SparkSession, source_dir: str, report_date="2018-02-01", warehouse: Warehouse | None = None):
    """Form 101 for the month before ``report_date``; replaces the report
    rows of that period end."""
    staged = _report_job("ledger_report", L.ledger_report, spark, source_dir, report_date, warehouse)
    return ordered(staged, L.REPORT_COLUMNS)


def ledger_report_compat(
    spark: SparkSession, source_dir: str, report_date="2018-02-01", warehouse: Warehouse | None = None
):
    """Form 101 as the legacy procedure computes it (validity dates ignored)."""
    staged = _report_job("ledger_report_compat", L.ledger_report_compat, spark, source_dir, report_date, warehouse, False)
    return ordered(staged, L.REPORT_COLUMNS)


def ledger_report_accounts(
    spark: SparkSession, source_dir: str, report_date="2018-02-01", warehouse: Warehouse | None = None
):
    """Per-account drill-down of the Form 101 report."""
    staged = _report_job("ledger_report_accounts", L.ledger_report_accounts, spark, source_dir, report_date, warehouse, False)
    return ordered(staged, L.ACCOUNT_COLUMNS)


def account_period_turnover(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-01-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rouble turnover per account over a period, with its ledger account."""
    t, wh, log = setup(spark, source_dir, "account_period_turnover", warehouse)
    end = as_date(end_date)
    daily = T.turnover(t.postings, t.accounts, t.exchange_rates, start_date, end)
    totals = daily.groupBy("account_rk").agg(
        F.sum("credit_amount_rub").cast(MONEY).alias("credit_amount_rub"),
        F.sum("debet_amount_rub").cast(MONEY).alias("debet_amount_rub"),
        F.count(F.lit(1)).alias("active_days"),
    )
    latest = (
        t.accounts.where(F.col("data_actual_date") <= F.lit(end))
        .groupBy("account_rk")
        .agg(F.max_by("account_number", "data_actual_date").alias("account_number"))
        .select("account_rk", ledger_prefix("account_number").alias("ledger_account"))
    )
    return totals.join(latest, "account_rk", "left").select(
        "account_rk", "ledger_account", "credit_amount_rub", "debet_amount_rub", "active_days"
    )


def turnover_mode_audit(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Account-days where the legacy turnover differs from the correct one."""
    t, wh, log = setup(spark, source_dir, "turnover_mode_audit", warehouse)
    # Both modes start from the same totals.
    totals = wh.stage(T.leg_totals(T.posting_legs(t.postings, start_date, end_date)), "leg_totals")
    d = T.converted_totals(totals, t.accounts, t.exchange_rates, (start_date, end_date)).select(
        "on_date", "account_rk", F.col("credit_amount").alias("default_credit"), F.col("debet_amount").alias("default_debet")
    )
    c = (
        T.converted_totals_compat(totals, t.opening_balances, t.exchange_rates)
        .groupBy("on_date", "account_rk")
        .agg(
            F.sum("credit_amount").cast(MONEY).alias("compat_credit"),
            F.sum("debet_amount").cast(MONEY).alias("compat_debet"),
        )
    )
    both = d.join(c, ["on_date", "account_rk"], "full")
    same = F.col("default_credit").eqNullSafe(F.col("compat_credit")) & F.col("default_debet").eqNullSafe(F.col("compat_debet"))
    return both.where(~same).select("on_date", "account_rk", "default_credit", "default_debet", "compat_credit", "compat_debet")


def replace_slice(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    slice_start="2018-02-01",
    slice_end="2018-02-28",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fill the turnover mart for a range, then recompute one slice of it in
    place; returns the whole mart afterwards."""
    t, wh, log = setup(spark, source_dir, "replace_slice", warehouse)
    with log.run("replace_slice", f"{slice_start}..{slice_end}"):
        full = T.turnover(t.postings, t.accounts, t.exchange_rates, start_date, end_date)
        wh.replace_dates(full, TURNOVER_MART, "on_date", start_date, end_date)
        part = T.turnover(t.postings, t.accounts, t.exchange_rates, slice_start, slice_end)
        wh.replace_dates(part, TURNOVER_MART, "on_date", slice_start, slice_end)
    return ordered(wh.read(TURNOVER_MART), T.TURNOVER_COLUMNS)


def month_end_ledger_report(
    spark: SparkSession, source_dir: str, report_date="2018-02-01", warehouse: Warehouse | None = None
) -> DataFrame:
    """Month-end close: turnover mart, seeded balance mart, then Form 101."""
    t, wh, log = setup(spark, source_dir, "month_end_ledger_report", warehouse)
    return close_month(t, wh, log, report_date)


def close_month(t, wh: Warehouse, log: RunLog, report_date: dt.date | str) -> DataFrame:
    """Fill the marts and the report from ``t``, which has the detail tables
    as attributes; returns the report rows."""
    _, to_date, _ = month_period(report_date)
    start = QUARTER_START
    with log.run("month_end_ledger_report:turnover", f"{start}..{to_date}"):
        turnover = wh.replace_dates(
            T.turnover(t.postings, t.accounts, t.exchange_rates, start, to_date), TURNOVER_MART, "on_date", start, to_date
        )
    with log.run("month_end_ledger_report:balances", f"{start - ONE_DAY}..{to_date}"):
        seed = B.seed_balances(t.opening_balances, t.exchange_rates, SNAPSHOT_DATE)
        balances = seed.unionByName(B.balance_range(turnover, t.accounts, seed, start, to_date))
        balances = wh.replace_dates(balances, BALANCE_MART, "on_date", SNAPSHOT_DATE, to_date)
    with log.run("month_end_ledger_report:report", str(report_date)):
        report = L.ledger_report(balances, turnover, t.accounts, t.ledger_accounts, report_date)
        staged = wh.replace_dates(report, REPORT_MART, "TO_DATE", to_date, to_date)
    return ordered(staged, L.REPORT_COLUMNS)


def month_end_ledger_report_compat(
    spark: SparkSession, source_dir: str, report_date="2018-02-01", warehouse: Warehouse | None = None
) -> DataFrame:
    """The legacy month-end chain: legacy turnover, legacy roll-forward from
    the snapshot, then the legacy Form 101 over those marts."""
    t, wh, log = setup(spark, source_dir, "month_end_ledger_report_compat", warehouse)
    _, to_date, _ = month_period(report_date)
    start = QUARTER_START
    with log.run("month_end_ledger_report_compat", str(report_date)):
        turnover = wh.stage(T.turnover_compat(t.postings, t.opening_balances, t.exchange_rates, start, to_date), "compat_turnover")
        seed = B.seed_balances(t.opening_balances, t.exchange_rates, SNAPSHOT_DATE)
        balances = B.balance_range_compat(turnover, t.accounts, seed, start, to_date)
        balances = wh.stage(seed.unionByName(balances), "compat_balances")
        report = L.ledger_report_compat(balances, turnover, t.accounts, t.ledger_accounts, report_date)
        staged = wh.stage(report, "compat_report")
    return ordered(staged, L.REPORT_COLUMNS)


def quarterly_ledger_reports(
    spark: SparkSession,
    source_dir: str,
    report_dates=("2018-02-01", "2018-03-01", "2018-04-01"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Form 101 for each month of the quarter from one pass over the quarter's
    postings; replaces the report rows of each period end."""
    t, wh, log = setup(spark, source_dir, "quarterly_ledger_reports", warehouse)
    ends = [month_period(r)[1] for r in report_dates]
    with log.run("quarterly_ledger_reports", ",".join(map(str, report_dates))):
        turnover, balances = report_marts(t, wh, report_dates)
        reports = None
        for r in report_dates:
            one = L.ledger_report(balances, turnover, t.accounts, t.ledger_accounts, r)
            reports = one if reports is None else reports.unionByName(one)
        staged = wh.replace_days(reports, REPORT_MART, "TO_DATE", ends)
    return ordered(staged, L.REPORT_COLUMNS)


def currency_positions(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Daily balance positions per currency and account side over a range,
    in own currency and roubles, from the rolled-forward balances."""
    t, wh, log = setup(spark, source_dir, "currency_positions", warehouse)
    start, end = as_date(start_date), as_date(end_date)
    with log.run("currency_positions", f"{start}..{end}"):
        detailed = B.roll_forward(t.postings, t.accounts, t.exchange_rates, t.opening_balances, start, end)
        staged = wh.replace_dates(B.currency_positions(detailed), "dm/currency_positions", "on_date", start, end)
    return ordered(staged, ["on_date", "currency_rk", "char_type", "accounts", "balance_out", "balance_out_rub"])


def snapshot_anchored_balances(
    spark: SparkSession,
    source_dir: str,
    start_date="2018-01-01",
    end_date="2018-03-31",
    rate_date="2017-12-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Daily balances corrected to every snapshot that the source delivers within
    the range, with the correction each one makes; replaces the range's dates in
    the balance mart."""
    t, wh, log = setup(spark, source_dir, "snapshot_anchored_balances", warehouse)
    with log.run("snapshot_anchored_balances", f"{start_date}..{end_date}"):
        days = B.rolled_days(t.postings, t.accounts, t.exchange_rates, t.opening_balances, start_date, end_date, anchor_rates=rate_date)
        balances = wh.replace_dates(B.anchored_balances(days, start_date), BALANCE_MART, "on_date", start_date, end_date)
    return ordered(balances, [*B.BALANCE_COLUMNS, "adjustment"])


def account_statements(
    spark: SparkSession, source_dir: str, start_date="2018-01-01", end_date="2018-03-31", warehouse: Warehouse | None = None
) -> DataFrame:
    """Every movement of every account with its counter-account, between the
    day's opening and closing balance."""
    t = setup(spark, source_dir, "account_statements", warehouse)[0]
    days = B.rolled_days(t.postings, t.accounts, t.exchange_rates, t.opening_balances, QUARTER_START, end_date)
    return S.account_statements(t.postings, days, QUARTER_START, start_date, end_date)


def ledger_correspondence(
    spark: SparkSession, source_dir: str, start_date="2018-01-01", end_date="2018-03-31", warehouse: Warehouse | None = None
) -> DataFrame:
    """Monthly rouble turnover between debited and credited ledger accounts: where
    the money of a Form 101 line came from."""
    t = setup(spark, source_dir, "ledger_correspondence", warehouse)[0]
    return S.ledger_correspondence(t.postings, t.accounts, t.exchange_rates, start_date, end_date)
