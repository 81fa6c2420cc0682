"""Data-quality jobs: findings reports and the repairs that rewrite tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs.common import QUARTER_END, QUARTER_START, current_table, ordered, setup
from saldo.operators.dedup import find_duplicates as _find_duplicates
from saldo.operators.dedup import keep_first
from saldo.operators.storage import Warehouse
from saldo.plans import quality as Q
from saldo.schemas import (
    ACCOUNT_DAYS,
    ACCOUNTS,
    CLIENT_VERSIONS,
    EXCHANGE_RATES,
    LEDGER_ACCOUNTS,
    LOAN_HOLIDAYS,
    OPENING_BALANCES,
    POSTINGS,
)

CLIENT_KEY = ["client_rk", "effective_from_date"]
CLIENT_ORDER = ["effective_to_date", "client_name", "client_type_cd", "region_cd"]


def unknown_posting_accounts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Posting legs to accounts with no valid version on the posting date."""
    t = setup(spark, source_dir, "unknown_posting_accounts", warehouse)[0]
    return Q.unknown_posting_accounts(t.postings, t.accounts)


def unmatched_ledger_prefixes(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Account-number prefixes that match no ledger account."""
    t = setup(spark, source_dir, "unmatched_ledger_prefixes", warehouse)[0]
    return Q.unmatched_ledger_prefixes(t.accounts, t.ledger_accounts)


def unmatched_deal_products(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Deal versions whose product has no version starting the same day."""
    t = setup(spark, source_dir, "unmatched_deal_products", warehouse)[0]
    return Q.unmatched_deal_products(t.deal_versions, t.products)


def unmatched_loan_holidays(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Loan holidays that match no deal version."""
    t = setup(spark, source_dir, "unmatched_loan_holidays", warehouse)[0]
    return Q.unmatched_loan_holidays(t.loan_holidays, t.deal_versions)


def balance_day_gaps(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Runs of days missing from each account's daily balances."""
    t = setup(spark, source_dir, "balance_day_gaps", warehouse)[0]
    return Q.balance_day_gaps(t.account_days)


def repeated_postings(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Postings present more than once with identical values."""
    t = setup(spark, source_dir, "repeated_postings", warehouse)[0]
    return Q.repeated_postings(t.postings)


def find_opening_breaks(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Account-days whose opening differs from the previous day's close."""
    t = setup(spark, source_dir, "find_opening_breaks", warehouse)[0]
    return Q.find_opening_breaks(t.account_days)


def find_closing_breaks(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Account-days whose close differs from the next day's opening."""
    t = setup(spark, source_dir, "find_closing_breaks", warehouse)[0]
    return Q.find_closing_breaks(t.account_days)


def _rewrite(name, plan, table, spark, source_dir, warehouse, columns, date_col, affected) -> DataFrame:
    """Apply ``plan`` to a table partitioned by ``date_col`` and return it.

    The first run writes the whole table from its source.  Later runs rewrite
    only the dates ``affected`` reports (a list bounded by the calendar); the
    plan may read the whole table, e.g. to see neighbouring days.  Without a
    ``date_col`` the table is a dimension rewritten whole each time.
    """
    t, wh, log = setup(spark, source_dir, name, warehouse)
    with log.run(name):
        existing = wh.read(table)
        if existing is None or date_col is None:
            source = t.read(table.split("/")[-1]) if existing is None else existing
            result = wh.write(plan(source), table, date_col)
        else:
            days = [r[0] for r in affected(existing).select(date_col).distinct().collect()]
            wh.replace_days(plan(existing), table, date_col, days)
            result = wh.read(table)
    return ordered(result, columns)


def _break_days(find):
    return lambda df: find(df).select("effective_date")


def repair_openings(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Overwrite broken openings with the previous day's close; rewrites the
    balance table's affected days and returns every row."""
    return _rewrite(
        "repair_openings", Q.repair_openings, "rd/account_days", spark, source_dir, warehouse, ACCOUNT_DAYS.names,
        "effective_date", _break_days(Q.find_opening_breaks),
    )


def repair_closings(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Overwrite broken closes with the next day's opening; rewrites the
    balance table's affected days and returns every row."""
    return _rewrite(
        "repair_closings", Q.repair_closings, "rd/account_days", spark, source_dir, warehouse, ACCOUNT_DAYS.names,
        "effective_date", _break_days(Q.find_closing_breaks),
    )


def find_duplicates(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Client keys held by more than one row, with their counts."""
    t = setup(spark, source_dir, "find_duplicates", warehouse)[0]
    return _find_duplicates(t.client_versions, CLIENT_KEY)


def _dedup_clients(df: DataFrame) -> DataFrame:
    return keep_first(df, CLIENT_KEY, CLIENT_ORDER, null_key_passes=["effective_from_date"])


def remove_duplicates(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Keep one client version per key; rewrites the client table.

    Version start dates are nearly as many as the clients, so the client
    dimension is not partitioned by them and is rewritten whole.
    """
    return _rewrite(
        "remove_duplicates", _dedup_clients, "dm/client_versions", spark, source_dir, warehouse, CLIENT_VERSIONS.names,
        None, None,
    )


def client_deduplication(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Report duplicate client keys, then remove all but one row per key."""
    t, wh, log = setup(spark, source_dir, "client_deduplication", warehouse)
    with log.run("client_deduplication:report"):
        current = current_table(wh, "dm/client_versions", t.client_versions)
        wh.write(_find_duplicates(current, CLIENT_KEY), "dm/client_duplicates")
    return remove_duplicates(spark, source_dir, warehouse=wh)


def version_profile(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Row counts per validity interval of the deal, holiday and product sources."""
    t = setup(spark, source_dir, "version_profile", warehouse)[0]
    return Q.version_profile({"deal_versions": t.deal_versions, "loan_holidays": t.loan_holidays, "products": t.products})


def daily_rate_calendar(
    spark: SparkSession, source_dir: str, start_date=QUARTER_START, end_date=QUARTER_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """The rate of each currency on each day of the quarter."""
    t = setup(spark, source_dir, "daily_rate_calendar", warehouse)[0]
    return Q.daily_rate_calendar(t.exchange_rates, start_date, end_date)


def valid_account_days(
    spark: SparkSession, source_dir: str, start_date=QUARTER_START, end_date=QUARTER_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Every valid account-day of the quarter with its version's attributes."""
    t = setup(spark, source_dir, "valid_account_days", warehouse)[0]
    return Q.valid_account_days(t.accounts, start_date, end_date)


def rate_interval_anomalies(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Overlapping, missing, open-ended and NULL-rate intervals."""
    t = setup(spark, source_dir, "rate_interval_anomalies", warehouse)[0]
    return Q.rate_interval_anomalies(t.exchange_rates)


def account_version_anomalies(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Reversed, overlapping and unknown-side account versions."""
    t = setup(spark, source_dir, "account_version_anomalies", warehouse)[0]
    return Q.account_version_anomalies(t.accounts)


def orphan_balances(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot balances whose account has no version on the next day."""
    t = setup(spark, source_dir, "orphan_balances", warehouse)[0]
    return Q.orphan_balances(t.opening_balances, t.accounts)


def check_constraints(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Violations of the detail tables' declared constraints."""
    t = setup(spark, source_dir, "check_constraints", warehouse)[0]
    specs = [ACCOUNTS, OPENING_BALANCES, POSTINGS, EXCHANGE_RATES, LEDGER_ACCOUNTS]
    return Q.check_constraints({s.name: (t.read(s.name), s) for s in specs})


def delete_where(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Delete loan holidays ended early by the borrower (flag true); rows
    with an unknown flag stay.  Rewrites the dates holding deleted rows."""
    flag = F.col("loan_holiday_finish_flg")

    def plan(df: DataFrame) -> DataFrame:
        return Q.delete_where(df, flag)

    def deleted(df: DataFrame) -> DataFrame:
        return df.where(F.coalesce(flag, F.lit(False)))

    return _rewrite(
        "delete_where", plan, "rd/loan_holidays", spark, source_dir, warehouse, LOAN_HOLIDAYS.names,
        "effective_from_date", deleted,
    )
