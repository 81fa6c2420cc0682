"""Reconciling the rouble marts: turnover without a rate, exchange
differences, delivered snapshots and resets of the balance chain."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import MONEY, RATE, as_date, currency_class, money, month_period, signed_movement
from saldo.operators.temporal import match_segment
from saldo.plans.balances import BALANCE_ROLL_FORWARD_CTES
from saldo.plans.ledger import LEDGER_REPORT_SQL
from saldo.plans.loads import LOAD_POSTINGS_SQL
from saldo.plans.turnover import account_currency_segments, rate_segments

REVALUATION_COLUMNS = [
    "on_date",
    "account_rk",
    "currency_rk",
    "balance_out",
    "balance_out_rub",
    "reduced_cource",
    "revalued_rub",
    "difference",
]


def unrated_turnover(turnover: DataFrame) -> DataFrame:
    """Foreign-currency turnover converted at 1 for want of a rate, per day
    and currency.  ``turnover`` comes from
    :func:`saldo.plans.turnover.turnover_detailed`."""
    unrated = (currency_class("currency_code") == "VAL") & F.col("reduced_cource").isNull()
    return (
        turnover.where(unrated)
        .groupBy("on_date", "currency_rk")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("credit_amount").cast(MONEY).alias("credit_amount"),
            F.sum("debet_amount").cast(MONEY).alias("debet_amount"),
        )
    )


def currency_revaluation(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame, days: Sequence[dt.date | str]
) -> DataFrame:
    """Foreign-currency balances of ``days`` at the day's rate, against the
    roubles they are carried at.  No rate gives no value and no difference."""
    days = [as_date(d) for d in days]
    within = (min(days), max(days))
    segments = account_currency_segments(accounts, ("currency_rk", "currency_code"), within=within)
    held = match_segment(
        balances.where(F.col("on_date").isin(days)), segments, [("account_rk", "account_rk")], "on_date", how="inner", prefix="a_"
    ).where(currency_class("a_currency_code") == "VAL")
    # Rates are bounded by currencies x rate intervals, whatever the data volume.
    rated = match_segment(
        held, rate_segments(rates, within), [("a_currency_rk", "currency_rk")], "on_date", prefix="r_", broadcast=True
    )
    rate = F.col("r_reduced_cource").cast(RATE)
    return (
        rated.withColumns({"currency_rk": F.col("a_currency_rk"), "reduced_cource": rate})
        .withColumn("revalued_rub", money(F.col("balance_out") * rate))
        .withColumn("difference", money(F.col("revalued_rub") - F.col("balance_out_rub")))
        .select(*REVALUATION_COLUMNS)
    )


def snapshot_balance_check(opening_balances: DataFrame, balances: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Each snapshot row of start..end beside the rolled-forward balance of
    its account and day, in the account's own currency."""
    snapshots = opening_balances.where(F.col("on_date").between(as_date(start), as_date(end))).select(
        "on_date", "account_rk", money("balance_out").alias("snapshot_balance")
    )
    mart = balances.select("on_date", "account_rk", F.col("balance_out").alias("mart_balance"))
    return snapshots.join(mart, ["on_date", "account_rk"], "left").select(
        "on_date",
        "account_rk",
        "snapshot_balance",
        "mart_balance",
        money(F.col("mart_balance") - F.col("snapshot_balance")).alias("difference"),
    )


def ledger_balance_reconciliation(
    balances: DataFrame, turnover: DataFrame, accounts: DataFrame, report_date: dt.date | str
) -> DataFrame:
    """Accounts valid throughout the report period whose opening balance plus
    signed turnover is not the closing balance, in roubles.

    An unknown account side leaves a day without a balance, so the chain
    starts again from 0 after it; those resets are what this finds.
    """
    first, last, opening_day = month_period(report_date)
    segments = account_currency_segments(accounts, ("char_type",), within=(first, last))
    # Segments are disjoint, so their days within the period can be added up.
    days = F.datediff(F.least("seg_end", F.lit(last)), F.greatest("seg_start", F.lit(first))) + 1
    covered = segments.groupBy("account_rk").agg(F.sum(days).alias("days")).where(F.col("days") == (last - first).days + 1)
    moved = match_segment(
        turnover.where(F.col("on_date").between(first, last)), segments, [("account_rk", "account_rk")], "on_date", how="inner", prefix="a_"
    )
    signed = moved.groupBy("account_rk").agg(
        F.sum(signed_movement("a_char_type", "debet_amount_rub", "credit_amount_rub")).alias("signed_turnover")
    )

    def balance_on(day):
        return F.max(F.when(F.col("on_date") == F.lit(day), F.col("balance_out_rub")))

    ends = (
        balances.where(F.col("on_date").isin(opening_day, last))
        .groupBy("account_rk")
        .agg(balance_on(opening_day).alias("balance_in"), balance_on(last).alias("balance_out"))
    )
    amounts = ["balance_in", "signed_turnover", "balance_out"]
    return (
        covered.join(signed, "account_rk", "left")
        .join(ends, "account_rk", "left")
        .select("account_rk", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in amounts])
        .withColumn("difference", money(F.col("balance_in") + F.col("signed_turnover") - F.col("balance_out")))
        .where(F.col("difference") != 0)
    )


REPORT_LINE = ["CHAPTER", "LEDGER_ACCOUNT", "CHARACTERISTIC"]
REPORT_TOTALS = {
    "balance_in": "BALANCE_IN_TOTAL",
    "turn_deb": "TURN_DEB_TOTAL",
    "turn_cre": "TURN_CRE_TOTAL",
    "balance_out": "BALANCE_OUT_TOTAL",
}


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two Form 101 reports side by side: one row per line found in either, NULL
    totals where a report lacks it."""
    both = before.withColumn("_when", F.lit("before")).unionByName(after.withColumn("_when", F.lit("after")))
    totals = [
        F.max(F.when(F.col("_when") == when, F.col(total))).alias(f"{name}_{when}")
        for name, total in REPORT_TOTALS.items()
        for when in ("before", "after")
    ]
    return both.groupBy(*REPORT_LINE).agg(*totals)


# DuckDB statements of the four results for the first quarter of 2018 (the
# reconciliation: January), with correlated lookups and a day-by-day recursion;
# the tests compare the Spark plans with them.
_VERSION_ON = """(SELECT a.{column} FROM accounts a
    WHERE a.account_rk = {row}.account_rk AND {row}.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    ORDER BY a.data_actual_date DESC LIMIT 1)"""
_RATE_ON = """(SELECT r.reduced_cource FROM exchange_rates r
    WHERE r.currency_rk = v.currency_rk AND v.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    ORDER BY r.data_actual_date DESC LIMIT 1)"""

UNRATED_TURNOVER_SQL = f"""
WITH RECURSIVE {BALANCE_ROLL_FORWARD_CTES}, v AS (
    SELECT t0.*, {_VERSION_ON.format(column="currency_rk", row="t0")} AS currency_rk,
           {_VERSION_ON.format(column="currency_code", row="t0")} AS currency_code
    FROM t0
)
SELECT on_date, currency_rk, COUNT(*) AS accounts,
       CAST(SUM(cr) AS DECIMAL(23,8)) AS credit_amount, CAST(SUM(db) AS DECIMAL(23,8)) AS debet_amount
FROM v WHERE currency_code NOT IN ('810', '643') AND {_RATE_ON} IS NULL
GROUP BY on_date, currency_rk
"""

CURRENCY_REVALUATION_SQL = f"""
WITH RECURSIVE {BALANCE_ROLL_FORWARD_CTES}, v AS (
    SELECT bal.*, {_VERSION_ON.format(column="currency_rk", row="bal")} AS currency_rk,
           {_VERSION_ON.format(column="currency_code", row="bal")} AS currency_code
    FROM bal WHERE on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31')
), rated AS (
    SELECT v.*, {_RATE_ON} AS rate FROM v WHERE currency_code NOT IN ('810', '643')
), revalued AS (
    SELECT *, CAST(ROUND(CAST(b AS DECIMAL(23,8)) * rate, 8) AS DECIMAL(23,8)) AS revalued_rub FROM rated
)
SELECT on_date, account_rk, currency_rk, CAST(b AS DECIMAL(23,8)) AS balance_out, CAST(br AS DECIMAL(23,8)) AS balance_out_rub,
       rate AS reduced_cource, revalued_rub, CAST(revalued_rub - br AS DECIMAL(23,8)) AS difference
FROM revalued
"""

SNAPSHOT_BALANCE_CHECK_SQL = f"""
WITH RECURSIVE {BALANCE_ROLL_FORWARD_CTES}
SELECT o.on_date, o.account_rk, CAST(o.balance_out AS DECIMAL(23,8)) AS snapshot_balance,
       CAST(bal.b AS DECIMAL(23,8)) AS mart_balance, CAST(bal.b - o.balance_out AS DECIMAL(23,8)) AS difference
FROM opening_balances o LEFT JOIN bal ON bal.account_rk = o.account_rk AND bal.on_date = o.on_date
WHERE o.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
"""

LEDGER_BALANCE_RECONCILIATION_SQL = f"""
WITH RECURSIVE {BALANCE_ROLL_FORWARD_CTES}, per_account AS (
    SELECT g.account_rk, COALESCE(MAX(s.bal_rub), 0) AS balance_in, COALESCE(SUM(g.mov_rub), 0) AS signed_turnover,
           COALESCE(MAX(e.br), 0) AS balance_out
    FROM grid g LEFT JOIN seed s ON s.account_rk = g.account_rk
    LEFT JOIN bal e ON e.account_rk = g.account_rk AND e.on_date = DATE '2018-01-31'
    WHERE g.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    GROUP BY g.account_rk HAVING COUNT(*) = 31
)
SELECT account_rk, CAST(balance_in AS DECIMAL(23,8)) AS balance_in, CAST(signed_turnover AS DECIMAL(23,8)) AS signed_turnover,
       CAST(balance_out AS DECIMAL(23,8)) AS balance_out,
       CAST(balance_in + signed_turnover - balance_out AS DECIMAL(23,8)) AS difference
FROM per_account WHERE balance_in + signed_turnover <> balance_out
"""

# DuckDB statement for posting_delivery_impact on 2018-02-01: the report's own
# statement over the stored and over the delivered postings.
POSTING_DELIVERY_IMPACT_SQL = f"""
WITH x AS ({LEDGER_REPORT_SQL}),
y AS (WITH postings AS ({LOAD_POSTINGS_SQL}) SELECT * FROM ({LEDGER_REPORT_SQL}))
SELECT COALESCE(x.CHAPTER, y.CHAPTER) AS CHAPTER, COALESCE(x.LEDGER_ACCOUNT, y.LEDGER_ACCOUNT) AS LEDGER_ACCOUNT,
       COALESCE(x.CHARACTERISTIC, y.CHARACTERISTIC) AS CHARACTERISTIC,
       {", ".join(f"x.{total} AS {name}_before, y.{total} AS {name}_after" for name, total in REPORT_TOTALS.items())}
FROM x FULL OUTER JOIN y ON {" AND ".join(f"x.{c} IS NOT DISTINCT FROM y.{c}" for c in REPORT_LINE)}
"""
