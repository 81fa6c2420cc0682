"""Daily account turnover: credit and debit totals per account and day.

Each posting has a credit leg and a debit leg.  Legs are aggregated per
account and day first (partial aggregation on the map side absorbs hot
accounts such as the bank's correspondent account), and only the aggregated
rows meet the account and rate dimensions.

Two modes:

* :func:`turnover` -- correct accounting.  Currency from the account version
  valid that day, rate from the rate interval valid that day.
* :func:`turnover_compat` -- the legacy procedure's result, kept for
  reconciliation before migration: each side's sum is multiplied by the other
  side's leg count, one-sided account-days vanish, and currencies come from
  every balance-snapshot row of the account, each multiplying the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import MONEY, as_date, money, times_count, to_rub
from saldo.operators.temporal import effective_segments, match_segment

TURNOVER_COLUMNS = [
    "on_date",
    "account_rk",
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
]


def posting_legs(postings: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Split postings into legs: ``on_date, account_rk, is_credit, amount``.

    The date filter is applied to the postings before the split, so it reaches
    the Parquet scan.
    """
    p = postings
    if start is not None:
        p = p.where(F.col("oper_date") >= F.lit(as_date(start)))
    if end is not None:
        p = p.where(F.col("oper_date") <= F.lit(as_date(end)))
    legs = F.array(
        F.struct(
            F.col("credit_account_rk").alias("account_rk"),
            F.lit(True).alias("is_credit"),
            F.col("credit_amount").alias("amount"),
        ),
        F.struct(
            F.col("debet_account_rk").alias("account_rk"),
            F.lit(False).alias("is_credit"),
            F.col("debet_amount").alias("amount"),
        ),
    )
    return p.select(F.col("oper_date").alias("on_date"), F.inline(legs))


def leg_totals(legs: DataFrame) -> DataFrame:
    """Per account and day: credit and debit sums (NULL when every amount of
    the side is NULL) and leg counts (legs with NULL amounts included)."""
    credit = F.col("is_credit")
    return legs.groupBy("on_date", "account_rk").agg(
        F.sum(F.when(credit, F.col("amount"))).cast(MONEY).alias("credit_sum"),
        F.count(F.when(credit, F.lit(1))).alias("n_credit"),
        F.sum(F.when(~credit, F.col("amount"))).cast(MONEY).alias("debet_sum"),
        F.count(F.when(~credit, F.lit(1))).alias("n_debet"),
    )


def account_currency_segments(
    accounts: DataFrame, payload: tuple[str, ...] = ("currency_rk",), within=None
) -> DataFrame:
    """Disjoint validity segments of account versions (latest start wins)."""
    return effective_segments(
        accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", list(payload), within=within
    )


def rate_segments(rates: DataFrame, within=None) -> DataFrame:
    """Disjoint validity segments of exchange rates per currency.

    A NULL interval end never matches; on overlaps the latest start wins, and a
    NULL rate on the winning row stays NULL (it converts at 1).
    """
    return effective_segments(
        rates, ["currency_rk"], "data_actual_date", "data_actual_end_date", ["reduced_cource"], within=within
    )


def turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Turnover per account and day over start..end (no limit when None).

    One row per account-day with at least one leg; a side without legs is 0;
    NULL amounts are skipped.  Roubles use the rate valid that day for the
    currency of the account version valid that day, or 1.
    """
    if start is not None and end is not None and as_date(start) > as_date(end):
        return postings.sparkSession.createDataFrame([], _turnover_schema())
    return turnover_detailed(postings, accounts, rates, start, end, ("currency_rk",)).select(*TURNOVER_COLUMNS)


def turnover_detailed(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    attributes: tuple[str, ...] = ("currency_rk", "currency_code"),
) -> DataFrame:
    """:func:`turnover` with ``attributes`` of the account version valid that
    day (``currency_rk`` among them) and the rate found, ``reduced_cource``,
    NULL where the amounts were converted at 1 for want of one."""
    # Only versions and rates overlapping the range can apply to its days.
    within = (start, end) if start is not None and end is not None else None
    return converted_totals(leg_totals(posting_legs(postings, start, end)), accounts, rates, within, attributes)


def converted_totals(
    totals: DataFrame, accounts: DataFrame, rates: DataFrame, within=None, attributes: tuple[str, ...] = ("currency_rk",)
) -> DataFrame:
    """Turnover from the totals of :func:`leg_totals`, whose days lie ``within``."""
    segs = account_currency_segments(accounts, attributes, within=within)
    with_ccy = match_segment(totals, segs, [("account_rk", "account_rk")], "on_date", prefix="a_")
    # Rates are bounded by currencies x rate intervals, whatever the data volume.
    with_rate = match_segment(
        with_ccy, rate_segments(rates, within), [("a_currency_rk", "currency_rk")], "on_date", prefix="r_", broadcast=True
    )
    credit = F.coalesce(F.col("credit_sum"), F.lit(0).cast(MONEY))
    debet = F.coalesce(F.col("debet_sum"), F.lit(0).cast(MONEY))
    rate = F.col("r_reduced_cource")
    return with_rate.select(
        "on_date",
        "account_rk",
        money(credit).alias("credit_amount"),
        to_rub(credit, rate).alias("credit_amount_rub"),
        money(debet).alias("debet_amount"),
        to_rub(debet, rate).alias("debet_amount_rub"),
        *[F.col(f"a_{c}").alias(c) for c in attributes],
        rate.alias("reduced_cource"),
    )


def turnover_compat(
    postings: DataFrame,
    opening_balances: DataFrame,
    rates: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """The legacy turnover, reproduced without building the leg cross product.

    For an account-day with nc credit legs summing to C and nd debit legs
    summing to D (both counts >= 1), each snapshot row of the account pairs
    with every rate row of its currency valid that day (rate 1 if none, a NULL
    rate counting as 1).  With k pairs sharing a rate r: one row with
    credit C x nd x k and debit D x nc x k, converted at r.
    """
    if start is not None and end is not None and as_date(start) > as_date(end):
        return postings.sparkSession.createDataFrame([], _turnover_schema())
    return converted_totals_compat(leg_totals(posting_legs(postings, start, end)), opening_balances, rates)


def converted_totals_compat(totals: DataFrame, opening_balances: DataFrame, rates: DataFrame) -> DataFrame:
    """The legacy turnover from the totals of :func:`leg_totals`."""
    totals = totals.where((F.col("n_credit") >= 1) & (F.col("n_debet") >= 1))
    # Snapshots of many days mostly repeat an account's currency.
    snapshot = opening_balances.groupBy("account_rk", F.col("currency_rk").alias("s_currency_rk")).agg(F.count(F.lit(1)).alias("copies"))
    paired = totals.join(snapshot, "account_rk")
    r = rates.select(
        F.col("currency_rk").alias("r_currency_rk"),
        F.col("data_actual_date").alias("r_from"),
        F.col("data_actual_end_date").alias("r_to"),
        F.col("reduced_cource").alias("r_rate"),
    )
    # Rates are bounded by currencies x rate intervals, whatever the data volume.
    cond = (paired["s_currency_rk"] == F.col("r_currency_rk")) & paired["on_date"].between(F.col("r_from"), F.col("r_to"))
    with_rate = paired.join(F.broadcast(r), cond, "left")
    rate = F.coalesce(F.col("r_rate"), F.lit(1).cast("decimal(14,8)"))
    grouped = with_rate.groupBy("on_date", "account_rk", "credit_sum", "n_credit", "debet_sum", "n_debet", rate.alias("rate")).agg(
        F.sum("copies").alias("pairs")
    )
    credit = times_count(times_count("credit_sum", "n_debet"), "pairs")
    debet = times_count(times_count("debet_sum", "n_credit"), "pairs")
    return grouped.select(
        "on_date",
        "account_rk",
        credit.alias("credit_amount"),
        to_rub(credit, "rate").alias("credit_amount_rub"),
        debet.alias("debet_amount"),
        to_rub(debet, "rate").alias("debet_amount_rub"),
    )


def _turnover_schema() -> str:
    return (
        "on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
        "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)"
    )


# DuckDB statement stating what account_turnover_range returns for
# 2018-01-01..2018-03-31, written as correlated lookups rather than interval
# segments; the tests compare the Spark plan with it.
ACCOUNT_TURNOVER_RANGE_SQL = """
WITH legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(23,8)) AS d
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), t AS (
    SELECT on_date, account_rk,
           CAST(COALESCE(SUM(c), 0) AS DECIMAL(23,8)) AS credit_amount,
           CAST(COALESCE(SUM(d), 0) AS DECIMAL(23,8)) AS debet_amount
    FROM legs GROUP BY on_date, account_rk
), ccy AS (
    SELECT t.*, (SELECT a.currency_rk FROM accounts a
                 WHERE a.account_rk = t.account_rk
                   AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
                 ORDER BY a.data_actual_date DESC LIMIT 1) AS currency_rk
    FROM t
), rated AS (
    SELECT ccy.*, COALESCE((SELECT r.reduced_cource FROM exchange_rates r
                 WHERE r.currency_rk = ccy.currency_rk
                   AND ccy.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
                 ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS rate
    FROM ccy
)
SELECT on_date, account_rk,
       credit_amount, CAST(ROUND(credit_amount * rate, 8) AS DECIMAL(23,8)) AS credit_amount_rub,
       debet_amount, CAST(ROUND(debet_amount * rate, 8) AS DECIMAL(23,8)) AS debet_amount_rub
FROM rated
"""

# DuckDB statement for account_turnover_range_compat over 2018-01-01..2018-03-31:
# the legacy double join of credit and debit legs, built literally.
ACCOUNT_TURNOVER_RANGE_COMPAT_SQL = """
WITH p AS (
    SELECT * FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), pairs AS (
    SELECT cr.oper_date AS on_date, cr.credit_account_rk AS account_rk,
           cr.credit_amount AS c, db.debet_amount AS d
    FROM p cr JOIN p db ON db.debet_account_rk = cr.credit_account_rk AND db.oper_date = cr.oper_date
), snap AS (
    SELECT pairs.*, COALESCE(r.reduced_cource, 1) AS rate
    FROM pairs
    JOIN opening_balances b ON b.account_rk = pairs.account_rk
    LEFT JOIN exchange_rates r ON r.currency_rk = b.currency_rk
         AND pairs.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
)
SELECT on_date, account_rk,
       CAST(SUM(c) AS DECIMAL(23,8)) AS credit_amount,
       CAST(ROUND(CAST(SUM(c) AS DECIMAL(23,8)) * rate, 8) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(SUM(d) AS DECIMAL(23,8)) AS debet_amount,
       CAST(ROUND(CAST(SUM(d) AS DECIMAL(23,8)) * rate, 8) AS DECIMAL(23,8)) AS debet_amount_rub
FROM snap GROUP BY on_date, account_rk, rate
"""


# The single-day statements: the range statements restricted to 2018-01-15.
ACCOUNT_TURNOVER_DAY_SQL = ACCOUNT_TURNOVER_RANGE_SQL.replace(
    "DATE '2018-01-01' AND DATE '2018-03-31'", "DATE '2018-01-15' AND DATE '2018-01-15'"
)
ACCOUNT_TURNOVER_DAY_COMPAT_SQL = ACCOUNT_TURNOVER_RANGE_COMPAT_SQL.replace(
    "DATE '2018-01-01' AND DATE '2018-03-31'", "DATE '2018-01-15' AND DATE '2018-01-15'"
)

# DuckDB statement for account_period_turnover over January 2018.
ACCOUNT_PERIOD_TURNOVER_SQL = (
    "WITH daily AS ("
    + ACCOUNT_TURNOVER_RANGE_SQL.replace("DATE '2018-03-31'", "DATE '2018-01-31'")
    + """), latest AS (
    SELECT account_rk, arg_max(account_number, data_actual_date) AS account_number
    FROM accounts WHERE data_actual_date <= DATE '2018-01-31' GROUP BY account_rk
)
SELECT d.account_rk, substr(l.account_number, 1, 5) AS ledger_account,
       CAST(sum(d.credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(sum(d.debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       count(*) AS active_days
FROM daily d LEFT JOIN latest l ON l.account_rk = d.account_rk
GROUP BY d.account_rk, l.account_number
"""
)

# DuckDB statement for turnover_mode_audit over the quarter.
TURNOVER_MODE_AUDIT_SQL = (
    "WITH d AS ("
    + ACCOUNT_TURNOVER_RANGE_SQL
    + "), c0 AS ("
    + ACCOUNT_TURNOVER_RANGE_COMPAT_SQL
    + """), c AS (
    SELECT on_date, account_rk, CAST(sum(credit_amount) AS DECIMAL(23,8)) AS cc,
           CAST(sum(debet_amount) AS DECIMAL(23,8)) AS cd
    FROM c0 GROUP BY on_date, account_rk
)
SELECT COALESCE(d.on_date, c.on_date) AS on_date, COALESCE(d.account_rk, c.account_rk) AS account_rk,
       d.credit_amount AS default_credit, d.debet_amount AS default_debet, c.cc AS compat_credit, c.cd AS compat_debet
FROM d FULL OUTER JOIN c ON c.on_date = d.on_date AND c.account_rk = d.account_rk
WHERE d.credit_amount IS DISTINCT FROM c.cc OR d.debet_amount IS DISTINCT FROM c.cd
"""
)


# DuckDB statement for the turnover with no date limits (what the streaming
# turnover mart holds once every posting has arrived).
ACCOUNT_TURNOVER_ALL_SQL = ACCOUNT_TURNOVER_RANGE_SQL.replace(
    " WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'", ""
)
