"""Daily closing balances rolled forward from the balance snapshot.

balance(d) = balance(d - 1) + movement(d), where the movement is signed by the
account side of the version valid on d (debit - credit for assets, credit -
debit for liabilities, NULL for an unknown side).  The previous day counts
only if it is exactly the prior calendar day and its balance is not NULL;
otherwise the chain restarts from 0 (from the snapshot on the first day).

The recurrence is evaluated as windows, not as a day loop: a restart flag
splits each account's days into segments, and each balance is a running sum
within its segment.  Both windows partition by account only, so they share
one shuffle, and each account holds at most one row per day of the range --
a hot account does not skew the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.columns import (
    ASSET_SIDE,
    LIABILITY_SIDE,
    MONEY,
    as_date,
    day_series,
    money,
    signed_movement,
    to_rub,
)
from saldo.operators.temporal import effective_segments, expand_days, match_segment
from saldo.plans.turnover import ACCOUNT_TURNOVER_DAY_COMPAT_SQL, leg_totals, posting_legs, rate_segments

BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
# Account-days that one task rolls forward, in some 400 MB.
DAYS_PER_TASK = 500_000


def _zero():
    return F.lit(0).cast(MONEY)


def seed_balances(
    opening_balances: DataFrame, rates: DataFrame, seed_date: dt.date | str, within=None, rate_date: dt.date | str | None = None
) -> DataFrame:
    """Snapshot rows of ``seed_date`` with rouble values.

    The rate is the one valid on the snapshot date, or on ``rate_date``, for the row's currency
    (latest start if several, a NULL end never matching); no rate, a NULL rate
    or a NULL currency converts at 1.  A NULL balance stays NULL.  ``within``
    widens the days of the rates, to share them with another match.
    """
    seed = opening_balances.where(F.col("on_date") == F.lit(as_date(seed_date)))
    return snapshots_in_roubles(seed, rates, rate_date or seed_date, within)


def snapshots_in_roubles(snapshots: DataFrame, rates: DataFrame, rate_date: dt.date | str, within=None) -> DataFrame:
    """Snapshot rows of any days with their value at the rates of ``rate_date``."""
    day = as_date(rate_date)
    # Rates are bounded by currencies x rate intervals, whatever the data volume.
    rated = match_segment(
        snapshots.withColumn("rate_date", F.lit(day)),
        rate_segments(rates, within or (day, day)),
        [("currency_rk", "currency_rk")],
        "rate_date",
        prefix="r_",
        broadcast=True,
    )
    return rated.select(
        "on_date",
        "account_rk",
        money("balance_out").alias("balance_out"),
        to_rub("balance_out", "r_reduced_cource").alias("balance_out_rub"),
    )


def valid_account_days(accounts: DataFrame, start: dt.date | str, end: dt.date | str, payload=("char_type",)) -> DataFrame:
    """One row per account and day of start..end on which a version is valid,
    with the attributes of the valid version with the latest start."""
    segs = effective_segments(
        accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", list(payload), within=(start, end)
    )
    return expand_days(segs, start, end)


def _chain(rows: DataFrame, start: dt.date, chain_keys: list[str], restart: Column | None, anchored: bool = False) -> DataFrame:
    """Running balances over rows holding ``mov``, ``mov_rub``, ``seed_bal``
    and ``seed_bal_rub`` (the latter two only on ``start``).

    A chain restarts on ``start``, after a missing calendar day, after a NULL
    balance and wherever ``restart`` is true.  With ``anchored`` it also starts
    anew, from that balance, on each day that has a ``snap_bal``.
    """
    known = F.coalesce("snap_bal", "mov") if anchored else F.col("mov")
    known_rub = F.coalesce("snap_bal_rub", "mov_rub") if anchored else F.col("mov_rub")
    w = Window.partitionBy(*chain_keys).orderBy("on_date")
    prev_date = F.lag("on_date").over(w)
    prev_known = F.lag(known).over(w)
    first_day = F.col("on_date") == F.lit(start)
    brk = first_day | prev_date.isNull() | (F.datediff("on_date", prev_date) != 1) | prev_known.isNull()
    if restart is not None:
        brk = brk | restart
    if anchored:
        brk = brk | F.col("snap_bal").isNotNull()
    rows = rows.withColumn("_brk", brk.cast("int"))
    rows = rows.withColumn("_seg", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    base_ok = first_day if restart is None else first_day & ~restart
    c = F.col("mov") + F.when(base_ok, F.coalesce("seed_bal", _zero())).otherwise(_zero())
    c_rub = F.col("mov_rub") + F.when(base_ok, F.coalesce("seed_bal_rub", _zero())).otherwise(_zero())
    if anchored:
        c, c_rub = F.coalesce("snap_bal", c), F.coalesce("snap_bal_rub", c_rub)
    ws = Window.partitionBy(*chain_keys, "_seg").orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "*",
        F.when(known.isNotNull(), F.sum(c).over(ws)).cast(MONEY).alias("balance_out"),
        F.when(known_rub.isNotNull(), F.sum(c_rub).over(ws)).cast(MONEY).alias("balance_out_rub"),
    )


def _movements(rows: DataFrame, turnover: DataFrame, side_col: str = "char_type") -> DataFrame:
    """Attach the day's turnover (one row per account-day) and the signed
    movements ``mov`` and ``mov_rub``; no turnover counts as 0."""
    t = turnover.select(
        "on_date",
        "account_rk",
        F.col("credit_amount").alias("t_cr"),
        F.col("credit_amount_rub").alias("t_cr_rub"),
        F.col("debet_amount").alias("t_db"),
        F.col("debet_amount_rub").alias("t_db_rub"),
    )
    j = rows.join(t, ["on_date", "account_rk"], "left")
    return j.withColumn(
        "mov", signed_movement(side_col, F.coalesce("t_db", _zero()), F.coalesce("t_cr", _zero()))
    ).withColumn("mov_rub", signed_movement(side_col, F.coalesce("t_db_rub", _zero()), F.coalesce("t_cr_rub", _zero())))


def _with_seed(rows: DataFrame, seed: DataFrame, start: dt.date) -> DataFrame:
    s = seed.select(
        "account_rk",
        F.lit(start).alias("on_date"),
        F.col("balance_out").alias("seed_bal"),
        F.col("balance_out_rub").alias("seed_bal_rub"),
    )
    return rows.join(s, ["account_rk", "on_date"], "left")


def _parts(accounts: DataFrame, start: dt.date, end: dt.date) -> int:
    """How many parts the account-days of start..end are dealt into.  The days are
    listed after the rows were dealt, so sizes measured before say little of them."""
    days = accounts.count() * ((end - start).days + 1)
    return max(days // DAYS_PER_TASK + 1, accounts.sparkSession.sparkContext.defaultParallelism)


def _day_rows(
    accounts: DataFrame, turnover: DataFrame, seed: DataFrame, start: dt.date, end: dt.date, snapshots: DataFrame | None = None
) -> DataFrame:
    """Valid account-days with their turnover, on ``start`` the seed and, if
    given, the ``snapshots`` of their day.

    The inputs hold at most one row per account and day, so instead of
    joining them they are united, hash-partitioned by account once and
    merged per account-day.  That partitioning already satisfies the merge
    and the balance windows, so the whole roll-forward shuffles once.  Versions
    are sent as periods and become days where they arrive.
    """
    money_null = F.lit(None).cast(MONEY)
    amounts = ["t_cr", "t_cr_rub", "t_db", "t_db_rub", "seed_bal", "seed_bal_rub"]
    if snapshots is not None:
        amounts += ["snap_bal", "snap_bal_rub"]

    def shaped(df, valid, side, values, currency=None, moved=0, first="on_date", last="on_date"):
        return df.select(
            "account_rk",
            F.col(first).alias("_first"),
            F.col(last).alias("_last"),
            side.alias("char_type"),
            (currency if currency is not None else F.lit(None).cast("bigint")).alias("currency_rk"),
            F.lit(valid).alias("_valid"),
            F.lit(moved).alias("_moved"),
            *[values.get(c, money_null).alias(c) for c in amounts],
        )

    periods = effective_segments(
        accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", ["char_type", "currency_rk"], within=(start, end)
    )
    g = shaped(periods, 1, F.col("char_type"), {}, F.col("currency_rk"), first="seg_start", last="seg_end")
    t = shaped(
        turnover,
        0,
        F.lit(None).cast("string"),
        {
            "t_cr": F.col("credit_amount"),
            "t_cr_rub": F.col("credit_amount_rub"),
            "t_db": F.col("debet_amount"),
            "t_db_rub": F.col("debet_amount_rub"),
        },
        moved=1,
    )
    sd = shaped(
        seed.withColumn("on_date", F.lit(start)),
        0,
        F.lit(None).cast("string"),
        {"seed_bal": F.col("balance_out"), "seed_bal_rub": F.col("balance_out_rub")},
    )
    united = g.unionByName(t).unionByName(sd)
    if snapshots is not None:
        held = {"snap_bal": F.col("balance_out"), "snap_bal_rub": F.col("balance_out_rub")}
        united = united.unionByName(shaped(snapshots, 0, F.lit(None).cast("string"), held))
    merged = (
        united.repartition(_parts(accounts, start, end), "account_rk")
        .withColumn("on_date", F.explode(day_series(F.greatest("_first", F.lit(start)), F.least("_last", F.lit(end)))))
        .groupBy("account_rk", "on_date")
        .agg(
            F.max("_valid").alias("_valid"),
            F.max("_moved").alias("_moved"),
            F.max("char_type").alias("char_type"),
            F.max("currency_rk").alias("currency_rk"),
            *[F.max(c).alias(c) for c in amounts],
        )
        .where(F.col("_valid") == 1)
    )
    return merged


def _with_movements(days: DataFrame) -> DataFrame:
    return days.withColumn(
        "mov", signed_movement("char_type", F.coalesce("t_db", _zero()), F.coalesce("t_cr", _zero()))
    ).withColumn("mov_rub", signed_movement("char_type", F.coalesce("t_db_rub", _zero()), F.coalesce("t_cr_rub", _zero())))


def balance_range(
    turnover: DataFrame,
    accounts: DataFrame,
    seed: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """Balances for every account-day of start..end with a valid version.

    ``turnover`` is the default-mode turnover covering the range (one row per
    account-day) and ``seed`` the snapshot balances of start - 1 (see
    :func:`seed_balances`).
    """
    return balance_range_detailed(turnover, accounts, seed, start, end).select(*BALANCE_COLUMNS)


def balance_range_detailed(
    turnover: DataFrame,
    accounts: DataFrame,
    seed: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """:func:`balance_range` with the valid version's ``char_type`` and
    ``currency_rk`` kept on each row."""
    start, end = as_date(start), as_date(end)
    rows = _with_movements(_day_rows(accounts, turnover.where(F.col("on_date").between(start, end)), seed, start, end))
    return _chain(rows, start, ["account_rk"], None).select(*BALANCE_COLUMNS, "char_type", "currency_rk")


def roll_forward(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    opening_balances: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """:func:`balance_range_detailed` straight from postings and snapshots."""
    days = rolled_days(postings, accounts, rates, opening_balances, start, end)
    return days.select(*BALANCE_COLUMNS, "char_type", "currency_rk")


def rolled_days(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    opening_balances: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    anchor_rates: dt.date | str | None = None,
) -> DataFrame:
    """The balances of :func:`roll_forward` with what they were computed from: the
    day's movement ``mov``, ``_moved`` (1 on days with postings) and, on ``start``,
    the seed ``seed_bal``.

    The account version valid on a day gives its side and the currency of its
    turnover, so versions are matched once, and amounts are converted after
    turnover and versions have met.

    With ``anchor_rates`` each snapshot of start..end replaces its day's balance
    (``snap_bal``), and later days roll on from it.  Snapshots, the seed included,
    are then valued at the rates of that date.
    """
    start, end = as_date(start), as_date(end)
    eve = start - dt.timedelta(days=1)
    anchored = anchor_rates is not None
    rate_date = as_date(anchor_rates) if anchored else eve
    within = (min(eve, rate_date), max(end, rate_date))
    seed = seed_balances(opening_balances, rates, eve, within, rate_date)
    snapshots = None
    if anchored:
        delivered = opening_balances.where(F.col("on_date").between(start, end) & F.col("balance_out").isNotNull())
        snapshots = snapshots_in_roubles(delivered, rates, rate_date, within)
    totals = leg_totals(posting_legs(postings, start, end)).select(
        "on_date",
        "account_rk",
        F.col("credit_sum").alias("credit_amount"),
        F.col("debet_sum").alias("debet_amount"),
        F.lit(None).cast(MONEY).alias("credit_amount_rub"),
        F.lit(None).cast(MONEY).alias("debet_amount_rub"),
    )
    days = match_segment(
        _day_rows(accounts, totals, seed, start, end, snapshots),
        rate_segments(rates, within),
        [("currency_rk", "currency_rk")],
        "on_date",
        prefix="r_",
        broadcast=True,
    )
    for amount in ("t_cr", "t_db"):
        days = days.withColumn(f"{amount}_rub", to_rub(F.coalesce(amount, _zero()), "r_reduced_cource"))
    return _chain(_with_movements(days), start, ["account_rk"], None, anchored)


def previous_balance(start: dt.date | str) -> Column:
    """The balance that a day of :func:`rolled_days` starts with: the seed on
    ``start``, else that of the day before, 0 where there is none."""
    w = Window.partitionBy("account_rk").orderBy("on_date")
    follows = F.datediff("on_date", F.lag("on_date").over(w)) == 1
    seeded = F.when(F.col("on_date") == F.lit(as_date(start)), F.col("seed_bal"))
    return F.coalesce(seeded.when(follows, F.lag("balance_out").over(w)), _zero())


def anchored_balances(days: DataFrame, start: dt.date | str) -> DataFrame:
    """Balances corrected to the delivered snapshots, from :func:`rolled_days`, with
    each snapshot's ``adjustment``: what it adds to the balance rolled forward to it."""
    adjustment = F.col("snap_bal") - (F.col("_prev") + F.col("mov"))
    return days.withColumn("_prev", previous_balance(start)).select(*BALANCE_COLUMNS, money(adjustment).alias("adjustment"))


def balance_step(
    day: dt.date | str,
    previous: DataFrame,
    turnover_day: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """One day of the roll-forward: every account with a version valid on
    ``day``, previous balance (0 when missing or NULL) plus signed movement.

    ``previous`` holds the balances of day - 1 (the snapshot on the first day),
    ``turnover_day`` the turnover of ``day``.  No window is needed: this is the
    incremental form used to extend a stored mart by one day.
    """
    day = as_date(day)
    grid = valid_account_days(accounts, day, day)
    rows = _movements(grid, turnover_day.where(F.col("on_date") == F.lit(day)))
    prev = previous.select(
        "account_rk", F.col("balance_out").alias("p_bal"), F.col("balance_out_rub").alias("p_bal_rub")
    )
    rows = rows.join(prev, "account_rk", "left")
    return rows.select(
        "on_date",
        "account_rk",
        (F.coalesce("p_bal", _zero()) + F.col("mov")).cast(MONEY).alias("balance_out"),
        (F.coalesce("p_bal_rub", _zero()) + F.col("mov_rub")).cast(MONEY).alias("balance_out_rub"),
    )


def balance_step_compat(
    day: dt.date | str,
    previous: DataFrame,
    turnover_day: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """The legacy one-day step: every account version emits rows, valid or not.

    For each accounts row: the previous rows of its account if ``day`` lies in
    the version's validity (else one empty prior), times its turnover rows of
    the day (else one empty turn), one output row per combination.
    """
    day = as_date(day)
    d = F.lit(day)
    a = accounts.select(
        "account_rk",
        "char_type",
        ((F.col("data_actual_date") <= d) & (F.col("data_actual_end_date") >= d)).alias("_valid"),
    )
    prev = previous.select(
        F.col("account_rk").alias("p_account_rk"), F.col("balance_out").alias("p_bal"), F.col("balance_out_rub").alias("p_bal_rub")
    )
    with_prev = a.join(prev, (a["account_rk"] == prev["p_account_rk"]) & a["_valid"], "left")
    t = turnover_day.where(F.col("on_date") == d).select(
        F.col("account_rk").alias("t_account_rk"),
        F.col("credit_amount").alias("t_cr"),
        F.col("credit_amount_rub").alias("t_cr_rub"),
        F.col("debet_amount").alias("t_db"),
        F.col("debet_amount_rub").alias("t_db_rub"),
    )
    rows = with_prev.join(t, with_prev["account_rk"] == t["t_account_rk"], "left")
    side = F.col("char_type")

    def step(prior: str, debit: str, credit: str) -> Column:
        p, d, c = F.coalesce(prior, _zero()), F.coalesce(debit, _zero()), F.coalesce(credit, _zero())
        return F.when(side == F.lit(ASSET_SIDE), p + d - c).when(side == F.lit(LIABILITY_SIDE), p + c - d)

    bal, bal_rub = step("p_bal", "t_db", "t_cr"), step("p_bal_rub", "t_db_rub", "t_cr_rub")
    return rows.select(
        F.lit(day).alias("on_date"),
        "account_rk",
        bal.cast(MONEY).alias("balance_out"),
        bal_rub.cast(MONEY).alias("balance_out_rub"),
    )


def balance_range_compat(
    turnover_compat: DataFrame,
    accounts: DataFrame,
    seed: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """The legacy roll-forward: every account version keeps its own chain and
    emits a row on every day of the range, valid or not.

    A version is identified by its account and start date (the table's key).
    On a day outside the version's validity the previous balance is ignored
    (the chain restarts at 0).  The legacy turnover may hold several rows per
    account-day (one per rate); they are summed into one movement, so chains
    stay one row per version and day instead of multiplying.
    """
    start, end = as_date(start), as_date(end)
    versions = accounts.select(
        "account_rk",
        "char_type",
        F.col("data_actual_date").alias("v_from"),
        F.col("data_actual_end_date").alias("v_to"),
    )
    t = turnover_compat.where(F.col("on_date").between(start, end)).groupBy("on_date", "account_rk").agg(
        F.sum("credit_amount").alias("credit_amount"),
        F.sum("credit_amount_rub").alias("credit_amount_rub"),
        F.sum("debet_amount").alias("debet_amount"),
        F.sum("debet_amount_rub").alias("debet_amount_rub"),
    )
    # Versions are dealt out first, as each becomes as many rows as there are days.
    versions = versions.repartition(_parts(accounts, start, end), "account_rk")
    grid = versions.select("*", F.explode(day_series(F.lit(start), F.lit(end))).alias("on_date"))
    rows = _with_seed(_movements(grid, t), seed, start)
    invalid = ~F.coalesce((F.col("v_from") <= F.col("on_date")) & (F.col("v_to") >= F.col("on_date")), F.lit(False))
    return _chain(rows, start, ["account_rk", "v_from"], invalid).select(*BALANCE_COLUMNS)


# DuckDB statement stating what account_balance_range returns for
# 2018-01-01..2018-03-31: a recursive day-by-day roll-forward over the
# account-day grid, the shape of the legacy loop rather than of the windows.
BALANCE_ROLL_FORWARD_CTES = """
days AS (
    SELECT CAST(d AS DATE) AS on_date
    FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) AS g(d)
), ver AS (
    SELECT days.on_date, a.account_rk,
           arg_max(a.char_type, a.data_actual_date) AS char_type
    FROM days JOIN accounts a
      ON days.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY days.on_date, a.account_rk
), legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(23,8)) AS d
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), t0 AS (
    SELECT on_date, account_rk,
           CAST(COALESCE(SUM(c), 0) AS DECIMAL(23,8)) AS cr,
           CAST(COALESCE(SUM(d), 0) AS DECIMAL(23,8)) AS db
    FROM legs GROUP BY on_date, account_rk
), t AS (
    SELECT t0.*, COALESCE((SELECT r.reduced_cource FROM exchange_rates r
                 WHERE r.currency_rk = (SELECT a.currency_rk FROM accounts a
                        WHERE a.account_rk = t0.account_rk
                          AND t0.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
                        ORDER BY a.data_actual_date DESC LIMIT 1)
                   AND t0.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
                 ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS rate
    FROM t0
), grid AS (
    SELECT v.on_date, v.account_rk,
           CASE v.char_type WHEN 'А' THEN COALESCE(t.db, 0) - COALESCE(t.cr, 0)
                            WHEN 'П' THEN COALESCE(t.cr, 0) - COALESCE(t.db, 0) END AS mov,
           CASE v.char_type
                WHEN 'А' THEN COALESCE(CAST(ROUND(t.db * t.rate, 8) AS DECIMAL(23,8)), 0)
                             - COALESCE(CAST(ROUND(t.cr * t.rate, 8) AS DECIMAL(23,8)), 0)
                WHEN 'П' THEN COALESCE(CAST(ROUND(t.cr * t.rate, 8) AS DECIMAL(23,8)), 0)
                             - COALESCE(CAST(ROUND(t.db * t.rate, 8) AS DECIMAL(23,8)), 0) END AS mov_rub
    FROM ver v LEFT JOIN t ON t.account_rk = v.account_rk AND t.on_date = v.on_date
), seed AS (
    SELECT b.account_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS bal,
           CAST(ROUND(b.balance_out * COALESCE((SELECT r.reduced_cource FROM exchange_rates r
                 WHERE r.currency_rk = b.currency_rk
                   AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
                 ORDER BY r.data_actual_date DESC LIMIT 1), 1), 8) AS DECIMAL(23,8)) AS bal_rub
    FROM opening_balances b WHERE b.on_date = DATE '2017-12-31'
), bal AS (
    SELECT g.account_rk, g.on_date,
           CAST(CASE WHEN g.on_date = DATE '2018-01-01' THEN COALESCE(s.bal, 0) ELSE 0 END + g.mov AS DECIMAL(38,8)) AS b,
           CAST(CASE WHEN g.on_date = DATE '2018-01-01' THEN COALESCE(s.bal_rub, 0) ELSE 0 END + g.mov_rub AS DECIMAL(38,8)) AS br
    FROM grid g LEFT JOIN seed s ON s.account_rk = g.account_rk
    WHERE g.on_date = DATE '2018-01-01'
       OR NOT EXISTS (SELECT 1 FROM grid p WHERE p.account_rk = g.account_rk AND p.on_date = g.on_date - 1)
    UNION ALL
    SELECT g.account_rk, g.on_date,
           CAST(COALESCE(bal.b, 0) + g.mov AS DECIMAL(38,8)),
           CAST(COALESCE(bal.br, 0) + g.mov_rub AS DECIMAL(38,8))
    FROM bal JOIN grid g ON g.account_rk = bal.account_rk AND g.on_date = bal.on_date + 1
)
"""

ACCOUNT_BALANCE_RANGE_SQL = (
    "WITH RECURSIVE "
    + BALANCE_ROLL_FORWARD_CTES
    + """
SELECT on_date, account_rk, CAST(b AS DECIMAL(23,8)) AS balance_out, CAST(br AS DECIMAL(23,8)) AS balance_out_rub
FROM bal
"""
)

# DuckDB statement for opening_balances_seed on 2017-12-31.
OPENING_BALANCES_SEED_SQL = """
SELECT b.on_date, b.account_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS balance_out,
       CAST(ROUND(b.balance_out * COALESCE((SELECT r.reduced_cource FROM exchange_rates r
             WHERE r.currency_rk = b.currency_rk
               AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
             ORDER BY r.data_actual_date DESC LIMIT 1), 1), 8) AS DECIMAL(23,8)) AS balance_out_rub
FROM opening_balances b WHERE b.on_date = DATE '2017-12-31'
"""


# DuckDB statement for account_balance_day on 2018-01-31.
ACCOUNT_BALANCE_DAY_SQL = (
    "WITH RECURSIVE "
    + BALANCE_ROLL_FORWARD_CTES
    + """
SELECT on_date, account_rk, CAST(b AS DECIMAL(23,8)) AS balance_out, CAST(br AS DECIMAL(23,8)) AS balance_out_rub
FROM bal WHERE on_date = DATE '2018-01-31'
"""
)


def currency_positions(balances_detailed: DataFrame) -> DataFrame:
    """Daily balance positions per currency and account side: accounts with a
    balance that day, their total in own currency and in roubles.

    NULL balances (unknown sides) are counted in ``accounts`` but add nothing;
    sums over no values are NULL.
    """
    return balances_detailed.groupBy("on_date", "currency_rk", "char_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance_out").cast(MONEY).alias("balance_out"),
        F.sum("balance_out_rub").cast(MONEY).alias("balance_out_rub"),
    )


# DuckDB statement for currency_positions over 2018-01-01..2018-03-31: the
# recursive roll-forward joined to the valid version's currency.
CURRENCY_POSITIONS_SQL = (
    "WITH RECURSIVE "
    + BALANCE_ROLL_FORWARD_CTES
    + """,
cur AS (
    SELECT days.on_date, a.account_rk, arg_max(a.currency_rk, a.data_actual_date) AS currency_rk
    FROM days JOIN accounts a ON days.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY days.on_date, a.account_rk
)
SELECT bal.on_date, cur.currency_rk, ver.char_type, count(*) AS accounts,
       CAST(sum(CAST(bal.b AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS balance_out,
       CAST(sum(CAST(bal.br AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS balance_out_rub
FROM bal
JOIN cur ON cur.account_rk = bal.account_rk AND cur.on_date = bal.on_date
JOIN ver ON ver.account_rk = bal.account_rk AND ver.on_date = bal.on_date
GROUP BY bal.on_date, cur.currency_rk, ver.char_type
"""
)


# DuckDB statement for account_balance_day_compat on 2018-01-01: every account
# version joined to the snapshot (only when valid that day) and to the legacy
# turnover rows of the day.
ACCOUNT_BALANCE_DAY_COMPAT_SQL = (
    "WITH seed AS ("
    + OPENING_BALANCES_SEED_SQL
    + "), turn AS ("
    + ACCOUNT_TURNOVER_DAY_COMPAT_SQL.replace("DATE '2018-01-15'", "DATE '2018-01-01'")
    + """)
SELECT DATE '2018-01-01' AS on_date, a.account_rk,
       CAST(CASE a.char_type
            WHEN 'А' THEN COALESCE(s.balance_out, 0) + COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0)
            WHEN 'П' THEN COALESCE(s.balance_out, 0) + COALESCE(t.credit_amount, 0) - COALESCE(t.debet_amount, 0)
            END AS DECIMAL(23,8)) AS balance_out,
       CAST(CASE a.char_type
            WHEN 'А' THEN COALESCE(s.balance_out_rub, 0) + COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0)
            WHEN 'П' THEN COALESCE(s.balance_out_rub, 0) + COALESCE(t.credit_amount_rub, 0) - COALESCE(t.debet_amount_rub, 0)
            END AS DECIMAL(23,8)) AS balance_out_rub
FROM accounts a
LEFT JOIN seed s ON s.account_rk = a.account_rk
     AND DATE '2018-01-01' BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN turn t ON t.account_rk = a.account_rk
"""
)


# DuckDB statement for snapshot_anchored_balances over the quarter with the rates of
# 2017-12-31: the day-by-day recursion, a delivered snapshot taking its day's place.
SNAPSHOT_ANCHORED_BALANCES_SQL = (
    "WITH RECURSIVE "
    + BALANCE_ROLL_FORWARD_CTES
    + """, delivered AS (
    SELECT o.on_date, o.account_rk, o.balance_out AS snap,
           ROUND(o.balance_out * COALESCE((SELECT r.reduced_cource FROM exchange_rates r
                 WHERE r.currency_rk = o.currency_rk AND DATE '2017-12-31' BETWEEN r.data_actual_date AND r.data_actual_end_date
                 ORDER BY r.data_actual_date DESC LIMIT 1), 1), 8) AS snap_rub
    FROM opening_balances o WHERE o.balance_out IS NOT NULL
), g AS (
    SELECT grid.*, d.snap, d.snap_rub FROM grid LEFT JOIN delivered d ON d.account_rk = grid.account_rk AND d.on_date = grid.on_date
), anchored AS (
    SELECT g.account_rk, g.on_date, g.snap, g.mov,
           CAST(CASE WHEN g.on_date = DATE '2018-01-01' THEN COALESCE(s.bal, 0) ELSE 0 END AS DECIMAL(38,8)) AS prev,
           CAST(COALESCE(g.snap, CASE WHEN g.on_date = DATE '2018-01-01' THEN COALESCE(s.bal, 0) ELSE 0 END + g.mov) AS DECIMAL(38,8)) AS b,
           CAST(COALESCE(g.snap_rub, CASE WHEN g.on_date = DATE '2018-01-01' THEN COALESCE(s.bal_rub, 0) ELSE 0 END + g.mov_rub) AS DECIMAL(38,8)) AS br
    FROM g LEFT JOIN seed s ON s.account_rk = g.account_rk
    WHERE g.on_date = DATE '2018-01-01'
       OR NOT EXISTS (SELECT 1 FROM grid p WHERE p.account_rk = g.account_rk AND p.on_date = g.on_date - 1)
    UNION ALL
    SELECT g.account_rk, g.on_date, g.snap, g.mov, COALESCE(a.b, 0),
           CAST(COALESCE(g.snap, COALESCE(a.b, 0) + g.mov) AS DECIMAL(38,8)),
           CAST(COALESCE(g.snap_rub, COALESCE(a.br, 0) + g.mov_rub) AS DECIMAL(38,8))
    FROM anchored a JOIN g ON g.account_rk = a.account_rk AND g.on_date = a.on_date + 1
)
SELECT on_date, account_rk, CAST(b AS DECIMAL(23,8)) AS balance_out, CAST(br AS DECIMAL(23,8)) AS balance_out_rub,
       CAST(snap - (prev + mov) AS DECIMAL(23,8)) AS adjustment
FROM anchored
"""
)
