"""Data-quality checks and repairs over the detail and source tables.

All checks are set operations (anti and semi joins, grouped counts) or
windows partitioned by an account or currency, whose partitions are bounded
by the number of days or versions of one key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.columns import ASSET_SIDE, LIABILITY_SIDE, MONEY, ledger_prefix
from saldo.operators.merge import update_from
from saldo.operators.temporal import effective_segments, expand_days, match_segment
from saldo.plans.turnover import posting_legs, rate_segments
from saldo.schemas import ACCOUNTS, EXCHANGE_RATES, LEDGER_ACCOUNTS, OPENING_BALANCES, POSTINGS, TableSpec


def unknown_posting_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting legs whose account has no version valid on the posting date,
    counted and summed per day, account and side."""
    legs = posting_legs(postings).groupBy("on_date", "account_rk", "is_credit").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )
    segs = effective_segments(accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", ["data_actual_date"])
    # An anti join would be moved below the totals, where all legs of a busy
    # account meet in one task.
    matched = match_segment(legs, segs, [("account_rk", "account_rk")], "on_date", prefix="s_")
    unknown = matched.where(F.col("s_data_actual_date").isNull())
    return unknown.select(
        F.col("on_date").alias("oper_date"),
        "account_rk",
        F.when(F.col("is_credit"), F.lit("credit")).otherwise(F.lit("debit")).alias("side"),
        "leg_count",
        "amount",
    )


def unmatched_ledger_prefixes(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Account-number prefixes that match no ledger account (any version)."""
    a = accounts.select("account_rk", ledger_prefix("account_number").alias("prefix"))
    chart = ledger.select(F.col("ledger_account").alias("_la")).distinct()
    unmatched = a.join(chart, F.expr("try_cast(prefix AS INT)") == F.col("_la"), "left_anti")
    per_account = unmatched.groupBy("prefix", "account_rk").agg(F.count(F.lit(1)).alias("_n"))
    return per_account.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("_n").cast("bigint").alias("version_count")
    )


def unmatched_deal_products(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Per version start date, deal rows whose product has no version
    starting the same day."""
    p = products.select("product_rk", "effective_from_date").distinct()
    unmatched = deals.join(p, ["product_rk", "effective_from_date"], "left_anti")
    per_product = unmatched.groupBy("effective_from_date", "product_rk").agg(F.count(F.lit(1)).alias("_n"))
    return per_product.groupBy("effective_from_date").agg(
        F.sum("_n").cast("bigint").alias("deal_rows"), F.count("product_rk").alias("product_count")
    )


def unmatched_loan_holidays(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Holidays matching no deal version: 'unknown_deal' when the deal is
    absent altogether, else 'no_version'."""
    versions = deals.select("deal_rk", "effective_from_date").distinct()
    unmatched = holidays.join(versions, ["deal_rk", "effective_from_date"], "left_anti")
    known = deals.select(F.col("deal_rk").alias("_k")).distinct()
    flagged = unmatched.join(known, unmatched["deal_rk"] == known["_k"], "left")
    return flagged.select(
        "deal_rk",
        "effective_from_date",
        "loan_holiday_type_cd",
        "loan_holiday_start_date",
        F.when(F.col("_k").isNull(), F.lit("unknown_deal")).otherwise(F.lit("no_version")).alias("reason"),
    )


def balance_day_gaps(account_days: DataFrame) -> DataFrame:
    """Runs of missing days between each account's first and last day."""
    days = account_days.select("account_rk", "effective_date").distinct()
    w = Window.partitionBy("account_rk").orderBy("effective_date")
    nxt = days.withColumn("_next", F.lead("effective_date").over(w))
    gaps = nxt.where(F.datediff("_next", "effective_date") > 1)
    return gaps.select(
        "account_rk",
        F.date_add("effective_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "effective_date") - 1).cast("int").alias("days"),
    )


def repeated_postings(postings: DataFrame) -> DataFrame:
    """Postings occurring more than once with identical values (NULL equal to
    NULL), with their number of copies."""
    cols = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
    return postings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def _neighbour(column: str, offset: int):
    """The ``column`` value of the same account's row exactly ``offset``
    calendar days away (NULL if there is none).

    A RANGE frame over the day number finds exactly that day, so gaps never
    pair distant days.
    """
    day_no = F.datediff("effective_date", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("account_rk").orderBy(day_no).rangeBetween(offset, offset)
    return F.max(column).over(w)


_DAY_COLUMNS = ["account_rk", "effective_date", "account_in_sum", "account_out_sum"]


def _distinct_days(account_days: DataFrame) -> DataFrame:
    # Rows equal in account and day are copies, so the windows run over one
    # row per account-day: a heavily repeated row cannot swell a partition.
    return account_days.select(*_DAY_COLUMNS).distinct()


def opening_breaks(account_days: DataFrame) -> DataFrame:
    """One row per account-day with ``prev_close``, the previous calendar
    day's close, and ``is_break``: both known and unequal to the opening."""
    rows = _distinct_days(account_days).withColumn("prev_close", _neighbour("account_out_sum", -1))
    return rows.withColumn("is_break", F.coalesce(F.col("prev_close") != F.col("account_in_sum"), F.lit(False)))


def closing_breaks(account_days: DataFrame) -> DataFrame:
    """One row per account-day with ``next_open``, the next calendar day's
    opening, and ``is_break``: both known and unequal to the close."""
    rows = _distinct_days(account_days).withColumn("next_open", _neighbour("account_in_sum", 1))
    return rows.withColumn("is_break", F.coalesce(F.col("next_open") != F.col("account_out_sum"), F.lit(False)))


def find_opening_breaks(account_days: DataFrame) -> DataFrame:
    b = opening_breaks(account_days).where("is_break")
    return b.select("account_rk", "effective_date", F.col("prev_close").alias("account_in_sum"), "account_out_sum")


def find_closing_breaks(account_days: DataFrame) -> DataFrame:
    b = closing_breaks(account_days).where("is_break")
    return b.select("account_rk", "effective_date", F.col("next_open").alias("account_out_sum"), "account_in_sum")


def repair_openings(account_days: DataFrame) -> DataFrame:
    """Every row, with each broken opening replaced by the previous day's close."""
    fixes = find_opening_breaks(account_days)
    return update_from(account_days.select(*_DAY_COLUMNS), fixes, ["account_rk", "effective_date"], "account_in_sum")


def repair_closings(account_days: DataFrame) -> DataFrame:
    """Every row, with each broken close replaced by the next day's opening."""
    fixes = find_closing_breaks(account_days)
    return update_from(account_days.select(*_DAY_COLUMNS), fixes, ["account_rk", "effective_date"], "account_out_sum")


def version_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Row counts per source table and validity interval."""
    parts = [
        df.select(F.lit(name).alias("table_name"), "effective_from_date", "effective_to_date") for name, df in sources.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "effective_from_date", "effective_to_date").agg(F.count(F.lit(1)).alias("row_count"))


def daily_rate_calendar(rates: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The rate applying to each currency on each day of start..end."""
    days = expand_days(rate_segments(rates, (start, end)), start, end)
    return days.select("on_date", "currency_rk", "reduced_cource")


def valid_account_days(accounts: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every account-day of start..end with a valid version, with that
    version's attributes (latest start wins)."""
    segs = effective_segments(
        accounts,
        ["account_rk"],
        "data_actual_date",
        "data_actual_end_date",
        ["char_type", "currency_rk", "currency_code", "account_number"],
        within=(start, end),
    )
    days = expand_days(segs, start, end)
    return days.select(
        "on_date", "account_rk", "char_type", "currency_rk", "currency_code", ledger_prefix("account_number").alias("ledger_account")
    )


def rate_interval_anomalies(rates: DataFrame) -> DataFrame:
    """Overlapping, missing (gap), open-ended and NULL-rate intervals, each
    judged against the preceding interval of the same currency."""
    w = Window.partitionBy("currency_rk").orderBy("data_actual_date")
    r = rates.select(
        "currency_rk",
        "data_actual_date",
        "data_actual_end_date",
        "reduced_cource",
        F.lag("data_actual_end_date").over(w).alias("_prev_end"),
        F.lag("data_actual_date").over(w).alias("_prev_start"),
    )
    has_prev = F.col("_prev_start").isNotNull()
    overlap = has_prev & (F.col("_prev_end").isNull() | (F.col("data_actual_date") <= F.col("_prev_end")))
    gap_days = F.datediff("data_actual_date", "_prev_end") - 1
    gap = has_prev & F.col("_prev_end").isNotNull() & (gap_days > 0)
    found = F.array(
        F.when(overlap, F.struct(F.lit("overlap").alias("anomaly"), F.lit(None).cast("int").alias("days"))),
        F.when(gap, F.struct(F.lit("gap").alias("anomaly"), gap_days.cast("int").alias("days"))),
        F.when(
            F.col("data_actual_end_date").isNull(), F.struct(F.lit("open_end").alias("anomaly"), F.lit(None).cast("int").alias("days"))
        ),
        F.when(F.col("reduced_cource").isNull(), F.struct(F.lit("null_rate").alias("anomaly"), F.lit(None).cast("int").alias("days"))),
    )
    return r.select("currency_rk", "data_actual_date", F.inline(F.filter(found, lambda x: x.isNotNull())))


def account_version_anomalies(accounts: DataFrame) -> DataFrame:
    """Reversed ranges, overlapping validity and unknown side codes.

    Overlap is found without pairing versions: ordered by start, a version
    overlaps another iff an earlier one ends on or after its start, or the
    next one starts on or before its end.
    """
    reversed_ = F.col("data_actual_end_date") < F.col("data_actual_date")
    base = accounts.select("account_rk", "data_actual_date", "data_actual_end_date", "char_type", reversed_.alias("_rev"))
    ok = base.where(~F.col("_rev"))
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    before = F.max("data_actual_end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead("data_actual_date").over(w)
    flagged = ok.withColumn(
        "_overlap",
        F.coalesce(before >= F.col("data_actual_date"), F.lit(False)) | F.coalesce(after <= F.col("data_actual_end_date"), F.lit(False)),
    )
    overlaps = flagged.where("_overlap").select("account_rk", "data_actual_date", F.lit("overlap").alias("anomaly"))
    rev = base.where("_rev").select("account_rk", "data_actual_date", F.lit("reversed").alias("anomaly"))
    side_ok = F.coalesce(F.col("char_type").isin(ASSET_SIDE, LIABILITY_SIDE), F.lit(False))
    side = base.where(~side_ok).select("account_rk", "data_actual_date", F.lit("unknown_side").alias("anomaly"))
    return rev.unionByName(overlaps).unionByName(side)


def orphan_balances(opening_balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshot rows whose account has no version valid on the next day."""
    b = opening_balances.withColumn("_next", F.date_add("on_date", 1))
    a = accounts.select(
        F.col("account_rk").alias("a_rk"), F.col("data_actual_date").alias("a_from"), F.col("data_actual_end_date").alias("a_to")
    )
    cond = (b["account_rk"] == a["a_rk"]) & b["_next"].between(a["a_from"], a["a_to"])
    orphans = b.join(a, cond, "left_anti")
    known = accounts.select(F.col("account_rk").alias("_k")).distinct()
    return orphans.join(known, orphans["account_rk"] == known["_k"], "left").select(
        "on_date", "account_rk", "balance_out", F.col("_k").isNotNull().alias("has_version")
    )


def check_constraints(tables: dict[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """Violations of required columns, text lengths and primary keys, one row
    per table and rule, zero counts included."""
    results = None
    for name, (df, spec) in tables.items():
        rules = []
        for c in spec.required:
            rules.append((f"not_null:{c}", F.sum(F.col(c).isNull().cast("long"))))
        for c, n in spec.max_length.items():
            rules.append((f"max_length:{c}", F.sum(F.coalesce((F.length(c) > n), F.lit(False)).cast("long"))))
        parts = []
        if rules:
            agg = df.agg(*[F.coalesce(e, F.lit(0)).alias(f"r{i}") for i, (_, e) in enumerate(rules)])
            stacked = agg.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(r).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                            for i, (r, _) in enumerate(rules)
                        ]
                    )
                )
            )
            parts.append(stacked)
        if spec.key:
            dup = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            pk = dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit("primary_key").alias("rule"), "violations"
            )
            parts.append(pk)
        for p in parts:
            p = p.select(F.lit(name).alias("table_name"), "rule", "violations")
            results = p if results is None else results.unionByName(p)
    return results


def delete_where(df: DataFrame, predicate) -> DataFrame:
    """Rows for which ``predicate`` is not true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


# DuckDB statements stating what the checks return, written as correlated
# subqueries and self-joins rather than anti-joins and windows; the tests
# compare the plans with them.

UNKNOWN_POSTING_ACCOUNTS_SQL = """
WITH legs AS (
    SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side, credit_amount AS amount FROM postings
    UNION ALL
    SELECT oper_date, debet_account_rk, 'debit', debet_amount FROM postings
)
SELECT oper_date, account_rk, side, count(*) AS leg_count,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(23,8)) AS amount
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = l.account_rk
                  AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
GROUP BY oper_date, account_rk, side
"""

UNMATCHED_LEDGER_PREFIXES_SQL = """
SELECT substr(account_number, 1, 5) AS prefix, count(DISTINCT account_rk) AS account_count, count(*) AS version_count
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts l
                  WHERE l.ledger_account = TRY_CAST(substr(a.account_number, 1, 5) AS INTEGER))
GROUP BY 1
"""

UNMATCHED_DEAL_PRODUCTS_SQL = """
SELECT effective_from_date, count(*) AS deal_rows, count(DISTINCT product_rk) AS product_count
FROM deal_versions d
WHERE NOT EXISTS (SELECT 1 FROM products p
                  WHERE p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date)
GROUP BY 1
"""

UNMATCHED_LOAN_HOLIDAYS_SQL = """
SELECT h.deal_rk, h.effective_from_date, h.loan_holiday_type_cd, h.loan_holiday_start_date,
       CASE WHEN EXISTS (SELECT 1 FROM deal_versions d WHERE d.deal_rk = h.deal_rk)
            THEN 'no_version' ELSE 'unknown_deal' END AS reason
FROM loan_holidays h
WHERE NOT EXISTS (SELECT 1 FROM deal_versions d
                  WHERE d.deal_rk = h.deal_rk AND d.effective_from_date = h.effective_from_date)
"""

BALANCE_DAY_GAPS_SQL = """
WITH bounds AS (
    SELECT account_rk, min(effective_date) AS lo, max(effective_date) AS hi FROM account_days GROUP BY account_rk
), missing AS (
    SELECT b.account_rk, CAST(g.d AS DATE) AS d
    FROM bounds b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
    WHERE NOT EXISTS (SELECT 1 FROM account_days x
                      WHERE x.account_rk = b.account_rk AND x.effective_date = CAST(g.d AS DATE))
), runs AS (
    SELECT account_rk, d, d - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY d) AS INTEGER) AS grp
    FROM missing
)
SELECT account_rk, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY account_rk, grp
"""

REPEATED_POSTINGS_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies
FROM postings
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
HAVING count(*) > 1
"""

FIND_OPENING_BREAKS_SQL = """
SELECT DISTINCT a.account_rk, a.effective_date, p.account_out_sum AS account_in_sum, a.account_out_sum
FROM account_days a JOIN account_days p
  ON p.account_rk = a.account_rk AND p.effective_date = a.effective_date - 1
WHERE a.account_in_sum <> p.account_out_sum
"""

FIND_CLOSING_BREAKS_SQL = """
SELECT DISTINCT a.account_rk, a.effective_date, n.account_in_sum AS account_out_sum, a.account_in_sum
FROM account_days a JOIN account_days n
  ON n.account_rk = a.account_rk AND n.effective_date = a.effective_date + 1
WHERE a.account_out_sum <> n.account_in_sum
"""

REPAIR_OPENINGS_SQL = """
SELECT a.account_rk, a.effective_date,
       COALESCE((SELECT max(p.account_out_sum) FROM account_days p
                 WHERE p.account_rk = a.account_rk AND p.effective_date = a.effective_date - 1
                   AND p.account_out_sum <> a.account_in_sum), a.account_in_sum) AS account_in_sum,
       a.account_out_sum
FROM account_days a
"""

REPAIR_CLOSINGS_SQL = """
SELECT a.account_rk, a.effective_date, a.account_in_sum,
       COALESCE((SELECT max(n.account_in_sum) FROM account_days n
                 WHERE n.account_rk = a.account_rk AND n.effective_date = a.effective_date + 1
                   AND n.account_in_sum <> a.account_out_sum), a.account_out_sum) AS account_out_sum
FROM account_days a
"""

FIND_DUPLICATES_SQL = """
SELECT client_rk, effective_from_date, count(*) AS row_count
FROM client_versions GROUP BY client_rk, effective_from_date HAVING count(*) > 1
"""

REMOVE_DUPLICATES_SQL = """
SELECT client_rk, effective_from_date, effective_to_date, client_name, client_type_cd, region_cd
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY client_rk, effective_from_date
        ORDER BY effective_to_date ASC NULLS FIRST, client_name ASC NULLS FIRST,
                 client_type_cd ASC NULLS FIRST, region_cd ASC NULLS FIRST) AS rn
    FROM client_versions WHERE effective_from_date IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT client_rk, effective_from_date, effective_to_date, client_name, client_type_cd, region_cd
FROM client_versions WHERE effective_from_date IS NULL
"""

VERSION_PROFILE_SQL = """
SELECT 'deal_versions' AS table_name, effective_from_date, effective_to_date, count(*) AS row_count
FROM deal_versions GROUP BY 2, 3
UNION ALL
SELECT 'loan_holidays', effective_from_date, effective_to_date, count(*) FROM loan_holidays GROUP BY 2, 3
UNION ALL
SELECT 'products', effective_from_date, effective_to_date, count(*) FROM products GROUP BY 2, 3
"""

DAILY_RATE_CALENDAR_SQL = """
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
    FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) AS g(d)
), m AS (
    SELECT days.on_date, r.currency_rk, r.reduced_cource,
           row_number() OVER (PARTITION BY days.on_date, r.currency_rk ORDER BY r.data_actual_date DESC) AS rn
    FROM days JOIN exchange_rates r ON days.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
)
SELECT on_date, currency_rk, reduced_cource FROM m WHERE rn = 1
"""

VALID_ACCOUNT_DAYS_SQL = """
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date
    FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) AS g(d)
), m AS (
    SELECT days.on_date, a.*,
           row_number() OVER (PARTITION BY days.on_date, a.account_rk ORDER BY a.data_actual_date DESC) AS rn
    FROM days JOIN accounts a ON days.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
)
SELECT on_date, account_rk, char_type, currency_rk, currency_code, substr(account_number, 1, 5) AS ledger_account
FROM m WHERE rn = 1
"""

RATE_INTERVAL_ANOMALIES_SQL = """
WITH r AS (
    SELECT *, lag(data_actual_end_date) OVER w AS pe, lag(data_actual_date) OVER w AS ps
    FROM exchange_rates WINDOW w AS (PARTITION BY currency_rk ORDER BY data_actual_date)
)
SELECT currency_rk, data_actual_date, 'overlap' AS anomaly, CAST(NULL AS INTEGER) AS days
FROM r WHERE ps IS NOT NULL AND (pe IS NULL OR data_actual_date <= pe)
UNION ALL
SELECT currency_rk, data_actual_date, 'gap', CAST(datediff('day', pe, data_actual_date) - 1 AS INTEGER)
FROM r WHERE pe IS NOT NULL AND datediff('day', pe, data_actual_date) > 1
UNION ALL
SELECT currency_rk, data_actual_date, 'open_end', NULL FROM exchange_rates WHERE data_actual_end_date IS NULL
UNION ALL
SELECT currency_rk, data_actual_date, 'null_rate', NULL FROM exchange_rates WHERE reduced_cource IS NULL
"""

ACCOUNT_VERSION_ANOMALIES_SQL = """
SELECT account_rk, data_actual_date, 'reversed' AS anomaly FROM accounts WHERE data_actual_end_date < data_actual_date
UNION ALL
SELECT a.account_rk, a.data_actual_date, 'overlap' FROM accounts a
WHERE a.data_actual_end_date >= a.data_actual_date
  AND EXISTS (SELECT 1 FROM accounts b
              WHERE b.account_rk = a.account_rk AND b.data_actual_date <> a.data_actual_date
                AND b.data_actual_end_date >= b.data_actual_date
                AND b.data_actual_date <= a.data_actual_end_date AND a.data_actual_date <= b.data_actual_end_date)
UNION ALL
SELECT account_rk, data_actual_date, 'unknown_side' FROM accounts
WHERE char_type IS NULL OR char_type NOT IN ('А', 'П')
"""

ORPHAN_BALANCES_SQL = """
SELECT b.on_date, b.account_rk, b.balance_out,
       EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = b.account_rk) AS has_version
FROM opening_balances b
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = b.account_rk
                  AND b.on_date + 1 BETWEEN a.data_actual_date AND a.data_actual_end_date)
"""

DELETE_WHERE_SQL = """
SELECT * FROM loan_holidays WHERE loan_holiday_finish_flg IS NOT TRUE
"""


def _check_constraints_sql(specs: list[TableSpec]) -> str:
    parts = []
    for spec in specs:
        for c in spec.required:
            parts.append(f"SELECT '{spec.name}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {spec.name}")
        for c, n in spec.max_length.items():
            parts.append(f"SELECT '{spec.name}', 'max_length:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {spec.name}")
        if spec.key:
            key = ", ".join(spec.key)
            parts.append(
                f"SELECT '{spec.name}', 'primary_key', CAST(COALESCE(sum(n), 0) AS BIGINT) "
                f"FROM (SELECT count(*) AS n FROM {spec.name} GROUP BY {key} HAVING count(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts) + "\n"


# DuckDB statement for check_constraints over the five detail tables.
CHECK_CONSTRAINTS_SQL = _check_constraints_sql([ACCOUNTS, OPENING_BALANCES, POSTINGS, EXCHANGE_RATES, LEDGER_ACCOUNTS])
