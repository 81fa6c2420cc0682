"""Form 101: monthly ledger report per ledger account and account side.

For report date R the period runs from R minus one month to R - 1 day; the
opening balance is taken on the day before the period.  All measures are in
roubles and split into domestic (``_RUB``), foreign (``_VAL``) and all
(``_TOTAL``) currency accounts.

Measures are first reduced to one row per account (one shuffle with partial
aggregation over the marts), then joined to the account attributes and
reduced again per report line, so no join ever sees raw mart rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import MONEY, currency_class, ledger_prefix, month_period
from saldo.operators.temporal import OPEN_END
from saldo.plans.balances import BALANCE_ROLL_FORWARD_CTES

MEASURES = ["BALANCE_IN", "TURN_DEB", "TURN_CRE", "BALANCE_OUT"]
CLASSES = ["RUB", "VAL", "TOTAL"]
REPORT_COLUMNS = ["FROM_DATE", "TO_DATE", "CHAPTER", "LEDGER_ACCOUNT", "CHARACTERISTIC"] + [
    name for m in MEASURES for c in CLASSES for name in (f"{m}_{c}", f"R_{m}_{c}")
]
ACCOUNT_COLUMNS = [
    "account_rk",
    "LEDGER_ACCOUNT",
    "CHARACTERISTIC",
    "currency_class",
    "balance_in",
    "turn_deb",
    "turn_cre",
    "balance_out",
]
_MEASURE_SOURCE = {"BALANCE_IN": "bal_in", "TURN_DEB": "deb", "TURN_CRE": "cre", "BALANCE_OUT": "bal_out"}
def _zero():
    return F.lit(0).cast(MONEY)


def account_measures(balances: DataFrame, turnover: DataFrame, report_date: dt.date | str) -> DataFrame:
    """One row per account with its opening, period turnover and closing
    values in roubles, plus flags telling which mart rows it has."""
    from_date, to_date, opening_day = month_period(report_date)
    b = balances.where(F.col("on_date").isin(opening_day, to_date)).select(
        "account_rk",
        F.when(F.col("on_date") == F.lit(opening_day), F.col("balance_out_rub")).alias("bal_in"),
        (F.col("on_date") == F.lit(opening_day)).cast("int").alias("has_in"),
        F.lit(None).cast(MONEY).alias("deb"),
        F.lit(None).cast(MONEY).alias("cre"),
        F.lit(0).alias("has_turn"),
        F.when(F.col("on_date") == F.lit(to_date), F.col("balance_out_rub")).alias("bal_out"),
        (F.col("on_date") == F.lit(to_date)).cast("int").alias("has_out"),
    )
    t = turnover.where(F.col("on_date").between(from_date, to_date)).select(
        "account_rk",
        F.lit(None).cast(MONEY).alias("bal_in"),
        F.lit(0).alias("has_in"),
        F.col("debet_amount_rub").alias("deb"),
        F.col("credit_amount_rub").alias("cre"),
        F.lit(1).alias("has_turn"),
        F.lit(None).cast(MONEY).alias("bal_out"),
        F.lit(0).alias("has_out"),
    )
    return b.unionByName(t).groupBy("account_rk").agg(
        F.sum("bal_in").cast(MONEY).alias("bal_in"),
        F.max("has_in").alias("has_in"),
        F.sum("deb").cast(MONEY).alias("deb"),
        F.sum("cre").cast(MONEY).alias("cre"),
        F.max("has_turn").alias("has_turn"),
        F.sum("bal_out").cast(MONEY).alias("bal_out"),
        F.max("has_out").alias("has_out"),
    )


def ledger_versions_on(ledger: DataFrame, day: dt.date) -> DataFrame:
    """Ledger accounts valid on ``day`` (NULL end is open), latest start."""
    valid = ledger.where(
        (F.col("start_date") <= F.lit(day)) & (F.coalesce("end_date", F.lit(OPEN_END)) >= F.lit(day))
    )
    return valid.groupBy("ledger_account").agg(F.max_by("chapter", "start_date").alias("CHAPTER"))


def account_assignment(accounts: DataFrame, ledger: DataFrame, report_date: dt.date | str) -> DataFrame:
    """Each account's version with the latest start on or before the period
    end, matched by its five-digit prefix to the ledger account valid then."""
    _, to_date, _ = month_period(report_date)
    latest = (
        accounts.where(F.col("data_actual_date") <= F.lit(to_date))
        .groupBy("account_rk")
        .agg(F.max_by(F.struct("account_number", "char_type", "currency_code"), "data_actual_date").alias("v"))
        .select(
            "account_rk",
            ledger_prefix("v.account_number").alias("LEDGER_ACCOUNT"),
            F.col("v.char_type").alias("CHARACTERISTIC"),
            currency_class("v.currency_code").alias("currency_class"),
        )
    )
    # The chart of ledger accounts is a few thousand rows at most.
    chart = F.broadcast(ledger_versions_on(ledger, to_date).withColumnRenamed("ledger_account", "_chart_account"))
    return latest.join(chart, F.expr("try_cast(LEDGER_ACCOUNT AS INT)") == F.col("_chart_account")).drop("_chart_account")


def _class_sums(cls_col: str) -> list:
    out = []
    for m in MEASURES:
        src = F.col(_MEASURE_SOURCE[m])
        for c in CLASSES:
            cond = F.lit(True) if c == "TOTAL" else (F.col(cls_col) == F.lit(c))
            out.append(F.coalesce(F.sum(F.when(cond, src)), _zero()).cast(MONEY).alias(f"{m}_{c}"))
    return out


def _finish(df: DataFrame, report_date: dt.date | str) -> DataFrame:
    from_date, to_date, _ = month_period(report_date)
    cols = []
    for name in REPORT_COLUMNS:
        if name == "FROM_DATE":
            cols.append(F.lit(from_date).alias(name))
        elif name == "TO_DATE":
            cols.append(F.lit(to_date).alias(name))
        elif name.startswith("R_"):
            cols.append(F.lit(None).cast(MONEY).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def ledger_report(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    report_date: dt.date | str,
) -> DataFrame:
    """Form 101 for ``report_date``.

    ``balances`` is the daily balance mart including the snapshot day and
    ``turnover`` the default-mode turnover mart.  One row per chapter, ledger
    account and account side; a line without opening-day or closing-day
    balance rows is dropped, missing turnover is 0, ``R_`` columns are NULL.
    """
    per_account = account_assignment(accounts, ledger, report_date).join(
        account_measures(balances, turnover, report_date), "account_rk"
    )
    lines = per_account.groupBy("CHAPTER", "LEDGER_ACCOUNT", "CHARACTERISTIC").agg(
        F.max("has_in").alias("_in"), F.max("has_out").alias("_out"), *_class_sums("currency_class")
    )
    return _finish(lines.where((F.col("_in") == 1) & (F.col("_out") == 1)), report_date)


def ledger_report_accounts(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    report_date: dt.date | str,
) -> DataFrame:
    """Per-account drill-down of :func:`ledger_report`: every assigned account
    with its opening, turnover and closing (NULL where it has no mart row)."""
    m = account_measures(balances, turnover, report_date)
    rows = account_assignment(accounts, ledger, report_date).join(m, "account_rk", "left")
    return rows.select(
        "account_rk",
        "LEDGER_ACCOUNT",
        "CHARACTERISTIC",
        "currency_class",
        F.when(F.col("has_in") == 1, F.col("bal_in")).alias("balance_in"),
        F.when(F.col("has_turn") == 1, F.col("deb")).alias("turn_deb"),
        F.when(F.col("has_turn") == 1, F.col("cre")).alias("turn_cre"),
        F.when(F.col("has_out") == 1, F.col("bal_out")).alias("balance_out"),
    )


def ledger_report_compat(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    report_date: dt.date | str,
) -> DataFrame:
    """Form 101 as the legacy procedure computes it.

    Validity dates are ignored: every accounts row counts, so an account with
    k versions counts k times; totals are per ledger prefix, and every side
    found under a prefix shows the prefix's totals.
    """
    m = account_measures(balances, turnover, report_date)
    versions = accounts.select(
        "account_rk",
        ledger_prefix("account_number").alias("LEDGER_ACCOUNT"),
        F.col("char_type").alias("CHARACTERISTIC"),
        currency_class("currency_code").alias("currency_class"),
    )
    totals = (
        versions.join(m, "account_rk")
        .groupBy("LEDGER_ACCOUNT")
        .agg(F.max("has_in").alias("_in"), F.max("has_out").alias("_out"), *_class_sums("currency_class"))
        .where((F.col("_in") == 1) & (F.col("_out") == 1))
    )
    chart = F.broadcast(ledger.select(F.col("ledger_account").alias("_chart_account"), F.col("chapter").alias("CHAPTER")))
    headers = (
        versions.join(chart, F.expr("try_cast(LEDGER_ACCOUNT AS INT)") == F.col("_chart_account"))
        .select("CHAPTER", "LEDGER_ACCOUNT", "CHARACTERISTIC")
        .distinct()
    )
    return _finish(headers.join(totals, "LEDGER_ACCOUNT"), report_date)


def _measure_sql(alias: str, value: str) -> str:
    parts = []
    for cls in ("RUB", "VAL"):
        parts.append(f"COALESCE(SUM(CASE WHEN cls = '{cls}' THEN {value} END), 0) AS {alias}_{cls.lower()}")
    parts.append(f"COALESCE(SUM({value}), 0) AS {alias}_total")
    return ", ".join(parts)


def _report_select(io: str, tt: str, oo: str) -> str:
    cols = []
    for m, src in (("BALANCE_IN", io), ("TURN_DEB", tt + ".deb"), ("TURN_CRE", tt + ".cre"), ("BALANCE_OUT", oo)):
        for c in CLASSES:
            ref = f"{src}_{c.lower()}"
            cols.append(f"CAST(COALESCE({ref}, 0) AS DECIMAL(23,8)) AS {m}_{c}")
            cols.append(f"CAST(NULL AS DECIMAL(23,8)) AS R_{m}_{c}")
    return ",\n       ".join(cols)


def _report_mart_ctes(report_date: str) -> str:
    """DuckDB CTEs of the report marts: rouble balances with the snapshot day,
    and the period's rouble turnover."""
    from_date, to_date, _ = month_period(report_date)
    return f"""mart AS (
    SELECT on_date, account_rk, CAST(br AS DECIMAL(23,8)) AS rub FROM bal
    UNION ALL
    SELECT DATE '2017-12-31', account_rk, bal_rub FROM seed
), trn AS (
    SELECT account_rk, CAST(ROUND(db * rate, 8) AS DECIMAL(23,8)) AS deb,
           CAST(ROUND(cr * rate, 8) AS DECIMAL(23,8)) AS cre
    FROM t WHERE on_date BETWEEN DATE '{from_date}' AND DATE '{to_date}'
)"""


def ledger_report_sql(report_date: str) -> str:
    """DuckDB statement stating what ledger_report returns for a report date
    in 2018-02-01..2018-04-01: the recursive roll-forward over the quarter,
    then separate opening, turnover and closing aggregates joined on the
    report line, as the legacy report is shaped."""
    from_date, to_date, opening_day = month_period(report_date)
    return (
        "WITH RECURSIVE "
        + BALANCE_ROLL_FORWARD_CTES
        + ",\n"
        + _report_mart_ctes(report_date)
        + f""", acc AS (
    SELECT account_rk, arg_max(account_number, data_actual_date) AS num,
           arg_max(char_type, data_actual_date) AS ch, arg_max(currency_code, data_actual_date) AS code
    FROM accounts WHERE data_actual_date <= DATE '{to_date}' GROUP BY account_rk
), led AS (
    SELECT ledger_account, arg_max(chapter, start_date) AS chapter FROM ledger_accounts
    WHERE start_date <= DATE '{to_date}' AND COALESCE(end_date, DATE '9999-12-31') >= DATE '{to_date}'
    GROUP BY ledger_account
), asg AS (
    SELECT acc.account_rk, substr(num, 1, 5) AS la, ch, led.chapter,
           CASE WHEN code IN ('810', '643') THEN 'RUB' WHEN code IS NOT NULL THEN 'VAL' END AS cls
    FROM acc JOIN led ON TRY_CAST(substr(num, 1, 5) AS INTEGER) = led.ledger_account
), io AS (
    SELECT chapter, la, ch, {_measure_sql("b", "rub")}
    FROM asg JOIN mart ON mart.account_rk = asg.account_rk AND mart.on_date = DATE '{opening_day}'
    GROUP BY chapter, la, ch
), oo AS (
    SELECT chapter, la, ch, {_measure_sql("b", "rub")}
    FROM asg JOIN mart ON mart.account_rk = asg.account_rk AND mart.on_date = DATE '{to_date}'
    GROUP BY chapter, la, ch
), tt AS (
    SELECT chapter, la, ch, {_measure_sql("deb", "deb")}, {_measure_sql("cre", "cre")}
    FROM asg JOIN trn ON trn.account_rk = asg.account_rk
    GROUP BY chapter, la, ch
)
SELECT DATE '{from_date}' AS FROM_DATE, DATE '{to_date}' AS TO_DATE,
       io.chapter AS CHAPTER, io.la AS LEDGER_ACCOUNT, io.ch AS CHARACTERISTIC,
       {_report_select("io.b", "tt", "oo.b")}
FROM io JOIN oo ON oo.chapter IS NOT DISTINCT FROM io.chapter AND oo.la = io.la AND oo.ch IS NOT DISTINCT FROM io.ch
LEFT JOIN tt ON tt.chapter IS NOT DISTINCT FROM io.chapter AND tt.la = io.la AND tt.ch IS NOT DISTINCT FROM io.ch
"""
    )


# DuckDB statement for ledger_report on 2018-02-01.
LEDGER_REPORT_SQL = ledger_report_sql("2018-02-01")

# DuckDB statement for quarterly_ledger_reports: the three monthly reports.
QUARTERLY_LEDGER_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({ledger_report_sql(r)})" for r in ("2018-02-01", "2018-03-01", "2018-04-01")
)


# DuckDB statement for ledger_report_compat on 2018-02-01: every account
# version counts, totals per prefix, headers from every ledger version.
LEDGER_REPORT_COMPAT_SQL = (
    "WITH RECURSIVE "
    + BALANCE_ROLL_FORWARD_CTES
    + ",\n"
    + _report_mart_ctes("2018-02-01")
    + """, v AS (
    SELECT account_rk, substr(account_number, 1, 5) AS la, char_type AS ch,
           CASE WHEN currency_code IN ('810', '643') THEN 'RUB' WHEN currency_code IS NOT NULL THEN 'VAL' END AS cls
    FROM accounts
), io AS (
    SELECT la, """
    + _measure_sql("b", "rub")
    + """
    FROM v JOIN mart ON mart.account_rk = v.account_rk AND mart.on_date = DATE '2017-12-31' GROUP BY la
), oo AS (
    SELECT la, """
    + _measure_sql("b", "rub")
    + """
    FROM v JOIN mart ON mart.account_rk = v.account_rk AND mart.on_date = DATE '2018-01-31' GROUP BY la
), tt AS (
    SELECT la, """
    + _measure_sql("deb", "deb")
    + ", "
    + _measure_sql("cre", "cre")
    + """
    FROM v JOIN trn ON trn.account_rk = v.account_rk GROUP BY la
), hdr AS (
    SELECT DISTINCT l.chapter, v.la, v.ch
    FROM v JOIN ledger_accounts l ON l.ledger_account = TRY_CAST(v.la AS INTEGER)
)
SELECT DATE '2018-01-01' AS FROM_DATE, DATE '2018-01-31' AS TO_DATE,
       hdr.chapter AS CHAPTER, hdr.la AS LEDGER_ACCOUNT, hdr.ch AS CHARACTERISTIC,
       """
    + _report_select("io.b", "tt", "oo.b")
    + """
FROM hdr JOIN io ON io.la = hdr.la JOIN oo ON oo.la = hdr.la LEFT JOIN tt ON tt.la = hdr.la
"""
)
