"""Quality checks and repairs against brute-force DuckDB statements written
in the tests, plus idempotence of the repairs and deduplication."""

from __future__ import annotations

import tempfile

import pytest
from comparing import duck, rows_of, rows_of_sql
from handmade import D, money
from pyspark.sql import functions as F

from saldo.jobs import quality as QJ
from saldo.operators.dedup import find_duplicates, keep_first
from saldo.operators.merge import update_from
from saldo.operators.storage import Warehouse
from saldo.plans import quality as Q
from saldo.schemas import ACCOUNTS, CLIENT_VERSIONS, EXCHANGE_RATES
from saldo.sources.tables import Tables

OPENING_BREAKS_SQL = """
SELECT DISTINCT a.account_rk, a.effective_date, p.account_out_sum, a.account_out_sum
FROM account_days a JOIN account_days p
  ON p.account_rk = a.account_rk AND p.effective_date = a.effective_date - 1
WHERE a.account_in_sum <> p.account_out_sum
"""

CLOSING_BREAKS_SQL = """
SELECT DISTINCT a.account_rk, a.effective_date, n.account_in_sum, a.account_in_sum
FROM account_days a JOIN account_days n
  ON n.account_rk = a.account_rk AND n.effective_date = a.effective_date + 1
WHERE a.account_out_sum <> n.account_in_sum
"""

GAPS_SQL = """
WITH bounds AS (
    SELECT account_rk, min(effective_date) AS lo, max(effective_date) AS hi FROM account_days GROUP BY account_rk
), missing AS (
    SELECT b.account_rk, CAST(g.d AS DATE) AS d
    FROM bounds b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
    WHERE NOT EXISTS (SELECT 1 FROM account_days x WHERE x.account_rk = b.account_rk AND x.effective_date = CAST(g.d AS DATE))
), runs AS (
    SELECT account_rk, d, d - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY d) AS INTEGER) AS grp FROM missing
)
SELECT account_rk, min(d), max(d), CAST(count(*) AS INTEGER) FROM runs GROUP BY account_rk, grp
"""

UNKNOWN_LEGS_SQL = """
WITH legs AS (
    SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side, credit_amount AS amount FROM postings
    UNION ALL
    SELECT oper_date, debet_account_rk, 'debit', debet_amount FROM postings
)
SELECT oper_date, account_rk, side, count(*), CAST(COALESCE(sum(amount), 0) AS DECIMAL(23,8))
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = l.account_rk
                  AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
GROUP BY oper_date, account_rk, side
"""


def test_breaks_match_self_joins(spark, odd):
    t = Tables(spark, odd)
    con = duck(odd)
    assert rows_of(Q.find_opening_breaks(t.account_days)) == rows_of_sql(con, OPENING_BREAKS_SQL)
    assert rows_of(Q.find_closing_breaks(t.account_days)) == rows_of_sql(con, CLOSING_BREAKS_SQL)


def test_repairs_leave_no_breaks_and_are_idempotent(spark, odd):
    t = Tables(spark, odd)
    for repair in (Q.repair_openings, Q.repair_closings):
        once = repair(t.account_days).cache()
        assert once.count() == t.account_days.count()
        assert Q.find_opening_breaks(once).count() == 0
        assert Q.find_closing_breaks(once).count() == 0
        assert rows_of(repair(once)) == rows_of(once)


def test_gaps_match_brute_force(spark, odd):
    t = Tables(spark, odd)
    assert rows_of(Q.balance_day_gaps(t.account_days)) == rows_of_sql(duck(odd), GAPS_SQL)


def test_unknown_posting_legs_match_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    assert rows_of(Q.unknown_posting_accounts(t.postings, t.accounts)) == rows_of_sql(duck(sf001), UNKNOWN_LEGS_SQL)


def test_keep_first_client_per_key(spark):
    # made-up client versions: copies, a second name for a key, NULL keys
    rows = [
        (1, D(2020, 1, 1), D(2020, 12, 31), "b", "F", "77"),
        (1, D(2020, 1, 1), D(2020, 12, 31), "a ", "F", "77"),
        (1, D(2020, 1, 1), None, "z", "F", "77"),
        (2, None, None, "x", "U", "50"),
        (2, None, None, "x", "U", "50"),
        (3, D(2020, 1, 1), D(2020, 1, 31), "c", None, None),
    ]
    df = spark.createDataFrame(rows, CLIENT_VERSIONS.ddl)
    kept = keep_first(df, ["client_rk", "effective_from_date"], ["effective_to_date", "client_name", "client_type_cd", "region_cd"], ["effective_from_date"])
    got = sorted(kept.collect(), key=lambda r: (r.client_rk, r.client_name))
    assert [(r.client_rk, r.client_name) for r in got] == [(1, "z"), (2, "x"), (2, "x"), (3, "c")]
    assert rows_of(keep_first(kept, ["client_rk", "effective_from_date"], ["effective_to_date"], ["effective_from_date"])) == rows_of(kept)
    dups = {(r.client_rk, r.effective_from_date): r.row_count for r in find_duplicates(df, ["client_rk", "effective_from_date"]).collect()}
    assert dups == {(1, D(2020, 1, 1)): 3, (2, None): 2}


def test_rate_and_account_anomalies(spark):
    # made-up rate intervals: an overlap, a gap, an open end and a NULL rate
    rates = spark.createDataFrame(
        [
            (D(2018, 1, 1), D(2018, 1, 10), 44, money(60), "840"),
            (D(2018, 1, 5), D(2018, 1, 20), 44, money(61), "840"),
            (D(2018, 1, 25), None, 44, None, "840"),
        ],
        EXCHANGE_RATES.ddl,
    )
    got = sorted((r.data_actual_date.day, r.anomaly, r.days) for r in Q.rate_interval_anomalies(rates).collect())
    assert got == [(5, "overlap", None), (25, "gap", 4), (25, "null_rate", None), (25, "open_end", None)]
    accounts = spark.createDataFrame(
        [
            (D(2018, 1, 1), D(2018, 1, 31), 1, "30110643000000000001", "А", 34, "643"),
            (D(2018, 1, 15), D(2018, 3, 31), 1, "30110643000000000001", "П", 34, "643"),
            (D(2018, 2, 1), D(2018, 1, 1), 2, "30110643000000000002", "A", 34, "643"),
        ],
        ACCOUNTS.ddl,
    )
    got = sorted((r.account_rk, r.data_actual_date.day, r.anomaly) for r in Q.account_version_anomalies(accounts).collect())
    assert got == [(1, 1, "overlap"), (1, 15, "overlap"), (2, 1, "reversed"), (2, 1, "unknown_side")]


def test_delete_where_keeps_unknown_flags(spark, odd):
    t = Tables(spark, odd)
    kept = Q.delete_where(t.loan_holidays, F.col("loan_holiday_finish_flg"))
    expected = t.loan_holidays.where(~F.col("loan_holiday_finish_flg") | F.col("loan_holiday_finish_flg").isNull())
    assert rows_of(kept) == rows_of(expected)
    assert rows_of(Q.delete_where(kept, F.col("loan_holiday_finish_flg"))) == rows_of(kept)


def test_in_place_rewrites_touch_only_affected_dates(spark, odd):
    t = Tables(spark, odd)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="saldo-wh-"))
    wh.write(t.account_days, "rd/account_days", partition_by="effective_date")
    expected = rows_of(Q.repair_openings(t.account_days))
    assert rows_of(QJ.repair_openings(spark, odd, warehouse=wh)) == expected
    assert rows_of(QJ.repair_openings(spark, odd, warehouse=wh)) == expected
    wh.write(t.client_versions, "dm/client_versions")
    kept = keep_first(t.client_versions, ["client_rk", "effective_from_date"], QJ.CLIENT_ORDER, ["effective_from_date"])
    assert rows_of(QJ.client_deduplication(spark, odd, warehouse=wh)) == rows_of(kept)
    wh.write(t.loan_holidays, "rd/loan_holidays", partition_by="effective_from_date")
    expected = rows_of(Q.delete_where(t.loan_holidays, F.col("loan_holiday_finish_flg")))
    assert rows_of(QJ.delete_where(spark, odd, warehouse=wh)) == expected


def test_update_from_refuses_two_corrections_for_one_key(spark):
    # made-up balances and corrections
    days = spark.createDataFrame([(1, D(2018, 1, 2), money(1), money(2)), (1, D(2018, 1, 2), money(1), money(2))], "account_rk bigint, effective_date date, account_in_sum decimal(23,8), account_out_sum decimal(23,8)")
    one = spark.createDataFrame([(1, D(2018, 1, 2), money(5))], "account_rk bigint, effective_date date, account_in_sum decimal(23,8)")
    fixed = update_from(days, one, ["account_rk", "effective_date"], "account_in_sum").collect()
    assert [r.account_in_sum for r in fixed] == [money(5), money(5)]
    two = one.unionByName(spark.createDataFrame([(1, D(2018, 1, 2), money(6))], one.schema))
    with pytest.raises(Exception, match="more than one correction"):
        update_from(days, two, ["account_rk", "effective_date"], "account_in_sum").collect()
