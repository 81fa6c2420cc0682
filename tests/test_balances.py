"""Balance roll-forward: the recursive DuckDB statement, the hand-worked month,
the one-day step repeated and the legacy step."""

from __future__ import annotations

import datetime as dt
import random
import time

from comparing import duck, explain, rows_of, rows_of_sql
from handmade import D, money, month_tables
from pyspark.sql import functions as F

from saldo.operators.temporal import effective_segments
from saldo.plans import balances as B
from saldo.plans import turnover as T
from saldo.sources.tables import Tables

ONE = dt.timedelta(days=1)


def _range(t, start, end):
    start, end = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    turnover = T.turnover(t.postings, t.accounts, t.exchange_rates, start, end)
    seed = B.seed_balances(t.opening_balances, t.exchange_rates, start - ONE)
    return B.balance_range(turnover, t.accounts, seed, start, end)


def test_range_matches_recursive_roll_forward(spark, sf001, odd):
    for folder in (sf001, odd):
        t = Tables(spark, folder)
        assert rows_of(_range(t, "2018-01-01", "2018-03-31")) == rows_of_sql(duck(folder), B.ACCOUNT_BALANCE_RANGE_SQL)


def test_seed_matches_duckdb(spark, odd):
    t = Tables(spark, odd)
    got = rows_of(B.seed_balances(t.opening_balances, t.exchange_rates, "2017-12-31"))
    assert got == rows_of_sql(duck(odd), B.OPENING_BALANCES_SEED_SQL)


def test_hand_worked_month(spark):
    m = month_tables(spark)
    turnover = T.turnover(m["postings"], m["accounts"], m["rates"], "2018-01-01", "2018-01-31")
    seed = B.seed_balances(m["balances"], m["rates"], "2017-12-31")
    rows = B.balance_range(turnover, m["accounts"], seed, "2018-01-01", "2018-01-31").collect()
    assert len(rows) == 93
    last = {r.account_rk: (r.balance_out, r.balance_out_rub) for r in rows if r.on_date == D(2018, 1, 31)}
    assert last == {
        1: (money(1260), money(1260)),
        2: (money(12), money(620)),
        3: (money(880), money(880)),
    }


def test_day_steps_reproduce_range(spark, sf001):
    t = Tables(spark, sf001)
    start, end = dt.date(2018, 1, 1), dt.date(2018, 1, 5)
    expected = _range(t, "2018-01-01", "2018-01-05")
    prev = B.seed_balances(t.opening_balances, t.exchange_rates, start - ONE)
    steps = []
    day = start
    while day <= end:
        step = B.balance_step(day, prev, T.turnover(t.postings, t.accounts, t.exchange_rates, day, day), t.accounts)
        steps.append(step)
        prev = step
        day += ONE
    united = steps[0]
    for s in steps[1:]:
        united = united.unionByName(s)
    assert rows_of(united) == rows_of(expected)


def test_unknown_side_and_gaps_restart_the_chain(spark):
    m = month_tables(spark)
    accounts = spark.createDataFrame(
        [
            # Latin "A" is not a known side: balances are NULL on those days.
            (D(2018, 1, 1), D(2018, 1, 3), 5, "30110643000000000005", "A", 34, "643"),
            (D(2018, 1, 4), D(2018, 1, 5), 5, "30110643000000000005", "А", 34, "643"),
            (D(2018, 1, 8), D(2018, 1, 9), 5, "30110643000000000005", "А", 34, "643"),
        ],
        m["accounts"].schema,
    )
    postings = spark.createDataFrame(
        [(D(2018, 1, d), 99, 5, money(1), money(1)) for d in (2, 4, 5, 8)], m["postings"].schema
    )
    seed = spark.createDataFrame([(D(2017, 12, 31), 5, money(100), money(100))], "on_date date, account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    turnover = T.turnover(postings, accounts, m["rates"], "2018-01-01", "2018-01-09")
    got = {r.on_date.day: r.balance_out for r in B.balance_range(turnover, accounts, seed, "2018-01-01", "2018-01-09").collect()}
    assert got == {1: None, 2: None, 3: None, 4: money(1), 5: money(2), 8: money(1), 9: money(1)}


def test_compat_step_emits_every_version(spark):
    m = month_tables(spark)
    accounts = m["accounts"].unionByName(
        spark.createDataFrame([(D(2018, 2, 1), D(2018, 2, 28), 1, "30110643000000000001", "А", 34, "643")], m["accounts"].schema)
    )
    seed = B.seed_balances(m["balances"], m["rates"], "2017-12-31")
    turnover = T.turnover_compat(m["postings"], m["balances"], m["rates"], "2018-01-01", "2018-01-01")
    rows = B.balance_step_compat("2018-01-01", seed, turnover, accounts).collect()
    got = sorted((r.account_rk, r.balance_out) for r in rows)
    # the February version of account 1 is not valid: its prior is ignored
    assert got == [(1, money(0)), (1, money(1000)), (2, money(10)), (3, money(500))]


def test_range_windows_share_one_shuffle(spark, sf001):
    t = Tables(spark, sf001)
    plan = explain(_range(t, "2018-01-01", "2018-01-31"))
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_currency_positions_match_duckdb(spark, odd):
    t = Tables(spark, odd)
    turnover = T.turnover(t.postings, t.accounts, t.exchange_rates, "2018-01-01", "2018-03-31")
    seed = B.seed_balances(t.opening_balances, t.exchange_rates, "2017-12-31")
    detailed = B.balance_range_detailed(turnover, t.accounts, seed, "2018-01-01", "2018-03-31")
    got = rows_of(B.currency_positions(detailed))
    assert got == rows_of_sql(duck(odd), B.CURRENCY_POSITIONS_SQL)


def test_plan_does_not_grow_with_the_number_of_days(spark, sf001):
    t = Tables(spark, sf001)

    def operators(end):
        plan = explain(_range(t, "2018-01-01", end))
        return sum(1 for line in plan.splitlines() if line.startswith("("))

    assert operators("2018-01-05") == operators("2018-03-31")


def test_segments_equal_the_winner_of_every_day(spark):
    rng = random.Random(6)
    day = lambda n: D(2018, 1, 1) + dt.timedelta(days=n)
    rows = [(k, day(s := rng.randrange(60)), None if rng.random() < 0.05 else day(s + rng.choice([-1, 0, 3, 10, 50])), rng.randrange(3), f"v{i}") for i, k in enumerate(rng.choices(range(12), k=150))]
    segments = effective_segments(spark.createDataFrame(rows, "k int, a date, b date, t int, v string"), ["k"], "a", "b", ["v"], tie_break=["t"]).collect()
    got = {(r.k, r.seg_start + dt.timedelta(days=i)): r.v for r in segments for i in range((r.seg_end - r.seg_start).days + 1)}
    assert len(got) == sum((r.seg_end - r.seg_start).days + 1 for r in segments)
    for k in range(12):
        for d in map(day, range(-1, 115)):
            valid = [(a, t, b, v) for key, a, b, t, v in rows if key == k and b and a <= d <= b]
            assert got.get((k, d)) == (max(valid)[3] if valid else None)


def test_many_versions_of_one_key_take_time_in_proportion(spark):
    def seconds(n: int, lasts: int) -> float:
        versions = spark.range(n).selectExpr("1 as k", "date_add(date'1900-01-01', cast(3 * id as int)) as a", "id")
        versions = versions.withColumn("b", F.date_add("a", lasts))
        begun = time.perf_counter()
        assert effective_segments(versions, ["k"], "a", "b", ["id"]).count() == n
        return time.perf_counter() - begun

    for lasts in (1, 2, 90):  # with gaps, without, and overlapping
        seconds(100, lasts)
        assert seconds(10_000, lasts) < 10
