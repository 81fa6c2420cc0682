"""Account statements, ledger correspondence, anchored balances, the effect of a
delivery and the stopped posting stream."""

from __future__ import annotations

import pytest
from handmade import D, money, month_tables
from saldo.plans import balances as B
from saldo.schemas import OPENING_BALANCES


def test_a_snapshot_corrects_its_day_and_all_later_ones(spark):
    m = month_tables(spark)
    # Made up for the test: the source holds 1300 on 20 January, not 1260.
    delivered = spark.createDataFrame([(D(2018, 1, 20), 1, 34, money(1300)), (D(2018, 1, 21), 9, 34, money(5))], OPENING_BALANCES.ddl)
    days = B.rolled_days(
        m["postings"], m["accounts"], m["rates"], m["balances"].unionByName(delivered), "2018-01-01", "2018-01-31", "2017-12-31"
    )
    got = {r["on_date"]: r for r in B.anchored_balances(days, "2018-01-01").where("account_rk = 1").collect()}
    assert (got[D(2018, 1, 19)]["balance_out"], got[D(2018, 1, 19)]["adjustment"]) == (money(1260), None)
    assert (got[D(2018, 1, 20)]["balance_out"], got[D(2018, 1, 20)]["adjustment"]) == (money(1300), money(40))
    assert (got[D(2018, 1, 31)]["balance_out"], got[D(2018, 1, 31)]["balance_out_rub"]) == (money(1300), money(1300))
