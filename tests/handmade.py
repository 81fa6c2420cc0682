"""A small invented month of data whose results are worked out by hand.

Three accounts valid through January 2018; account 2 is in a foreign currency
worth 50 until 2018-01-09 and 60 afterwards.  All values are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saldo.schemas import ACCOUNTS, EXCHANGE_RATES, LEDGER_ACCOUNTS, OPENING_BALANCES, POSTINGS

D = dt.date


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.00000001"))


def month_tables(spark):
    accounts = spark.createDataFrame(
        [
            (D(2018, 1, 1), D(2018, 1, 31), 1, "30110643000000000001", "А", 34, "643"),
            (D(2018, 1, 1), D(2018, 1, 31), 2, "30110840000000000002", "А", 44, "840"),
            (D(2018, 1, 1), D(2018, 1, 31), 3, "30111810000000000003", "П", 34, "810"),
        ],
        ACCOUNTS.ddl,
    )
    rates = spark.createDataFrame(
        [
            (D(2017, 12, 1), D(2018, 1, 9), 44, money(50), "840"),
            (D(2018, 1, 10), D(2018, 1, 31), 44, money(60), "840"),
        ],
        EXCHANGE_RATES.ddl,
    )
    balances = spark.createDataFrame(
        [
            (D(2017, 12, 31), 1, 34, money(1000)),
            (D(2017, 12, 31), 2, 44, money(10)),
            (D(2017, 12, 31), 3, 34, money(500)),
        ],
        OPENING_BALANCES.ddl,
    )
    postings = spark.createDataFrame(
        [
            (D(2018, 1, 9), 3, 1, money(100), money(100)),
            (D(2018, 1, 9), 3, 1, money(200), money(200)),
            (D(2018, 1, 9), 1, 3, money(40), money(40)),
            (D(2018, 1, 10), 3, 2, money(120), money(2)),
        ],
        POSTINGS.ddl,
    )
    ledger = spark.createDataFrame(
        [
            ("А", "Balance accounts", 1, "Section", "Subsection", 301, "Group", 30110, "Account 30110", "А", D(2018, 1, 1), None),
            ("А", "Balance accounts", 1, "Section", "Subsection", 301, "Group", 30111, "Account 30111", "П", D(2018, 1, 1), None),
        ],
        LEDGER_ACCOUNTS.ddl,
    )
    return {"accounts": accounts, "rates": rates, "balances": balances, "postings": postings, "ledger": ledger}
