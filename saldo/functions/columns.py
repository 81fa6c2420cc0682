"""Column expressions for money, currencies, account sides and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and exchange rates are exact decimals everywhere, so sums do not depend
# on how rows are split into partitions.
MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)

# Account sides are Cyrillic letters: asset "А" (U+0410) and liability "П"
# (U+041F).  Any other value, the Latin "A" included, is an unknown side.
ASSET_SIDE = "А"
LIABILITY_SIDE = "П"

# Both codes of the domestic currency (the rouble); any other non-NULL code is
# foreign.
DOMESTIC_CODES = ("810", "643")

# Counts multiplied into money are cast to this type so that
# decimal(23,8) x decimal(14,0) stays an exact decimal(38,8).
COUNT_DECIMAL = DecimalType(14, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str) -> Column:
    """A date literal; strings are ISO dates."""
    return F.lit(as_date(d))


def as_date(d: dt.date | str) -> dt.date:
    """A date given as such, as 2018-01-31 or as 2018.01.31."""
    return dt.date.fromisoformat(d.replace(".", "-")) if isinstance(d, str) else d


def money(c: str | Column) -> Column:
    """Cast to money; rounds half away from zero to 8 decimals."""
    return col(c).cast(MONEY)


def to_rub(amount: str | Column, rate: str | Column) -> Column:
    """Amount in roubles: amount x rate, a missing rate counting as 1.

    The amount is brought to decimal(23,8) first so that the product is an
    exact decimal(38,16); the final cast rounds half away from zero.
    """
    r = F.coalesce(col(rate).cast(RATE), F.lit(1).cast(RATE))
    return (money(amount) * r).cast(MONEY)


def times_count(amount: str | Column, count: str | Column) -> Column:
    """Money multiplied by a row count, exactly."""
    return (money(amount) * col(count).cast(COUNT_DECIMAL)).cast(MONEY)


def signed_movement(
    side: str | Column,
    debit: str | Column,
    credit: str | Column,
    asset: str = ASSET_SIDE,
    liability: str = LIABILITY_SIDE,
) -> Column:
    """Balance change: debit - credit on an asset account, credit - debit on a
    liability account, NULL for any other side code."""
    s, d, c = col(side), col(debit), col(credit)
    return F.when(s == F.lit(asset), d - c).when(s == F.lit(liability), c - d)


def ledger_prefix(account_number: str | Column) -> Column:
    """The five-digit ledger account that opens an account number."""
    return F.substring(col(account_number), 1, 5)


def currency_class(code: str | Column) -> Column:
    """'RUB' for a domestic code, 'VAL' for any other non-NULL code."""
    c = col(code)
    return F.when(c.isin(*DOMESTIC_CODES), F.lit("RUB")).when(c.isNotNull(), F.lit("VAL"))


def day_series(start: str | Column, end: str | Column) -> Column:
    """Array of the days from start to end, both included; empty when start is
    after end (``sequence`` alone would count down)."""
    s, e = col(start), col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def month_period(report_date: dt.date | str) -> tuple[dt.date, dt.date, dt.date]:
    """Form 101 period for report date R: (R minus one month, R - 1 day, and the
    opening day, which is the period start minus one day)."""
    r = as_date(report_date)
    y, m = (r.year, r.month - 1) if r.month > 1 else (r.year - 1, 12)
    from_date = dt.date(y, m, min(r.day, calendar.monthrange(y, m)[1]))
    to_date = r - dt.timedelta(days=1)
    return from_date, to_date, from_date - dt.timedelta(days=1)
