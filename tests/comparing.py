"""Comparing results: DuckDB over the test tables, rows in a fixed order, plans as text."""

from __future__ import annotations

import contextlib
import io
import os
from decimal import Decimal

import duckdb

TABLES = [
    "postings",
    "accounts",
    "opening_balances",
    "exchange_rates",
    "ledger_accounts",
    "feed_lines",
    "deal_versions",
    "loan_holidays",
    "products",
    "client_versions",
    "account_days",
    "branch_accounts",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.00000001"))
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def explain(df) -> str:
    """The formatted physical plan as text."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
