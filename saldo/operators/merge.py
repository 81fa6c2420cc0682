"""Merging incoming rows into a table: upsert, insert-if-absent, append."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Update rows by key, else insert; the last incoming row per key wins.

    ``order`` gives the incoming rows' application order (for feeds: delivery
    time, file name, line number).  A supplied NULL overwrites a value; a
    column the incoming row's file does not carry (``present_<col>`` false)
    keeps the target's value.  The last row per key is chosen with a
    ``max_by`` aggregate, which combines on the map side, then a single full
    outer join on the key merges it into the target.
    """
    key = list(key)
    columns = list(columns or target.columns)
    values = [c for c in columns if c not in key]
    has_presence = all(f"present_{c}" in incoming.columns for c in values)
    payload = [F.col(c) for c in values] + ([F.col(f"present_{c}") for c in values] if has_presence else [])
    last = incoming.groupBy(*key).agg(
        F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order])).alias("_new")
    )
    merged = target.select(*columns).join(last, key, "full")
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
            continue
        new = F.col(f"_new.{c}")
        if has_presence:
            new = F.when(F.col(f"_new.present_{c}"), new).otherwise(F.col(c))
        out.append(F.when(F.col("_new").isNotNull(), new).otherwise(F.col(c)).alias(c))
    return merged.select(*out)


def append_new_dates(target: DataFrame, incoming: DataFrame, date_col: str) -> DataFrame:
    """Incoming rows whose ``date_col`` the target lacks entirely; one target
    row blocks its whole date, NULL matching NULL so reruns add nothing."""
    dates = target.select(F.col(date_col).alias("_d")).distinct()
    return incoming.join(dates, incoming[date_col].eqNullSafe(dates["_d"]), "left_anti")


def first_seen_rows(incoming: DataFrame, code: str, file_order: Sequence[str]) -> DataFrame:
    """Rows of a file sequence kept by "insert codes not yet present".

    The first file is taken whole; a later file's row is kept when its code
    appeared in no earlier file.  That is exactly the result of appending file
    by file while skipping present codes: a code is present before file i iff
    some earlier file carried it.  Copies within one file all stay; a NULL
    code matches nothing and is always kept.
    """
    file = F.struct(*file_order)
    first_file = incoming.agg(F.min(file).alias("_first_file"))
    holders = incoming.where(F.col(code).isNotNull()).groupBy(code).agg(F.min(file).alias("_first_holder"))
    rows = incoming.join(holders, code, "left").join(F.broadcast(first_file))  # one row
    keep = F.col(code).isNull() | (file == F.col("_first_file")) | (file == F.col("_first_holder"))
    return rows.where(keep).select(*incoming.columns)


def update_from(df: DataFrame, corrections: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Set ``column`` from a keyed correction set; other rows are unchanged.

    Every row of ``df`` is kept (copies included).  A key with two or more
    corrections is ambiguous and fails the query instead of picking one.
    """
    keys = list(keys)
    fixes = corrections.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.first(column).alias("_value"))
    fixes = fixes.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.when(F.col("_n") > 1, F.raise_error(F.lit(f"more than one correction of {column} for a key")))
        .otherwise(F.col("_value"))
        .alias("_value"),
        F.lit(True).alias("_hit"),
    )
    cond = None
    for k in keys:
        c = df[k] == fixes[f"_k_{k}"]
        cond = c if cond is None else cond & c
    joined = df.join(fixes, cond, "left")
    return joined.select(
        *[
            F.when(F.col("_hit"), F.col("_value")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
            for c in df.columns
        ]
    )
