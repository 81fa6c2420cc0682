"""Operators on versioned rows with closed validity intervals.

A versioned dimension holds rows valid from a start date to an end date, both
included.  Rows of one key may overlap; on a given day the row with the latest
start wins.  :func:`effective_segments` turns such rows into disjoint segments
once, on the (small) dimension, so that facts can be matched with a plain
equi-join plus a range test that finds at most one segment -- no per-fact
deduplication and no shuffle of the fact side beyond the join itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldo.functions.columns import as_date, day_series

# Stand-in end for open intervals.  The day after it is no Python date, but
# Spark can compare it, and it never leaves the plan.
OPEN_END = dt.date(9999, 12, 31)
# Versions of a key that are swept at a time.
SWEPT = 100


def effective_segments(
    versions: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    payload: Sequence[str],
    open_end: bool = False,
    tie_break: Sequence[str] = (),
    within: tuple[dt.date | str, dt.date | str] | None = None,
) -> DataFrame:
    """Disjoint validity segments per key with the winning row's payload.

    On each day the winning row is the one valid that day (start <= day <= end)
    with the latest ``start`` (then the largest ``tie_break`` values).  A NULL
    end never matches unless ``open_end`` is set, in which case it means "open".
    Reversed ranges (end before start) are never valid.

    Returns ``keys..., seg_start, seg_end, payload...``; days outside every
    segment have no valid row.  Work is proportional to the dimension, not to
    the facts that will be matched against it.  With ``within`` only rows
    overlapping that window of days are considered: the segments are then
    exact for days inside the window, which is all a caller matching facts of
    that window needs, and the filter reaches the dimension's scan.
    """
    keys, payload = list(keys), list(payload)
    # A NULL end is never valid unless open ends are asked for.
    end_col = F.coalesce(F.col(end), F.lit(OPEN_END)) if open_end else F.col(end)
    ties = [F.col(c).alias(f"tie_{i}") for i, c in enumerate(tie_break)]
    row = F.struct(F.col(start).alias("start"), *ties, end_col.alias("end"), F.struct(*payload).alias("row"))
    valid = versions.select(*keys, row.alias("_v")).where("_v.start <= _v.end")
    if within is not None:
        lo, hi = as_date(within[0]), as_date(within[1])
        valid = valid.where((F.col("_v.start") <= F.lit(hi)) & (F.col("_v.end") >= F.lit(lo)))
    kind = valid.schema["_v"].dataType
    swept = valid.groupBy(*keys).agg(_sweep(F.sort_array(F.collect_list("_v")), kind).alias("_s"))
    return swept.select(*keys, F.inline("_s")).select(*keys, "seg_start", "seg_end", *[F.col(f"row.{c}").alias(c) for c in payload])


def _sweep(versions: Column, kind: StructType) -> Column:
    """Segments of one key's versions, which are sorted by start.

    One pass keeps the versions that can still win: the current winner first, then
    those that outlast all before them.  Each start closes the segments before it.
    Versions are swept in runs with a result of their own: adding to one long array
    would copy it for every version.
    """
    segment = f"array<struct<seg_start:date,seg_end:date,row:{kind['row'].dataType.simpleString()}>>"

    def closed(state: Column, until: Column) -> Column:
        held = state["held"]
        begins = lambda i: F.when(i == 0, state["since"]).otherwise(F.date_add(F.get(held, i - 1)["end"], 1))
        segments = F.transform(
            held, lambda v, i: F.struct(begins(i).alias("seg_start"), F.least(v["end"], F.date_sub(until, 1)).alias("seg_end"), v["row"].alias("row"))
        )
        return F.concat(state["done"], F.filter(segments, lambda s: s["seg_start"] <= s["seg_end"]))

    def start(state: Column, version: Column) -> Column:
        longer = F.filter(state["held"], lambda v: v["end"] > version["end"])
        return F.struct(
            version["start"].alias("since"), F.concat(F.array(version), longer).alias("held"), closed(state, version["start"]).alias("done")
        )

    def run(states: Column, versions: Column) -> Column:
        last = F.element_at(states, -1)
        return F.concat(states, F.array(F.aggregate(versions, F.struct(last["since"], last["held"], none.alias("done")), start)))

    none = F.array().cast(segment)
    nothing = F.struct(F.lit(None).cast("date").alias("since"), F.array().cast(f"array<{kind.simpleString()}>").alias("held"), none.alias("done"))
    runs = F.transform(F.sequence(F.lit(1), F.size(versions), F.lit(SWEPT)), lambda first: F.slice(versions, first, SWEPT))
    def finish(states: Column) -> Column:
        earlier = F.transform(F.slice(states, 1, F.size(states) - 1), lambda state: state["done"])
        return F.concat(F.flatten(earlier), closed(F.element_at(states, -1), F.lit(None).cast("date")))

    return F.aggregate(runs, F.array(nothing), run, finish)


def match_segment(
    facts: DataFrame,
    segments: DataFrame,
    on: Sequence[tuple[str, str]],
    date_col: str,
    how: str = "left",
    prefix: str = "",
    broadcast: bool = False,
) -> DataFrame:
    """Attach to each fact the segment of its key that covers ``date_col``.

    ``on`` pairs fact columns with segment key columns.  Segment columns are
    renamed with ``prefix`` to avoid clashes.  At most one segment matches, so
    the fact rows are not multiplied.  ``broadcast`` is for dimensions whose
    size is bounded by their nature (currencies x rate intervals).
    """
    seg_keys = {s for _, s in on}
    seg = segments.select(
        *[F.col(c).alias(prefix + c) for c in segments.columns]
    )
    if broadcast:
        seg = F.broadcast(seg)
    cond = None
    for f_col, s_col in on:
        c = facts[f_col] == seg[prefix + s_col]
        cond = c if cond is None else cond & c
    cond = cond & facts[date_col].between(seg[prefix + "seg_start"], seg[prefix + "seg_end"])
    out = facts.join(seg, cond, how)
    return out.drop(*[prefix + c for c in seg_keys], prefix + "seg_start", prefix + "seg_end")


def expand_days(
    segments: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    day_col: str = "on_date",
) -> DataFrame:
    """One row per segment day clipped to [start, end]."""
    s, e = F.lit(as_date(start)), F.lit(as_date(end))
    clipped = segments.where((F.col("seg_start") <= e) & (F.col("seg_end") >= s))
    return clipped.select(
        F.explode(day_series(F.greatest("seg_start", s), F.least("seg_end", e))).alias(day_col),
        *[c for c in segments.columns if c not in ("seg_start", "seg_end")],
    )
