"""Duplicate detection and removal by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with their row counts.

    A NULL key part is a value of its own, so NULL keys are reported too.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], null_key_passes: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the first by ``order`` ascending, NULLs first.

    Strings compare by code point.  Rows with a NULL in any of
    ``null_key_passes`` are all kept unchanged.  Implemented as a
    ``min_by`` aggregate, which combines partially on the map side, so a key
    holding a large share of the rows does not land whole in one task.
    """
    cols = df.columns
    passes = F.lit(False)
    for c in null_key_passes:
        passes = passes | F.col(c).isNull()
    kept = (
        df.where(~passes)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )
    return kept.unionByName(df.where(passes)) if null_key_passes else kept
