"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.storage import Warehouse


def components(links: DataFrame, store: Warehouse) -> DataFrame:
    """Label each node of ``links`` (columns ``a``, ``b``) with the smallest node
    it can reach: columns ``node`` and ``component``.

    Links are replaced by links to smaller nodes until only stars around each
    component's smallest node are left (alternating large and small stars), so
    a long chain takes few steps.  Each step is written to the shared folder.
    """
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    before, now = None, store.stage(links, "links")
    while True:
        size = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(now.select("a", "a").distinct())
        before, now = size, store.stage(small_stars(large_stars(now)), "links")


def large_stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of them all."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("low").alias("a"), "b")
    return moved.distinct()


def small_stars(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
    moved = links.join(lowest, F.col("b") == F.col("node")).where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return lowest.select(F.col("low").alias("a"), F.col("node").alias("b")).union(moved).distinct()
