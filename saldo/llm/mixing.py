"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in shuffled order.  A copy's virtual finish time
is the source's words up to and with it, divided by the source's target
share; all queues are merged by that time and cut at the total budget.

Within a source the copies taken are a prefix of its queue, so the decision
fits in one row per source: the last copy and shuffle position taken.  Only
sizes and positions are sorted; texts never move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.texts import BLANKS_PATTERN
from saldo.operators.storage import Warehouse

# Rows that one window partition holds, about.
ROWS_PER_BIN = 20_000


def count_words(text: str) -> Column:
    """Words between blanks; 0 for NULL."""
    words = F.array_remove(F.split(text, BLANKS_PATTERN), "")
    return F.when(F.col(text).isNull(), F.lit(0)).otherwise(F.size(words)).cast("long")


def running_total(df: DataFrame, by: list[str], place: str, value: str, into: str, bins: int) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same ``by`` up to
    and with this one, in the order of ``place`` (a double from 0 to 1).

    Rows are summed per bin of ``place`` first; only the bins' sums pass
    through one window, so no group is gathered whole.  Rows at the same place
    get the same total.
    """
    df = df.withColumn("_bin", F.least(F.floor(F.col(place) * bins), F.lit(bins - 1)))
    sums = df.groupBy(*by, "_bin").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_bin").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = F.col("_bin") == F.col("_of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*by, "_bin").orderBy(place).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.join(sums, same).withColumn(into, F.col("_before") + F.sum(value).over(within)).drop("_bin", "_of", "_before", *[f"_{c}" for c in by])


def target_sizes(sources: DataFrame, budget: Column, max_repeats: int) -> DataFrame:
    """Add ``target``: the words each source gives to the mix.

    ``sources`` has ``source_size`` and ``weight``.  The budget is shared by
    weight; a source stops at ``max_repeats`` times its size and its excess is
    shared among the others by weight, until none is above its limit.  With
    the sources ordered by limit / weight, those that stop form a prefix.
    """
    limit = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(F.col("_limit") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    everyone = Window.partitionBy()
    below = F.col("_level") * F.col("weight") <= F.col("_limit")  # first true where the prefix ends
    return (
        sources.withColumn("_limit", limit)
        .withColumn("_level", level)
        .withColumn("_level", F.min(F.when(below, F.struct(limit / F.col("weight"), "_level"))).over(everyone)["_level"])
        .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("weight")), "_limit"))
        .drop("_limit", "_level")
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with NULL last, the weights in
    turn, from the first again after the last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  The budget is all words
    of ``docs``.  Adds ``size`` (words), ``source_size``, ``target`` (words the
    source gives) and ``copies`` (0 to ``max_repeats``); columns with these
    names are replaced.  The result depends on the rows alone, not on their
    order or partitions.  Rows equal in ``doc_id`` and ``text`` share a place in
    the queue and are taken together; NULL and empty texts have size 0; NULL
    is a source of its own; without rows the result is empty.
    """
    store = Warehouse.for_run(docs.sparkSession, "mix")
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", count_words("text"))
    # A hash as a number from 0 to 1.
    docs = docs.withColumn("_place", F.xxhash64(F.lit(seed), "doc_id", "text") / F.lit(2.0**64) + 0.5)
    queue = store.stage(docs.select("source", F.col("size").alias("words"), F.col("_place").alias("place")), "queue")
    bins = math.ceil(queue.count() / ROWS_PER_BIN) or 1

    sources = cycled_weights(queue.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    budget = F.sum("source_size").over(Window.partitionBy()).cast("double")
    sources = store.stage(target_sizes(sources.withColumn("budget", budget), F.col("budget"), max_repeats), "sources")

    # Finish times are fractions of the time at which every source has given
    # its target, so a fair mix of the budget's size ends at 1.
    finish = (F.col("copy") * F.col("source_size") + F.col("through")) / F.col("target")
    shares = sources.select(F.col("source").alias("_source"), "source_size", "target", "budget").where("target > 0")
    copies = (
        running_total(queue, ["source"], "place", "words", "through", bins)
        .join(shares, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("finish", finish)
        .where("finish < 2")  # by time 1 the budget is used up
        .withColumn("_time", F.col("finish") / 2)
    )
    taken = running_total(copies, [], "_time", "words", "total", bins).where("total <= budget")
    last = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("copy", "place")).alias("_last"))
    cuts = sources.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_last"
    )
    copies_taken = F.col("_last.copy") + (F.col("_place") <= F.col("_last.place")).cast("int")
    return (
        docs.join(store.stage(cuts, "cuts"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.coalesce(copies_taken, F.lit(0)))
        .drop("_source", "_last", "_place")
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it was taken."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.where("copies > 0").withColumn("_copy", copies).drop("_copy")
