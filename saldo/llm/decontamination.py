"""Finding benchmark items in training documents by a prefix-filtered join.

An item is cut into windows of consecutive words.  A document holds a window
only if it holds each of its words, so looking for one is enough to find all
candidates: the window's rarest word, by its count in the corpus.  Where that
word stands, its place in the window says where the window would begin, the
length says where it would end, and all words are then compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import NOT_ALPHANUMERIC, add_columns, count_in, find, hash_words, text_of_word
from saldo.operators.storage import Warehouse

# Windows that are searched for in one pass over the documents.
WINDOWS_PER_PASS = 200_000


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(texts, NOT_ALPHANUMERIC, lower=True)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """The windows of each item: ``item``, its id, and ``words`` (hashes).  An item
    with fewer words is one window."""

    def cut(batch: pa.RecordBatch) -> dict:
        words, firsts = words_of(batch.column("text"))
        words = words.view(np.int64)
        made = []
        for lo, hi in zip(firsts[:-1], firsts[1:]):
            width = min(window, hi - lo)
            made.append([words[at : at + width].tolist() for at in range(lo, hi - width + 1)] if width else [])
        return {"windows": made}

    cut_items = add_columns(items.select("item_id", "text"), "windows array<array<bigint>>", cut, keep=["item_id"])
    return cut_items.select(F.col("item_id").cast("string").alias("item"), F.explode("windows").alias("words")).distinct()


class WindowIndex:
    """Windows by their rarest word."""

    def __init__(self, windows: list[np.ndarray], vocabulary: np.ndarray, counts: np.ndarray):
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.zeros((len(windows), self.lengths.max(initial=1)), np.uint64)
        place = np.zeros(len(windows), np.int64)
        for i, window in enumerate(windows):
            self.words[i, : len(window)] = window
            place[i] = np.argmin(counts[np.searchsorted(vocabulary, window)])
        rarest = self.words[np.arange(len(windows)), place]
        self.order = np.argsort(rarest, kind="stable")
        self.place = place[self.order]
        self.keys, self.begins, self.sizes = np.unique(rarest[self.order], return_index=True, return_counts=True)

    def occurrences(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of every window found in the texts."""
        key, found = find(self.keys, words)
        at = np.flatnonzero(found)
        key = key[at]
        # One candidate for each window that has this word as its rarest.
        sizes = self.sizes[key]
        entry = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - self.begins[key], sizes)
        window = self.order[entry]
        begin = np.repeat(at, sizes) - self.place[entry]
        text = np.repeat(text_of_word(firsts)[at], sizes)
        fits = (begin >= firsts[text]) & (begin + self.lengths[window] <= firsts[text + 1])
        begin, window = begin[fits], window[fits]
        for i in range(self.words.shape[1]):
            same = (self.lengths[window] <= i) | (words[np.minimum(begin + i, len(words) - 1)] == self.words[window, i])
            begin, window = begin[same], window[same]
        return begin, window


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Mark documents that hold ``window`` consecutive words of a benchmark item.

    ``docs`` has ``text``; ``items`` has ``item_id`` and ``text``.  Words are runs of
    letters, digits and non-ASCII characters; A-Z equals a-z.  Adds ``n_words``,
    ``n_hit`` (words within windows found), ``items`` (ids of the items found, in
    code point order) and ``contaminated``; columns with these names are replaced,
    others stay (``keep`` names those to keep).  NULL and empty texts hold
    nothing, and such items are in no document.  Equal items are each reported.

    Windows are searched for in groups of bounded size, one pass over the
    documents each; usual benchmarks need one.  Only numbered windows are sent to
    the tasks.  Which items hold them is joined afterwards, as a phrase that all
    items share belongs to any number of them.
    """
    store = Warehouse.for_run(docs.sparkSession, "benchmark")
    held = store.stage(item_windows(items, window), "item_windows")
    windows = store.stage(held.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    passes = math.ceil(windows.count() / WINDOWS_PER_PASS) or 1
    names = ["n_words", "n_hit", "items", "contaminated"]
    keep = [c for c in (keep or docs.columns) if c not in names]
    marked = docs.select(*{*keep, "text"}).withColumn("_hits", F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)"))
    marked = marked.withColumn("_windows", F.expr("cast(array() as array<bigint>)"))
    for i in range(passes):
        group = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i).toPandas()
        marked = search(marked, docs, [np.array(w, np.int64).view(np.uint64) for w in group["words"]], group["window"].to_numpy(np.int64))
    covered = F.aggregate(
        F.array_sort("_hits"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, hit: F.struct(
            F.greatest(a["end"], hit["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(a["end"], hit["begin"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    marked = marked.withColumn("n_hit", covered).withColumn("contaminated", F.col("n_hit") > 0)
    marked = marked.select(*keep, "n_words", "n_hit", "contaminated", "_windows").withColumn("_row", F.monotonically_increasing_id())
    return with_items(store.stage(marked, "marked"), held.join(windows, "words").select("window", "item")).select(*keep, *names)


def with_items(marked: DataFrame, holders: DataFrame) -> DataFrame:
    """Add ``items``, the ids of the items that hold the windows found in each row."""
    clean = marked.where("not contaminated").withColumn("items", F.expr("cast(array() as array<string>)"))
    found = marked.where("contaminated")
    named = (
        found.select("_row", F.explode("_windows").alias("window"))
        .join(holders, "window")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return clean.unionByName(found.join(named, "_row"))


def search(marked: DataFrame, docs: DataFrame, windows: list[np.ndarray], numbers: np.ndarray) -> DataFrame:
    """Add the given windows' occurrences to ``_hits``, their numbers to ``_windows``."""
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *windows]))
    index = docs.sparkSession.sparkContext.broadcast((WindowIndex(windows, vocabulary, count_in(docs, vocabulary)), numbers))

    def look(batch: pa.RecordBatch) -> dict:
        windows, numbers = index.value
        words, firsts = words_of(batch.column("text"))
        hits, found = batch.column("_hits").to_pylist(), batch.column("_windows").to_pylist()
        begin, window = windows.occurrences(words, firsts)
        text = np.searchsorted(firsts, begin, side="right") - 1
        for doc in np.unique(text):
            here = text == doc
            order = np.argsort(begin[here], kind="stable")
            lo = begin[here][order] - firsts[doc]
            hi = lo + windows.lengths[window[here][order]]
            reach = np.maximum.accumulate(hi)
            fresh = np.flatnonzero(np.append(True, lo[1:] > reach[:-1]))
            ends = reach[np.append(fresh[1:] - 1, len(reach) - 1)]
            hits[doc] += [{"begin": int(a), "end": int(b)} for a, b in zip(lo[fresh], ends)]
            found[doc] += numbers[np.unique(window[here])].tolist()
        return {"n_words": pa.array(np.diff(firsts)), "_hits": hits, "_windows": found}

    return add_columns(marked, "n_words long, _hits array<struct<begin:bigint,end:bigint>>, _windows array<bigint>", look)
