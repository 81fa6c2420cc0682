"""Repeated passages, found by the hashes of blocks and phrases.

A passage that stands elsewhere too, in the corpus or the same document, is a
factor if it has at least as many words as a phrase.  Hashes take the place of
parsing documents word by word against the rest of the corpus: they find the same
words, but not where a factor was copied from.

Texts are cut into overlapping blocks where their own words say so: each
phrase belongs to the block around its lowest-hashed run of eight words, so
equal phrases lie in equal places of their blocks.  A block that occurs twice
makes all its phrases copies: that settles the inside of factors.  Phrases of
their own are compared only at factor boundaries, where blocks share their
lowest run but not all words.

Documents are grouped into chunks.  A chunk sends each distinct hash once, so
a passage that a third of all documents hold weighs no more than one entry
per chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldo.llm.texts import STEP, hash_phrases, hash_words, inside_texts, mix

RUN = 8
CHUNK_BYTES = 2 << 20
PART_BYTES = 32 << 20
# What is known of a hash: it stands twice, this chunk is the first that has
# it, and its notes differ.
TWICE, FIRST, VARIED = 1, 2, 4
MIXED = np.uint64(0)


class Blocks:
    """The blocks of some texts, in order: first word, number of phrases, hash
    of the lowest run and hash of all words."""

    def __init__(self, texts: pa.Array, phrase: int):
        self.phrase = phrase
        self.words, self.firsts = hash_words(texts)
        self.begin = self.size = np.empty(0, np.int64)
        self.low = self.hash = np.empty(0, np.uint64)
        inside = inside_texts(self.firsts, phrase)
        if not inside.any():
            return
        run = min(RUN, phrase)
        runs = hash_phrases(self.words, run)
        # The place in the low bits makes the last of equal runs the lowest.
        mask = (1 << 24) - 1
        place = mask - (np.arange(len(runs)) & mask)
        lowest = sliding_minimum(runs & ~np.uint64(mask) | place.astype(np.uint64), phrase - run + 1)
        fresh = inside.copy()
        fresh[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
        self.begin = np.flatnonzero(fresh)
        self.size = np.add.reduceat(inside.astype(np.int64), self.begin)
        ahead = (mask - (lowest[self.begin] & np.uint64(mask)).astype(np.int64) - self.begin) & mask
        self.low = mix(runs[self.begin + ahead])
        self.hash = mix(self.span_hash(self.begin, self.begin + self.size + phrase - 1) + mix((self.size << 20 | ahead).astype(np.uint64)))

    def span_hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words from ``begin`` to ``end``, wherever they stand."""
        up, down = (np.full(len(self.words) + 1, x, np.uint64) for x in (STEP, np.uint64(pow(int(STEP), -1, 1 << 64))))
        up[0] = down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(down, out=down)
        sums = np.append(np.uint64(0), np.cumsum(self.words * up[:-1]))
        return (sums[end] - sums[begin]) * down[begin]

    def phrases(self, chosen: np.ndarray) -> np.ndarray:
        """The first word of every phrase in the chosen blocks."""
        size, begin = self.size[chosen], self.begin[chosen]
        return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


class Entries:
    """A chunk's distinct keys, sorted, with whether each stands twice in it and
    its note (MIXED if there are several)."""

    def __init__(self, keys: np.ndarray, notes: np.ndarray | None = None):
        self.keys, self.place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.twice = counts > 1
        self.notes = np.empty(0, np.uint64)
        if notes is not None and len(keys):
            order = np.argsort(self.place, kind="stable")
            at = np.cumsum(counts) - counts
            low, high = np.minimum.reduceat(notes[order], at), np.maximum.reduceat(notes[order], at)
            self.notes = np.where(low == high, low, MIXED)

    def send(self, chunk: int, parts: int) -> pa.Table:
        """A row for each part of the key range."""
        part = self.keys // np.uint64(-(-(1 << 64) // parts)) if parts > 1 else np.zeros(len(self.keys), np.uint64)
        some, begins = np.unique(part, return_index=True)
        cuts = list(zip(begins, np.append(begins[1:], len(part))))
        return pa.table(
            {
                "part": pa.array(some.astype(np.int64)),
                "chunk": pa.array([chunk] * len(some), pa.int64()),
                "keys": pa.array([self.keys[a:b].tobytes() for a, b in cuts], pa.binary()),
                "notes": pa.array([self.notes[a:b].tobytes() for a, b in cuts], pa.binary()),
                "twice": pa.array([self.twice[a:b].tobytes() for a, b in cuts], pa.binary()),
            }
        )

    def answers(self, replies: pa.Table) -> np.ndarray:
        """What the replies say of each key that was given, in its old place."""
        flags = replies.sort_by("part").column("flags").to_pylist()
        return np.frombuffer(b"".join(flags), np.uint8)[self.place]


SENT = "part long, chunk long, keys binary, notes binary, twice binary"


def compare(sent: pa.Table) -> pa.Table:
    """Compare one part's keys over all chunks; reply to each chunk."""
    sent = sent.sort_by("chunk")
    blobs = [sent.column(c).to_pylist() for c in ("keys", "notes", "twice")]
    sizes = np.array([len(x) for x in blobs[2]])
    keys, notes, twice = (np.frombuffer(b"".join(x), t) for x, t in zip(blobs, (np.uint64, np.uint64, np.bool_)))
    order = np.argsort(keys, kind="stable")  # first chunk first
    fresh = np.append(True, np.diff(keys[order]) != 0)
    at = np.flatnonzero(fresh)
    counts = np.diff(at, append=len(keys))
    flags = TWICE * ((counts > 1) | np.logical_or.reduceat(twice[order], at))
    if len(notes):
        low, high = np.minimum.reduceat(notes[order], at), np.maximum.reduceat(notes[order], at)
        flags = flags + VARIED * ((low != high) | (low == MIXED))
    known = np.empty(len(keys), np.uint8)
    known[order] = np.repeat(flags, counts) + FIRST * fresh
    ends = np.cumsum(sizes)
    replies = [known[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
    return pa.table({"chunk": sent.column("chunk"), "part": sent.column("part"), "flags": pa.array(replies, pa.binary())})


class Chunk:
    """What is known of a chunk's texts, step by step."""

    def __init__(self, docs: pa.Table, phrase: int):
        self.blocks = Blocks(docs.column("text"), phrase)
        same = np.ones_like(self.blocks.hash)
        self.entries = Entries(np.concatenate([self.blocks.hash, self.blocks.low]), np.concatenate([same, self.blocks.hash]))

    def settle_blocks(self, replies: pa.Table) -> None:
        """Find the copied blocks, and the phrases left to compare: those of
        blocks whose lowest run also stands among other words.  Of a copied
        block, the first chunk that has it compares the phrases for all."""
        known = self.entries.answers(replies)
        block, low = known[: len(self.blocks.hash)], known[len(self.blocks.hash) :]
        copied = (block & TWICE) > 0
        self.copied = self.blocks.phrases(np.flatnonzero(copied))
        open_ = ((low & VARIED) > 0) & (~copied | ((block & FIRST) > 0))
        self.asked = self.blocks.phrases(np.flatnonzero(open_))
        hashes = hash_phrases(self.blocks.words, self.blocks.phrase)
        self.entries = Entries(hashes[self.asked] if len(self.asked) else np.empty(0, np.uint64))

    def settle_phrases(self, replies: pa.Table) -> None:
        known = self.entries.answers(replies)
        self.copied = np.union1d(self.copied, self.asked[(known & TWICE) > 0])


def remove_repeats(docs: DataFrame, phrase: int = 35, keep: list[str] | None = None) -> DataFrame:
    """Remove passages of at least ``phrase`` words that stand elsewhere too.

    ``docs`` has ``doc_id`` and ``text``.  A word goes if some ``phrase`` consecutive
    words around it also begin at another place of the corpus, the same
    document included.  Adds ``n_words``, ``n_removed``, ``factors`` (first word and
    end of each repeated passage) and ``kept_text`` (the other words, joined by a
    space); columns with these names are replaced, others stay (``keep`` names
    those to keep).  NULL and empty texts have no words.  Equal rows are copies
    of each other, so both lose what they share.
    """
    added = StructType.fromDDL("n_words long, n_removed long, factors array<struct<begin:long,end:long>>, kept_text string")
    kept = [f for f in docs.schema if (keep is None or f.name in keep) and f.name not in added.names]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = (math.ceil(size / n) or 1 for n in (CHUNK_BYTES, PART_BYTES))
    names = [f.name for f in kept]
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("_chunk")
    texts = docs.select(*dict.fromkeys([*names, "text"]), place)

    def index(key: tuple, table: pa.Table) -> pa.Table:
        return Chunk(table, phrase).entries.send(key[0].as_py(), parts)

    def boundaries(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(table, phrase)
        chunk.settle_blocks(replies)
        return chunk.entries.send(key[0].as_py(), parts)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(table, phrase)
        chunk.settle_blocks(replies.filter(pc.equal(replies.column("step"), 1)))
        chunk.settle_phrases(replies.filter(pc.equal(replies.column("step"), 2)))
        return without_factors(table.select(names), table.column("text"), chunk)

    def replies(sent: DataFrame) -> DataFrame:
        return sent.groupBy("part").applyInArrow(compare, "chunk long, part long, flags binary")

    grouped = texts.groupBy("_chunk")
    first = replies(grouped.applyInArrow(index, SENT))
    second = replies(grouped.cogroup(first.groupBy("chunk")).applyInArrow(boundaries, SENT))
    both = first.withColumn("step", F.lit(1)).union(second.withColumn("step", F.lit(2)))
    return grouped.cogroup(both.groupBy("chunk")).applyInArrow(cut, StructType([*kept, *added]))


def without_factors(rows: pa.Table, texts: pa.ChunkedArray, chunk: Chunk) -> pa.Table:
    firsts = chunk.blocks.firsts
    lost = np.zeros(len(chunk.blocks.words) + 1, np.int64)
    np.add.at(lost, chunk.copied, 1)
    np.add.at(lost, chunk.copied + chunk.blocks.phrase, -1)
    lost = np.cumsum(lost)[:-1] > 0
    removed, factors, left = [], [], []
    for text, lo, hi in zip(texts, firsts[:-1], firsts[1:]):
        words, gone = (text.as_py() or "").encode().split(), lost[lo:hi]
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        factors.append([{"begin": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
        removed.append(int(gone.sum()))
        if removed[-1]:
            words = [word for word, out in zip(words, gone.tolist()) if not out]
        left.append(b" ".join(words).decode())
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    for name, column in (
        ("n_words", pa.array(np.diff(firsts))),
        ("n_removed", pa.array(removed, pa.int64())),
        ("factors", pa.array(factors, pa.list_(span))),
        ("kept_text", pa.array(left, pa.string())),
    ):
        rows = rows.append_column(name, column)
    return rows
