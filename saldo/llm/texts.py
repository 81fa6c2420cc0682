"""Whole texts as arrays of word hashes, many texts at a time.

Arrow hands over the texts of a batch as one run of UTF-8 bytes.  Words and
phrases are hashed there with numpy, so no Python object is made per word.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes between words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = bytes([32, *range(9, 14)])
# The same words as a pattern for Spark's regular expression functions.
BLANKS_PATTERN = r"[\x20\x09-\x0D]+"
# Bytes between words made of letters, digits and non-ASCII characters only.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum() or chr(b).isupper())

STEP = np.uint64(0x9E3779B97F4A7C15)
# Texts are hashed in slices of about this many bytes, which bounds the memory.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more
    entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[begins[0] : begins[-1]], begins - begins[0]


def hash_words(texts: pa.Array, between: bytes = BLANKS, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word
    (one more entry than texts).  ``lower`` folds A-Z to a-z first."""
    flat, begins = utf8(texts)
    codes = CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(bytes(b for b in between if not (lower and 65 <= b <= 90)), np.uint8)] = 0
    code = codes[flat]
    inside = code != 0
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    edges = begins[:-1][begins[:-1] < len(flat)]
    begin[edges] = inside[edges]
    starts = np.flatnonzero(begin)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(begins), np.int64)
    # Each word is a polynomial in its bytes; blanks after it add nothing.
    lengths = np.diff(starts, append=len(flat))
    powers = np.full(lengths.max(), STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    place = np.arange(starts[0], len(flat)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(code[starts[0] :] * powers[place], starts - starts[0])
    return mix(sums), np.searchsorted(starts, begins)


def hash_phrases(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, across text borders."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, span, width = np.zeros(n, np.uint64), 0, words, 1
    while length:
        if length & 1:
            total += np.uint64(pow(int(STEP), done, 1 << 64)) * span[done : done + n]
            done += width
        length >>= 1
        if length:  # spans of twice the words
            span = span[:-width] + np.uint64(pow(int(STEP), width, 1 << 64)) * span[width:]
            width *= 2
    return mix(total)


def text_of_word(firsts: np.ndarray) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def inside_texts(firsts: np.ndarray, length: int) -> np.ndarray:
    """Which phrases of ``length`` words lie within one text."""
    text = text_of_word(firsts)
    return text[: max(0, len(text) - length + 1)] == text[length - 1 :]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text; a
    longer text stands alone, whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    done = 0
    while done < batch.num_rows:
        before = ends[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(done, stop - done)
        done = stop


def add_columns(
    df: DataFrame,
    added: str,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array | list]],
    text: str = "text",
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Compute columns from each row's text.

    ``added`` is their schema.  Columns in ``keep`` (default: all) stay, but
    one with the name of an added column is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name not in new.names]
    names = [f.name for f in kept]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new]
        for batch in batches:
            for piece in slices(batch, text):
                made = compute(piece)
                cols = [made[f.name] for f in new]
                cols = [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(cols, types)]
                yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + cols, names + new.names)

    return df.mapInArrow(run, StructType([*kept, *new]))


def find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in ``ordered``, and whether it is there."""
    # Most values are absent; a table of their lowest bits tells that first.
    mask = np.uint64((1 << 20) - 1)
    maybe = np.zeros(1 << 20, bool)
    maybe[ordered & mask] = True
    at = np.zeros(len(values), np.int64)
    found = maybe[values & mask]
    some = np.flatnonzero(found)
    at[some] = np.minimum(np.searchsorted(ordered, values[some]), max(0, len(ordered) - 1))
    found[some] = ordered[at[some]] == values[some] if len(ordered) else False
    return at, found


def count_in(docs: DataFrame, vocabulary: np.ndarray, between: bytes = NOT_ALPHANUMERIC, lower: bool = True, once: bool = False) -> np.ndarray:
    """How often each word hash of the sorted ``vocabulary`` stands in ``docs``;
    with ``once``, in how many rows."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for piece in slices(batch, "text"):
                words, firsts = hash_words(piece.column("text"), between, lower)
                at, found = find(vocabulary, words)
                at = at[found]
                if once:
                    at = np.unique(text_of_word(firsts)[found] * len(vocabulary) + at) % max(1, len(vocabulary))
                total += np.bincount(at, minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["at", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    rows = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["at"].to_numpy(np.int64)] = rows["n"]
    return counts
