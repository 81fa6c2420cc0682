"""Secrets in texts, by form and by how new they are to a compressor.

A key or password is random, so nothing that was seen before helps to write it
shorter.  Strings near words such as "key" or "credential" are compressed with
zstandard after their surroundings, with a dictionary of the identifiers that
the corpus uses most.  What still costs most of its length is reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.texts import add_columns

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Words that announce a secret, and the strings that start within a few words
# before or after them: whole, then the values and plain parts inside them, as a
# secret in a long link is lost among known characters.
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|credential|auth|bearer|signature|private", re.I | re.A)
PART = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
STRINGS = (re.compile(r"\S{12,}"), re.compile(r"""(?<=[=:"'])[^\s"']{12,}"""), PART)
REACH = 80
AROUND = 400
IDENTIFIERS = 4000
# Parts that the corpus's words are ranked in.
PARTS = 32
# Stands before short surroundings, so that the compressor knows how often letters
# occur; without that, ordinary words cost as much as random ones.
PROSE = (
    "It was late in the evening when they came back from the harbour, and nobody in the house had expected visitors. "
    "The kitchen was warm, a kettle stood on the stove, and somebody had left a book about journeys to distant islands "
    "open on the table. Quietly, the younger of the two put down both bags, took off a wet jacket and began to explain "
    "what had happened since the bridge was closed: first the delay, then the long way round, and finally the storm. "
)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class Novelty:
    """Marginal compressed bytes per character, given text and identifiers."""

    def __init__(self, identifiers: bytes):
        # zstandard takes dictionaries of 8 bytes or more.
        known = zstandard.ZstdCompressionDict(identifiers.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)

    def of(self, text: str, begin: int, end: int) -> float:
        around = (PROSE + text[max(0, begin - AROUND) : begin] + text[end : end + AROUND]).encode()
        string = text[begin:end].encode()
        return (len(self.compressor.compress(around + b" " + string)) - len(self.compressor.compress(around))) / len(string)


def announced(text: str) -> Iterator[tuple[int, int]]:
    """Begin and end of the strings near sensitive words, whole ones first."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    for form in STRINGS if words else ():
        at = 0
        for m in form.finditer(text):
            while at < len(words) and words[at][1] + REACH <= m.start():
                at += 1
            if at == len(words):
                break
            if words[at][0] - REACH <= m.start():
                yield m.span()
    # What follows a word within the same string.
    free = 0
    for _, end in words:
        if end >= free and (m := PART.match(text, end)):
            free = m.end()
            yield m.span()


def find_in(text: str, novelty: Novelty, threshold: float) -> list[tuple[str, int, int]]:
    """Kind, begin and end (code points) of each secret, by begin."""
    found = known_forms(text)
    for begin, end in dict.fromkeys(announced(text)):
        if not any(begin < b and a < end for _, a, b in found) and novelty.of(text, begin, end) >= threshold:
            found.append(("novel", begin, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def common_identifiers(docs: DataFrame) -> bytes:
    """The identifiers that stand in most texts, the most common last, where a
    compressor reaches them best."""

    def count(batches):
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            some = {w: n for w, n in seen.items() if 6 <= len(w) <= 40}
            return pa.RecordBatch.from_arrays([pa.array(some.keys(), pa.string()), pa.array(some.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(set((text or "").split()))
                if len(seen) > 300_000:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Each task of a sort would send its own top to the driver.  So the top of each
    # part of the words is taken first, and the driver meets a fixed number of rows.
    order = [F.desc("n"), F.col("word")]
    part = Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(PARTS))).orderBy(*order)
    best = counts.where("n > 1").withColumn("place", F.row_number().over(part)).where(F.col("place") <= IDENTIFIERS)
    top = best.orderBy(*order).limit(IDENTIFIERS).collect()
    return " ".join(row["word"] for row in reversed(top)).encode()


def find_secrets(docs: DataFrame, threshold: float = 0.8, keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, begin and end (in code points, end exclusive) of the
    secrets in ``text``, by begin.

    Kinds are ``assign`` (a value given to a password or key), ``access`` (access
    key ids), ``hex`` (long hexadecimal strings) and ``novel`` (strings near a
    sensitive word that cost ``threshold`` compressed bytes a character or more).
    NULL and empty texts have no spans.  A column named ``spans`` is replaced;
    others stay (``keep`` names those to keep).
    """
    identifiers = docs.sparkSession.sparkContext.broadcast(common_identifiers(docs))

    def scan(batch: pa.RecordBatch) -> dict:
        novelty = Novelty(identifiers.value)
        found = [find_in(text or "", novelty, threshold) for text in batch.column("text").to_pylist()]
        return {"spans": [[dict(zip(("kind", "begin", "end"), s)) for s in spans] for spans in found]}

    kept = [c for c in (keep or docs.columns) if c != "spans"]
    return add_columns(docs, "spans array<struct<kind:string,begin:int,end:int>>", scan, keep=kept).select(*kept, "spans")
