"""Personal data, and the terms that give it away.

E-mail and IP addresses, card and phone numbers are found by their form.  Other
words can reveal them too: a nickname that hardly ever occurs in a document
without one phone number discloses the number wherever it is written.  So the
documents that hold a term and a value are counted, and those that hold the
term.  If a term leaves at most one bit of doubt which value it goes with, it is generalised; with almost no
doubt left, it is removed.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import NOT_ALPHANUMERIC, add_columns, count_in, find, hash_words
from saldo.operators.storage import Warehouse

KINDS = ("email", "ip", "card", "phone", "general", "removed")
SPANS = "array<struct<kind:string,begin:int,end:int>>"
TERMS_PER_PASS = 1_000_000

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3,}")
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, each sought around its @ sign, so that
    long runs of letters are read once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = LOCAL.match(text[free:at][::-1])
        domain = local and DOMAIN.match(text, at + 1)
        if domain:
            found.append((at - local.end(), domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def ip_addresses(text: str) -> list[tuple[int, int]]:
    found = []
    for run in DOTTED.finditer(text):
        parts = [m.span() for m in re.finditer("[0-9]+", run[0])]
        for i in range(0, len(parts) - 3, 4):
            if all(b - a < 4 or not run[0][a:b].lstrip("0")[3:] for a, b in parts[i : i + 4]) and all(
                int(run[0][a:b].lstrip("0") or 0) <= 255 for a, b in parts[i : i + 4]
            ):
                found.append((run.start() + parts[i][0], run.start() + parts[i + 3][1]))
    return found


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def numbers(text: str, form: re.Pattern, least: int, most: int) -> list[tuple[int, int, str]]:
    """Matches of ``form`` with ``least`` to ``most`` digits, and the digits."""
    found = ((m, "".join(filter("0123456789".__contains__, m[0]))) for m in form.finditer(text))
    return [(*m.span(), digits) for m, digits in found if least <= len(digits) <= most]


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, begin and end (code points) of each value, by begin."""
    found = [("email", *span) for span in emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *span) for span in ip_addresses(text)]
        found += [("card", a, b) for a, b, digits in numbers(text, NUMBER, 14, 19) if luhn(digits)]
        found += [("phone", a, b) for a, b, _ in numbers(text, PHONE, 10, 15)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)


def values_and_terms(batch: pa.RecordBatch) -> dict:
    """Hashes of the different values in each text and, if there are any, of the
    different terms outside them."""
    values, terms = [], []
    for text in batch.column("text").to_pylist():
        spans = personal_data(text or "")
        values.append(np.unique(hashed([re.sub(r"\W+", "", f"{kind}{text[a:b]}") for kind, a, b in spans])[0].view(np.int64)).tolist() if spans else [])
        terms.append([])
        if spans:
            begins, ends = np.sort([a for _, a, _ in spans]), np.sort([b for *_, b in spans])
            places = [m.span() for m in TERM.finditer(text)]
            lo, hi = np.array(places, np.int64).reshape(-1, 2).T
            free = np.searchsorted(begins, hi) == np.searchsorted(ends, lo, side="right")
            free &= [b - a > 2 and not text[a:b].isdigit() for a, b in places]
            terms[-1] = np.unique(hashed([text])[0].view(np.int64)[free]).tolist()
    return {"values": values, "terms": terms}


def disclosing_terms(docs: DataFrame, min_texts: int, doubt: float, store: Warehouse) -> DataFrame:
    """``term`` (hash) and ``doubt``: the bits missing to tell the value that the
    term goes with, for terms that share ``min_texts`` different texts with it."""
    texts = docs.select("text", F.xxhash64("text").alias("digest"))
    held = add_columns(texts, "values array<bigint>, terms array<bigint>", values_and_terms, keep=["digest"]).where(F.size("values") > 0)
    held = held.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.first("values").alias("values"), F.first("terms").alias("terms"))
    held = store.stage(held, "held")
    # Rarer values cannot share enough texts with any term.
    owned = held.select("digest", F.explode("values").alias("value"))
    common = owned.groupBy("value").count().where(F.col("count") >= min_texts).select("value")
    named = owned.join(common, "value").groupBy("digest").agg(F.collect_list("value").alias("named"))
    # A row without value counts the term itself.
    any_value = F.array(F.lit(None).cast("long"))
    together = (
        held.join(named, "digest")
        .select("n", "named", F.explode("terms").alias("term"))
        .select("n", "term", F.explode(F.concat(any_value, "named")).alias("value"))
        .groupBy("term", "value")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"))
        .groupBy("term")
        .agg(
            F.max(F.when(F.col("value").isNotNull() & (F.col("texts") >= min_texts), F.col("n"))).alias("n"),
            F.max(F.when(F.col("value").isNull(), F.col("n"))).alias("least"),
        )
        .where(F.log2(F.col("least") / F.col("n")) <= doubt)
        .select("term", "n")
    )
    together = store.stage(together, "together")
    counted = None
    for some in groups(together, TERMS_PER_PASS):
        rows = some.toPandas().sort_values("term", key=lambda t: t.to_numpy(np.int64).view(np.uint64))
        rows["total"] = count_in(docs, rows["term"].to_numpy(np.int64).view(np.uint64), once=True)
        part = store.stage(docs.sparkSession.createDataFrame(rows[["term", "n", "total"]], "term long, n long, total long"), "counted")
        counted = part if counted is None else counted.union(part)
    return counted.withColumn("doubt", F.log2(F.col("total") / F.col("n"))).where(F.col("doubt") <= doubt).select("term", "doubt")


def groups(rows: DataFrame, size: int) -> list[DataFrame]:
    """Cut rows with a ``term`` into groups of about ``size``, at least one."""
    n = math.ceil(rows.count() / size) or 1
    return [rows.where(F.pmod(F.xxhash64("term"), F.lit(n)) == i) for i in range(n)]


def find_personal_data(
    docs: DataFrame,
    min_texts: int = 3,
    doubt: float = 1.0,
    remove_below: float = 0.2,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``spans``: kind, begin and end (in code points, end exclusive) of
    personal data and of the terms that disclose it, by begin.

    ``docs`` has ``text``.  Kinds are email, ip, card, phone, then ``general`` for
    terms that leave up to ``doubt`` bits and ``removed`` for those below
    ``remove_below``.  NULL and empty texts have no spans.  Copies of a text count
    once towards ``min_texts``.  A column named ``spans`` is replaced; others stay
    (``keep`` names those to keep).
    """
    store = Warehouse.for_run(docs.sparkSession, "disclosure")
    terms = store.stage(disclosing_terms(docs, min_texts, doubt, store), "terms")
    kept = [c for c in (keep or docs.columns) if c != "spans"]
    marked = docs.select(*dict.fromkeys([*kept, "text"]))

    def values(batch: pa.RecordBatch) -> dict:
        return {"spans": [[dict(zip(("kind", "begin", "end"), s)) for s in personal_data(t or "")] for t in batch.column("text").to_pylist()]}

    marked = add_columns(marked, f"spans {SPANS}", values)
    for some in groups(terms, TERMS_PER_PASS):
        marked = mark_terms(marked, some, remove_below)
    return marked.select(*kept, "spans")


def mark_terms(marked: DataFrame, terms: DataFrame, remove_below: float) -> DataFrame:
    """Add the places of the given terms to ``spans``."""
    rows = terms.toPandas()
    order = np.argsort(rows["term"].to_numpy(np.int64).view(np.uint64))
    words = rows["term"].to_numpy(np.int64).view(np.uint64)[order]
    shared = marked.sparkSession.sparkContext.broadcast((words, rows["doubt"].to_numpy(float)[order] < remove_below))

    def mark(batch: pa.RecordBatch) -> dict:
        known, removed = shared.value
        text, spans = batch.column("text"), batch.column("spans").to_pylist()
        hashes, firsts = hash_words(text, NOT_ALPHANUMERIC, lower=True)
        term, found = find(known, hashes)
        at = np.flatnonzero(found)
        owner = np.searchsorted(firsts, at, side="right") - 1
        for doc in np.unique(owner).tolist():
            places, taken = [m.span() for m in TERM.finditer(text[doc].as_py())], [(s["begin"], s["end"]) for s in spans[doc]]
            for i in at[owner == doc].tolist():
                begin, end = places[i - firsts[doc]]
                if not any(begin < b and a < end for a, b in taken):
                    spans[doc].append({"kind": KINDS[4 + int(removed[term[i]])], "begin": begin, "end": end})
            spans[doc].sort(key=lambda s: (s["begin"], KINDS.index(s["kind"])))
        return {"spans": spans}

    return add_columns(marked, f"spans {SPANS}", mark)


def redact(marked: DataFrame) -> DataFrame:
    """Replace the text under ``spans`` by its kind in brackets; terms of kind
    ``removed`` leave nothing.  Of overlapping spans the first one counts."""

    def rewrite(batch: pa.RecordBatch) -> dict:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            parts, done = [], 0
            for s in spans or []:
                if text is not None and s["begin"] >= done:
                    parts += [text[done : s["begin"]], "" if s["kind"] == "removed" else f"[{s['kind']}]"]
                    done = s["end"]
            out.append(text if text is None else "".join(parts) + text[done:])
        return {"text": out}

    return add_columns(marked, "text string", rewrite).select(*marked.columns)
