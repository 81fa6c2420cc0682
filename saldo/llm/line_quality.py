"""Quality rules: text statistics, and lines that too many documents share.

Lines are normalised and hashed, and the documents that hold each line are
counted per host.  Lines above the limits are boilerplate: they are removed,
and a document left with little else is rejected.

Copies of one document must not make its lines look like boilerplate.  So
documents with the same set of lines count once.  An edited copy is a document
of its own: its lines look like those of a template.  But a template's lines
also stand on pages that are kept.  A line that would be lost with every document
that holds it saves one of them, whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import BLANKS_PATTERN
from saldo.operators.storage import Warehouse

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
# Bits of the map of documents with boilerplate: 8 MB, however many there are.
MAP_BITS = 1 << 26


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words within 8-word windows that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        # Equal windows lie side by side once sorted; no window is compared
        # with all others.
        def repeats(s: Column) -> Column:
            twin = F.filter(
                s, lambda w, i: w["hash"].eqNullSafe(F.get(s, i - 1)["hash"]) | w["hash"].eqNullSafe(F.get(s, i + 1)["hash"])
            )
            starts = F.array_sort(F.transform(twin, lambda w: w["at"]))
            none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
            return F.aggregate(
                starts,
                none,
                lambda a, at: F.struct((at + WINDOW).alias("end"), (a["words"] + F.least(F.lit(WINDOW), at + WINDOW - a["end"])).alias("words")),
                lambda a: a["words"],
            )

        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bind(F.array_sort(placed), repeats))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(bind(hashed, lambda h: bind(windows(h), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of each text; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    counts = bind(
        F.array_remove(F.split(text, BLANKS_PATTERN), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicates = bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    # Generated rather than projected: a filter on a count stays above the
    # generator, so the optimizer cannot compute the counts a second time.
    return (
        docs.select("*", F.explode(F.array(counts)).alias("_counts"))
        .withColumns({"n_symbols": symbols.cast("long"), "n_dup_lines": duplicates.cast("long")})
        .withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
        .drop("_counts")
    )


def normalised(line: Column) -> Column:
    """Case, digits, punctuation and spacing do not tell lines apart."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(plain, r"\p{N}", "0"))


def frequent_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """Host and hash of the lines that more than ``max_documents`` different
    documents of one host hold.  ``lines`` has ``host`` and ``hashes``, a
    document's line hashes."""
    # The digest comes first: beside the lines it would be computed for each of them.
    named = lines.select("host", "hashes", F.xxhash64(F.array_sort("hashes")).alias("document"))
    held = named.select("host", "document", F.explode("hashes").alias("line"))
    return (
        held.groupBy("host", "line", "document")
        .count()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > max_documents)
        .select("host", "line")
    )


def may_be_among(docs: DataFrame, rows: DataFrame, bits: int = MAP_BITS) -> DataFrame:
    """Add ``_among`` to ``docs``: false only where no row of ``rows`` has the same
    ``_row``, a hash.  ``rows`` are sent as a map of ``bits`` bits, so no document is
    shuffled for it; true may be wrong where two hashes share a bit."""
    place = F.pmod("_row", F.lit(bits)) + 1
    bitmap = rows.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    placed = docs.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "_bucket", "left")
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    # Bit 0 is the lowest of its byte.
    found = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), at % 8 + 1)) != 0
    return placed.withColumn("_among", F.coalesce(found, F.lit(False))).drop("_bucket", "_bits")


def quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_documents: int = 50,
    max_removed_percent: int = 80,
) -> DataFrame:
    """Apply the rules to ``docs`` (``doc_id``, ``text`` and the host column).

    Adds the text statistics, ``base_failed`` (too few words, or too many in
    repeated windows), ``n_removed`` (words in boilerplate lines), ``kept`` and
    ``clean_text``, the text without those lines; columns with these names are
    replaced.  A document is kept unless the base rules fail or more than
    ``max_removed_percent`` of its words are boilerplate.  Of the latter, one stays
    with all its text for each line that no other document would keep.  NULL and empty texts
    have no words and fail.  A NULL host is a host of its own.  Equal rows get
    equal results.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_removed", "kept", "clean_text"]
    docs = docs.drop(*added).withColumn("_row", F.xxhash64("doc_id", host, "text"))
    split = F.split("text", "\n")
    count = lambda line: F.size(F.array_remove(F.split(line, BLANKS_PATTERN), ""))
    lines = docs.select(
        "_row",
        F.col(host).alias("host"),
        F.transform(split, lambda line, at: F.struct(at.alias("at"), F.xxhash64(normalised(line)).alias("line"), count(line).alias("words"))).alias("lines"),
    ).withColumn("lines", F.filter("lines", lambda line: line["words"] > 0))
    lines = lines.withColumn("total", F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["words"]))
    frequent = frequent_lines(lines.select("host", F.array_distinct("lines.line").alias("hashes")), max_documents)
    removed = (
        lines.select("_row", "host", "total", F.inline("lines"))
        .join(frequent.select(F.col("host").alias("_host"), F.col("line").alias("_line")), (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")))
        .groupBy("_row", "host", "total")
        .agg(F.collect_set(F.struct("at", "words", "line")).alias("_removed"))  # a set, as equal rows share it
        .withColumn("n_removed", F.aggregate("_removed", F.lit(0).cast("long"), lambda n, line: n + line["words"]))
        .withColumn("depleted", F.col("n_removed") * 100 > F.col("total") * max_removed_percent)
    )
    removed = Warehouse.for_run(docs.sparkSession, "lines").stage(removed, "removed")
    holders = removed.where(F.col("total") >= min_words).select("_row", "host", "depleted", F.explode(F.array_distinct("_removed.line")).alias("line"))
    lost = holders.groupBy("host", "line").agg(F.min("depleted").alias("lost"), F.min("_row").alias("_row")).where("lost")
    spared = lost.select("_row").distinct().withColumn("spared", F.lit(True))
    removed = removed.select("_row", F.col("_removed.at").alias("_removed"), "n_removed", "depleted").join(spared, "_row", "left")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    others = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed")
    left = F.array_join(bind(split, lambda lines: F.transform(others(lines), lambda at: lines[at])), "\n")
    whole = F.col("_removed").isNull() | F.col("spared").isNotNull()
    # Most documents hold no boilerplate; their texts are not shuffled to find that out.
    marked = may_be_among(docs, removed)
    held = text_statistics(marked.where("_among")).join(removed, "_row", "left")
    clean = text_statistics(marked.where("not _among"))
    clean = clean.withColumns({c.name: F.lit(None).cast(c.dataType) for c in removed.schema if c.name != "_row"})
    return (
        held.unionByName(clean)
        .withColumn("base_failed", failed)
        .withColumn("n_removed", F.coalesce("n_removed", F.lit(0)))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce(~F.col("depleted"), F.lit(True)) | F.col("spared").isNotNull()))
        .withColumn("clean_text", F.when(whole, F.col("text")).otherwise(left))
        .drop("_row", "_among", "_removed", "depleted", "spared")
    )
