"""Runnable jobs: each reads the stored corpus, applies one operator with its
production settings and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import (
    clusters,
    decontamination,
    disclosure,
    language,
    line_quality,
    mixing,
    near_dedup,
    near_vectors,
    secrets,
    substring_dedup,
    token_files,
)
from saldo.operators.storage import Warehouse


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that
    stand elsewhere too."""
    cut = substring_dedup.remove_repeats(table(spark, folder, "documents"), phrase=35, keep=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return line_quality.quality_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed"
    )


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and return where each document lies."""
    out = Warehouse.for_run(spark, "tokens").root
    shards = token_files.write_tokens(table(spark, folder, "documents"), tokenizer_path(), end=2, folder=out)
    return token_files.read_tokens(shards, out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), width=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where(F.coalesce(~F.col("held_out"), F.lit(False))))
    return language.identify(docs, model, keep=["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def of_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def joined(spans: Column) -> Column:
    """Spans as kind:begin:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document the number of spans of each kind, a digest of those spans,
    and all spans, whatever their kind."""
    counts = [F.size(of_kind("spans", kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(joined(of_kind("spans", *kinds)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def disclosed_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or terms that disclose it."""
    return span_report(disclosure.find_personal_data(table(spark, folder, "documents"), keep=["doc_id"]), disclosure.KINDS[:4])


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    return span_report(secrets.find_secrets(table(spark, folder, "documents"), keep=["doc_id"]), secrets.KINDS[:3])


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal vectors that each vector belongs to."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), least=0.95)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster out of 8, with a digest of the cluster's centroid."""
    rows = clusters.cluster_vectors(table(spark, folder, "embeddings"), clusters=8, rounds=10, size=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
