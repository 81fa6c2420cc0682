"""From raw documents to token files, in stages that each write their result.

A stage takes the session, the documents that its predecessor kept and the
folder of source tables, and returns the documents to go on with; the last one
returns where each document lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.decontamination import find_benchmark_text
from saldo.llm.jobs import tokenizer_path
from saldo.llm.line_quality import quality_rules
from saldo.llm.mixing import mix_sources, repeat_rows
from saldo.llm.near_dedup import keep_one_of_each
from saldo.llm.token_files import read_tokens, write_tokens
from saldo.operators.storage import Warehouse

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines."""
    good = quality_rules(docs).where("kept").withColumn("text", F.col("clean_text"))
    return good.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs).select(COLUMNS)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_benchmark_text(docs, items).where("not contaminated").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights."""
    return repeat_rows(mix_sources(docs)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files."""
    out = Warehouse.for_run(spark, "corpus").root
    return read_tokens(write_tokens(docs, tokenizer_path(), end=2, folder=out), out)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_different),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    store = Warehouse.for_run(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store.stage(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
