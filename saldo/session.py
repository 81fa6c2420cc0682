"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results or make the plans scale; all can be set on a
# running session.
SESSION_SETTINGS = {
    # cp1251 / cp1252 feeds need Java's full charset list.
    "spark.sql.legacy.javaCharsets": "true",
    # A byte that a feed's charset lacks becomes U+FFFD instead of failing the job.
    "spark.sql.legacy.codingErrorAction": "true",
    # Runtime re-planning: coalesces small shuffles, converts joins whose
    # measured side is small into broadcasts and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Run-log timestamps carry no zone.
    "spark.sql.session.timeZone": "UTC",
}

# Money tables pack some 100,000 rows into a megabyte and grow twentyfold when a task
# sorts or groups them.  With these sizes a task's memory does not depend on how
# large the tables and their files are; small shuffles are still merged.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Parts that a shuffle starts with for each such piece of the money tables: postings
# grow up to threefold when they are split into legs and converted.
PARTS_PER_SPLIT = 4


def shuffle_parts(spark: SparkSession, size: int) -> int:
    """Parts for shuffles of ``size`` bytes of money tables.  Adaptive execution merges
    small parts but never divides them, so their number must grow with the tables."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * (size >> 23))


def configure(spark: SparkSession, settings: dict[str, str] = SESSION_SETTINGS) -> SparkSession:
    """Apply the settings the library needs to an existing session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, staged results and streaming
    checkpoints: ``spark.checkpoint.dir``, or the SQL warehouse without it.
    On a cluster either must name shared storage."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
