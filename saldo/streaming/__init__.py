"""Incremental jobs on Structured Streaming: feed files and postings as they
arrive, applied in micro-batches with ``foreachBatch`` and restartable from
their checkpoints."""
