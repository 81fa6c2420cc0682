"""Generic table operators: interval joins, merges, deduplication, writes."""
