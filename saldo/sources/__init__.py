"""Readers: stored tables and delivered feed files."""
