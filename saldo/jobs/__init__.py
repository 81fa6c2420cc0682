"""Runnable jobs: each reads the warehouse's source tables from a folder,
runs a plan, performs its writes and returns the resulting rows.

Every job takes ``(spark, source_dir)`` plus keyword parameters with the
defaults of the quarter the warehouse covers, and an optional
:class:`~saldo.operators.storage.Warehouse` to write into (a fresh one below
the session's shared root when omitted).
"""
