"""saldo: a PySpark library for a bank's accounting warehouse.

It loads delivered CSV feeds into typed detail tables, computes daily account
turnover and running balances with date-effective currency conversion, rolls
them up into the monthly Form 101 ledger report, builds the loan-holiday and
account-balance marts, and finds and repairs data-quality problems.

Every computation is a DataFrame plan built from Spark's own functions, so
Catalyst prunes columns, pushes date filters into the Parquet scans and picks
the join strategies.  Writes are kept separate from the plans (see
:mod:`saldo.operators.storage`).
"""

__version__ = "0.1.0"
