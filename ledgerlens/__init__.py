"""Ledger audit on Spark.

Loads mobile-money transactions into typed bronze, cleaned silver and
per-account gold tables, answers profile and recent-activity lookups for
single accounts or whole call logs, screens and redacts chat text, and
replays the lookup service's rate limiter and circuit breaker over call
logs, in batch or with Structured Streaming.

Every operator is a function from DataFrames (or Columns) to a DataFrame
(or Column); jobs in :mod:`ledgerlens.jobs` wire operators to tables.
"""

__version__ = "0.1.0"
