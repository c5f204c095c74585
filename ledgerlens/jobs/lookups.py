"""Lookup jobs: single-account lookups and whole call logs answered against gold and silver.

``silver_table`` and ``gold_table`` name the catalog tables to answer from, such
as ``ledger_audit.ledger_gold``.  What is not named is derived from the raw ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.limits import clamp_limit
from ledgerlens.jobs.ledger import gold, silver
from ledgerlens.operators import lookups
from ledgerlens.session import read_table

HOT_ACCOUNT = "C2038461197"


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup call log."""
    return read_table(spark, data_dir, "lookup_calls")


def profile_lookup(
    spark: SparkSession, data_dir: str, account_id=HOT_ACCOUNT, gold_table: str | None = None
) -> DataFrame:
    """One account's gold profile, matched exactly."""
    return lookups.profile_lookup(gold(spark, data_dir, gold_table), account_id)


def recent_transactions(
    spark: SparkSession, data_dir: str, account_id=HOT_ACCOUNT, limit=10, silver_table: str | None = None
) -> DataFrame:
    """One account's latest outgoing silver rows."""
    return lookups.recent_transactions(silver(spark, data_dir, table=silver_table), account_id, limit)


def clamp_limit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective row count of every recent-transactions call, or invalid."""
    c = lookups.unique_calls(calls(spark, data_dir)).filter(F.col("tool") == lookups.RECENT_TOOL)
    limit = clamp_limit(F.col("row_limit"))
    return c.select("call_id", "row_limit", limit.alias("effective_limit"), limit.isNotNull().alias("valid"))


def profile_lookup_batch(spark: SparkSession, data_dir: str, gold_table: str | None = None) -> DataFrame:
    """Every risk-profile call answered with a profile or NOT_FOUND."""
    return lookups.profile_lookup_batch(calls(spark, data_dir), gold(spark, data_dir, gold_table))


def recent_transactions_batch(spark: SparkSession, data_dir: str, silver_table: str | None = None) -> DataFrame:
    """Every recent-transactions call answered with its own number of rows."""
    return lookups.recent_transactions_batch(calls(spark, data_dir), silver(spark, data_dir, table=silver_table))


def lookup_status(spark: SparkSession, data_dir: str, gold_table: str | None = None) -> DataFrame:
    """Status, message and row count of every call."""
    return lookups.lookup_status(calls(spark, data_dir), gold(spark, data_dir, gold_table))


def lookup_json_responses(
    spark: SparkSession, data_dir: str, silver_table: str | None = None, gold_table: str | None = None
) -> DataFrame:
    """The JSON answer of every call."""
    return lookups.lookup_json_responses(
        calls(spark, data_dir), silver(spark, data_dir, table=silver_table), gold(spark, data_dir, gold_table)
    )


def hot_lookup_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 account arguments looked up most often."""
    return lookups.hot_lookup_accounts(calls(spark, data_dir), k)
