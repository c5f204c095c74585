"""Ledger jobs: bronze to silver to gold, and the analytics read from them."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.keyed_hash import hmac_sha256
from ledgerlens.operators import approx, cleaning, ledger_stats, profiles
from ledgerlens.session import read_table
from ledgerlens.sources.tables import table_scan, write_and_read

# Ingest time stamped on silver rows by the jobs, so reruns give equal rows.
DEFAULT_AS_OF = "2024-04-01T00:00:00Z"
NAMESPACE = "ledger_audit"

# Session setting that holds the secret of exported pseudonyms.
EXPORT_SECRET = "spark.ledgerlens.exportSecret"


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed raw ledger, as bronze."""
    return read_table(spark, data_dir, "ledger_raw")


def silver(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Silver rows: the catalog table ``table``, or derived from the raw ledger (lazy, not written)."""
    return table_scan(spark, table) if table else cleaning.silver_transform(bronze(spark, data_dir), as_of)


def gold(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Gold profiles: the catalog table ``table``, or derived from the raw ledger (lazy, not written)."""
    return table_scan(spark, table) if table else profiles.risk_profiles(silver(spark, data_dir))


def silver_transform(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, namespace=NAMESPACE) -> DataFrame:
    """Clean, filter, enrich and deduplicate bronze into the silver table."""
    return write_and_read(silver(spark, data_dir, as_of), namespace, "ledger_silver")


def gold_aggregate(spark: SparkSession, data_dir: str, namespace=NAMESPACE) -> DataFrame:
    """Aggregate silver into one risk profile per sender and write the gold table."""
    return write_and_read(gold(spark, data_dir), namespace, "ledger_gold")


def integrity_rejects(spark: SparkSession, data_dir: str, namespace=NAMESPACE) -> DataFrame:
    """Bronze rows the integrity filter drops, written as a quarantine table."""
    return write_and_read(
        cleaning.integrity_rejects(bronze(spark, data_dir)), namespace, "ledger_quarantine"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup-key groups with more than one filtered row."""
    return cleaning.duplicate_groups(bronze(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts reconciling bronze, rejects, duplicates, silver and gold.

    The three layers are tagged and unioned, then counted by one global
    aggregate, so the whole reconciliation is a single job.
    """
    b = bronze(spark, data_dir)
    s = cleaning.silver_transform(b, DEFAULT_AS_OF)
    g = profiles.risk_profiles(s)
    zero = F.lit(0).cast("long")
    tagged_bronze = b.select(
        F.lit(1).cast("long").alias("b"),
        F.when(cleaning.reject_reason(b).isNotNull(), 1).otherwise(0).cast("long").alias("r"),
        zero.alias("s"),
        zero.alias("g"),
        zero.alias("gt"),
    )
    tagged_silver = s.select(zero.alias("b"), zero.alias("r"), F.lit(1).cast("long").alias("s"), zero.alias("g"), zero.alias("gt"))
    tagged_gold = g.select(
        zero.alias("b"), zero.alias("r"), zero.alias("s"), F.lit(1).cast("long").alias("g"),
        F.col("total_transactions").cast("long").alias("gt"),
    )
    t = tagged_bronze.unionByName(tagged_silver).unionByName(tagged_gold)
    agg = t.agg(
        F.coalesce(F.sum("b"), zero).alias("bronze_rows"),
        F.coalesce(F.sum("r"), zero).alias("rejected_rows"),
        F.coalesce(F.sum("s"), zero).alias("silver_rows"),
        F.coalesce(F.sum("g"), zero).alias("gold_accounts"),
        F.coalesce(F.sum("gt"), zero).alias("gold_transactions"),
    )
    return agg.select(
        "bronze_rows",
        "rejected_rows",
        (F.col("bronze_rows") - F.col("rejected_rows") - F.col("silver_rows")).alias("duplicates_removed"),
        "silver_rows",
        "gold_accounts",
        "gold_transactions",
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's risk profile as it stood at the end of each ledger day."""
    return profiles.profile_history(silver(spark, data_dir))


def pseudonymous_ledger_export(spark: SparkSession, data_dir: str, secret: str | None = None, namespace=NAMESPACE) -> DataFrame:
    """The silver ledger for outside analysts, with a keyed hash in place of every account id, written as a table.

    Equal ids get equal pseudonyms in both columns, so joins and groups still
    work.  The secret comes from the session's ``spark.ledgerlens.exportSecret`` if none is
    given; where that is unset too, a random one is made and set there for the rest of the session.
    """
    secret = secret or spark.conf.get(EXPORT_SECRET, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(EXPORT_SECRET, secret)
    names = {"originator_id": "sender", "beneficiary_id": "receiver"}
    rows = silver(spark, data_dir).drop("ingested_at")
    columns = [hmac_sha256(secret, F.col(c)).alias(names[c]) if c in names else F.col(c) for c in rows.columns]
    return write_and_read(rows.select(*columns), namespace, "ledger_export")


def ledger_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every gold profile SEVERE, CLEAR or UNKNOWN."""
    return profiles.ledger_severity(gold(spark, data_dir))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and discrepancy per severity grade."""
    return profiles.severity_counts(gold(spark, data_dir))


def top_discrepancy_accounts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The accounts with the largest discrepancy, ranked for review."""
    return profiles.top_discrepancy_accounts(gold(spark, data_dir), k)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain-language finding per gold account."""
    return profiles.audit_summary(gold(spark, data_dir))


def hourly_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step ledger totals."""
    return ledger_stats.hourly_ledger_totals(silver(spark, data_dir))


def counterparty_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender-to-beneficiary edges of silver."""
    return ledger_stats.counterparty_edges(silver(spark, data_dir))


def beneficiary_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every beneficiary from the receiving side."""
    return ledger_stats.beneficiary_profiles(silver(spark, data_dir))


def flag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """System flag against fraud label per transaction type."""
    return ledger_stats.flag_confusion(silver(spark, data_dir))


def discrepancy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest single discrepancy row per account."""
    return ledger_stats.discrepancy_sources(silver(spark, data_dir))


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most transactions per sender within any 24 consecutive steps."""
    return ledger_stats.account_velocity(silver(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct beneficiaries per sender."""
    return approx.approx_distinct_counterparties(silver(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per transaction type."""
    return approx.approx_amount_quantiles(silver(spark, data_dir))


def approx_daily_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per ledger day."""
    return approx.approx_daily_active_senders(silver(spark, data_dir))
