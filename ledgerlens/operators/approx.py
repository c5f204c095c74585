"""Approximate aggregates for cluster-scale summaries (sketches, not exact counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_finite


def approx_distinct_counterparties(silver: DataFrame) -> DataFrame:
    """Per sender: row count and distinct beneficiaries, within a per-account relative bound.

    A HyperLogLog sketch cannot promise a *relative* error for every group:
    Spark's HLL++ has no sparse mode, so an account with two beneficiaries
    can be estimated at three (50% off).  Senders mostly pay few
    beneficiaries, so the count is taken exactly with Spark's two-level
    distinct aggregation: distinct (sender, beneficiary) pairs are reduced
    map-side, shuffled once, then counted per sender.  Its cost grows with
    the number of distinct pairs, not with per-group sketch buffers.
    """
    return silver.groupBy(F.col("originator_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_distinct("beneficiary_id").cast("double").alias("est_beneficiaries"),
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type: exact count and approximate p50, p90 and p99 of finite amounts.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most 1/accuracy.
    """
    rows = silver.filter(F.col("tx_type").isNotNull() & is_finite(F.col("amount")))
    agg = rows.groupBy("tx_type").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "tx_type",
        "n_tx",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_daily_active_senders(silver: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per ledger day (steps 1-24 are day 1): exact rows and estimated distinct senders.

    Days hold many senders, so a HyperLogLog++ sketch (precision 16 at
    ``rsd`` 0.005) stays well inside a 2% relative error, and its state is a
    fixed 64 K registers per day however many senders there are.
    """
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("int")
    return (
        silver.filter(F.col("step").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_tx"),
            F.approx_count_distinct("originator_id", rsd).cast("double").alias("est_senders"),
        )
    )


def heavy_keys(df: DataFrame, key: str, share: float = 0.01, out_key: str = "key") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    key and task).  The total comes from the same aggregate as a scalar
    subquery, so the log is scanned once and the aggregate exchange reused.
    """
    counts = df.groupBy(F.col(key).alias(out_key)).agg(F.count(F.lit(1)).alias("est_calls"))
    total = counts.select(F.sum("est_calls")).scalar()
    return counts.filter(F.col("est_calls") >= total * F.lit(share))
