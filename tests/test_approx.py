"""Approximate aggregates held to their error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import approx
from ledgerlens.operators.calls import account_key, unique_calls
from ledgerlens.operators.cleaning import silver_transform


def _silver(spark, small_dir):
    return silver_transform(spark.read.parquet(f"{small_dir}/ledger_raw.parquet"), None)


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    silver = _silver(spark, small_dir)
    est = {r.tx_type: r for r in approx.approx_amount_quantiles(silver).collect()}
    rows = silver.filter(F.col("tx_type").isNotNull() & ~F.isnan("amount") & (F.abs("amount") != float("inf")))
    for tx_type, r in est.items():
        values = sorted(x.amount for x in rows.filter(F.col("tx_type") == tx_type).select("amount").collect())
        n = len(values)
        assert r.n_tx == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v) / n
            at_or_below = sum(1 for x in values if x <= v) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_daily_senders_within_two_percent(spark, small_dir):
    silver = _silver(spark, small_dir)
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("int")
    exact = {r.day: r.n for r in silver.filter(F.col("step").isNotNull()).groupBy(day.alias("day")).agg(F.count_distinct("originator_id").alias("n")).collect()}
    for r in approx.approx_daily_active_senders(silver).collect():
        assert abs(r.est_senders - exact[r.day]) <= 0.02 * exact[r.day]


def test_counterparties_within_five_percent(spark, small_dir):
    silver = _silver(spark, small_dir)
    exact = {r.originator_id: r.n for r in silver.groupBy("originator_id").agg(F.count_distinct("beneficiary_id").alias("n")).collect()}
    for r in approx.approx_distinct_counterparties(silver).collect():
        assert abs(r.est_beneficiaries - exact[r.account_id]) <= 0.05 * exact[r.account_id]


def test_heavy_callers_thresholds(spark, small_dir):
    calls = unique_calls(spark.read.parquet(f"{small_dir}/lookup_calls.parquet"))
    keyed = calls.select(account_key(F.col("account_id")).alias("k"))
    counts = {r.k: r.n for r in keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.account_key: r.est_calls for r in approx.heavy_keys(keyed, "k", 0.01, out_key="account_key").collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())
