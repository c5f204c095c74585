"""Bronze to silver to gold on hand-sized ledgers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_parts, finish_mean
from ledgerlens.operators import cleaning, ledger_stats, profiles
from ledgerlens.sources import landing
from tests.helpers import EDGE_CSV, bronze_df, lines_df

AS_OF = "2024-04-01T00:00:00Z"


def edge_bronze(spark):
    return landing.parse_bronze(lines_df(spark, EDGE_CSV))


def test_edge_ledger_counts(spark):
    bronze = edge_bronze(spark)
    assert bronze.count() == 11
    assert cleaning.integrity_filter(cleaning.standardize_columns(bronze)).count() == 7
    assert cleaning.silver_transform(bronze, AS_OF).count() == 6


def test_edge_ledger_gold(spark):
    gold = profiles.risk_profiles(cleaning.silver_transform(edge_bronze(spark), AS_OF))
    got = {r.account_id: r for r in profiles.ledger_severity(gold).collect()}
    g = {r.account_id: r for r in gold.collect()}
    assert set(g) == {"C10001", "C10002", "C10003", "C10004", "C10005"}
    assert (g["C10001"].total_transactions, g["C10001"].total_volume_moved, g["C10001"].avg_tx_size) == (2, 150.25, 75.13)
    assert g["C10001"].high_risk_tx_count == 1 and g["C10001"].total_discrepancy_amount == 0.0
    assert (g["C10002"].total_discrepancy_amount, g["C10002"].has_prior_system_flags) == (500.0, 1)
    assert g["C10003"].total_discrepancy_amount == 400.0
    assert g["C10004"].total_discrepancy_amount is None and g["C10004"].has_prior_system_flags is None
    assert g["C10005"].total_volume_moved == 0.1 and g["C10005"].total_discrepancy_amount == 0.0
    assert {k: v.severity for k, v in got.items()} == {
        "C10001": "CLEAR",
        "C10002": "SEVERE",
        "C10003": "SEVERE",
        "C10004": "UNKNOWN",
        "C10005": "CLEAR",
    }


def test_survivor_keeps_system_flag(spark):
    rows = [
        (1, "PAYMENT", 100.0, "C10001", 500.0, 400.0, "M20001", 0.0, 0.0, 0, 0),
        (1, "PAYMENT", 100.0, "C10001", 500.0, 400.0, "M20001", 0.0, 0.0, 0, 1),
        (1, "PAYMENT", 100.0, "C10001", 100.0, 0.0, "M20001", 0.0, 0.0, 0, 0),
    ]
    silver = cleaning.silver_transform(bronze_df(spark, rows), AS_OF).collect()
    assert len(silver) == 1 and silver[0].is_system_flagged == 1 and silver[0].old_balance_orig == 500.0
    # Among equal flags the lowest balances win.
    silver = cleaning.silver_transform(bronze_df(spark, [rows[0], rows[2]]), AS_OF).collect()
    assert silver[0].old_balance_orig == 100.0


def test_nan_amounts_pass_and_group_together(spark):
    nan = float("nan")
    rows = [
        (1, "TRANSFER", nan, "C1", 10.0, 0.0, "C2", 0.0, 0.0, 0, 0),
        (1, "TRANSFER", nan, "C1", 10.0, 0.0, "C2", 0.0, 0.0, 0, 0),
        (2, "TRANSFER", 5.0, "C1", 10.0, 5.0, "C2", 0.0, 0.0, 0, 0),
        (3, "TRANSFER", float("inf"), "C3", 10.0, 5.0, "C2", 0.0, 0.0, 0, 0),
    ]
    silver = cleaning.silver_transform(bronze_df(spark, rows), AS_OF)
    assert silver.count() == 3
    g = {r.account_id: r for r in profiles.risk_profiles(silver).collect()}
    assert math.isnan(g["C1"].total_volume_moved) and g["C1"].total_transactions == 2
    assert g["C3"].total_volume_moved == float("inf")
    sev = {r.account_id: r.severity for r in profiles.ledger_severity(profiles.risk_profiles(silver)).collect()}
    assert sev["C1"] == "SEVERE"


def test_half_up_rounding_of_means(spark):
    # 0.005 and 0.01: mean 0.0075 -> 0.01; 1.005 alone stays 1.01 (half-up on the decimal value).
    rows = [
        (1, "PAYMENT", 0.005, "C1", 1.0, 0.995, "M1", 0.0, 0.0, 0, 0),
        (2, "PAYMENT", 0.01, "C1", 1.0, 0.99, "M1", 0.0, 0.0, 0, 0),
        (3, "PAYMENT", 1.005, "C2", 2.0, 0.995, "M1", 0.0, 0.0, 0, 0),
    ]
    g = {r.account_id: r for r in profiles.risk_profiles(cleaning.silver_transform(bronze_df(spark, rows), AS_OF)).collect()}
    assert g["C1"].avg_tx_size == 0.01 and g["C1"].total_volume_moved == 0.02
    assert g["C2"].avg_tx_size == 1.01 and g["C2"].total_volume_moved == 1.01


def test_integrity_rejects_reasons(spark):
    rejects = {r.step: r.reason for r in cleaning.integrity_rejects(edge_bronze(spark)).collect()}
    assert rejects == {6: "amount_negative", 7: "amount_null", 8: "originator_missing", 9: "beneficiary_missing"}


def test_duplicate_groups(spark):
    rows = [
        (1, "PAYMENT", 100.0, "C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 0),
        (1, " payment ", 100.0, " C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 0),
        (2, "PAYMENT", 100.0, "C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 0),
        (2, "PAYMENT", 100.0, "C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 1),
        (3, "PAYMENT", 100.0, "C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 0),
    ]
    got = {r.step: (r.n_rows, r.n_variants, r.flag_conflict) for r in cleaning.duplicate_groups(bronze_df(spark, rows)).collect()}
    assert got == {1: (2, 1, False), 2: (2, 2, True)}


def test_gold_parts_merge_equals_gold(spark, small_dir):
    silver = cleaning.silver_transform(spark.read.parquet(f"{small_dir}/ledger_raw.parquet"), AS_OF)
    silver = silver.withColumn("day", F.floor((F.col("step") - 1) / 24))
    direct = profiles.risk_profiles(silver)
    merged = profiles.profiles_from_parts(profiles.profile_parts(silver, "day"))
    assert direct.exceptAll(merged).isEmpty() and merged.exceptAll(direct).isEmpty()


def test_velocity_window(spark):
    rows = [(s, "PAYMENT", 1.0 + i, "C1", 5.0, 4.0, "M1", 0.0, 0.0, 0, 0) for i, s in enumerate([1, 5, 24, 25, 48, 100])]
    v = ledger_stats.account_velocity(cleaning.silver_transform(bronze_df(spark, rows), AS_OF)).collect()[0]
    assert (v.max_tx_24, v.window_start, v.n_active_steps) == (3, 1, 6)


def test_discrepancy_source_tie_goes_to_latest(spark):
    rows = [
        (5, "TRANSFER", 10.0, "C1", 100.0, 100.0, "C2", 0.0, 0.0, 0, 0),
        (7, "TRANSFER", 10.0, "C1", 100.0, 100.0, "C3", 0.0, 0.0, 0, 0),
        (9, "TRANSFER", 1.0, "C1", 100.0, 99.0, "C3", 0.0, 0.0, 0, 0),
    ]
    r = ledger_stats.discrepancy_sources(cleaning.silver_transform(bronze_df(spark, rows), AS_OF)).collect()[0]
    assert (r.step, r.beneficiary_id, r.orig_balance_discrepancy) == (7, "C3", 10.0)
    assert abs(r.share - 0.5) < 1e-12


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/ledger_raw.parquet")
    a = profiles.risk_profiles(cleaning.silver_transform(raw, AS_OF))
    b = profiles.risk_profiles(cleaning.silver_transform(raw.repartition(13), AS_OF))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_means_of_very_large_amounts(spark):
    for amounts, mean in [([1e17], 1e17), ([1e18, 1e18, 1e18], 1e18), ([1e27], 1e27), ([0.01, 0.02], 0.02), ([1.0, 1.0, 2.0], 1.33)]:
        parts = spark.createDataFrame([(a,) for a in amounts], "x double").agg(*exact_parts(F.col("x"), "m"))
        assert parts.select(finish_mean("m")).first()[0] == mean
