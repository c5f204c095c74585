"""Profile history, very large amounts, and fraud scores."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.jobs import ledger, screening
from ledgerlens.operators import fraud
from ledgerlens.operators.cleaning import silver_transform
from ledgerlens.operators.profiles import profile_history, risk_profiles, step_day
from tests.helpers import bronze_df


def equal(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_very_large_amounts_have_exact_sums_and_means(spark):
    sent = {"C10001": [9e31, 9e31], "C10002": [5e20, 0.01], "C10003": [1e20, 1e20, 0.02], "C10004": [9e31], "C10005": [1e32, 1.0]}
    rows = [(i, "DEBIT", x, a, x, 0.0, "M20001", None, None, 0, 0) for a, own in sent.items() for i, x in enumerate(own)]
    got = {r.account_id: (r.total_volume_moved, r.avg_tx_size) for r in risk_profiles(silver_transform(bronze_df(spark, rows))).collect()}
    assert got == {a: (math.fsum(own), math.fsum(own) / len(own)) for a, own in sent.items()}


def test_history_ends_with_the_current_profiles(spark, small_dir):
    silver = ledger.silver(spark, small_dir).filter("step is not null").persist()
    history = profile_history(silver).persist()
    gold = risk_profiles(silver)
    assert equal(history.filter("valid_to is null").select(*gold.columns), gold)
    day = 12  # as it stood then
    then = history.filter(f"valid_from <= {day} and coalesce(valid_to, 99) >= {day}")
    assert equal(then.select(*gold.columns), risk_profiles(silver.filter(step_day(F.col("step")) <= day)))


def area_under_curve(rows):
    ranked = sorted(rows, key=lambda r: r[0])
    places, i = [0.0] * len(ranked), 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        places[i:j] = [(i + j + 1) / 2] * (j - i)
        i = j
    n = sum(label for _, label in ranked)
    return (sum(p for p, (_, label) in zip(places, ranked, strict=True) if label) - n * (n + 1) / 2) / n / (len(ranked) - n)


def test_fraud_scores_rank_later_fraud_first(spark, small_dir):
    silver = ledger.silver(spark, small_dir)
    scores = screening.fraud_risk_scores(spark, small_dir).persist()
    assert scores.count() == silver.filter("step > 496").count()
    assert scores.filter("p_fraud is null or isnan(p_fraud) or p_fraud < 0 or p_fraud > 1").isEmpty()
    labels = silver.filter("is_actual_fraud is not null").select("step", "originator_id", "beneficiary_id", "amount", "tx_type", "is_actual_fraud")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in labels.columns[:-1]]
    rows = scores.alias("a").join(labels.alias("b"), same).select("p_fraud", "is_actual_fraud").collect()
    assert area_under_curve([(p, label != 0) for p, label in rows]) > 0.75
    assert equal(scores, screening.fraud_risk_scores(spark, small_dir))


def test_later_labels_are_never_read(spark, tiny_dir):
    silver = ledger.silver(spark, tiny_dir).persist()
    hidden = silver.withColumn("is_actual_fraud", F.when(F.col("step") <= 496, F.col("is_actual_fraud")))
    assert equal(fraud.score(fraud.learn(silver), silver), fraud.score(fraud.learn(hidden), hidden))
    assert {r.p_fraud for r in fraud.score(fraud.learn(silver.filter("step > 496")), silver).collect()} == {0.5}


def test_fraud_features_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(balance):
        seen.add(1)
        return balance

    # Ledger rows made up for the test; every fifth is labelled as fraud.
    rows = [(i, "TRANSFER", 10.0 + i, f"C1000{i % 7}", 50.0 + i, 40.0, "C20001", 0.0, 0.0, int(i % 5 == 0), 0) for i in range(60)]
    silver = silver_transform(bronze_df(spark, rows)).localCheckpoint()
    watched = silver.withColumn("old_balance_orig", F.udf(noted, "double").asNondeterministic()("old_balance_orig"))
    assert fraud.learn(watched) is not None
    assert seen.value == 60
