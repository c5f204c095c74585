"""Single and batch lookups, limits, statuses and JSON answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.limits import clamp_limit
from ledgerlens.operators import lookups
from ledgerlens.operators.cleaning import silver_transform
from ledgerlens.operators.profiles import risk_profiles
from ledgerlens.sources import landing
from tests.helpers import EDGE_CSV, calls_df, lines_df


@pytest.fixture(scope="module")
def edge(spark):
    silver = silver_transform(landing.parse_bronze(lines_df(spark, EDGE_CSV)), None)
    return silver, risk_profiles(silver)


def test_clamp_limit_cases(spark):
    texts = [None, "3", "-2", "500", "0", " 5 ", "+7", "ten", "3.7", "", "1 0", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(clamp_limit(F.col("t")).alias("n")).collect()]
    assert got == [10, 3, 2, 50, 0, 5, 7, None, None, None, None, 50]


def test_profile_lookup_is_exact(spark, edge):
    _, gold = edge
    assert lookups.profile_lookup(gold, "C10001").count() == 1
    for miss in ["C20002", "c10001", " C10001", "x' OR '1'='1", None]:
        assert lookups.profile_lookup(gold, miss).count() == 0


def test_recent_transactions_order_and_limit(spark, edge):
    silver, _ = edge
    rows = lookups.recent_transactions(silver, "C10001", 10).collect()
    assert [(r.rank, r.step) for r in rows] == [(1, 2), (2, 1)]
    assert lookups.recent_transactions(silver, "C10001", "-1").count() == 1
    assert lookups.recent_transactions(silver, "C10001", 0).count() == 0


def test_batch_equals_single(spark, small_dir):
    silver = silver_transform(spark.read.parquet(f"{small_dir}/ledger_raw.parquet"), None)
    calls = spark.read.parquet(f"{small_dir}/lookup_calls.parquet")
    batch = lookups.recent_transactions_batch(calls, silver)
    sample = (
        lookups.with_effective_limit(lookups.unique_calls(calls))
        .filter(F.col("effective_limit") > 0)
        .orderBy("call_id")
        .limit(5)
        .collect()
    )
    for c in sample:
        single = [tuple(r) for r in lookups.recent_transactions(silver, c.account_id, c.row_limit).collect()]
        mine = [tuple(r)[1:] for r in batch.filter(F.col("call_id") == c.call_id).orderBy("rank").collect()]
        assert single == mine


def test_status_messages_and_json(spark, edge):
    silver, gold = edge
    rows = [(1, 0, "s", "C10001", True), (2, 1, "s", None, True), (3, 2, "s", "C10001", True, "recent_transactions", "0"),
            (4, 3, "s", "C10001", True, "recent_transactions", "x"), (5, 4, "s", "C10001", True, "recent_transactions", None)]
    calls = calls_df(spark, rows)
    st = {r.call_id: (r.status, r.message, r.n_rows) for r in lookups.lookup_status(calls, gold).collect()}
    assert st[1] == ("OK", None, 1)
    assert st[2] == ("NOT_FOUND", "No risk profile found for account None.", 0)
    assert st[3] == ("NOT_FOUND", "No recent transactions found for account C10001.", 0)
    assert st[4] == ("INVALID_INPUT", "Invalid limit parameter provided. Must be an integer.", 0)
    assert st[5] == ("OK", None, 2)
    js = {r.call_id: json.loads(r.response) for r in lookups.lookup_json_responses(calls, silver, gold).collect()}
    assert js[1][0]["account_id"] == "C10001" and js[1][0]["total_transactions"] == 2
    assert [o["step"] for o in js[5]] == [2, 1] and set(js[5][0]) == {
        "step", "tx_type", "amount", "beneficiary_id", "is_high_risk_tx_type", "orig_balance_discrepancy"}
    assert js[2] == [{"status": "NOT_FOUND", "message": "No risk profile found for account None."}]


def test_hot_lookup_ranks(spark):
    rows = [(i, i, "s", a, True) for i, a in enumerate(["B", "A", "A", "C", "B", None, None, None])]
    got = [(r.rank, r.account_id, r.n_calls) for r in lookups.hot_lookup_accounts(calls_df(spark, rows), 2).collect()]
    assert got == [(1, "A", 2), (2, "B", 2)]
