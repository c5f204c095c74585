"""Fact checks, scorecards, audits from stored tables, and exports."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.keyed_hash import hmac_sha256
from ledgerlens.functions.text import ACCOUNT_ID_PATTERN
from ledgerlens.jobs import chat, ledger
from ledgerlens.operators.scorecard import agent_scorecard, draft_fact_check
from ledgerlens.sources.tables import table_overwrite
from tests.helpers import calls_df, messages_df

GOLD = "account_id string, total_volume_moved double, avg_tx_size double, total_discrepancy_amount double"


@pytest.fixture(scope="module")
def gold(spark):
    rows = [("C10001", 1234.5, 0.5, 0.0), ("C10002", float("nan"), float("inf"), None), ("M20001", 7e15, 12.0, 12.34)]
    return spark.createDataFrame(rows, GOLD)


# Drafts made up for the test: text, figures, supported figures.
DRAFTS = [
    ("C10001 moved $1,234.50. It is $1234.5 or $01,234.500, not $1,234.51.", 4, 3),
    ("C10001: $0, $0.00 and $ 5, $x", 2, 2),
    ("C10002 has $NaN or $5", 1, 0),
    ("$12.34 without an account", 1, 0),
    ("M20001 and C10001: $12.34, $0.50, $7000000000000000.00, $1,,2", 4, 3),
    ("éC10001? $1234.5", 1, 1),
    ("xC10001 $1234.5", 1, 0),
    (None, 0, 0),
    ("", 0, 0),
]


def test_figures_are_checked_against_named_accounts(spark, gold):
    rows = [(i, i % 3, i, "assistant", text) for i, (text, _, _) in enumerate(DRAFTS)] + [(99, 1, 99, "user", "C10001 $5")]
    got = {r.msg_id: (r.conv_id, r.n_figures, r.n_supported) for r in draft_fact_check(messages_df(spark, rows), gold).collect()}
    assert got == {i: (i % 3, n, ok) for i, (_, n, ok) in enumerate(DRAFTS)}


def test_scorecard_of_made_up_conversations(spark, gold):
    # Chat turns made up for the test.
    messages = messages_df(
        spark,
        [
            (1, 1, 0, "user", "check C10001"),
            (2, 1, 1, "assistant", "C10001 moved $1,234.50 and $9."),
            (3, 1, 1, "assistant", "C10001 moved $8 and $9.", 50),
            (4, 1, 2, "assistant", "Done."),
            (5, 2, 0, "user", "hello"),
            (6, 2, 1, "assistant", " \n"),
            (7, 3, 0, "assistant", "from table ledger_gold"),
            (8, 3, 1, "tool", "{}"),
        ],
    )
    calls = [(i, i, "wh", "C10001", True, "recent_transactions" if i == 1 else "risk_profile") for i in range(1, 6)]
    calls += [(10, 100, "wh", "M20001", True), (10, 100, "wh", "M20001", True), (11, 200, "wh", None, True)]
    log = calls_df(spark, calls).withColumn("conv_id", F.when(F.col("call_id") < 11, 1).cast("long"))
    rows = agent_scorecard(messages, log, r"ledger_gold", gold).collect()
    got = {r.conv_id: tuple(r)[1:] for r in rows}
    assert got == {1: (2, 1, 2, 1, 2, True), 2: (0, 0, 0, 0, 0, False), 3: (0, 0, 0, 1, 0, False)}


def test_audits_answer_from_stored_tables(spark, tiny_dir):
    names = {"silver_table": "stored_audit.ledger_silver", "gold_table": "stored_audit.ledger_gold"}
    first = chat.audit_from_stored_tables(spark, tiny_dir, "stored_audit").collect()
    assert sorted(first) == sorted(chat.audit_batch(spark, tiny_dir, "stored_audit", **names).collect())
    assert any(r.status == "OK" for r in first)
    table_overwrite(spark.createDataFrame([], spark.table(names["gold_table"]).schema), "stored_audit", "ledger_gold")
    again = chat.audit_batch(spark, tiny_dir, "stored_audit", **names).collect()
    assert len(again) == len(first) and not any(r.status == "OK" for r in again)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        chat.audit_batch(spark, tiny_dir, "stored_audit", names["silver_table"], "stored_audit.missing")


def test_keyed_hash_equals_the_standard_library(spark):
    values = ["C10001", "", "é", "c10001 ", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    for secret in ("k", "x" * 100):
        got = [r[0] for r in rows.select(hmac_sha256(secret, F.col("v"))).collect()]
        assert got == [v if v is None else hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values]


def test_export_keeps_links_and_hides_ids(spark, tiny_dir):
    silver = ledger.silver(spark, tiny_dir)
    export = ledger.pseudonymous_ledger_export(spark, tiny_dir, "secret", "export_test")
    assert export.count() == silver.count()
    assert export.filter(F.col("sender").rlike(ACCOUNT_ID_PATTERN) | F.col("receiver").rlike(ACCOUNT_ID_PATTERN)).isEmpty()
    count = lambda rows, a, b: sorted(r[0] for r in rows.groupBy(a, b).count().select("count").collect())
    assert count(export, "sender", "receiver") == count(silver, "originator_id", "beneficiary_id")
    both = lambda rows, a, b: rows.select(a).intersect(rows.select(b)).count()
    assert both(export, "sender", "receiver") == both(silver, "originator_id", "beneficiary_id")
    again = ledger.pseudonymous_ledger_export(spark, tiny_dir, "other", "export_other")
    assert again.select("sender").intersect(export.select("sender")).isEmpty()
