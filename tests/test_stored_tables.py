"""Lookups and audits answered from stored tables equal those derived from the raw ledger."""

from __future__ import annotations

from ledgerlens.jobs import chat, ledger, lookups


def test_stored_tables_answer_alike(spark, tiny_dir):
    ledger.silver_transform(spark, tiny_dir, namespace="stored_test")
    ledger.gold_aggregate(spark, tiny_dir, namespace="stored_test")
    tables = {"silver_table": "stored_test.ledger_silver", "gold_table": "stored_test.ledger_gold"}

    (found,) = chat.audit_one_request(spark, tiny_dir).collect()
    assert (found.status, found.account_masked is None, found.evidence is None) == ("OK", False, False)
    assert chat.audit_one_request(spark, tiny_dir, **tables).collect() == [found]

    (profile,) = lookups.profile_lookup(spark, tiny_dir).collect()
    # There is no raw ledger to read here.
    assert lookups.profile_lookup(spark, "/nowhere", gold_table=tables["gold_table"]).collect() == [profile]
    recent = lookups.recent_transactions(spark, tiny_dir).collect()
    assert len(recent) == 10
    assert lookups.recent_transactions(spark, "/nowhere", silver_table=tables["silver_table"]).collect() == recent


def test_request_without_an_account(spark, tiny_dir):
    # The prompts are made up for this test.  A missing one is blocked, as screening fails closed.
    statuses = [chat.audit_one_request(spark, tiny_dir, p).first().status for p in (None, "Hello", "Check C0000000000")]
    assert statuses == ["BLOCKED", "INVALID_INPUT", "NOT_FOUND"]
