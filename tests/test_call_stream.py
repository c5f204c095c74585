"""Call streams: equal to the batch rules after restarts and replays, and able to go on once drained."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import calls as rules
from ledgerlens.operators.guarded import guarded_lookup_calls
from ledgerlens.streaming.calls import FailureStreakStream, GuardedLookupStream, RateLimitStream
from tests.helpers import calls_df


def test_draining_decides_each_call_once(spark, tmp_path):
    stream = RateLimitStream(spark, str(tmp_path / "limits"), lateness_seconds=60)
    stream.process(calls_df(spark, [(1, 0, "s", "C1", True), (2, 100, "s", "C1", True), (3, 101, "s", "C1", True)]), 0)
    stream.drain()
    stream.drain()
    # Call 4 was made before the last call decided so far; 5 and 6 go on from its state.
    later = [(4, 50, "s", "C1", True), (5, 102, "s", "C1", True), (6, 103, "s", "C1", True)]
    stream.process(calls_df(spark, later), 1)
    stream.drain()
    decided = sorted((r.call_id, r.limited) for r in stream.decisions().collect())
    assert decided == [(1, False), (2, False), (3, False), (5, False), (6, True)]
    assert [r.call_id for r in stream.late_calls().collect()] == [4]


@pytest.fixture(scope="module")
def log(spark):
    """Calls of a few busy accounts, some arriving late and some twice, made up for the test; and gold profiles."""
    rng = random.Random(6)
    rows = []
    for i in range(240):
        made = i * 9 + rng.random()
        rows.append((i, made, rng.choice(["east", "west"]), rng.choice(["C10001", "C10002", None, "x"]), rng.random() < 0.6))
    calls = calls_df(spark, rows)
    delay = F.when(F.col("call_id") % 17 == 3, 400).when(F.col("call_id") % 5 == 2, 90).otherwise(0)
    calls = calls.withColumn("received_at", F.col("called_at") + F.make_interval(secs=delay))
    gold = spark.createDataFrame([("C10001", 1)], "account_id string, total_transactions long")
    return calls.unionByName(calls.filter("call_id % 30 = 1")).persist(), gold


def batches(log, n):
    ranked = sorted((r.received_at, r.call_id) for r in log.select("received_at", "call_id").distinct().collect())
    cuts = [ranked[i * len(ranked) // n][0] for i in range(n)] + [None]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = log.filter(F.col("received_at") >= a)
        yield part if b is None else part.filter(F.col("received_at") < b)


def equal(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("kind", [RateLimitStream, FailureStreakStream, GuardedLookupStream])
def test_streams_equal_the_batch_rules(spark, tmp_path, log, kind):
    calls, gold = log
    own = {"gold": gold} if kind is GuardedLookupStream else {}
    for i, batch in enumerate(batches(calls, 3)):
        stream = kind(spark, str(tmp_path), lateness_seconds=300, **own)  # a new one each time, as after a restart
        stream.process(batch, i)
        if i == 1:
            stream.process(batch, i)  # once more, as after a failure before the commit
            if kind is not GuardedLookupStream:
                stream._decide()
    stream.drain()
    late = stream.late_calls()
    assert 0 < late.count() < 30
    timely = calls.distinct().join(late, "call_id", "left_anti")
    batch_rule = {RateLimitStream: rules.rate_limit, FailureStreakStream: rules.failure_streaks}.get(kind)
    assert equal(stream.decisions(), batch_rule(timely) if batch_rule else guarded_lookup_calls(timely, gold))
