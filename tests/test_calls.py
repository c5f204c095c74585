"""Rate limit, failure streaks, breaker, bursts and outage windows against hand sequences and brute force."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.operators import calls as ops
from ledgerlens.operators import guarded
from ledgerlens.operators.guarded import guarded_lookup_calls
from ledgerlens.operators.profiles import risk_profiles
from ledgerlens.operators.cleaning import silver_transform
from tests.helpers import calls_df


def test_rate_limit_hand_sequence(spark):
    times = [0, 10, 20, 25, 30, 31, 40]
    df = calls_df(spark, [(i, t, "s1", "C1", True) for i, t in enumerate(times)])
    got = {r.call_id: r.limited for r in ops.rate_limit(df).collect()}
    assert [t for i, t in enumerate(times) if got[i]] == [25, 31]


def test_rate_limit_keys_share_budget_and_unknown(spark):
    rows = [(1, 0, "s1", None, True), (2, 1, "s2", "", True), (3, 2, "s1", None, True), (4, 3, "s1", "", True)]
    got = {r.call_id: (r.account_key, r.limited) for r in ops.rate_limit(calls_df(spark, rows)).collect()}
    assert got == {1: ("unknown", False), 2: ("unknown", False), 3: ("unknown", False), 4: ("unknown", True)}


def test_failure_streak_example(spark):
    rows = [(1, 0, "s", "C1", False), (2, 5, "s", "C1", True), (3, 10, "s", "C1", False), (4, 20, "s", "C1", False),
            (5, 85, "s", "C1", False), (6, 150, "s", "C1", True), (7, 160, "s", "C1", False)]
    got = sorted((r.call_id, r.streak, (r.open_until - r.called_at).total_seconds()) for r in ops.failure_streaks(calls_df(spark, rows)).collect())
    assert got == [(4, 2, 60.0), (5, 3, 60.0)]


def test_breaker_refuses_while_open_and_trials_after(spark):
    rows = [(1, 0, "s", "C1", False), (2, 1, "s", "C1", False), (3, 30, "s", "C1", True),
            (4, 62, "s", "C1", False), (5, 70, "s", "C1", True), (6, 130, "s", "C1", True)]
    got = {r.call_id: (r.refused, r.errors_after) for r in ops.circuit_breaker_replay(calls_df(spark, rows)).collect()}
    assert got == {1: (False, 1), 2: (False, 2), 3: (True, 2), 4: (False, 2), 5: (True, 2), 6: (False, 0)}


def _brute(raw):
    raw = sorted(raw, key=lambda r: (r.called_at, r.call_id))
    limited, streak, breaker = {}, {}, {}
    adm = defaultdict(list)
    for r in raw:
        key = r.account_id if r.account_id not in (None, "") else "unknown"
        t = r.called_at.timestamp()
        if sum(1 for x in adm[key] if t - x < 30) >= 3:
            limited[r.call_id] = True
        else:
            limited[r.call_id] = False
            adm[key].append(t)
    by_service = defaultdict(list)
    for r in raw:
        by_service[r.service].append(r)
    for rows in by_service.values():
        s, e, ou = 0, 0, None
        for r in rows:
            t = r.called_at.timestamp()
            s = 0 if r.ok else s + 1
            if not r.ok and s >= 2:
                streak[r.call_id] = s
            if e >= 2 and t < ou:
                breaker[r.call_id] = True
                continue
            if e >= 2:
                e = 1
            if r.ok:
                e = 0
            else:
                e += 1
                if e == 2:
                    ou = t + 60
            breaker[r.call_id] = False
    return limited, streak, breaker


def test_rules_match_brute_force_on_call_log(spark, tiny_dir):
    calls = ops.unique_calls(spark.read.parquet(f"{tiny_dir}/lookup_calls.parquet"))
    limited, streak, breaker = _brute(calls.collect())
    assert {r.call_id: r.limited for r in ops.rate_limit(calls).collect()} == limited
    assert {r.call_id: r.streak for r in ops.failure_streaks(calls).collect()} == streak
    assert {r.call_id: r.refused for r in ops.circuit_breaker_replay(calls).collect()} == breaker


def test_bucketed_scans_cross_bucket_boundaries(spark):
    # Calls of one key in different hourly buckets: the burst and run carries must flow across.
    rows = [(i, 3590 + 5 * i, "s", "C1", i % 3 != 0) for i in range(8)]
    df = calls_df(spark, rows)
    bursts = ops.call_bursts(df).collect()
    assert len(bursts) == 1 and bursts[0].n_calls == 8
    limited = {r.call_id: r.limited for r in ops.rate_limit(df).collect()}
    # Admitted at 3590, 3595, 3600; 3605-3615 limited; 3620 and 3625 admitted as the first two expire.
    assert limited == {0: False, 1: False, 2: False, 3: True, 4: True, 5: True, 6: False, 7: False}


def test_outage_windows_merge_touching(spark):
    rows = [(1, 0, "s", "C1", False), (2, 10, "s", "C1", False), (3, 70, "s", "C1", False),
            (4, 200, "s", "C1", False), (5, 201, "s", "C1", False)]
    c = calls_df(spark, rows)
    w = sorted((r.window_start.second + 60 * r.window_start.minute, r.n_alerts, r.n_failed)
               for r in ops.outage_windows(ops.failure_streaks(c), c.filter(~F.col("ok"))).collect())
    # Alerts [10,70) and [70,130) touch and merge; the run goes on, so 200 and 201 alert and overlap.
    assert w == [(10, 2, 2), (200, 2, 2)]


def test_service_health_nearest_rank(spark):
    rows = [(i, i, "s", "C1", True) for i in range(10)]
    df = calls_df(spark, rows).withColumn("latency_ms", (F.col("call_id") + 1).cast("int") * 10)
    r = ops.service_health_hourly(df).collect()[0]
    assert (r.n_calls, r.p50_ms, r.p95_ms, r.max_ms) == (10, 50, 100, 100)


def test_guarded_statuses(spark):
    gold = risk_profiles(silver_transform(spark.createDataFrame(
        [(1, "PAYMENT", 5.0, "C1", 10.0, 5.0, "M1", 0.0, 0.0, 0, 0)],
        "step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
        "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int"), None))
    rows = [(1, 0, "s", "C1", False), (2, 1, "s", "C1", False), (3, 2, "s", "C2", True),
            (4, 100, "s", "C1", True, "recent_transactions", "ten"), (5, 101, "s", "C1", True),
            (6, 102, "s", "C1", True), (7, 103, "s", "C1", True), (8, 104, "s", "C9", True)]
    got = {r.call_id: r.status for r in guarded_lookup_calls(calls_df(spark, rows), gold).collect()}
    assert got == {1: "DATABASE_ERROR", 2: "DATABASE_ERROR", 3: "CIRCUIT_OPEN", 4: "INVALID_INPUT",
                   5: "OK", 6: "OK", 7: "RATE_LIMITED", 8: "NOT_FOUND"}


def test_rules_keep_their_state_between_arrow_batches(spark):
    rows = [(i, 7 * i, "s", "C1", i % 5 == 0) for i in range(60)]  # one burst, one service that keeps failing
    df = calls_df(spark, rows)
    limited, _, breaker = _brute(df.collect())
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert {r.call_id: r.limited for r in ops.rate_limit(df).collect()} == limited
        assert {r.call_id: r.refused for r in ops.circuit_breaker_replay(df).collect()} == breaker
    finally:
        spark.conf.set(size, before)


def _service_log(n=400):
    """A busy log with long outages, made up for the test: state is carried over every cut."""
    rng = random.Random(4)
    return [(i, i * 3 + rng.random(), rng.choice(["s1", "s2"]), rng.choice(["C1", "C2", "C3"]), rng.random() < (0.1 if i % 200 < 120 else 0.9)) for i in range(n)]


def test_slices_follow_the_number_of_calls(spark, monkeypatch):
    """However small the slices, statuses stay the same; few calls make one slice, which one round replays."""
    rounds, replay = [], guarded._service
    monkeypatch.setattr(guarded, "_service", lambda starts, *limits: rounds.append(len(starts)) or replay(starts, *limits))
    gold = spark.createDataFrame([], "account_id string, total_transactions long")
    log, found = calls_df(spark, _service_log()), []
    for size in (guarded.SLICE_CALLS, 50):
        monkeypatch.setattr(guarded, "SLICE_CALLS", size)
        found.append(sorted(guarded_lookup_calls(log, gold).collect()))
        assert (len(rounds) == 1) == (size > 50)
    assert found[0] == found[1]


def test_guarded_slices_equal_one_replay(spark):
    rows, breakers, admitted, expected = _service_log(), {}, {}, {}
    for i, t, service, account, ok in rows:
        errors, until = breakers.get(service, (0, 0))
        recent = [x for x in admitted.get(account, []) if t - x < 30]
        if errors >= 2 and t < until:
            expected[i] = "CIRCUIT_OPEN"
        elif len(recent) >= 3:
            expected[i] = "RATE_LIMITED"
        else:
            admitted[account] = [*recent, t]
            breakers[service] = (0, 0) if ok else (min(errors, 1) + 1, t + 60)
            expected[i] = "NOT_FOUND" if ok else "DATABASE_ERROR"
    gold = spark.createDataFrame([], "account_id string, total_transactions long")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        got = guarded_lookup_calls(calls_df(spark, rows), gold).collect()
    finally:
        spark.conf.unset(coalesce)
    assert {r.call_id: r.status for r in got} == expected and len(got) == len(rows)
    assert {"CIRCUIT_OPEN", "RATE_LIMITED"} < set(expected.values())
