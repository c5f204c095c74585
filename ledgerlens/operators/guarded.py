"""The lookup service end to end over a call log: breaker, rate limiter, then the lookup.

The breaker (per service) and the rate limiter (per account key) feed each
other: a call the breaker refuses is not admitted by the limiter, and a
call the limiter blocks changes no breaker state.  So neither can be replayed
alone, and one global replay would run in a single task.

Instead the log is cut into slices of time, which are replayed side by side, each as if
nothing had come before.  What a slice leaves behind is small: open breakers,
failure counts and the calls admitted within the last window.  A slice that began with
another state than the one before it has left is replayed again from that state, until all
fit together.  A state is soon forgotten, so few slices need more than two replays.
"""

from __future__ import annotations

import json
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import calls as ops
from ledgerlens.operators.lookups import lookup_status
from ledgerlens.session import stage, stored

#: Calls in one slice.  Smaller ones would cost more to start than to replay, and an outage would span more of them.
SLICE_CALLS = 200_000

#: The state of a service that has seen no calls: breakers, then admitted calls.
NOTHING = "[[], []]"

_REPLAYED = "call_id long, service string, account_key string, micros long, status string, slice int, state string"


def _service(starts: dict[int, str], max_calls: int, window: int, max_errors: int, timeout: int):
    """The sequential rule for one slice's calls in order, as a self-contained function for ``mapInPandas``.

    After the statuses comes one row with the state that the slice leaves behind.  Times are in microseconds.
    """
    nothing = NOTHING

    def within(admitted, now):
        recent = ((key, [t for t in times if now - t < window]) for key, times in admitted.items())
        return {key: times for key, times in recent if times}

    def left(breakers, admitted, now) -> str:
        # A breaker whose time is over acts like one that lacks a single error.
        counts = ((s, e, until) if e >= max_errors and until > now else (s, min(e, max_errors - 1), 0) for s, (e, until) in breakers.items())
        return json.dumps([sorted((c for c in counts if c[1]), key=str), sorted(within(admitted, now).items(), key=str)])

    def run(batches):
        number, breakers, admitted, now = None, {}, {}, 0
        for calls in batches:
            if calls.empty:
                continue
            if number is None:
                number = int(calls["slice"].iloc[0])
                errors, times = json.loads(starts.get(number, nothing))
                breakers, admitted = {s: (e, until) for s, e, until in errors}, dict(times)
            statuses = []
            for service, key, now, ok, lookup in zip(*(calls[c].tolist() for c in ("service", "account_key", "micros", "ok", "_lookup")), strict=True):
                errors, until = breakers.get(service, (0, 0))
                if errors >= max_errors:
                    if now < until:
                        statuses.append("CIRCUIT_OPEN")
                        continue
                    errors = max_errors - 1
                recent = [t for t in admitted.get(key, ()) if now - t < window]
                if len(recent) >= max_calls:
                    statuses.append("RATE_LIMITED")
                    continue
                admitted[key] = [*recent, now]
                if ok or lookup == "INVALID_INPUT":
                    breakers[service] = (0, 0)
                    statuses.append(lookup)
                else:
                    breakers[service] = (errors + 1, now + timeout)
                    statuses.append("DATABASE_ERROR")
            admitted = within(admitted, now)
            yield calls[["call_id", "service", "account_key", "micros"]].assign(status=statuses, slice=number, state=None)
        if number is not None:
            none = dict.fromkeys(["call_id", "service", "account_key", "micros", "status"])
            yield pd.DataFrame([{**none, "slice": number, "state": left(breakers, admitted, now)}])

    return run


def guarded_replay(
    base: DataFrame,
    max_calls: int = ops.MAX_CALLS,
    time_window: int = ops.TIME_WINDOW_SECONDS,
    max_errors: int = ops.MAX_ERRORS,
    timeout_seconds: int = ops.TIMEOUT_SECONDS,
    start: str = NOTHING,
) -> tuple[DataFrame, str]:
    """Statuses of prepared calls (see :func:`prepare_calls`), and the state after the last one.

    ``start`` is the state that earlier calls have left.
    """
    rows = stored(base.withColumn("micros", F.unix_micros("called_at")), "guarded", "calls")
    slices = max(1, -(-rows.count() // SLICE_CALLS))
    ordered = rows.repartitionByRange(slices, "micros").sortWithinPartitions("micros", "call_id")
    sliced = stage(ordered.withColumn("slice", F.spark_partition_id()), "slices")
    first = sliced.agg(F.min("slice")).first()[0]
    starts, ends, rounds, again = {first: start}, {}, [], None
    while again is None or again:
        rows = sliced if again is None else sliced.filter(F.col("slice").isin(again))
        rule = _service(dict(starts), max_calls, time_window * 1_000_000, max_errors, timeout_seconds * 1_000_000)
        found = stored(rows.mapInPandas(rule, _REPLAYED), "guarded", "statuses")
        ends.update({r.slice: r.state for r in found.filter("state is not null").select("slice", "state").collect()})
        rounds = [r.filter(~F.col("slice").isin(again)) for r in rounds] + [found.filter("state is null")]
        handed = {after: ends[before] for before, after in pairwise(sorted(ends))}
        again = [n for n, state in handed.items() if state != starts.get(n, NOTHING)]
        starts.update(handed)
    statuses = rounds[0]
    for more in rounds[1:]:
        statuses = statuses.unionByName(more)
    statuses = statuses.select("call_id", "service", "account_key", F.timestamp_micros("micros").alias("called_at"), "status")
    return statuses, ends[max(ends)] if ends else start


def prepare_calls(calls: DataFrame, gold: DataFrame) -> DataFrame:
    """Unique calls with their account key and lookup status."""
    status = lookup_status(calls, gold).select("call_id", F.col("status").alias("_lookup"))
    return (
        ops.unique_calls(calls)
        .join(status, "call_id")
        .select(
            "call_id",
            "called_at",
            "service",
            ops.account_key(F.col("account_id")).alias("account_key"),
            "ok",
            "_lookup",
        )
    )


def guarded_lookup_calls(
    calls: DataFrame,
    gold: DataFrame,
    max_calls: int = ops.MAX_CALLS,
    time_window: int = ops.TIME_WINDOW_SECONDS,
    max_errors: int = ops.MAX_ERRORS,
    timeout_seconds: int = ops.TIMEOUT_SECONDS,
) -> DataFrame:
    """Final status of every call: CIRCUIT_OPEN, RATE_LIMITED, INVALID_INPUT, DATABASE_ERROR, OK or NOT_FOUND."""
    return guarded_replay(prepare_calls(calls, gold), max_calls, time_window, max_errors, timeout_seconds)[0]
