"""Rules of the lookup service replayed over call logs: rate limit, breaker, outages, bursts.

Per-key sequences are cut into independent pieces before any sequential
step runs:

* the rate limit of one *burst* (calls separated by gaps shorter than the
  window) never depends on another burst, because every admitted call has
  expired at a gap of at least the window;
* the breaker's state is known (no errors) right after a successful call
  with no failure in the preceding timeout, so a service's log is cut there.

Only the pieces are replayed in order, streamed through ``mapInPandas``.
"""

from __future__ import annotations

from collections import deque

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.sequences import previous_value, running_aggregate
from ledgerlens.session import stage

MAX_CALLS = 3
TIME_WINDOW_SECONDS = 30
MAX_ERRORS = 2
TIMEOUT_SECONDS = 60
UNKNOWN_KEY = "unknown"

_US = 1_000_000


def account_key(account_id: Column) -> Column:
    """The rate-limit key: the id as logged, or 'unknown' when NULL or empty."""
    return F.when(account_id.isNull() | (account_id == ""), F.lit(UNKNOWN_KEY)).otherwise(account_id)


def unique_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id: logged copies are identical rows, so a hash distinct removes them."""
    return calls.distinct()


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def with_bursts(calls: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Number each key's calls into bursts split at gaps of at least ``gap_seconds``."""
    calls = calls.withColumn("_t", _micros("called_at"))
    prev = previous_value(calls, [key], "called_at", ["call_id"], "_t", "_prev_t")
    flagged = prev.withColumn(
        "_new_burst",
        F.when(
            F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") >= gap_seconds * _US), 1
        ).otherwise(0),
    )
    return running_aggregate(
        flagged, [key], "called_at", ["call_id"], "_new_burst", "burst_no"
    ).drop("_prev_t", "_new_burst")


def replay_pieces(
    rows: DataFrame,
    key: str,
    piece: str,
    columns: list[str],
    begin,
    schema: T.StructType,
    pieces_per_group: int = 256,
) -> DataFrame:
    """Run a sequential rule over independent pieces of each key's rows.

    ``piece`` numbers consecutive pieces within a key; the rule restarts at
    every piece.  Rows are hash-partitioned by (key, block of pieces) so a
    hot key spreads over many tasks, sorted within partitions, and streamed
    batch by batch with ``mapInPandas`` (no per-group call).

    ``begin()`` gives every task its own ``step(frame, starts)``.  It gets rows in
    order (columns ``columns``) and a list marking the first row of each piece,
    and returns the output frame.  A piece may go on in the next batch, so
    ``step`` keeps the rule's state between calls; no rows are held back.
    """
    block = F.floor(F.col(piece) / F.lit(pieces_per_group))
    ordered = (
        rows.select(key, piece, *columns)
        .repartition(key, block)
        .sortWithinPartitions(key, piece, "_t", "call_id")
    )

    def run(batches):
        step, last = begin(), None
        for pdf in batches:
            if pdf.empty:
                continue
            places = list(zip(pdf[key].tolist(), pdf[piece].tolist()))
            yield step(pdf, [now != before for now, before in zip(places, [last, *places])])
            last = places[-1]

    return ordered.mapInPandas(run, schema)


def call_bursts(calls: DataFrame, gap_seconds: int = TIME_WINDOW_SECONDS) -> DataFrame:
    """One row per burst of an account key's calls, with its span, calls and services."""
    keyed = unique_calls(calls).withColumn("account_key", account_key(F.col("account_id")))
    bursts = with_bursts(keyed, "account_key", gap_seconds)
    return bursts.groupBy("account_key", "burst_no").agg(
        F.min("called_at").alias("burst_start"),
        F.max("called_at").alias("burst_end"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("service").alias("n_services"),
    ).drop("burst_no")


def sliding_limit_rule(max_calls: int, window_us: int):
    """The sequential limiter, as a self-contained function that starts a replay.

    It is built inside a closure so that Spark ships it to Python workers by
    value.  A replay maps the next sorted call times to limited flags; between
    calls it keeps the admitted times inside the window.
    """

    def begin():
        admitted: deque = deque()

        def limited_flags(times, forced, starts) -> list[bool]:
            out = []
            for t, force, first in zip(times, forced, starts):
                if first:
                    admitted.clear()
                while admitted and t - admitted[0] >= window_us:
                    admitted.popleft()
                limited = not force and len(admitted) >= max_calls
                if not limited:
                    admitted.append(t)
                out.append(limited)
            return out

        return limited_flags

    return begin


def rate_limit(
    calls: DataFrame,
    max_calls: int = MAX_CALLS,
    time_window: int = TIME_WINDOW_SECONDS,
    seed_admitted: DataFrame | None = None,
) -> DataFrame:
    """Mark each call the per-key sliding-window limit blocks.

    A call is limited when ``max_calls`` earlier *admitted* calls of its key
    are less than ``time_window`` seconds old; limited calls use no budget.
    ``seed_admitted`` (``account_key``, ``called_at``) holds admitted calls
    decided before these, e.g. by earlier micro-batches of a stream.
    """
    keyed = calls.withColumn("account_key", account_key(F.col("account_id")))
    rows = keyed.select(
        "account_key", "called_at", F.col("call_id").alias("_id"), F.lit(False).alias("_seed")
    )
    if seed_admitted is not None:
        rows = rows.unionByName(
            seed_admitted.select(
                "account_key",
                "called_at",
                F.lit(-(2**63)).cast("long").alias("_id"),
                F.lit(True).alias("_seed"),
            )
        )
    bursts = with_bursts(rows.withColumnRenamed("_id", "call_id"), "account_key", time_window)
    rule = sliding_limit_rule(max_calls, time_window * _US)
    schema = T.StructType(
        [
            T.StructField("call_id", T.LongType()),
            T.StructField("_seed", T.BooleanType()),
            T.StructField("limited", T.BooleanType()),
        ]
    )

    def begin():
        flags = rule()
        return lambda pdf, starts: pdf[["call_id", "_seed"]].assign(
            limited=flags(pdf["_t"].tolist(), pdf["_seed"].tolist(), starts)
        )

    decided = (
        replay_pieces(bursts, "account_key", "burst_no", ["call_id", "_t", "_seed"], begin, schema)
        .filter(~F.col("_seed"))
        .drop("_seed")
    )
    return keyed.join(decided, "call_id").select("call_id", "account_key", "called_at", "limited")


def streaks(calls: DataFrame, carry: DataFrame | None = None) -> DataFrame:
    """Every call with ``streak``: consecutive failures of its service ending at it (0 if ok).

    The run of a failed call is its rank among the failures since the
    service's last successful call: a running count of successes labels
    the runs, and a running count of failures within a run gives the streak.
    ``carry`` (``service``, ``streak``) continues runs left open by earlier
    calls, e.g. earlier micro-batches of a stream.
    """
    c = calls.withColumn("_ok", F.col("ok").cast("int")).withColumn("_fail", 1 - F.col("_ok"))
    runs = running_aggregate(c, ["service"], "called_at", ["call_id"], "_ok", "_run")
    s = running_aggregate(runs, ["service", "_run"], "called_at", ["call_id"], "_fail", "_streak")
    if carry is not None:
        s = s.join(carry.select("service", F.col("streak").alias("_carry")), "service", "left").withColumn(
            "_streak",
            F.col("_streak") + F.when(F.col("_run") == 0, F.coalesce("_carry", F.lit(0))).otherwise(0),
        ).drop("_carry")
    return s.withColumn("streak", F.col("_streak").cast("int")).drop("_ok", "_run", "_streak")


def failure_streaks(
    calls: DataFrame,
    max_errors: int = MAX_ERRORS,
    timeout_seconds: int = TIMEOUT_SECONDS,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Outage alerts: failed calls whose run of consecutive failures reaches ``max_errors``."""
    return (
        streaks(calls, carry)
        .filter((F.col("_fail") == 1) & (F.col("streak") >= max_errors))
        .select(
            "service",
            "call_id",
            "called_at",
            "streak",
            (F.col("called_at") + F.make_interval(secs=F.lit(timeout_seconds))).alias("open_until"),
        )
    )


# What an admitted call does to the breaker: clear the errors, add one, or nothing.
RESET, FAIL, NOOP = 0, 1, 2


def breaker_segments(calls: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    """Label each service's calls with a segment that starts in a known breaker state.

    ``calls`` carries ``_kind`` (RESET, FAIL or NOOP).  A RESET call with no
    FAIL call of its service in the preceding ``timeout_seconds`` can never
    be refused and always leaves zero errors, so a new segment starts at it.
    """
    c = calls.withColumn("_t", _micros("called_at")).withColumn(
        "_fail_t", F.when(F.col("_kind") == FAIL, F.col("_t"))
    )
    c = running_aggregate(
        c, ["service"], "called_at", ["call_id"], "_fail_t", "_last_fail", how="max", inclusive=False
    )
    reset = (F.col("_kind") == RESET) & (
        F.col("_last_fail").isNull() | (F.col("_t") - F.col("_last_fail") >= timeout_seconds * _US)
    )
    c = c.withColumn("_reset", F.when(reset, 1).otherwise(0))
    return running_aggregate(c, ["service"], "called_at", ["call_id"], "_reset", "segment").drop(
        "_fail_t", "_last_fail", "_reset"
    )


def breaker_rule(max_errors: int, timeout_us: int):
    """The sequential breaker, as a closure that starts a replay.

    A replay maps the next sorted (time, kind) pairs to lists of refused flags,
    errors and open-until times after each call, and keeps the last state between
    calls; every segment starts closed.  A refused or NOOP call changes nothing; a call
    while the breaker is open past its timeout is a trial that starts from
    ``max_errors - 1`` errors.
    """

    def begin():
        e, open_until = 0, None

        def replay(ts, kinds, starts):
            nonlocal e, open_until
            refused, after, until = [], [], []
            for t, kind, first in zip(ts, kinds, starts):
                if first:
                    e, open_until = 0, None
                refuse = e >= max_errors and open_until is not None and t < open_until
                if not refuse and kind != 2:
                    e = 0 if kind == 0 else min(e, max_errors - 1) + 1
                    if e == max_errors:
                        open_until = t + timeout_us
                refused.append(refuse)
                after.append(e)
                until.append(open_until)
            return refused, after, until

        return replay

    return begin


def replay_breaker(
    calls: DataFrame, max_errors: int = MAX_ERRORS, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """``call_id``, ``refused``, ``errors_after``, ``open_until_after`` for calls carrying ``_kind``."""
    seg = breaker_segments(calls, timeout_seconds)
    rule = breaker_rule(max_errors, timeout_seconds * _US)
    schema = T.StructType(
        [
            T.StructField("call_id", T.LongType()),
            T.StructField("refused", T.BooleanType()),
            T.StructField("errors_after", T.IntegerType()),
            T.StructField("open_until_after", T.LongType()),
        ]
    )

    def begin():
        replay = rule()

        def step(pdf, starts):
            refused, after, until = replay(pdf["_t"].tolist(), pdf["_kind"].tolist(), starts)
            return pdf[["call_id"]].assign(
                refused=refused, errors_after=after, open_until_after=pd.array(until, dtype="Int64")
            )

        return step

    return replay_pieces(seg, "service", "segment", ["call_id", "_t", "_kind"], begin, schema)


def circuit_breaker_replay(
    calls: DataFrame, max_errors: int = MAX_ERRORS, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Replay each service's breaker and mark the calls it would have refused."""
    kinds = calls.withColumn("_kind", F.when(F.col("ok"), F.lit(RESET)).otherwise(F.lit(FAIL)))
    decided = replay_breaker(kinds, max_errors, timeout_seconds)
    return calls.join(decided, "call_id").select(
        "service", "call_id", "called_at", "refused", "errors_after"
    )


def outage_windows(alerts: DataFrame, failed: DataFrame) -> DataFrame:
    """Merge each service's alert intervals [called_at, open_until) into maximal windows.

    Intervals that overlap or touch merge.  Failed calls are placed in the
    window that starts last at or before them (an as-of lookup done as a
    running max over the union of window starts and calls), then counted.
    """
    # Alerts and windows are small and used several times: stage them once.
    a = stage(
        alerts.select("service", "call_id", "called_at", "open_until").withColumn("_end", _micros("open_until")),
        "alerts",
    )
    a = running_aggregate(a, ["service"], "called_at", ["call_id"], "_end", "_reach", how="max", inclusive=False)
    a = a.withColumn(
        "_new",
        F.when(F.col("_reach").isNull() | (_micros("called_at") > F.col("_reach")), 1).otherwise(0),
    )
    a = running_aggregate(a, ["service"], "called_at", ["call_id"], "_new", "_window")
    windows = stage(
        a.groupBy("service", "_window").agg(
            F.min("called_at").alias("window_start"),
            F.max("open_until").alias("window_end"),
            F.count(F.lit(1)).alias("n_alerts"),
        ),
        "outage_windows",
    )
    # Window starts and failed calls in one time line; a start sorts before a call at the same time.
    starts = windows.select(
        "service",
        F.col("window_start").alias("_at"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("call_id"),
        _micros("window_start").alias("_start"),
    )
    points = failed.select(
        "service",
        F.col("called_at").alias("_at"),
        F.lit(1).alias("_kind"),
        "call_id",
        F.lit(None).cast("long").alias("_start"),
    )
    timeline = running_aggregate(
        starts.unionByName(points), ["service"], "_at", ["_kind", "call_id"], "_start", "_owner", how="max"
    )
    placed = (
        timeline.filter(F.col("_kind") == 1)
        .join(
            windows.select("service", _micros("window_start").alias("_owner"), "window_end"),
            ["service", "_owner"],
        )
        .filter(F.col("_at") < F.col("window_end"))
        .groupBy("service", "_owner")
        .agg(F.count_distinct("call_id").alias("n_failed"))
    )
    return (
        windows.withColumn("_owner", _micros("window_start"))
        .join(placed, ["service", "_owner"], "left")
        .select(
            "service",
            "window_start",
            "window_end",
            "n_alerts",
            F.coalesce(F.col("n_failed"), F.lit(0)).cast("long").alias("n_failed"),
        )
    )


def service_health_hourly(calls: DataFrame) -> DataFrame:
    """Calls, failures and nearest-rank latency percentiles per service and UTC hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("called_at")) / 3600) * 3600)
    agg = unique_calls(calls).groupBy("service", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").alias("p95_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    return agg.select(
        "service",
        "hour",
        "n_calls",
        "n_failed",
        (F.col("n_failed") / F.col("n_calls")).alias("failure_share"),
        F.col("p50_ms").cast("int").alias("p50_ms"),
        F.col("p95_ms").cast("int").alias("p95_ms"),
        F.col("max_ms").cast("int").alias("max_ms"),
    )


# Reference SQL (DuckDB) for outage alerts: plain per-service windows, fine for a check.
FAILURE_STREAKS_SQL = """
WITH c AS (SELECT DISTINCT * FROM lookup_calls),
r AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY service ORDER BY called_at, call_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c),
s AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY service, run ORDER BY called_at, call_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak FROM r)
SELECT service, call_id, called_at, CAST(streak AS INTEGER) AS streak, called_at + INTERVAL 60 SECOND AS open_until
FROM s WHERE NOT ok AND streak >= 2
"""

# Reference SQL for bursts of each account key's calls.
CALL_BURSTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM lookup_calls),
k AS (SELECT *, CASE WHEN account_id IS NULL OR account_id = '' THEN 'unknown' ELSE account_id END AS account_key FROM c),
p AS (SELECT *, lag(called_at) OVER (PARTITION BY account_key ORDER BY called_at, call_id) AS prev FROM k),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR called_at - prev >= INTERVAL 30 SECOND THEN 1 ELSE 0 END)
             OVER (PARTITION BY account_key ORDER BY called_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM p)
SELECT account_key, min(called_at) AS burst_start, max(called_at) AS burst_end, count(*) AS n_calls,
       count(DISTINCT service) AS n_services
FROM b GROUP BY account_key, burst
"""

# Reference SQL for hourly backend health with nearest-rank percentiles.
SERVICE_HEALTH_SQL = """
WITH c AS (SELECT DISTINCT * FROM lookup_calls)
SELECT service, to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour, count(*) AS n_calls,
       count(*) FILTER (WHERE NOT ok) AS n_failed, count(*) FILTER (WHERE NOT ok) / count(*) AS failure_share,
       CAST(quantile_disc(latency_ms, 0.5) AS INTEGER) AS p50_ms,
       CAST(quantile_disc(latency_ms, 0.95) AS INTEGER) AS p95_ms, max(latency_ms) AS max_ms
FROM c GROUP BY 1, 2
"""
