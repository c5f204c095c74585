"""Lookup calls as a stream: rate limit, outage alerts and statuses decided in event-time order.

Calls arrive in ``received_at`` order but are judged in ``called_at`` order.
A call is *late* when its ``called_at`` is more than the allowed lateness
before the greatest ``called_at`` of the calls received before it; late
calls go to a side output and change no state.  Every other call is held
until no call that precedes it can still arrive, and is then decided exactly as the
batch rule decides it.  Each decision is emitted once.

The first step splits arriving calls into tables of late and timely ones, one folder per batch, and
finds the timely calls that have become final.  Rules with one state per key then run over the
final calls as a stateful stream: Spark keeps what the rule remembers in its state store.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.operators import calls as ops
from ledgerlens.operators.guarded import NOTHING, guarded_replay, prepare_calls
from ledgerlens.operators.sequences import running_aggregate

LATENESS_SECONDS = 7 * 3600

CALL_SCHEMA = (
    "call_id long, called_at timestamp, received_at timestamp, conv_id long, service string, "
    "tool string, account_id string, row_limit string, ok boolean, latency_ms int"
)
_COLUMNS = [c.split()[0] for c in CALL_SCHEMA.split(", ")]


def call_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet call-log files under ``path`` as a stream, oldest file first."""
    return spark.readStream.schema(CALL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def mark_late(batch: DataFrame, prior_max, lateness_seconds: int) -> DataFrame:
    """Add ``late``: called_at is beyond the lateness behind the calls received before it."""
    rows = batch.withColumn("_all", F.lit(0)).withColumn("_ct", F.unix_micros("called_at"))
    rows = running_aggregate(
        rows, ["_all"], "received_at", ["call_id"], "_ct", "_seen_max", how="max", inclusive=False
    )
    seen = F.col("_seen_max") if prior_max is None else F.greatest("_seen_max", F.lit(prior_max))
    return rows.withColumn("late", F.coalesce(F.col("_ct") < seen - lateness_seconds * 1_000_000, F.lit(False))).drop(
        "_all", "_seen_max"
    )


class CallStream:
    """Shared frame of the call streams: sorts out late calls and runs the stream.

    Every table is written in one folder per batch.  A batch that runs again after
    a failure reads only what earlier batches wrote, and writes the same rows to the same place.
    """

    output = "decisions"

    def __init__(self, spark: SparkSession, root: str, lateness_seconds: int = LATENESS_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness = lateness_seconds

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.root}/{name}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _newest(self, batch_id: int | None = None) -> tuple[int | None, int]:
        """Greatest ``called_at`` in microseconds that batches before this one have seen, and the number of the next batch."""
        folders = self.spark.read.schema("newest long, batch_id int").option("ignoreMissingFiles", "true")
        if batch_id == 0:
            return None, 0
        rows = folders.parquet(f"{self.root}/arrivals")
        before = rows if batch_id is None else rows.filter(F.col("batch_id") < batch_id)
        newest, last = before.agg(F.max("newest"), F.max("batch_id")).first()
        return newest, (-1 if last is None else last) + 1

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Split one batch into late and timely calls."""
        prior, _ = self._newest(batch_id)
        marked = self._write(mark_late(batch.distinct(), prior, self.lateness), "marked", batch_id)
        self._write(marked.filter("late").select(*_COLUMNS), "late", batch_id)
        self._write(marked.filter("not late").select(*_COLUMNS), "timely", batch_id)
        newest = marked.agg(F.greatest(F.max("_ct"), F.lit(prior)).alias("newest"))
        self._write(newest, "arrivals", batch_id)
        now, _ = self._newest(batch_id + 1)
        late = self.lateness * 1_000_000
        self.settle(self._between(batch_id, None if prior is None else prior - late, None if now is None else now - late), batch_id)

    def settle(self, final: DataFrame, batch_id: int) -> None:
        """Take up the calls that this batch has made final: no call before them can still arrive."""
        raise NotImplementedError

    def _between(self, batch_id: int, start: int | None, end: int | None) -> DataFrame:
        """Timely calls received up to this batch and made from ``start`` up to ``end`` (microseconds; an open ``start`` means all)."""
        made = F.unix_micros("called_at")
        timely = self.spark.read.schema(f"{CALL_SCHEMA}, batch_id int").parquet(f"{self.root}/timely").filter(F.col("batch_id") <= batch_id)
        rows = timely.filter(F.lit(False) if end is None else made < end)
        return (rows if start is None else rows.filter(made >= start)).select(*_COLUMNS).distinct()

    def run(self, calls: DataFrame) -> None:
        """Process everything available now, then stop."""
        (
            calls.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").drop("batch_id")

    def decisions(self) -> DataFrame:
        return self._table(self.output)

    def late_calls(self) -> DataFrame:
        """Calls that came too late to be decided, once each."""
        return self._table("late").distinct()


#: Keys that are decided together.  A group costs about a millisecond, so accounts do not get one each.
SHARDS = 64

#: A rule takes what it remembers of a key (None at first) and its next call, as time in microseconds and ok.
#: It returns what to remember, and the call's output value, None if it has nothing to say about it.
Rule = Callable[[object, int, bool], tuple[object, object]]


def decided_in_order(rule: Rule, lasts: Callable[[object, int], bool], value: str):
    """A stateful group function that applies ``rule`` to final calls, each key's in order.

    The state is one JSON text: what the rule remembers of each key, as long as it ``lasts`` at the time of the last call.
    Calls wait for their order as plain numbers, with a number for each key, since one group may hold most of a large log.
    """

    def step(_, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        memory = dict(json.loads(state.get[0])) if state.exists else {}
        numbers, parts, now = {}, [], 0
        for frame in frames:
            codes = np.fromiter((numbers.setdefault(key, len(numbers)) for key in frame["key"]), np.int32, len(frame))
            parts.append((codes, *(frame[c].to_numpy() for c in ("micros", "call_id", "ok"))))
        codes, micros, ids, oks = (np.concatenate(column) for column in zip(*parts, strict=True))
        keys, order = list(numbers), np.lexsort((ids, micros))
        for at in range(0, len(order), 50_000):
            part, told, values = order[at : at + 50_000], [], []
            for i, code, now, ok in zip(part.tolist(), codes[part].tolist(), micros[part].tolist(), oks[part].tolist(), strict=True):
                key = keys[code]
                memory[key], said = rule(memory.get(key), now, ok)
                if said is not None:
                    told.append(i)
                    values.append(said)
            memory = {key: own for key, own in memory.items() if lasts(own, now)}
            yield pd.DataFrame({"key": [keys[code] for code in codes[told]], "call_id": ids[told], "micros": micros[told], value: values})
        state.update((json.dumps(list(memory.items())),))

    return step


class KeyedCallStream(CallStream):
    """A rule with one state per key, which Spark's state store keeps."""

    key = ""
    value = ""  # name and type of the rule's output

    def rule(self) -> tuple[Rule, Callable[[object, int], bool]]:
        """The rule, and whether what it remembers of a key still matters at a time."""
        raise NotImplementedError

    def key_column(self):
        return F.col(self.key)

    def settle(self, final: DataFrame, batch_id: int) -> None:
        self._write(final, "final", batch_id)

    def run(self, calls: DataFrame) -> None:
        super().run(calls)
        self._decide()

    def _decide(self) -> None:
        """Run the rule over the final calls that it has not seen, and stop."""
        final = self.spark.readStream.schema(CALL_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/final")
        keyed = final.select(self.key_column().alias("key"), F.unix_micros("called_at").alias("micros"), "call_id", "ok")
        keyed = keyed.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(SHARDS)))
        decided = keyed.groupBy("shard").applyInPandasWithState(
            decided_in_order(*self.rule(), self.value.split()[0]),
            f"key string, call_id long, micros long, {self.value}",
            "state string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        (
            decided.select(F.col("key").alias(self.key), F.timestamp_micros("micros").alias("called_at"), "*")
            .drop("key", "micros")
            .writeStream.format("parquet")
            .option("path", f"{self.root}/{self.output}")
            .option("checkpointLocation", f"{self.root}/decided")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def drain(self) -> None:
        """Decide the calls still held, for when no earlier call is expected any more.

        The stream can go on afterwards.  Calls made before the last one decided
        here then count as late, since they can no longer be decided in order.
        """
        newest, number = self._newest()
        if newest is None:
            return
        late = self.lateness * 1_000_000
        # The folder is named after the newest call, so a drain that runs again after a failure replaces its rows.
        path = f"{self.root}/final/drained-{newest}"
        self._between(number, newest - late, newest + 1).write.mode("overwrite").parquet(path)
        last = self.spark.read.schema(CALL_SCHEMA).parquet(path).agg(F.max(F.unix_micros("called_at"))).first()[0]
        if last is not None:
            arrived = self.spark.createDataFrame([(last + late + 1,)], "newest long")
            arrived.coalesce(1).write.mode("append").parquet(f"{self.root}/arrivals/batch_id={number - 1}")
        self._decide()


class RateLimitStream(KeyedCallStream):
    """The per-account sliding-window limit; it remembers the last admitted times of each key."""

    key = "account_key"
    value = "limited boolean"

    def __init__(self, spark, root, max_calls=ops.MAX_CALLS, time_window=ops.TIME_WINDOW_SECONDS, **kw):
        super().__init__(spark, root, **kw)
        self.max_calls = max_calls
        self.time_window = time_window

    def key_column(self):
        return ops.account_key(F.col("account_id"))

    def rule(self):
        most, window = self.max_calls, self.time_window * 1_000_000

        def limit(admitted, t, _):
            admitted = [x for x in admitted or () if t - x < window]
            limited = len(admitted) >= most
            return admitted if limited else [*admitted, t], limited

        return limit, lambda admitted, now: bool(admitted) and now - admitted[-1] < window

    def decisions(self) -> DataFrame:
        return super().decisions().select("call_id", "account_key", "called_at", "limited")


class FailureStreakStream(KeyedCallStream):
    """Outage alerts; it remembers the number of consecutive failures of each service."""

    output = "alerts"
    key = "service"
    value = "streak int"

    def __init__(self, spark, root, max_errors=ops.MAX_ERRORS, timeout_seconds=ops.TIMEOUT_SECONDS, **kw):
        super().__init__(spark, root, **kw)
        self.max_errors = max_errors
        self.timeout = timeout_seconds

    def rule(self):
        least = self.max_errors

        def count(streak, _, ok):
            streak = 0 if ok else (streak or 0) + 1
            return streak, streak if streak >= least else None

        return count, lambda streak, _: streak > 0

    def decisions(self) -> DataFrame:
        until = (F.col("called_at") + F.make_interval(secs=F.lit(self.timeout))).alias("open_until")
        return super().decisions().select("service", "call_id", "called_at", "streak", until)


class GuardedLookupStream(CallStream):
    """Breaker, rate limiter and lookups over the call stream.

    Breaker and limiter share no key, so each batch decides the calls that have
    become final with the batch replay (:func:`ledgerlens.operators.guarded.guarded_replay`).
    It goes on from the state that the batch before has written.
    """

    output = "statuses"

    def __init__(self, spark, root, gold: DataFrame, **kw):
        super().__init__(spark, root, **kw)
        self.gold = gold

    def settle(self, final: DataFrame, batch_id: int) -> None:
        start = NOTHING
        if batch_id:
            states = self.spark.read.schema("state string, batch_id int").parquet(f"{self.root}/states")
            start = states.filter(F.col("batch_id") < batch_id).agg(F.max_by("state", "batch_id")).first()[0] or NOTHING
        found, end = guarded_replay(prepare_calls(final, self.gold), start=start)
        self._write(found, "statuses", batch_id)
        self._write(self.spark.createDataFrame([(end,)], "state string"), "states", batch_id)

    def drain(self) -> None:
        """Decide the calls still held, for when no earlier call is expected any more.  The stream ends with it."""
        newest, number = self._newest()
        if newest is not None:
            self.settle(self._between(number, newest - self.lateness * 1_000_000, newest + 1), number)
