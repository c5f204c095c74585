"""Call-log jobs: rate limit, failure streaks, breaker replay, outages, bursts and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import approx
from ledgerlens.operators import calls as ops
from ledgerlens.session import read_table


def unique_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup call log, one row per call_id."""
    return ops.unique_calls(read_table(spark, data_dir, "lookup_calls"))


def rate_limit(spark: SparkSession, data_dir: str, max_calls: int = ops.MAX_CALLS, time_window: int = ops.TIME_WINDOW_SECONDS) -> DataFrame:
    """Calls the per-account sliding-window limit blocks."""
    return ops.rate_limit(unique_calls(spark, data_dir), max_calls, time_window)


def failure_streaks(spark: SparkSession, data_dir: str, max_errors: int = ops.MAX_ERRORS, timeout_seconds: int = ops.TIMEOUT_SECONDS) -> DataFrame:
    """Outage alerts from runs of failed calls per service."""
    return ops.failure_streaks(unique_calls(spark, data_dir), max_errors, timeout_seconds)


def circuit_breaker_replay(spark: SparkSession, data_dir: str, max_errors: int = ops.MAX_ERRORS, timeout_seconds: int = ops.TIMEOUT_SECONDS) -> DataFrame:
    """Calls each service's breaker would have refused."""
    return ops.circuit_breaker_replay(unique_calls(spark, data_dir), max_errors, timeout_seconds)


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal outage windows per service, merged from the alerts."""
    c = unique_calls(spark, data_dir)
    alerts = ops.failure_streaks(c)
    return ops.outage_windows(alerts, c.filter(~F.col("ok")))


def call_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = ops.TIME_WINDOW_SECONDS) -> DataFrame:
    """Bursts of each account key's calls."""
    return ops.call_bursts(unique_calls(spark, data_dir), gap_seconds)


def service_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly calls, failures and latency percentiles per service."""
    return ops.service_health_hourly(unique_calls(spark, data_dir))


def approx_heavy_callers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Account keys taking at least ``share`` of all calls."""
    keyed = unique_calls(spark, data_dir).select(ops.account_key(F.col("account_id")).alias("k"))
    return approx.heavy_keys(keyed, "k", share, out_key="account_key")


def guarded_lookup_calls(spark: SparkSession, data_dir: str, namespace: str = "ledger_audit") -> DataFrame:
    """Final status of every call through breaker, rate limiter and lookups, written as an audit log."""
    from ledgerlens.jobs.ledger import gold
    from ledgerlens.operators.guarded import guarded_lookup_calls as guarded
    from ledgerlens.sources.tables import write_and_read

    log = guarded(read_table(spark, data_dir, "lookup_calls"), gold(spark, data_dir))
    return write_and_read(log, namespace, "lookup_call_audit")
