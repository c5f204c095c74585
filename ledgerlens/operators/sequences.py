"""Ordered scans per key that stay parallel when one key holds much of the data.

A per-key window (``lag``, running sum, running max) puts each key into one
task.  These helpers split a key's rows into time buckets: the scan runs
per (key, bucket), and each bucket adds the carry of the buckets before it,
taken from a small per-(key, bucket) summary table.  A hot key is thus
spread over as many tasks as it has buckets.

Rows are ordered by the time column, then by the tie-break columns; the
order must be total within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _order(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(ts)] + [F.col(c) for c in tiebreak]


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key (NULL for the first)."""
    b = "_scan_bucket"
    base = df.withColumn(b, _bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*keys, b).orderBy(*_order(ts, tiebreak))
    rows = base.withColumn("_scan_in", F.lag(value).over(inner))
    # Summaries come from the windowed rows, so both branches share one shuffle of the input.
    last = rows.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.struct(*_order(ts, tiebreak))).alias("_scan_last")
    )
    outer = Window.partitionBy(*keys).orderBy(b)
    carry = last.select(*keys, b, F.lag("_scan_last").over(outer).alias("_scan_carry"))
    first_in_bucket = F.row_number().over(inner) == 1
    return (
        rows.join(carry, [*keys, b])
        .withColumn(out, F.when(first_in_bucket, F.col("_scan_carry")).otherwise(F.col("_scan_in")))
        .drop(b, "_scan_in", "_scan_carry")
    )


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the running sum or max of ``value`` over the key's rows so far.

    ``inclusive`` counts the current row; otherwise only earlier rows.  An
    empty running max is NULL; an empty running sum is 0.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    b = "_scan_bucket"
    base = df.withColumn(b, _bucket(ts, bucket_seconds))
    end = Window.currentRow if inclusive else -1
    inner = (
        Window.partitionBy(*keys, b)
        .orderBy(*_order(ts, tiebreak))
        .rowsBetween(Window.unboundedPreceding, end)
    )
    rows = base.withColumn("_scan_in", agg(value).over(inner))
    # Summaries come from the windowed rows, so both branches share one shuffle of the input.
    totals = rows.groupBy(*keys, b).agg(agg(value).alias("_scan_total"))
    outer = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, b, agg("_scan_total").over(outer).alias("_scan_carry"))
    if how == "sum":
        combined = F.coalesce(F.col("_scan_in"), F.lit(0)) + F.coalesce(F.col("_scan_carry"), F.lit(0))
    else:
        combined = F.greatest(F.col("_scan_in"), F.col("_scan_carry"))
    return (
        rows.join(carry, [*keys, b])
        .withColumn(out, combined)
        .drop(b, "_scan_in", "_scan_carry")
    )
