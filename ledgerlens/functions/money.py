"""Exact money aggregation.

Summing doubles gives results that depend on the order of the rows, and
rounding a double to cents is not stable across engines (1.005 rounds
differently).  Money measures are therefore aggregated in two parts:

* ``exact_parts`` adds each value taken to six decimal places as a decimal,
  its multiples of 10^20 apart from the rest, so that no sum overflows.  It
  counts the values, and notes whether any value has no decimal form (NaN,
  infinity or 10^32 and more), with the plain floating-point sum as a fallback;
* ``finish_sum`` and ``finish_mean`` round those parts half-up to cents.

Both halves are plain Spark expressions, so the aggregation keeps its
partial (map-side) step and stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

MICRO = T.DecimalType(38, 6)

#: What is counted in whole multiples, apart from the rest of a value.
_UNIT = Decimal(10**20)

#: The parts of a measure, and how those of several groups are combined.
_PARTS = {"high": F.sum, "dec": F.sum, "n": F.sum, "odd": F.max, "float": F.sum}


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_parts(value: Column, prefix: str) -> list[Column]:
    """Aggregates from which ``finish_sum`` / ``finish_mean`` build a rounded measure."""
    dec = value.try_cast(MICRO)
    large = F.abs(value) >= float(_UNIT)
    return [
        F.sum(F.when(large, _int_div(dec, F.lit(_UNIT))).otherwise(F.lit(0)).cast(T.DecimalType(12, 0))).alias(f"{prefix}__high"),
        F.sum(F.when(large, dec % F.lit(_UNIT)).otherwise(dec).cast(T.DecimalType(26, 6))).alias(f"{prefix}__dec"),
        F.count(value).alias(f"{prefix}__n"),
        F.max(F.when(value.isNotNull() & dec.isNull(), F.lit(1))).alias(f"{prefix}__odd"),
        F.sum(value).alias(f"{prefix}__float"),
    ]


def _total(prefix: str) -> tuple[Column, Column, Column]:
    """The sum as a decimal with six places, whether it is too large for them, and the sum without places."""
    high, dec = (F.col(f"{prefix}__{p}") for p in ("high", "dec"))
    units = (high * F.lit(_UNIT)).cast(T.DecimalType(38, 0))
    return (
        F.when(high == 0, dec.cast(MICRO)).otherwise((units + dec).cast(MICRO)),
        F.abs(high) >= 10**12 - 1,
        (units + F.round(dec, 0)).cast("double"),
    )


def finish_sum(prefix: str) -> Column:
    """Sum rounded half-up to cents; NULL when no value was present."""
    odd, flt = (F.col(f"{prefix}__{p}") for p in ("odd", "float"))
    total, vast, whole = _total(prefix)
    return F.when(odd.isNotNull(), F.round(flt, 2)).when(vast, whole).otherwise(F.round(total, 2).cast("double"))


def finish_mean(prefix: str) -> Column:
    """Mean rounded half-up to cents, without rounding twice.

    The exact sum is split into a whole multiple of the count and a remainder.
    Only the remainder, smaller than the count, is turned into cents, so no
    amount that fits the sum can overflow.
    Non-negative sums only (amounts pass the integrity filter at >= 0).
    """
    n, odd, flt = (F.col(f"{prefix}__{p}") for p in ("n", "odd", "float"))
    total, vast, whole = _total(prefix)
    count = F.when(n > 0, n.cast(T.DecimalType(20, 0)))
    rest = total % count
    mean = ((total - rest) / count).cast(T.DecimalType(36, 0))
    cents = _int_div(rest * F.lit(200) + count, count * F.lit(2))
    exact = (mean + (cents / F.lit(100)).cast(T.DecimalType(4, 2))).cast("double")
    return F.when(odd.isNotNull(), F.round(flt / n, 2)).when(vast, whole / n).otherwise(exact)


def _int_div(num: Column, den: Column) -> Column:
    # Integral division of decimals is exact in Spark; there is no Column
    # method for it, so it is called by its SQL name.
    return F.call_function("div", num, den)


def drop_parts(df, *prefixes: str):
    """Drop the helper columns left by ``exact_parts``."""
    return df.drop(*[f"{p}__{s}" for p in prefixes for s in _PARTS])


def money_sum(df, group_cols, value: str, out: str):
    """Group ``df`` and add ``out``: the exact cent-rounded sum of ``value``."""
    parts = exact_parts(F.col(value), out)
    res = df.groupBy(*group_cols).agg(*parts)
    return drop_parts(res.withColumn(out, finish_sum(out)), out)


def merge_parts(prefix: str) -> list[Column]:
    """Aggregates that combine ``exact_parts`` columns of several partial groups."""
    return [how(f"{prefix}__{part}").alias(f"{prefix}__{part}") for part, how in _PARTS.items()]


def running_parts(prefix: str, window: WindowSpec) -> dict[str, Column]:
    """``exact_parts`` columns combined over the rows of ``window``."""
    return {f"{prefix}__{part}": how(f"{prefix}__{part}").over(window) for part, how in _PARTS.items()}
