"""Silver to gold: one risk profile per sending account, and what is read off it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.money import drop_parts, exact_parts, finish_mean, finish_sum, merge_parts, running_parts
from ledgerlens.schemas import GOLD_COLUMNS


def step_day(step: Column) -> Column:
    """The ledger day of a step (steps 1-24 are day 1); NULL for a NULL step."""
    return (F.floor((step - 1) / 24) + 1).cast("int")


def risk_profiles(silver: DataFrame) -> DataFrame:
    """Gold: group silver by sender and compute the six risk measures.

    Receive-only accounts get no row.  Money measures are exact on values
    taken to six decimals and rounded half-up to cents (see
    :mod:`ledgerlens.functions.money`).
    """
    agg = silver.groupBy(F.col("originator_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_high_risk_tx_type").cast("long").alias("high_risk_tx_count"),
        F.max("is_system_flagged").alias("has_prior_system_flags"),
        *exact_parts(F.col("amount"), "vol"),
        *exact_parts(F.col("orig_balance_discrepancy"), "disc"),
    )
    out = agg.select(
        "*",
        finish_sum("vol").alias("total_volume_moved"),
        finish_mean("vol").alias("avg_tx_size"),
        finish_sum("disc").alias("total_discrepancy_amount"),
    )
    return drop_parts(out, "vol", "disc").select(*GOLD_COLUMNS)


def profile_parts(silver: DataFrame, *by: str) -> DataFrame:
    """Partial gold measures per sender and ``by`` columns, to be merged later.

    Every gold measure is decomposable (counts, sums, a max and the exact
    money parts), so gold for a set of accounts can be rebuilt from these
    parts without rereading their silver rows.
    """
    return silver.groupBy(F.col("originator_id").alias("account_id"), *by).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_high_risk_tx_type").cast("long").alias("high_risk_tx_count"),
        F.max("is_system_flagged").alias("has_prior_system_flags"),
        *exact_parts(F.col("amount"), "vol"),
        *exact_parts(F.col("orig_balance_discrepancy"), "disc"),
    )


def profiles_from_parts(parts: DataFrame) -> DataFrame:
    """Gold rows from partial measures (see :func:`profile_parts`)."""
    agg = parts.groupBy("account_id").agg(
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("high_risk_tx_count").cast("long").alias("high_risk_tx_count"),
        F.max("has_prior_system_flags").alias("has_prior_system_flags"),
        *merge_parts("vol"),
        *merge_parts("disc"),
    )
    out = agg.select(
        "*",
        finish_sum("vol").alias("total_volume_moved"),
        finish_mean("vol").alias("avg_tx_size"),
        finish_sum("disc").alias("total_discrepancy_amount"),
    )
    return drop_parts(out, "vol", "disc").select(*GOLD_COLUMNS)


def profile_history(silver: DataFrame) -> DataFrame:
    """Every account's profile as it stood at the end of each ledger day on which it sent something.

    A profile holds from ``valid_from`` to ``valid_to`` (days; NULL while it is the latest).
    The day's measures are added up first; running sums over them give the
    profiles, so an account costs one row per day, however many transactions it
    has.  Rows without a step belong to no day and are left out.
    """
    timed = silver.filter(F.col("step").isNotNull()).withColumn("valid_from", step_day(F.col("step")))
    parts = profile_parts(timed, "valid_from")
    days = Window.partitionBy("account_id").orderBy("valid_from")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = parts.select(
        "account_id",
        "valid_from",
        (F.lead("valid_from").over(days) - 1).cast("int").alias("valid_to"),
        F.sum("total_transactions").over(so_far).alias("total_transactions"),
        F.sum("high_risk_tx_count").over(so_far).alias("high_risk_tx_count"),
        F.max("has_prior_system_flags").over(so_far).alias("has_prior_system_flags"),
        *[c.alias(name) for prefix in ("vol", "disc") for name, c in running_parts(prefix, so_far).items()],
    )
    return running.select(
        "account_id",
        "valid_from",
        "valid_to",
        "total_transactions",
        finish_sum("vol").alias("total_volume_moved"),
        finish_mean("vol").alias("avg_tx_size"),
        "high_risk_tx_count",
        finish_sum("disc").alias("total_discrepancy_amount"),
        "has_prior_system_flags",
    )


def severity_of(total_discrepancy: Column) -> Column:
    """SEVERE above zero (NaN included), CLEAR at zero, UNKNOWN when NULL."""
    return (
        F.when(total_discrepancy.isNull(), F.lit("UNKNOWN"))
        .when(total_discrepancy > 0, F.lit("SEVERE"))
        .otherwise(F.lit("CLEAR"))
    )


def ledger_severity(gold: DataFrame) -> DataFrame:
    """Grade each profile from its rounded discrepancy total."""
    return gold.select(
        "account_id",
        "total_discrepancy_amount",
        severity_of(F.col("total_discrepancy_amount")).alias("severity"),
    )


def severity_counts(gold: DataFrame) -> DataFrame:
    """Accounts, flagged accounts and discrepancy total per severity grade."""
    graded = gold.select(
        severity_of(F.col("total_discrepancy_amount")).alias("severity"),
        "total_discrepancy_amount",
        "has_prior_system_flags",
    )
    agg = graded.groupBy("severity").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count(F.when(F.col("has_prior_system_flags") == 1, F.lit(1))).alias("n_flagged"),
        *exact_parts(F.col("total_discrepancy_amount"), "tot"),
    )
    return agg.select(
        "severity", "n_accounts", "n_flagged", finish_sum("tot").alias("discrepancy_total")
    )


def top_discrepancy_accounts(gold: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the largest discrepancy (NULL and NaN left out), ranked.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its best ``k`` rows and only those are merged.
    """
    d = F.col("total_discrepancy_amount")
    top = (
        gold.filter(d.isNotNull() & ~F.isnan(d))
        .orderBy(d.desc(), F.col("account_id").asc())
        .limit(k)
    )
    w = Window.orderBy(d.desc(), F.col("account_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "account_id",
        "total_discrepancy_amount",
        "total_transactions",
        "has_prior_system_flags",
    )


def money_text(c: Column) -> Column:
    """An amount as plain text with exactly two decimals and no exponent."""
    return (
        F.when(c.isNull(), F.lit("unknown"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == float("inf"), F.lit("Infinity"))
        .when(c == float("-inf"), F.lit("-Infinity"))
        .otherwise(c.try_cast(T.DecimalType(38, 2)).cast("string"))
    )


def summary_text(gold_with_severity: DataFrame) -> Column:
    """A plain-language finding built from one gold row and its severity.

    States the severity word, discrepancy, volume, average size, high-risk
    count and prior flags.  It names no account, so it can be shown to a
    requester after masking without leaking another id.
    """
    sev = F.col("severity")
    flags = F.col("has_prior_system_flags")
    headline = (
        F.when(sev == "SEVERE", F.lit("Severity SEVERE: this account shows a severe ledger violation."))
        .when(sev == "CLEAR", F.lit("Severity CLEAR: the ledger balances for this account reconcile."))
        .otherwise(F.lit("Severity UNKNOWN: the balance discrepancy cannot be computed because balances are missing."))
    )
    flag_text = (
        F.when(flags.isNull(), F.lit("unknown"))
        .when(flags > 0, F.lit("yes"))
        .otherwise(F.lit("no"))
    )
    return F.concat_ws(
        " ",
        headline,
        F.concat(F.lit("Total discrepancy: "), money_text(F.col("total_discrepancy_amount")), F.lit(".")),
        F.concat(
            F.lit("Total volume moved: "),
            money_text(F.col("total_volume_moved")),
            F.lit(" over "),
            F.col("total_transactions").cast("string"),
            F.lit(" transactions, average size "),
            money_text(F.col("avg_tx_size")),
            F.lit("."),
        ),
        F.concat(F.lit("High-risk transactions: "), F.coalesce(F.col("high_risk_tx_count").cast("string"), F.lit("unknown")), F.lit(".")),
        F.concat(F.lit("Prior system flags: "), flag_text, F.lit(".")),
    )


def audit_summary(gold: DataFrame) -> DataFrame:
    """One finding per account: severity plus a plain-language summary."""
    graded = gold.withColumn("severity", severity_of(F.col("total_discrepancy_amount")))
    return graded.select("account_id", "severity", summary_text(graded).alias("summary"))


def _money_sql(col: str) -> tuple[str, str]:
    """DuckDB expressions for the exact cent-rounded sum and mean of ``col``."""
    odd = f"bool_or({col} IS NOT NULL AND try_cast({col} AS DECIMAL(38,6)) IS NULL)"
    total = f"CASE WHEN {odd} THEN round(sum({col}), 2) ELSE CAST(round(sum(try_cast({col} AS DECIMAL(38,6))), 2) AS DOUBLE) END"
    micro = f"sum(CAST(try_cast({col} AS DECIMAL(38,6)) * 1000000 AS HUGEINT))"
    mean = (
        f"CASE WHEN {odd} THEN round(avg({col}), 2) "
        f"ELSE CAST((2 * {micro} + 10000 * count({col})) // (20000 * count({col})) AS DOUBLE) / 100 END"
    )
    return total, mean


_VOL, _AVG = _money_sql("amount")
_DISC, _ = _money_sql("orig_balance_discrepancy")

# Reference SQL (DuckDB) for gold: one profile per sender over the silver rows.
GOLD_PROFILES_SQL = f"""
WITH silver AS ({{silver}})
SELECT originator_id AS account_id, count(*) AS total_transactions,
       {_VOL} AS total_volume_moved, {_AVG} AS avg_tx_size,
       CAST(sum(is_high_risk_tx_type) AS BIGINT) AS high_risk_tx_count,
       {_DISC} AS total_discrepancy_amount,
       max(is_system_flagged) AS has_prior_system_flags
FROM silver GROUP BY originator_id
"""

# Reference SQL for severity grades of the gold profiles.
LEDGER_SEVERITY_SQL = """
WITH gold AS ({gold})
SELECT account_id, total_discrepancy_amount,
       CASE WHEN total_discrepancy_amount IS NULL THEN 'UNKNOWN'
            WHEN isnan(total_discrepancy_amount) OR total_discrepancy_amount > 0 THEN 'SEVERE'
            ELSE 'CLEAR' END AS severity
FROM gold
"""

_TOT, _ = _money_sql("total_discrepancy_amount")

# Reference SQL for accounts, flags and discrepancy per severity grade.
SEVERITY_COUNTS_SQL = f"""
WITH gold AS ({{gold}}), g AS (
  SELECT *, CASE WHEN total_discrepancy_amount IS NULL THEN 'UNKNOWN'
                 WHEN isnan(total_discrepancy_amount) OR total_discrepancy_amount > 0 THEN 'SEVERE'
                 ELSE 'CLEAR' END AS severity
  FROM gold)
SELECT severity, count(*) AS n_accounts,
       count(*) FILTER (WHERE has_prior_system_flags = 1) AS n_flagged,
       {_TOT} AS discrepancy_total
FROM g GROUP BY severity
"""

# Reference SQL for the ranked top-100 discrepancy accounts.
TOP_DISCREPANCY_SQL = """
WITH gold AS ({gold})
SELECT CAST(row_number() OVER (ORDER BY total_discrepancy_amount DESC, account_id) AS INTEGER) AS rank,
       account_id, total_discrepancy_amount, total_transactions, has_prior_system_flags
FROM gold
WHERE total_discrepancy_amount IS NOT NULL AND NOT isnan(total_discrepancy_amount)
ORDER BY total_discrepancy_amount DESC, account_id
LIMIT 100
"""


def reference_sql(name: str) -> str:
    """Reference SQL of a gold-side query, with its silver and gold inputs inlined."""
    from ledgerlens.operators.cleaning import SILVER_ROWS_SQL

    gold = GOLD_PROFILES_SQL.format(silver=SILVER_ROWS_SQL)
    severity = LEDGER_SEVERITY_SQL.format(gold=gold)
    return {
        "gold_aggregate": gold,
        "ledger_severity": severity,
        "severity_counts": SEVERITY_COUNTS_SQL.format(gold=gold),
        "top_discrepancy_accounts": TOP_DISCREPANCY_SQL.format(gold=gold),
    }[name]
