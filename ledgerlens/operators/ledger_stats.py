"""Analytics over silver beyond the gold profile: time series, edges, receivers, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_parts, finish_sum, is_finite


def hourly_ledger_totals(silver: DataFrame) -> DataFrame:
    """Per ledger step: rows, volume, high-risk rows, discrepancy total and distinct senders."""
    agg = (
        silver.filter(F.col("step").isNotNull())
        .groupBy("step")
        .agg(
            F.count(F.lit(1)).alias("n_tx"),
            F.sum("is_high_risk_tx_type").cast("long").alias("n_high_risk"),
            F.count_distinct("originator_id").alias("n_senders"),
            *exact_parts(F.col("amount"), "vol"),
            *exact_parts(F.col("orig_balance_discrepancy"), "disc"),
        )
    )
    return agg.select(
        "step",
        "n_tx",
        finish_sum("vol").alias("volume"),
        "n_high_risk",
        finish_sum("disc").alias("discrepancy_total"),
        "n_senders",
    )


def counterparty_edges(silver: DataFrame) -> DataFrame:
    """Sender-to-beneficiary edges: counts, high-risk rows, volume and step span."""
    agg = silver.groupBy("originator_id", "beneficiary_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum("is_high_risk_tx_type").cast("long").alias("n_high_risk"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        *exact_parts(F.col("amount"), "vol"),
    )
    return agg.select(
        "originator_id",
        "beneficiary_id",
        "n_tx",
        "n_high_risk",
        finish_sum("vol").alias("volume"),
        "first_step",
        "last_step",
    )


def beneficiary_profiles(silver: DataFrame) -> DataFrame:
    """Profiles from the receiving side, with whether the receiver also sends."""
    received = silver.groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count_distinct("originator_id").alias("n_senders"),
        F.sum("is_high_risk_tx_type").cast("long").alias("n_high_risk"),
        *exact_parts(F.col("amount"), "vol"),
    )
    senders = (
        silver.select(F.col("originator_id").alias("beneficiary_id"))
        .distinct()
        .withColumn("_sends", F.lit(True))
    )
    return received.join(senders, "beneficiary_id", "left").select(
        "beneficiary_id",
        "n_received",
        "n_senders",
        finish_sum("vol").alias("volume_received"),
        "n_high_risk",
        F.coalesce(F.col("_sends"), F.lit(False)).alias("is_also_sender"),
    )


def flag_confusion(silver: DataFrame) -> DataFrame:
    """System flag against the fraud label per type; any non-zero value counts as 1."""
    flag = F.col("is_system_flagged")
    fraud = F.col("is_actual_fraud")
    known = flag.isNotNull() & fraud.isNotNull()

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return silver.groupBy("tx_type").agg(
        F.count(F.lit(1)).alias("n_tx"),
        n(known & (flag != 0) & (fraud != 0)).alias("both_1"),
        n(known & (flag != 0) & (fraud == 0)).alias("flag_only"),
        n(known & (flag == 0) & (fraud != 0)).alias("fraud_only"),
        n(known & (flag == 0) & (fraud == 0)).alias("neither"),
        n(~known).alias("n_unknown"),
    )


def discrepancy_sources(silver: DataFrame) -> DataFrame:
    """Per sender, the single row contributing most to its discrepancy, and its share.

    A min over a struct whose leading fields encode the order picks the row
    in one aggregation, so a hot sender is reduced map-side instead of being
    sorted in one task.  Ties follow the recent-transactions order.
    """
    d = F.col("orig_balance_discrepancy")
    amount = F.col("amount")
    candidate = F.when(
        is_finite(d) & (d > 0),
        F.struct(
            (-d).alias("k0"),
            F.col("step").isNull().alias("k1"),
            (-F.col("step")).alias("k2"),
            amount.isNull().alias("k3"),
            (~F.isnan(amount)).alias("k4"),
            (-amount).alias("k5"),
            F.col("beneficiary_id").isNull().alias("k6"),
            F.col("beneficiary_id").alias("k7"),
            F.col("tx_type").isNull().alias("k8"),
            F.col("tx_type").alias("k9"),
            F.col("step").alias("step"),
            F.col("tx_type").alias("tx_type"),
            amount.alias("amount"),
            F.col("beneficiary_id").alias("beneficiary_id"),
            d.alias("orig_balance_discrepancy"),
        ),
    )
    agg = silver.groupBy(F.col("originator_id").alias("account_id")).agg(
        F.min(candidate).alias("top"),
        F.sum(F.when(is_finite(d), d)).alias("_total"),
    )
    return agg.filter(F.col("top").isNotNull()).select(
        "account_id",
        "top.step",
        "top.tx_type",
        "top.amount",
        "top.beneficiary_id",
        "top.orig_balance_discrepancy",
        (F.col("top.orig_balance_discrepancy") / F.col("_total")).alias("share"),
    )


def account_velocity(silver: DataFrame, span: int = 24) -> DataFrame:
    """Most transactions a sender made within any ``span`` consecutive steps.

    Rows are first counted per (account, step), which bounds the per-account
    window input by the number of distinct steps, so a hot sender costs no
    more than any other.
    """
    per_step = (
        silver.filter(F.col("step").isNotNull())
        .groupBy(F.col("originator_id").alias("account_id"), "step")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("account_id").orderBy("step").rangeBetween(0, span - 1)
    windows = per_step.select("account_id", "step", F.sum("c").over(w).alias("n"))
    best = windows.groupBy("account_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("step")).alias("neg_step"))).alias("b"),
        F.count(F.lit(1)).alias("n_active_steps"),
    )
    return best.select(
        "account_id",
        F.col("b.n").cast("long").alias("max_tx_24"),
        (-F.col("b.neg_step")).cast("int").alias("window_start"),
        "n_active_steps",
    )


_VOL = (
    "CASE WHEN bool_or(amount IS NOT NULL AND try_cast(amount AS DECIMAL(38,6)) IS NULL) "
    "THEN round(sum(amount), 2) ELSE CAST(round(sum(try_cast(amount AS DECIMAL(38,6))), 2) AS DOUBLE) END"
)
_DISC = _VOL.replace("amount", "orig_balance_discrepancy")

# Reference SQL (DuckDB) for per-step totals over silver.
HOURLY_TOTALS_SQL = f"""
WITH silver AS ({{silver}})
SELECT step, count(*) AS n_tx, {_VOL} AS volume,
       CAST(sum(is_high_risk_tx_type) AS BIGINT) AS n_high_risk,
       {_DISC} AS discrepancy_total, count(DISTINCT originator_id) AS n_senders
FROM silver WHERE step IS NOT NULL GROUP BY step
"""

# Reference SQL for sender-to-beneficiary edges.
COUNTERPARTY_EDGES_SQL = f"""
WITH silver AS ({{silver}})
SELECT originator_id, beneficiary_id, count(*) AS n_tx,
       CAST(sum(is_high_risk_tx_type) AS BIGINT) AS n_high_risk, {_VOL} AS volume,
       min(step) AS first_step, max(step) AS last_step
FROM silver GROUP BY originator_id, beneficiary_id
"""

# Reference SQL for receiving-side profiles.
BENEFICIARY_PROFILES_SQL = f"""
WITH silver AS ({{silver}}), senders AS (SELECT DISTINCT originator_id FROM silver)
SELECT beneficiary_id, count(*) AS n_received, count(DISTINCT originator_id) AS n_senders,
       {_VOL} AS volume_received, CAST(sum(is_high_risk_tx_type) AS BIGINT) AS n_high_risk,
       beneficiary_id IN (SELECT originator_id FROM senders) AS is_also_sender
FROM silver GROUP BY beneficiary_id
"""

# Reference SQL for flag-against-label counts per type.
FLAG_CONFUSION_SQL = """
WITH silver AS ({silver})
SELECT tx_type, count(*) AS n_tx,
  count(*) FILTER (WHERE is_system_flagged <> 0 AND is_actual_fraud <> 0) AS both_1,
  count(*) FILTER (WHERE is_system_flagged <> 0 AND is_actual_fraud = 0) AS flag_only,
  count(*) FILTER (WHERE is_system_flagged = 0 AND is_actual_fraud <> 0) AS fraud_only,
  count(*) FILTER (WHERE is_system_flagged = 0 AND is_actual_fraud = 0) AS neither,
  count(*) FILTER (WHERE is_system_flagged IS NULL OR is_actual_fraud IS NULL) AS n_unknown
FROM silver GROUP BY tx_type
"""

# Reference SQL for the 24-step velocity per sender.
ACCOUNT_VELOCITY_SQL = """
WITH silver AS ({silver}),
s AS (SELECT originator_id AS account_id, step, count(*) AS c FROM silver WHERE step IS NOT NULL GROUP BY 1, 2),
w AS (SELECT a.account_id, a.step, sum(b.c) AS n FROM s a JOIN s b
        ON a.account_id = b.account_id AND b.step BETWEEN a.step AND a.step + 23 GROUP BY 1, 2)
SELECT account_id, CAST(max(n) AS BIGINT) AS max_tx_24,
       CAST(arg_min(step, struct_pack(neg := -n, s := step)) AS INTEGER) AS window_start,
       count(*) AS n_active_steps
FROM w GROUP BY account_id
"""


def reference_sql(name: str) -> str:
    from ledgerlens.operators.cleaning import SILVER_ROWS_SQL

    return {
        "hourly_ledger_totals": HOURLY_TOTALS_SQL,
        "counterparty_edges": COUNTERPARTY_EDGES_SQL,
        "beneficiary_profiles": BENEFICIARY_PROFILES_SQL,
        "flag_confusion": FLAG_CONFUSION_SQL,
        "account_velocity": ACCOUNT_VELOCITY_SQL,
    }[name].format(silver=SILVER_ROWS_SQL)
