"""Bronze to silver: normalize, filter, enrich and deduplicate ledger rows.

The order matters: ids are trimmed before the integrity filter, so padded
blanks fail it, and types are normalized before the dedup, so a padded
lower-case copy merges with its clean twin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_text
from ledgerlens.schemas import DEDUP_KEYS, HIGH_RISK_TYPES, SILVER_COLUMNS, SILVER_RENAMES


def standardize_columns(bronze: DataFrame, *also: str) -> DataFrame:
    """Select the 11 bronze columns under silver names, and those in ``also``; trims ids, normalizes the type.

    ``trim`` removes only the space U+0020; tabs and other white space stay.
    """
    exprs = []
    for src, dst in SILVER_RENAMES:
        c = F.col(src)
        if dst == "tx_type":
            c = normalize_text(c, upper=True)
        elif dst in ("originator_id", "beneficiary_id"):
            c = normalize_text(c)
        exprs.append(c.alias(dst))
    return bronze.select(*exprs, *also)


def integrity_ok(amount: Column, originator: Column, beneficiary: Column) -> Column:
    """The silver filter: a non-negative amount (NaN and infinity pass) and both ids present."""
    return (
        (amount >= 0)
        & originator.isNotNull()
        & (originator != "")
        & beneficiary.isNotNull()
        & (beneficiary != "")
    )


def integrity_filter(df: DataFrame) -> DataFrame:
    """Keep rows that pass ``integrity_ok`` on silver column names."""
    return df.filter(
        integrity_ok(F.col("amount"), F.col("originator_id"), F.col("beneficiary_id"))
    )


def balance_discrepancy(old: Column, amount: Column, new: Column) -> Column:
    """|(old - amount) - new|: every row is treated as a debit of the sender."""
    return F.abs((old - amount) - new)


def high_risk_flag(tx_type: Column, types=HIGH_RISK_TYPES) -> Column:
    """1 for a high-risk type, else 0; a NULL type gives 0."""
    return F.when(tx_type.isin(*types), F.lit(1)).otherwise(F.lit(0))


def ingest_timestamp(as_of=None) -> Column:
    """The run's ingest time: ``as_of`` when given, else the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def enrich(df: DataFrame, as_of=None) -> DataFrame:
    """Add the discrepancy, the high-risk flag and the ingest time."""
    return df.select(
        "*",
        balance_discrepancy(
            F.col("old_balance_orig"), F.col("amount"), F.col("new_balance_orig")
        ).alias("orig_balance_discrepancy"),
        high_risk_flag(F.col("tx_type")).alias("is_high_risk_tx_type"),
        ingest_timestamp(as_of).alias("ingested_at"),
    )


# Which of several rows sharing the dedup key survives: a raised system flag
# and a fraud label are never dropped, then the lowest balances win.
def survivor_order() -> list[Column]:
    return [
        F.col("is_system_flagged").desc_nulls_last(),
        F.col("is_actual_fraud").desc_nulls_last(),
        F.col("old_balance_orig").asc_nulls_last(),
        F.col("new_balance_orig").asc_nulls_last(),
        F.col("old_balance_dest").asc_nulls_last(),
        F.col("new_balance_dest").asc_nulls_last(),
    ]


def dedup_transactions(df: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """One row per dedup key (NULLs and NaNs equal), the survivor by ``survivor_order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated rows are cut map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*survivor_order())
    return (
        df.withColumn("_survivor", F.row_number().over(w))
        .filter(F.col("_survivor") == 1)
        .drop("_survivor")
    )


def clean_rows(bronze: DataFrame, as_of=None, *also: str) -> DataFrame:
    """Normalized, filtered and enriched rows, before the dedup, with the bronze columns in ``also``."""
    return enrich(integrity_filter(standardize_columns(bronze, *also)), as_of)


def silver_transform(bronze: DataFrame, as_of=None) -> DataFrame:
    """Bronze rows to silver: normalize, filter, enrich, then deduplicate."""
    return dedup_transactions(clean_rows(bronze, as_of)).select(*SILVER_COLUMNS)


def reject_reason(bronze: DataFrame) -> Column:
    """The first integrity check a bronze row breaks, or NULL if it passes."""
    orig = F.trim(F.col("nameOrig"))
    dest = F.trim(F.col("nameDest"))
    return (
        F.when(F.col("amount").isNull(), F.lit("amount_null"))
        .when(F.col("amount") < 0, F.lit("amount_negative"))
        .when(orig.isNull() | (orig == ""), F.lit("originator_missing"))
        .when(dest.isNull() | (dest == ""), F.lit("beneficiary_missing"))
    )


def integrity_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows the silver filter drops, unchanged, with the first rule each breaks."""
    return bronze.select("*", reject_reason(bronze).alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Dedup-key groups of filtered rows holding more than one row.

    ``n_variants`` counts distinct rows over the 11 normalized columns (1 means
    exact copies only); ``flag_conflict`` marks groups holding both a 0 and a 1
    system flag, where the survivor choice decides the outcome.

    Nearly all rows differ, so counting them where they are read saves nothing and takes
    memory for a whole split of the input.  They are dealt out first, into small partitions.
    """
    normalized = [dst for _, dst in SILVER_RENAMES]
    rows = integrity_filter(standardize_columns(bronze)).repartition(*normalized)
    flag = F.col("is_system_flagged")
    return (
        rows.groupBy(*normalized)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*DEDUP_KEYS)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_variants"),
            F.coalesce(F.max(flag == 0), F.lit(False)).alias("_has0"),
            F.coalesce(F.max(flag == 1), F.lit(False)).alias("_has1"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            *DEDUP_KEYS,
            "n_rows",
            "n_variants",
            (F.col("_has0") & F.col("_has1")).alias("flag_conflict"),
        )
    )


# Reference SQL (DuckDB dialect, tables as views) for the cleaned, deduplicated
# silver rows without the ingest stamp; the stamped form adds ``ingested_at``.
SILVER_ROWS_SQL = """
WITH n AS (
  SELECT step, trim(upper(type), ' ') AS tx_type, amount,
         trim(nameOrig, ' ') AS originator_id, oldbalanceOrg AS old_balance_orig,
         newbalanceOrig AS new_balance_orig, trim(nameDest, ' ') AS beneficiary_id,
         oldbalanceDest AS old_balance_dest, newbalanceDest AS new_balance_dest,
         isFraud AS is_actual_fraud, isFlaggedFraud AS is_system_flagged
  FROM ledger_raw
), f AS (
  SELECT *, abs((old_balance_orig - amount) - new_balance_orig) AS orig_balance_discrepancy,
         CASE WHEN tx_type IN ('TRANSFER', 'CASH_OUT') THEN 1 ELSE 0 END AS is_high_risk_tx_type
  FROM n
  WHERE amount >= 0 AND originator_id <> '' AND beneficiary_id <> ''
), r AS (
  SELECT *, row_number() OVER (
           PARTITION BY step, originator_id, beneficiary_id, amount, tx_type
           ORDER BY is_system_flagged DESC NULLS LAST, is_actual_fraud DESC NULLS LAST,
                    old_balance_orig ASC NULLS LAST, new_balance_orig ASC NULLS LAST,
                    old_balance_dest ASC NULLS LAST, new_balance_dest ASC NULLS LAST) AS rn
  FROM f
)
SELECT step, tx_type, amount, originator_id, old_balance_orig, new_balance_orig, beneficiary_id,
       old_balance_dest, new_balance_dest, is_actual_fraud, is_system_flagged,
       orig_balance_discrepancy, is_high_risk_tx_type
FROM r WHERE rn = 1
"""

# Reference SQL for the integrity quarantine: failing bronze rows and their first broken rule.
INTEGRITY_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN amount IS NULL THEN 'amount_null'
                 WHEN amount < 0 THEN 'amount_negative'
                 WHEN trim(nameOrig, ' ') IS NULL OR trim(nameOrig, ' ') = '' THEN 'originator_missing'
                 WHEN trim(nameDest, ' ') IS NULL OR trim(nameDest, ' ') = '' THEN 'beneficiary_missing'
            END AS reason
  FROM ledger_raw) AS t
WHERE reason IS NOT NULL
"""

# Reference SQL for dedup-key groups holding more than one filtered row.
DUPLICATE_GROUPS_SQL = """
WITH n AS (
  SELECT step, trim(upper(type), ' ') AS tx_type, amount,
         trim(nameOrig, ' ') AS originator_id, oldbalanceOrg AS o1, newbalanceOrig AS o2,
         trim(nameDest, ' ') AS beneficiary_id, oldbalanceDest AS d1, newbalanceDest AS d2,
         isFraud AS fr, isFlaggedFraud AS fl
  FROM ledger_raw
), f AS (SELECT * FROM n WHERE amount >= 0 AND originator_id <> '' AND beneficiary_id <> '')
SELECT step, originator_id, beneficiary_id, amount, tx_type, count(*) AS n_rows,
       count(DISTINCT (step, tx_type, amount, originator_id, o1, o2, beneficiary_id, d1, d2, fr, fl)) AS n_variants,
       coalesce(bool_or(fl = 0), false) AND coalesce(bool_or(fl = 1), false) AS flag_conflict
FROM f
GROUP BY step, originator_id, beneficiary_id, amount, tx_type
HAVING count(*) > 1
"""
