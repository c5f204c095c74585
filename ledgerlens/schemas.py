"""Declared schemas of the ledger layers and of the lookup results."""

from pyspark.sql import types as T

# Raw landing CSV and bronze: the 11 ledger columns, in file order.
BRONZE = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

# Bronze name -> silver name, in silver column order.
SILVER_RENAMES = [
    ("step", "step"),
    ("type", "tx_type"),
    ("amount", "amount"),
    ("nameOrig", "originator_id"),
    ("oldbalanceOrg", "old_balance_orig"),
    ("newbalanceOrig", "new_balance_orig"),
    ("nameDest", "beneficiary_id"),
    ("oldbalanceDest", "old_balance_dest"),
    ("newbalanceDest", "new_balance_dest"),
    ("isFraud", "is_actual_fraud"),
    ("isFlaggedFraud", "is_system_flagged"),
]

SILVER_COLUMNS = [s for _, s in SILVER_RENAMES] + [
    "orig_balance_discrepancy",
    "is_high_risk_tx_type",
    "ingested_at",
]

# The dedup key of silver: one row per transaction.
DEDUP_KEYS = ["step", "originator_id", "beneficiary_id", "amount", "tx_type"]

GOLD_COLUMNS = [
    "account_id",
    "total_transactions",
    "total_volume_moved",
    "avg_tx_size",
    "high_risk_tx_count",
    "total_discrepancy_amount",
    "has_prior_system_flags",
]

# Columns a recent-transactions lookup returns, after its rank.
RECENT_COLUMNS = [
    "step",
    "tx_type",
    "amount",
    "beneficiary_id",
    "is_high_risk_tx_type",
    "orig_balance_discrepancy",
]

# Transaction types that count as high risk.
HIGH_RISK_TYPES = ("TRANSFER", "CASH_OUT")
