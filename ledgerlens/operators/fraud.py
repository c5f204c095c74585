"""Fraud risk of ledger rows, learned from the fraud labels of earlier ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import is_finite
from ledgerlens.session import stored

#: Last step whose labels may be learned from: two thirds of the month.
LEARN_UNTIL = 496

_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
_KEYS = ["step", "originator_id", "beneficiary_id", "amount", "tx_type"]


def _size(value: Column) -> Column:
    """The order of magnitude of an amount; 0 where it is missing or not finite."""
    return F.when(is_finite(value), F.log1p(F.abs(value))).otherwise(0.0)


def features(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` with the model's inputs, none of which is ever NULL, NaN or infinite.

    ``history`` holds the silver rows from which accounts are known: how much each has sent and received.
    """
    flagged = F.coalesce(F.col("is_system_flagged") > 0, F.lit(False))
    transfer = F.col("tx_type").eqNullSafe("TRANSFER")
    gap = F.col("orig_balance_discrepancy")
    own = {
        **{f"f_{kind.lower()}": F.col("tx_type").eqNullSafe(kind) for kind in _TYPES},
        "f_flagged": flagged,
        "f_flagged_transfer": flagged & transfer,
        "f_amount": _size(F.col("amount")),
        "f_balance": _size(F.col("old_balance_orig")),
        "f_emptied": F.coalesce((F.col("new_balance_orig") == 0) & (F.col("old_balance_orig") > 0), F.lit(False)),
        "f_gap": _size(gap),
        "f_unknown": ~(is_finite(F.col("amount")) & is_finite(gap)),
    }
    out = rows.withColumns({name: c.cast("double") for name, c in own.items()})
    for account in ("originator_id", "beneficiary_id"):
        known = history.groupBy(account).agg(F.log1p(F.count(F.lit(1))).alias(f"f_{account}"))
        out = out.join(known, account, "left").fillna(0.0, [f"f_{account}"])
    return out


def learn(silver: DataFrame, until: int = LEARN_UNTIL) -> PipelineModel | None:
    """A model of the labelled rows with a step up to ``until``; None without any such row.

    Labels of later rows are never read.  Training goes over its rows several times, so
    their features are written first.
    """
    past = silver.filter(F.col("step") <= until)
    labelled = past.filter(F.col("is_actual_fraud").isNotNull())
    rows = features(labelled, past).withColumn("label", (F.col("is_actual_fraud") != 0).cast("double"))
    names = [c for c in rows.columns if c.startswith("f_")]
    rows = stored(rows.select("label", *names), "fraud", "features")
    if rows.isEmpty():
        return None
    steps = [VectorAssembler(inputCols=names, outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=50)]
    return Pipeline(stages=steps).fit(rows)


def score(model: PipelineModel | None, silver: DataFrame, after: int = LEARN_UNTIL) -> DataFrame:
    """``p_fraud`` of every silver row with a step above ``after``; 0.5 where there is no model."""
    past, new = silver.filter(F.col("step") <= after), silver.filter(F.col("step") > after)
    if model is None:
        return new.select(*_KEYS, F.lit(0.5).alias("p_fraud"))
    scored = model.transform(features(new.drop("is_actual_fraud"), past))
    return scored.select(*_KEYS, F.round(vector_to_array("probability")[1], 9).alias("p_fraud"))
