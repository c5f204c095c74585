"""Learned scores: screening of messages from human reviews, and fraud risk of ledger rows from past labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.ledger import silver
from ledgerlens.operators import classifier, fraud
from ledgerlens.session import path_exists, read_table, shared_root, stored


def screen_model(spark: SparkSession, messages: DataFrame) -> PipelineModel:
    """The screening model trained on reviewed messages of even conversations.

    It is saved under its training-data version; a model already saved for
    the same training data is reused, so reruns give the same scores.
    """
    train = classifier.labeled_messages(messages).filter(F.col("conv_id") % 2 == 0)
    version = classifier.training_version(train)
    path = f"{shared_root(spark)}/ledgerlens/models/screen_classifier/{version}"
    try:
        return PipelineModel.load(path)
    except Exception:
        model = classifier.train_screen_model(train)
        model.write().save(path)
        return model


def screen_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user message for risk of being unsafe."""
    messages = read_table(spark, data_dir, "chat_messages")
    return classifier.score_messages(screen_model(spark, messages), messages)


def model_screen_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user message judged by the screening model's verdict; NULL replies block."""
    messages = read_table(spark, data_dir, "chat_messages")
    return classifier.model_verdicts(screen_model(spark, messages), messages)


def fraud_model(spark: SparkSession, rows: DataFrame) -> PipelineModel | None:
    """The fraud model of these silver rows.

    It is saved under a fingerprint of the rows that it learned from, and used
    again for them, so reruns give the same scores and new rows can be scored at once.
    """
    past = rows.filter(F.col("step") <= fraud.LEARN_UNTIL).drop("ingested_at")
    n, mark = past.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*past.columns))).first()
    path = f"{shared_root(spark)}/ledgerlens/models/fraud/n{n}-{(mark or 0) % 2**64:016x}"
    if path_exists(spark, path):
        return PipelineModel.load(path)
    model = fraud.learn(rows)
    if model is not None:
        model.write().overwrite().save(path)
    return model


def fraud_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of fraud for every silver row of the month's last third."""
    rows = stored(silver(spark, data_dir), "fraud", "silver")
    return fraud.score(fraud_model(spark, rows), rows)
