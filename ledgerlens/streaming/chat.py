"""Chat messages as a stream: per-message guardrail verdicts and per-conversation audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import extract_account_id
from ledgerlens.operators import conversations as conv
from ledgerlens.plans import audit
from ledgerlens.session import stored

MESSAGE_SCHEMA = (
    "msg_id long, conv_id long, turn int, role string, text string, sent_at timestamp, review_label int"
)


def message_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet message files under ``path`` as a stream, oldest file first."""
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_guardrail_stream(messages: DataFrame, rules: list[conv.Rule], root: str) -> DataFrame:
    """Screen every user message as it arrives; verdicts go to a Parquet table.

    The per-message verdict needs no state, so this is a plain projection
    into a file sink, whose checkpointed log makes each verdict appear once
    across restarts.  Returns the verdict table.
    """
    verdicts = conv.screen(messages.filter(F.col("role") == "user"), "text", rules).select(
        "msg_id", "conv_id", "turn", *conv.CATEGORIES, "is_security_breach"
    )
    (
        verdicts.writeStream.format("parquet")
        .option("path", f"{root}/verdicts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return messages.sparkSession.read.parquet(f"{root}/verdicts")


class AuditStream:
    """Keeps each conversation's audit row current as messages arrive.

    Spark's state store holds the latest user message of each conversation (highest turn,
    then sent_at, then msg_id).  A batch audits the conversations that got a
    user message and adds their rows under its own number; the row of the latest batch
    counts.  A batch that runs again after a failure replaces what it wrote.
    """

    def __init__(self, spark, root, rules, terms_pattern, silver: DataFrame, gold: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules
        self.terms = terms_pattern
        self.silver = silver
        self.gold = gold

    def process(self, requests: DataFrame, batch_id: int) -> None:
        """Audit the latest requests (``conv_id, text``) of the conversations that changed.

        A batch asks about few accounts.  Their ids are written first, so that Spark knows how few they are and
        picks their ledger rows out where it reads them, instead of shuffling the whole ledger for every batch.
        """
        path = f"{self.root}/requests/batch_id={batch_id}"
        requests.write.mode("overwrite").parquet(path)
        requests = self.spark.read.schema(requests.schema).parquet(path)
        asked = requests.select(extract_account_id(F.col("text")).alias("account_id")).distinct()
        asked = stored(asked, "audit", "asked")
        gold = stored(self.gold.join(asked, "account_id", "left_semi"), "audit", "gold")
        silver = self.silver.join(asked, F.col("originator_id") == F.col("account_id"), "left_semi")
        audited = audit.audit_requests(requests, self.rules, self.terms, silver, gold)
        audited.write.mode("overwrite").parquet(f"{self.root}/audits/batch_id={batch_id}")

    def run(self, messages: DataFrame) -> None:
        latest = F.max(F.struct("turn", "sent_at", "msg_id", "text")).alias("m")
        requests = messages.filter(F.col("role") == "user").groupBy("conv_id").agg(latest).select("conv_id", "m.text")
        (
            requests.writeStream.foreachBatch(self.process)
            .outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def table(self) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root}/audits")
        latest = F.max_by(F.struct(*audit.AUDIT_COLUMNS), "batch_id").alias("row")
        return rows.groupBy("conv_id").agg(latest).select("row.*")
