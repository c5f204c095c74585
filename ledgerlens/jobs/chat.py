"""Chat jobs: latest turns, screening, id extraction, masking, scrubbing and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import text as tx
from ledgerlens.jobs.landing import lines
from ledgerlens.jobs.ledger import DEFAULT_AS_OF, NAMESPACE, gold, silver
from ledgerlens.operators import conversations as conv
from ledgerlens.operators import scorecard
from ledgerlens.plans import audit
from ledgerlens.plans.medallion import medallion_refresh
from ledgerlens.session import read_table
from ledgerlens.sources.tables import write_and_read

DEFAULT_PROMPT = "Please review account C2038461197 for suspicious activity."


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def rules(spark: SparkSession, data_dir: str) -> list[conv.Rule]:
    return conv.load_rules(read_table(spark, data_dir, "screen_rules"))


def terms(spark: SparkSession, data_dir: str) -> str | None:
    return conv.load_terms(read_table(spark, data_dir, "redact_terms"))


def latest_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's last message and last user message."""
    return conv.latest_turn(messages(spark, data_dir))


def screen_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each conversation's latest user message."""
    return conv.screen_text(messages(spark, data_dir), rules(spark, data_dir))


def extract_account_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first account id of every user message."""
    m = messages(spark, data_dir).filter(F.col("role") == "user")
    return m.select("msg_id", "conv_id", "turn", tx.extract_account_id(F.col("text")).alias("account_id"))


def mask_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its account ids masked."""
    return messages(spark, data_dir).select("msg_id", tx.mask_account_ids(F.col("text")).alias("masked_text"))


def scrub_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant messages with internal terms replaced."""
    pattern = terms(spark, data_dir)
    m = messages(spark, data_dir).filter(F.col("role") == "assistant")
    return m.select("msg_id", tx.scrub_terms(F.col("text"), pattern).alias("scrubbed_text"))


def redact_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's final assistant draft through the egress filter."""
    return conv.redact_drafts(messages(spark, data_dir), terms(spark, data_dir))


def draft_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and internal terms each assistant message would leak."""
    return conv.draft_leak_scan(messages(spark, data_dir), terms(spark, data_dir))


def screen_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and conversations each screening rule matches."""
    rules_df = read_table(spark, data_dir, "screen_rules")
    return conv.screen_rule_hits(messages(spark, data_dir), conv.load_rules(rules_df), rules_df)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit-trail row per conversation."""
    return conv.audit_trail(
        messages(spark, data_dir), rules(spark, data_dir), read_table(spark, data_dir, "lookup_calls")
    )


def masked_transcripts(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Redacted transcripts, written to the compliance archive table."""
    t = conv.masked_transcripts(messages(spark, data_dir), terms(spark, data_dir))
    return write_and_read(t, namespace, "transcript_archive")


def audit_batch(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    silver_table: str | None = None,
    gold_table: str | None = None,
) -> DataFrame:
    """Audit every conversation end to end and write the findings table.

    Answers from the named catalog tables, or from the raw ledger without them.
    """
    found = audit.audit_batch(
        messages(spark, data_dir),
        rules(spark, data_dir),
        terms(spark, data_dir),
        silver(spark, data_dir, table=silver_table),
        gold(spark, data_dir, gold_table),
    )
    return write_and_read(found, namespace, "audit_findings")


def audit_from_stored_tables(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Refresh the ledger tables from the landing files, then audit every conversation against the stored ones.

    After the refresh, ledger data comes only from the tables ``ledger_silver`` and ``ledger_gold`` of ``namespace``;
    :func:`audit_batch` with their names audits again without a refresh, and a missing table is an error.
    """
    medallion_refresh(lines(spark, data_dir), namespace, DEFAULT_AS_OF)
    return audit_batch(spark, data_dir, namespace, f"{namespace}.ledger_silver", f"{namespace}.ledger_gold")


def draft_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money figures in the agent's drafts, and how many of them gold profiles support."""
    return scorecard.draft_fact_check(messages(spark, data_dir), gold(spark, data_dir))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the audit agent worked in each conversation."""
    calls = read_table(spark, data_dir, "lookup_calls")
    return scorecard.agent_scorecard(messages(spark, data_dir), calls, terms(spark, data_dir), gold(spark, data_dir))


def audit_one_request(
    spark: SparkSession,
    data_dir: str,
    prompt: str | None = DEFAULT_PROMPT,
    silver_table: str | None = None,
    gold_table: str | None = None,
) -> DataFrame:
    """Audit a single prompt against gold and silver, reading only the rows of the account it names.

    Answers from the named catalog tables, or from the raw ledger without them.
    """
    schema = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("text", T.StringType())])
    request = spark.createDataFrame([(0, prompt)], schema)
    account = F.lit(request.select(tx.extract_account_id(F.col("text"))).first()[0]).cast("string")
    found = audit.audit_requests(
        request,
        rules(spark, data_dir),
        terms(spark, data_dir),
        silver(spark, data_dir, table=silver_table).filter(F.col("originator_id") == account),
        gold(spark, data_dir, gold_table).filter(F.col("account_id") == account),
    )
    return found.drop("conv_id")


def supervisor_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversation: route to the auditor or finish."""
    return audit.supervisor_routing(messages(spark, data_dir), rules(spark, data_dir))


def auditor_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """A redacted investigation narrative per audited conversation."""
    return audit.auditor_narrative(
        messages(spark, data_dir),
        rules(spark, data_dir),
        terms(spark, data_dir),
        silver(spark, data_dir),
        gold(spark, data_dir),
    )
