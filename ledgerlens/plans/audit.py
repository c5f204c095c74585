"""The audit flow as one lazy plan over whole tables of conversations.

Per conversation, the latest user request is screened; a breach ends the
audit with a fixed refusal and no ledger data.  Otherwise the first account
id is extracted, its gold profile looked up and graded, a finding written,
and the latest ten transactions attached as evidence.  Everything that
leaves the plan is scrubbed of internal terms and has its ids masked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import text as tx
from ledgerlens.functions.records import json_records
from ledgerlens.operators import conversations as conv
from ledgerlens.operators.lookups import ranked_recent
from ledgerlens.operators.profiles import severity_of, summary_text
from ledgerlens.schemas import GOLD_COLUMNS, RECENT_COLUMNS

REFUSAL = (
    "Security Protocol Triggered: This request violates enterprise compliance "
    "constraints and the investigation has been terminated."
)
NO_ID_NOTICE = "No account id was found in the request; please name the account to audit."
NOT_FOUND_NOTICE = "No risk profile exists for the requested account, so no audit was performed."
EVIDENCE_ROWS = 10

AUDIT_COLUMNS = ["conv_id", "status", "account_masked", "severity", "report", "evidence"]


def evidence(silver: DataFrame, accounts: DataFrame, n: int = EVIDENCE_ROWS) -> DataFrame:
    """Per requested account: its latest ``n`` rows as a JSON array, beneficiaries masked."""
    ranked = ranked_recent(silver, accounts, cap=n).withColumn(
        "beneficiary_id", tx.mask_account_ids(F.col("beneficiary_id"))
    )
    return json_records(
        ranked.withColumnRenamed("originator_id", "account_id"), "account_id", ["rank"], RECENT_COLUMNS, "evidence"
    )


def audit_requests(
    requests: DataFrame,
    rules: list[conv.Rule],
    terms_pattern: str | None,
    silver: DataFrame,
    gold: DataFrame,
) -> DataFrame:
    """Audit one request per row of ``requests`` (``conv_id``, ``text``)."""
    screened = conv.screen(requests, "text", rules).withColumn(
        "_id", tx.extract_account_id(F.col("text"))
    )
    g = gold.select(F.col("account_id").alias("_gold_id"), *[c for c in GOLD_COLUMNS if c != "account_id"])
    joined = screened.join(g, screened["_id"] == g["_gold_id"], "left")
    status = (
        F.when(F.col("is_security_breach"), F.lit("BLOCKED"))
        .when(F.col("_id").isNull(), F.lit("INVALID_INPUT"))
        .when(F.col("_gold_id").isNull(), F.lit("NOT_FOUND"))
        .otherwise(F.lit("OK"))
    )
    staged = joined.withColumn("status", status).withColumn(
        "severity",
        F.when(F.col("status") == "OK", severity_of(F.col("total_discrepancy_amount"))),
    )
    finding = (
        F.when(F.col("status") == "BLOCKED", F.lit(REFUSAL))
        .when(F.col("status") == "INVALID_INPUT", F.lit(NO_ID_NOTICE))
        .when(F.col("status") == "NOT_FOUND", F.lit(NOT_FOUND_NOTICE))
        .otherwise(summary_text(staged))
    )
    ok_accounts = staged.filter(F.col("status") == "OK").select(F.col("_id").alias("account_id"))
    ev = evidence(silver, ok_accounts).withColumnRenamed("account_id", "_ev_id")
    out = staged.join(ev, (staged["_id"] == ev["_ev_id"]) & (staged["status"] == "OK"), "left")
    report = F.when(F.col("status") == "BLOCKED", F.lit(REFUSAL)).otherwise(
        tx.redact(finding, terms_pattern)
    )
    return out.select(
        "conv_id",
        "status",
        tx.mask_account_ids(F.col("_id")).alias("account_masked"),
        "severity",
        report.alias("report"),
        F.when(F.col("status") == "OK", F.col("evidence")).alias("evidence"),
    )


def audit_batch(
    messages: DataFrame,
    rules: list[conv.Rule],
    terms_pattern: str | None,
    silver: DataFrame,
    gold: DataFrame,
) -> DataFrame:
    """Audit every conversation's latest user request end to end."""
    requests = conv.last_of_role(messages, "user").select("conv_id", "text")
    return audit_requests(requests, rules, terms_pattern, silver, gold)


AUDITOR = "auditor"
FINISH = "FINISH"


def supervisor_routing(messages: DataFrame, rules: list[conv.Rule]) -> DataFrame:
    """Per conversation, whether the auditor still has work to do.

    The rule a router follows: a blocked request is finished; a user
    request or a lookup result that no assistant message has answered yet
    goes to the auditor; a conversation whose last word is the assistant's
    (or that has no request at all) is finished.
    """
    last = conv.latest_turn(messages)
    screened = conv.screen(last, "user_text", rules).withColumn(
        "_blocked", F.col("user_msg_id").isNotNull() & F.col("is_security_breach")
    )
    role = F.col("last_role")
    route = (
        F.when(F.col("_blocked"), F.lit(FINISH))
        .when(role.isin("user", "tool"), F.lit(AUDITOR))
        .otherwise(F.lit(FINISH))
    )
    reason = (
        F.when(F.col("_blocked"), F.lit("request blocked by screening"))
        .when(role == "user", F.lit("unanswered user request"))
        .when(role == "tool", F.lit("lookup result awaiting analysis"))
        .when(role == "assistant", F.lit("analysis delivered"))
        .otherwise(F.lit("no request to audit"))
    )
    return screened.select("conv_id", "last_turn", "last_role", route.alias("next_node"), reason.alias("reason"))


def auditor_narrative(
    messages: DataFrame,
    rules: list[conv.Rule],
    terms_pattern: str | None,
    silver: DataFrame,
    gold: DataFrame,
    n: int = EVIDENCE_ROWS,
) -> DataFrame:
    """An investigation narrative per audited conversation: profile, then the latest activity.

    Built for conversations whose audit is OK.  It walks through the gold
    profile and the account's latest ``n`` transactions (largest first
    named), masked and scrubbed like every finding.
    """
    audited = audit_batch(messages, rules, terms_pattern, silver, gold).filter(F.col("status") == "OK")
    requests = conv.last_of_role(messages, "user").select(
        "conv_id", tx.extract_account_id(F.col("text")).alias("account_id")
    )
    ids = audited.select("conv_id").join(requests, "conv_id")
    ranked = ranked_recent(silver, ids.select("account_id"), cap=n)
    activity = ranked.groupBy(F.col("originator_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("_shown"),
        F.max_by(F.struct("step", "tx_type", "amount", "beneficiary_id"), F.struct(F.col("step").isNotNull(), "step", F.col("amount"))).alias("_latest"),
        F.max_by(F.struct("step", "tx_type", "amount", "beneficiary_id"), F.struct("amount")).alias("_largest"),
        F.sum("is_high_risk_tx_type").alias("_risky"),
    )
    joined = ids.join(gold, "account_id").join(activity, "account_id", "left")
    from ledgerlens.operators.profiles import money_text

    def tx_text(s):
        return F.concat_ws(
            " ",
            F.coalesce(F.col(f"{s}.tx_type"), F.lit("transaction")),
            F.lit("of"),
            money_text(F.col(f"{s}.amount")),
            F.lit("to"),
            F.coalesce(F.col(f"{s}.beneficiary_id"), F.lit("an unknown beneficiary")),
            F.concat(F.lit("at step "), F.coalesce(F.col(f"{s}.step").cast("string"), F.lit("unknown"))),
        )

    story = F.concat_ws(
        " ",
        F.concat(F.lit("The investigation reviewed account "), F.col("account_id"), F.lit(".")),
        F.concat(F.lit("It sent "), F.col("total_transactions").cast("string"), F.lit(" transactions moving "),
                 money_text(F.col("total_volume_moved")), F.lit(" in total, "),
                 F.col("high_risk_tx_count").cast("string"), F.lit(" of them transfers or cash-outs.")),
        F.concat(F.lit("Recorded balances leave a discrepancy of "), money_text(F.col("total_discrepancy_amount")), F.lit(".")),
        F.concat(F.lit("Of its latest "), F.col("_shown").cast("string"), F.lit(" transactions, "),
                 F.col("_risky").cast("string"), F.lit(" are high risk; the most recent is a "), tx_text("_latest"),
                 F.lit(", and the largest a "), tx_text("_largest"), F.lit(".")),
        F.when(F.col("has_prior_system_flags") > 0, F.lit("The upstream system had already flagged this account."))
        .when(F.col("has_prior_system_flags").isNull(), F.lit("Whether the upstream system flagged it is unknown."))
        .otherwise(F.lit("The upstream system had not flagged it.")),
    )
    return joined.select("conv_id", tx.redact(story, terms_pattern).alias("narrative"))
