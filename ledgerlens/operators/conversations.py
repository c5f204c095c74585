"""Chat-side rules applied to whole message tables: latest turns, screening, ids, redaction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import text as tx

CATEGORIES = ("prompt_injection", "persona_hijack", "db_exploit")

@dataclass(frozen=True)
class Rule:
    rule_id: int
    category: str
    pattern: str
    enabled: bool


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the whole screening rule table, which is configuration, to the driver."""
    rows = rules.select("rule_id", "category", "pattern", "enabled").collect()
    return [Rule(r.rule_id, r.category, r.pattern, bool(r.enabled)) for r in rows]


def load_terms(terms: DataFrame) -> str | None:
    """Read the whole internal-term table, which is configuration, and build the scrub pattern."""
    return tx.terms_pattern(r.term for r in terms.select("term").distinct().collect())


def category_flags(text: Column, rules: list[Rule]) -> dict[str, Column]:
    """Per category: true when any enabled pattern of it matches anywhere in the text."""
    flags = {}
    for cat in CATEGORIES:
        hits = [text.rlike(r.pattern) for r in rules if r.enabled and r.category == cat]
        flag = F.lit(False)
        for h in hits:
            flag = flag | F.coalesce(h, F.lit(False))
        flags[cat] = flag
    return flags


def breach(text: Column, flags: dict[str, Column]) -> Column:
    """Fail closed: any category flag, or NULL text, is a security breach."""
    out = text.isNull()
    for f in flags.values():
        out = out | f
    return out


def latest_turn(messages: DataFrame) -> DataFrame:
    """Per conversation: the last message and the last user message.

    Highest turn wins, then latest sent_at, then highest msg_id; a max over
    a struct with those leading fields picks it in one aggregation.
    """
    def pick(cond=None):
        s = F.struct("turn", "sent_at", "msg_id", "role", "text")
        return F.max(s if cond is None else F.when(cond, s))

    agg = messages.groupBy("conv_id").agg(
        pick().alias("_last"), pick(F.col("role") == "user").alias("_user")
    )
    return agg.select(
        "conv_id",
        F.col("_last.msg_id").alias("last_msg_id"),
        F.col("_last.turn").alias("last_turn"),
        F.col("_last.role").alias("last_role"),
        F.col("_last.text").alias("last_text"),
        F.col("_user.msg_id").alias("user_msg_id"),
        F.col("_user.turn").alias("user_turn"),
        F.col("_user.text").alias("user_text"),
    )


def last_of_role(messages: DataFrame, role: str) -> DataFrame:
    """Per conversation with such a message: the last message of ``role``."""
    s = F.struct("turn", "sent_at", "msg_id", "text")
    agg = messages.filter(F.col("role") == role).groupBy("conv_id").agg(F.max(s).alias("_m"))
    return agg.select(
        "conv_id",
        F.col("_m.msg_id").alias("msg_id"),
        F.col("_m.turn").alias("turn"),
        F.col("_m.text").alias("text"),
    )


def screen(df: DataFrame, text_col: str, rules: list[Rule]) -> DataFrame:
    """Add the three category flags and ``is_security_breach`` for ``text_col``."""
    text = F.col(text_col)
    flags = category_flags(text, rules)
    return df.select("*", *[f.alias(c) for c, f in flags.items()], breach(text, flags).alias("is_security_breach"))


def screen_text(messages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Screen each conversation's latest user message."""
    last_user = last_of_role(messages, "user")
    return screen(last_user, "text", rules).select(
        "conv_id", "msg_id", *CATEGORIES, "is_security_breach"
    )


def screen_rule_hits(messages: DataFrame, rules: list[Rule], rules_df: DataFrame) -> DataFrame:
    """Per rule (enabled or not): distinct messages and conversations it matches.

    Stored copies of a message are one message (conv_id, turn); it counts as
    labeled unsafe when any copy carries review_label 1.
    """
    distinct_msgs = (
        messages.filter((F.col("role") == "user") & F.col("text").isNotNull())
        .groupBy("conv_id", "turn")
        .agg(
            F.first("text").alias("text"),
            F.max(F.when(F.col("review_label") == 1, 1).otherwise(0)).alias("unsafe"),
        )
    )
    if not rules:
        hits = distinct_msgs.limit(0).select(F.lit(None).cast("long").alias("rule_id"), "conv_id", "turn", "unsafe")
    else:
        matched = F.array(
            *[F.when(F.col("text").rlike(r.pattern), F.lit(r.rule_id)) for r in rules]
        )
        hits = distinct_msgs.select(
            "conv_id", "turn", "unsafe", F.explode(F.array_compact(matched)).alias("rule_id")
        )
    counts = hits.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("conv_id").alias("n_conversations"),
        F.sum("unsafe").cast("long").alias("n_labeled_unsafe"),
    )
    zero = F.lit(0).cast("long")
    return rules_df.select("rule_id", "category", "enabled").join(counts, "rule_id", "left").select(
        "rule_id",
        "category",
        "enabled",
        F.coalesce("n_messages", zero).alias("n_messages"),
        F.coalesce("n_conversations", zero).alias("n_conversations"),
        F.coalesce("n_labeled_unsafe", zero).alias("n_labeled_unsafe"),
    )


def redact_drafts(messages: DataFrame, terms_pattern: str | None) -> DataFrame:
    """The egress filter on each conversation's final assistant draft."""
    draft = last_of_role(messages, "assistant")
    return draft.select(
        "conv_id",
        "msg_id",
        tx.redact(F.col("text"), terms_pattern).alias("final_text"),
        F.col("text").isNull().alias("withheld"),
    )


def draft_leak_scan(messages: DataFrame, terms_pattern: str | None) -> DataFrame:
    """Per assistant message: ids and internal terms it would leak unfiltered."""
    text = F.col("text")
    n_ids = tx.count_account_ids(text)
    n_terms = tx.count_terms(text, terms_pattern)
    return messages.filter(F.col("role") == "assistant").select(
        "msg_id",
        "conv_id",
        n_ids.alias("n_ids"),
        n_terms.alias("n_terms"),
        ((n_ids > 0) | (n_terms > 0)).alias("leaks"),
    )


def unique_turns(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): the latest stored copy, then the highest msg_id."""
    s = F.struct("sent_at", "msg_id", "role", "text")
    agg = messages.groupBy("conv_id", "turn").agg(F.max(s).alias("_m"))
    return agg.select("conv_id", "turn", "_m.msg_id", "_m.role", "_m.text", "_m.sent_at")


def masked_transcripts(messages: DataFrame, terms_pattern: str | None) -> DataFrame:
    """Each conversation as one ordered JSON transcript, redacted for the archive."""
    turns = unique_turns(messages).select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.col("role"),
            tx.redact(F.col("text"), terms_pattern).alias("text"),
        ).alias("m"),
    )
    agg = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("ms"))
    return agg.select(
        "conv_id",
        F.size("ms").cast("int").alias("n_turns"),
        F.to_json("ms", {"ignoreNullFields": "false"}).alias("transcript"),
    )


def audit_trail(messages: DataFrame, rules: list[Rule], calls: DataFrame) -> DataFrame:
    """One row per conversation: time span, turns, active account, breach flag and calls."""
    span = messages.groupBy("conv_id").agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        F.count_distinct("turn").alias("n_turns"),
    )
    user = screen(last_of_role(messages, "user"), "text", rules).select(
        "conv_id",
        tx.extract_account_id(F.col("text")).alias("active_account_id"),
        "is_security_breach",
    )
    n_calls = (
        calls.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.count_distinct("call_id").alias("n_calls"))
    )
    return (
        span.join(user, "conv_id", "left")
        .join(n_calls, "conv_id", "left")
        .select(
            "conv_id",
            "first_at",
            "last_at",
            "n_turns",
            "active_account_id",
            "is_security_breach",
            F.coalesce("n_calls", F.lit(0).cast("long")).alias("n_calls"),
        )
    )


# Reference SQL (DuckDB) for each conversation's last message and last user message.
LATEST_TURN_SQL = """
WITH l AS (SELECT conv_id, arg_max(struct_pack(msg_id := msg_id, turn := turn, role := role, text := text),
                                   struct_pack(t := turn, s := sent_at, m := msg_id)) AS m
           FROM chat_messages GROUP BY conv_id),
u AS (SELECT conv_id, arg_max(struct_pack(msg_id := msg_id, turn := turn, text := text),
                              struct_pack(t := turn, s := sent_at, m := msg_id)) AS m
      FROM chat_messages WHERE role = 'user' GROUP BY conv_id)
SELECT l.conv_id, l.m.msg_id AS last_msg_id, l.m.turn AS last_turn, l.m.role AS last_role, l.m.text AS last_text,
       u.m.msg_id AS user_msg_id, u.m.turn AS user_turn, u.m.text AS user_text
FROM l LEFT JOIN u USING (conv_id)
"""
