"""Checks of what the audit agent wrote and did: invented figures, skipped look-ups, blocked calls and leaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import ACCOUNT_ID_PATTERN
from ledgerlens.operators import calls as call_ops
from ledgerlens.operators import conversations as conv
from ledgerlens.operators.profiles import money_text

#: A dollar sign, digits with single commas between them, and decimals.
_FIGURE = r"\$[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?"

_MEASURES = ("total_volume_moved", "avg_tx_size", "total_discrepancy_amount")


def plain_number(text: Column) -> Column:
    """A decimal numeral in its shortest form, so that equal values are equal texts, however many digits they have."""
    digits = F.regexp_replace(F.regexp_replace(text, "[$,]", ""), "^0+(?=[0-9])", "")
    return F.regexp_replace(F.regexp_replace(digits, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def draft_fact_check(messages: DataFrame, gold: DataFrame) -> DataFrame:
    """Per assistant message, its money figures and how many of them a gold profile supports.

    A figure is supported when it equals the volume, average or discrepancy
    of an account named in the same text.  Figures are compared as exact decimals.
    """
    drafts = messages.filter(F.col("role") == "assistant")
    figures = F.regexp_extract_all("text", F.lit(_FIGURE), F.lit(0))
    numbers = F.transform(F.coalesce(figures, F.array().cast("array<string>")), plain_number)
    drafts = drafts.select("msg_id", "conv_id", numbers.alias("figures"), F.when(F.size(numbers) > 0, F.col("text")).alias("text"))
    ids = F.array_distinct(F.regexp_extract_all("text", F.lit(ACCOUNT_ID_PATTERN), F.lit(0)))
    named = drafts.select("msg_id", F.explode(ids).alias("account_id"))
    # NULL, NaN and infinite measures have no digits and match nothing.
    known = gold.select("account_id", F.array(*[plain_number(money_text(F.col(m))) for m in _MEASURES]).alias("known"))
    support = named.join(known, "account_id").groupBy("msg_id").agg(F.flatten(F.collect_set("known")).alias("known"))
    supported = F.filter("figures", lambda x: F.array_contains("known", x))
    return drafts.join(support, "msg_id", "left").select(
        "msg_id",
        "conv_id",
        F.size("figures").alias("n_figures"),
        F.when(F.col("known").isNull(), 0).otherwise(F.size(supported)).alias("n_supported"),
    )


def agent_scorecard(messages: DataFrame, calls: DataFrame, terms_pattern: str | None, gold: DataFrame) -> DataFrame:
    """One row per conversation that judges how the agent worked.

    ``n_profile_skipped`` counts accounts that were looked into before their risk
    profile was fetched, ``n_limited`` calls that the rate limit blocks when it runs over the
    whole log, ``n_leaky_drafts`` drafts with account ids or internal terms, and ``n_unsupported`` figures that no
    profile supports.  ``answered`` tells whether the last message is an answer.
    """
    turns = conv.unique_turns(messages)
    last = F.max(F.struct("turn", "role", "text"))
    written = F.coalesce(F.col("last.text").rlike(r"\P{IsWhite_Space}"), F.lit(False))
    out = turns.groupBy("conv_id").agg(last.alias("last")).select(
        "conv_id", (F.col("last.role").eqNullSafe("assistant") & written).alias("answered")
    )
    calls = call_ops.unique_calls(calls)
    limited = call_ops.rate_limit(calls).filter("limited").select("call_id", F.lit(1).alias("limited"))
    own = calls.filter(F.col("conv_id").isNotNull()).withColumn("key", call_ops.account_key(F.col("account_id")))
    accounts = own.join(limited, "call_id", "left").groupBy("conv_id", "key").agg(
        F.min_by("tool", F.struct("called_at", "call_id")).alias("first"), F.count("limited").alias("limited")
    )
    drafts = conv.draft_leak_scan(turns, terms_pattern).join(draft_fact_check(turns, gold).drop("conv_id"), "msg_id")
    counts = [
        accounts.groupBy("conv_id").agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.count_if(F.col("first") != "risk_profile").alias("n_profile_skipped"),
            F.sum("limited").alias("n_limited"),
        ),
        drafts.groupBy("conv_id").agg(
            F.count_if("leaks").alias("n_leaky_drafts"), F.sum((F.col("n_figures") - F.col("n_supported")).cast("long")).alias("n_unsupported")
        ),
    ]
    for count in counts:
        out = out.join(count, "conv_id", "left")
    names = ["n_accounts", "n_profile_skipped", "n_limited", "n_leaky_drafts", "n_unsupported"]
    return out.fillna(0, names).select("conv_id", *names, "answered")
