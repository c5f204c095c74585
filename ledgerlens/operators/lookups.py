"""Account lookups: one account's profile or latest rows, and the same for whole call logs.

Single lookups filter on a bound value, never on query text, so an id such as
``x' OR '1'='1`` matches only itself.  Batch lookups join the call log to
gold and to a per-account top-50 of silver; the cap of 50 is a literal so
Spark can cut each account's rows map-side (a partial group limit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.limits import MAX_LIMIT, clamp_limit
from ledgerlens.functions.records import json_records
from ledgerlens.schemas import GOLD_COLUMNS, RECENT_COLUMNS

# Latest first; with the account these columns form the dedup key, so the order is total.
def recent_order() -> list[Column]:
    return [
        F.col("step").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("beneficiary_id").asc_nulls_last(),
        F.col("tx_type").asc_nulls_last(),
    ]

PROFILE_TOOL = "risk_profile"
RECENT_TOOL = "recent_transactions"

INVALID_LIMIT_MESSAGE = "Invalid limit parameter provided. Must be an integer."


def clamp_limit_value(limit) -> int:
    """The Python form of :func:`ledgerlens.functions.limits.clamp_limit` for a parameter."""
    if limit is None:
        return 10
    text = str(limit).strip()
    sign = text[:1] in "+-" and text[:1] != ""
    digits = text[1:] if sign else text
    if not digits or not all("0" <= ch <= "9" for ch in digits):
        raise ValueError("Invalid limit parameter provided. Must be an integer.")
    return min(int(digits), MAX_LIMIT)


def profile_lookup(gold: DataFrame, account_id) -> DataFrame:
    """The gold row of ``account_id``, matched exactly; at most one row."""
    return gold.filter(F.col("account_id") == F.lit(account_id)).limit(1)


def recent_transactions(silver: DataFrame, account_id, limit=10) -> DataFrame:
    """The account's latest outgoing rows, ranked, up to the clamped limit."""
    n = clamp_limit_value(limit)
    top = (
        silver.filter(F.col("originator_id") == F.lit(account_id))
        .orderBy(*recent_order())
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*recent_order())).cast("int").alias("rank"),
        *RECENT_COLUMNS,
    )


def unique_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id: logged copies are identical rows, so a hash distinct removes them."""
    return calls.distinct()


def ranked_recent(silver: DataFrame, accounts: DataFrame | None = None, cap: int = MAX_LIMIT) -> DataFrame:
    """Each sender's latest ``cap`` rows with their rank.

    ``accounts`` (a one-column frame of ``account_id``) restricts silver to the
    accounts asked about before ranking.
    """
    rows = silver
    if accounts is not None:
        asked = accounts.select(F.col("account_id").alias("originator_id")).distinct()
        rows = rows.join(asked, "originator_id", "left_semi")
    w = Window.partitionBy("originator_id").orderBy(*recent_order())
    return (
        rows.select("originator_id", *RECENT_COLUMNS)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= cap)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def with_effective_limit(calls: DataFrame) -> DataFrame:
    """Recent-transactions calls with ``effective_limit`` (NULL when invalid)."""
    return calls.filter(F.col("tool") == RECENT_TOOL).withColumn(
        "effective_limit", clamp_limit(F.col("row_limit"))
    )


def recent_transactions_batch(calls: DataFrame, silver: DataFrame) -> DataFrame:
    """Every recent-transactions call answered with its own clamped number of rows.

    Silver is cut to each sender's latest rows before it meets the calls.  Restricting it
    to the accounts asked about first would bring all rows of a busy sender into one task.
    """
    asked = with_effective_limit(unique_calls(calls)).filter(F.col("effective_limit") > 0)
    ranked = ranked_recent(silver)
    joined = asked.join(ranked, asked["account_id"] == ranked["originator_id"])
    return joined.filter(F.col("rank") <= F.col("effective_limit")).select(
        "call_id", "rank", *RECENT_COLUMNS
    )


def profile_lookup_batch(calls: DataFrame, gold: DataFrame) -> DataFrame:
    """Every risk-profile call answered with its gold profile or NOT_FOUND."""
    asked = unique_calls(calls).filter(F.col("tool") == PROFILE_TOOL)
    measures = [c for c in GOLD_COLUMNS if c != "account_id"]
    g = gold.select(F.col("account_id").alias("_gold_id"), *measures)
    joined = asked.join(g, asked["account_id"] == g["_gold_id"], "left")
    return joined.select(
        "call_id",
        "account_id",
        F.when(F.col("_gold_id").isNotNull(), F.lit("OK")).otherwise(F.lit("NOT_FOUND")).alias("status"),
        *measures,
    )


def _shown(account: Column) -> Column:
    return F.coalesce(account, F.lit("None"))


def lookup_status(calls: DataFrame, gold: DataFrame) -> DataFrame:
    """Outcome status, message and row count of every call, before rate limits and breakers.

    A sender's silver row count is its gold ``total_transactions``, so both
    tools are answered from one join to gold.
    """
    asked = unique_calls(calls).withColumn(
        "_limit",
        F.when(F.col("tool") == RECENT_TOOL, clamp_limit(F.col("row_limit"))),
    )
    g = gold.select(F.col("account_id").alias("_gold_id"), F.col("total_transactions").alias("_n"))
    j = asked.join(g, asked["account_id"] == g["_gold_id"], "left")
    recent = F.col("tool") == RECENT_TOOL
    invalid = recent & F.col("_limit").isNull()
    available = F.coalesce(F.col("_n"), F.lit(0))
    n_rows = (
        F.when(invalid, F.lit(0))
        .when(recent, F.least(F.col("_limit").cast("long"), available))
        .otherwise(F.when(F.col("_gold_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        .cast("int")
    )
    status = (
        F.when(invalid, F.lit("INVALID_INPUT"))
        .when(n_rows > 0, F.lit("OK"))
        .otherwise(F.lit("NOT_FOUND"))
    )
    message = (
        F.when(status == "INVALID_INPUT", F.lit(INVALID_LIMIT_MESSAGE))
        .when(
            status == "NOT_FOUND",
            F.when(
                recent,
                F.concat(F.lit("No recent transactions found for account "), _shown(F.col("account_id")), F.lit(".")),
            ).otherwise(
                F.concat(F.lit("No risk profile found for account "), _shown(F.col("account_id")), F.lit("."))
            ),
        )
    )
    return j.select(
        "call_id",
        "tool",
        "account_id",
        status.alias("status"),
        message.alias("message"),
        n_rows.alias("n_rows"),
    )


_JSON_OPTIONS = {"ignoreNullFields": "false"}


def lookup_json_responses(calls: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The JSON array each call's caller receives: rows for OK, else one status object."""
    status = lookup_status(calls, gold)
    profile_rows = (
        status.filter((F.col("status") == "OK") & (F.col("tool") == PROFILE_TOOL))
        .join(gold, "account_id")
        .select(
            "call_id",
            F.to_json(F.array(F.struct(*GOLD_COLUMNS)), _JSON_OPTIONS).alias("response"),
        )
    )
    recent_json = json_records(recent_transactions_batch(calls, silver), "call_id", ["rank"], RECENT_COLUMNS)
    others = status.filter(F.col("status") != "OK").select(
        "call_id",
        F.to_json(F.array(F.struct("status", "message")), _JSON_OPTIONS).alias("response"),
    )
    return profile_rows.unionByName(recent_json).unionByName(others)


def hot_lookup_accounts(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` account arguments looked up most often, ranked."""
    counts = (
        unique_calls(calls)
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count(F.when(F.col("tool") == PROFILE_TOOL, 1)).alias("n_profile"),
            F.count(F.when(F.col("tool") == RECENT_TOOL, 1)).alias("n_recent"),
        )
    )
    order = [F.col("n_calls").desc(), F.col("account_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_id",
        "n_calls",
        "n_profile",
        "n_recent",
    )


# Reference SQL (DuckDB) for the effective limit of every recent-transactions call.
CLAMP_LIMIT_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM lookup_calls WHERE tool = 'recent_transactions'),
d AS (SELECT call_id, row_limit, regexp_matches(row_limit, '^\s*[+-]?[0-9]+\s*$') AS ok,
             ltrim(regexp_extract(row_limit, '[0-9]+'), '0') AS digits FROM c)
SELECT call_id, row_limit,
       CAST(CASE WHEN row_limit IS NULL THEN 10
                 WHEN NOT ok THEN NULL
                 WHEN length(digits) > 2 THEN 50
                 ELSE least(coalesce(try_cast(nullif(digits, '') AS INTEGER), 0), 50) END AS INTEGER) AS effective_limit,
       row_limit IS NULL OR ok AS valid
FROM d
"""

# Reference SQL for risk-profile calls answered from gold.
PROFILE_LOOKUP_BATCH_SQL = """
WITH gold AS ({gold}), c AS (SELECT DISTINCT * FROM lookup_calls WHERE tool = 'risk_profile')
SELECT c.call_id, c.account_id, CASE WHEN g.account_id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
       g.total_transactions, g.total_volume_moved, g.avg_tx_size, g.high_risk_tx_count,
       g.total_discrepancy_amount, g.has_prior_system_flags
FROM c LEFT JOIN gold g ON c.account_id = g.account_id
"""

# Reference SQL for every call's status before rate limits and breakers.
LOOKUP_STATUS_SQL = """
WITH gold AS ({gold}), lim AS ({clamp}),
c AS (SELECT DISTINCT * FROM lookup_calls),
j AS (SELECT c.call_id, c.tool, c.account_id, lim.effective_limit, lim.valid, g.total_transactions AS n
      FROM c LEFT JOIN lim USING (call_id) LEFT JOIN gold g ON c.account_id = g.account_id),
k AS (SELECT *, CAST(CASE WHEN tool = 'recent_transactions' AND NOT valid THEN 0
                          WHEN tool = 'recent_transactions' THEN least(effective_limit, coalesce(n, 0))
                          WHEN n IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS n_rows FROM j)
SELECT call_id, tool, account_id,
       CASE WHEN tool = 'recent_transactions' AND NOT valid THEN 'INVALID_INPUT'
            WHEN n_rows > 0 THEN 'OK' ELSE 'NOT_FOUND' END AS status,
       CASE WHEN tool = 'recent_transactions' AND NOT valid THEN 'Invalid limit parameter provided. Must be an integer.'
            WHEN n_rows > 0 THEN NULL
            WHEN tool = 'recent_transactions' THEN 'No recent transactions found for account ' || coalesce(account_id, 'None') || '.'
            ELSE 'No risk profile found for account ' || coalesce(account_id, 'None') || '.' END AS message,
       n_rows
FROM k
"""

# Reference SQL for the 20 most looked-up account arguments.
HOT_LOOKUP_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM lookup_calls WHERE account_id IS NOT NULL),
g AS (SELECT account_id, count(*) AS n_calls,
             count(*) FILTER (WHERE tool = 'risk_profile') AS n_profile,
             count(*) FILTER (WHERE tool = 'recent_transactions') AS n_recent
      FROM c GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY n_calls DESC, account_id) AS INTEGER) AS rank, account_id, n_calls, n_profile, n_recent
FROM g ORDER BY n_calls DESC, account_id LIMIT 20
"""


def reference_sql(name: str) -> str:
    from ledgerlens.operators.cleaning import SILVER_ROWS_SQL
    from ledgerlens.operators.profiles import GOLD_PROFILES_SQL

    gold = GOLD_PROFILES_SQL.format(silver=SILVER_ROWS_SQL)
    return {
        "clamp_limit": CLAMP_LIMIT_SQL,
        "profile_lookup_batch": PROFILE_LOOKUP_BATCH_SQL.format(gold=gold),
        "lookup_status": LOOKUP_STATUS_SQL.format(gold=gold, clamp=CLAMP_LIMIT_SQL),
        "hot_lookup_accounts": HOT_LOOKUP_ACCOUNTS_SQL,
    }[name]
