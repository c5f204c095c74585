"""Graph views of silver: forward money trails and connected transfer rings.

Both are iterative joins over an edge table.  Each round's result is
checkpointed once to the session's shared folder (``stage``), so lineage
stays one round long and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_parts, finish_sum
from ledgerlens.session import stage

_FAR_PAST = -(2**31)


def moves_money() -> Column:
    """Whether a silver row passes money on to another account: no deposit (an unknown type is none), no self-transfer."""
    return ~F.col("tx_type").eqNullSafe("CASH_IN") & (F.col("originator_id") != F.col("beneficiary_id"))


def trail_edges(silver: DataFrame) -> DataFrame:
    """Edges a trail may follow: timed rows that move money between accounts."""
    return silver.filter(F.col("step").isNotNull() & moves_money()).select(
        F.col("originator_id").alias("src"),
        F.col("beneficiary_id").alias("dst"),
        F.col("step").cast("long").alias("step"),
    )


def money_trail(silver: DataFrame, seed: str, max_hops: int = 3) -> DataFrame:
    """Accounts reachable from ``seed`` by time-respecting trails of at most ``max_hops`` edges.

    A trail's steps never decrease.  Per account, the earliest arrival over
    trails of at most ``k`` edges is all that later hops need (an earlier
    arrival can continue wherever a later one can), so each round extends
    only the accounts whose earliest arrival improved.
    """
    spark = silver.sparkSession
    rows = trail_edges(silver)
    # Only the earliest step per (src, dst, step) matters for reachability.
    # Kept in memory (spilling to disk) for the rounds, hash-partitioned by source.
    edges = rows.distinct().repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    best = spark.createDataFrame([(seed, 0, _FAR_PAST)], "account string, hops int, arrive long")
    frontier = best.select("account", "arrive")
    for k in range(1, max_hops + 1):
        cand = (
            frontier.join(edges, frontier["account"] == edges["src"])
            .filter(F.col("step") >= F.col("arrive"))
            .groupBy(F.col("dst").alias("account"))
            .agg(F.min("step").alias("cand"))
        )
        joined = best.join(cand, "account", "full_outer")
        improved = F.col("cand").isNotNull() & (F.col("arrive").isNull() | (F.col("cand") < F.col("arrive")))
        step_k = stage(
            joined.select(
                "account",
                F.coalesce("hops", F.lit(k)).alias("hops"),
                F.least("arrive", "cand").alias("arrive"),
                improved.alias("improved"),
            ),
            "trail_round",
        )
        best = step_k.select("account", "hops", "arrive")
        frontier = step_k.filter("improved").select("account", "arrive")
        if frontier.isEmpty():
            break
    direct = (
        rows.filter(F.col("src") == F.lit(seed))
        .groupBy(F.col("dst").alias("account"))
        .agg(F.count(F.lit(1)).alias("n_paths_1"))
    )
    out = (
        best.filter(F.col("account") != F.lit(seed))
        .join(direct, "account", "left")
        .select(
            F.col("account").alias("account_id"),
            F.col("hops").cast("int").alias("hops"),
            F.col("arrive").cast("int").alias("first_step"),
            F.coalesce("n_paths_1", F.lit(0)).cast("long").alias("n_paths_1"),
        )
    )
    out = stage(out, "trail")
    edges.unpersist()
    return out


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge (columns u, v)."""
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _canonical(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")
    ).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and hash sum of a distinct edge set: equal before and after a round that changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph, labelled by its smallest id.

    ``links`` has columns ``a`` and ``b``.  Uses the alternating large-star /
    small-star rounds of Kiveris et al. (2014), which converge in
    O(log^2 n) rounds; at the fixpoint every component is a star around its
    smallest node.  Both steps only ever replace a node by a smaller one, so a
    round that leaves the edges as they were is the last.  A hub's edges are
    reduced map-side by the min aggregation.
    """
    nodes = (
        links.select(F.col("a").alias("node"))
        .unionByName(links.select(F.col("b").alias("node")))
        .distinct()
    )
    edges = stage(_canonical(links), "cc_edges")
    before = _state(edges)
    while before[0]:
        # Large star: connect every larger neighbour of u to u's smallest neighbour (or u).
        n = _undirected(edges)
        m = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _canonical(
            n.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        )
        # Small star: connect u and its smaller neighbours to the smallest of them.  In a canonical
        # edge the smaller node comes first.
        smaller = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
        m = smaller.groupBy("u").agg(F.min("v").alias("m"))
        edges = stage(
            _canonical(
                smaller.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                .unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b")))
            ),
            "cc_round",
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    label = edges.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("m"))
    return nodes.join(label, "node", "left").select("node", F.coalesce("m", "node").alias("component_id"))


def transfer_components(silver: DataFrame) -> DataFrame:
    """Accounts linked by TRANSFER rows (either direction), grouped into components."""
    transfers = silver.filter(F.col("tx_type") == "TRANSFER")
    comp = stage(
        connected_components(
            transfers.select(F.col("originator_id").alias("a"), F.col("beneficiary_id").alias("b"))
        ),
        "components",
    )
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    volume = (
        transfers.join(comp.withColumnRenamed("node", "originator_id"), "originator_id")
        .groupBy("component_id")
        .agg(*exact_parts(F.col("amount"), "vol"))
        .select("component_id", finish_sum("vol").alias("component_volume"))
    )
    return (
        comp.join(sizes, "component_id")
        .join(volume, "component_id", "left")
        .select(
            F.col("node").alias("account_id"),
            "component_id",
            "component_size",
            "component_volume",
        )
    )
