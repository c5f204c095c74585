"""Signs of laundering in the flow of money: mule accounts, round trips, and exposure to flagged accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.money import MICRO, is_finite
from ledgerlens.operators.graph import moves_money, trail_edges
from ledgerlens.session import stage

#: Amounts from here on are compared as floating-point numbers, as their sums may have no decimal form.
_VAST = 1e24

#: Steps of the exposure solver that run as one Spark job.
_BLOCK = 4


def pass_through_accounts(silver: DataFrame, hours: int = 24) -> DataFrame:
    """How much of the money that each account receives leaves it again within ``hours`` steps.

    ``passed_on`` is the greatest total of received money that can be matched to
    money sent at the same step or up to ``hours - 1`` later; every amount is used
    once, in parts where needed.  Serving each outflow from the oldest money that is still valid
    reaches it.  Accounts that pass nothing on have no row.

    Amounts are first added up per account and step, so a busy account is a row for each
    hour of the ledger.  The money used or expired up to a step is then a single
    number, which is carried from step to step.
    """
    rows = silver.filter(F.col("step").isNotNull() & moves_money() & is_finite(F.col("amount")))
    vast = F.col("amount") >= _VAST
    rows = rows.withColumns({"exact": F.when(vast, 0).otherwise(F.col("amount")).cast(MICRO), "plain": F.col("amount"), "vast": vast})
    kinds = ("exact", "plain")

    def side(account: str, way: str) -> Column:
        return F.struct(
            F.col(account).alias("account_id"),
            *[F.when(F.lit(w == way), F.col(k)).otherwise(0).alias(f"{w}_{k}") for w in ("in", "out") for k in kinds],
        )

    sides = F.explode(F.array(side("beneficiary_id", "in"), side("originator_id", "out")))
    totals = [f"{w}_{k}" for w in ("in", "out") for k in kinds]
    steps = rows.select(F.col("step").cast("long").alias("step"), "vast", sides.alias("s")).groupBy("s.account_id", "step")
    steps = steps.agg(F.max("vast").alias("vast"), *[F.sum(f"s.{n}").alias(n) for n in totals])
    past = Window.partitionBy("account_id").orderBy("step")
    until = {"come": past.rangeBetween(Window.unboundedPreceding, 0), "gone": past.rangeBetween(Window.unboundedPreceding, -hours)}
    steps = steps.select("*", *[F.sum(f"in_{k}").over(w).alias(f"{name}_{k}") for name, w in until.items() for k in kinds])
    columns = ["step", *[f"{name}_{k}" for name in ("come", "gone", "out") for k in kinds]]
    accounts = steps.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct(*columns))).alias("steps"), F.max("vast").alias("vast"), *[F.sum(n).alias(n) for n in totals]
    )
    accounts = accounts.withColumns(
        {
            "passed_exact": F.when(~F.col("vast"), _passed_on(F.col("steps"), "exact", MICRO)),
            "passed_plain": F.when(F.col("vast"), _passed_on(F.col("steps"), "plain", T.DoubleType())),
        }
    )
    cents = lambda name: F.when(F.col("vast"), F.round(f"{name}_plain", 2)).otherwise(F.round(f"{name}_exact", 2).cast("double"))
    whole = lambda name: F.when(F.col("vast"), F.col(f"{name}_plain")).otherwise(F.col(f"{name}_exact").cast("double"))
    return accounts.filter("passed_exact > 0 or passed_plain > 0").select(
        "account_id",
        cents("in").alias("received"),
        cents("out").alias("sent"),
        cents("passed").alias("passed_on"),
        (whole("passed") / whole("in")).alias("share"),
    )


def _passed_on(steps: Column, kind: str, t: T.DataType) -> Column:
    """Total served from valid money over an account's ordered steps."""
    zero = F.lit(0).cast(t)

    def serve(state: Column, step: Column) -> Column:
        # All money is used in the order in which it came, so what is left begins after this much of it.
        used = F.greatest(state["used"], step[f"gone_{kind}"])
        served = F.least(step[f"out_{kind}"], (step[f"come_{kind}"] - used).cast(t))
        return F.struct((used + served).cast(t).alias("used"), (state["passed"] + served).cast(t).alias("passed"))

    start = F.struct(zero.alias("used"), zero.alias("passed"))
    return F.aggregate(steps, start, serve, lambda state: state["passed"])


def _paths(silver: DataFrame, longest: int) -> list[DataFrame]:
    """Per number of edges up to ``longest``: for each pair of accounts and first step the earliest arrival."""
    edges = trail_edges(silver).distinct()
    # Accounts that never send or never receive are on no round trip; dropping them uncovers others.
    for _ in range(3):
        sends, receives = edges.select(F.col("src").alias("dst")).distinct(), edges.select(F.col("dst").alias("src")).distinct()
        edges = edges.join(sends, "dst", "left_semi").join(receives, "src", "left_semi")
    first = stage(edges.select("src", "dst", F.col("step").alias("start"), F.col("step").alias("end")), "edges")
    following = first.select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("start").alias("step"))
    paths = [first]
    while len(paths) < longest:
        further = paths[-1].join(following, "dst").filter(F.col("step") >= F.col("end"))
        ends = further.groupBy("src", F.col("next").alias("dst"), "start").agg(F.min("step").alias("end"))
        paths.append(stage(ends, "paths"))
    return paths


def round_trip_accounts(silver: DataFrame, max_hops: int = 4) -> DataFrame:
    """Accounts whose money comes back to them over at most ``max_hops`` transactions with non-decreasing steps.

    ``hops`` is the shortest, ``first_return`` the earliest and ``fastest_steps`` the
    quickest return; they may belong to different round trips.

    A round trip is cut in two halves that meet at another account.  Only
    halves are searched for, each kept once per pair of accounts and first step, and
    joined by both ends, so the paths in between are never listed.
    """
    paths = _paths(silver, (max_hops + 1) // 2)
    found = None
    for hops in range(2, max_hops + 1):
        out = paths[(hops + 1) // 2 - 1]
        back = paths[hops // 2 - 1].select(
            F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("start").alias("left"), F.col("end").alias("returned")
        )
        trips = out.join(back, ["src", "dst"]).filter(F.col("left") >= F.col("end"))
        trips = trips.select(F.col("src").alias("account_id"), F.lit(hops).alias("hops"), "returned", (F.col("returned") - F.col("start")).alias("took"))
        found = trips if found is None else found.unionByName(trips)
    return found.groupBy("account_id").agg(
        F.min("hops").alias("hops"),
        F.min("returned").cast("int").alias("first_return"),
        F.min("took").cast("int").alias("fastest_steps"),
    )


def flagged_money_exposure(silver: DataFrame, gold: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """How strongly each account is exposed to money from accounts with system flags, directly or through others.

    A flagged account has exposure 1 of its own.  Every account hands ``damping`` of its
    exposure on, in proportion to the transactions that it sends to others.
    ``exposure`` solves these equations to a relative ``error`` for each account, and
    is exactly 0 where no flagged account leads.

    The solution is a sum over numbers of hops.  If, for every account, the
    second half of the terms so far is at most q times the first, all later ones
    together are at most q^2 / (1 - q) times it; the solver stops on that bound.  Only
    accounts that send money take part in the repetition.
    """
    links = silver.filter(moves_money()).groupBy(F.col("originator_id").alias("src"), F.col("beneficiary_id").alias("dst")).agg(F.count(F.lit(1)).alias("n"))
    sent = links.groupBy("src").agg(F.sum("n").alias("sent"))
    links = stage(links.join(sent, "src").select("src", "dst", (damping * F.col("n") / F.col("sent")).alias("weight")), "links")
    flags = stage(gold.filter("has_prior_system_flags > 0").select("account_id", F.lit(1.0).alias("exposure")), "flags")
    inner = stage(links.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"), "inner_links")

    def hand_on(exposure: DataFrame, over: DataFrame) -> DataFrame:
        received = exposure.join(over, exposure["account_id"] == over["src"]).select(
            F.col("dst").alias("account_id"), (F.col("exposure") * F.col("weight")).alias("exposure")
        )
        return received.unionByName(flags).groupBy("account_id").agg(F.sum("exposure").alias("exposure"))

    terms = [flags.limit(0)]
    while True:
        exposure = terms[-1]
        for _ in range(_BLOCK):
            exposure = hand_on(exposure, inner)
        terms.append(stage(exposure, "exposure"))
        if len(terms) % 2:
            half = terms[len(terms) // 2].withColumnRenamed("exposure", "half")
            ratio = F.coalesce(F.col("exposure") / F.col("half") - 1, F.lit(float("inf")))
            q = terms[-1].join(half, "account_id", "left").agg(F.max(ratio)).first()[0] or 0.0
            if q < 1 and q * q / (1 - q) <= error / 2:
                break
    accounts = silver.select(F.explode(F.array("originator_id", "beneficiary_id")).alias("account_id")).distinct()
    found = accounts.join(hand_on(terms[-1], links), "account_id", "left").join(flags.select("account_id", F.lit(True).alias("flagged")), "account_id", "left")
    return found.select("account_id", F.coalesce("flagged", F.lit(False)).alias("is_flagged"), F.coalesce("exposure", F.lit(0.0)).alias("exposure"))
