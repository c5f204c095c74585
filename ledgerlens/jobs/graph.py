"""Graph jobs over silver: money trails, transfer rings, and signs of laundering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.ledger import silver
from ledgerlens.operators import flows, graph
from ledgerlens.operators.profiles import risk_profiles
from ledgerlens.session import stage

HOT_ACCOUNT = "C2038461197"


def money_trail(spark: SparkSession, data_dir: str, seed: str = HOT_ACCOUNT, max_hops: int = 3) -> DataFrame:
    """Accounts the seed's money reaches within ``max_hops`` time-respecting hops."""
    return graph.money_trail(silver(spark, data_dir), seed, max_hops)


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of accounts linked by transfers."""
    return graph.transfer_components(silver(spark, data_dir))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mule accounts: how much of the money that each account receives leaves it within a day."""
    return flows.pass_through_accounts(silver(spark, data_dir))


def round_trip_accounts(spark: SparkSession, data_dir: str, max_hops: int = 4) -> DataFrame:
    """Accounts whose money comes back to them through a chain of other accounts."""
    return flows.round_trip_accounts(silver(spark, data_dir), max_hops)


def flagged_money_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure of every account to money from flagged accounts."""
    rows = stage(silver(spark, data_dir), "silver")
    return flows.flagged_money_exposure(rows, risk_profiles(rows))
