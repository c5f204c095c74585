"""Money trails and transfer components on small graphs."""

from __future__ import annotations

from ledgerlens.operators import graph
from ledgerlens.operators.cleaning import silver_transform
from tests.helpers import bronze_df


def _silver(spark, edges):
    rows = [(s, t, 10.0, a, 100.0, 90.0, b, 0.0, 0.0, 0, 0) for a, b, s, t in edges]
    return silver_transform(bronze_df(spark, rows), None)


def test_money_trail_respects_time(spark):
    edges = [("S", "A", 5, "TRANSFER"), ("A", "B", 4, "TRANSFER"), ("A", "C", 6, "TRANSFER"),
             ("S", "B", 9, "PAYMENT"), ("C", "D", 7, "CASH_OUT"), ("D", "E", 8, "TRANSFER"),
             ("S", "X", 1, "CASH_IN"), ("S", "S", 1, "TRANSFER")]
    got = {r.account_id: (r.hops, r.first_step, r.n_paths_1) for r in graph.money_trail(_silver(spark, edges), "S", 3).collect()}
    assert got == {"A": (1, 5, 1), "B": (1, 9, 1), "C": (2, 6, 0), "D": (3, 7, 0)}


def test_components_label_by_smallest_id(spark):
    links = spark.createDataFrame(
        [("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "z"), ("e", "a")], "a string, b string"
    )
    got = {r.node: r.component_id for r in graph.connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_transfer_components_sizes_and_volume(spark):
    edges = [("C2", "C1", 1, "TRANSFER"), ("C3", "C2", 2, "TRANSFER"), ("C9", "C8", 3, "TRANSFER"), ("C1", "C7", 4, "PAYMENT")]
    got = {r.account_id: (r.component_id, r.component_size, r.component_volume)
           for r in graph.transfer_components(_silver(spark, edges)).collect()}
    assert got == {"C1": ("C1", 3, 20.0), "C2": ("C1", 3, 20.0), "C3": ("C1", 3, 20.0),
                   "C8": ("C8", 2, 10.0), "C9": ("C8", 2, 10.0)}
