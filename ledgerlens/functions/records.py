"""Rows to JSON arrays, one array per key, in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_records(df: DataFrame, key: str, order_by: list[str], columns: list[str], out: str = "response") -> DataFrame:
    """One row per ``key``: its rows as a JSON array of objects, ordered by ``order_by``.

    Every field is written, NULL as null.  The ordering fields lead a struct
    that is sorted inside each group, so no global sort is needed; a group
    is the answer to one request and stays small.
    """
    rows = df.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], *columns))).alias("_rows")
    )
    return rows.select(
        key,
        F.to_json(F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in columns])), JSON_OPTIONS).alias(out),
    )
