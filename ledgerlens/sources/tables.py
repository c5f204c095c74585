"""Named tables in the session catalog, stored under the shared folder.

A write never appends: the named table is replaced by one that points at a
folder made fresh for this write.  Earlier folders are left in place (for
readers still holding them, and for the folder's own retention policy);
nothing outside the folders this code creates is ever removed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import fresh_path, shared_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the schema if absent, located under the shared folder."""
    ns = _check(namespace)
    location = f"{shared_root(spark)}/ledgerlens/catalog/{ns}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{ns}` LOCATION '{location}'")


def table_overwrite(df: DataFrame, namespace: str, name: str, fmt: str = "parquet") -> str:
    """Replace table ``namespace.name`` with the rows of ``df``; returns the qualified name."""
    spark = df.sparkSession
    create_namespace(spark, namespace)
    qualified = f"`{_check(namespace)}`.`{_check(name)}`"
    path = fresh_path(spark, "tables", namespace, name)
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(qualified)
    return qualified


def table_scan(spark: SparkSession, qualified: str) -> DataFrame:
    """Read a table by name."""
    return spark.read.table(qualified)


def write_and_read(df: DataFrame, namespace: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Replace a named table with ``df`` and return the table as read back."""
    return table_scan(df.sparkSession, table_overwrite(df, namespace, name, fmt))
