"""Landing CSV to bronze, silver and gold tables: full refresh and file-by-file merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, profiles
from ledgerlens.schemas import DEDUP_KEYS, SILVER_COLUMNS
from ledgerlens.session import latest_note, path_exists, write_note
from ledgerlens.sources import landing
from ledgerlens.sources.tables import table_scan, table_overwrite


def medallion_refresh(lines: DataFrame, namespace: str, as_of=None) -> DataFrame:
    """Full refresh: each layer is written as a named table and the next reads it back.

    Reruns replace all three tables; nothing is appended.
    """
    spark = lines.sparkSession
    bronze = table_scan(spark, table_overwrite(landing.parse_bronze(lines), namespace, "ledger_bronze"))
    silver = table_scan(spark, table_overwrite(cleaning.silver_transform(bronze, as_of), namespace, "ledger_silver"))
    return table_scan(spark, table_overwrite(profiles.risk_profiles(silver), namespace, "ledger_gold"))


def medallion_pipeline(spark: SparkSession, csv_path: str, namespace: str, as_of=None) -> DataFrame:
    """Full refresh straight from the landing CSV files under ``csv_path``."""
    return medallion_refresh(landing.read_landing_lines(spark, csv_path), namespace, as_of)


class IncrementalLedger:
    """Silver and gold kept current as landing files come in, one or several at a time.

    State lives in three folders under ``root``:

    * ``silver/`` - silver rows partitioned by ledger day; a merge rewrites
      only the days it touches (dynamic partition overwrite);
    * ``parts/`` - partial gold measures per (account, day), rewritten for
      the same days;
    * ``gold/<n>/`` - one gold version per merge: the untouched
      accounts of the previous version plus the touched ones rebuilt from
      their parts.

    ``applied/`` records the names of applied files, so applying a file
    again changes nothing.  The end state equals a full refresh over the
    same files.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self._present = {name: self._probe(name) for name in ("applied", "silver")}
        self._applied = (
            {r.file_name for r in spark.read.parquet(self._path("applied")).collect()}
            if self._present["applied"]
            else set()
        )
        current = latest_note(spark, self._path("gold_current"))
        self._gold_path = current["path"] if current else None

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _probe(self, name: str) -> bool:
        return path_exists(self.spark, self._path(name))

    def applied_files(self) -> set[str]:
        return set(self._applied)

    def gold(self) -> DataFrame | None:
        return None if self._gold_path is None else self.spark.read.parquet(self._gold_path)

    def apply_file(self, lines: DataFrame, file_name: str) -> bool:
        """Merge one file's lines; returns False when the file was applied before."""
        return bool(self.apply_files(lines, [file_name]))

    def apply_files(self, lines: DataFrame, file_names: list[str]) -> list[str]:
        """Merge the lines of several files in one step; returns the names of those not applied before.

        The best row of each dedup key survives, whichever file it came in.  So the
        tables are the same as after applying the files one by one.
        """
        new = [name for name in file_names if name not in self._applied]
        if not new:
            return []
        if len(new) < len(file_names):
            lines = lines.filter(F.col("file_name").isin(new))
        self.apply_rows(
            cleaning.clean_rows(landing.parse_bronze(lines), self.as_of).select(*SILVER_COLUMNS)
        )
        names = self.spark.createDataFrame([(name,) for name in new], "file_name string")
        names.coalesce(1).write.mode("append").parquet(self._path("applied"))
        self._applied.update(new)
        return new

    def apply_rows(self, cleaned: DataFrame) -> list:
        """Merge cleaned (filtered, enriched) rows into silver and gold; returns the touched days.

        Merging the same rows again changes nothing, so a replayed batch is harmless.
        """
        spark = self.spark
        rows = cleaning.dedup_transactions(cleaned).withColumn("step_day", profiles.step_day(F.col("step")))
        staged = self._path(f"staging/{uuid.uuid4().hex}")
        rows.write.parquet(staged)
        rows = spark.read.parquet(staged)
        days = [r.step_day for r in rows.select("step_day").distinct().collect()]
        if days:
            self._merge_days(rows, days)
            accounts = rows.select(F.col("originator_id").alias("account_id")).distinct()
            self._refresh_gold(accounts)
        return days

    def silver(self) -> DataFrame | None:
        """Current silver rows (without the partition column)."""
        if not self._present["silver"]:
            return None
        return self.spark.read.parquet(self._path("silver")).select(*SILVER_COLUMNS)

    def silver_days(self, days: list) -> DataFrame:
        """Silver rows of the given ledger days (partition-pruned)."""
        day_col = F.col("step_day")
        cond = day_col.isin([d for d in days if d is not None])
        if None in days:
            cond = cond | day_col.isNull()
        return self.spark.read.parquet(self._path("silver")).filter(cond)

    def _merge_days(self, rows: DataFrame, days: list) -> None:
        spark = self.spark
        day_col = F.col("step_day")
        in_days = day_col.isin([d for d in days if d is not None])
        if None in days:
            in_days = in_days | day_col.isNull()
        if self._present["silver"]:
            old = spark.read.parquet(self._path("silver")).filter(in_days)
            merged = cleaning.dedup_transactions(old.select(*rows.columns).unionByName(rows), DEDUP_KEYS)
            # Stage first: the rewrite must not read the partitions it replaces.
            staged = self._path(f"staging/{uuid.uuid4().hex}")
            merged.write.parquet(staged)
            rows = spark.read.parquet(staged)
        self._replace_days(rows, "silver")
        self._present["silver"] = True
        self._replace_days(profiles.profile_parts(rows, "step_day"), "parts")

    def _replace_days(self, rows: DataFrame, name: str) -> None:
        """Rewrite the days in ``rows``, each in few files: a day's rows are brought together, and a large day is split."""
        (
            rows.hint("rebalance", "step_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("step_day")
            .parquet(self._path(name))
        )

    def _refresh_gold(self, accounts: DataFrame) -> None:
        spark = self.spark
        parts = spark.read.parquet(self._path("parts")).join(accounts, "account_id", "left_semi")
        rebuilt = profiles.profiles_from_parts(parts)
        previous = self.gold()
        if previous is not None:
            rebuilt = previous.join(accounts, "account_id", "left_anti").unionByName(rebuilt)
        target = self._path(f"gold/{uuid.uuid4().hex}")
        rebuilt.write.mode("overwrite").parquet(target)
        write_note(spark, self._path("gold_current"), 0, path=target)
        self._gold_path = target
