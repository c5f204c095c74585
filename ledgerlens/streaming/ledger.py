"""Landing files as a stream: bronze appended, silver merged, gold and step totals kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, ledger_stats
from ledgerlens.operators.profiles import step_day
from ledgerlens.plans.medallion import IncrementalLedger
from ledgerlens.schemas import SILVER_COLUMNS
from ledgerlens.sources import landing

# A step is final once rows this many steps later have arrived (four days of hours).
FINAL_AFTER_STEPS = 96

LATE_COLUMNS = ["file_name", "newest_step", "step", "tx_type", "amount", "originator_id", "beneficiary_id"]


def landing_stream(spark: SparkSession, path: str, files_per_batch: int = 4) -> DataFrame:
    """Lines of the landing CSV files under ``path``, oldest file first."""
    text = spark.readStream.format("text").options(lineSep="\n", maxFilesPerTrigger=files_per_batch, recursiveFileLookup="true")
    return landing.file_lines(text.load(path))


class LedgerStream:
    """The per-batch work of the landing stream.

    Each batch: parse to bronze (one output folder per batch), clean, then
    merge into silver and refresh gold for the touched accounts
    (:class:`IncrementalLedger`).  With ``totals`` on, rows of steps that are
    already final go to a side output, and per-step totals of the touched
    steps are recomputed from silver.

    A row is late when its step is at least ``FINAL_AFTER_STEPS`` below the newest
    step in the files before its own, in order of file names.  So it doesn't matter
    how files fall into batches.  The newest step of every file is itself an output table, written per batch.  A
    batch that runs again after a failure writes the same rows to the same place.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None, totals: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.totals = totals
        self.ledger = IncrementalLedger(spark, f"{self.root}/ledger", as_of)

    def _output(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write one batch's rows of an output table, replacing what a failed attempt left; returns the rows written."""
        path = f"{self.root}/{name}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        bronze = self._output(landing.parse_bronze_with_source(lines), "bronze", batch_id)
        cleaned = cleaning.clean_rows(bronze, self.as_of, "file_name")
        if not self.totals:
            self.ledger.apply_rows(cleaned.select(*SILVER_COLUMNS))
            return
        rows = self._with_newest_step(cleaned, batch_id)
        late = F.coalesce(F.col("step") <= F.col("newest_step") - FINAL_AFTER_STEPS, F.lit(False))
        self._output(rows.filter(late).select(*LATE_COLUMNS), "late_rows", batch_id)
        days = self.ledger.apply_rows(rows.filter(~late).select(*SILVER_COLUMNS))
        if days:
            totals = ledger_stats.hourly_ledger_totals(self.ledger.silver_days(days))
            (
                totals.withColumn("step_day", step_day(F.col("step")))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("step_day")
                .parquet(f"{self.root}/step_totals")
            )

    def _with_newest_step(self, cleaned: DataFrame, batch_id: int) -> DataFrame:
        """``cleaned`` with ``newest_step``, the highest step in the files before the row's own (NULL in the first)."""
        files = self._output(cleaned.groupBy("file_name").agg(F.max("step").alias("own")), "file_steps", batch_id)
        done = self.spark.read.schema("file_name string, own int, batch_id long").parquet(f"{self.root}/file_steps")
        before = done.filter(F.col("batch_id") < batch_id).agg(F.max("own")).first()[0]
        # A batch has few files, so one task can go through them in order.
        earlier = F.max("own").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1))
        newest = files.select("file_name", F.greatest(earlier, F.lit(before).cast("int")).alias("newest_step"))
        return cleaned.join(F.broadcast(newest), "file_name")

    def run(self, lines: DataFrame) -> None:
        """Run the stream over everything available now, then stop."""
        query = (
            lines.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def step_totals(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/step_totals").drop("step_day")

    def late_rows(self) -> DataFrame:
        """Rows that came too late for their step's totals, with the step that had made them final."""
        return self.spark.read.parquet(f"{self.root}/late_rows").drop("batch_id")
