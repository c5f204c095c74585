"""Session-level settings the jobs rely on.

Jobs that write tables or cut lineage need a shared folder that every
executor can reach.  They take it from the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``) and never
invent a machine-local one.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session: its checkpoint folder."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path every executor can reach."
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared root for one run's output."""
    return "/".join([shared_root(spark), "ledgerlens", *parts, uuid.uuid4().hex])


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Sorted paths that match ``pattern`` (which may hold wildcards), in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a store that cannot be reached is an error."""
    return bool(list_paths(spark, path))


def write_note(spark: SparkSession, folder: str, order: int, **values) -> None:
    """Add a small record to ``folder`` that ``latest_note`` finds; older ones are never touched.

    Notes sort by ``order``, then by time.
    """
    path = f"{folder}/{order:020d}/{time.time_ns():020d}"
    spark.createDataFrame([(json.dumps(values),)], "value string").coalesce(1).write.text(path)


def latest_note(spark: SparkSession, folder: str) -> dict | None:
    """The last complete note in ``folder``, None if there is none; a damaged one is an error."""
    files = list_paths(spark, f"{folder}/*/*/part-*")
    if not files:
        return None
    try:
        return json.loads("".join(r.value for r in spark.read.text(files[-1]).collect()))
    except ValueError as e:
        raise RuntimeError(f"the record {files[-1]} is damaged") from e


def stage(df, *parts: str):
    """Cut the lineage of ``df`` with a reliable checkpoint, computing it once.

    A reliable checkpoint alone computes its input a second time to write
    it; persisting first makes the checkpoint read the stored rows instead.
    They are read once, so they stay on disk and leave the executors' memory alone.
    The checkpoint files live in the session's shared checkpoint folder and
    keep the rows' partitioning, so later joins on the same keys do not
    shuffle again.  ``parts`` only name the stage for readers of the code.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.DISK_ONLY)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df, *parts: str):
    """Write ``df`` to new Parquet files and return the rows as read back, computing them once.

    Unlike rows from :func:`stage`, these are compressed, and a later step reads only the columns that it needs.
    """
    path = fresh_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
