"""Near-duplicate embeddings by random-hyperplane hashing.

1. Equal vectors of one label are one class, represented by the smallest id.
2. In each of several tables, a vector's bucket is the side on which it lies of
   a few random hyperplanes.  Their number follows the size of the largest
   label, so that buckets keep about the same size as the table grows; the
   number of tables follows from it and the recall wanted at the threshold.
3. All members of a bucket are compared exactly, in blocks.  A pair that meets
   in several tables counts in the first only.  Tasks return link counts and
   local components, never the pairs themselves.
4. Distributed connected components join the local ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.buckets import in_blocks
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import read_table, stage

#: Members that buckets have on average.
BUCKET = 512
#: Chance to miss a pair that is exactly at the threshold.
MISS = 1e-5


def tables_for(largest: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables, for the vectors of the largest label."""
    planes = max(1, math.ceil(math.log2(max(2, largest) / BUCKET))) if largest > BUCKET else 1
    meet = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS) / math.log(1 - meet))


def _signed(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """``vectors`` (``doc, copies, label, vector``) with ``sides``, the bucket number in each table."""

    def sign(batches):
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            flat, starts = batch["vector"].flatten().to_numpy(), np.cumsum(sizes) - sizes
            sides = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                normals = np.random.default_rng(int(size)).standard_normal((size, tables * planes))
                above = flat[starts[rows][:, None] + np.arange(size)] @ normals > 0
                sides[rows] = above.reshape(len(rows), tables, planes) @ (1 << np.arange(planes))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(sides.reshape(-1)), tables).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "sides"])

    return vectors.mapInArrow(sign, "doc long, copies long, label string, vector array<double>, sides array<long>")


def _compare(cosine: float):
    """Links within one group of ``in_blocks``: ``doc, links, root`` for every member that has any.

    ``links`` counts the vectors first met here; ``root`` is the smallest id of
    the member's component within the group.
    """

    def compare(group: pa.Table) -> pa.Table:
        doc, copies, own = (group[c].to_numpy() for c in ("doc", "copies", "own"))
        table = group["bucket"][0]["table"].as_py()
        vectors = np.stack(group["vector"].to_pylist()).astype(np.float64)
        # Scaled by the largest component first, so that no square overflows or vanishes.
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        sides = np.stack(group["sides"].to_pylist())[:, :table]
        within = group["left"][0] == group["right"][0]

        def linked(rows: np.ndarray) -> np.ndarray:
            found = vectors[rows] @ vectors.T >= cosine
            found[np.arange(len(rows)), rows] = False
            return found if within else found & (own[rows][:, None] != own)

        links, any_link = np.zeros(len(doc), np.int64), np.zeros(len(doc), bool)
        for first in range(0, len(doc), 512):
            rows = np.arange(first, min(first + 512, len(doc)))
            found = linked(rows)
            any_link[rows] = found.any(1)
            for earlier in range(table):
                found &= sides[rows, earlier][:, None] != sides[:, earlier]
            links[rows] = found @ copies
        root, open_rows = doc.copy(), any_link.copy()
        while len(start := np.flatnonzero(open_rows)[:1]):
            members = frontier = start
            open_rows[start] = False
            while len(frontier):
                reached = np.zeros(len(doc), bool)
                for first in range(0, len(frontier), 512):
                    reached |= linked(frontier[first : first + 512]).any(0)
                frontier = np.flatnonzero(reached & open_rows)
                open_rows[frontier] = False
                members = np.append(members, frontier)
            root[members] = doc[members].min()
        return pa.table({"doc": doc, "links": links, "root": root}).filter(pa.array(any_link))

    return compare


def embedding_links(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``rows`` (``vec_id, embedding, label``; ids unique).

    Two vectors are linked if their labels are equal and their cosine is at
    least ``cosine``.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, as do rows without a label and
    vectors of different lengths.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    own = rows.select("vec_id", F.col("label").cast("string").alias("label"), vector.alias("vector"))
    own = own.withColumn("label", F.when(usable, F.col("label"))).withColumn("vector", F.when(usable, F.col("vector")))
    classes = stage(
        own.filter("label is not null")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("doc"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signed = _signed(classes.select("doc", "copies", "label", "vector"), *tables_for(largest, cosine))
    met = signed.select("*", F.posexplode("sides").alias("table", "side")).withColumn(
        "bucket", F.struct("label", F.size("vector").alias("size"), "table", "side")
    )
    groups = in_blocks(met.drop("label", "table", "side"), "bucket", "doc").groupBy("bucket", "left", "right")
    found = stage(groups.applyInArrow(_compare(cosine), "doc long, links long, root long"), "links")
    components = connected_components(found.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("doc").agg(F.sum("links").alias("links"))
    result = (
        classes.join(counts, "doc", "left")
        .join(components.withColumnRenamed("node", "doc"), "doc", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "doc").alias("component_id"),
        )
    )
    return own.join(result, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label that point in nearly one direction; the smallest id of a group is kept."""
    links = embedding_links(read_table(spark, data_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))
