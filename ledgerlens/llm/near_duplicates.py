"""Near-duplicate documents by min-max hashing of word shingles.

1. One scan reduces every document to the number of its distinct shingles, a
   128-bit key of the set, and band keys.  Each permutation of the shingle
   hashes gives two signature values, its minimum and its maximum, so half as
   many permutations fill the bands.
2. Documents with equal sets are one class, represented by the smallest id.
3. Representatives that share a band key are candidates.  In every bucket they
   are compared with its most central member first, which links most of a
   group of copies.  Members that this leaves in different groups are then
   compared with each other in blocks, and only pairs that pass leave the task.
4. Every link is confirmed on the full shingle sets, and connected components
   of the links are the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import steps
from ledgerlens.llm.buckets import in_blocks
from ledgerlens.llm.words import NOT_SPACE, STEP_BYTES, find_words, mix, shingle_hashes
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import fresh_path, read_table, stage

#: Bands and signature values per band.  Two documents that share 85 % of their shingles meet in some
#: band with probability 0.9999, at 80 % with 0.996.
BANDS, ROWS = 30, 8

#: Shingles that one task compares with one another, or with as many others.
BLOCK_SHINGLES = 4_000_000

_FACTORS = np.random.default_rng(5).integers(1, 2**63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and each text's first one.

    A text with fewer words than ``size`` has its whole sequence as one shingle;
    one without words has none.
    """
    words = find_words(column, NOT_SPACE)
    n = np.diff(words.first)
    runs = np.append(shingle_hashes(words.hashes, size), np.zeros(size, np.uint64))
    sets = []
    for first, count in zip(words.first[:-1].tolist(), n.tolist(), strict=True):
        if count >= size:
            sets.append(np.unique(runs[first : first + count - size + 1]))
        elif count:
            sets.append(shingle_hashes(words.hashes[first : first + count], count) ^ np.uint64(count))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum([len(s) for s in sets], dtype=np.int64))


def _sign(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per non-empty set a key for each band, and the low byte of every signature value.

    A band holds the minima and maxima of ``ROWS / 2`` permutations.
    """
    starts = first[:-1][np.diff(first) > 0]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    sketch = np.zeros((len(starts), BANDS * ROWS), np.uint8)
    for i, factor in enumerate(_FACTORS):
        permuted = shingles * factor
        band = i // (ROWS // 2)
        for k, extreme in enumerate((np.minimum, np.maximum)):
            value = mix(extreme.reduceat(permuted, starts))
            keys[:, band] = mix(keys[:, band] ^ value) + np.uint64(band)
            sketch[:, 2 * i + k] = value & np.uint64(255)
    return keys, sketch


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, sketch`` of every document; the last three are null without words."""

    def sign(batches):
        for batch in steps(batches, "text", STEP_BYTES):
            shingles, first = shingle_sets(batch["text"], size)
            n = np.diff(first)
            full = np.flatnonzero(n)
            columns = {"set_key": np.zeros((0, 2), np.uint64), "bands": np.zeros((0, BANDS), np.uint64)}
            sketches: list[bytes] = []
            if len(full):
                sums = [np.add.reduceat(mix(shingles + np.uint64(i)), first[:-1][full]) for i in (1, 2)]
                keys, sketch = _sign(shingles, first)
                columns = {"set_key": np.column_stack(sums), "bands": keys}
                sketches = [row.tobytes() for row in sketch]
            place = np.full(len(n), -1)
            place[full] = np.arange(len(full))
            take = pa.array(place, mask=place < 0)
            lists = {
                name: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).reshape(-1)), x.shape[1])
                .cast(pa.list_(pa.int64()))
                .take(take)
                for name, x in columns.items()
            }
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_shingles": n, **lists, "sketch": pa.array(sketches, pa.binary()).take(take)}
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key array<long>, bands array<long>, sketch binary"
    )


def _compared(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``a, b, shared, total`` for ``pairs`` (``a, b``): sizes of intersection and union of the full shingle sets."""

    def compare(batches):
        for batch in steps(batches, "text", STEP_BYTES):
            (own, at), (other, other_at) = (shingle_sets(batch[c], size) for c in ("text", "other"))
            shared, total = [], []
            for i in range(batch.num_rows):
                both = np.sort(np.concatenate([own[at[i] : at[i + 1]], other[other_at[i] : other_at[i + 1]]]))
                shared.append(int((both[1:] == both[:-1]).sum()))
                total.append(len(both) - shared[-1])
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"], "shared": shared, "total": total})

    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.withColumnRenamed("doc_id", "a"), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"
    )
    return both.select("a", "b", "text", "other").mapInArrow(compare, "a long, b long, shared long, total long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``; ids unique).

    Documents are linked if their sets of ``size``-word shingles have at least
    ``percent`` of their union in common; ``component_id`` is the smallest id
    reachable over links.  Words are separated by ASCII white space and
    compared with A-Z lower-cased.  Null and blank texts link with nothing.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "signatures")
    signatures(docs, size).write.parquet(path)
    signed = spark.read.parquet(path)
    least = F.min_by(F.struct("n_shingles", "bands", "sketch"), "doc_id").alias("own")
    classes = signed.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc"), least)
    classes = stage(classes.select("set_key", "doc", F.col("own.n_shingles").alias("n"), "own.bands", "own.sketch"), "classes")
    rows = classes.select("doc", "n", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = stage(rows.join(sizes, "band"), "buckets")
    # Only texts of documents that share a bucket are compared; they are gathered once for all comparisons.
    met = shared.select(F.col("doc").alias("doc_id")).distinct()
    texts = fresh_path(spark, "candidates")
    docs.select("doc_id", "text").join(met, "doc_id", "left_semi").write.parquet(texts)
    docs = spark.read.parquet(texts)
    links = stage(_links(shared, classes.select("doc", "bands", "sketch"), docs, size, percent), "links")
    groups = connected_components(links)
    grouped = classes.select("set_key", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    own = grouped.select("set_key", F.coalesce("component_id", "doc").alias("component_id"))
    return signed.join(own, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(shared: DataFrame, sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links between class representatives in shared buckets (``doc, n, band, members``)."""
    alike = 100 * F.least("n", "n2") >= percent * F.greatest("n", "n2")  # else the sets cannot have enough in common
    linked = 100 * F.col("shared") >= percent * F.col("total")
    pair = F.least("doc", "doc2").alias("a"), F.greatest("doc", "doc2").alias("b")
    weight = shared.groupBy("doc").agg(F.sum("members").alias("weight"))
    centre = F.max_by(F.struct("doc", "n"), F.struct("weight", -F.col("doc")))
    centres = shared.join(weight, "doc").groupBy("band").agg(centre.alias("centre"))
    rows = shared.join(centres.select("band", F.col("centre.doc").alias("doc2"), F.col("centre.n").alias("n2")), "band")
    first = rows.filter((F.col("doc") != F.col("doc2")) & alike).select(*pair).distinct()
    tried = stage(_compared(first, docs, size), "centres")
    links = tried.filter(linked).select("a", "b")
    groups = connected_components(links).select(F.col("node").alias("doc"), F.col("component_id").alias("group"))
    grouped = shared.join(groups, "doc", "left").select("band", "doc", "n", F.coalesce("group", "doc").alias("group"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most")
    left = grouped.join(mixed.select("band"), "band").join(sketches, "doc").join(_short_sets(docs, size), "doc")
    groups = in_blocks(left, "band", "doc", BLOCK_SHINGLES, "n + 1").groupBy("band", "left", "right")
    rest = groups.applyInArrow(_likely(percent), "a long, b long").distinct().join(tried, ["a", "b"], "left_anti")
    return links.unionByName(_compared(rest, docs, size).filter(linked).select("a", "b"))


def _short_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc, shingles``: the sorted shingle sets as 32-bit hashes."""

    def shorten(batches):
        for batch in steps(batches, "text", STEP_BYTES):
            shingles, first = shingle_sets(batch["text"], size)
            short = (shingles >> np.uint64(32)).astype("<u4")  # keeps the order
            sets = [short[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(shorten, "doc long, shingles binary")


def _likely(percent: int):
    """Compares the members of one group of ``in_blocks``; yields the pairs of different groups that are alike.

    The share of equal signature values estimates the similarity with a
    standard deviation of about 0.02 near the threshold, so pairs more than 0.1
    below it are left out.  The short shingle sets decide on the others, with one
    percent of slack for hash collisions.  A pair that shares several buckets is
    looked at in the first only.
    """

    def compare(table: pa.Table) -> pa.Table:
        doc, n, group, own = (table[c].to_numpy() for c in ("doc", "n", "group", "own"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(doc), -1)
        bands = np.stack(table["bands"].to_pylist()).astype(np.int64)
        sets = [np.frombuffer(x, "<u4") for x in table["shingles"].to_pylist()]
        here = int(np.flatnonzero(bands[0] == table["band"][0].as_py())[0])
        within = table["left"][0] == table["right"][0]
        enough = (percent / 100 - 0.1) * sketch.shape[1]
        found = []
        for i in range(len(doc)):
            other = (group > group[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
            other = np.flatnonzero(other if within else other & (own != own[i]))
            other = other[(sketch[other] == sketch[i]).sum(1) >= enough]
            other = other[~(bands[other, :here] == bands[i, :here]).any(1)]
            if len(other):
                theirs = np.concatenate([sets[j] for j in other])
                held = sets[i][np.minimum(np.searchsorted(sets[i], theirs), len(sets[i]) - 1)] == theirs
                shared = np.add.reduceat(held.astype(np.int64), np.cumsum(n[other]) - n[other])
                alike = 100 * shared >= (percent - 1) * (n[i] + n[other] - shared)
                found += [(min(doc[i], doc[j]), max(doc[i], doc[j])) for j in other[alike]]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 % of their three-word shingles; the smallest id of a group is kept."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
