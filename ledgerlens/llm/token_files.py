"""Compressed token-id files of a corpus, in document order.

``write_token_files`` sorts documents by id, tokenises them and writes frames
of range-coded ids.  A frame holds whole documents, so every one can be read by
itself.  The files are Parquet, which gives atomic commits and lets readers
skip the payload when they only need lengths; a row is one frame:

====================  ======================================================
``part, first_id``    file order, and the ids of this part before the frame
``doc_ids, n_ids``    its documents in order, and their numbers of ids
``alphabet, ...``     the coder's tables and checksums (see ``range_coder``)
``payload``           the coded blocks, 16-bit little-endian words
====================  ======================================================
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import range_coder
from ledgerlens.llm.arrow_text import steps
from ledgerlens.llm.pretokens import encoder, tokenizer_path
from ledgerlens.session import fresh_path, read_table

#: Text bytes in one frame; larger frames keep more blocks in step.
FRAME_BYTES = 16 << 20

_FRAMES = (
    "part int, first_id long, doc_ids array<long>, n_ids array<int>, alphabet array<long>, "
    "frequencies array<int>, block_words array<int>, block_crc32 array<long>, payload binary"
)


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document of a run of documents."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all ``docs`` (``doc_id, text``) to new files at ``path``, in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a null or empty text has only that
    one.  Repeated rows are all kept.  Null ids come first.
    """

    def code(batches):
        part, first = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer)
        for batch in steps(batches, "text", FRAME_BYTES):
            ids, counts = with_end_ids(*encode.encode(batch["text"]), end_id)
            frame = range_coder.encode(ids)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "first_id": first,
                        "doc_ids": batch["doc_id"],
                        "n_ids": counts,
                        "alphabet": frame.alphabet,
                        "frequencies": frame.frequencies,
                        "block_words": frame.block_words,
                        "block_crc32": frame.block_crc32,
                        "payload": frame.payload,
                    }
                ],
                _ARROW,
            )
            first += len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id")
    rows.mapInArrow(code, _FRAMES).write.parquet(path)


_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("first_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_ids", pa.list_(pa.int32())),
        ("alphabet", pa.list_(pa.int64())),
        ("frequencies", pa.list_(pa.int32())),
        ("block_words", pa.list_(pa.int32())),
        ("block_crc32", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, and with ``with_ids`` its ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` covers
    the ids as little-endian 32-bit integers.  A damaged block is an error.
    """
    frames = spark.read.schema(_FRAMES).parquet(path)

    def restore(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, row=row, batch=batch: batch[name][row].values.to_numpy(zero_copy_only=False)
                counts = get("n_ids").astype(np.int64)
                frame = range_coder.Frame(
                    int(counts.sum()),
                    get("alphabet"),
                    get("frequencies"),
                    get("block_words").astype(np.int64),
                    get("block_crc32"),
                    batch["payload"][row].as_py(),
                )
                ids = range_coder.decode(frame)
                ends = np.cumsum(counts)
                starts = ends - counts
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = {
                    "part": pa.array(np.full(len(counts), batch["part"][row].as_py(), np.int32)),
                    "doc_id": batch["doc_ids"][row].values,
                    "start": pa.array(starts + batch["first_id"][row].as_py()),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(np.append(starts, ends[-1:]).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    kind = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    docs = frames.mapInArrow(restore, kind)
    # One row per written part: how many ids come before it.
    sizes = frames.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return docs.join(before, "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as token files and return each document's place and checksum, read back from them."""
    path = fresh_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False)
