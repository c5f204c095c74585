"""Token counts of whole texts, without materialising their ids.

Each batch of documents is split into pre-tokens.  The distinct ones are
counted once, their piece counts are joined to the documents' pre-token
occurrences by dictionary code, and summed per document.  The job is one scan
without a shuffle, so it needs no care for skew and a lost task only repeats
its own files.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import steps
from ledgerlens.llm.pretokens import encoder, tokenizer_path
from ledgerlens.session import read_table


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row; a null or empty text has 0 of both.

    Repeated rows give repeated results; further columns are ignored.
    """

    def count(batches):
        encode = encoder(path)
        for batch in steps(batches, "text"):
            n = pa.array(encode.counts(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], n], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    columns = docs.select(F.col(id_col).alias("doc_id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Token counts of every document, marking those over a context ``limit``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
