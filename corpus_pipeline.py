"""Prepares a document corpus for language-model training.

Each stage takes the documents that the one before it kept, and returns
documents with the same columns; the last returns their places in training
sequences.  ``run`` applies them in order and stores every stage's result, so
a failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import remove_passages
from ledgerlens.llm.language import UNKNOWN, identify, learn_profiles
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import pack
from ledgerlens.llm.pretokens import tokenizer_path
from ledgerlens.llm.pseudonyms import pseudonymise, session_key
from ledgerlens.session import fresh_path, read_table


#: Columns that stages read and change.
WORKED_ON = ["doc_id", "text", "lang"]


def _others_untouched(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on the columns ``WORKED_ON``; all others come through as they are, whatever their names."""
    others = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in WORKED_ON])
    done = work(docs.select(*WORKED_ON, others.alias("others")))
    return done.select(*[F.col(c) if c in WORKED_ON else F.col(f"others.`{c}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; the others get the predicted language where they name none.

    Without a labelled document there is nothing to learn, and all documents stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs

    def judge(rows: DataFrame) -> DataFrame:
        return identify(rows, profiles).filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _others_untouched(docs, judge)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group that shares 80 % of its five-word shingles.

    Of several rows with one id, the one with the first text by its bytes stays.  Documents without an id stay.
    """
    groups = near_duplicates(docs.filter("doc_id is not null"))
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")

    def first_row(rows: DataFrame) -> DataFrame:
        copies = Window.partitionBy("doc_id").orderBy("text")
        return rows.withColumn("copy", F.row_number().over(copies)).filter("copy = 1")

    unique = _others_untouched(docs.join(kept.distinct(), "doc_id", "left_semi"), first_row)
    return unique.unionByName(docs.filter("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that mostly consist of them."""
    items = read_table(spark, data_dir, "benchmark")
    clean = _others_untouched(docs, lambda rows: remove_passages(rows, items))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms of the same format."""
    key = session_key(spark)
    private = _others_untouched(docs, lambda rows: pseudonymise(rows, key))
    return private.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences of 2048."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
