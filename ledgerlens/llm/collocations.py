"""Collocations: phrases that occur together far more often than their parts suggest.

1. Phrases are counted in three rounds: single words, pairs, and longer ones.
   Every task counts its texts in a burst trie and spills sorted runs, which are
   merged per prefix partition.  A phrase cannot be more frequent than its parts,
   so a round skips phrases with a rare part.  It knows the frequent parts by a
   bit filter of fixed size; a false hit only costs a count.
2. Frequent phrases get their texts by joins with their prefixes and last words.
3. Their scores follow from joins of the frequent phrases with their own parts.

Phrases are told apart by 64-bit hashes until they have their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import flat_text, steps
from ledgerlens.llm.phrase_trie import PREFIX_BITS, PhraseTrie, add_equal, longer, prefix_of
from ledgerlens.llm.words import STEP_BYTES, byte_set, find_words, mix
from ledgerlens.session import fresh_path, read_table

UNKNOWN = "und"
LONGEST = 5

#: Bits of a filter of frequent phrases: 16 MB, whatever the size of the corpus.
FILTER_BITS = 27
#: Entries of sorted runs that one task merges, at 20 bytes each.
MERGED = 4_000_000
#: Words whose texts a task remembers to have sent; beyond that it starts afresh.
_SENT = 2_000_000

_BREAKS = byte_set((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
_WORD = ~(_BREAKS | byte_set((0x20, 0x20), (0x09, 0x09)))


def _slots(keys: np.ndarray) -> list[np.ndarray]:
    """The two filter bits of each key."""
    shift = np.uint64(64 - FILTER_BITS)
    return [(mix(keys + np.uint64(i)) >> shift).astype(np.int64) for i in (1, 2)]


class Phrases:
    """The words of some texts, and the keys of all phrases that start at each of them."""

    def __init__(self, batch: pa.RecordBatch):
        words = find_words(batch["text"], _WORD)
        data, _ = flat_text(batch["text"])
        langs = batch["lang"].dictionary_encode()
        names = find_words(langs.dictionary, np.ones(256, bool))
        own = np.zeros(len(langs.dictionary), np.uint64)
        own[np.diff(names.first) > 0] = names.hashes
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(words.first))
        self.names = langs.dictionary.to_pylist()
        self.row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        self.hashes = mix(words.hashes ^ mix(own + np.uint64(1))[self.lang])
        self.starts, self.ends = words.starts, words.ends
        # A phrase stays inside one piece: no text and no break ends between its words.
        breaks = np.append(0, np.cumsum(_BREAKS[data], dtype=np.int64))
        same = (np.diff(breaks[self.starts]) == 0) & (np.diff(self.row) == 0)
        ends_piece = np.append(np.flatnonzero(~same), len(self.hashes) - 1) if len(self.hashes) else np.zeros(0, np.int64)
        self.left = ends_piece[np.searchsorted(ends_piece, np.arange(len(self.hashes)))] - np.arange(len(self.hashes)) + 1
        self.data = data

    def keys(self, size: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their keys.

        ``frequent`` marks words at which a frequent part starts (of ``size - 1``
        words or of two, whichever is shorter); phrases with another part are left out.
        """
        at = self.left >= size
        if frequent is not None:
            for i in range(size - min(size - 1, 2) + 1):
                at[: len(at) - i] &= frequent[i:]
        at = np.flatnonzero(at)
        keys = self.hashes[at]
        for i in range(1, size):
            keys = longer(keys, self.hashes[at + i])
        return at, keys

    def mask(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.hashes), bool)
        out[at] = True
        return out

    def texts(self, at: np.ndarray) -> list[bytes]:
        """Language and text of the given words, with a line break between them."""
        names = [name.encode() + b"\n" for name in self.names]
        spans = zip(self.lang[at].tolist(), self.starts[at].tolist(), self.ends[at].tolist(), strict=True)
        return [names[lang] + self.data[a:b].tobytes().lower() for lang, a, b in spans]


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    one, two = _slots(keys)
    return ((bits[one >> 3] >> (one & 7)) & (bits[two >> 3] >> (two & 7)) & 1).astype(bool)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).filter("text is not null")


_RUNS = "part long, keys binary, counts binary, words binary, texts array<binary>"
_FREQUENT = "key long, a long, prefix long, word long, text binary"


def _count(docs: DataFrame, sizes: tuple[int, ...], filters: list[np.ndarray], least: int, parts: int) -> DataFrame:
    """All phrases of these ``sizes`` that occur at least ``least`` times: ``key, a`` and the keys of prefix and last word.

    Words have a ``text``, led by their language; rows without a key tell a language's number of words.
    """
    shared = [docs.sparkSession.sparkContext.broadcast(f) for f in filters]

    def part_of(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(64 - PREFIX_BITS)).astype(np.int64) * parts) >> PREFIX_BITS

    def send(keys: np.ndarray, counts=None, words=None, texts=None) -> pa.RecordBatch:
        """Sorted keys and what belongs to them, cut where their prefix partition changes."""
        part = part_of(keys)
        cut = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]).tolist()
        spans = list(zip(cut, [*cut[1:], len(keys)], strict=True)) if cut else []
        binary = lambda column, kind: pa.array([None if column is None else column[a:b].astype(kind).tobytes() for a, b in spans], pa.binary())
        texts = pa.array([None if texts is None else texts[a:b] for a, b in spans], pa.list_(pa.binary()))
        columns = [pa.array(part[cut]), binary(keys, "<u8"), binary(counts, "<u4"), binary(words, "<u8"), texts]
        return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts", "words", "texts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, sent, volume = PhraseTrie(), np.zeros(0, np.uint64), {}
        for batch in steps(batches, "text", STEP_BYTES):
            phrases, frequent = Phrases(batch), None
            for i, bits in enumerate(shared):
                at, keys = phrases.keys(i + 1, frequent)
                frequent = phrases.mask(at[_held(bits.value, keys)])
            found = [(phrases.hashes[at + size - 1], keys) for size in sizes for at, keys in [phrases.keys(size, frequent)]]
            words, keys = map(np.concatenate, zip(*found, strict=True))
            for run in trie.add(keys, words):
                yield send(*run)
            if sizes == (1,):
                keys, first = np.unique(phrases.hashes, return_index=True)
                new = ~np.isin(keys, sent, kind="sort")
                yield send(keys[new], texts=phrases.texts(first[new]))
                sent = np.concatenate([sent if len(sent) < _SENT else sent[:0], keys[new]])
                for name, n in zip(phrases.names, np.bincount(phrases.lang, minlength=len(phrases.names)).tolist(), strict=True):
                    volume[name] = volume.get(name, 0) + n
        for run in trie.finish():
            yield send(*run)
        if volume:
            counts = np.array([*volume.values()], "<u8").tobytes()
            row = [[-1], [None], [counts], [None], [[name.encode() for name in volume]]]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, send(keys[:0]).schema, strict=True)], schema=send(keys[:0]).schema)

    def merge(runs: pa.Table) -> pa.Table:
        texts = [x for own in runs["texts"].to_pylist() if own for x in own]
        if runs["part"][0].as_py() < 0:
            n = np.frombuffer(b"".join(runs["counts"].to_pylist()), "<u8").astype(np.int64)
            none = pa.nulls(len(n), pa.int64())
            return pa.table([none, pa.array(n), none, none, pa.array(texts, pa.binary())], names)
        flat = lambda rows, name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
        counted, named = runs.filter(runs["counts"].is_valid()), runs.filter(runs["texts"].is_valid())
        keys, counts, words = add_equal(
            flat(counted, "keys", "<u8"), flat(counted, "counts", "<u4").astype(np.int64), flat(counted, "words", "<u8")
        )
        often = counts >= least
        keys, counts, words = keys[often], counts[often], words[often]
        text = pa.nulls(len(keys), pa.binary())
        if texts:
            known, first = np.unique(flat(named, "keys", "<u8"), return_index=True)
            text = pa.array([texts[i] for i in first[np.searchsorted(known, keys)].tolist()], pa.binary())
        prefix = prefix_of(keys, words)
        return pa.table([keys.view(np.int64), counts, prefix.view(np.int64), words.view(np.int64), text], names)

    names = ["key", "a", "prefix", "word", "text"]
    return _texts(docs).mapInArrow(count, _RUNS).groupBy("part").applyInArrow(merge, _FREQUENT)


def _filter(counts: DataFrame) -> np.ndarray:
    """The bit filter of all ``key`` values; tasks set the bits of their keys, and Spark joins them by block."""
    size, block = 1 << (FILTER_BITS - 3), 1 << 13

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            for slot in _slots(batch["key"].to_numpy().view(np.uint64)):
                np.bitwise_or.at(bits, slot >> 3, (1 << (slot & 7)).astype(np.uint8))
        blocks = bits.reshape(-1, block)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "bits"])

    def join(parts: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x, np.uint8) for x in parts["bits"].to_pylist()])
        return pa.table({"block": parts["block"][:1], "bits": [bits.tobytes()]})

    kind = "block long, bits binary"
    out = np.zeros((size // block, block), np.uint8)
    for number, bits in counts.select("key").filter("key is not null").mapInArrow(mark, kind).groupBy("block").applyInArrow(join, kind).collect():
        out[number] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, a`` of all phrases of up to ``longest`` words that a language holds ``least`` times; ``lang, n`` its words."""
    spark = docs.sparkSession
    volume = _texts(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    filters: list[np.ndarray] = []
    counts = []
    for sizes in ((1,), (2,), tuple(range(3, longest + 1))):
        # A word takes about six bytes with the space after it.
        parts = min(1 << PREFIX_BITS, 1 + volume * len(sizes) // (6 * MERGED))
        path = fresh_path(spark, "phrase_counts")
        _count(docs, sizes, filters, least, parts).write.parquet(path)
        counts.append(spark.read.parquet(path))
        filters.append(_filter(counts[-1]))
    text = F.col("text").cast("string")
    # A language may hold a line break, a word may not.
    lang, word = F.regexp_extract(text, r"(?s)^(.*)\n", 1), F.substring_index(text, "\n", -1)
    named = counts[0].filter("key is not null").select("key", lang.alias("lang"), word.alias("phrase"), "a")
    words = named.select(F.col("key").alias("word"), F.col("phrase").alias("last"))
    found = [named]
    for size in range(2, longest + 1):
        shorter = found[-1].select(F.col("key").alias("prefix"), "lang", F.col("phrase").alias("first"))
        own = counts[min(size, 3) - 1].select("key", "a", "prefix", "word").join(shorter, "prefix").join(words, "word")
        found.append(own.select("key", "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "a"))
    phrases = found[0]
    for own in found[1:]:
        phrases = phrases.unionByName(own)
    return phrases.drop("key"), counts[0].filter("key is null").groupBy(text.alias("lang")).agg(F.sum("a").alias("n"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, longest: int = LONGEST, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of each language that stick together most: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang`` (null: ``und``).  A phrase has 2 to
    ``longest`` words inside one piece of a text, with A-Z in lower case, and
    occurs ``a`` times, at least ``least``.  Cut in two, its parts occur ``l`` and
    ``r`` times among the language's ``n`` words; the cut with the lowest score
    1000 a n / (l r), rounded down, counts, and of equal ones the first.  A phrase is left out
    if a phrase one word longer or more contains it and has ``absorbed`` percent of
    its occurrences.  Null and empty texts hold no phrase; repeated rows count
    again; further columns are ignored.
    """
    spark = docs.sparkSession
    found, totals = frequent_phrases(docs, least, longest)
    path = fresh_path(spark, "phrases")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    long = found.withColumn("word", F.split("phrase", " ")).withColumn("size", F.size("word")).filter("size > 1")
    part = lambda first, size: F.array_join(F.slice("word", first, size), " ")
    # A phrase that contains another by more than a word also contains one in between that is as frequent.
    inner = long.filter("size > 2").select("lang", "a", F.explode(F.array(*[part(i, F.col("size") - 1) for i in (1, 2)])).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = long.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True)))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for name, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(name), F.col("a").alias(count)), ["lang", name])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(totals, "lang").withColumn("score", F.call_function("div", exact("a") * exact("n") * 1000, exact("l") * exact("r")))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
