"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the
product of its letters' vectors, each rotated by its place, and a text is the
sum of its trigrams.  Texts of one language point in similar directions, so a
document gets the language whose profile has the highest cosine with it.

Profiles are sums too.  Each task adds up the trigrams of its labelled
documents per language, and Spark adds the vectors of the tasks: the driver
only receives one vector per language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import flat_text, steps
from ledgerlens.llm.words import STEP_BYTES
from ledgerlens.session import read_table

DIMENSIONS = 512
UNKNOWN = "und"

_SYMBOLS = 128


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 unless a letter; a to z have their own, other letters share the rest."""
    table = np.zeros(0x110000, np.uint8)
    for cp in range(0x110000):
        if chr(cp).isalpha():
            low = ord(unicodedata.normalize("NFC", chr(cp).lower())[0])
            table[cp] = low - 96 if 97 <= low <= 122 else 27 + low % (_SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound, place-rotated letter vectors of trigram codes."""
    letters = _letter_vectors()
    first, second, third = codes >> 14, (codes >> 7) & 127, codes & 127
    return (np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]).astype(np.float32)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts, one around each letter, and each row's first one.

    White space and other characters between words count as one symbol.
    """
    data, offsets = flat_text(column)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    starts = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    symbols = np.insert(_symbols()[chars], starts, 0)  # a gap before each text and after the last
    row = starts + np.arange(len(starts))
    keep = np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))
    place = np.cumsum(keep) - 1
    symbols = np.append(symbols[keep], 0).astype(np.int32)
    letters = np.flatnonzero(symbols)
    codes = symbols[letters - 1] << 14 | symbols[letters] << 7 | symbols[letters + 1]
    return codes, np.searchsorted(letters, place[row])


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile vector per language from ``text, lang``; rows without either are skipped."""

    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in steps(batches, "text", STEP_BYTES):
            codes, first = _trigrams(batch["text"])
            langs = batch["lang"].dictionary_encode()
            language = np.repeat(langs.indices.to_numpy(), np.diff(first))
            pairs, counts = np.unique(language.astype(np.int64) << 21 | codes, return_counts=True)
            vectors = _trigram_vectors(pairs & ((1 << 21) - 1))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = pairs >> 21 == i
                sums[lang] = sums.get(lang, 0) + counts[own].astype(np.float64) @ vectors[own]
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    rows = labelled.select("text", "lang").dropna()
    parts = rows.mapInArrow(add_up, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    profiles: dict[str, np.ndarray] = {}
    for lang, place, x in sums.collect():  # languages times DIMENSIONS
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[place] = x
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with the chosen profile (0 at least).

    A text that is null or has no letter gets ``und`` and 0, as do all texts if
    there is no profile.  On a tie the first language by name wins.  Columns of
    these names are replaced.
    """
    names = np.array([*profiles, UNKNOWN], object)
    matrix = np.array([*profiles.values()], np.float32).reshape(-1, DIMENSIONS).T

    @F.arrow_udf("lang_pred string, score double")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = pa.RecordBatch.from_arrays([column], ["text"])
            found = [_judge(batch["text"], matrix) for batch in steps([texts], "text", STEP_BYTES)]
            best, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), [])
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"]
            )

    # Spark would judge every text again for a filter on the result, but for calls that it must not repeat.
    return docs.withColumn("_judged", judge.asNondeterministic()(F.col(text))).withColumns(
        {"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}
    ).drop("_judged")


def _judge(column: pa.Array, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the number of the closest profile (-1: none) and its cosine."""
    codes, first = _trigrams(column)
    known, at = np.unique(codes, return_inverse=True)
    vectors = _trigram_vectors(known)
    texts = np.zeros((len(column), DIMENSIONS), np.float32)
    for i in range(len(column)):
        if first[i] < first[i + 1]:
            counts = np.bincount(at[first[i] : first[i + 1]], minlength=1)
            used = np.flatnonzero(counts)
            texts[i] = counts[used].astype(np.float32) @ vectors[used]
    length = np.linalg.norm(texts, axis=1)
    if not matrix.shape[1]:
        return np.full(len(column), -1), np.zeros(len(column))
    cosine = texts @ matrix / np.maximum(length, 1e-9)[:, None]
    lettered = np.diff(first) > 0
    best = np.where(lettered, cosine.argmax(1), -1)
    return best, np.where(lettered, np.clip(cosine.max(1), 0, 1), 0.0)


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, by checksum of the id, that profiles must not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; profiles learn from the labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")
