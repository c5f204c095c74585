"""Packing of tokenised documents into fixed-length training sequences.

Which lengths go together depends only on how many pieces of each length
there are.  That histogram has at most ``capacity`` rows however large the
corpus is, so the driver solves the packing over it:

1. A configuration linear program: choose amounts of patterns (multisets of
   lengths that fit one sequence) that cover the histogram with the fewest
   sequences.  It is solved by multiplicative weights; the best pattern for
   the current weights comes from a knapsack dynamic program.
2. Amounts are rounded down, and a best-fit pass over the histogram packs
   what is left.  If best fit alone needs fewer sequences, its packing is used.

While Spark tokenises the documents, every task numbers its pieces of each
length.  Adding the counts of earlier tasks makes that a corpus-wide number,
from which a piece's sequence and offset follow.  No length, however common,
has to be gathered or sorted in one place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import steps
from ledgerlens.llm.pretokens import encoder, tokenizer_path
from ledgerlens.llm.token_files import with_end_ids
from ledgerlens.session import fresh_path, read_table


def _knapsack(prices: np.ndarray) -> np.ndarray:
    """For every room, the length to take first for the most value (0: leave the last token free)."""
    value, take = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        gain = value[room - 1 :: -1][:room] + prices[1 : room + 1]
        best = int(gain.argmax())
        if gain[best] > value[room - 1]:
            value[room], take[room] = gain[best], best + 1
        else:
            value[room] = value[room - 1]
    return take


def fractional_patterns(supply: np.ndarray, rounds: int = 12, rate: float = 0.5) -> dict[tuple[int, ...], float]:
    """Patterns (their lengths) and amounts that cover ``supply`` (pieces by length) with nearly the fewest sequences.

    Multiplicative weights for the covering program.  Prices start at the
    share of a sequence that a length fills.  Every round covers one more
    ``1 / rounds`` of each length's demand with the pattern worth most among
    those that contain it, then lowers the prices of lengths by how far other
    patterns have covered them beyond their demand.
    """
    capacity = len(supply) - 1
    demand = supply / rounds
    lengths = np.flatnonzero(supply)[::-1]
    prices = np.where(supply > 0, np.arange(capacity + 1) / capacity, 0.0)
    covered = np.zeros(capacity + 1)
    amounts: dict[tuple[int, ...], float] = {}
    for now in range(1, rounds + 1):
        take = _knapsack(prices)
        for length in lengths:
            amount = now * demand[length] - covered[length]
            if amount <= 0:
                continue
            pattern, room = [int(length)], capacity - int(length)
            while room > 0:
                if take[room]:
                    pattern.append(int(take[room]))
                room -= max(1, int(take[room]))
            amount /= pattern.count(int(length))
            for item in pattern:
                covered[item] += amount
            key = tuple(sorted(pattern, reverse=True))
            amounts[key] = amounts.get(key, 0.0) + amount
        excess = covered[lengths] / (now * demand[lengths]) - 1
        prices[lengths] *= np.exp(-rate * np.minimum(excess, 4))
    return amounts


def best_fit_patterns(supply: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and whole amounts that use up ``supply`` (pieces by length), longest pieces first.

    Each pattern is filled with the longest pieces that still fit and repeated
    while its lengths last, so the work depends on the number of lengths only.
    """
    left = supply.copy()
    capacity = len(supply) - 1
    packed = []
    while left.any():
        pattern, room = np.zeros(capacity + 1, np.int64), capacity
        while len(fits := np.flatnonzero(left[: room + 1] > pattern[: room + 1])):
            longest = int(fits[-1])
            n = min(room // longest, int(left[longest] - pattern[longest]))
            pattern[longest] += n
            room -= n * longest
        used = pattern > 0
        amount = int((left[used] // pattern[used]).min())
        left -= amount * pattern
        packed.append((tuple(np.repeat(np.arange(capacity + 1), pattern)[::-1].tolist()), amount))
    return packed


def plan(supply: np.ndarray) -> np.ndarray:
    """Places for all pieces of a histogram, as runs ``(length, first, sequence, offset)`` sorted by the first two.

    The pieces of one length numbered from ``first`` to the next run lie in
    consecutive sequences from ``sequence``, all at ``offset``.
    """
    left = supply.copy()
    chosen = []
    for lengths, amount in fractional_patterns(supply).items():
        used, times = np.unique(lengths, return_counts=True)
        whole = min(int(amount), int((left[used] // times).min()))
        if whole:
            left[used] -= whole * times
            chosen.append((lengths, whole))
    # Rounding can cost more than the program gains, above all on few pieces.
    options = [*chosen, *best_fit_patterns(left)], best_fit_patterns(supply)
    runs, number, sequence = [], np.zeros(len(supply), np.int64), 0
    for lengths, amount in min(options, key=lambda patterns: sum(n for _, n in patterns)):
        offset = 0
        for length in lengths:
            runs.append((length, number[length], sequence, offset))
            number[length] += amount
            offset += length
        sequence += amount
    table = np.array(runs, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``, and their numbers.

    A document's ids end with ``end_id``, also when its text is null or empty.
    Only documents longer than ``capacity`` are cut, so that all their pieces
    but the first are full.  ``nth`` numbers the pieces of equal length within
    the task ``part`` that made them.
    """

    def cut(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encode = encoder(tokenizer)
        for batch in steps(batches, "text"):
            ids, counts = with_end_ids(*encode.encode(batch["text"]), end_id)
            raw = ids.astype("<u4")
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = counts[row] - (pieces[row] - 1 - piece) * capacity
            starts = np.where(piece == 0, 0, ends - capacity)
            length = ends - starts
            at = (np.cumsum(counts) - counts)[row] + starts
            sums = [zlib.crc32(raw[a : a + n]) for a, n in zip(at, length, strict=True)]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": starts,
                    "length": length,
                    "ids_crc32": pa.array(sums, pa.int64()),
                    "part": pa.array(np.full(len(row), part), pa.int32()),
                    "nth": nth,
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place all ``docs`` (``doc_id, text``) into as few sequences of ``capacity`` tokens as the plan finds.

    Returns the pieces of ``cut_pieces`` with ``sequence_id`` and ``offset``;
    the pieces of a sequence lie side by side from offset 0.  Repeated rows are
    packed as often as they occur; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "pieces")
    cut_pieces(docs, tokenizer, end_id, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    supply = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # a row per length, ``capacity`` at most
        supply[length] = n
    runs = plan(supply)
    key = runs[:, 0] << 48 | runs[:, 1]

    def place(batches):
        for batch in batches:
            number = batch["number"].to_numpy()
            run = runs[np.searchsorted(key, batch["length"].to_numpy() << 48 | number, "right") - 1].reshape(-1, 4)
            columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns |= {"sequence_id": run[:, 2] + number - run[:, 1], "offset": run[:, 3].copy()}
            yield pa.RecordBatch.from_pydict(columns)

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = pieces.join(counts.select("length", "part", earlier.alias("earlier")), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("number")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
