"""Removal of benchmark passages from training texts.

The words of all test items form a generalised suffix automaton.  A document's
words stream through it, which gives the length of the longest item passage
that ends at each word.  Passages of ``window`` words or more, and whole items
shorter than that, are hits.

Most words are ruled out before the automaton runs: it only sees stretches in
which every pair of neighbours also occurs in some item.  Documents are scanned
where they lie.  A benchmark too large for one automaton is split over several,
and the scans follow one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import flat_text, steps
from ledgerlens.llm.words import STEP_BYTES, WORD_CHARACTERS, find_words, mix
from ledgerlens.session import read_table, stage

WINDOW = 10
#: Item words in one automaton: some hundred MB in a task.
AUTOMATON_WORDS = 250_000


class ItemAutomaton:
    """Suffix automaton over the words of test items ``(item id, word hashes)``."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        self._items: list[set[str]] = [set()]
        whole: list[tuple[int, str, int]] = []
        pairs, singles = set(), set()
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                self._items[last].add(item)
            if 0 < len(words) < window:
                whole.append((last, item, len(words)))
            singles.update(words)
            pairs.update(zip(words, words[1:], strict=False))
        # Every passage of a state ends wherever one of its extensions ends.
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__, reverse=True):
            if self._length[self._link[state]] >= window:
                self._items[self._link[state]] |= self._items[state]
        for state, length in enumerate(self._length):
            if length < window:
                self._items[state] = set()
        self._whole: dict[int, list[tuple[int, str]]] = {}
        for state, item, length in whole:
            self._whole.setdefault(state, []).append((length, item))
        self.shortest = min([window, *(length for _, _, length in whole)])
        self.words = np.array(sorted(singles), np.uint64)
        a, b = np.array([*pairs], np.uint64).reshape(-1, 2).T
        self.pairs = np.sort(mix(a) + b)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after state ``last``; items may share states."""
        if word in self._next[last]:
            then = self._next[last][word]
            if self._length[then] == self._length[last] + 1:
                return then
            return self._copy(last, word, then)
        state = self._new(self._length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self._next[at]:
            self._next[at][word] = state
            at = self._link[at]
        if at >= 0:
            then = self._next[at][word]
            self._link[state] = then if self._length[then] == self._length[at] + 1 else self._copy(at, word, then)
        return state

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self._next.append(following)
        self._link.append(link)
        self._length.append(length)
        self._items.append(set())
        return len(self._link) - 1

    def _copy(self, at: int, word: int, then: int) -> int:
        """Split the passages that end after ``at`` off the state ``then``."""
        copy = self._new(self._length[at] + 1, dict(self._next[then]), self._link[then])
        self._link[then] = copy
        while at >= 0 and self._next[at].get(word) == then:
            self._next[at][word] = copy
            at = self._link[at]
        return copy

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Per hit that ends at a word: its first word, the word after it, and the items that hold it."""
        state, length = 0, 0
        for i, word in enumerate(words):
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            state = self._next[state].get(word, 0)
            length = length + 1 if state else 0
            at, most = state, length
            while at > 0:
                if most >= self.window > self._length[self._link[at]]:
                    yield i + 1 - self.window, i + 1, self._items[at]
                for size, item in self._whole.get(at, ()):
                    if size <= most:
                        yield i + 1 - size, i + 1, {item}
                at = self._link[at]
                most = self._length[at]

    def scan(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """``matches`` in all texts of a column (word hashes, and each text's first word)."""
        if not len(words) or not len(self.words):
            return
        follows = np.zeros(len(words), bool)  # the word continues a pair that some item holds
        follows[1:] = _among(mix(words[:-1]) + words[1:], self.pairs)
        follows[first[first < len(words)]] = False
        begins = np.flatnonzero(~follows)
        sizes = np.diff(np.append(begins, len(words)))
        long = sizes >= self.shortest
        begins, sizes = begins[long], sizes[long]
        known = _among(words[begins], self.words)
        for begin, size in zip(begins[known].tolist(), sizes[known].tolist(), strict=True):
            for a, b, items in self.matches(words[begin : begin + size].tolist()):
                yield begin + a, begin + b, items


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata of all items, each with about ``AUTOMATON_WORDS`` words."""
    rows, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), "text").dropna().toLocalIterator():
        words = find_words(pa.array([text]), WORD_CHARACTERS).hashes.tolist()
        rows.append((item, words))
        size += len(words)
        if size >= AUTOMATON_WORDS:
            yield ItemAutomaton(rows, window)
            rows, size = [], 0
    if rows:
        yield ItemAutomaton(rows, window)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``passages`` and ``passage_items``.

    ``passages`` are the byte spans ``{start, end, n_words}`` of ``text`` that
    lie in some item, merged where they touch or overlap; ``passage_items`` are
    the ids of the items hit, as strings.  Words are runs of ASCII letters, digits and
    characters beyond ASCII, compared with A-Z lower-cased.  A null or empty
    text has no words, and a null item id or text is skipped.  Columns of these
    names are replaced.
    """
    found = docs.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "_hits": F.array().cast("array<struct<start:int,end:int>>"),
            "passage_items": F.array().cast("array<string>"),
        }
    )
    for turn, automaton in enumerate([*_automata(items, window)] or [ItemAutomaton([], window)]):
        if turn:
            found = stage(found, "passages")
        found = _scan(found, automaton)
    return found.drop("_hits")


def _scan(docs: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """Add the hits of one automaton to ``_hits`` (words) and ``passage_items``, and restate ``passages``."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    kind = "n_words long, hits array<struct<start:int,end:int>>, passages array<struct<start:int,end:int,n_words:int>>, items array<string>"

    @F.arrow_udf(kind)
    def scan(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, hits, items in columns:
            batch = pa.RecordBatch.from_arrays([text, hits, items], ["text", "hits", "items"])
            rows = [row for part in steps([batch], "text", STEP_BYTES) for row in _hits(part, shared.value)]
            yield pa.array(rows, pa.struct(_FIELDS))

    # Spark would scan every text again for a filter on the result, but for calls that it must not repeat.
    return docs.withColumn("_found", scan.asNondeterministic()("text", "_hits", "passage_items")).withColumns(
        {
            "n_words": F.col("_found.n_words"),
            "_hits": F.col("_found.hits"),
            "passages": F.col("_found.passages"),
            "passage_items": F.col("_found.items"),
        }
    ).drop("_found")


_SPAN = [("start", pa.int32()), ("end", pa.int32())]
_FIELDS = [
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct(_SPAN))),
    ("passages", pa.list_(pa.struct([*_SPAN, ("n_words", pa.int32())]))),
    ("items", pa.list_(pa.string())),
]


def _hits(batch: pa.RecordBatch, automaton: ItemAutomaton) -> list[dict]:
    words = find_words(batch["text"], WORD_CHARACTERS)
    _, offsets = flat_text(batch["text"])
    hits: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    for a, b, own in automaton.scan(words.hashes, words.first):
        row = int(np.searchsorted(words.first, a, "right")) - 1
        hits.setdefault(row, []).append((a - int(words.first[row]), b - int(words.first[row])))
        items.setdefault(row, set()).update(own)
    out = []
    counts = np.diff(words.first).tolist()
    for row, n_words in enumerate(counts):
        spans = hits.get(row, []) + [(x["start"], x["end"]) for x in batch["hits"][row].as_py()]
        merged: list[list[int]] = []
        for a, b in sorted(spans):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        first, base = int(words.first[row]), int(offsets[row])
        passages = [
            {"start": int(words.starts[first + a]) - base, "end": int(words.ends[first + b - 1]) - base, "n_words": b - a}
            for a, b in merged
        ]
        names = sorted(items.get(row, set()) | {*batch["items"][row].as_py()})
        out.append({"n_words": n_words, "hits": [{"start": a, "end": b} for a, b in merged], "passages": passages, "items": names})
    return out


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages in ``text``.

    Each passage is cut out of the text.  A document is dropped if passages
    cover more than the share ``most`` of its words.
    """
    hit = F.aggregate("passages", F.lit(0), lambda n, p: n + p["n_words"])
    raw = F.encode("text", "utf-8")
    kept = F.concat_ws(
        "",
        F.transform(
            F.sequence(F.lit(0), F.size("passages")),
            lambda i: F.decode(
                F.substring(
                    raw,
                    F.when(i == 0, 1).otherwise(F.get("passages", i - 1)["end"] + 1),
                    F.coalesce(F.get("passages", i)["start"], F.octet_length("text"))
                    - F.when(i == 0, 0).otherwise(F.get("passages", i - 1)["end"]),
                ),
                "utf-8",
            ),
        ),
    )
    found = find_passages(docs, items, window).filter(hit <= most * F.col("n_words"))
    text = F.when(F.size("passages") > 0, kept).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in benchmark items, and in which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("passage_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passage_items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
