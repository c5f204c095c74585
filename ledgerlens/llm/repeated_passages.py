"""Exact removal of passages that also occur in an earlier document.

This is a suffix-array search over the whole corpus, cut to the suffixes that
matter.  Of all byte positions that a passage of ``length`` bytes covers, the
one whose next few bytes have the smallest hash is its anchor.  Equal passages
have equal anchors, so only suffixes that start at anchors are sorted, and each
carries the bytes of all passages it stands for.

1. A sample of anchors gives splitters, which divide the suffixes by their
   leading bytes into ranges of about equal size.  Equal suffixes share a range,
   so nothing has to be compared across boundaries.
2. Each range is sorted by its leading bytes, word by word, refining ties only.
   Suffixes without an equal from another document are done.
3. Of suffixes that stand for the same bytes, all but those of the smallest
   document id are marked whole.  The passages of the rest are compared, and
   again all but those of the smallest id are marked.
4. Marked bytes are removed from the documents.

Leading bytes that a large part of the corpus shares (a very common line) would
make one range too large for a task.  Their passages are spread by content
instead, and Spark finds the smallest id of each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import flat_text, steps
from ledgerlens.llm.words import mix
from ledgerlens.session import read_table

LENGTH = 50
#: Leading bytes that define an anchor; at most 16.
LEAD = 12
#: Bytes that one task sorts.
RANGE_BYTES = 24 << 20
#: Above this size, passages with equal leading bytes are spread over tasks.
HOT_BYTES = 64 << 20
#: Documents whose anchors the splitters are taken from.
SAMPLED = 2000

_STEP = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _leading(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first 8 bytes and the ``LEAD - 8`` after them at every position, as big-endian numbers (zeros past the end)."""
    padded = np.append(data, np.zeros(16, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        shift = np.uint64(8 * width)
        padded = (padded[:-width] << shift) | padded[width:]
    return padded[: len(data)], padded[8 : len(data) + 8] >> np.uint64(64 - 8 * (LEAD - 8))


def _squeeze(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def _restore(block: bytes) -> bytes:
    return pa.decompress(memoryview(block)[8:], int.from_bytes(block[:8], "little"), "zstd", asbytes=True)


def _later(doc: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether a smaller document id has the same pair of fingerprints."""
    order = np.lexsort((two, one))
    new = np.flatnonzero(np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0))[: len(order)])
    later = np.zeros(len(doc), bool)
    if len(doc):
        least = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.append(new, len(doc))))
        later[order] = doc[order] > least
    return later


class Suffixes:
    """Anchored suffixes of some texts: the bytes they stand for, and where those come from."""

    def __init__(self, doc: np.ndarray, start: np.ndarray, left: np.ndarray, size: np.ndarray, data: np.ndarray):
        self.doc, self.start, self.left, self.size, self.data = doc, start, left, size, data

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, length: int) -> tuple[Suffixes, np.ndarray]:
        """Suffixes of all passages of ``length`` bytes in the texts (2 MB at most in all), and their first 8 bytes."""
        none = np.zeros(0, np.int64)
        if len(data) < length:
            return cls(none, none, none, none, data[:0]), none.astype(np.uint64)
        high, low = _leading(data)
        # Hash above, place below: the minimum is the leftmost position with the smallest hash.
        key = (mix(mix(high) + low) & ~_PLACE) | np.arange(len(data), dtype=np.uint64)
        width = length - LEAD + 1
        done = 1
        while done < width:
            step = min(done, width - done)
            key = np.minimum(key[:-step], key[step:])
            done += step
        anchor = (key & _PLACE).astype(np.int64)
        row = np.repeat(np.arange(len(ids)), np.diff(offsets))[: len(anchor)]
        inside = np.arange(len(anchor)) + length <= offsets[row + 1]
        first = np.flatnonzero(inside & np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
        # Passages of one anchor and text follow one another, up to the next anchor or the text's end.
        last = np.minimum(np.append(first[1:], len(anchor)), offsets[row[first] + 1] - length + 1) - 1
        size = last - first + length
        taken = np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(int(size.sum()))
        own = cls(ids[row[first]], first - offsets[row[first]], anchor[first] - first, size, data[taken])
        return own, high[anchor[first]]

    def pack(self) -> bytes:
        """All suffixes as one compressed block."""
        numbers = np.array([self.doc, self.start, self.left, self.size], "<i8")
        planes = np.moveaxis(numbers.view(np.uint8).reshape(4, -1, 8), 2, 1)  # all lowest bytes first: they compress better
        return _squeeze(b"".join([len(self.doc).to_bytes(8, "little"), planes.tobytes(), self.data.tobytes()]))

    @classmethod
    def unpack(cls, blocks: Iterator[bytes]) -> Suffixes:
        parts = []
        for block in blocks:
            raw = _restore(block)
            n = int.from_bytes(raw[:8], "little")
            planes = np.frombuffer(raw, np.uint8, 32 * n, 8).reshape(4, 8, n)
            numbers = np.ascontiguousarray(np.moveaxis(planes, 1, 2)).view("<i8")[:, :, 0]
            parts.append((*numbers, np.frombuffer(raw, np.uint8, offset=8 + 32 * n)))
        return cls(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    def select(self, rows: np.ndarray) -> Suffixes:
        edges = np.append(0, np.cumsum(self.size))
        runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.size), [None, pa.py_buffer(edges), pa.py_buffer(self.data)])
        size = self.size[rows]
        data = np.frombuffer(runs.take(pa.array(rows, pa.int64())).buffers()[2] or b"", np.uint8)[: int(size.sum())]
        return Suffixes(self.doc[rows], self.start[rows], self.left[rows], size, data)

    def shared(self) -> tuple[Suffixes, np.ndarray]:
        """Suffixes whose leading bytes also occur in another document, sorted by them, and the group of equal ones each is in."""
        at = np.cumsum(self.size) - self.size + self.left
        lead = np.zeros((len(at), 16), np.uint8)
        lead[:, :LEAD] = self.data[at[:, None] + np.arange(LEAD)]
        return self._of_several(*multikey_sort([*lead.view(">u8").astype(np.uint64).T]))

    def _of_several(self, order: np.ndarray, group: np.ndarray) -> tuple[Suffixes, np.ndarray]:
        """The suffixes in this order, without groups that lie in one document; and the groups of those left."""
        if len(order):
            doc, starts = self.doc[order], np.flatnonzero(np.diff(group, prepend=-1))
            several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
            kept = np.repeat(several, np.diff(np.append(starts, len(doc))))
            order, group = order[kept], group[kept]
        return self.select(order), group

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """128 bits that tell the suffixes' bytes apart, taken from 8 bytes at a time."""
        at = np.cumsum(self.size) - self.size
        one, two = (mix(self.size.astype(np.uint64) + np.uint64(f & 0xFF)) for f in _FACTORS)
        rows, done = np.arange(len(at)), 0
        while len(rows):
            place = at[rows] + np.minimum(done, self.size[rows] - 8)  # the last 8 may overlap those before
            word = self.data[place[:, None] + np.arange(8)].view("<u8")[:, 0]
            for value, factor in ((one, _FACTORS[0]), (two, _FACTORS[1])):
                value[rows] = mix((value[rows] ^ word) * np.uint64(factor) + np.uint64(done))
            done += 8
            rows = rows[self.size[rows] > done]
        return one, two

    def passages(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every passage: its suffix, its place in the document, and a 128-bit fingerprint."""
        count = self.size - length + 1
        row = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = (np.cumsum(self.size) - self.size)[row] + nth
        values = [_spans(mix(self.data + np.uint64(f & 0xFF)), length, f)[at] for f in _FACTORS]
        return row, self.start[row] + nth, np.array(values, np.uint64)

    def repeats(self, length: int) -> Iterator[pa.Table]:
        """Spans ``doc_id, start, end`` of all passages that a smaller document id holds too."""
        own, group = self.shared()
        copies = _later(own.doc, *own.fingerprints())
        yield pa.table({"doc_id": own.doc[copies], "start": own.start[copies], "end": (own.start + own.size)[copies]})
        rest = np.flatnonzero(~copies)
        own, group = own._of_several(rest, group[rest])
        groups = np.flatnonzero(np.diff(group, prepend=-1))
        ends = np.append(groups, len(own.doc))
        before = np.append(0, np.cumsum(own.size))[ends]
        first = 0
        while first < len(groups):  # groups of equal leading bytes, about _STEP bytes at a time
            last = max(first + 1, int(np.searchsorted(before, before[first] + _STEP, "right")) - 1)
            part = own.select(np.arange(ends[first], ends[last]))
            row, place, (one, two) = part.passages(length)
            marked = np.flatnonzero(_later(part.doc[row], one, two))
            row, place = row[marked], place[marked]
            cut = np.append(True, (np.diff(row) != 0) | (np.diff(place) != 1))[: len(row)]
            begin = np.flatnonzero(cut)
            end = np.append(begin[1:], len(row)) - 1 if len(row) else begin
            yield pa.table({"doc_id": part.doc[row[begin]], "start": place[begin], "end": place[end] + length})
            first = last


def _spans(values: np.ndarray, length: int, factor: int) -> np.ndarray:
    """Polynomial value modulo 2**64 of every run of ``length`` values, by doubling."""
    if length == 1:
        return values
    half = length // 2
    part = _spans(values, half, factor)
    both = part[:-half] * np.uint64(pow(factor, half, 1 << 64)) + part[half:]
    return both[:-1] * np.uint64(factor) + values[2 * half :] if length % 2 else both


def multikey_sort(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order by several keys, and the group of equal ones that each place in it belongs to.

    Sorts by the first key and then only reorders ties by the next one.
    """
    order = np.argsort(keys[0], kind="stable")
    group = np.cumsum(np.diff(keys[0][order], prepend=keys[0][order[:1]]) != 0)
    for key in keys[1:]:
        size = np.bincount(group)
        tied = np.flatnonzero(size[group] > 1)
        own = order[tied]
        again = np.lexsort((key[own], group[tied]))
        order[tied] = own[again]
        value = key[order]
        changed = np.append(False, (group[1:] != group[:-1]) | (value[1:] != value[:-1]))
        group = np.cumsum(changed)
    return order, group


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[Suffixes, np.ndarray]]:
    for batch in steps(batches, "text", _STEP):
        data, offsets = flat_text(batch["text"])
        ids = batch["doc_id"].to_numpy()
        if len(data) <= _STEP:
            yield Suffixes.of(data, offsets, ids, length)
            continue
        # One long text: slices that overlap by all but one byte of a passage, so each passage is in exactly one.
        for at in range(0, len(data) - length + 1, _STEP):
            part = data[at : at + _STEP + length - 1]
            own, lead = Suffixes.of(part, np.array([0, len(part)]), ids, length)
            own.start = own.start + at
            yield own, lead


def _survey(docs: DataFrame, length: int) -> tuple[np.ndarray, float]:
    """From a sample of documents: leading bytes of anchors, sorted, and the suffix bytes of all documents."""
    share = min(1.0, SAMPLED / max(1, docs.count()))

    def look(batches):
        for own, lead in _suffixes(batches, length):
            every = 1 + len(lead) // 4096
            yield pa.RecordBatch.from_pydict({"lead": [lead[::every].view(np.int64).tolist()], "size": [int(own.size.sum())]})

    rows = docs.sample(share, 3).mapInArrow(look, "lead array<long>, size long").collect()
    lead = np.concatenate([np.zeros(0, np.int64), *(np.array(r["lead"], np.int64) for r in rows)]).view(np.uint64)
    return np.sort(lead), sum(r["size"] for r in rows) / share


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end``: bytes of ``docs`` (``doc_id, text``) in passages that a smaller ``doc_id`` also holds.

    A passage is ``length`` bytes of the UTF-8 text (12 bytes to 1 MB); spans may overlap.
    Passages do not cross documents.  Rows without an id are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    lead, total = _survey(docs, length)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / RANGE_BYTES))
    splitters = np.unique(lead[np.linspace(0, len(lead), min(ranges, 4096), endpoint=False, dtype=int)[1:]]) if len(lead) else lead
    parts = np.uint64(math.ceil(ranges / 4096))  # more ranges than splitters: cut each one by content
    values, counts = np.unique(lead, return_counts=True)
    hot = values[counts * total > HOT_BYTES * len(lead)]

    def deal(batches):
        def blocks(own, leads):
            if own:
                merged = Suffixes(*(np.concatenate([getattr(x, c) for x in own]) for c in ("doc", "start", "left", "size", "data")))
                lead = np.concatenate(leads)
                number = np.searchsorted(splitters, lead, "right") * int(parts) + (mix(lead) % parts).astype(np.int64)
                order = np.argsort(number, kind="stable")
                begin = np.flatnonzero(np.diff(number[order], prepend=-1))
                for rows in np.split(order, begin[1:]):
                    yield {"range": int(number[rows[0]]), "block": merged.select(rows).pack()}

        own, leads, size = [], [], 0
        for found, lead in _suffixes(batches, length):
            usual = np.flatnonzero(~np.isin(lead, hot)) if len(hot) else np.arange(len(lead))
            if len(usual):
                own.append(found if len(usual) == len(lead) else found.select(usual))
                leads.append(lead[usual])
                size += len(own[-1].data)
            if size > RANGE_BYTES:
                yield pa.RecordBatch.from_pylist([*blocks(own, leads)])
                own, leads, size = [], [], 0
        if own:
            yield pa.RecordBatch.from_pylist([*blocks(own, leads)])

    def compare(group: pa.Table) -> pa.Table:
        suffixes = Suffixes.unpack(x.as_py() for x in group["block"])
        none = pa.table({c: pa.array([], pa.int64()) for c in ("doc_id", "start", "end")})
        return pa.concat_tables([none, *suffixes.repeats(length)])

    spans = "doc_id long, start long, end long"
    found = docs.mapInArrow(deal, "range long, block binary").groupBy("range").applyInArrow(compare, spans)
    if not len(hot):
        return found

    def spread(batches):
        for own, lead in _suffixes(batches, length):
            common = own.select(np.flatnonzero(np.isin(lead, hot)))
            row, place, (one, two) = common.passages(length)
            columns = {"one": one.view(np.int64), "two": two.view(np.int64), "doc_id": common.doc[row], "start": place}
            yield pa.RecordBatch.from_pydict(columns)

    passages = docs.mapInArrow(spread, "one long, two long, doc_id long, start long")
    least = passages.groupBy("one", "two").agg(F.min("doc_id").alias("least"))
    common = passages.join(least, ["one", "two"]).filter(F.col("doc_id") > F.col("least"))
    return found.unionByName(common.select("doc_id", "start", (F.col("start") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs`` (``doc_id, text``; ids unique).

    ``kept`` holds the UTF-8 bytes of the text outside ``repeated_spans``, and
    ``n_spans`` counts the gaps.  A null text counts as empty; a null id keeps
    its whole text.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def squeeze(batches):
        for batch in steps(batches, "text"):
            data, offsets = flat_text(batch["text"])
            texts = [_squeeze(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "squeezed": pa.array(texts, pa.binary())})

    def cut(batches):
        for batch in batches:
            rows, size, done = [], 0, 0
            for i in range(batch.num_rows):
                text = np.frombuffer(_restore(batch["squeezed"][i].as_py()), np.uint8)
                edges = np.zeros(len(text) + 1, np.int32)
                if batch["spans"][i].is_valid:
                    found = batch["spans"][i].values
                    np.add.at(edges, found.field("start").to_numpy(), 1)
                    np.add.at(edges, found.field("end").to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                n_spans = int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum())
                rows.append((text[~gone].tobytes(), len(text), int(gone.sum()), n_spans))
                size += len(text)
                if size > _STEP or i + 1 == batch.num_rows:
                    columns = dict(zip(("kept", "n_bytes", "n_removed", "n_spans"), map(list, zip(*rows, strict=True)), strict=True))
                    yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][done : i + 1], **columns})
                    rows, size, done = [], 0, i + 1

    # Texts travel to their spans compressed.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(squeeze, "doc_id long, squeezed binary")
    own = texts.join(spans, "doc_id", "left")
    return own.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that an earlier document holds are removed."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
