"""Counts of hashed phrases in a burst trie that spills.

The counter is a HAT-trie for vectorised use.  A shallow trie over the hash of a
phrase's prefix (all words but the last) leads to containers, each a table of
phrase hashes with their counts.  A container that outgrows ``BURST`` bursts into
smaller ones.  When all containers together outgrow ``ENTRIES``, the largest
subtrees are spilled as sorted runs and start afresh.  Runs of one prefix
partition are merged by whoever receives them.

A phrase's key leads back to its prefix: with the key of its last word, it
gives the key of the prefix.  So phrases get their texts from those of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgerlens.llm.words import mix

#: Bits of the prefix hash that lead a phrase key.
PREFIX_BITS = 16
#: Distinct phrases in a container before it bursts.
BURST = 1 << 16
#: Distinct phrases in all containers before the largest subtrees are spilled.
ENTRIES = 2 << 20

_LOW = np.uint64((1 << (64 - PREFIX_BITS)) - 1)

#: Columns of a run: sorted phrase keys, their counts, and the keys of their last words.
Run = tuple[np.ndarray, np.ndarray, np.ndarray]


def _unmix(x: np.ndarray) -> np.ndarray:
    """The value that ``mix`` scrambles to ``x``."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        x = x ^ (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
        x = x * np.uint64(pow(factor, -1, 1 << 64))
    return x


def _joined(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    lead = prefix & ~_LOW
    return prefix ^ (mix(word + lead) & _LOW)


def longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of their prefixes and last words; phrases of one prefix share their leading bits."""
    return _joined(mix(prefix), word)


def prefix_of(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of the prefixes of phrases with the given last words."""
    return _unmix(_joined(phrase, word))


def add_equal(keys: np.ndarray, counts: np.ndarray, words: np.ndarray) -> Run:
    """Distinct ``keys`` in order with the sums of their ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0], words[order[first]]


class _Container:
    """Phrases of one range of keys: a counted table, and additions not yet merged into it."""

    def __init__(self, table: Run):
        self.table, self.new, self.waiting = table, [], 0

    def add(self, run: Run) -> None:
        self.new.append(run)
        self.waiting += len(run[0])

    def merge(self) -> None:
        if self.new:
            self.table = add_equal(*map(np.concatenate, zip(self.table, *self.new, strict=True)))
            self.new, self.waiting = [], 0

    def __len__(self) -> int:
        return len(self.table[0]) + self.waiting


def _empty() -> _Container:
    return _Container((np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)))


class PhraseTrie:
    """Counts phrase keys; ``add`` and ``finish`` yield the sorted runs that leave the trie."""

    def __init__(self, burst: int = BURST, entries: int = ENTRIES):
        self._burst, self._entries = burst, entries
        # Containers in key order, and the smallest key that each may hold.
        self._from, self._containers = np.zeros(1, np.uint64), [_empty()]

    def add(self, keys: np.ndarray, words: np.ndarray) -> Iterator[Run]:
        """Count every key once for each time that it occurs in ``keys``; ``words`` has the keys of the last words."""
        keys, counts, words = add_equal(keys, np.ones(len(keys), np.int64), words)
        cuts = np.append(np.searchsorted(keys, self._from), len(keys)).tolist()
        for box, a, b in zip(self._containers, cuts[:-1], cuts[1:], strict=True):
            if a < b:
                box.add((keys[a:b], counts[a:b], words[a:b]))
        self._burst_full()
        if sum(map(len, self._containers)) > self._entries:
            yield from self._spill()

    def _burst_full(self) -> None:
        """Merge the additions of full containers, and split those that are still too large into equal ranges."""
        starts, boxes = [], []
        for start, box in zip(self._from, self._containers, strict=True):
            if box.waiting > self._burst:
                box.merge()
            size = len(box.table[0])
            if size <= self._burst:
                starts.append(start)
                boxes.append(box)
                continue
            box.merge()
            size = len(box.table[0])
            at = np.linspace(0, size, 2 * -(-size // self._burst) + 1).astype(np.int64)
            for a, b in zip(at[:-1], at[1:], strict=True):
                starts.append(box.table[0][a] if a else start)
                boxes.append(_Container(tuple(column[a:b] for column in box.table)))
        self._from, self._containers = np.array(starts, np.uint64), boxes

    def _spill(self) -> Iterator[Run]:
        """Emit the largest containers until half of the room is free."""
        for box in self._containers:
            box.merge()
        left = sum(map(len, self._containers))
        for i in sorted(range(len(self._containers)), key=lambda i: -len(self._containers[i])):
            if left <= self._entries // 2:
                break
            box, self._containers[i] = self._containers[i], _empty()
            left -= len(box)
            yield box.table

    def finish(self) -> Iterator[Run]:
        """Emit everything that is left."""
        for box in self._containers:
            box.merge()
        if any(map(len, self._containers)):
            yield tuple(map(np.concatenate, zip(*(box.table for box in self._containers), strict=True)))
        self.__init__(self._burst, self._entries)
