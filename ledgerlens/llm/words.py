"""Vectorised words of whole text columns, as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrow_text import flat_text

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LOWER_BYTES = _BYTES[[i + 32 if 65 <= i <= 90 else i for i in range(256)]]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Text bytes hashed in one step: few enough for the processor's caches.
STEP_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for all ``i`` below ``size``."""
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)


def _powers(base: int, most: int) -> np.ndarray:
    size = STEP_BYTES + 2
    while size <= most:  # a single longer text
        size *= 2
    return _table(base, size)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Mask over byte values, true within the inclusive ``ranges``."""
    mask = np.zeros(256, bool)
    for first, last in ranges:
        mask[first : last + 1] = True
    return mask


#: Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and all characters beyond ASCII.
WORD_CHARACTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Words:
    """All words of a column of texts: hashes, byte spans in the column's flat text, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(column: pa.Array, characters: np.ndarray) -> Words:
    """Maximal runs of ``characters``, hashed with A-Z lower-cased.

    Equal words get equal hashes; different ones differ but for 64-bit collisions.
    """
    data, offsets = flat_text(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = characters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    # A word ends at the next byte outside it, or where the next text starts.
    gaps = np.append(~inside, True)
    gaps[offsets] = True
    gap_at = np.flatnonzero(gaps)
    ends = gap_at[np.searchsorted(gap_at, starts, "right")]
    # Polynomial from the word's start, so that its place in the column does not matter.
    terms = _LOWER_BYTES[data] * _powers(_BASE, len(data))[: len(data)]
    total = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
    hashes = (total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, at its first word; the last ``size - 1`` have none."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        total = mix(total) + words[i : len(words) - size + 1 + i]
    return mix(total)
