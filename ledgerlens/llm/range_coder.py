"""Adaptive context-mixing range coder for token ids.

A frame of ids is cut into blocks.  Every block starts from a fresh model and
has its own checksum, so each one can be decoded alone with the frame's
order-0 table.  All blocks of a frame advance in step as lanes of numpy
arrays, which keeps the coder vectorised although every block is sequential.

Per id, three predictions share the coding interval:

- order 2: the id that last followed this pair of ids,
- order 1: the id that last followed this id,
- order 0: the id frequencies of the frame.

Each higher order gets the share that its hit rate has earned so far in the
block, by how often its prediction held before.  All arithmetic is on integers,
so encoder and decoder always agree.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 4096

_TOTAL = 22  # bits of the whole coding interval
_ORDER0 = 18  # bits of the order-0 frequencies
_LOW, _HIGH = np.uint64(1 << 32), np.uint64((1 << 48) - 1)  # the coder's range stays between these
_WORD = np.uint64(16)
_SLOTS = 2048  # contexts that a block remembers per order


@dataclass
class Frame:
    """Coded ids: the order-0 table, and per block the 16-bit words and a checksum of its ids."""

    n_ids: int
    alphabet: np.ndarray
    frequencies: np.ndarray
    block_words: np.ndarray
    block_crc32: np.ndarray
    payload: bytes


class _Mixer:
    """Predictions of order 1 and 2 for all lanes, and the interval shares they have earned."""

    def __init__(self, lanes: int):
        self._lane = np.arange(lanes)
        self._base = self._lane * _SLOTS
        self._seen = np.zeros((2, lanes * _SLOTS), np.int32)  # prediction * 4 + times it held, 3 at most
        self._rate = np.full((2, lanes * 4), 1 << 12, np.int64)  # of 1 << 16, by times held
        self._last = np.zeros(lanes, np.int64)
        self._slots = [self._base, self._base]

    def predict(self, n: int):
        """Order-2 and order-1 predictions of the first ``n`` lanes, and their shares."""
        self._own = []
        for order in (0, 1):
            seen = self._seen[order][self._slots[order][:n]]
            rate_at = self._lane[:n] * 4 + (seen & 3)
            self._own.append((seen, rate_at, self._rate[order][rate_at]))
        (one, _, rate1), (two, _, rate2) = self._own
        one, two = one >> 2, two >> 2
        share2 = (rate2 * 15) << (_TOTAL - 20)
        share1 = (((15 << (_TOTAL - 4)) - share2) * rate1) >> 16
        share1[one == two] = 0
        return two, one, share2, share1

    def update(self, ids: np.ndarray) -> None:
        n = len(ids)
        for order in (0, 1):
            seen, rate_at, rate = self._own[order]
            hit = (seen >> 2) == ids
            self._seen[order][self._slots[order][:n]] = np.where(hit, seen + ((seen & 3) < 3), ids << 2)
            self._rate[order][rate_at] = np.clip(rate + (((hit.astype(np.int64) << 16) - rate) >> 4), 64, 65000)
        pair = (ids * 40503 + self._last[:n] * 2477) >> 2
        self._slots = [self._base[:n] + (ids & (_SLOTS - 1)), self._base[:n] + (pair & (_SLOTS - 1))]
        self._last = ids


def _order0(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids by falling frequency, their scaled frequencies, and the ids as ranks."""
    alphabet, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    free = (1 << _ORDER0) - len(alphabet)
    if free < 0:
        raise ValueError("more distinct ids in one frame than the coder has frequencies for")
    frequencies = 1 + counts[order] * free // max(1, int(counts.sum()))
    frequencies[:1] += (1 << _ORDER0) - frequencies.sum()
    return alphabet[order], frequencies, place[ranks.reshape(-1)]


def _lengths(n_ids: int, block: int) -> np.ndarray:
    """Ids per block: all full but the last."""
    lengths = np.full(-(-n_ids // block), block)
    lengths[-1:] -= -n_ids % block
    return lengths


def encode(ids: np.ndarray, block: int = BLOCK_IDS) -> Frame:
    """Code a frame of ids below 2**32; an empty frame has no blocks."""
    alphabet, frequencies, ranks = _order0(ids)
    starts0 = np.cumsum(frequencies) - frequencies
    lengths = _lengths(len(ids), block)
    lanes = len(lengths)
    table = np.zeros((lanes, block), np.int64)
    table.reshape(-1)[: len(ids)] = ranks
    table = np.ascontiguousarray(table.T)
    mixer = _Mixer(lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, _HIGH)
    words = np.zeros((lanes, block * 3 // 2 + 8), np.uint32)
    filled = np.zeros(lanes, np.int64)
    for step in range(int(lengths.max(initial=0))):
        n = lanes if step < lengths[-1] else lanes - 1
        now = table[step, :n]
        two, one, share2, share1 = mixer.predict(n)
        unit = ((1 << _TOTAL) - share2 - share1) >> _ORDER0
        hit2, hit1 = two == now, one == now
        start = np.where(hit2, 0, np.where(hit1, share2, share2 + share1 + starts0[now] * unit))
        width = np.where(hit2, share2, np.where(hit1, share1, frequencies[now] * unit))
        part = size[:n] >> np.uint64(_TOTAL)
        low[:n] += part * start.astype(np.uint64)
        size[:n] = part * width.astype(np.uint64)
        while len(small := np.flatnonzero(size[:n] < _LOW)):
            words[small, filled[small]] = low[small] >> np.uint64(32)  # the 17th bit is a carry
            low[small] = (low[small] & np.uint64(0xFFFFFFFF)) << _WORD
            size[small] <<= _WORD
            filled[small] += 1
        mixer.update(now)
    lane = np.arange(lanes)
    for shift in (32, 16, 0):
        words[lane, filled] = (low >> np.uint64(shift)) & np.uint64(0x1FFFF if shift == 32 else 0xFFFF)
        filled += 1
    while (carry := words >> 16).any():
        words &= 0xFFFF
        words[:, :-1] += carry[:, 1:]
    payload = words[np.arange(words.shape[1]) < filled[:, None]].astype("<u2").tobytes()
    raw = ids.astype("<u4")
    sums = [zlib.crc32(raw[i : i + block]) for i in range(0, len(ids), block)]
    return Frame(len(ids), alphabet, frequencies, filled, np.array(sums, np.int64), payload)


def decode(frame: Frame, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids of a frame; raises ``ValueError`` if a block does not match its checksum."""
    frequencies = frame.frequencies.astype(np.int64)
    starts0 = np.cumsum(frequencies) - frequencies
    symbol = np.repeat(np.arange(len(frequencies)), frequencies)
    lengths = _lengths(frame.n_ids, block)
    lanes = len(lengths)
    stored = np.append(np.frombuffer(frame.payload, "<u2"), np.zeros(4, np.uint16)).astype(np.uint64)
    at = np.cumsum(frame.block_words) - frame.block_words
    code = (stored[at] << np.uint64(32)) | (stored[at + 1] << _WORD) | stored[at + 2]
    at = at + 3
    size = np.full(lanes, _HIGH)
    table = np.zeros((block, lanes), np.int64)
    mixer = _Mixer(lanes)
    top = len(stored) - 1
    for step in range(int(lengths.max(initial=0))):
        n = lanes if step < lengths[-1] else lanes - 1
        two, one, share2, share1 = mixer.predict(n)
        higher = share2 + share1
        unit = ((1 << _TOTAL) - higher) >> _ORDER0
        part = size[:n] >> np.uint64(_TOTAL)
        value = (code[:n] // part).astype(np.int64)
        rest = np.clip((value - higher) // unit, 0, (1 << _ORDER0) - 1)
        zero = symbol[rest]
        hit2, hit1 = value < share2, value < higher
        now = np.where(hit2, two, np.where(hit1, one, zero))
        start = np.where(hit2, 0, np.where(hit1, share2, higher + starts0[zero] * unit))
        width = np.where(hit2, share2, np.where(hit1, share1, frequencies[zero] * unit))
        code[:n] -= part * start.astype(np.uint64)
        size[:n] = part * width.astype(np.uint64)
        while len(small := np.flatnonzero(size[:n] < _LOW)):
            code[small] = (code[small] << _WORD) | stored[np.minimum(at[small], top)]
            size[small] <<= _WORD
            at[small] += 1
            if not size[small].all():
                raise ValueError("a block of token ids is damaged")
        table[step, :n] = now
        mixer.update(now)
    ids = frame.alphabet[table.T.reshape(-1)[: frame.n_ids]].astype("<u4") if frame.n_ids else np.zeros(0, "<u4")
    for i, expected in enumerate(frame.block_crc32):
        if zlib.crc32(ids[i * block : (i + 1) * block]) != expected:
            raise ValueError("a block of token ids does not match its checksum")
    return ids
