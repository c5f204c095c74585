"""Exact token ids from a dictionary of pre-tokens.

A BPE tokenizer first splits a text into pre-tokens and then merges inside
each of them, so equal pre-tokens always give equal ids.  A batch of texts is
split with vectorised byte operations and dictionary-encoded; the
``tokenizers`` library encodes every distinct pre-token that the worker does
not remember, and the ids or counts of the texts are gathered by dictionary code.

The split covers texts of Latin letters and common punctuation.  The library
encodes all other texts whole: those with other scripts, control characters
or what may be a special string such as ``<|endoftext|>``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrow_text import flat_text

_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)

#: Distinct pre-tokens joined into one string for a single library call.
_JOINED = 512

#: Ids of pre-tokens that a worker remembers from earlier texts; it starts afresh beyond that.
_REMEMBERED_IDS = 1_500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every code point below U+10000 that normalisation and lower-casing keep in its class."""
    table = np.full(1 << 16, _UNKNOWN, np.uint8)
    known = [9, 10, 13, *range(0x20, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    for cp in [*known, *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC]:
        kind = unicodedata.category(chr(cp))[0]
        table[cp] = _SPACE if chr(cp).isspace() else {"L": _LETTER, "N": _NUMBER}.get(kind, _OTHER)
    return table


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    table = _character_classes()
    out = np.append(table[:128], np.full(128, _UNKNOWN, np.uint8))[data]
    b = np.append(data, np.zeros(2, np.uint8)).astype(np.uint16)
    two = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
    out[two] = out[two + 1] = table[((b[two] & 31) << 6) | (b[two + 1] & 63)]
    three = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    out[three] = out[three + 1] = out[three + 2] = table[
        ((b[three] & 15) << 12) | ((b[three + 1] & 63) << 6) | (b[three + 2] & 63)
    ]
    return out


def split(data: np.ndarray, offsets: np.ndarray, word_ends: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pre-token starts in the bytes of all texts, and which rows the split does not cover.

    ``word_ends`` chooses the split of tokenizers that mark the end of each
    word (white space is dropped, digits stand alone); otherwise a space
    belongs to the pre-token after it.
    """
    size = len(data)
    kind = _byte_classes(data)
    text_start = np.zeros(size + 4, bool)
    text_start[offsets] = True
    odd = np.flatnonzero(kind == _UNKNOWN)
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    odd_rows = np.zeros(len(offsets) - 1, bool)
    odd_rows[np.searchsorted(offsets, np.concatenate([odd, special]), "right") - 1] = True

    starts = np.zeros(size + 4, bool)
    starts[1:size] = kind[1:] != kind[:-1]
    if word_ends:
        starts[:size] |= (kind == _NUMBER) & ((data < 0x80) | (data >= 0xC0))
    else:
        after_space = np.flatnonzero(starts[1:size] & (kind[:-1] == _SPACE) & ~text_start[1:size]) + 1
        starts[after_space - 1] = True
        starts[after_space[data[after_space - 1] == ord(" ")]] = False
    starts[offsets] = True

    # English contractions: an apostrophe that starts a pre-token takes its ending along.
    tail = np.append(data, np.zeros(3, np.uint8))
    if word_ends:
        tail = np.where((tail >= 65) & (tail <= 90), tail + 32, tail)
    at = np.flatnonzero((data == ord("'")) & starts[:size])
    a, b = tail[at + 1], tail[at + 2]
    inside = ~text_start[at + 1]
    short = inside & np.isin(a, np.frombuffer(b"stmd", np.uint8))
    long = inside & ~text_start[at + 2]
    long &= ((b == ord("e")) & ((a == ord("r")) | (a == ord("v")))) | ((a == ord("l")) & (b == ord("l")))
    for found, length in ((at[short], 2), (at[long], 3)):
        starts[found + 1] = False
        starts[found + length] = True
    return np.flatnonzero(starts[:size]), odd_rows


class PretokenEncoder:
    """Encodes columns of texts with one ``tokenizers`` file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            self._word_ends = bool(json.load(f)["model"].get("end_of_word_suffix"))
        if self._word_ends:
            ends = [i for t, i in self._tokenizer.get_vocab().items() if t.endswith("</w>")]
            self._closes = np.zeros(self._tokenizer.get_vocab_size(), bool)
            self._closes[ends] = True
        else:
            (self._break,) = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        """Start with no remembered pre-tokens: their numbers, first ids, sizes and all their ids."""
        self._number: dict[str, int] = {}
        self._first, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._flat = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _remembered(self, words: list[str]) -> np.ndarray:
        """The number of each of the distinct ``words`` in ``_first`` and ``_sizes``."""
        if len(self._flat) > _REMEMBERED_IDS:
            self._forget()
        new = [w for w in words if w not in self._number]
        if new:
            ids, sizes = self._dictionary(new)
            self._number.update(zip(new, range(len(self._number), len(self._number) + len(new)), strict=True))
            self._first = np.append(self._first, len(self._flat) + np.cumsum(sizes) - sizes)
            self._sizes = np.append(self._sizes, sizes)
            self._flat = np.append(self._flat, ids)
        return np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))

    def _dictionary(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` one after another, and the number of ids of each word."""
        none = np.zeros(0, np.uint32)
        if self._word_ends:
            flat = np.concatenate([none, *self._ids([" ".join(x) for x in _chunks(words)])])
            return flat, np.diff(np.flatnonzero(self._closes[flat]), prepend=-1)
        # Between pre-tokens that are not white space, a line break is a pre-token of its own.
        blank = np.array([w.isspace() for w in words], bool)
        solid = [w for w, x in zip(words, blank, strict=True) if not x]
        flat = np.concatenate([none, *self._ids(["\n".join(x) + "\n" for x in _chunks(solid)])])
        breaks = flat == self._break
        spaces = self._ids([w for w, x in zip(words, blank, strict=True) if x])
        sizes = np.empty(len(words), np.int64)
        sizes[~blank] = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
        sizes[blank] = [len(x) for x in spaces]
        ids = np.empty(int(sizes.sum()), np.uint32)
        at_blank = np.repeat(blank, sizes)
        ids[~at_blank] = flat[~breaks]
        ids[at_blank] = np.concatenate([none, *spaces])
        return ids, sizes

    def _codes(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str], dict[int, np.ndarray]]:
        """Dictionary codes of all pre-tokens, each row's first one, the dictionary, and ids of rows encoded whole."""
        data, offsets = flat_text(column)
        starts, odd_rows = split(data, offsets, self._word_ends)
        blank = self._word_ends & (_character_classes()[data[starts]] == _SPACE)
        covered = np.repeat(~odd_rows, np.diff(np.searchsorted(starts, offsets)))
        ends = np.append(starts[1:], len(data))
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)
        )
        keep = covered & ~blank & (ends > starts)
        coded = pieces.filter(pa.array(keep)).dictionary_encode()
        first = np.searchsorted(starts[keep], offsets)
        whole = np.flatnonzero(odd_rows)
        ids = self._ids([column[int(i)].as_py() for i in whole])
        return coded.indices.to_numpy(), first, coded.dictionary.to_pylist(), dict(zip(whole.tolist(), ids, strict=True))

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        codes, first, words, whole = self._codes(column)
        place = self._remembered(words)  # first, as it replaces the remembered sizes
        n = np.diff(np.append(0, np.cumsum(self._sizes[place][codes]))[first])
        for i, ids in whole.items():
            n[i] = len(ids)
        return n

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        codes, first, words, whole = self._codes(column)
        place = self._remembered(words)[codes]
        n = self._sizes[place]
        total = np.append(0, np.cumsum(n))
        ids = self._flat[np.repeat(self._first[place] - total[:-1], n) + np.arange(total[-1])]
        if not whole:
            return ids, np.diff(total[first])
        pieces = np.split(ids, total[first[1:-1]])
        for i, own in whole.items():
            pieces[i] = own
        return np.concatenate(pieces), np.array([len(x) for x in pieces], np.int64)


def _chunks(words: list[str]) -> list[list[str]]:
    return [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]


@lru_cache(maxsize=4)
def encoder(path: str) -> PretokenEncoder:
    """The encoder of one file, loaded once per worker process."""
    return PretokenEncoder(path)
