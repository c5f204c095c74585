from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import pretokens, range_coder
from ledgerlens.llm.packing import pack, plan
from ledgerlens.llm.pretokens import tokenizer_path
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import read_token_files, write_token_files

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")


def ids_of(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return {d: tokenizer.encode(t, add_special_tokens=False).ids for d, t in texts.items()}


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_counts_equal_the_library(corpus, texts, path):
    expected = {d: (len(texts[d].encode()), len(ids)) for d, ids in ids_of(path, texts).items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(corpus, path).collect()} == expected


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_counts_after_the_memory_is_reset(path, texts, monkeypatch):
    monkeypatch.setattr(pretokens, "_REMEMBERED_IDS", 50)
    encode, column = pretokens.PretokenEncoder(path), list(texts.values())
    expected = [len(ids) for ids in ids_of(path, texts).values()]
    for part in (slice(0, 9), slice(9, 40), slice(40, None), slice(0, 9)):
        assert encode.counts(pa.array(column[part])).tolist() == expected[part]


def test_empty_tables(spark, corpus, tmp_path):
    none = corpus.limit(0)
    assert count_tokens(none, BYTES).count() == 0
    assert pack(none, BYTES).count() == 0
    write_token_files(none, f"file://{tmp_path}/none", WORDS, 2)
    assert read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_token_files_give_back_all_ids_in_order(spark, corpus, texts, tmp_path):
    write_token_files(corpus, f"file://{tmp_path}/files", WORDS, end_id=2)
    rows = sorted(read_token_files(spark, f"file://{tmp_path}/files").collect())
    expected, start = ids_of(WORDS, texts), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        assert r.ids == [*expected[r.doc_id], 2] and r.start == start
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        start += r.n_tokens


@pytest.mark.parametrize("n", [0, 1, 4096, 4097, 20000])
def test_coder_round_trip_and_damage(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 2**32 - 1).astype(np.uint32)
    frame = range_coder.encode(ids)
    assert (range_coder.decode(frame) == ids).all()
    if n > 1:
        frame.payload = frame.payload[:2] + bytes([frame.payload[2] ^ 255]) + frame.payload[3:]
        with pytest.raises(ValueError, match="block"):
            range_coder.decode(frame)


def test_packing_places_every_piece_once(corpus, texts):
    rows = pack(corpus, BYTES, capacity=256).collect()
    ids = {d: [*x, 0] for d, x in ids_of(BYTES, texts).items()}
    sequences: dict[int, list] = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4"))
        assert r.piece == 0 or r.length == 256
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 256 + 1


def test_plan_numbers_all_pieces_of_a_large_histogram():
    supply = np.random.default_rng(1).integers(0, 5000, 129)
    supply[0] = 0
    runs = plan(supply)
    assert set(runs[:, 0]) == set(np.flatnonzero(supply))
    # No packing needs less than the volume, or than a sequence for each piece over half of one.
    least = max((supply * np.arange(129)).sum() / 128, supply[65:].sum())
    assert runs[:, 2].max() < 1.01 * least
