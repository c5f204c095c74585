from __future__ import annotations

import hashlib
import re

import numpy as np

from ledgerlens.llm import repeated_passages
from ledgerlens.llm.decontamination import find_passages, remove_passages
from ledgerlens.llm.embedding_links import embedding_links
from ledgerlens.llm.near_duplicates import near_duplicates

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_near_duplicates_equal_all_pairs(corpus, texts):
    sets = {}
    for d, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER))
        sets[d] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components(sets, pairs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(corpus, 3, 85).collect()}
    assert got == {d: (len(s), root[d]) for d, s in sets.items()}
    assert near_duplicates(corpus.limit(0)).count() == 0


def without_repeats(texts):
    seen, out = {}, {}
    for d in sorted(texts):
        text = texts[d].encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if seen.setdefault(text[i : i + 50], d) < d:
                gone[i : i + 50] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out[d] = (len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_a_plain_search(corpus, texts, monkeypatch):
    for hot in (repeated_passages.HOT_BYTES, 1000):  # with 1000, common passages take the spread path
        monkeypatch.setattr(repeated_passages, "HOT_BYTES", hot)
        rows = repeated_passages.remove_repeats(corpus).collect()
        got = {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in rows}
        assert got == without_repeats(texts)
    assert repeated_passages.remove_repeats(corpus.limit(0)).count() == 0


def test_copies_and_parts_of_passages_equal_a_plain_search(spark):
    """Copies of whole texts, of parts that begin anywhere, and repeats inside one text."""
    rng = np.random.default_rng(8)
    letters = lambda n: rng.choice(list("abcdé "), n).tolist()
    common, texts = letters(400), {}
    for i in range(120):
        a, b = np.sort(rng.integers(0, 400, 2))
        texts[i] = "".join([*letters(rng.integers(0, 80)), *common[a:b], *letters(30), *common[a : (a + b) // 2]])
        if i % 3 == 2:
            texts[i] = texts[int(rng.integers(0, i))]
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in rows} == without_repeats(texts)


def test_a_text_without_an_id_keeps_its_passages(spark):
    text = "a passage of more than fifty bytes that every one of the rows holds"
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: r.kept.decode() for r in rows} == {None: text, 1: text, 2: ""}


def test_repeats_in_a_text_of_several_megabytes(spark):
    rng = np.random.default_rng(5)
    letters = lambda n: rng.integers(97, 123, n, np.uint8).tobytes().decode()
    shared = [letters(200) for _ in range(3)]
    text = letters(5 << 19)
    places = [100, (1 << 21) - 90, len(text) - 300]  # the second lies across a multiple of 1 MB
    for at, passage in zip(places, shared, strict=True):
        text = text[:at] + passage + text[at + 200 :]
    docs = spark.createDataFrame([(1, "\n".join(shared)), (2, text)], "doc_id long, text string")
    row = repeated_passages.remove_repeats(docs).filter("doc_id = 2").first()
    left = text
    for at in reversed(places):
        left = left[:at] + left[at + 200 :]
    assert (row.n_removed, row.n_spans, row.kept.decode() == left) == (600, 3, True)


def test_benchmark_passages_are_found_and_cut(spark, corpus, texts):
    source = next(t for t in texts.values() if 40 < len(t.split()) < 100)
    items = [(1, " ".join(source.split()[5:25])), (2, "12-345!"), (3, None), (4, ""), (None, "ka")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in find_passages(corpus, items).collect()}
    hit = {texts[d]: r.passage_items for d, r in found.items() if r.passages}
    assert hit[source] == ["1"] and hit["12 345"] == ["2"]
    clean = {r.doc_id: r.text for r in remove_passages(corpus, items).collect()}
    words = source.split()
    assert " ".join(words[:5]) + "  " + " ".join(words[25:]) in clean.values()
    assert all((clean[d] or "") == texts[d] for d, r in found.items() if not r.passages)


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = np.vstack([base, base[:20] + rng.normal(0, 0.12, (20, 16)), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 5 % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 2.0]]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, vectors[0].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    pairs = [(a, b) for a in range(65) for b in range(a) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    root = components([r[0] for r in rows], pairs)
    expected = {r[0]: (sum(r[0] in p for p in pairs), root[r[0]]) for r in rows}
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(frame).collect()} == expected
    assert embedding_links(frame.limit(0)).count() == 0
