from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm.collocations import collocations
from ledgerlens.llm.phrase_trie import PhraseTrie, longer, prefix_of

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(rows, top, least):
    """Straight from the definition, with every phrase counted."""
    words, found = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            found.update((lang, tuple(piece[i : i + n])) for n in range(1, 6) for i in range(len(piece) - n + 1))
    out = {}
    for (lang, phrase), a in found.items():
        if a < least or len(phrase) < 2:
            continue
        inside = lambda p: any(p[i : i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))
        if any(k == lang and len(p) > len(phrase) and f >= a and inside(p) for (k, p), f in found.items()):
            continue
        cuts = [(found[lang, phrase[:k]], found[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, k = min((1000 * a * words[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return {
        (lang, i + 1, p.decode(), -a, l, r, words[lang], -s)
        for lang, best in out.items()
        for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])
    }


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["New", "york", "is", "ça", "the", "THE", "a b", "city\x0bof"])
    texts = ["".join(word() + rng.choice([" ", " ", " \t ", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    rows = [(t, rng.choice(["en", "fr", None]), 1) for t in texts] + [(None, "en", 1), ("", None, 1), ("only", "xx", 1), (texts[0], "", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, a int").repartition(5)
    got = {tuple(r) for r in collocations(docs, top=40, least=5).collect()}
    assert got == expected([r[:2] for r in rows], 40, 5)
    assert collocations(docs.limit(0)).count() == 0


def test_trie_spills_and_bursts_without_losing_counts():
    rng = np.random.default_rng(1)
    trie, total = PhraseTrie(burst=50, entries=2000), Counter()
    batches = [rng.zipf(1.2, 3000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(20)]
    runs = [run for keys in batches for run in trie.add(keys, ~keys)]
    assert len(runs) > 20
    for keys, counts, words in [*runs, *trie.finish()]:
        assert (words == ~keys).all()
        assert (np.diff(keys.astype(object)) > 0).all()
        total.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    assert total == Counter(np.concatenate(batches).tolist())


def test_keys_lead_back_to_prefixes():
    prefix, word = np.random.default_rng(2).integers(0, 2**64, (2, 1000), np.uint64)
    assert (prefix_of(longer(prefix, word), word) == prefix).all()
    assert len(np.unique(longer(prefix[:1], word) >> np.uint64(48))) == 1
