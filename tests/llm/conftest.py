"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "ur", "sa", "ve"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Random texts with copies, near copies, a shared passage, and null, empty, blank and very long ones."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    shared = sentence(rng, 30)
    texts += [texts[3], texts[3], texts[5] + " end", f"{sentence(rng, 20)}\n{shared}", f"{shared} {sentence(rng, 9)}"]
    texts += [None, "", "  \n\t", "…", "Überé ½ 中文 <|endoftext|> it's", "12 345", shared.upper(), sentence(rng, 30000)]
    rows = [(i * 3 % 101, t, None, None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.collect()}
