"""Small documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, key string, hits int"


def made_up_text(seed: int, words: int) -> str:
    """Pronounceable nonsense, a new line every nine words."""
    rng = random.Random(seed)
    parts = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(parts[i:i + 9]) for i in range(0, words, 9))


def rows_of(texts, ids=None, sources=None):
    """Rows with three columns whose names clash with those the operators use inside."""
    ids = ids or range(len(texts))
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return [(i, t, "en", s, len(t or ""), 5, "k", 1) for i, t, s in zip(ids, texts, sources)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, empty and blank texts, a long text, repeated rows, a repeated id."""
    long = made_up_text(1, 20_000)
    rows = rows_of([made_up_text(2, 80), "", " \n\t", None, long, "Of the.", "ÀÉ ß 漢字", made_up_text(3, 40)])
    rows += [rows[0], rows[0], (0, "another text under a used id", "en", "s1", 28, 5, "k", 1), (None, made_up_text(4, 30), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
