"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from pitwall.llm import lexical_search
from tests.llm.conftest import made_up_text, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, rank int, item long, score string, words int"


def plain(docs, items, best):
    """All scores by the stated formula; equal ones by id."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    bags = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    n, length, df = len(bags), sum(bag.total() for _, bag in bags), Counter(w for _, bag in bags for w in bag)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 50 + 50 * bag.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m)) for w in set(words(text)) if bag[w])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, best):
    table = spark.createDataFrame(rows_of([t for _, t in docs], [i for i, _ in docs]), SCHEMA).repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in lexical_search.best_documents(table, wanted, best).collect()), key=str)


def documents(n):
    """Texts from few words, so that many share words, lengths and whole passages."""
    rng = random.Random(3)
    words = made_up_text(9, 120).split()
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 60))) for _ in range(n)]
    texts += [texts[0]] * 30 + ["", None, "...", "ÀÉ ß 漢字", "Àé ß 漢字", made_up_text(9, 9000)]
    return list(zip(range(len(texts)), texts))


def test_search_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    docs = documents(300)
    items = [(1, docs[0][1]), (2, docs[5][1].upper()), (3, "ÀÉ 漢字"), (4, ""), (5, None), (6, "unheard-of"), (7, " ".join(t or "" for _, t in docs[:40]))]
    assert found(spark, docs, items, 10) == plain(docs, items, 10)


def test_groups_of_items_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "WORDS_AT_ONCE", 20)
    docs = documents(60)
    items = [(i, docs[i][1]) for i in range(8)]
    assert found(spark, docs, items, 50) == plain(docs, items, 50)


def test_missing_and_repeated_ids(spark):
    docs = [(None, "red apple"), (2**60 + 1, "red apple"), (2**60 + 1, "red apple"), (5, "green pear"), (None, None), (7, "blue"), (8, "grey"), (9, "white")]
    items = [(1, "apple pear"), (1, "apple pear"), (1, "blue"), (None, "grey")]
    wanted = plain(docs, [(1, "apple pear"), (1, "blue"), (None, "grey")], 50)
    assert found(spark, docs, items, 50) == wanted


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert lexical_search.best_documents(no_documents, items).count() == 0
    assert lexical_search.best_documents(spark.createDataFrame(rows_of(["red"]), SCHEMA), items.limit(0)).count() == 0


def test_search_skips_branches():
    rng = np.random.default_rng(1)
    n, n_words = 4000, 40
    has = rng.random((n, n_words)) < 1 / np.arange(2, n_words + 2)
    has[:, 0] = True
    owner, word = np.nonzero(has)
    tree = lexical_search.DocumentTree(owner, word, np.ones(len(owner), np.int64), np.full(n, 100), n_words)
    every = np.zeros(n_words, np.int64)
    every[:3] = 1, 500, 900
    seen = [d for documents, _ in tree.search(np.arange(3), every, lambda: 1401 * (10**9 // 3000)) for d in documents]
    assert sorted(seen) == np.flatnonzero(has[:, 1] & has[:, 2]).tolist()
    calls = sum(1 for _ in tree.search(np.arange(3), every, lambda: 1401 * (10**9 // 3000)))
    assert calls < sum(not c for c in tree.children) / 2
