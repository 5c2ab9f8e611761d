"""Secret scanning. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from pitwall.llm import queries, secret_scan
from tests.llm.conftest import made_up_text, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, spans string, start int"
HEX = "0123456789abcdef" * 3


@pytest.fixture(scope="module")
def tagger():
    return secret_scan.learn_tagger([made_up_text(i, 120) + f' token = "{sha256(bytes([i])).hexdigest()[:40]}" ' * (i % 9 == 0) for i in range(250)])


def plain_spans(text):
    """The patterns read character by character."""
    out, order = [], {"assign": 0, "access": 1, "hex": 2}
    letters = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
    at = 0
    while at < len(text):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(name)].translate({i: i + 32 for i in range(65, 91)}) == name:
                here = at + len(name)
                here += text[here:here + 1] in ('"', "'")
                while text[here:here + 1] == " ":
                    here += 1
                if text[here:here + 1] in (":", "="):
                    here += 1
                    while text[here:here + 1] == " ":
                        here += 1
                    here += text[here:here + 1] in ('"', "'")
                    start = here
                    while text[here:here + 1] and text[here] in letters:
                        here += 1
                    if here > start:
                        out += [("assign", at, here)] * (here - start >= 8)
                        at = here - 1
                        break
        at += 1
    for m in re.finditer("AKIA[A-Z0-9]+", text):
        out += [("access", *m.span())] * (len(m[0]) >= 16)
    for m in re.finditer("[0-9a-f]+", text):
        out += [("hex", *m.span())] * (len(m[0]) >= 32)
    return sorted(out, key=lambda s: (s[1], order[s[0]]))


def test_patterns_equal_plain_version():
    rng = random.Random(2)
    parts = ["password", "PassWd", "token", "api_key", "apikey", "secret", "ſecret", "toKen", '"', "'", " ", "  ", ":", "=", "abc", "Abcdefgh12", HEX[:31], HEX[:32], "AKIA", "AKIA1234567890AB", "é", "\n", "-/"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert secret_scan.pattern_spans(text) == plain_spans(text), text


def test_tags_are_the_best_of_all_sequences():
    rng = np.random.default_rng(4)
    text = "key = ab12 ; x9"
    tokens = len(secret_scan._TOKEN.findall(text))
    for _ in range(40):
        weights = rng.normal(0, 1, (secret_scan._FEATURES, 3))
        steps = rng.normal(0, 1, (3, 3))
        tagger = secret_scan.Tagger(frozenset({"key"}), weights, steps)
        found = tagger.spans(text)
        # The same scores without leaving any token out.
        tagger._slack = np.inf
        assert tagger.spans(text) == found
        scores = np.random.default_rng(5).normal(0, 1, (tokens, 3))
        ways = product(range(3), repeat=tokens)
        best = max(ways, key=lambda tags: sum(scores[i, t] for i, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip((0, *tags), (*tags, 0))))
        assert tuple(tagger._best_path(scores)) == best


def test_tagger_finds_unseen_credentials_and_leaves_clean_text_alone(tagger):
    rng = random.Random(77)
    found = wrong = secrets = 0
    for i in range(600):
        before, value, after, sort = secret_scan._made_up_lines(rng)
        lead = made_up_text(1000 + i, 12) + " "
        start, text = len(lead + before), lead + before + value + after + " " + made_up_text(2000 + i, 12)
        spans = tagger.spans(text)
        if sort == "secret":
            secrets += 1
            found += any(s.start <= start and s.end >= start + len(value) for s in spans)
        else:
            wrong += bool(spans)
    assert found > 0.95 * secrets
    assert wrong < 6
    assert not any(tagger.spans(made_up_text(3000 + i, 200)) for i in range(200))


def test_query_lists_spans_and_digests(spark, tmp_path, monkeypatch, tagger):
    monkeypatch.setattr(secret_scan, "learn_tagger", lambda texts: tagger)
    texts = [f"é password: Abcdefgh12 and AKIA1234567890AB {HEX}", None, "", "nothing here", "Authorization: Bearer " + "aB3dE6gH9jK2mN5p" * 2, f"token={HEX}"]
    spark.createDataFrame(rows_of(texts), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.secret_places(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        base = ",".join(f"{k}:{s}:{e}" for k, s, e in plain_spans(text or ""))
        assert rows[i].base_sha256 == sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(rows[i].spans.split(","))
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 1, 1)
    assert (rows[5].n_assign, rows[5].n_access, rows[5].n_hex) == (1, 0, 1)
    assert rows[1].spans == rows[2].spans == rows[3].spans == ""
    assert rows[4].spans == "tagged:22:54"


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    found = secret_scan.scan_secrets(odd_documents)
    assert found.count() == odd_documents.count()
    assert found.where("size(spans) > 0").count() == 0
    assert secret_scan.scan_secrets(no_documents).count() == 0


def test_long_texts_are_scanned_whole(tagger):
    text = made_up_text(8, 300_000) + f" token = {HEX} " + "password:" * 50_000 + " " * 1_000_000 + "secret=Abcdefgh12"
    spans = secret_scan.find_secrets(text, tagger)
    assert spans[-1] == ("assign", len(text) - 17, len(text))
    assert ("hex", text.index(HEX), text.index(HEX) + 48) in spans
