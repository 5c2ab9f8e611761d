"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm import token_alignment
from pitwall.llm.byte_tokenizer import byte_tokenizer
from pitwall.llm.word_tokenizer import byte_names
from tests.llm.conftest import made_up_text, rows_of

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_PATH, PIECE_PATH = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain():
    """A function from texts to their statistics, straight from the tokenizers' own output."""
    whole = Tokenizer.from_file(BYTE_PATH)
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE_PATH)
    names = byte_names()

    def spans(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends))

    def statistics(texts):
        each, counts = [], Counter()
        for text in texts:
            a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
            b = pieces.encode(text) if text else []
            a_bytes = [bytes(names[c] for c in whole.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a, b, a_bytes, b_bytes = [], [], [], []
            a_spans, b_spans = spans(a_bytes), spans(b_bytes)
            links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
            common = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
            groups = [
                ",".join(str(i) for i, (s, e) in zip(a, a_spans) if low < e <= high) + "|" + ",".join(str(i) for i, (s, e) in zip(b, b_spans) if low < e <= high)
                for low, high in zip([0, *common], common)
            ]
            counts.update(links)
            each.append((len(a), len(b), len(groups), links, ";".join(groups)))
        best = Counter()
        for (_, j), n in counts.items():
            best[j] = max(best[j], n)
        return [
            (n_a, n_b, n_groups, len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
             sha256(groups.encode()).hexdigest() if n_a else "")
            for n_a, n_b, n_groups, links, groups in each
        ]

    return statistics


TEXTS = [
    "The unbelievable tokenisation, isn't it?", "", None, " \n\t ", "  two  spaces \n\n and  lines ", "ÀÉ ß 漢字 🙂 é", "a▁b", "<|endoftext|> </s> <unk>",
    "\x00 \x1c x", "x" * 300, " " * 300 + "y", "über-groß 12,345.67 don't", made_up_text(5, 300), made_up_text(5, 300), "Of the.",
]


def test_alignment_equals_plain_version(spark, plain):
    docs = spark.createDataFrame(rows_of(TEXTS), "doc_id long, text string, lang string, source string, n_chars long, row long, pairs string, total int")
    found = token_alignment.alignment_statistics(docs.repartition(4)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain(TEXTS)


def test_groups_of_tokens_join_to_the_same_bytes(spark):
    docs = spark.createDataFrame(rows_of(TEXTS), "doc_id long, text string, lang string, source string, n_chars long, row long, a_ids string, hits int")
    aligner = token_alignment.Aligner(BYTE_PATH, PIECE_PATH)
    a_bytes = {i: t for t, i in byte_tokenizer(BYTE_PATH).tokens.items()}
    for row in token_alignment.align_tokens(docs).collect():
        text, low_a, low_b, joined = TEXTS[row.doc_id], 0, 0, b""
        for high_a, high_b in zip(row.a_ends, row.b_ends):
            group = b"".join(a_bytes[i] for i in row.a_ids[low_a:high_a])
            assert group == b"".join(aligner._b_bytes[i] for i in row.b_ids[low_b:high_b])
            joined, low_a, low_b = joined + group, high_a, high_b
        assert joined == ((" " + text).encode() if text and "▁" not in text else b"")


@given(st.lists(st.integers(1, 200), max_size=60), st.lists(st.integers(1, 200), max_size=60))
@settings(deadline=None)
def test_gallop_finds_every_place(short, long):
    short, long = sorted({*short, 201}), sorted({*long, 201})
    assert token_alignment.gallop(short, long) == np.searchsorted(long, short).tolist()


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    found = token_alignment.alignment_statistics(odd_documents)
    assert found.count() == odd_documents.count()
    assert all(r.n_a == 0 and r.groups_sha256 == "" for r in found.join(odd_documents.where("text is null").select("doc_id"), "doc_id").where("n_a = 0").collect())
    assert token_alignment.alignment_statistics(no_documents).count() == 0
    assert token_alignment.align_tokens(no_documents).count() == 0


def test_blocks_do_not_change_the_result(spark, monkeypatch, plain):
    monkeypatch.setattr(token_alignment, "BLOCK_DOCUMENTS", 3)
    docs = spark.createDataFrame(rows_of(TEXTS), "doc_id long, text string, lang string, source string, n_chars long, row long, key string, hits int")
    found = token_alignment.alignment_statistics(docs.coalesce(1)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain(TEXTS)


@pytest.mark.parametrize("path", [BYTE_PATH, f"{FOLDER}/byte_bpe_50k.tiktoken"])
def test_byte_tokenizer_cuts_long_white_space_where_the_pattern_does(path):
    whole = Tokenizer.from_file(BYTE_PATH)
    whole.encode_special_tokens = True
    ours = byte_tokenizer(path)
    for run in (" " * 12_000, "\n" * 12_000, " \n\t" * 4_000, "　" * 10_001):
        for text in (run, f"a{run}", f"{run}b", f"a {run}b{run}!", f"1{run}\n9"):
            assert ours.encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_byte_tokenizer_takes_millions_of_spaces():
    ids = byte_tokenizer(BYTE_PATH).encode("a" + " " * 5_000_000 + "b")
    assert len(ids) == 5_000_001
