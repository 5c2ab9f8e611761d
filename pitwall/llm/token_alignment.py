"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so tokens are compared by the byte at which
they end. A galloping search finds every end of the shorter list in the longer
one. Ends that occur in both lists cut the tokens into groups, and the
difference between the places of two neighbouring ends tells which tokens of
the other side a token overlaps.

How often two token ids overlap is counted over the whole corpus. Documents are
taken in blocks: a block counts its id pairs once, only these counts are
shuffled, and the corpus totals come back once per block.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.byte_tokenizer import byte_tokenizer
from pitwall.session import materialize

#: Characters of text and documents after which a block is full. Bounds memory and the size of stored rows.
BLOCK_CHARACTERS = 8_000_000
BLOCK_DOCUMENTS = 4096


class Alignment(NamedTuple):
    """Tokens of one text by both tokenizers, and how they overlap."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray  # for every group: the number of A tokens up to its end
    b_ends: np.ndarray
    links_a: np.ndarray  # the A id of every overlapping pair of tokens
    links_b: np.ndarray


_NOTHING = Alignment(*[np.zeros(0, np.int64)] * 6)


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each value of ``short``: the place of the first value in ``long`` that is not smaller.

    Both lists ascend and have the same last value. The search for a value
    starts where the last one ended, doubles its step until it has gone too
    far, and finishes with a binary search inside the last step.
    """
    places, at, last = [], 0, len(long) - 1
    for value in short:
        if long[at] < value:
            step = 1
            while at + step < last and long[at + step] < value:
                at += step
                step *= 2
            at = at + 1 if step == 1 else bisect_left(long, value, at + 1, min(at + step, last))
        places.append(at)
    return places


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare two lists of token ends over the same bytes.

    Returns the places of the common ends in both lists, and the places of all
    pairs of overlapping tokens.
    """
    swap = len(a_ends) > len(b_ends)
    short, long = (b_ends, a_ends) if swap else (a_ends, b_ends)
    place = np.array(gallop(short.tolist(), long.tolist()), np.int64)
    common = long[place] == short
    # A token overlaps the other side's tokens from the one after its start up to the one that covers its end.
    first = np.concatenate([[0], place[:-1] + common[:-1]])
    count = place - first + 1
    own = np.repeat(np.arange(len(short)), count)
    other = np.arange(len(own)) - np.repeat(np.cumsum(count) - count - first, count)
    ends = np.flatnonzero(common), place[common]
    return (*ends[::-1], other, own) if swap else (*ends, own, other)


class Aligner:
    """Encodes texts with a byte-level (A) and a piece tokenizer (B) and aligns their tokens.

    A space is put before every text, by B's own rule.
    """

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self._bytes = byte_tokenizer(byte_path)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.n_a = max(self._bytes.tokens.values()) + 1
        self.n_b = self._pieces.get_piece_size()
        a_bytes = {i: token for token, i in self._bytes.tokens.items()}
        self._a_length = np.array([len(a_bytes.get(i, b"")) for i in range(self.n_a)], np.int64)
        self._b_bytes = [self._piece_bytes(i) for i in range(self.n_b)]
        self._b_length = np.array([len(piece) for piece in self._b_bytes], np.int64)
        names = [str(i) for i in range(max(self.n_a, self.n_b))]
        self._names = np.array([name + mark for mark in ",|;" for name in names], object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> Alignment:
        """Align one text; NULL, empty and texts that B's tokens do not reproduce have no tokens."""
        if not text:
            return _NOTHING
        a = np.array(self._bytes.encode(" " + text), np.int64)
        pieces = self._pieces.encode(text, num_threads=1)
        if b"".join([self._b_bytes[i] for i in pieces]) != (" " + text).encode():
            return _NOTHING
        b = np.array(pieces, np.int64)
        a_common, b_common, own, other = overlaps(self._a_length[a].cumsum(), self._b_length[b].cumsum())
        return Alignment(a, b, a_common + 1, b_common + 1, a[own], b[other])

    def written(self, found: Alignment) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        if not len(found.a_ids):
            return ""
        base = len(self._names) // 3
        a_size, b_size = np.diff(found.a_ends, prepend=0), np.diff(found.b_ends, prepend=0)
        names = np.empty(len(found.a_ids) + len(found.b_ids), np.int64)
        a_mark, b_mark = np.zeros(len(found.a_ids), np.int64), np.zeros(len(found.b_ids), np.int64)
        a_mark[found.a_ends - 1], b_mark[found.b_ends - 1] = base, 2 * base
        # Every group's A tokens stand before its B tokens.
        names[np.arange(len(a_mark)) + np.repeat(found.b_ends - b_size, a_size)] = found.a_ids + a_mark
        names[np.arange(len(b_mark)) + np.repeat(found.a_ends, b_size)] = found.b_ids + b_mark
        return "".join(self._names[names].tolist())[:-1]


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _paths(byte_path: str | None, piece_path: str | None) -> tuple[str, str]:
    return (
        byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )


def align_tokens(
    docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The tokens of every document by both tokenizers, cut into groups that cover the same bytes.

    Returns ``doc_id``, ``a_ids`` and ``b_ids``, and ``a_ends`` and ``b_ends``:
    group i has the tokens from ``ends[i - 1]`` up to, not including,
    ``ends[i]`` of each list. The same rows have no tokens as in
    :func:`alignment_statistics`.
    """
    paths = _paths(byte_path, piece_path)

    @F.pandas_udf("a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")
    def groups(texts: pd.Series) -> pd.DataFrame:
        rows = [_aligner(*paths).align(t)[:4] for t in texts]
        return pd.DataFrame(rows, columns=["a_ids", "b_ids", "a_ends", "b_ends"])

    return docs.select(F.col(doc_id).alias("doc_id"), groups(F.col(text)).alias("g")).select("doc_id", "g.*")


def _packed(links: list[np.ndarray]) -> bytes:
    """Ascending numbers of many documents in few bytes: their differences, lowest bytes first."""
    steps = np.concatenate([np.diff(one, prepend=0) for one in links] or [np.zeros(0, np.int64)]).astype("<u4")
    return zlib.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes, sizes: np.ndarray) -> np.ndarray:
    """What :func:`_packed` was given, in one array; ``sizes`` has the length of each part."""
    raw = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T
    total = np.ascontiguousarray(raw).view("<u4").ravel().astype(np.int64).cumsum()
    before = np.concatenate([[0], total])[np.cumsum(sizes) - sizes]
    return total - np.repeat(before, sizes)


def alignment_statistics(
    docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How well the tokens of two tokenizers match in every document.

    Returns one row per row of ``docs``: ``doc_id``; the tokens of each
    tokenizer (``n_a``, ``n_b``); ``n_groups`` that cover the same bytes;
    ``n_links``, the pairs of overlapping tokens; ``n_best``, the links whose
    pair of ids is the most frequent one in the corpus for its B id, ties
    included; ``count_sum``, the corpus counts of all links' pairs added up;
    and ``groups_sha256``, a digest of the groups for comparing runs.

    NULL and empty texts have zeros and an empty digest, as have texts that the
    piece tokenizer cannot reproduce. Long texts are aligned whole. Repeated
    rows count each; an empty table gives no rows; other columns are ignored.
    Tokenizer files default to those in the folder that TOKENIZER_DIR names.
    """
    paths = _paths(byte_path, piece_path)

    def close(number: int, rows: list[tuple]) -> pd.DataFrame:
        pairs, links = np.unique(np.concatenate([row[-1] for row in rows]), return_inverse=True)
        counts = np.bincount(links, minlength=len(pairs))
        # Frequent pairs get small numbers, which pack well.
        order = np.argsort(-counts, kind="stable")
        numbers = np.empty(len(pairs), np.int64)
        numbers[order] = np.arange(len(pairs))
        each = np.split(numbers[links], np.cumsum([len(row[-1]) for row in rows])[:-1])
        ids, n_a, n_b, n_groups, digests, _ = zip(*rows)
        return pd.DataFrame([{
            "block": (TaskContext.get().partitionId() << 32) + number,
            "ids": list(ids), "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": [len(e) for e in each], "digests": digests,
            "pairs": pairs[order], "counts": counts[order], "links": _packed([np.sort(e) for e in each]),
        }])

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*paths)
        number, rows, size = 0, [], 0
        for frame in frames:
            for own_id, own_text in zip(frame["doc_id"], frame["text"]):
                found = aligner.align(own_text)
                digest = sha256(aligner.written(found).encode()).hexdigest() if len(found.a_ids) else ""
                pairs = found.links_a * aligner.n_b + found.links_b
                rows.append((own_id, len(found.a_ids), len(found.b_ids), len(found.a_ends), digest, pairs))
                size += len(own_text or "")
                if size >= BLOCK_CHARACTERS or len(rows) >= BLOCK_DOCUMENTS:
                    yield close(number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield close(number, rows)

    # Ids travel as text, so that a missing one does not turn whole numbers into fractions.
    schema = (
        "block long, ids array<string>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
        "digests array<string>, pairs array<long>, counts array<long>, links binary"
    )
    named = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    blocks = materialize(named.mapInPandas(align, schema), "token_alignment")

    n_b = sentencepiece.SentencePieceProcessor(model_file=paths[1]).get_piece_size()
    each = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p")).select("block", "place", "p.pairs", "p.counts")
    totals = materialize(each.groupBy("pairs").agg(F.sum("counts").alias("total")).withColumn("b", F.col("pairs") % n_b), "token_alignment")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    back = (
        each.join(judged, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("t"))
        .select("block", F.col("t.total").alias("total"), F.col("t.best").alias("best"))
    )

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                sizes = np.asarray(row.n_links)
                out = pd.DataFrame({"doc_id": row.ids, "n_a": row.n_a, "n_b": row.n_b, "n_groups": row.n_groups, "n_links": sizes})
                out["n_best"] = out["count_sum"] = 0
                if sizes.sum():
                    links = _unpacked(row.links, sizes)
                    some, starts = sizes > 0, np.cumsum(sizes) - sizes
                    out.loc[some, "n_best"] = np.add.reduceat(np.asarray(row.best, np.int64)[links], starts[some])
                    out.loc[some, "count_sum"] = np.add.reduceat(np.asarray(row.total, np.int64)[links], starts[some])
                out["groups_sha256"] = row.digests
                yield out

    result = "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    whole = blocks.drop("pairs", "counts").join(back, "block", "left")
    return whole.mapInPandas(count, result).withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))
