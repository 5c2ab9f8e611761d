"""Pack tokenised documents into sequences of limited length by best fit, longest first.

Documents longer than a sequence are cut; nothing else is. Pieces are packed
in shards of limited size, each with a segment tree over the room left in its
open sequences, which finds the tightest one that still fits in logarithmic
time.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.word_tokenizer import word_tokenizer
from pitwall.session import materialize

#: Pieces packed together; more would hardly save a sequence.
SHARD = 50_000


class OpenSequences:
    """Open sequences by room left, in a segment tree of counts."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room that fits ``length``."""
        count, node = self._count, self._leaves + length
        if not count[node]:
            while node & 1 or not count[node + 1]:  # climb until a branch to the right has one
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node *= 2
                if not count[node]:
                    node += 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each of ``lengths``, which must be sorted from long to short."""
    open_ = OpenSequences(capacity)
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        found = open_.take_tightest(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], room = found
        offset[i] = capacity - room
        if room > length:
            open_.add(found[0], room - length)
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a tokenizer file; by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names. Every document ends with ``end_id``, so a
    NULL or empty text is a document of one token. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` in the sequence, without gaps.
    Repeated rows are packed each. Other columns of ``docs`` are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("array<struct<length:int,ids_crc32:long>>")
    def pieces_of(texts: pd.Series) -> pd.Series:
        encode = word_tokenizer(path)
        out = []
        for t in texts:
            ids = np.append(encode(t or ""), np.uint32(end_id)).astype("<u4")
            parts = (ids[i:i + capacity] for i in range(0, len(ids), capacity))
            out.append([{"length": len(p), "ids_crc32": zlib.crc32(p.tobytes())} for p in parts])
        return pd.Series(out)

    pieces = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), pieces_of(F.col(text)).alias("pieces"))
        .select("row", "doc_id", F.posexplode("pieces").alias("piece", "p"))
        .select("row", "doc_id", "piece", "p.length", "p.ids_crc32"),
        "best_fit_packing",
    )
    shards = -(-pieces.count() // SHARD) or 1

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "row", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(frame["length"].to_numpy(), capacity)
        return frame.assign(sequence_id=sequence + (frame["shard"].to_numpy(np.int64) << 32), offset=offset).drop(columns=["shard", "row"])

    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)))
        .select("shard", "row", F.col("doc_id").cast("string").alias("doc_id"), "piece", "length", "ids_crc32")
        .groupBy("shard")
        .applyInPandas(pack, "doc_id string, piece int, length long, ids_crc32 long, sequence_id long, offset long")
        .select(
            F.col("doc_id").cast(docs.schema[doc_id].dataType).alias("doc_id"), "piece",
            (F.col("piece").cast("long") * capacity).alias("start"), "length", "ids_crc32", "sequence_id", "offset",
        )
    )
