"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a text is cut, so an
edit moves only the cuts near it. Each piece adds one character to a
signature. The block size, the usual length of a piece, follows from the
text's length and is halved while a repetitive text gives too few pieces. Two signatures made at the same block size are compared by edit
distance. A fingerprint holds signatures at two block sizes, one twice the
other, so texts of somewhat different length still share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Pieces that a signature aims for, and holds at most; the last piece runs to the end of the text.
PIECES = 64
#: Ranges of ids that the documents are dealt to at most; the first id of each is sent to every task.
MOST_RANGES = 20_000
_SMALLEST = 3
_WINDOW = 7
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 20


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    factors = np.full(_STEP, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _power(base: int, at: np.ndarray) -> np.ndarray:
    """``base`` to the powers ``at``, modulo 2**64."""
    high, low = np.divmod(at, _STEP)
    out = _powers(base)[low]
    if high.any():
        out = out * np.array([pow(base, int(h) * _STEP, 1 << 64) for h in high], dtype=np.uint64)
    return out


def _signature(cuts: np.ndarray, sums: np.ndarray) -> str:
    """One character per piece that ends at ``cuts`` or at the end of the text."""
    ends = np.append(cuts[cuts < len(sums)][: PIECES - 1], len(sums))
    starts = np.concatenate([[0], ends[:-1]])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    piece = (sums[ends - 1] - before) * _power(_BACK, starts)
    piece = (piece ^ (piece >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return _ALPHABET[(piece >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the block size`` of a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    block = _SMALLEST
    while block * PIECES < len(data):
        block *= 2
    if not len(data):
        return f"{block}::"
    wide = data.astype(np.uint32) + np.uint32(1)
    rolling = np.zeros(len(data), dtype=np.uint32)
    for back in range(min(_WINDOW, len(data))):
        rolling[back:] += wide[: len(data) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    sums = np.empty(len(data), dtype=np.uint64)
    carry = np.uint64(0)
    for i in range(0, len(data), _STEP):
        part = wide[i:i + _STEP].astype(np.uint64) * _powers(_BASE)[: len(data) - i]
        sums[i:i + _STEP] = np.cumsum(part * np.uint64(pow(_BASE, i, 1 << 64)), dtype=np.uint64) + carry
        carry = sums[min(i + _STEP, len(data)) - 1]
    cuts = np.flatnonzero(rolling % np.uint32(block) == block - 1)
    # A cut after the last byte starts no further piece.
    while block > _SMALLEST and np.count_nonzero(cuts < len(data) - 1) + 1 < PIECES // 2:
        block //= 2
        cuts = np.flatnonzero(rolling % np.uint32(block) == block - 1)
    coarse = cuts[rolling[cuts] % np.uint32(2 * block) == 2 * block - 1]
    return f"{block}:{_signature(cuts + 1, sums)}:{_signature(coarse + 1, sums)}"


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1: one less the edit distance at a shared block size over the longer length."""
    def part(c: Column, i: int) -> Column:
        return F.split_part(c, F.lit(":"), F.lit(i))

    def alike(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, F.lit(1.0)).otherwise(1 - F.levenshtein(x, y) / longer)

    size_a, size_b = part(a, 1).cast("long"), part(b, 1).cast("long")
    return (
        F.when(a == b, F.lit(1.0))
        .when(size_a == size_b, F.greatest(alike(part(a, 2), part(b, 2)), alike(part(a, 3), part(b, 3))))
        .when(size_a == 2 * size_b, alike(part(a, 2), part(b, 3)))
        .when(size_b == 2 * size_a, alike(part(a, 3), part(b, 2)))
        .otherwise(F.lit(0.0))
    )


def _with_next(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint each document, the next one, and the document with its last quarter taken from the next one's start."""
    held = None  # (range, id, text, fingerprint) of the row before
    for frame in frames:
        out = []
        for place, doc_id, text, visits in zip(frame["place"], frame["doc_id"], frame["text"], frame["visits"]):
            text = text or ""
            own = fingerprint(text)
            if held and held[0] == place:
                tail = len(held[2]) // 4
                edited = held[2][: len(held[2]) - tail] + text[:tail]
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((held[1], len(held[2]), digest, held[3], fingerprint(edited) if tail else held[3], own))
            held = None if visits else (place, doc_id, text, own)
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])


def fingerprint_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rows_per_range: int = 4096) -> DataFrame:
    """Fingerprint every document and show how the fingerprint reacts to an edit.

    The edit replaces the last quarter of a text by the start of the next
    document's, in order of id; the last document is followed by the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``next_fingerprint``, one row per row of ``docs``.

    Documents are dealt to ranges of ids, and the first of each range also
    visits the range before it, so texts are moved once and no task holds more
    than one text and its successor at a time. NULL texts count as empty. A
    NULL id comes before all others. Rows that repeat an id follow one another
    in the order of their text's hash. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keys = rows.select("doc_id", F.xxhash64("text").alias("tie"))
    ranges = min(MOST_RANGES, -(-keys.count() // rows_per_range) or 1)
    # Cut points are ids: the range of an id is the number of cut points at or below it.
    placed = materialize(
        keys.select("doc_id").repartitionByRange(ranges, "doc_id").select("doc_id", F.spark_partition_id().alias("part"))
        .groupBy("part").agg(F.min("doc_id").alias("first_id")).where("first_id is not null"),
        "piecewise_hash",
    )
    cuts = [r[0] for r in placed.select("first_id").distinct().orderBy("first_id").collect()]

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(cuts, dtype=np.int64), ids.to_numpy(np.int64), side="right"))

    place = range_of(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("place")
    homes = keys.select("doc_id", "tie", place)
    # NULL sorts before every id within a struct as well.
    firsts = homes.groupBy("place").agg(F.min(F.struct("doc_id", "tie")).alias("first")).orderBy("place").collect()
    visits = [
        (r["first"]["doc_id"], r["first"]["tie"], firsts[i - 1]["place"]) for i, r in enumerate(firsts)
    ]
    spark = docs.sparkSession
    visitors = spark.createDataFrame(visits, "doc_id long, tie long, place int")
    first_of = F.broadcast(visitors.select(F.col("doc_id").alias("v_id"), F.col("tie").alias("v_tie"), F.col("place").alias("v_place")))
    both = (
        rows.withColumn("tie", F.xxhash64("text"))
        .select("doc_id", "text", "tie", place)
        .join(first_of, F.col("doc_id").eqNullSafe(F.col("v_id")) & (F.col("tie") == F.col("v_tie")), "left")
        .select(
            "doc_id", "text", "tie",
            F.explode(F.array_compact(F.array(
                F.struct(F.col("place"), F.lit(False).alias("visits")),
                F.when(F.col("v_place").isNotNull(), F.struct(F.col("v_place").alias("place"), F.lit(True).alias("visits"))),
            ))).alias("at"),
        )
        .select("doc_id", "text", "tie", "at.place", "at.visits")
    )
    order = ["place", "visits", "doc_id", "tie"]
    out = (
        both.repartition(ranges, "place").sortWithinPartitions(*order).select("place", F.col("doc_id").cast("string"), "text", "visits")
        .mapInPandas(_with_next, "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string")
    )
    return out.select(
        F.col("doc_id").cast("long"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        "next_fingerprint",
    )
