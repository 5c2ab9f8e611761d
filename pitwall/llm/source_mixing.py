"""Mix sources to target weights in fixed-length blocks.

Every source's documents are laid end to end in a shuffled order and cut into
blocks of equal length. The mixture is written in shards of slots; each shard
draws how many slots every source fills from a multinomial distribution. A
source's slots walk its blocks in a pseudorandom order that visits every
block once before any block comes again, and slots and blocks are joined by
their index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import running_total, word_count
from pitwall.session import materialize

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Mixture:
    """``documents``: row, doc_id, source_number, key, size. ``sources``: source_number, source, source_size, target.

    ``slots``: shard, slot, source_number, pass, block, words. ``takes``: row,
    pass, from_word, to_word, the part of a document that a slot holds.
    """

    documents: DataFrame
    sources: DataFrame
    slots: DataFrame
    takes: DataFrame


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; a target stops at ``most`` times its size and the rest is shared again."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else weights[i] * level
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1: four Feistel rounds, repeated while outside the range."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((seed * 31 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(_MIX[0])
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(_MIX[1])
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 256,
    shard_slots: int = 1024,
    seed: int = 42,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> Mixture:
    """Plan a mixture of ``share`` times all words of ``docs``.

    Sources in order of code point, NULL last, weigh ``weights`` in turn. The
    words taken from a source equal its rounded target; no part of a document
    is taken more than ``most`` times (rounded up). NULL texts have no words;
    repeated rows count each. One row per source is brought to the driver.
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.xxhash64(F.col(doc_id), F.col(text)).alias("key"),
            word_count(F.col(text)).alias("size"),
        ),
        "source_mixing",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], share * sum(sizes), most)
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(totals, wanted))],
        "source_number int, source string, source_size long, target double",
    )

    # Slots that each source needs: whole passes over its blocks, then the start of another. The short
    # block at a source's end, if any, closes every pass, so all other slots are full.
    size = np.array(sizes, dtype=np.int64)
    take = np.minimum(np.rint(wanted).astype(np.int64), np.floor(most * size).astype(np.int64))
    full, blocks = size // block, -(-size // block)
    passes, rest = np.divmod(take, np.maximum(size, 1))
    need = passes * blocks + -(-rest // block)
    slots_total = int(need.sum())
    shards = -(-slots_total // shard_slots)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                counts = np.random.default_rng([seed, shard]).multinomial(shard_slots, need / slots_total)
                own = np.flatnonzero(counts)
                yield pd.DataFrame({"shard": shard, "source_number": own, "first_slot": (counts.cumsum() - counts)[own], "slots": counts[own]})

    drawn = materialize(
        spark.range(shards).mapInPandas(draw, "shard long, source_number int, first_slot long, slots long")
        .withColumn("bucket", F.expr("shard div 4096")),
        "source_mixing",
    )
    got = np.zeros(len(sizes), dtype=np.int64)
    for r in drawn.groupBy("source_number").agg(F.sum("slots").alias("n")).collect():
        got[r["source_number"]] = r["n"]
    # What a source drew beyond its need goes to those that drew too little, so every target is met.
    spare, short = np.maximum(got - need, 0), np.maximum(need - got, 0)
    spare_from, short_to = spare.cumsum() - spare, short.cumsum()

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (frame[i:i + 512] for frame in frames for i in range(0, len(frame), 512)):
            many = part["slots"].to_numpy()
            shard, owner, slot, index = (np.repeat(part[c].to_numpy(np.int64), many) for c in ("shard", "source_number", "first_slot", "before"))
            within = np.arange(len(slot)) - np.repeat(many.cumsum() - many, many)
            slot, index = slot + within, index + within
            over = np.flatnonzero(index >= need[owner])
            gift = spare_from[owner[over]] + index[over] - need[owner[over]]
            to = np.searchsorted(short_to, gift, side="right")
            used = to < len(need)
            lost, over, gift, to = over[~used], over[used], gift[used], to[used]
            owner[over], index[over] = to, got[to] + gift - (short_to[to] - short[to])
            shard, owner, slot, index = (np.delete(x, lost) for x in (shard, owner, slot, index))
            turn, place = np.divmod(index, np.maximum(blocks[owner], 1))
            at = place.copy()
            for who in np.unique(owner):
                own = np.flatnonzero((owner == who) & (place < full[who]))
                at[own] = permute(place[own], int(full[who]), seed + 1000 * int(who))
            words = np.where(place < full[owner], block, size[owner] - full[owner] * block)
            words = np.minimum(words, take[owner] - turn * size[owner] - place * block)
            yield pd.DataFrame({"shard": shard, "slot": slot, "source_number": owner, "pass": turn, "block": at, "words": words})

    counted = running_total(drawn, "slots", "bucket", ["shard"], ["source_number"])
    slots = counted.mapInPandas(fill, "shard long, slot long, source_number int, pass int, block long, words long")

    buckets = max(1, sum(r["n"] for r in totals) // 5_000)
    mixed = F.xxhash64(F.lit(seed), "doc_id", "key")
    numbered = materialize(
        sized.withColumn("order", mixed)
        .withColumn("bucket", F.pmod("order", F.lit(buckets)))
        .join(sources.select("source_number", F.col("source").alias("__source")), F.col("source").eqNullSafe(F.col("__source")))
        .drop("__source"),
        "source_mixing",
    )
    laid = running_total(numbered.where("size > 0"), "size", "bucket", ["order", "row"], ["source_number"], "start")
    pieces = laid.select(
        "row", "source_number", "start", "size",
        F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))).alias("block"),
    )
    begins = F.col("block") * block
    takes = (
        pieces.join(slots, ["source_number", "block"])
        .select(
            "row", "pass",
            F.greatest(begins - F.col("start"), F.lit(0)).alias("from_word"),
            F.least(begins + F.col("words") - F.col("start"), F.col("size")).alias("to_word"),
        )
        .where("to_word > from_word")
    )
    return Mixture(numbered, sources, slots, takes)


def words_taken(mixture: Mixture) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``, repeats counted."""
    taken = mixture.takes.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return (
        mixture.documents.join(taken, "row", "left")
        .join(mixture.sources.drop("source"), "source_number")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The parts of each text between the given words, a line each; NULL where no spans are given."""
    def one(text: str | None, parts: np.ndarray | None) -> str | None:
        if text is None or parts is None:
            return None
        ends = [(m.start(), m.end()) for m in _WORDS.finditer(text)]
        return "\n".join(text[ends[p["from_word"]][0]:ends[p["to_word"] - 1][1]] for p in parts)

    return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)


def mixed_documents(docs: DataFrame, mixture: Mixture, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of a mixture of ``docs``: their columns, one row per document and pass that takes any of it.

    Texts taken whole are unchanged; of others only the words taken remain,
    each unbroken part on a line of its own.
    """
    same = Window.partitionBy("key")
    spans = (
        mixture.takes.groupBy("row", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("spans"), F.sum(F.col("to_word") - F.col("from_word")).alias("words"))
    )
    # Blocks that follow one another in a document make one part.
    joined = F.aggregate(
        "spans", F.expr("array()").cast("array<struct<from_word:bigint,to_word:bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["to_word"] == s["from_word"]),
            F.array_append(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.struct(F.try_element_at(done, F.lit(-1))["from_word"].alias("from_word"), s["to_word"].alias("to_word"))),
        ).otherwise(F.array_append(done, s)),
    )
    taken = (
        mixture.documents.withColumn("copy", F.row_number().over(same.orderBy("row")))
        .join(spans, "row")
        .select("key", "copy", F.when(F.col("words") < F.col("size"), joined).alias("parts"))
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(doc_id), F.col(text)).alias("key")).withColumn("copy", F.row_number().over(same.orderBy("key")))
    cut = F.pandas_udf(_cut, "string")
    body = F.col("doc").getField(text)
    return (
        rows.join(taken, ["key", "copy"])
        .withColumn("cut", cut(F.when(F.col("parts").isNotNull(), body), F.col("parts")))
        .select(*[F.coalesce("cut", body).alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns])
    )
