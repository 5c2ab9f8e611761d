"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; near copies differ in few of them. All
pairs within a small Hamming distance are found exactly: a vantage-point tree
cuts the fingerprints into shards by their distance to chosen fingerprints.
By the triangle inequality only fingerprints close to a cut can have partners
on the other side, so only those are sent to both shards. Each shard is cut
further in the same way until its pieces are small enough to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitwall.llm.common import smallest_linked
from pitwall.llm.components import connected_components
from pitwall.session import materialize

#: Fingerprints sampled to lay out the shards; bounds the tree held by the driver.
SAMPLE = 32_768
#: Fingerprints that a shard should hold.
SHARD = 16_384
#: Pieces of a shard up to this size are compared pair by pair.
PIECE = 512
_HASHES_AT_ONCE = 65_536
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased word shingles of ``text``, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    ones = np.zeros((8, 8), dtype=np.int64)
    for done in range(0, n, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, dtype="<u8", count=min(_HASHES_AT_ONCE, n - done))
        places = part.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * ones.ravel() > n, bitorder="little").view("<u8")[0])


def _best_cut(points: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius whose two overlapping sides are smallest, or None if none helps."""
    points = points if len(points) <= 2048 else rng.choice(points, 2048, replace=False)
    best = (0.8 * len(points), None)
    for vantage in rng.choice(points, min(6, len(points)), replace=False):
        within = np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + reach).cumsum()
        larger = np.maximum(within[reach:65 + reach], len(points) - within[:65])
        radius = int(larger.argmin())
        if larger[radius] < best[0]:
            best = (larger[radius], (vantage, radius))
    return best[1]


def _sides(points: np.ndarray, cut: tuple[np.uint64, int], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the two sides of a cut. Two points within ``reach`` share at least one side."""
    distance = np.bitwise_count(points ^ cut[0]).astype(np.int64)
    return distance <= cut[1] + reach, distance > cut[1]


def build_tree(sample: np.ndarray, total: int, reach: int, shard: int = SHARD) -> dict[int, tuple[np.uint64, int]]:
    """Cuts by node number (root 1, children 2n and 2n+1); nodes without a cut are shards."""
    rng = np.random.default_rng(7)
    cuts, todo = {}, [(1, sample)]
    while todo:
        node, points = todo.pop()
        if len(points) * total <= shard * len(sample) or len(points) < 16 or node >= 1 << 60:
            continue
        if cut := _best_cut(points, reach, rng):
            cuts[node] = cut
            near, far = _sides(points, cut, reach)
            todo += [(2 * node, points[near]), (2 * node + 1, points[far])]
    return cuts


def _flip_links(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links at distance 2 or less in a dense cluster, in time linear in its size.

    Two fingerprints are that close exactly if changing one bit at most in
    each can make them equal.
    """
    parts = len(points) // 50_000 + 1
    left, right = [], []
    for part in range(parts):
        keys, owners = [], []
        for flip in [0, *(1 << b for b in range(64))]:
            key = points ^ np.uint64(flip)
            own = np.flatnonzero(key * np.uint64(0x9E3779B97F4A7C15) % np.uint64(parts) == part) if parts > 1 else np.arange(len(points))
            keys.append(key[own])
            owners.append(own)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[order][1:] == key[order][:-1])
        left.append(owner[order][same])
        right.append(owner[order][same + 1])
    return np.concatenate(left), np.concatenate(right)


def _compare(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All links in a piece, compared pair by pair in blocks."""
    found = [np.argwhere(np.bitwise_count(points[i:i + PIECE, None] ^ points[None, :]) <= reach) + [i, 0] for i in range(0, len(points), PIECE)]
    pairs = np.concatenate(found)
    pairs = pairs[pairs[:, 0] < pairs[:, 1]]
    return pairs[:, 0], pairs[:, 1]


def link_shard(points: np.ndarray, reach: int = 2) -> np.ndarray:
    """For distinct fingerprints: the index of the first one that each is linked to, directly or not."""
    rng = np.random.default_rng(11)
    todo, left, right = [np.arange(len(points))], [], []
    while todo:
        own = todo.pop()
        here = points[own]
        cut = _best_cut(here, reach, rng) if len(own) > PIECE else None
        if cut:
            todo += [own[side] for side in _sides(here, cut, reach)]
            continue
        a, b = _flip_links(here) if reach == 2 and len(own) > PIECE else _compare(here, reach)
        if len(a):
            first = smallest_linked(len(own), a, b)
            linked = np.flatnonzero(first != np.arange(len(own)))
            left.append(own[linked])
            right.append(own[first[linked]])
    if not left:
        return np.arange(len(points))
    return smallest_linked(len(points), np.concatenate(left), np.concatenate(right))


def link_fingerprints(prints: DataFrame, reach: int = 2) -> DataFrame:
    """Map linked fingerprints to one of their group: (node, root), from a stored table of distinct ``fp``."""
    total = prints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) < int(share * (1 << 30))).select("fp").toPandas()
    cuts = build_tree(sample["fp"].to_numpy(np.int64).view(np.uint64), total, reach)

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["fp"].to_numpy(np.int64).view(np.uint64)
            todo = [(1, np.arange(len(points)))]
            while todo:
                node, own = todo.pop()
                if node in cuts:
                    near, far = _sides(points[own], cuts[node], reach)
                    todo += [(2 * node, own[near]), (2 * node + 1, own[far])]
                elif len(own):
                    yield pd.DataFrame({"shard": node, "fp": points[own].view(np.int64)})

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(frame["fp"].to_numpy(np.int64)).view(np.uint64)
        first = link_shard(points, reach)
        linked = np.flatnonzero(first != np.arange(len(points)))
        return pd.DataFrame({"a": points[linked].view(np.int64), "b": points[first[linked]].view(np.int64)})

    shards = prints.select("fp").mapInPandas(route, "shard long, fp long")
    return connected_components(shards.groupBy("shard").applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, reach: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in ``reach`` bits or fewer, over any number of steps.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits), ``component_id``, the smallest id in the group,
    ``text_key``, a hash of the text for joining rows that share an id, and
    ``group_key``, which tells groups apart even where ids repeat or are missing.
    NULL and empty texts have fingerprint zero and link like any other. Rows
    repeated in ``docs`` are repeated in the result. A row without an id gets
    its group's smallest id, which is NULL only if no member has one. Other
    columns of ``docs`` are ignored.
    """
    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    each = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"), prints_of(F.col(text)).alias("fp")), "simhash")
    prints = materialize(each.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = link_fingerprints(prints, reach).withColumnRenamed("node", "fp")
    linked = materialize(groups.join(prints, "fp"), "simhash")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = (
        prints.join(linked.select("fp", "root").join(lowest, "root"), "fp", "left")
        .select(
            "fp", F.when(F.col("root").isNotNull(), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"),
            F.coalesce("root", "fp").alias("group_key"),
        )
    )
    return each.join(component, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "group_key")
