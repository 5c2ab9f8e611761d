from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from pitwall.llm import simhash
from pitwall.llm.common import smallest_linked
from pitwall.llm.components import connected_components
from tests.llm.conftest import SCHEMA, made_up_text, rows_of


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points):
    """Smallest index reachable over pairs at distance 2 or less, by comparing all pairs."""
    first = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i in range(len(points)):
            near = np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 2)
            low = min(first[j] for j in near)
            for j in near:
                changed |= first[j] != low
                first[j] = low
    return first


@pytest.mark.parametrize("text", [None, "", "  ", "One", "one two", "To be or not to be", made_up_text(5, 300)])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("spread", [64, 12])
def test_shards_link_exactly_the_close_pairs(spread):
    """Fingerprints at random, and a dense cluster that cannot be cut well."""
    rng = np.random.default_rng(spread)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64) if spread == 64 else np.zeros(1, np.uint64)
    points = np.unique(np.concatenate([base] + [rng.choice(base, 700) ^ (np.uint64(1) << rng.integers(0, spread, 700, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, spread, 700, dtype=np.uint64)) for _ in range(3)]))
    assert simhash.link_shard(points).tolist() == groups(points)


def test_linear_search_of_dense_clusters_is_exact():
    points = np.unique(np.random.default_rng(3).integers(0, 1 << 14, 1500, dtype=np.uint64))
    assert smallest_linked(len(points), *simhash._flip_links(points)).tolist() == groups(points)


def test_tree_sends_close_points_to_a_common_shard():
    rng = np.random.default_rng(9)
    points = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    cuts = simhash.build_tree(points, 4000, 2, shard=300)
    assert len(cuts) > 3

    def shards(p):
        out, todo = set(), [1]
        while todo:
            node = todo.pop()
            if node not in cuts:
                out.add(node)
                continue
            near, far = simhash._sides(np.array([p]), cuts[node], 2)
            todo += [2 * node] * int(near[0]) + [2 * node + 1] * int(far[0])
        return out

    for p in points[:300]:
        other = p ^ np.uint64(1 << 5) ^ np.uint64(1 << 40)
        assert shards(p) & shards(other)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_groups_carry_the_smallest_id(spark):
    long = made_up_text(6, 900)
    texts = [made_up_text(7, 200), long, long, long.replace(" ", "  "), long + " end", "", None]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5}


def test_odd_rows(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == 13 and all(r["component_id"] is not None for r in rows if r["doc_id"] is not None)
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {1}
    assert simhash.near_duplicates(no_documents).count() == 0
