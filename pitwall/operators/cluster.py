"""Performance clusters: impute, standardise, k-means with restarts, score and name.

Medians are exact and distributed (one small group per feature); means and
population deviations are global aggregates. K-means holds the z-scores as a
few matrices, one per partition, and moves the centres of all starts in one job
per step. The best start goes on until its centres stay where they are, so
every driver ends nearest its own group's mean. Only sums by start and group
ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import exact_quantile
from pitwall.functions.joins import attach_row

FEATURES = [
    "AvgNormalizedPace",
    "ConsistencyStdSec",
    "AvgDegradationSlopeSecPerLap",
    "RaceMinusQualiDelta",
]
Z_FEATURES = [f"Z{f}" for f in FEATURES]
# Cluster names by score order, best first; further clusters take the last name.
LABELS = ["Elite All-Rounders", "Strong Race Managers", "Balanced Midfield", "Developing / Volatile"]
MAX_K = 4
STARTS = 20
FIRST_SEED = 42
MAX_ITER = 100
# Centre movement below which a start counts as converged; the best start goes on.
TOLERANCE = 1e-6
# Rows of the feature table per k-means partition.
FIT_ROWS_PER_PARTITION = 25_000


def cluster_features(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Median-impute the four features, then z-score them with the population deviation.

    A feature with zero deviation, or NULL for every driver, gets z = 0.
    """
    by = list(by)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("double").alias("v")) for f in FEATURES])
    )
    long = metrics.select(*by, "Driver", pairs.alias("kv")).select(
        *by, "Driver", F.col("kv.f").alias("_feature"), F.col("kv.v").alias("_value")
    )
    # Groups: features x `by` values, bounded (four per season at most).
    medians = exact_quantile(long, "_value", 0.5, "_median", [*by, "_feature"])
    med_wide = medians.groupBy(*by).agg(
        *[F.max(F.when(F.col("_feature") == f, F.col("_median"))).alias(f"_m_{f}") for f in FEATURES]
    )
    if by:
        filled = metrics.join(F.broadcast(med_wide), by, "left")
    else:
        filled = attach_row(metrics, med_wide)
    filled = filled.select(
        *by,
        "Driver",
        "Team",
        *[F.coalesce(F.col(f).cast("double"), F.col(f"_m_{f}")).alias(f) for f in FEATURES],
    )
    stats = filled.groupBy(*by).agg(
        *[F.avg(f).alias(f"_mu_{f}") for f in FEATURES],
        *[F.stddev_pop(f).alias(f"_sd_{f}") for f in FEATURES],
    )
    scaled = filled.join(F.broadcast(stats), by, "left") if by else attach_row(filled, stats)
    zs = [
        F.when(F.col(f"_sd_{f}") > 0, (F.col(f) - F.col(f"_mu_{f}")) / F.col(f"_sd_{f}"))
        .otherwise(F.lit(0.0))
        .alias(f"Z{f}")
        for f in FEATURES
    ]
    return scaled.select(*by, "Driver", "Team", *FEATURES, *zs)


@dataclass(frozen=True)
class Start:
    """One k-means start: its seed, within-cluster cost and group count."""

    start: int
    seed: int
    cost: float
    groups: int


def _matrices(z: DataFrame, rows: int) -> RDD:
    """The z-scores as one matrix per partition, dealt out and ordered so that a seed always sees the same data."""
    dealt = z.repartition(max(1, -(-rows // FIT_ROWS_PER_PARTITION)), "Driver").sortWithinPartitions("Driver", *Z_FEATURES)
    return (
        dealt.select(*Z_FEATURES).rdd
        .mapPartitionsWithIndex(lambda i, part: [(i, np.array(list(part), dtype=float).reshape(-1, len(Z_FEATURES)))])
        .filter(lambda numbered: len(numbered[1]) > 0)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _draw(number: int, points: np.ndarray, centres: np.ndarray, seeds: Sequence[int]) -> list[tuple[float, np.ndarray]]:
    """For every start one of ``points``, drawn by its squared distance to the start's centres, and its turn.

    Of several matrices' points the one with the lowest turn is drawn.
    """
    drawn = []
    for seed, own in zip(seeds, centres):
        apart = np.min([((points - c) ** 2).sum(1) for c in own], axis=0) if len(own) else np.ones(len(points))
        turns = np.random.default_rng([seed, len(own), number]).exponential(size=len(points)) / np.maximum(apart, 1e-300)
        first = int(turns.argmin())
        drawn.append((float(turns[first]), points[first]))
    return drawn


def _group_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For every start and centre: the number of the points nearest to it, and their sums."""
    sums = np.zeros((*centres.shape[:2], points.shape[1] + 1))
    for i, own in enumerate(centres):
        nearness = points @ own.T - (own**2).sum(1) / 2
        nearest = nearness.argmax(1)
        sums[i, :, 0] = np.bincount(nearest, minlength=len(own))
        for j, column in enumerate(points.T, 1):
            sums[i, :, j] = np.bincount(nearest, column, len(own))
    return sums


def _costs(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For every start: the sum of the points' squared distances to their nearest centres."""
    return np.array([np.min([((points - c) ** 2).sum(1) for c in own], axis=0).sum() for own in centres])


def _moved(matrices: RDD, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One Lloyd step of every start: the means of its groups and their sizes. A centre nearest to no driver stays."""
    # Added in the order of the partitions, so reruns agree to the last digit.
    sums = sum(matrices.map(lambda numbered: _group_sums(numbered[1], centres)).collect())
    sizes = sums[:, :, :1]
    return np.where(sizes > 0, sums[:, :, 1:] / np.maximum(sizes, 1), centres), sizes[:, :, 0]


def kmeans_starts(
    z: DataFrame,
    k: int,
    starts: int = STARTS,
    first_seed: int = FIRST_SEED,
    max_iter: int = MAX_ITER,
    rows: int | None = None,
) -> tuple[list[Start], list[list[float]]]:
    """Fit k-means once per seed; return every start and the best start's final centres.

    A start begins with drivers drawn far apart (k-means++). All starts take
    each step together, in one job, until they have converged.
    """
    matrices = _matrices(z, z.count() if rows is None else rows)
    seeds = [first_seed + i for i in range(starts)]
    centres = np.zeros((starts, 0, len(Z_FEATURES)))
    try:
        for _ in range(k):
            drawn = matrices.map(lambda numbered, now=centres: _draw(*numbered, now, seeds)).collect()
            chosen = [min(of_start, key=lambda d: d[0])[1] for of_start in zip(*drawn)]
            centres = np.concatenate([centres, np.array(chosen)[:, None]], axis=1)
        moving = np.arange(starts)
        for _ in range(max_iter):
            means, _ = _moved(matrices, centres[moving])
            far = np.sqrt(((means - centres[moving]) ** 2).sum(2)).max(1) > TOLERANCE
            centres[moving] = means
            moving = moving[far]
            if not len(moving):
                break
        _, sizes = _moved(matrices, centres)
        costs = sum(matrices.map(lambda numbered: _costs(numbered[1], centres)).collect())
        runs = [Start(i, seeds[i], float(costs[i]), int((sizes[i] > 0).sum())) for i in range(starts)]
        best, seen = centres[[best_start(runs, k).start]], set()
        # Ends when no driver changes group; drivers between two groups could else go back and forth.
        while best.tobytes() not in seen:
            seen.add(best.tobytes())
            best, _ = _moved(matrices, best)
    finally:
        matrices.unpersist()
    return runs, best[0].tolist()


def best_start(runs: list[Start], k: int) -> Start:
    """Lowest cost among starts that kept k non-empty groups (any start if none did)."""
    full = [r for r in runs if r.groups == k] or runs
    return min(full, key=lambda r: (r.cost, r.start))


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lowest index."""
    cands = []
    for i, c in enumerate(centres):
        dist = sum((F.col(zc) - F.lit(float(cv))) ** 2 for zc, cv in zip(Z_FEATURES, c))
        cands.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*cands))["i"]


def name_groups(grouped: DataFrame, group_col: str, order_tie: str | None = None) -> DataFrame:
    """Score, order and name groups: one row per group.

    Centroids are member means of the four z-scores; ClusterScore is minus their
    sum, so higher is better. Groups are numbered 0.. by score descending (ties
    by ``order_tie``, default the group column) and named by position.
    """
    tie = order_tie or group_col
    cent = grouped.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("Members"), *[F.avg(c).alias(f"_c_{c}") for c in Z_FEATURES]
    )
    score = -sum(F.col(f"_c_{c}") for c in Z_FEATURES)
    # One row per group (at most k), so the ordering window is tiny.
    order = Window.orderBy(F.col("ClusterScore").desc(), F.col(tie).asc())
    labels = F.array(*[F.lit(x) for x in LABELS])
    position = F.row_number().over(order)
    return (
        cent.withColumn("ClusterScore", score)
        .withColumn("ClusterId", (position - 1).cast("int"))
        .withColumn("ClusterLabel", F.element_at(labels, F.least(position, F.lit(len(LABELS)))))
        .select(
            group_col,
            "Members",
            *[F.col(f"_c_{c}").alias(f"_c_{c}") for c in Z_FEATURES],
            "ClusterScore",
            "ClusterId",
            "ClusterLabel",
        )
    )


@dataclass(frozen=True)
class Clustering:
    """Result of clustering one set of drivers."""

    assignments: DataFrame  # Driver, ClusterId, ClusterLabel
    centroids: DataFrame  # ClusterId, ClusterLabel, Members, centroid columns, ClusterScore
    starts: list[Start]
    chosen: int | None  # index of the start kept, None without a fit


_CENTROID_NAMES = {
    "ZAvgNormalizedPace": "CentroidPace",
    "ZConsistencyStdSec": "CentroidConsistency",
    "ZAvgDegradationSlopeSecPerLap": "CentroidDegradation",
    "ZRaceMinusQualiDelta": "CentroidRaceMinusQuali",
}


def cluster_drivers(z: DataFrame, starts: int = STARTS, first_seed: int = FIRST_SEED) -> Clustering:
    """Group drivers into min(4, drivers) k-means clusters of their z-scores."""
    n = z.count()
    k = min(MAX_K, n)
    if k >= 2:
        runs, centres = kmeans_starts(z, k, starts=starts, first_seed=first_seed, rows=n)
        chosen = best_start(runs, k).start
        grouped = z.withColumn("_g", _nearest(centres))
    else:
        runs, chosen = [], None
        grouped = z.withColumn("_g", F.lit(0))
    named = name_groups(grouped, "_g")
    assignments = grouped.join(F.broadcast(named.select("_g", "ClusterId", "ClusterLabel")), "_g").select(
        "Driver", "ClusterId", "ClusterLabel"
    )
    centroids = named.select(
        "ClusterId",
        "ClusterLabel",
        "Members",
        *[F.col(f"_c_{c}").alias(_CENTROID_NAMES[c]) for c in Z_FEATURES],
        "ClusterScore",
    )
    return Clustering(assignments, centroids, runs, chosen)


def fixed_group_labels(z: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Score, number and name an already given grouping (for example the quadrants)."""
    members = z.join(groups.select("Driver", group_col), "Driver", "inner")
    return name_groups(members, group_col).select(
        F.col(group_col).alias("GroupName"), "Members", "ClusterScore", "ClusterId", "ClusterLabel"
    )
