"""Distributed ranks and exact quantiles.

Spark's ``rank()`` over a window with no partition key, and exact
``percentile``/``median`` over a few huge groups, both funnel a whole group
through one task. These helpers keep the work spread out:

1. Rows are reduced to distinct ``(group, value)`` pairs with their counts
   (map-side combined, so a value repeated by a third of the rows is one row).
2. Each group's distinct values are cut into value ranges at approximate
   quantiles. The cut points (``buckets - 1`` numbers per group) are stored
   once, so every later step assigns rows to ranges by the same rule.
3. Per-range totals (bounded: groups x buckets rows) give each range its
   offset; inside a range a running sum gives the exact count of smaller
   values. Ranges are windowed in parallel, each holding about
   ``1 / buckets`` of a group.

Cut points and totals are joined as stored tables, so Spark broadcasts them
only while their files are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.numeric import COMPARE_DECIMALS
from pitwall.session import configured_root, materialize

DEFAULT_BUCKETS = 32
# Constant key standing in for "no grouping".
_ALL = "_all"


def count_below(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``_below``, the rows of the same group with a strictly smaller value, and ``_total``, all its rows.

    ``counts`` holds one row per distinct (group, value) with its row count.
    """
    g = list(group_cols)
    fracs = [i / buckets for i in range(1, max(buckets, 2))]
    cuts = materialize(
        counts.groupBy(*g).agg(F.percentile_approx(F.col(value_col).cast("double"), fracs, 10_000).alias("_cuts")),
        "cut_points",
    )
    v = F.col(value_col)
    ranged = (
        counts.join(cuts, g, "inner")
        .withColumn("_b", F.size(F.filter(F.array_distinct("_cuts"), lambda x: x < v)))
        .drop("_cuts")
    )
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, range).
    offsets = materialize(
        ranged.groupBy(*g, "_b").agg(F.sum(count_col).alias("_bt")).select(
            *g,
            "_b",
            F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
            F.sum("_bt").over(Window.partitionBy(*g)).alias("_total"),
        ),
        "cut_points",
    )
    inside = (
        Window.partitionBy(*g, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.join(offsets, [*g, "_b"], "inner")
        .withColumn("_below", F.col("_off") + F.coalesce(F.sum(count_col).over(inside), F.lit(0)))
        .drop("_b", "_off")
    )


def rank_by(
    df: DataFrame,
    value: str | Column,
    out_col: str,
    group_cols: Sequence[str] = (),
    decimals: int | None = COMPARE_DECIMALS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Ascending rank: 1 + rows of the same group with a strictly lower value.

    Ties share the lowest rank and leave gaps (1, 1, 3); a NULL value gets a
    NULL rank and is not counted. Values are snapped to ``decimals`` first.
    """
    g = list(group_cols) or [_ALL]
    v = F.col(value) if isinstance(value, str) else value
    if decimals is not None:
        v = F.round(v, decimals)
    keyed = df.withColumn("_rv", v)
    if not group_cols:
        keyed = keyed.withColumn(_ALL, F.lit(0))
    # Both sides of the join below must see the same value: a mean computed
    # twice can differ in its last digits.
    keyed = materialize(keyed, "ranked")
    counts = (
        keyed.where(F.col("_rv").isNotNull())
        .groupBy(*g, "_rv")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranks = count_below(counts, g, "_rv", "_n", buckets).select(
        *g, "_rv", (F.col("_below") + 1).cast("int").alias(out_col)
    )
    return keyed.join(ranks, [*g, "_rv"], "left").drop("_rv", _ALL)


def exact_quantile(
    df: DataFrame,
    value_col: str,
    q: float,
    out_col: str,
    group_cols: Sequence[str] = (),
    count_alias: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    store: bool = False,
) -> DataFrame:
    """Exact ``q`` quantile with linear interpolation, one row per group.

    Sorting the n non-null values as x0..x(n-1) and letting h = q * (n - 1),
    the result is x(floor h) + (h - floor h) * (x(floor h + 1) - x(floor h)).
    Groups with no non-null value are absent. With ``count_alias`` the number
    of non-null values is returned too.

    The distinct-value counts are read twice (cut points, then the counting
    pass). With ``store`` and a shared folder configured they are written
    once below it, so a large input is scanned once; their size is bounded by
    the distinct values, not the rows.
    """
    g = list(group_cols) or [_ALL]
    if not group_cols:
        df = df.withColumn(_ALL, F.lit(0))
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    if store and configured_root(counts.sparkSession) is not None:
        counts = materialize(counts, "value_counts")
    below = count_below(counts, g, value_col, "_n", buckets)
    h = F.lit(q) * (F.col("_total") - 1)
    k0 = F.floor(h)
    k1 = F.least(k0 + 1, F.col("_total") - 1)
    lo, hi = F.col("_below"), F.col("_below") + F.col("_n")
    x = F.col(value_col)
    picked = below.groupBy(*g, "_total").agg(
        F.max(F.when((lo <= k0) & (k0 < hi), x)).alias("_x0"),
        F.max(F.when((lo <= k1) & (k1 < hi), x)).alias("_x1"),
    )
    frac = h - F.floor(h)
    value = F.when(
        F.col("_x0") == F.col("_x1"), F.col("_x0")
    ).otherwise(F.col("_x0") + frac * (F.col("_x1") - F.col("_x0")))
    cols = [*group_cols, value.alias(out_col)]
    if count_alias:
        cols.append(F.col("_total").alias(count_alias))
    return picked.select(*cols)
