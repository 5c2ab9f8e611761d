"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(*columns: Column) -> Column:
    """64-bit hash that tells apart rows which share an id but differ in content."""
    return F.xxhash64(*columns)


def merged_before(values: Column, merge: Callable[[Column, Column], Column], start: Column, part: int = 256) -> Column:
    """For each element of an array column: all earlier ones merged, beginning with ``start``.

    ``merge`` must be associative. Appending to one array for every element
    would take time with the square of its length, so results are collected in
    parts and each part begins with what the parts before it come to.
    """
    def bind(value: Column, use: Callable[[Column], Column]) -> Column:
        return F.transform(F.array(value), use)[0]

    def inside(own: Column, before: Column) -> Column:
        state = F.struct(before.alias("merged"), F.slice(F.array(start), 1, 0).alias("done"))
        return F.aggregate(
            own, state,
            lambda s, v: F.struct(merge(s["merged"], v).alias("merged"), F.array_append(s["done"], s["merged"]).alias("done")),
            lambda s: s["done"],
        )

    def cut(all_values: Column) -> Column:
        last = F.floor(F.greatest(F.size(all_values) - 1, F.lit(0)) / part).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_values, i * part + 1, F.lit(part)))

    # Binding a value to a name keeps it from being computed again for every element.
    return bind(values, lambda all_values: bind(cut(all_values), lambda own: bind(
        F.transform(own, lambda one: F.aggregate(one, start, merge)),
        lambda totals: F.flatten(F.transform(own, lambda one, i: inside(one, F.aggregate(F.slice(totals, 1, i), start, merge)))),
    )))


def running_total(
    df: DataFrame,
    value: str,
    bucket: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "before",
) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``keys``.

    Rows are ordered by ``bucket`` and then by ``order``. Only one bucket is
    ever in one task: buckets are summed first, the few sums give every bucket
    its start, and rows are then counted within their bucket. ``df`` is read
    twice, so it should be a stored table.
    """
    where = [*keys, bucket]
    totals = df.groupBy(*where).agg(F.sum(value).alias("__total"))
    # A constant key keeps one window partition per key without a global window warning.
    ahead = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(c).alias(f"__{c}") for c in where],
        F.coalesce(F.sum("__total").over(ahead), F.lit(0)).alias("__start"),
    )
    match = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in where]
    inside = Window.partitionBy(*where).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, match)
        .withColumn(name, F.col("__start") + F.col("__inside"))
        .drop("__inside", "__start", *[f"__{c}" for c in where])
    )


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links a[i]-b[i]: the smallest node that each can reach."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, label):
            break
        label = new
    return label
