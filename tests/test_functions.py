"""Column helpers and distributed order statistics, on small hand-made inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pitwall.functions import best_label, duration_seconds, exact_quantile, rank_by, round6


def test_duration_texts(spark):
    texts = [
        ("0 days 00:01:37.284000", 97.284),
        ("0 days 00:01:30", 90.0),
        ("00:01:37.284000", 97.284),
        ("2 days 00:00:01.5", 2 * 86400 + 1.5),
        ("NaT", None),
        ("", None),
        ("1:37.284", None),
        (" 0 days 00:01:30", None),
        ("0 days 00:01:30 ", None),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "t string, want double")
    got = df.select("want", duration_seconds("t").alias("s")).collect()
    for row in got:
        if row.want is None:
            assert row.s is None
        else:
            assert row.s == row.want


def test_sectors_sum_to_lap_within_a_millisecond(spark, small_folder):
    from pitwall.operators.clean import lap_seconds
    from pitwall.sources import load_tables

    laps = lap_seconds(load_tables(spark, small_folder).feed)
    bad = laps.where(
        F.col("LapTimeSec").isNotNull()
        & F.col("Sector1Sec").isNotNull()
        & F.col("Sector2Sec").isNotNull()
        & F.col("Sector3Sec").isNotNull()
        & (F.abs(F.col("Sector1Sec") + F.col("Sector2Sec") + F.col("Sector3Sec") - F.col("LapTimeSec")) > 0.0011)
    ).count()
    assert bad == 0


def test_round6_halves_to_even_on_the_product(spark):
    df = spark.createDataFrame([(0.0000025,), (1.0000005,), (-0.0000001,), (None,)], "x double")
    got = [r[0] for r in df.select(round6("x")).collect()]
    assert got[0] == 0.000002
    assert got[1] == 1.000001
    assert got[2] == 0.0 and math.copysign(1.0, got[2]) == 1.0
    assert got[3] is None


def test_rank_ties_share_lowest_and_nulls_stay_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0), ("d", None)], "k string, v double")
    got = {r.k: r.r for r in rank_by(df, "v", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": None}


def test_rank_snaps_to_ten_decimals(spark):
    df = spark.createDataFrame([("a", 0.1 + 0.2), ("b", 0.3), ("c", 0.30000001)], "k string, v double")
    got = {r.k: r.r for r in rank_by(df, "v", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_grouped_rank_matches_window_rank_on_many_values(spark):
    # Invented values: 3 groups, one of them holding most rows, with repeats.
    rows = [(g, float((i * 7919) % 503)) for g, n in (("hot", 3000), ("b", 40), ("c", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v double")
    ours = rank_by(df, "v", "r", ["g"], buckets=8)
    from pyspark.sql import Window

    want = df.withColumn("w", F.rank().over(Window.partitionBy("g").orderBy("v")))
    diff = ours.join(want, ["g", "v"]).where(F.col("r") != F.col("w")).count()
    assert diff == 0
    assert ours.count() == len(rows)


@pytest.mark.parametrize(
    "values,q,want",
    [
        ([1, 2, 3, 4, 10], 0.99, 9.76),
        ([1, 3], 0.5, 2.0),
        ([5], 0.99, 5.0),
        ([90, 90, 90], 0.99, 90.0),
        ([4, 1, 3, 2], 0.5, 2.5),
    ],
)
def test_exact_quantile_interpolates(spark, values, q, want):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = exact_quantile(df, "v", q, "out", count_alias="n").collect()[0]
    assert math.isclose(got.out, want, rel_tol=1e-12)
    assert got.n == len(values)


def test_grouped_exact_quantile_matches_percentile(spark):
    rows = [(g, float((i * 104729) % 9973) / 7) for g, n in (("x", 5000), ("y", 17)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v double")
    ours = {r.g: r.out for r in exact_quantile(df, "v", 0.99, "out", ["g"], buckets=16).collect()}
    ref = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", 0.99).alias("p")).collect()}
    for g in ref:
        assert math.isclose(ours[g], ref[g], rel_tol=1e-12)


def test_best_label_ties_follow_priority_and_nulls_are_skipped(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (None, 3.0, 2.0), (None, None, None)], "s double, m double, h double")
    pick = best_label([("s", "SOFT"), ("m", "MEDIUM"), ("h", "HARD")])
    assert [r[0] for r in df.select(pick).collect()] == ["SOFT", "HARD", None]


def test_a_duration_followed_by_a_new_line_is_not_a_duration(spark):
    df = spark.createDataFrame([("00:01:30\n",), ("00:01:30.5\n",), ("0 days 00:01:30",)], "t string")
    assert [r[0] for r in df.select(duration_seconds("t")).collect()] == [None, None, 90.0]


def test_durations_keep_every_microsecond(spark):
    texts = [("00:00:00.000001", 1e-06), ("12 days 99:59:59.999999", 12 * 86400 + 99 * 3600 + 3599.999999), ("00:00:07.1", 7.1), ("99999999999999999999 days 00:00:01", None), ("1 days 1 days 00:00:01", None)]
    df = spark.createDataFrame(texts, "t string, want double")
    assert [r.s for r in df.select(duration_seconds("t").alias("s")).collect()] == [want for _, want in texts]
