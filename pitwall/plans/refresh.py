"""Partition-wise refresh of the stored raw and clean lap tables.

Quick-lap baselines, validation cutoffs, stint counters and session minima
all live inside one (Season, session type) slice of the data, so a slice can
be recomputed from its own feed rows alone. When late or re-sent rows land,
only the slices they touch are recomputed from every feed row of the slice
and written over the old ones whole; other slices stay as
stored. Rerunning a refresh with the same feed rows rewrites the same slices
with the same rows, so it is idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import clean as C
from pitwall.operators import ingest as I
from pitwall.plans.season import read_clean_table
from pitwall.session import large_writes, many_partitions
from pitwall.sources import files as io

PARTITION_COLUMNS = ("Season", "Session")
#: Files that a task may keep open while it writes a partitioned table.
OPEN_FILES = 64


def touched_slices(feed_rows: DataFrame) -> list[tuple[int, str]]:
    """(Season, session type) slices that ``feed_rows`` fall in; bounded by the calendar."""
    rows = (
        feed_rows.where(F.col("SessionName").isin(*I.SESSION_TYPES))
        .select("Season", "SessionName")
        .distinct()
        .collect()
    )
    return sorted((r["Season"], r["SessionName"]) for r in rows if r["Season"] is not None)


def slice_filter(slices: Iterable[tuple[int, str]], session_col: str = "SessionName"):
    cond = F.lit(False)
    for season, session in slices:
        cond = cond | ((F.col("Season") == F.lit(season)) & (F.col(session_col) == F.lit(session)))
    return cond


def clean_slices(
    feed: DataFrame,
    calendar: DataFrame,
    track_types: DataFrame,
    slices: list[tuple[int, str]],
) -> DataFrame:
    """Clean laps of the given slices, recomputed from every feed row of those slices."""
    rows = feed.where(slice_filter(slices))
    raw = I.fetch_laps(rows, calendar, seconds=True)
    return C.clean_laps(raw, track_types)


def raw_slices(feed: DataFrame, calendar: DataFrame, slices: list[tuple[int, str]]) -> DataFrame:
    """Raw laps of the given slices, recomputed from every feed row of those slices."""
    return I.fetch_laps(feed.where(slice_filter(slices)), calendar)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write partitioned tables with one open file per partition, instead of holding and sorting their rows.

    For tables of few partitions. With more than ``OPEN_FILES`` in a task Spark sorts the remaining rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replace_slices(df: DataFrame, path: str, slices: Iterable[tuple[int, str]]) -> None:
    """Overwrite the stored partitions of ``slices`` with their rows in ``df``, or with none.

    All slices are written in one pass, which counts the rows of each; those
    without rows are then emptied. Slices not named must have no rows in ``df``.
    """
    slices, written = list(slices), Observation()
    counts = [F.count_if(slice_filter([s], "Session")).alias(f"rows_{i}") for i, s in enumerate(slices)]
    writer = df.observe(written, *counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with unsorted_partitions(df.sparkSession), large_writes(df.sparkSession), many_partitions(df.sparkSession):
        writer.partitionBy(*PARTITION_COLUMNS).parquet(path)
    rows = written.get
    nothing = df.sparkSession.createDataFrame([], df.drop(*PARTITION_COLUMNS).schema)
    for i, (season, session) in enumerate(slices):
        if not rows.get(f"rows_{i}"):
            nothing.write.mode("overwrite").parquet(f"{path}/Season={season}/Session={session}")


def refresh_clean_table(
    spark: SparkSession,
    feed: DataFrame,
    new_rows: DataFrame,
    calendar: DataFrame,
    track_types: DataFrame,
    path: str,
) -> list[tuple[int, str]]:
    """Recompute and replace the clean-table slices touched by ``new_rows``.

    ``feed`` must already contain ``new_rows``. Returns the replaced slices.
    """
    slices = touched_slices(new_rows)
    if slices:
        replace_slices(clean_slices(feed, calendar, track_types, slices), path, slices)
    return slices


def split_landed(feed: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split a feed into rows landed before ``cutoff`` (UTC) and rows landed at or after it."""
    text = cutoff.strip().replace(" ", "T", 1)
    if not re.search(r"(Z|[+-]\d{2}:?\d{2})$", text[10:]):
        text += "Z"
    ts = F.lit(text).cast("timestamp")
    return feed.where(F.col("ReceivedAt") < ts), feed.where(F.col("ReceivedAt") >= ts)


def session_upsert(
    spark: SparkSession,
    feed: DataFrame,
    calendar: DataFrame,
    track_types: DataFrame,
    path: str,
    cutoff: str = "2031-06-01 00:00:00",
) -> DataFrame:
    """Store clean laps from rows landed before ``cutoff``, then refresh with the later rows.

    Returns the stored table after the refresh.
    """
    early, late = split_landed(feed, cutoff)
    first = C.clean_laps(I.fetch_laps(early, calendar, seconds=True), track_types)
    io.write_parquet(first, path, partition_by=PARTITION_COLUMNS)
    refresh_clean_table(spark, feed, late, calendar, track_types, path)
    return read_clean_table(spark, path)

