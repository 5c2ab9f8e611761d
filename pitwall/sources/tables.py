"""Scans of the landed tables with declared schemas.

Every scan names its schema, so Parquet footers are only used for pruning and
row-group skipping, never for type inference, and a column that changes type
upstream fails loudly instead of silently re-typing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitwall import schemas


def table_path(folder: str, name: str) -> str:
    """Location of a landed table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The landed timing feed (one row per delivered lap, every session).

    A feed held in a few unsplittable row groups is read by as few tasks;
    ``partitions`` deals its rows out anew for the steps that follow.
    """
    feed = spark.read.schema(schemas.FEED).parquet(path)
    return feed.repartition(partitions) if partitions else feed


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The season calendar; exact copies of an event row collapse to one."""
    return spark.read.schema(schemas.CALENDAR).parquet(path).dropDuplicates(
        ["Season", "RoundNumber"]
    )


def read_track_types(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TRACK_TYPES).parquet(path)


@dataclass(frozen=True)
class LandedTables:
    """The three inputs of the season jobs."""

    feed: DataFrame
    calendar: DataFrame
    track_types: DataFrame


def load_tables(spark: SparkSession, folder: str, feed_partitions: int | None = None) -> LandedTables:
    """Read ``session_laps``, ``race_calendar`` and ``track_types`` from ``folder``."""
    return LandedTables(
        feed=read_feed(spark, table_path(folder, "session_laps"), feed_partitions),
        calendar=read_calendar(spark, table_path(folder, "race_calendar")),
        track_types=read_track_types(spark, table_path(folder, "track_types")),
    )
