"""Single-session exploration: quick laps in seconds, a stint counter, a
consistency leaderboard and one driver's lap trace; plus the same leaderboard
for every championship race at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import rank_by
from pitwall.functions.joins import attach_row
from pitwall.operators.clean import with_seconds
from pitwall.operators.ingest import QUICK_RATIO, RACE, single_session_laps


def session_quick_laps(
    feed: DataFrame,
    calendar: DataFrame,
    season: int | None = None,
    event: str | None = None,
    session: str = RACE,
    ratio: float = QUICK_RATIO,
) -> DataFrame:
    """Quick laps of one session in seconds, with LapInStint among the kept laps."""
    laps = with_seconds(single_session_laps(feed, calendar, season, event, session))
    with_best = attach_row(laps, laps.agg(F.min("LapTimeSec").alias("_best")))
    quick = with_best.where(
        F.col("LapTimeSec").isNotNull() & (F.col("LapTimeSec") < F.lit(ratio) * F.col("_best"))
    )
    order = Window.partitionBy("Driver", "Stint").orderBy(F.col("LapNumber").asc_nulls_last())
    return quick.select(
        "Driver",
        "Stint",
        "LapNumber",
        "LapTimeSec",
        "Sector1Sec",
        "Sector2Sec",
        "Sector3Sec",
        F.when(F.col("Stint").isNotNull(), F.row_number().over(order)).cast("int").alias("LapInStint"),
    )


def consistency_leaderboard(quick: DataFrame) -> DataFrame:
    """Sample deviation of each driver's quick-lap seconds, most consistent first."""
    return (
        quick.groupBy("Driver")
        .agg(
            F.stddev_samp("LapTimeSec").alias("LapTimeStdSec"),
            F.count(F.lit(1)).alias("QuickLaps"),
        )
        .orderBy(F.col("LapTimeStdSec").asc_nulls_last(), F.col("Driver").asc())
    )


def busiest_driver(quick: DataFrame) -> str | None:
    """Driver with most quick laps, ties to the first code in code-point order."""
    row = (
        quick.groupBy("Driver")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("Driver").asc())
        .limit(1)
        .collect()
    )
    return row[0]["Driver"] if row else None


def lap_trace(quick: DataFrame, driver: str | None = None) -> DataFrame:
    """One driver's quick laps in lap order (default: the busiest driver)."""
    driver = busiest_driver(quick) if driver is None else driver
    return (
        quick.where(F.col("Driver") == F.lit(driver))
        .select("LapNumber", "LapTimeSec", "Stint", "LapInStint")
        .orderBy(F.col("LapNumber").asc_nulls_last())
    )


def race_consistency_by_event(raw_race: DataFrame) -> DataFrame:
    """Quick-lap consistency of every driver in every race, ranked within the race."""
    per_driver = (
        with_seconds(raw_race, sectors=False)
        .groupBy("Season", "RaceName", "Driver")
        .agg(
            F.stddev_samp("LapTimeSec").alias("LapTimeStdSec"),
            F.count(F.lit(1)).alias("QuickLaps"),
        )
    )
    return rank_by(per_driver, "LapTimeStdSec", "ConsistencyRank", ["Season", "RaceName"]).select(
        "Season", "RaceName", "Driver", "LapTimeStdSec", "QuickLaps", "ConsistencyRank"
    )
