"""The current version of every lap, and what it tells about races: running order and tyre strategy.

The feed replays laps and sends them again when they change. Here each lap is
kept once, in its latest version, with its times as native durations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import duration_interval, integral, interval_seconds
from pitwall.functions.joins import stored_small
from pitwall.operators.ingest import RACE, championship_schedule

LAP_KEY = ["Season", "RoundNumber", "SessionName", "Driver", "LapNumber"]
RACE_DRIVER = ["Season", "RoundNumber", "RaceName", "Driver"]
TIMES = {"LapTime": "LapTimeSec", "Sector1Time": "Sector1Sec", "Sector2Time": "Sector2Sec", "Sector3Time": "Sector3Sec"}
#: In the order in which versions that landed at the same moment are compared.
VERSION_COLUMNS = [
    "Team", *TIMES, "Compound", "TyreLife", "Stint", "Position", "TrackStatus", "IsAccurate", "LapStartDate"
]


def laps_without_number(feed: DataFrame) -> DataFrame:
    """Feed rows that belong to no lap, unchanged."""
    return feed.where(integral("LapNumber").isNull())


def _typed_laps(feed: DataFrame) -> DataFrame:
    """Feed rows that belong to a lap, with native durations and whole numbers.

    All rows of a lap come to one task here, still narrow: the steps that
    compare its versions need no further shuffle.
    """
    typed = {name: duration_interval(name) for name in TIMES}
    typed |= {name: integral(name) for name in ("LapNumber", "TyreLife", "Stint", "Position")}
    return feed.withColumns(typed).where(F.col("LapNumber").isNotNull()).repartition(*LAP_KEY)


def _null_last(name: str, value: Column) -> Column:
    return F.struct(value.isNull().alias("missing"), value.alias("value")).alias(name)


def current_laps(feed: DataFrame) -> DataFrame:
    """One row per lap: its row with the latest ``ReceivedAt``, whole, and how often it was delivered.

    Of versions that landed at the same moment the smallest stays, compared
    column by column with NULL last, so the order of the rows does not matter.
    """
    version = F.struct(
        _null_last("newest", -F.unix_micros("ReceivedAt")),
        *[_null_last(c, F.col(c)) for c in VERSION_COLUMNS],
        F.col("ReceivedAt"),
    )
    return (
        _typed_laps(feed).groupBy(*LAP_KEY)
        .agg(F.min(version).alias("v"), F.count(F.lit(1)).alias("Deliveries"))
        .select(*LAP_KEY, *[F.col(f"v.{c}.value").alias(c) for c in VERSION_COLUMNS], "v.ReceivedAt", "Deliveries")
    )


def lap_history(feed: DataFrame) -> DataFrame:
    """Every version of every lap with the time for which it was the current one.

    A version is what landed at one moment, chosen among rows of that moment as
    in :func:`current_laps`. ``Changed`` tells versions that differ from the one
    before from mere repeats. Each lap's versions are put in order on their own.
    """
    one = F.min(F.struct(*[_null_last(c, F.col(c)) for c in VERSION_COLUMNS])).alias("v")
    versions = _typed_laps(feed).groupBy(*LAP_KEY, F.col("ReceivedAt").alias("ValidFrom")).agg(one)
    order = Window.partitionBy(*LAP_KEY).orderBy("ValidFrom")
    number = F.row_number().over(order)
    return versions.select(
        *LAP_KEY, number.cast("int").alias("Version"), *[F.col(f"v.{c}.value").alias(c) for c in VERSION_COLUMNS], "ValidFrom",
        F.lead("ValidFrom").over(order).alias("ValidTo"),
        F.when(number > 1, ~F.lag("v").over(order).eqNullSafe(F.col("v"))).alias("Changed"),
    )


def laps_at(history: DataFrame, moment: Column) -> DataFrame:
    """The lap table as it stood at ``moment``, from a lap history."""
    valid = (F.col("ValidFrom") <= moment) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > moment))
    return history.where(valid).select(*LAP_KEY, *[c for c in history.columns if c in (*VERSION_COLUMNS, *TIMES.values())], F.col("ValidFrom").alias("ReceivedAt"))


def times_in_seconds(laps: DataFrame) -> DataFrame:
    """The native durations of current laps as seconds."""
    return laps.select(*[interval_seconds(c).alias(TIMES[c]) if c in TIMES else F.col(c) for c in laps.columns])


def championship_race_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current laps of championship races, with the event's name as RaceName."""
    races = championship_schedule(calendar).groupBy("Season", "RoundNumber").agg(F.min("EventName").alias("RaceName"))
    return laps.where(F.col("SessionName") == RACE).join(stored_small(races), ["Season", "RoundNumber"])


def race_lap_chart(race_laps: DataFrame) -> DataFrame:
    """Running order and time gaps among the drivers who start the same lap of the same race.

    Each lap of each race is a window of its own, read in order of start time.
    """
    start = F.unix_micros("LapStartDate")
    order = Window.partitionBy("Season", "RoundNumber", "LapNumber").orderBy(start)
    earlier = order.rangeBetween(Window.unboundedPreceding, -1)
    return race_laps.where(F.col("LapStartDate").isNotNull()).select(
        "Season", "RoundNumber", "RaceName", "LapNumber", "Driver",
        F.rank().over(order).alias("RunningOrder"),
        ((start - F.min(start).over(order)) / 1e6).alias("GapToLeaderSec"),
        ((start - F.max(start).over(earlier)) / 1e6).alias("GapAheadSec"),
    )


def race_stints(race_laps: DataFrame) -> DataFrame:
    """One row per driver, race and stint: its compound and its number of laps (``Laps``).

    A stint's compound is the most frequent one of its laps in upper case, ties
    to the first by name; NULL if none is known.
    """
    compound = F.when(F.col("Compound").isNotNull(), F.struct((-F.col("n")).alias("n"), "Compound"))
    return (
        race_laps.where(F.col("Stint").isNotNull())
        .groupBy(*RACE_DRIVER, "Stint", F.upper("Compound").alias("Compound"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*RACE_DRIVER, "Stint")
        .agg(F.min(compound)["Compound"].alias("Compound"), F.sum("n").alias("Laps"))
    )


def race_tyre_strategy(race_laps: DataFrame) -> DataFrame:
    """Compounds that each driver ran in each race, in order of :func:`race_stints`, and for how many laps."""
    in_order = F.sort_array(F.collect_list(F.struct("Stint", "Compound", "Laps")))
    return race_stints(race_laps).groupBy(*RACE_DRIVER).agg(in_order.alias("s")).select(
        *RACE_DRIVER, F.size("s").cast("bigint").alias("Stints"),
        F.col("s.Compound").alias("Compounds"), F.col("s.Laps").alias("StintLaps"),
    )
