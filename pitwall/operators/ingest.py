"""Fetch jobs: championship schedule, quick laps and the raw lap tables.

A session's quick-lap baseline is its fastest lap over every delivered row.
Rather than a window over each session (which would put a whole session, the
endurance race included, on one task), the minimum is a grouped aggregate with
map-side combining, broadcast back to the laps. Its size is bounded by the
number of sessions, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions import duration_seconds, integral
from pitwall.functions.joins import stored_small

RACE = "Race"
QUALIFYING = "Qualifying"
SESSION_TYPES = (RACE, QUALIFYING)
QUICK_RATIO = 1.07
SESSION_KEY = ("Season", "RoundNumber", "SessionName")


def championship_schedule(calendar: DataFrame) -> DataFrame:
    """Calendar rows of championship rounds (round 0, testing, excluded)."""
    return calendar.where(F.col("RoundNumber") > 0).select(
        "Season", "RoundNumber", "EventName", "Location", "Country"
    )


def quick_laps(feed: DataFrame, ratio: float = QUICK_RATIO) -> DataFrame:
    """Laps strictly under ``ratio`` times their session's fastest, every session.

    The baseline uses all rows of the session, inaccurate ones included.
    """
    timed = feed.select(
        *SESSION_KEY,
        "Driver",
        integral("LapNumber").alias("LapNumber"),
        duration_seconds("LapTime").alias("LapTimeSec"),
    )
    best = stored_small(
        timed.groupBy(*SESSION_KEY).agg(F.min("LapTimeSec").alias("SessionBestSec"))
    )
    return (
        timed.join(best, list(SESSION_KEY), "inner")
        .where(
            F.col("LapTimeSec").isNotNull()
            & (F.col("LapTimeSec") < F.lit(ratio) * F.col("SessionBestSec"))
        )
        .select(*SESSION_KEY, "Driver", "LapNumber", "LapTimeSec", "SessionBestSec")
    )


def fetch_laps(
    feed: DataFrame,
    calendar: DataFrame,
    sessions: Sequence[str] = SESSION_TYPES,
    ratio: float = QUICK_RATIO,
    seconds: bool = False,
) -> DataFrame:
    """Raw lap table: championship laps of ``sessions``, quick laps only, tagged.

    One output row per kept feed row; repeated rows stay. RaceName and Circuit
    both carry the event name; Location and Country come from the calendar.
    With ``seconds`` the lap times that quick laps are found by stay as LapTimeSec.
    """
    laps = fetch_numbered_laps(feed, calendar, sessions, ratio, seconds)
    return laps.drop("RoundNumber")


def fetch_numbered_laps(
    feed: DataFrame, calendar: DataFrame, sessions: Sequence[str] = SESSION_TYPES, ratio: float = QUICK_RATIO, seconds: bool = False
) -> DataFrame:
    """The raw lap table with the number of each lap's round."""
    schedule = stored_small(championship_schedule(calendar))
    laps = (
        feed.where(F.col("SessionName").isin(*sessions))
        .join(schedule, ["Season", "RoundNumber"], "inner")
        .withColumn("_sec", duration_seconds("LapTime"))
    )
    # One row per championship session: bounded by the calendar.
    best = stored_small(laps.groupBy(*SESSION_KEY).agg(F.min("_sec").alias("_best")))
    kept = laps.join(best, list(SESSION_KEY), "inner").where(
        F.col("_sec").isNotNull() & (F.col("_sec") < F.lit(ratio) * F.col("_best"))
    )
    return kept.select(
        "Driver",
        "Team",
        integral("LapNumber").alias("LapNumber"),
        "LapTime",
        "Sector1Time",
        "Sector2Time",
        "Sector3Time",
        "Compound",
        integral("Stint").alias("Stint"),
        integral("Position").alias("Position"),
        "TrackStatus",
        "IsAccurate",
        "Season",
        F.col("EventName").alias("RaceName"),
        F.col("EventName").alias("Circuit"),
        "Location",
        "Country",
        F.col("SessionName").alias("Session"),
        "RoundNumber",
        *([F.col("_sec").alias("LapTimeSec")] if seconds else []),
    )


def missing_sessions(
    feed: DataFrame, calendar: DataFrame, sessions: Sequence[str] = SESSION_TYPES
) -> DataFrame:
    """Championship sessions the feed never delivered a single row for."""
    schedule = championship_schedule(calendar).select("Season", "RoundNumber", "EventName")
    expected = schedule.withColumn(
        "Session", F.explode(F.array(*[F.lit(s) for s in sessions]))
    )
    delivered = (
        feed.where(F.col("SessionName").isin(*sessions))
        .select("Season", "RoundNumber", F.col("SessionName").alias("Session"))
        .distinct()
    )
    return expected.join(delivered, ["Season", "RoundNumber", "Session"], "left_anti").select(
        "Season", "RoundNumber", "EventName", "Session"
    )


def default_session(calendar: DataFrame) -> tuple[int | None, str | None]:
    """The latest season in the calendar and the event of its round 1."""
    latest = calendar.agg(F.max("Season").alias("s")).collect()[0]["s"]
    if latest is None:
        return None, None
    first = (
        calendar.where((F.col("Season") == latest) & (F.col("RoundNumber") == 1))
        .select("EventName")
        .limit(1)
        .collect()
    )
    return latest, (first[0]["EventName"] if first else None)


def single_session_laps(
    feed: DataFrame,
    calendar: DataFrame,
    season: int | None = None,
    event: str | None = None,
    session: str = RACE,
) -> DataFrame:
    """Every delivered lap of one session of one event, unfiltered.

    The event is matched by its exact name within the season.
    """
    if season is None or event is None:
        d_season, d_event = default_session(calendar)
        season = d_season if season is None else season
        event = d_event if event is None else event
    rounds = calendar.where(
        (F.col("Season") == F.lit(season)) & (F.col("EventName") == F.lit(event))
    ).select("Season", "RoundNumber")
    laps = feed.where(
        (F.col("Season") == F.lit(season)) & (F.col("SessionName") == F.lit(session))
    ).join(stored_small(rounds), ["Season", "RoundNumber"], "left_semi")
    return laps.select(
        "Driver",
        "Team",
        integral("LapNumber").alias("LapNumber"),
        "LapTime",
        "Sector1Time",
        "Sector2Time",
        "Sector3Time",
        "Compound",
        integral("Stint").alias("Stint"),
        integral("Position").alias("Position"),
        "TrackStatus",
        "IsAccurate",
    )


RAW_COLUMNS = schemas.names(schemas.RAW_LAPS)
