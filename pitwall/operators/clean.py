"""Clean job: parse, validate, count laps within stints, normalise, type tracks.

Validation pools every circuit of a season's session type, so its cutoff is a
grouped exact quantile over a handful of huge groups; it is computed with the
distributed order statistics in :mod:`pitwall.functions.order_stats` and
broadcast back. Session baselines are grouped minima broadcast back. The only
shuffle of lap rows is the stint counter, partitioned by driver and stint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions import duration_seconds, exact_quantile, integral
from pitwall.functions.joins import stored_small
from pitwall.operators.ingest import RACE, championship_schedule
from pitwall.session import materialize

CUTOFF_QUANTILE = 0.99
APPROX_ACCURACY = 10_000
MIXED = "Mixed"
VALIDATION_KEY = ["Season", "Session"]
SESSION_KEY = ["Season", "RaceName", "Session"]
STINT_KEY = ["Season", "RaceName", "Session", "Driver", "Stint"]
# Fields that order laps sharing a lap number and lap time within a stint.
STINT_TIE_BREAK = ["Sector1Sec", "Sector2Sec", "Sector3Sec", "Team", "Compound", "Position", "TrackStatus"]

_TIME_COLUMNS = {
    "LapTimeSec": "LapTime",
    "Sector1Sec": "Sector1Time",
    "Sector2Sec": "Sector2Time",
    "Sector3Sec": "Sector3Time",
}


def with_seconds(raw: DataFrame, sectors: bool = True) -> DataFrame:
    """Add LapTimeSec (and the three sector seconds) parsed from the duration texts, unless ``raw`` has it already."""
    cols = _TIME_COLUMNS if sectors else {"LapTimeSec": "LapTime"}
    return raw.withColumns({out: duration_seconds(src) for out, src in cols.items() if out not in raw.columns})


def lap_seconds(feed: DataFrame) -> DataFrame:
    """Every delivered lap with its lap and sector times in seconds."""
    return with_seconds(feed).select(
        "Season",
        "RoundNumber",
        "SessionName",
        "Driver",
        integral("LapNumber").alias("LapNumber"),
        *_TIME_COLUMNS,
    )


def accurate_timed(raw_sec: DataFrame) -> DataFrame:
    """Raw laps flagged accurate (NULL counts as not) with a parsed lap time."""
    accurate = F.coalesce(F.col("IsAccurate"), F.lit(False))
    return raw_sec.where(accurate & F.col("LapTimeSec").isNotNull())


def stored_accurate(raw_sec: DataFrame) -> DataFrame:
    """:func:`accurate_timed` laps for the clean table, stored once with their times in seconds only.

    Cutoffs, session minima and stints each read these laps; reading and
    converting the duration texts would take most of each step's time.
    """
    unused = [*_TIME_COLUMNS.values(), "IsAccurate", "Location", "Country"]
    return materialize(accurate_timed(raw_sec).drop(*unused), "accurate")


def outlier_cutoffs(accurate: DataFrame, q: float = CUTOFF_QUANTILE) -> DataFrame:
    """Exact ``q`` quantile of lap seconds per Season and Session, with its row count."""
    return exact_quantile(
        accurate, "LapTimeSec", q, "CutoffSec", VALIDATION_KEY, count_alias="Rows", store=True
    ).select("Season", "Session", "Rows", "CutoffSec")


def approx_outlier_cutoffs(
    accurate: DataFrame, q: float = CUTOFF_QUANTILE, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Approximate ``q`` quantile per Season and Session (rank error about 1/accuracy)."""
    return accurate.groupBy(*VALIDATION_KEY).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.percentile_approx("LapTimeSec", q, accuracy).alias("CutoffSec"),
    )


def below_cutoff(accurate: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Laps strictly faster than their Season and Session cutoff.

    Cutoffs hold one row per season and session type of the championship
    schedule, a bound fixed by the calendar, so they are computed once and
    broadcast.
    """
    return (
        accurate.join(stored_small(cutoffs.select(*VALIDATION_KEY, "CutoffSec")), VALIDATION_KEY)
        .where(F.col("LapTimeSec") < F.col("CutoffSec"))
        .drop("CutoffSec")
    )


def validate(raw_sec: DataFrame, q: float = CUTOFF_QUANTILE, approximate: bool = False) -> DataFrame:
    """Accurate, timed laps strictly below their season and session type's cutoff."""
    accurate = accurate_timed(raw_sec)
    cutoffs = approx_outlier_cutoffs(accurate, q) if approximate else outlier_cutoffs(accurate, q)
    return below_cutoff(accurate, cutoffs)


def with_lap_in_stint(validated: DataFrame) -> DataFrame:
    """LapInStint: 1-based position of a race lap among surviving laps of its stint.

    Ordered by LapNumber (NULL last); rows sharing a lap number are ordered by
    their lap time and then their other fields, so reruns number them alike.
    Qualifying laps and laps without a stint get NULL. Each window partition
    is one driver's stint, so no partition grows with the field or the session.
    """
    keys = ["LapNumber", "LapTimeSec"] + [c for c in STINT_TIE_BREAK if c in validated.columns]
    order = Window.partitionBy(*STINT_KEY).orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    counted = (F.col("Session") == RACE) & F.col("Stint").isNotNull()
    return validated.withColumn(
        "LapInStint", F.when(counted, F.row_number().over(order)).cast("int")
    )


def session_fastest(validated: DataFrame) -> DataFrame:
    """Fastest validated lap, lap count and distinct drivers of every session."""
    return validated.groupBy(*SESSION_KEY).agg(
        F.min("LapTimeSec").alias("SessionFastestLap"),
        F.count(F.lit(1)).alias("Laps"),
        F.countDistinct("Driver").alias("Drivers"),
    )


def with_normalized_pace(laps: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Attach SessionFastestLap and NormalizedPace = LapTimeSec / SessionFastestLap.

    The session minimum is taken over ``baseline`` (default ``laps``): the
    validated laps before any later per-row columns are derived. Minima hold
    one row per championship session, a bound fixed by the calendar, so they
    are computed once and broadcast.
    """
    source = laps if baseline is None else baseline
    fastest = stored_small(
        source.groupBy(*SESSION_KEY).agg(F.min("LapTimeSec").alias("SessionFastestLap"))
    )
    return laps.join(fastest, SESSION_KEY, "inner").withColumn(
        "NormalizedPace", F.try_divide(F.col("LapTimeSec"), F.col("SessionFastestLap"))
    )


def event_track_types(calendar: DataFrame, track_types: DataFrame) -> DataFrame:
    """Track type of every championship event by exact name, else Mixed."""
    return (
        championship_schedule(calendar)
        .join(stored_small(track_types), "EventName", "left")
        .select(
            "Season",
            "RoundNumber",
            "EventName",
            F.coalesce(F.col("TrackType"), F.lit(MIXED)).alias("TrackType"),
        )
    )


def with_track_type(laps: DataFrame, track_types: DataFrame, circuit_col: str = "Circuit") -> DataFrame:
    """Attach TrackType by exact match of ``circuit_col`` on the track list, else Mixed."""
    tt = stored_small(
        track_types.select(F.col("EventName").alias("_circuit"), F.col("TrackType").alias("_tt"))
    )
    return (
        laps.join(tt, F.col(circuit_col) == F.col("_circuit"), "left")
        .withColumn("TrackType", F.coalesce(F.col("_tt"), F.lit(MIXED)))
        .drop("_circuit", "_tt")
    )


def clean_laps(
    raw: DataFrame,
    track_types: DataFrame,
    q: float = CUTOFF_QUANTILE,
    approximate: bool = False,
) -> DataFrame:
    """The 18-column clean lap table from raw race and qualifying laps."""
    accurate = stored_accurate(with_seconds(raw))
    validated = below_cutoff(accurate, approx_outlier_cutoffs(accurate, q) if approximate else outlier_cutoffs(accurate, q))
    laps = with_normalized_pace(with_lap_in_stint(validated), baseline=validated)
    return with_track_type(laps, track_types).select(*schemas.names(schemas.CLEAN_LAPS))


def validation_audit(
    raw: DataFrame, q: float = CUTOFF_QUANTILE, validated: DataFrame | None = None
) -> DataFrame:
    """Raw rows in, validated rows out and rows removed, per Season and Session.

    ``validated`` may pass the validated laps a job already has, so their
    cutoffs are not computed a second time; by default ``raw`` is validated here.
    """
    raw_sec = with_seconds(raw, sectors=False)
    rows_in = raw_sec.groupBy(*VALIDATION_KEY).agg(F.count(F.lit(1)).alias("RowsIn"))
    kept = validate(raw_sec, q) if validated is None else validated
    rows_out = kept.groupBy(*VALIDATION_KEY).agg(F.count(F.lit(1)).alias("RowsOut"))
    return (
        rows_in.join(rows_out, VALIDATION_KEY, "left")
        .select(
            *VALIDATION_KEY,
            "RowsIn",
            F.coalesce(F.col("RowsOut"), F.lit(0).cast("bigint")).alias("RowsOut"),
        )
        .withColumn("RowsRemoved", F.col("RowsIn") - F.col("RowsOut"))
    )
