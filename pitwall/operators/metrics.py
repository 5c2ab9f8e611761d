"""Driver metrics over base laps: pace, consistency, sessions, tyres, tracks, team gaps.

Every per-driver figure that is a plain aggregate of laps comes out of one
``groupBy`` (:func:`driver_profile`) with conditional aggregates standing in
for the session, compound and track-type pivots, so base laps are shuffled
once for all of them. Team gaps use a second, much smaller aggregate of
(driver, team, track type) cells; degradation a third, per stint. Ranks are
distributed (:func:`pitwall.functions.rank_by`), never a single-task window.

Functions take ``by``: extra grouping keys (for example ``("Season",)``) so the
same metrics can be computed per season; ranks then compare drivers within
each ``by`` group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import best_label, rank_by
from pitwall.functions.joins import attach_row
from pitwall.session import materialize

QUALIFYING = "Qualifying"
RACE = "Race"
BASE_REQUIRED = ["Driver", "Team", "Session", "LapTimeSec", "NormalizedPace", "TrackType"]
# Dry compounds with their column suffixes; best-compound ties go SOFT, MEDIUM, HARD.
COMPOUNDS = [("HARD", "Hard"), ("MEDIUM", "Medium"), ("SOFT", "Soft")]
COMPOUND_TIE_ORDER = ["SOFT", "MEDIUM", "HARD"]
# Track types with their column suffixes; specialist ties go Street, Technical, High-Speed, Mixed.
TRACK_TYPES = [
    ("High-Speed", "HighSpeed"),
    ("Mixed", "Mixed"),
    ("Street", "Street"),
    ("Technical", "Technical"),
]
TRACK_TIE_ORDER = ["Street", "Technical", "High-Speed", "Mixed"]
QUADRANT_FAST, QUADRANT_SLOW = "Fast", "Slow"
QUADRANT_STEADY, QUADRANT_ERRATIC = "Consistent", "Inconsistent"
MIN_STINT_LAPS = 3


def base_laps(clean: DataFrame) -> DataFrame:
    """Clean laps with driver, team, session, times and track type all present."""
    return clean.na.drop(subset=BASE_REQUIRED)


def _count_or_null(cond: Column) -> Column:
    n = F.count(F.when(cond, F.lit(1)))
    return F.when(n > 0, n)


def driver_profile(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All per-driver lap aggregates in one pass over base laps.

    Counts of absent categories are NULL, not 0, like the pivots they replace.
    """
    pace, secs = F.col("NormalizedPace"), F.col("LapTimeSec")
    compound, track, session = F.upper(F.col("Compound")), F.col("TrackType"), F.col("Session")
    aggs = [
        F.avg(pace).alias("AvgNormalizedPace"),
        F.count(F.lit(1)).alias("TotalLaps"),
        F.stddev_samp(secs).alias("ConsistencyStdSec"),
        F.avg(F.when(session == QUALIFYING, pace)).alias("QualiAvgNormalizedPace"),
        F.avg(F.when(session == RACE, pace)).alias("RaceAvgNormalizedPace"),
    ]
    for code, suffix in COMPOUNDS:
        on = compound == code
        aggs += [
            F.avg(F.when(on, pace)).alias(f"AvgNormPace{suffix}"),
            _count_or_null(on).alias(f"{suffix}Laps"),
        ]
    for kind, suffix in TRACK_TYPES:
        on = track == kind
        aggs += [
            F.avg(F.when(on, pace)).alias(f"AvgNormPace{suffix}"),
            F.stddev_samp(F.when(on, secs)).alias(f"ConsistencyStd{suffix}"),
            _count_or_null(on).alias(f"Laps{suffix}"),
        ]
    return base.groupBy(*by, "Driver").agg(*aggs)


def driver_team(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each driver's usual team: most base laps, ties to the first in code-point order."""
    cells = base.groupBy(*by, "Driver", "Team").agg(F.count(F.lit(1)).alias("_n"))
    return _modal_team(cells, [*by, "Driver"])


def _modal_team(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("Team").alias("team")))
    return cells.groupBy(*keys).agg(best.alias("_best"), F.count(F.lit(1)).alias("Teams")).select(
        *keys,
        F.col("_best.team").alias("Team"),
        (-F.col("_best.neg")).alias("TeamLaps"),
        "Teams",
    )


def driver_pace(base: DataFrame, by: Sequence[str] = (), profile: DataFrame | None = None) -> DataFrame:
    """Mean normalised pace, lap count, usual team and pace rank of every driver.

    Laps are added up by driver and team once. A ``profile`` that is at hand
    gives the paces, so that they equal its other figures to the last digit.
    """
    return pace_from_sums(pace_sums(base, by), by, profile)


def pace_sums(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Laps (``Laps``) and their normalised paces (``PaceSum``) added up by driver and team."""
    return base.groupBy(*by, "Driver", "Team").agg(F.sum("NormalizedPace").alias("PaceSum"), F.count(F.lit(1)).alias("Laps"))


def pace_from_sums(sums: DataFrame, by: Sequence[str] = (), profile: DataFrame | None = None) -> DataFrame:
    """:func:`driver_pace` from :func:`pace_sums`: one row per driver and team."""
    keys = [*by, "Driver"]
    best = F.min(F.struct((-F.col("Laps")).alias("n"), "Team"))["Team"]
    pace = sums.groupBy(*keys).agg(
        best.alias("Team"), (F.sum("PaceSum") / F.sum("Laps")).alias("AvgNormalizedPace"), F.sum("Laps").alias("TotalLaps")
    )
    if profile is not None:
        pace = profile.select(*keys, "AvgNormalizedPace", "TotalLaps").join(pace.select(*keys, "Team"), keys, "left")
    return rank_by(pace, "AvgNormalizedPace", "PaceRank", by).select(
        *by, "Driver", "Team", "AvgNormalizedPace", "TotalLaps", "PaceRank"
    )


def team_pace(pace: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean pace of the drivers whose usual team it is."""
    return pace.groupBy(*by, "Team").agg(
        F.avg("AvgNormalizedPace").alias("TeamAvgNormalizedPace"),
        F.count(F.lit(1)).alias("Drivers"),
    )


def teammate_delta(pace: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Driver pace minus its team baseline; negative is faster than the team."""
    teams = team_pace(pace, by).select(*by, "Team", "TeamAvgNormalizedPace")
    delta = F.col("AvgNormalizedPace") - F.col("TeamAvgNormalizedPace")
    return (
        pace.select(*by, "Driver", "Team", "AvgNormalizedPace")
        .join(teams, [*by, "Team"], "left")
        .withColumn("DeltaToTeamAvg", delta)
        .withColumn("TeamMateDelta", F.col("DeltaToTeamAvg"))
        .select(
            *by,
            "Driver",
            "Team",
            "AvgNormalizedPace",
            "TeamAvgNormalizedPace",
            "DeltaToTeamAvg",
            "TeamMateDelta",
        )
    )


def driver_consistency(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sample deviation of raw lap seconds and its rank (NULL for one lap)."""
    return rank_by(
        profile.select(*by, "Driver", "ConsistencyStdSec"), "ConsistencyStdSec", "ConsistencyRank", by
    )


def field_thresholds(pace: DataFrame, consistency: DataFrame) -> DataFrame:
    """One row: field means of driver pace and of driver consistency."""
    both = pace.select("Driver", "AvgNormalizedPace").join(
        consistency.select("Driver", "ConsistencyStdSec"), "Driver", "left"
    )
    return both.agg(
        F.avg("AvgNormalizedPace").alias("PaceThreshold"),
        F.avg("ConsistencyStdSec").alias("ConsistencyThreshold"),
        F.count(F.lit(1)).alias("Drivers"),
    )


def pace_quadrants(pace: DataFrame, consistency: DataFrame) -> DataFrame:
    """Fast/Slow against the field pace mean, Consistent/Inconsistent against its deviation mean."""
    both = pace.select("Driver", "AvgNormalizedPace").join(
        consistency.select("Driver", "ConsistencyStdSec"), "Driver", "left"
    )
    with_thr = attach_row(both, field_thresholds(pace, consistency))
    fast = F.when(F.col("AvgNormalizedPace") <= F.col("PaceThreshold"), QUADRANT_FAST).otherwise(
        QUADRANT_SLOW
    )
    steady = F.when(
        F.col("ConsistencyStdSec") <= F.col("ConsistencyThreshold"), QUADRANT_STEADY
    ).otherwise(QUADRANT_ERRATIC)
    return with_thr.select(
        "Driver",
        "AvgNormalizedPace",
        "ConsistencyStdSec",
        F.concat_ws("-", fast, steady).alias("PaceConsistencyQuadrant"),
    )


def session_pace_split(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Qualifying against race pace; SundayOverperformer when race is faster."""
    delta = F.col("RaceAvgNormalizedPace") - F.col("QualiAvgNormalizedPace")
    return profile.select(
        *by,
        "Driver",
        "QualiAvgNormalizedPace",
        "RaceAvgNormalizedPace",
        delta.alias("RaceMinusQualiDelta"),
        F.coalesce(delta < 0, F.lit(False)).alias("SundayOverperformer"),
    )


def stint_slopes(base: DataFrame, min_laps: int = MIN_STINT_LAPS) -> DataFrame:
    """Least-squares slope of lap seconds on LapInStint per race stint of ``min_laps`` or more."""
    race = base.where(
        (F.col("Session") == RACE) & F.col("Stint").isNotNull() & F.col("LapInStint").isNotNull()
    )
    x = F.col("LapInStint").cast("double")
    stints = race.groupBy("Season", "Driver", "RaceName", "Stint").agg(
        F.regr_slope(F.col("LapTimeSec"), x).alias("DegradationSlopeSecPerLap"),
        F.count(F.lit(1)).alias("StintLaps"),
        F.min(x).alias("_x0"),
        F.max(x).alias("_x1"),
    )
    return stints.where(
        (F.col("StintLaps") >= min_laps)
        & (F.col("_x0") < F.col("_x1"))
        & F.col("DegradationSlopeSecPerLap").isNotNull()
    ).drop("_x0", "_x1")


def tire_degradation(
    slopes: DataFrame,
    by: Sequence[str] = (),
    approximate_median: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Mean, median and count of a driver's stint slopes, and a tyre-management rank.

    Each stint weighs the same. The exact median is a per-driver aggregate; a
    driver's stints are bounded by the events it enters. ``approximate_median``
    swaps in a quantile sketch for drivers with very many stints.
    """
    slope = F.col("DegradationSlopeSecPerLap")
    median = F.percentile_approx(slope, 0.5, accuracy) if approximate_median else F.median(slope)
    per_driver = slopes.groupBy(*by, "Driver").agg(
        F.avg(slope).alias("AvgDegradationSlopeSecPerLap"),
        median.alias("MedianDegradationSlopeSecPerLap"),
        F.count(F.lit(1)).alias("StintsUsedForDegradation"),
    )
    return rank_by(per_driver, "AvgDegradationSlopeSecPerLap", "TireManagementRank", by)


def compound_performance(profile: DataFrame) -> DataFrame:
    """Pace and laps per dry compound, and the best dry compound."""
    labels = dict((code, suffix) for code, suffix in COMPOUNDS)
    best = best_label([(f"AvgNormPace{labels[c]}", c) for c in COMPOUND_TIE_ORDER])
    return profile.select(
        "Driver",
        *[f"AvgNormPace{s}" for _, s in COMPOUNDS],
        *[f"{s}Laps" for _, s in COMPOUNDS],
        best.alias("BestDryCompound"),
    )


def track_performance(profile: DataFrame) -> DataFrame:
    """Pace, consistency and laps per track type, and the specialist track type."""
    labels = dict(TRACK_TYPES)
    best = best_label([(f"AvgNormPace{labels[t]}", t) for t in TRACK_TIE_ORDER])
    return profile.select(
        "Driver",
        *[f"AvgNormPace{s}" for _, s in TRACK_TYPES],
        *[f"ConsistencyStd{s}" for _, s in TRACK_TYPES],
        *[f"Laps{s}" for _, s in TRACK_TYPES],
        best.alias("SpecialistTrackType"),
    )


def team_track_cells(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(Driver, Team on the lap, TrackType) cells: mean pace, lap count, pace sum."""
    return base.groupBy(*by, "Driver", "Team", "TrackType").agg(
        F.avg("NormalizedPace").alias("_pace"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("NormalizedPace").alias("_sum"),
    )


def team_track_type_pace(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lap-weighted team pace per track type, each lap under the team it was driven for."""
    return cells.groupBy(*by, "Team", "TrackType").agg(
        (F.sum("_sum") / F.sum("_n")).alias("TeamTrackPace"),
        F.sum("_n").alias("Laps"),
        F.count(F.lit(1)).alias("Drivers"),
    )


def team_track_delta(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lap-weighted gap to the team per track type, and the mean absolute cell gap."""
    teams = team_track_type_pace(cells, by).select(*by, "Team", "TrackType", "TeamTrackPace")
    gaps = cells.join(teams, [*by, "Team", "TrackType"], "left").withColumn(
        "_delta", F.col("_pace") - F.col("TeamTrackPace")
    )
    aggs = []
    for kind, suffix in TRACK_TYPES:
        on = F.col("TrackType") == kind
        weighted = F.sum(F.when(on, F.col("_n") * F.col("_delta")))
        aggs.append((weighted / F.sum(F.when(on, F.col("_n")))).alias(f"DeltaToTeam{suffix}"))
    aggs.append(F.avg(F.abs(F.col("_delta"))).alias("AvgAbsTrackTypeTeamDelta"))
    return gaps.groupBy(*by, "Driver").agg(*aggs)


def season_track_delta(base: DataFrame) -> DataFrame:
    """Gaps to the team by track type within each season, as teams and line-ups change between them."""
    by = ["Season"]
    gaps = team_track_delta(materialize(team_track_cells(base, by), "cells"), by)
    columns = [*sorted(f"DeltaToTeam{suffix}" for _, suffix in TRACK_TYPES), "AvgAbsTrackTypeTeamDelta"]
    return gaps.select(*by, "Driver", *[F.round(c, 10).alias(c) for c in columns])


def stint_degradation_by_compound(base: DataFrame) -> DataFrame:
    """Stint slopes per race and compound against the race's average stint, to tell tyre wear from track.

    A stint's compound is the most frequent one among its laps, in upper case;
    ties go to the first by name. Stints without a compound are left out.
    """
    keys = ["Season", "Driver", "RaceName", "Stint"]
    laps = base.where(
        (F.col("Session") == RACE) & F.col("LapInStint").isNotNull() & F.col("Compound").isNotNull()
    )
    compounds = (
        laps.groupBy(*keys, F.upper("Compound").alias("Compound"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(F.min(F.struct((-F.col("_n")).alias("_n"), "Compound"))["Compound"].alias("Compound"))
    )
    stints = materialize(stint_slopes(base).join(compounds, keys), "stints")
    race, slope = ["Season", "RaceName"], F.col("DegradationSlopeSecPerLap")
    average = stints.groupBy(*race).agg(F.avg(slope).alias("_race"))
    return (
        stints.groupBy(*race, "Compound")
        .agg(F.avg(slope).alias("_mean"), F.median(slope).alias("_median"), F.count(F.lit(1)).alias("Stints"))
        .join(average, race)
        .select(
            *race,
            "Compound",
            F.round("_mean", 10).alias("AvgDegradationSlopeSecPerLap"),
            F.round("_median", 10).alias("MedianDegradationSlopeSecPerLap"),
            "Stints",
            F.round(F.col("_mean") - F.col("_race"), 10).alias("DeltaToRaceAvg"),
        )
    )


def session_driver_pace(base: DataFrame) -> DataFrame:
    """Pace of every driver in every session, ranked within the session.

    Sessions are bounded by the calendar, so the within-session rank uses the
    distributed order statistics grouped by session.
    """
    keys = ["Season", "RaceName", "Session", "Driver"]
    cells = materialize(
        base.groupBy(*keys, "Team").agg(F.sum("NormalizedPace").alias("_sum"), F.count(F.lit(1)).alias("_n")),
        "session_pace",
    )
    pace = cells.groupBy(*keys).agg(
        (F.sum("_sum") / F.sum("_n")).alias("AvgNormalizedPace"), F.sum("_n").alias("Laps")
    )
    teams = _modal_team(cells, keys).select(*keys, "Team")
    ranked = rank_by(
        pace.join(teams, keys, "left"), "AvgNormalizedPace", "SessionPaceRank", keys[:3]
    )
    return ranked.select(*keys, "Team", "AvgNormalizedPace", "Laps", "SessionPaceRank")


def season_driver_summary(base: DataFrame) -> DataFrame:
    """Core driver metrics per season, ranked among that season's drivers."""
    by = ["Season"]
    profile = materialize(driver_profile(base, by), "profile")
    pace = driver_pace(base, by, profile)
    consistency = driver_consistency(profile, by)
    split = session_pace_split(profile, by).select(*by, "Driver", "RaceMinusQualiDelta")
    tyres = tire_degradation(stint_slopes(base), by).select(
        *by, "Driver", "AvgDegradationSlopeSecPerLap", "TireManagementRank"
    )
    keys = [*by, "Driver"]
    return (
        pace.join(consistency, keys, "left")
        .join(split, keys, "left")
        .join(tyres, keys, "left")
        .select(
            *keys,
            "Team",
            "AvgNormalizedPace",
            "TotalLaps",
            "PaceRank",
            "ConsistencyStdSec",
            "ConsistencyRank",
            "RaceMinusQualiDelta",
            "AvgDegradationSlopeSecPerLap",
            "TireManagementRank",
        )
    )
