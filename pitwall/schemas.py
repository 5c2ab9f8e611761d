"""Declared schemas of every table the lap-timing jobs read or write.

Reading with a declared schema (never inference) keeps types stable across
files and formats, and lets Spark prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The landed timing feed: one row per lap as delivered, every session.
FEED = _struct(
    ("Season", I),
    ("RoundNumber", I),
    ("SessionName", S),
    ("Driver", S),
    ("Team", S),
    ("LapNumber", D),
    ("LapTime", S),
    ("Sector1Time", S),
    ("Sector2Time", S),
    ("Sector3Time", S),
    ("Compound", S),
    ("TyreLife", D),
    ("Stint", D),
    ("Position", D),
    ("TrackStatus", S),
    ("IsAccurate", B),
    ("LapStartDate", TS),
    ("ReceivedAt", TS),
)

# The season calendar, one row per event.
CALENDAR = _struct(
    ("Season", I),
    ("RoundNumber", I),
    ("EventName", S),
    ("OfficialEventName", S),
    ("Location", S),
    ("Country", S),
    ("EventDate", TS),
    ("EventFormat", S),
)

# Circuit classification by exact event name.
TRACK_TYPES = _struct(("EventName", S), ("TrackType", S))

# Raw race or qualifying laps after the fetch job (quick laps, tagged).
RAW_LAPS = _struct(
    ("Driver", S),
    ("Team", S),
    ("LapNumber", I),
    ("LapTime", S),
    ("Sector1Time", S),
    ("Sector2Time", S),
    ("Sector3Time", S),
    ("Compound", S),
    ("Stint", I),
    ("Position", I),
    ("TrackStatus", S),
    ("IsAccurate", B),
    ("Season", I),
    ("RaceName", S),
    ("Circuit", S),
    ("Location", S),
    ("Country", S),
    ("Session", S),
)

# Validated, normalised lap table produced by the clean job.
CLEAN_LAPS = _struct(
    ("Season", I),
    ("RaceName", S),
    ("Circuit", S),
    ("Session", S),
    ("Driver", S),
    ("Team", S),
    ("LapNumber", I),
    ("LapInStint", I),
    ("Compound", S),
    ("Stint", I),
    ("LapTimeSec", D),
    ("NormalizedPace", D),
    ("Sector1Sec", D),
    ("Sector2Sec", D),
    ("Sector3Sec", D),
    ("Position", I),
    ("TrackStatus", S),
    ("TrackType", S),
)

SCORECARD = _struct(
    ("Driver", S),
    ("Team", S),
    ("AvgNormalizedPace", D),
    ("TotalLaps", L),
    ("PaceRank", I),
    ("TeamAvgNormalizedPace", D),
    ("DeltaToTeamAvg", D),
    ("ConsistencyStdSec", D),
    ("ConsistencyRank", I),
    ("PaceConsistencyQuadrant", S),
    ("QualiAvgNormalizedPace", D),
    ("RaceAvgNormalizedPace", D),
    ("RaceMinusQualiDelta", D),
    ("SundayOverperformer", B),
    ("AvgDegradationSlopeSecPerLap", D),
    ("MedianDegradationSlopeSecPerLap", D),
    ("StintsUsedForDegradation", L),
    ("TireManagementRank", I),
    ("AvgNormPaceHard", D),
    ("AvgNormPaceMedium", D),
    ("AvgNormPaceSoft", D),
    ("HardLaps", L),
    ("MediumLaps", L),
    ("SoftLaps", L),
    ("BestDryCompound", S),
    ("AvgNormPaceHighSpeed", D),
    ("AvgNormPaceMixed", D),
    ("AvgNormPaceStreet", D),
    ("AvgNormPaceTechnical", D),
    ("ConsistencyStdHighSpeed", D),
    ("ConsistencyStdMixed", D),
    ("ConsistencyStdStreet", D),
    ("ConsistencyStdTechnical", D),
    ("LapsHighSpeed", L),
    ("LapsMixed", L),
    ("LapsStreet", L),
    ("LapsTechnical", L),
    ("SpecialistTrackType", S),
    ("DeltaToTeamHighSpeed", D),
    ("DeltaToTeamMixed", D),
    ("DeltaToTeamStreet", D),
    ("DeltaToTeamTechnical", D),
    ("AvgAbsTrackTypeTeamDelta", D),
    ("ClusterId", I),
    ("ClusterLabel", S),
    ("TeamMateDelta", D),
)

CLUSTER_REPORT = _struct(
    ("Driver", S),
    ("Team", S),
    ("ClusterId", I),
    ("ClusterLabel", S),
    ("AvgNormalizedPace", D),
    ("ConsistencyStdSec", D),
    ("AvgDegradationSlopeSecPerLap", D),
    ("RaceMinusQualiDelta", D),
    ("PaceRank", I),
    ("ConsistencyRank", I),
    ("TireManagementRank", I),
)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
