"""Reference SQL (DuckDB dialect) stating what the lap queries return.

Each constant is one SELECT over the landed tables registered as views
``session_laps``, ``race_calendar`` and ``track_types``. The tests run them
in DuckDB and compare with the Spark results; they are a second, independent
statement of the rules, written the plain way (windows and correlated
aggregates) without any of the distribution concerns of the Spark code.
"""

from __future__ import annotations

# Seconds of a duration text: 'D days HH:MM:SS[.ffffff]' or bare 'HH:MM:SS[.ffffff]'.
_PATTERN = r"'^(?:(\d+) days )?(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$'"


def duration_sql(col: str) -> str:
    def part(group: int) -> str:
        return f"regexp_extract({col}, {_PATTERN}, {group})"

    days = f"coalesce(try_cast(nullif({part(1)}, '') AS BIGINT), 0)"
    clock = (
        f"(CAST({part(2)} AS BIGINT) * 3600 + CAST({part(3)} AS BIGINT) * 60"
        f" + CAST({part(4)} AS BIGINT))"
    )
    frac = f"CAST(rpad({part(5)}, 6, '0') AS BIGINT)"
    return (
        f"CASE WHEN regexp_matches({col}, {_PATTERN}) THEN "
        f"CAST({days} * 86400000000 + {clock} * 1000000 + {frac} AS DOUBLE) / 1e6 END"
    )


_INT = "CAST({0} AS INTEGER)"

# Shared stages, each a CTE over the previous ones.
_STAGES = f"""
cal AS (
  SELECT DISTINCT Season, RoundNumber, EventName, Location, Country FROM race_calendar
),
sched AS (SELECT * FROM cal WHERE RoundNumber > 0),
feed AS (
  SELECT *,
    {duration_sql('LapTime')} AS LapTimeSec,
    {duration_sql('Sector1Time')} AS Sector1Sec,
    {duration_sql('Sector2Time')} AS Sector2Sec,
    {duration_sql('Sector3Time')} AS Sector3Sec
  FROM session_laps
),
tagged AS (
  SELECT f.*, s.EventName AS RaceName, s.EventName AS Circuit, s.Location AS EvLocation,
         s.Country AS EvCountry, f.SessionName AS Session
  FROM feed f JOIN sched s ON f.Season = s.Season AND f.RoundNumber = s.RoundNumber
  WHERE f.SessionName IN ('Race', 'Qualifying')
),
raw AS (
  SELECT t.* FROM tagged t
  JOIN (SELECT Season, RoundNumber, SessionName, min(LapTimeSec) AS best
        FROM tagged GROUP BY ALL) b
    ON t.Season = b.Season AND t.RoundNumber = b.RoundNumber AND t.SessionName = b.SessionName
  WHERE t.LapTimeSec IS NOT NULL AND t.LapTimeSec < 1.07 * b.best
),
acc AS (SELECT * FROM raw WHERE coalesce(IsAccurate, false) AND LapTimeSec IS NOT NULL),
cut AS (
  SELECT Season, Session, count(*) AS Rows, quantile_cont(LapTimeSec, 0.99) AS CutoffSec
  FROM acc GROUP BY ALL
),
val AS (
  SELECT a.* FROM acc a JOIN cut c ON a.Season = c.Season AND a.Session = c.Session
  WHERE a.LapTimeSec < c.CutoffSec
),
lis AS (
  SELECT *, CASE WHEN Session = 'Race' AND Stint IS NOT NULL THEN CAST(row_number() OVER (
      PARTITION BY Season, RaceName, Session, Driver, Stint
      ORDER BY LapNumber NULLS LAST, LapTimeSec NULLS LAST, Sector1Sec NULLS LAST,
               Sector2Sec NULLS LAST, Sector3Sec NULLS LAST, Team NULLS LAST, Compound NULLS LAST,
               Position NULLS LAST, TrackStatus NULLS LAST) AS INTEGER)
    END AS LapInStint
  FROM val
),
fast AS (
  SELECT Season, RaceName, Session, min(LapTimeSec) AS SessionFastestLap FROM val GROUP BY ALL
),
clean AS (
  SELECT l.Season, l.RaceName, l.Circuit, l.Session, l.Driver, l.Team,
         {_INT.format('l.LapNumber')} AS LapNumber, l.LapInStint, l.Compound,
         {_INT.format('l.Stint')} AS Stint, l.LapTimeSec,
         l.LapTimeSec / f.SessionFastestLap AS NormalizedPace,
         l.Sector1Sec, l.Sector2Sec, l.Sector3Sec, {_INT.format('l.Position')} AS Position,
         l.TrackStatus, coalesce(t.TrackType, 'Mixed') AS TrackType
  FROM lis l
  JOIN fast f ON l.Season = f.Season AND l.RaceName = f.RaceName AND l.Session = f.Session
  LEFT JOIN track_types t ON t.EventName = l.Circuit
),
base AS (
  SELECT * FROM clean
  WHERE Driver IS NOT NULL AND Team IS NOT NULL AND Session IS NOT NULL
    AND LapTimeSec IS NOT NULL AND NormalizedPace IS NOT NULL AND TrackType IS NOT NULL
),
pace0 AS (
  SELECT Driver, avg(NormalizedPace) AS AvgNormalizedPace, count(*) AS TotalLaps,
         stddev_samp(LapTimeSec) AS ConsistencyStdSec,
         avg(NormalizedPace) FILTER (WHERE Session = 'Qualifying') AS QualiAvgNormalizedPace,
         avg(NormalizedPace) FILTER (WHERE Session = 'Race') AS RaceAvgNormalizedPace
  FROM base GROUP BY Driver
),
teamcount AS (
  SELECT Driver, Team, count(*) AS n,
         row_number() OVER (PARTITION BY Driver ORDER BY count(*) DESC, Team) AS pick,
         count(*) OVER (PARTITION BY Driver) AS Teams
  FROM base GROUP BY Driver, Team
),
pace AS (
  SELECT p.Driver, t.Team, p.AvgNormalizedPace, p.TotalLaps,
         CAST(rank() OVER (ORDER BY round(p.AvgNormalizedPace, 10)) AS INTEGER) AS PaceRank
  FROM pace0 p JOIN teamcount t ON p.Driver = t.Driver AND t.pick = 1
),
cons AS (
  SELECT Driver, ConsistencyStdSec,
         CASE WHEN ConsistencyStdSec IS NOT NULL THEN CAST(1 + (
           SELECT count(*) FROM pace0 q
           WHERE round(q.ConsistencyStdSec, 10) < round(p.ConsistencyStdSec, 10)) AS INTEGER)
         END AS ConsistencyRank
  FROM pace0 p
),
stints AS (
  SELECT Season, Driver, RaceName, Stint,
         regr_slope(LapTimeSec, LapInStint) AS DegradationSlopeSecPerLap,
         count(*) AS StintLaps, min(LapInStint) AS x0, max(LapInStint) AS x1
  FROM base WHERE Session = 'Race' AND Stint IS NOT NULL AND LapInStint IS NOT NULL
  GROUP BY ALL
),
slopes AS (
  SELECT Season, Driver, RaceName, Stint, DegradationSlopeSecPerLap, StintLaps
  FROM stints WHERE StintLaps >= 3 AND x0 < x1
),
tyres0 AS (
  SELECT Driver, avg(DegradationSlopeSecPerLap) AS AvgDegradationSlopeSecPerLap,
         median(DegradationSlopeSecPerLap) AS MedianDegradationSlopeSecPerLap,
         count(*) AS StintsUsedForDegradation
  FROM slopes GROUP BY Driver
),
tyres AS (
  SELECT *, CAST(rank() OVER (ORDER BY round(AvgDegradationSlopeSecPerLap, 10)) AS INTEGER)
         AS TireManagementRank
  FROM tyres0
),
cells AS (
  SELECT Driver, Team, TrackType, avg(NormalizedPace) AS pace, count(*) AS n
  FROM base GROUP BY ALL
),
teamtrack AS (
  SELECT Team, TrackType, avg(NormalizedPace) AS TeamTrackPace, count(*) AS Laps,
         count(DISTINCT Driver) AS Drivers
  FROM base GROUP BY ALL
)
"""


def with_stages(select: str) -> str:
    return f"WITH {_STAGES.strip()}\n{select.strip()}\n"


CHAMPIONSHIP_SCHEDULE = with_stages("SELECT Season, RoundNumber, EventName, Location, Country FROM sched")

MISSING_SESSIONS = with_stages("""
SELECT s.Season, s.RoundNumber, s.EventName, t.Session
FROM sched s CROSS JOIN (VALUES ('Race'), ('Qualifying')) t(Session)
WHERE NOT EXISTS (
  SELECT 1 FROM session_laps f
  WHERE f.Season = s.Season AND f.RoundNumber = s.RoundNumber AND f.SessionName = t.Session)
""")

LAP_SECONDS = with_stages(f"""
SELECT Season, RoundNumber, SessionName, Driver, {_INT.format('LapNumber')} AS LapNumber,
       LapTimeSec, Sector1Sec, Sector2Sec, Sector3Sec
FROM feed
""")

QUICK_LAPS = with_stages(f"""
SELECT f.Season, f.RoundNumber, f.SessionName, f.Driver, {_INT.format('f.LapNumber')} AS LapNumber,
       f.LapTimeSec, b.best AS SessionBestSec
FROM feed f JOIN (SELECT Season, RoundNumber, SessionName, min(LapTimeSec) AS best
                  FROM feed GROUP BY ALL) b
  ON f.Season = b.Season AND f.RoundNumber = b.RoundNumber AND f.SessionName = b.SessionName
WHERE f.LapTimeSec IS NOT NULL AND f.LapTimeSec < 1.07 * b.best
""")

_RAW_SELECT = f"""
SELECT Driver, Team, {_INT.format('LapNumber')} AS LapNumber, LapTime, Sector1Time, Sector2Time,
       Sector3Time, Compound, {_INT.format('Stint')} AS Stint, {_INT.format('Position')} AS Position,
       TrackStatus, IsAccurate, Season, RaceName, Circuit, EvLocation AS Location,
       EvCountry AS Country, Session
FROM raw
"""

RACE_LAP_FETCH = with_stages(_RAW_SELECT + " WHERE Session = 'Race'")
QUALIFYING_LAP_FETCH = with_stages(_RAW_SELECT + " WHERE Session = 'Qualifying'")

_VAL_COLUMNS = f"""Season, RaceName, Session, Driver, Team, {_INT.format('LapNumber')} AS LapNumber,
       {_INT.format('Stint')} AS Stint, Compound, LapTimeSec"""

ACCURATE_TIMED_LAPS = with_stages(f"SELECT {_VAL_COLUMNS} FROM acc")
OUTLIER_CUTOFFS = with_stages("SELECT Season, Session, Rows, CutoffSec FROM cut")
VALIDATED_LAPS = with_stages(f"SELECT {_VAL_COLUMNS} FROM val")

LAP_IN_STINT = with_stages(f"""
SELECT Season, RaceName, Session, Driver, {_INT.format('Stint')} AS Stint,
       {_INT.format('LapNumber')} AS LapNumber, LapTimeSec, LapInStint
FROM lis
""")

SESSION_FASTEST_LAPS = with_stages("""
SELECT Season, RaceName, Session, min(LapTimeSec) AS SessionFastestLap, count(*) AS Laps,
       count(DISTINCT Driver) AS Drivers
FROM val GROUP BY ALL
""")

NORMALIZED_PACE = with_stages(f"""
SELECT v.Season, v.RaceName, v.Session, v.Driver, {_INT.format('v.LapNumber')} AS LapNumber,
       v.LapTimeSec, f.SessionFastestLap, v.LapTimeSec / f.SessionFastestLap AS NormalizedPace
FROM val v JOIN fast f ON v.Season = f.Season AND v.RaceName = f.RaceName AND v.Session = f.Session
""")

LAP_TRACK_TYPES = with_stages("""
SELECT s.Season, s.RoundNumber, s.EventName, coalesce(t.TrackType, 'Mixed') AS TrackType
FROM sched s LEFT JOIN track_types t ON t.EventName = s.EventName
""")

VALIDATION_AUDIT = with_stages("""
SELECT r.Season, r.Session, r.RowsIn, coalesce(v.RowsOut, 0) AS RowsOut,
       r.RowsIn - coalesce(v.RowsOut, 0) AS RowsRemoved
FROM (SELECT Season, Session, count(*) AS RowsIn FROM raw GROUP BY ALL) r
LEFT JOIN (SELECT Season, Session, count(*) AS RowsOut FROM val GROUP BY ALL) v
  ON r.Season = v.Season AND r.Session = v.Session
""")

CLEAN_LAP_TABLE = with_stages("SELECT * FROM clean")

DRIVER_PACE = with_stages("SELECT Driver, Team, AvgNormalizedPace, TotalLaps, PaceRank FROM pace")

DRIVER_TEAM = with_stages("SELECT Driver, Team, n AS TeamLaps, Teams FROM teamcount WHERE pick = 1")

TEAM_PACE = with_stages("""
SELECT Team, avg(AvgNormalizedPace) AS TeamAvgNormalizedPace, count(*) AS Drivers
FROM pace GROUP BY Team
""")

TEAMMATE_DELTA = with_stages("""
SELECT p.Driver, p.Team, p.AvgNormalizedPace, t.TeamAvgNormalizedPace,
       p.AvgNormalizedPace - t.TeamAvgNormalizedPace AS DeltaToTeamAvg,
       p.AvgNormalizedPace - t.TeamAvgNormalizedPace AS TeamMateDelta
FROM pace p JOIN (SELECT Team, avg(AvgNormalizedPace) AS TeamAvgNormalizedPace
                  FROM pace GROUP BY Team) t ON p.Team = t.Team
""")

DRIVER_CONSISTENCY = with_stages("SELECT Driver, ConsistencyStdSec, ConsistencyRank FROM cons")

FIELD_THRESHOLDS = with_stages("""
SELECT avg(p.AvgNormalizedPace) AS PaceThreshold, avg(c.ConsistencyStdSec) AS ConsistencyThreshold,
       count(*) AS Drivers
FROM pace p LEFT JOIN cons c ON p.Driver = c.Driver
""")

PACE_QUADRANTS = with_stages("""
SELECT p.Driver, p.AvgNormalizedPace, c.ConsistencyStdSec,
       (CASE WHEN p.AvgNormalizedPace <= (SELECT avg(AvgNormalizedPace) FROM pace)
             THEN 'Fast' ELSE 'Slow' END) || '-' ||
       (CASE WHEN c.ConsistencyStdSec <= (SELECT avg(ConsistencyStdSec) FROM cons)
             THEN 'Consistent' ELSE 'Inconsistent' END) AS PaceConsistencyQuadrant
FROM pace p LEFT JOIN cons c ON p.Driver = c.Driver
""")

SESSION_PACE_SPLIT = with_stages("""
SELECT Driver, QualiAvgNormalizedPace, RaceAvgNormalizedPace,
       RaceAvgNormalizedPace - QualiAvgNormalizedPace AS RaceMinusQualiDelta,
       coalesce(RaceAvgNormalizedPace - QualiAvgNormalizedPace < 0, false) AS SundayOverperformer
FROM pace0
""")

STINT_SLOPES = with_stages(f"""
SELECT Season, Driver, RaceName, {_INT.format('Stint')} AS Stint, DegradationSlopeSecPerLap, StintLaps
FROM slopes
""")

TIRE_DEGRADATION = with_stages("""
SELECT Driver, AvgDegradationSlopeSecPerLap, MedianDegradationSlopeSecPerLap,
       StintsUsedForDegradation, TireManagementRank
FROM tyres
""")


def _compound(code: str, suffix: str) -> str:
    on = f"upper(Compound) = '{code}'"
    return (
        f"avg(NormalizedPace) FILTER (WHERE {on}) AS AvgNormPace{suffix}, "
        f"nullif(count(*) FILTER (WHERE {on}), 0) AS {suffix}Laps"
    )


COMPOUND_PERFORMANCE = with_stages(f"""
SELECT Driver, AvgNormPaceHard, AvgNormPaceMedium, AvgNormPaceSoft, HardLaps, MediumLaps, SoftLaps,
  CASE
    WHEN coalesce(AvgNormPaceSoft, AvgNormPaceMedium, AvgNormPaceHard) IS NULL THEN NULL
    WHEN round(AvgNormPaceSoft, 10) <= least(round(AvgNormPaceMedium, 10), round(AvgNormPaceHard, 10))
      OR (AvgNormPaceSoft IS NOT NULL AND AvgNormPaceMedium IS NULL AND AvgNormPaceHard IS NULL)
      OR (AvgNormPaceSoft IS NOT NULL AND round(AvgNormPaceSoft, 10) <= coalesce(
            least(round(AvgNormPaceMedium, 10), round(AvgNormPaceHard, 10)),
            round(AvgNormPaceMedium, 10), round(AvgNormPaceHard, 10))) THEN 'SOFT'
    WHEN AvgNormPaceMedium IS NOT NULL
      AND round(AvgNormPaceMedium, 10) <= coalesce(round(AvgNormPaceHard, 10), 1e308) THEN 'MEDIUM'
    ELSE 'HARD'
  END AS BestDryCompound
FROM (SELECT Driver, {_compound('HARD', 'Hard')}, {_compound('MEDIUM', 'Medium')},
             {_compound('SOFT', 'Soft')}
      FROM base GROUP BY Driver)
""")


def _track(kind: str, suffix: str) -> str:
    on = f"TrackType = '{kind}'"
    return (
        f"avg(NormalizedPace) FILTER (WHERE {on}) AS AvgNormPace{suffix}, "
        f"stddev_samp(LapTimeSec) FILTER (WHERE {on}) AS ConsistencyStd{suffix}, "
        f"nullif(count(*) FILTER (WHERE {on}), 0) AS Laps{suffix}"
    )


TRACK_PERFORMANCE = with_stages(f"""
SELECT w.Driver, w.AvgNormPaceHighSpeed, w.AvgNormPaceMixed, w.AvgNormPaceStreet,
  w.AvgNormPaceTechnical, w.ConsistencyStdHighSpeed, w.ConsistencyStdMixed,
  w.ConsistencyStdStreet, w.ConsistencyStdTechnical, w.LapsHighSpeed, w.LapsMixed,
  w.LapsStreet, w.LapsTechnical, (
  SELECT label FROM (VALUES
      (round(w.AvgNormPaceStreet, 10), 0, 'Street'),
      (round(w.AvgNormPaceTechnical, 10), 1, 'Technical'),
      (round(w.AvgNormPaceHighSpeed, 10), 2, 'High-Speed'),
      (round(w.AvgNormPaceMixed, 10), 3, 'Mixed')) o(v, p, label)
  WHERE v IS NOT NULL ORDER BY v, p LIMIT 1) AS SpecialistTrackType
FROM (SELECT Driver, {_track('High-Speed', 'HighSpeed')}, {_track('Mixed', 'Mixed')},
             {_track('Street', 'Street')}, {_track('Technical', 'Technical')}
      FROM base GROUP BY Driver) w
""")

TEAM_TRACK_TYPE_PACE = with_stages("SELECT Team, TrackType, TeamTrackPace, Laps, Drivers FROM teamtrack")


def _gap(kind: str, suffix: str) -> str:
    on = f"c.TrackType = '{kind}'"
    return (
        f"sum(c.n * (c.pace - t.TeamTrackPace)) FILTER (WHERE {on}) / "
        f"sum(c.n) FILTER (WHERE {on}) AS DeltaToTeam{suffix}"
    )


TEAM_TRACK_DELTA = with_stages(f"""
SELECT c.Driver, {_gap('High-Speed', 'HighSpeed')}, {_gap('Mixed', 'Mixed')},
       {_gap('Street', 'Street')}, {_gap('Technical', 'Technical')},
       avg(abs(c.pace - t.TeamTrackPace)) AS AvgAbsTrackTypeTeamDelta
FROM cells c JOIN teamtrack t ON c.Team = t.Team AND c.TrackType = t.TrackType
GROUP BY c.Driver
""")

def _season_gap(kind: str, suffix: str) -> str:
    on = f"FILTER (WHERE c.TrackType = '{kind}')"
    return f"round(sum(c.n * (c.pace - t.pace)) {on} / sum(c.n) {on}, 10) AS DeltaToTeam{suffix}"


SEASON_TRACK_DELTA = with_stages(f"""
SELECT c.Season, c.Driver, {_season_gap('High-Speed', 'HighSpeed')}, {_season_gap('Mixed', 'Mixed')},
       {_season_gap('Street', 'Street')}, {_season_gap('Technical', 'Technical')},
       round(avg(abs(c.pace - t.pace)), 10) AS AvgAbsTrackTypeTeamDelta
FROM (SELECT Season, Driver, Team, TrackType, avg(NormalizedPace) AS pace, count(*) AS n
      FROM base GROUP BY ALL) c
JOIN (SELECT Season, Team, TrackType, avg(NormalizedPace) AS pace FROM base GROUP BY ALL) t
  ON c.Season = t.Season AND c.Team = t.Team AND c.TrackType = t.TrackType
GROUP BY c.Season, c.Driver
""")

STINT_DEGRADATION_BY_COMPOUND = with_stages("""
, stint_compound AS (
  SELECT Season, Driver, RaceName, Stint, upper(Compound) AS Compound,
         row_number() OVER (PARTITION BY Season, Driver, RaceName, Stint
                            ORDER BY count(*) DESC, upper(Compound)) AS pick
  FROM base WHERE Session = 'Race' AND LapInStint IS NOT NULL AND Compound IS NOT NULL
  GROUP BY Season, Driver, RaceName, Stint, upper(Compound)),
named AS (
  SELECT s.Season, s.RaceName, c.Compound, s.DegradationSlopeSecPerLap AS slope,
         avg(s.DegradationSlopeSecPerLap) OVER (PARTITION BY s.Season, s.RaceName) AS race
  FROM slopes s JOIN stint_compound c
    ON s.Season = c.Season AND s.Driver = c.Driver AND s.RaceName = c.RaceName AND s.Stint = c.Stint
   AND c.pick = 1)
SELECT Season, RaceName, Compound, round(avg(slope), 10) AS AvgDegradationSlopeSecPerLap,
       round(median(slope), 10) AS MedianDegradationSlopeSecPerLap, count(*) AS Stints,
       round(avg(slope) - any_value(race), 10) AS DeltaToRaceAvg
FROM named GROUP BY Season, RaceName, Compound
""")

SESSION_DRIVER_PACE = with_stages("""
SELECT p.Season, p.RaceName, p.Session, p.Driver, t.Team, p.AvgNormalizedPace, p.Laps,
       CAST(rank() OVER (PARTITION BY p.Season, p.RaceName, p.Session
                         ORDER BY round(p.AvgNormalizedPace, 10)) AS INTEGER) AS SessionPaceRank
FROM (SELECT Season, RaceName, Session, Driver, avg(NormalizedPace) AS AvgNormalizedPace,
             count(*) AS Laps FROM base GROUP BY ALL) p
JOIN (SELECT Season, RaceName, Session, Driver, Team,
             row_number() OVER (PARTITION BY Season, RaceName, Session, Driver
                                ORDER BY count(*) DESC, Team) AS pick
      FROM base GROUP BY Season, RaceName, Session, Driver, Team) t
  ON p.Season = t.Season AND p.RaceName = t.RaceName AND p.Session = t.Session
 AND p.Driver = t.Driver AND t.pick = 1
""")

RACE_CONSISTENCY_BY_EVENT = with_stages("""
SELECT d.*, CASE WHEN LapTimeStdSec IS NOT NULL THEN CAST(1 + (
    SELECT count(*) FROM (SELECT Season, RaceName, Driver, stddev_samp(LapTimeSec) AS s
                          FROM raw WHERE Session = 'Race' GROUP BY ALL) q
    WHERE q.Season = d.Season AND q.RaceName = d.RaceName
      AND round(q.s, 10) < round(d.LapTimeStdSec, 10)) AS INTEGER) END AS ConsistencyRank
FROM (SELECT Season, RaceName, Driver, stddev_samp(LapTimeSec) AS LapTimeStdSec,
             count(*) AS QuickLaps
      FROM raw WHERE Session = 'Race' GROUP BY ALL) d
""")

SESSION_COVERAGE = with_stages("""
SELECT d.Season, d.RaceName, d.Session, d.DeliveredRows, d.TimedRows,
       coalesce(q.QuickRows, 0) AS QuickRows, coalesce(q.AccurateRows, 0) AS AccurateRows,
       coalesce(v.ValidatedRows, 0) AS ValidatedRows, d.DriversDelivered,
       coalesce(v.DriversValidated, 0) AS DriversValidated
FROM (SELECT Season, RaceName, Session, count(*) AS DeliveredRows, count(LapTimeSec) AS TimedRows,
             count(DISTINCT Driver) AS DriversDelivered FROM tagged GROUP BY ALL) d
LEFT JOIN (SELECT Season, RaceName, Session, count(*) AS QuickRows,
                  count(*) FILTER (WHERE coalesce(IsAccurate, false)) AS AccurateRows
           FROM raw GROUP BY ALL) q
  ON d.Season = q.Season AND d.RaceName = q.RaceName AND d.Session = q.Session
LEFT JOIN (SELECT Season, RaceName, Session, count(*) AS ValidatedRows,
                  count(DISTINCT Driver) AS DriversValidated FROM val GROUP BY ALL) v
  ON d.Season = v.Season AND d.RaceName = v.RaceName AND d.Session = v.Session
""")

QUERIES = {
    "championship_schedule": CHAMPIONSHIP_SCHEDULE,
    "missing_sessions": MISSING_SESSIONS,
    "lap_seconds": LAP_SECONDS,
    "quick_laps": QUICK_LAPS,
    "race_lap_fetch": RACE_LAP_FETCH,
    "qualifying_lap_fetch": QUALIFYING_LAP_FETCH,
    "accurate_timed_laps": ACCURATE_TIMED_LAPS,
    "outlier_cutoffs": OUTLIER_CUTOFFS,
    "validated_laps": VALIDATED_LAPS,
    "lap_in_stint": LAP_IN_STINT,
    "session_fastest_laps": SESSION_FASTEST_LAPS,
    "normalized_pace": NORMALIZED_PACE,
    "lap_track_types": LAP_TRACK_TYPES,
    "validation_audit": VALIDATION_AUDIT,
    "clean_lap_table": CLEAN_LAP_TABLE,
    "driver_pace": DRIVER_PACE,
    "driver_team": DRIVER_TEAM,
    "team_pace": TEAM_PACE,
    "teammate_delta": TEAMMATE_DELTA,
    "driver_consistency": DRIVER_CONSISTENCY,
    "field_thresholds": FIELD_THRESHOLDS,
    "pace_quadrants": PACE_QUADRANTS,
    "session_pace_split": SESSION_PACE_SPLIT,
    "stint_slopes": STINT_SLOPES,
    "tire_degradation": TIRE_DEGRADATION,
    "compound_performance": COMPOUND_PERFORMANCE,
    "track_performance": TRACK_PERFORMANCE,
    "team_track_type_pace": TEAM_TRACK_TYPE_PACE,
    "team_track_delta": TEAM_TRACK_DELTA,
    "season_track_delta": SEASON_TRACK_DELTA,
    "stint_degradation_by_compound": STINT_DEGRADATION_BY_COMPOUND,
    "session_driver_pace": SESSION_DRIVER_PACE,
    "race_consistency_by_event": RACE_CONSISTENCY_BY_EVENT,
    "session_coverage": SESSION_COVERAGE,
}
