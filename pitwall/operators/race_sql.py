"""Reference SQL (DuckDB dialect) for lap versions and race analyses, over the landed tables.

As in :mod:`pitwall.operators.reference_sql`, each constant is one SELECT that
states what a query returns, written the plain way, for comparison in tests.
"""

from __future__ import annotations

from pitwall.operators.reference_sql import duration_sql, with_stages

_VERSION = [
    "Team", "LapTimeSec", "Sector1Sec", "Sector2Sec", "Sector3Sec", "Compound", "TyreLife", "Stint", "Position", "TrackStatus", "IsAccurate", "LapStartDate"
]
_TIE = ", ".join(f"{c} ASC NULLS LAST" for c in _VERSION)
_KEY = "Season, RoundNumber, SessionName, Driver, LapNumber"

_LAPS = f"""
, typed AS (
  SELECT Season, RoundNumber, SessionName, Driver, CAST(LapNumber AS INTEGER) AS LapNumber, Team,
         {duration_sql('LapTime')} AS LapTimeSec, {duration_sql('Sector1Time')} AS Sector1Sec,
         {duration_sql('Sector2Time')} AS Sector2Sec, {duration_sql('Sector3Time')} AS Sector3Sec, Compound,
         CAST(TyreLife AS INTEGER) AS TyreLife, CAST(Stint AS INTEGER) AS Stint, CAST(Position AS INTEGER) AS Position,
         TrackStatus, IsAccurate, LapStartDate, ReceivedAt
  FROM session_laps WHERE LapNumber IS NOT NULL),
version AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY {_KEY}, ReceivedAt ORDER BY {_TIE}) = 1),
lap AS (
  SELECT v.*, s.EventName AS RaceName, epoch_us(LapStartDate) AS start_us, CAST(round(LapTimeSec * 1e6) AS BIGINT) AS lap_us
  FROM (SELECT * FROM version QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY ReceivedAt DESC) = 1) v
  JOIN sched s ON v.Season = s.Season AND v.RoundNumber = s.RoundNumber
  WHERE SessionName = 'Race'),
stint AS (
  SELECT Season, RoundNumber, RaceName, Driver, Stint, count(*) AS Laps, min(LapNumber) AS lo, max(LapNumber) AS hi,
         row_number() OVER (PARTITION BY Season, RoundNumber, Driver ORDER BY Stint) AS place,
         row_number() OVER (PARTITION BY Season, RoundNumber, Driver ORDER BY Stint DESC) AS from_last
  FROM lap WHERE Stint IS NOT NULL GROUP BY Season, RoundNumber, RaceName, Driver, Stint),
tyre AS (
  SELECT Season, RoundNumber, Driver, Stint, upper(Compound) AS Compound
  FROM lap WHERE Stint IS NOT NULL AND Compound IS NOT NULL GROUP BY Season, RoundNumber, Driver, Stint, upper(Compound)
  QUALIFY row_number() OVER (PARTITION BY Season, RoundNumber, Driver, Stint ORDER BY count(*) DESC, upper(Compound)) = 1),
run AS (SELECT s.*, t.Compound FROM stint s LEFT JOIN tyre t USING (Season, RoundNumber, Driver, Stint))
"""


def _laps(select: str) -> str:
    return with_stages(_LAPS + select)


_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VERSION)
LAP_TABLE_HISTORY = _laps(f"""
SELECT {_KEY}, CAST(row_number() OVER w AS INTEGER) AS Version, {', '.join(_VERSION)}, ReceivedAt AS ValidFrom,
       lead(ReceivedAt) OVER w AS ValidTo, CASE WHEN row_number() OVER w > 1 THEN {_CHANGED} END AS Changed
FROM version WINDOW w AS (PARTITION BY {_KEY} ORDER BY ReceivedAt)
""")

RACE_RESULTS = _laps("""
, final AS (
  SELECT *, start_us + lap_us AS finish, max(LapNumber) OVER (PARTITION BY Season, RoundNumber) - LapNumber AS behind
  FROM lap QUALIFY row_number() OVER (PARTITION BY Season, RoundNumber, Driver ORDER BY LapNumber DESC) = 1)
SELECT Season, RoundNumber, RaceName, Driver, Team,
       CAST(rank() OVER (PARTITION BY Season, RoundNumber ORDER BY behind, finish NULLS LAST) AS INTEGER) AS Place,
       LapNumber AS Laps, behind AS LapsBehind,
       CASE WHEN behind = 0 THEN (finish - min(finish) FILTER (WHERE behind = 0) OVER (PARTITION BY Season, RoundNumber)) / 1e6 END AS GapSec
FROM final
""")

RACE_OVERTAKES = _laps("""
, chart AS (
  SELECT *, rank() OVER (PARTITION BY Season, RoundNumber, LapNumber ORDER BY LapStartDate) AS place FROM lap WHERE LapStartDate IS NOT NULL),
move AS (
  SELECT a.Season, a.RoundNumber, a.RaceName, a.LapNumber, a.Driver, a.place AS p, b.place AS q
  FROM chart a JOIN chart b ON a.Season = b.Season AND a.RoundNumber = b.RoundNumber AND a.Driver = b.Driver AND b.LapNumber = a.LapNumber + 1)
SELECT m.Season, m.RoundNumber, m.RaceName, m.LapNumber, m.Driver, count(*) FILTER (WHERE o.p < m.p AND o.q > m.q) AS Passed,
       count(*) FILTER (WHERE o.p > m.p AND o.q < m.q) AS PassedBy
FROM move m JOIN move o USING (Season, RoundNumber, LapNumber) GROUP BY ALL
""")

TRACK_STATUS_PERIODS = _laps("""
, timed AS (SELECT *, start_us + lap_us AS end_us FROM lap WHERE start_us IS NOT NULL AND lap_us IS NOT NULL AND TrackStatus IS NOT NULL),
moment AS (SELECT Season, RoundNumber, start_us AS t FROM timed UNION SELECT Season, RoundNumber, end_us FROM timed),
status AS (SELECT DISTINCT Season, RoundNumber, RaceName, unnest(string_split(TrackStatus, '')) AS Status FROM timed WHERE TrackStatus <> ''),
state AS (
  SELECT s.Season, s.RoundNumber, s.RaceName, s.Status, m.t,
         2 * count(l.Driver) FILTER (WHERE contains(l.TrackStatus, s.Status)) > count(l.Driver) AS holds
  FROM status s JOIN moment m USING (Season, RoundNumber)
  LEFT JOIN timed l ON l.Season = s.Season AND l.RoundNumber = s.RoundNumber AND l.start_us <= m.t AND m.t < l.end_us
  GROUP BY ALL),
turn AS (
  SELECT * FROM state QUALIFY holds <> coalesce(lag(holds) OVER (PARTITION BY Season, RoundNumber, Status ORDER BY t), false)),
period AS (SELECT *, lead(t) OVER (PARTITION BY Season, RoundNumber, Status ORDER BY t) AS until FROM turn)
SELECT Season, RoundNumber, RaceName, Status, make_timestamptz(t) AS StartTime, make_timestamptz(until) AS EndTime FROM period WHERE holds
""")

PIT_STOP_LOSS = _laps("""
, normal AS (
  SELECT l.Season, l.RoundNumber, l.Driver, median(l.LapTimeSec) AS normal
  FROM lap l JOIN stint s USING (Season, RoundNumber, Driver, Stint) WHERE l.LapNumber NOT IN (s.lo, s.hi) GROUP BY ALL)
SELECT n.Season, n.RoundNumber, n.RaceName, n.Driver, CAST(n.place - 1 AS INTEGER) AS Stop, i.LapNumber AS InLap,
       p.Compound AS CompoundBefore, n.Compound AS CompoundAfter, i.TrackStatus, (o.start_us - i.start_us) / 1e6 - 2 * d.normal AS TimeLostSec
FROM run n JOIN run p ON n.Season = p.Season AND n.RoundNumber = p.RoundNumber AND n.Driver = p.Driver AND n.place = p.place + 1
LEFT JOIN lap i ON i.Season = p.Season AND i.RoundNumber = p.RoundNumber AND i.Driver = p.Driver AND i.LapNumber = p.hi AND n.lo = p.hi + 1
LEFT JOIN lap o ON o.Season = i.Season AND o.RoundNumber = i.RoundNumber AND o.Driver = i.Driver AND o.LapNumber = i.LapNumber + 2
LEFT JOIN normal d ON d.Season = n.Season AND d.RoundNumber = n.RoundNumber AND d.Driver = n.Driver
""")

STINT_SURVIVAL = _laps("""
, length AS (
  SELECT r.Compound, r.Laps, (SELECT count(*) FROM run o WHERE o.Compound = r.Compound AND o.Laps >= r.Laps) AS AtRisk,
         count(*) FILTER (WHERE from_last > 1) AS Changed
  FROM run r WHERE r.Compound IS NOT NULL GROUP BY r.Compound, r.Laps)
SELECT l.Compound, l.Laps, l.AtRisk, l.Changed,
       (SELECT product(1 - o.Changed / o.AtRisk) FROM length o WHERE o.Compound = l.Compound AND o.Laps <= l.Laps) AS ShareLeft
FROM length l
""")

TYRE_DROP_OFF = with_stages("""
, fitted AS (
  SELECT b.Season, b.Driver, b.RaceName, CAST(b.Stint AS INTEGER) AS Stint, CAST(b.LapNumber AS INTEGER) AS x, b.LapTimeSec AS y
  FROM base b JOIN slopes s ON b.Season = s.Season AND b.Driver = s.Driver AND b.RaceName = s.RaceName AND b.Stint = s.Stint
  WHERE b.Session = 'Race' AND b.LapInStint IS NOT NULL AND b.LapNumber IS NOT NULL),
split AS (
  SELECT c.Season, c.Driver, c.RaceName, c.Stint, c.x AS cut, regr_slope(f.y, f.x) FILTER (WHERE f.x < c.x) AS before,
         regr_slope(f.y, f.x) FILTER (WHERE f.x >= c.x) AS after,
         regr_syy(f.y, f.x) FILTER (WHERE f.x < c.x) - regr_sxy(f.y, f.x) FILTER (WHERE f.x < c.x) ** 2 / regr_sxx(f.y, f.x) FILTER (WHERE f.x < c.x)
         + regr_syy(f.y, f.x) FILTER (WHERE f.x >= c.x) - regr_sxy(f.y, f.x) FILTER (WHERE f.x >= c.x) ** 2 / regr_sxx(f.y, f.x) FILTER (WHERE f.x >= c.x) AS error,
         regr_syy(f.y, f.x) - regr_sxy(f.y, f.x) ** 2 / regr_sxx(f.y, f.x) AS single
  FROM (SELECT DISTINCT Season, Driver, RaceName, Stint, x FROM fitted) c JOIN fitted f USING (Season, Driver, RaceName, Stint)
  GROUP BY ALL HAVING count(DISTINCT f.x) FILTER (WHERE f.x < c.x) >= 3 AND count(DISTINCT f.x) FILTER (WHERE f.x >= c.x) >= 3)
SELECT Season, Driver, RaceName, Stint, cut AS DropOffLap, round(before, 10) AS SlopeBefore, round(after, 10) AS SlopeAfter,
       CASE WHEN round(single, 6) <> 0 THEN round(greatest(error, 0) / single, 10) END AS ErrorShare
FROM split QUALIFY row_number() OVER (PARTITION BY Season, Driver, RaceName, Stint ORDER BY round(greatest(error, 0), 6), cut) = 1
""")

QUERIES = {
    "lap_table_history": LAP_TABLE_HISTORY,
    "race_results": RACE_RESULTS,
    "race_overtakes": RACE_OVERTAKES,
    "track_status_periods": TRACK_STATUS_PERIODS,
    "pit_stop_loss": PIT_STOP_LOSS,
    "stint_survival": STINT_SURVIVAL,
    "tyre_drop_off": TYRE_DROP_OFF,
}
