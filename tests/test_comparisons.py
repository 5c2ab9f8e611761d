"""Current laps, race charts, tyre strategies and driver comparisons on small hand-made tables."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from pitwall import schemas
from pitwall.operators import compare as P
from pitwall.operators import current as U
from tests.test_operators import calendar, clean_rows, lap

NOON = datetime(2030, 3, 1, 12, tzinfo=timezone.utc)


def feed(spark, *rows):
    """Feed rows from dicts; missing fields are those of a first lap, or NULL."""
    base = dict(Season=2030, RoundNumber=1, SessionName="Race", Driver="A", LapNumber=1.0, ReceivedAt=NOON)
    names = schemas.names(schemas.FEED)
    return spark.createDataFrame([tuple((base | r).get(n) for n in names) for r in rows], schemas.FEED)


def test_latest_version_of_a_lap_is_taken_whole(spark):
    later = NOON + timedelta(hours=1)
    rows = feed(
        spark,
        dict(Team="Old", LapTime="0 days 00:01:30.5", Compound="SOFT"),
        dict(Team="New", LapTime="NaT", ReceivedAt=later),
        dict(Team="New", LapTime="00:01:31.25", ReceivedAt=later, Stint=2.0),
        dict(Team=None, LapTime="00:01:00", ReceivedAt=later),
        dict(LapNumber=None), dict(LapNumber=None),
    )
    got = U.times_in_seconds(U.current_laps(rows)).collect()
    assert len(got) == 1
    assert (got[0].Team, got[0].LapTimeSec, got[0].Compound, got[0].Stint, got[0].Deliveries) == ("New", 91.25, None, 2, 4)
    assert U.laps_without_number(rows).count() == 2


def test_lap_chart_orders_by_start_and_shares_places(spark):
    starts = {"A": 0, "B": 0, "C": 1.5, "D": 4}
    rows = feed(spark, *[dict(Driver=d, LapStartDate=NOON + timedelta(seconds=s)) for d, s in starts.items()], dict(Driver="E"))
    laps = U.championship_race_laps(U.current_laps(rows), calendar(spark))
    got = sorted((r.Driver, r.RunningOrder, r.GapToLeaderSec, r.GapAheadSec) for r in U.race_lap_chart(laps).collect())
    assert got == [("A", 1, 0.0, None), ("B", 1, 0.0, None), ("C", 3, 1.5, 1.5), ("D", 4, 4.0, 2.5)]


def test_tyre_strategy_lists_stints_in_order(spark):
    tyres = [(1, "soft"), (1, "SOFT"), (1, None), (2, "HARD"), (10, None)]
    rows = [dict(LapNumber=float(i), Stint=float(s), Compound=c) for i, (s, c) in enumerate(tyres)]
    laps = U.championship_race_laps(U.current_laps(feed(spark, *rows, rows[3])), calendar(spark))
    row = U.race_tyre_strategy(laps).collect()[0]
    assert (row.Stints, row.Compounds, row.StintLaps) == (3, ["SOFT", "HARD", None], [3, 1, 1])


def test_ideal_lap_joins_best_sectors(spark):
    sectors = {"A": [(30.0, 40.0, 30.0), (31.0, 38.0, 30.0)], "B": [(30.1, 38.0, 29.9)], "C": [(30.0, None, 30.0)]}
    rows = [lap(Driver=d, LapTimeSec=sum(x or 40.0 for x in s), Sector1Sec=s[0], Sector2Sec=s[1], Sector3Sec=s[2])
            for d, laps in sectors.items() for s in laps]
    got = {r.Driver: r for r in P.sector_ideal_laps(clean_rows(spark, rows)).collect()}
    assert (got["A"].BestLapSec, got["A"].IdealLapSec, got["A"].TimeLeftSec) == (99.0, 98.0, 1.0)
    assert [got[d].IdealLapRank for d in "ABC"] == [1, 1, None]


def test_teammates_with_equal_times_neither_win_nor_lose(spark):
    rows = [lap(Driver=d, Team=t, Session="Qualifying", LapTimeSec=s, NormalizedPace=1.0)
            for d, t, s in [("A", "T", 80.0), ("B", "T", 81.0), ("C", "T", 81.0), ("D", "U", 70.0)]]
    got = sorted(tuple(r) for r in P.teammate_qualifying_record(clean_rows(spark, rows)).collect())
    assert got == [(2030, "A", 1, 2, 2, 0, 1.0), (2030, "B", 1, 2, 0, 1, 0.0), (2030, "C", 1, 2, 0, 1, 0.0), (2030, "D", 1, 0, 0, 0, None)]


def test_adjusted_pace_matches_a_dense_ridge_regression(spark):
    rng = random.Random(3)
    rows = [lap(Driver=f"D{rng.randrange(6)}", RaceName=f"R{rng.randrange(4)}", Compound=rng.choice(["SOFT", "soft", "HARD ", None]),
                LapInStint=rng.randrange(1, 20), LapTimeSec=90.0, NormalizedPace=1 + rng.random() / 10) for _ in range(80)]
    terms = [["mean", f"d{r['Driver']}", f"e{r['RaceName']}", f"c{(r['Compound'] or '-').upper()}"] for r in rows]
    names = sorted({t for ts in terms for t in ts})
    x = np.array([[float(n in ts) for n in names] + [r["LapInStint"]] for ts, r in zip(terms, rows)])
    penalty = np.diag([float(n != "mean") for n in names] + [1.0])
    fitted = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r["NormalizedPace"] for r in rows]))
    effect = dict(zip(names, fitted))
    got = {r.Driver: r for r in P.adjusted_driver_pace(clean_rows(spark, rows)).collect()}
    assert sum(r.Laps for r in got.values()) == 80
    for driver, r in got.items():
        own = [x["NormalizedPace"] for x in rows if x["Driver"] == driver]
        assert math.isclose(r.AdjustedPace, effect["mean"] + effect[f"d{driver}"], rel_tol=1e-10)
        assert math.isclose(r.AvgNormalizedPace, sum(own) / len(own), rel_tol=1e-12)
    assert P.adjusted_driver_pace(clean_rows(spark, [])).count() == 0
