"""Reports on small hand-made tables, with the values they should have."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pitwall.functions import lenient_number
from pitwall.operators import clean as C
from pitwall.operators import cluster as K
from pitwall.operators import current as U
from pitwall.operators import explore as X
from pitwall.operators import ingest as I
from pitwall.operators import races as W
from pitwall.operators import report as R
from pitwall.sources import load_tables
from tests.conftest import assert_same_rows
from tests.test_operators import calendar, clean_rows, feed_rows, lap


@pytest.fixture(scope="module")
def race(spark):
    """One race of three drivers; B has a stint of two laps after its first, D is never quick."""
    laps = [("A", 1, 90.0, 1), ("A", 2, 92.0, 1), ("B", 1, 91.0, 1), ("B", 2, 91.5, 2), ("B", 3, 95.0, 2), ("D", 1, 99.0, 1), ("A", 3, None, 1)]
    return feed_rows(spark, [(2030, 1, "Race", d, "T", n, sec, stint, True) for d, n, sec, stint in laps] + [(2030, 1, "Qualifying", "A", "T", 1, 80.0, 1, True)])


def test_one_session_as_delivered(spark, race):
    events = calendar(spark, [(2030, 1, "Alpha Grand Prix"), (2029, 1, "Old Grand Prix")])
    rows = I.single_session_laps(race, events).collect()
    assert len(rows) == 7 and {r.Driver for r in rows} == {"A", "B", "D"}
    assert I.single_session_laps(race, events, session="Qualifying").count() == 1
    assert I.single_session_laps(race, events, event="alpha grand prix").count() == 0


def test_exploring_one_session(spark, race):
    quick = X.session_quick_laps(race, calendar(spark))
    assert sorted((r.Driver, r.LapNumber, r.LapInStint) for r in quick.collect()) == [("A", 1, 1), ("A", 2, 2), ("B", 1, 1), ("B", 2, 1), ("B", 3, 2)]
    board = [tuple(r) for r in X.consistency_leaderboard(quick).collect()]
    assert [(d, n) for d, _, n in board] == [("A", 2), ("B", 3)]
    assert math.isclose(board[0][1], math.sqrt(2))
    assert [r.LapTimeSec for r in X.lap_trace(quick).collect()] == [91.0, 91.5, 95.0]
    assert [r.LapTimeSec for r in X.lap_trace(quick, "A").collect()] == [90.0, 92.0]


def test_missing_values_by_column(spark):
    table = spark.createDataFrame([("x", None, ""), (None, None, "y"), ("z", 1, "")], "b string, c int, a string")
    assert [tuple(r) for r in R.null_profile(table).collect()] == [("c", 2), ("b", 1), ("a", 0)]
    assert [tuple(r) for r in R.null_profile(table, top=1).collect()] == [("c", 2)]
    assert sorted(tuple(r) for r in R.raw_feed_null_profile(table).collect()) == [("a", 3, 0, 2), ("b", 3, 1, 0), ("c", 3, 2, 0)]


def test_counts_and_shapes(spark):
    table = spark.createDataFrame([("x",), ("y",), ("y",), (None,), ("x",), ("x",)], "k string")
    assert [tuple(r) for r in R.value_counts(table, "k").collect()] == [("x", 3), ("y", 2), (None, 1)]
    shapes = R.table_shape({"one": table, "two": table.limit(0).withColumn("n", F.lit(1))})
    assert sorted(tuple(r) for r in shapes.collect()) == [("one", 6, 1, ["k"]), ("two", 0, 2, ["k", "n"])]


def test_preview_comes_in_order(spark):
    rows = [lap(Driver=d, LapNumber=n, LapTimeSec=90.0) for d, n in (("B", 1), ("A", None), ("A", 2), ("A", 1), ("C", 1), ("D", 1))]
    assert [(r.Driver, r.LapNumber) for r in R.lap_preview(clean_rows(spark, rows)).collect()] == [("A", 1), ("A", 2), ("A", None), ("B", 1), ("C", 1)]


def test_approximate_cutoffs_stay_within_their_rank(spark):
    laps = spark.range(20_000).select(F.lit(2030).alias("Season"), F.lit("Race").alias("Session"), (F.col("id") * 7919 % 20_000).cast("double").alias("LapTimeSec"))
    row = C.approx_outlier_cutoffs(laps).first()
    assert row.Rows == 20_000 and abs(row.CutoffSec + 1 - 19_800) <= 21


def test_fixed_groups_are_scored_and_named(spark):
    z = spark.createDataFrame([(d, v, v, v, v) for d, v in (("A", -1.0), ("B", -0.5), ("C", 1.0))], ["Driver", *K.Z_FEATURES])
    groups = spark.createDataFrame([("A", "fast"), ("B", "fast"), ("C", "slow")], "Driver string, Kind string")
    rows = [tuple(r) for r in K.fixed_group_labels(z, groups, "Kind").orderBy("ClusterId").collect()]
    assert rows == [("fast", 2, 3.0, 0, "Elite All-Rounders"), ("slow", 1, -4.0, 1, "Strong Race Managers")]


def test_any_text_gives_its_number_or_null(spark):
    cases = {
        "1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0, "1.5E-2": 0.015, "0": 0.0, "1e-400": 0.0, "9" * 5000: None, "abc": None, "": None, None: None,
        "NaN": None, "inf": None, "1_000": None, "0x1f": None, "12d": None, "1e999": None, ".": None, "1 2": None, "\t1": None, "1\n": None, "１": None, "--1": None, "1e": None,
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "i int, t string").select("i", lenient_number("t").alias("n")).collect()
    assert {list(cases)[r.i]: r.n for r in rows} == cases


def test_types_that_fit_text_columns(spark):
    rows = [("1", "0 days 00:01:00", "1", "NaT"), ("2e1", "00:01:30.5", "x", ""), (None, "NaT", "0 days 00:01:00", None), ("-3", "", "a", None)]
    found = {r.Column: tuple(r)[1:] for r in R.feed_type_profile(spark.createDataFrame(rows, "n string, d string, `odd name` string, e string")).collect()}
    assert found == {
        "n": (3, 3, 0, -3.0, 20.0, None, "number"), "d": (2, 0, 2, None, None, None, "duration"),
        "odd name": (4, 1, 1, 1.0, 1.0, "a", "text"), "e": (0, 0, 0, None, None, None, "text"),
    }


def test_history_gives_the_lap_table_of_any_moment(spark, small_folder):
    feed = load_tables(spark, small_folder).feed
    history = U.lap_history(feed)
    for moment in (datetime(2030, 6, 1, tzinfo=UTC), datetime(2031, 5, 5, 14, 30, tzinfo=UTC), datetime(2035, 1, 1, tzinfo=UTC)):
        then = U.current_laps(feed.where(F.col("ReceivedAt") <= F.lit(moment))).drop("Deliveries")
        assert_same_rows(U.laps_at(history, F.lit(moment)).collect(), then.collect())


def test_overtakes_do_not_depend_on_the_ranges(spark):
    orders = {1: "ABCDEFGH", 2: "CABHDEGF", 3: "HGFEDCBA"}
    rows = [(2030, 1, "R", n, d, 1 + place) for n, order in orders.items() for place, d in enumerate(order)]
    rows += [(2030, 1, "R", 1, "X", 4), (2030, 1, "R", 2, "X", 9)]  # beside D on the first lap
    chart = spark.createDataFrame(rows, "Season int, RoundNumber int, RaceName string, LapNumber int, Driver string, RunningOrder int")
    places = {(n, d): p for *_, n, d, p in rows}
    moves = [(n, d, p, places[n + 1, d]) for (n, d), p in places.items() if (n + 1, d) in places]
    expected = sorted(
        (n, d, sum(m == n and a < p and b > q for m, _, a, b in moves), sum(m == n and a > p and b < q for m, _, a, b in moves)) for n, d, p, q in moves
    )
    for size in (1, 3, 100):
        assert sorted(tuple(r)[3:] for r in W.race_overtakes(chart, size).collect()) == expected


def test_status_holds_for_more_than_half_of_the_laps(spark):
    start = datetime(2030, 3, 1, 14, tzinfo=UTC)
    laps = [(2030, 1, "R", start + timedelta(seconds=a), timedelta(seconds=b - a), s) for a, b, s in ((0, 90, "1"), (10, 100, "4"), (20, 110, "4"))]
    table = spark.createDataFrame(laps, "Season int, RoundNumber int, RaceName string, LapStartDate timestamp, LapTime interval day to second, TrackStatus string")
    for seconds in (1, 60, 3600):
        periods = W.track_status_periods(table, seconds).select("Status", F.unix_seconds("StartTime") - int(start.timestamp()), F.unix_seconds("EndTime") - int(start.timestamp()))
        assert sorted(map(tuple, periods.collect())) == [("1", 0, 10), ("4", 20, 110)]


def test_status_is_looked_at_closely_only_where_it_may_change(spark, monkeypatch):
    start, looked_at = datetime(2030, 3, 1, 14, tzinfo=UTC), []
    monkeypatch.setattr(W, "stored_small", lambda df: looked_at.append(df.count()) or df)
    laps = [(4 * d + 90 * n, 4 * d + 90 * n + 90, "4" if n == 20 else "1") for d in range(20) for n in range(40)]
    rows = [(2030, 1, "R", start + timedelta(seconds=a), timedelta(seconds=b - a), s) for a, b, s in laps]
    table = spark.createDataFrame(rows, "Season int, RoundNumber int, RaceName string, LapStartDate timestamp, LapTime interval day to second, TrackStatus string")
    periods = W.track_status_periods(table).select("Status", F.unix_seconds("StartTime") - int(start.timestamp()), F.unix_seconds("EndTime") - int(start.timestamp()))
    expected, since = [], {}
    for at in sorted({t for a, b, _ in laps for t in (a, b)}):
        now = [s for a, b, s in laps if a <= at < b]
        for s in "14":
            holds = 2 * now.count(s) > len(now)
            if holds and s not in since:
                since[s] = at
            elif not holds and s in since:
                expected.append((s, since.pop(s), at))
    assert sorted(map(tuple, periods.collect())) == sorted(expected)
    assert looked_at[0] < 60  # of 736 ranges of ten seconds, for two statuses


def test_history_shuffles_laps_once(spark, small_folder, capsys):
    U.lap_history(load_tables(spark, small_folder).feed).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
