"""Operator rules on small hand-made lap tables (edge cases of the season jobs)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import clean as C
from pitwall.operators import cluster as K
from pitwall.operators import ingest as I
from pitwall.operators import metrics as M
from pitwall.session import small_broadcasts, small_tasks


def _t(sec: float | None) -> str | None:
    if sec is None:
        return None
    whole = int(sec)
    frac = round((sec - whole) * 1_000_000)
    return f"0 days 00:{whole // 60:02d}:{whole % 60:02d}.{frac:06d}"


def feed_rows(spark, rows):
    """Feed rows from (season, round, session, driver, team, lap, seconds, stint, accurate)."""
    full = []
    for season, rnd, session, driver, team, lap, sec, stint, accurate in rows:
        full.append(
            (season, rnd, session, driver, team, float(lap) if lap is not None else None, _t(sec),
             None, None, None, "SOFT", None, float(stint) if stint is not None else None, None, "1",
             accurate, None, None)
        )
    return spark.createDataFrame(full, schemas.FEED)


def calendar(spark, events=((2030, 1, "Alpha Grand Prix"),)):
    rows = [(s, r, n, n, "Loc", "Land", None, "conventional") for s, r, n in events]
    schema = schemas.CALENDAR
    from datetime import datetime, timezone

    rows = [r[:6] + (datetime(2030, 3, 1, tzinfo=timezone.utc),) + r[7:] for r in rows]
    return spark.createDataFrame(rows, schema)


def clean_rows(spark, rows):
    """Clean laps from dicts; missing fields are NULL."""
    names = schemas.names(schemas.CLEAN_LAPS)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.CLEAN_LAPS)


def lap(**kw):
    base = dict(Season=2030, RaceName="Alpha Grand Prix", Circuit="Alpha Grand Prix", Session="Race",
                Team="T1", Compound="SOFT", TrackType="Mixed")
    base.update(kw)
    return base


def test_quick_laps_keep_strictly_under_ratio(spark):
    rows = [(2030, 1, "Race", f"D{i}", "T", i, s, 1, True) for i, s in enumerate([100, 106.9, 107.1, None])]
    got = sorted(r.LapTimeSec for r in I.quick_laps(feed_rows(spark, rows)).collect())
    assert got == [100.0, 106.9]


def test_fetch_drops_testing_and_unknown_rounds(spark):
    rows = [
        (2030, 1, "Race", "A", "T", 1, 90.0, 1, True),
        (2030, 0, "Race", "A", "T", 1, 90.0, 1, True),
        (2030, 7, "Race", "A", "T", 1, 90.0, 1, True),
        (2030, 1, "Practice 1", "A", "T", 1, 90.0, 1, True),
    ]
    cal = calendar(spark, ((2030, 0, "Pre-Season Testing"), (2030, 1, "Alpha Grand Prix")))
    got = I.fetch_laps(feed_rows(spark, rows), cal).collect()
    assert [(r.RaceName, r.Session) for r in got] == [("Alpha Grand Prix", "Race")]


def test_missing_sessions_reports_sessions_without_rows(spark):
    rows = [(2030, 1, "Race", "A", "T", 1, None, 1, True)]  # a row with no lap time still counts
    got = I.missing_sessions(feed_rows(spark, rows), calendar(spark)).collect()
    assert [(r.RoundNumber, r.Session) for r in got] == [(1, "Qualifying")]


def _validated(spark, secs, session="Race"):
    rows = [(2030, 1, session, f"D{i}", "T", i + 1, s, 1, True) for i, s in enumerate(secs)]
    raw = I.fetch_laps(feed_rows(spark, rows), calendar(spark), ratio=100.0)
    return C.validate(C.with_seconds(raw))


def test_trim_drops_slowest_and_constant_groups_empty(spark):
    got = sorted(r.LapTimeSec for r in _validated(spark, [1, 2, 3, 4, 10]).collect())
    assert got == [1.0, 2.0, 3.0, 4.0]
    assert _validated(spark, [90, 90, 90]).count() == 0


def test_validation_audit_from_given_validated_laps_matches_its_own(spark):
    rows = [(2030, 1, "Race", f"D{i}", "T", i + 1, s, 1, True) for i, s in enumerate([1, 2, 3, 4, 10])]
    rows += [(2030, 1, "Qualifying", "Q", "T", 1, None, 1, True), (2030, 1, "Race", "X", "T", 9, 5, 1, False)]
    raw = I.fetch_laps(feed_rows(spark, rows), calendar(spark), ratio=100.0)
    own = sorted(tuple(r) for r in C.validation_audit(raw).collect())
    given = C.validation_audit(raw, validated=C.validate(C.with_seconds(raw)))
    assert sorted(tuple(r) for r in given.collect()) == own
    assert own == [(2030, "Race", 6, 4, 2)]


def test_lap_in_stint_counts_surviving_laps_without_gaps(spark):
    rows = [(2030, 1, "Race", "A", "T", n, 90.0 + n / 100, 1, True) for n in (2, 3, 7)]
    rows.append((2030, 1, "Race", "A", "T", 9, 91.0, None, True))
    rows.append((2030, 1, "Race", "B", "T", 1, 99.0, 1, True))  # keeps the cutoff above A's laps
    raw = I.fetch_laps(feed_rows(spark, rows), calendar(spark))
    laps = C.with_lap_in_stint(C.with_seconds(raw)).where(F.col("Driver") == "A")
    got = sorted((r.LapNumber, r.LapInStint) for r in laps.collect())
    assert got == [(2, 1), (3, 2), (7, 3), (9, None)]


def test_pooled_deviation_and_ranks(spark):
    base = clean_rows(spark, [
        lap(Driver="A", LapTimeSec=80.0, NormalizedPace=1.0, RaceName="X"),
        lap(Driver="A", LapTimeSec=100.0, NormalizedPace=1.0, RaceName="Y"),
        lap(Driver="B", LapTimeSec=90.0, NormalizedPace=1.01),
    ])
    cons = {r.Driver: r for r in M.driver_consistency(M.driver_profile(base)).collect()}
    assert math.isclose(cons["A"].ConsistencyStdSec, 14.142135623730951)
    assert cons["A"].ConsistencyRank == 1
    assert cons["B"].ConsistencyStdSec is None and cons["B"].ConsistencyRank is None


def test_team_baselines_driver_weighted_and_lap_weighted(spark):
    base = clean_rows(spark, [lap(Driver="A", LapTimeSec=90.0, NormalizedPace=1.0)] * 3
                      + [lap(Driver="B", LapTimeSec=91.0, NormalizedPace=1.04)])
    pace = M.driver_pace(base)
    team = M.team_pace(pace).collect()[0]
    assert math.isclose(team.TeamAvgNormalizedPace, 1.02)
    track = M.team_track_type_pace(M.team_track_cells(base)).collect()[0]
    assert math.isclose(track.TeamTrackPace, 1.01)
    deltas = M.teammate_delta(pace).agg(F.sum("DeltaToTeamAvg")).collect()[0][0]
    assert abs(deltas) < 1e-12


def test_two_teams_on_one_track_type_are_lap_weighted(spark):
    # Driver A: +0.01 against team T1 over 3 laps, -0.01 against team T2 over 1 lap.
    rows = [lap(Driver="A", Team="T1", LapTimeSec=90.0, NormalizedPace=1.02)] * 3
    rows += [lap(Driver="B", Team="T1", LapTimeSec=90.0, NormalizedPace=1.00)] * 3
    rows += [lap(Driver="A", Team="T2", LapTimeSec=90.0, NormalizedPace=1.00)]
    rows += [lap(Driver="C", Team="T2", LapTimeSec=90.0, NormalizedPace=1.02)]
    got = {r.Driver: r for r in M.team_track_delta(M.team_track_cells(clean_rows(spark, rows))).collect()}
    assert math.isclose(got["A"].DeltaToTeamMixed, 0.005, abs_tol=1e-12)
    assert math.isclose(got["A"].AvgAbsTrackTypeTeamDelta, 0.01, abs_tol=1e-12)
    assert got["A"].DeltaToTeamStreet is None


def test_no_qualifying_gives_null_delta_and_false_flag(spark):
    base = clean_rows(spark, [lap(Driver="A", LapTimeSec=90.0, NormalizedPace=1.0)])
    row = M.session_pace_split(M.driver_profile(base)).collect()[0]
    assert row.QualiAvgNormalizedPace is None and row.RaceMinusQualiDelta is None
    assert row.SundayOverperformer is False


def test_stint_slope_and_short_stints_left_out(spark):
    rows = [lap(Driver="A", Stint=1, LapInStint=i + 1, LapTimeSec=t, NormalizedPace=1.0)
            for i, t in enumerate([90.0, 90.1, 90.2])]
    rows += [lap(Driver="A", Stint=2, LapInStint=i + 1, LapTimeSec=t, NormalizedPace=1.0)
             for i, t in enumerate([91.0, 91.5])]
    slopes = M.stint_slopes(clean_rows(spark, rows)).collect()
    assert len(slopes) == 1 and slopes[0].Stint == 1
    assert math.isclose(slopes[0].DegradationSlopeSecPerLap, 0.1, rel_tol=1e-9)


def test_compound_tie_goes_soft_and_counts_are_null_when_absent(spark):
    base = clean_rows(spark, [
        lap(Driver="A", Compound="soft", LapTimeSec=90.0, NormalizedPace=1.01),
        lap(Driver="A", Compound="HARD", LapTimeSec=90.0, NormalizedPace=1.01),
        lap(Driver="A", Compound="MEDIUM ", LapTimeSec=90.0, NormalizedPace=1.0),
    ])
    row = M.compound_performance(M.driver_profile(base)).collect()[0]
    assert row.BestDryCompound == "SOFT"
    assert row.MediumLaps is None and row.SoftLaps == 1


def test_modal_team_tie_goes_to_first_name(spark):
    base = clean_rows(spark, [lap(Driver="A", Team=t, LapTimeSec=90.0, NormalizedPace=1.0) for t in "baba"])
    row = M.driver_team(base).collect()[0]
    assert (row.Team, row.TeamLaps, row.Teams) == ("a", 2, 2)


def test_empty_input_keeps_full_schema(spark):
    base = clean_rows(spark, [])
    profile = M.driver_profile(base)
    assert M.compound_performance(profile).count() == 0
    thresholds = M.field_thresholds(M.driver_pace(base), M.driver_consistency(profile)).collect()
    assert thresholds[0].Drivers == 0 and thresholds[0].PaceThreshold is None


def test_imputation_and_population_scaling(spark):
    rows = [("A", "T", 1.0, 1.0, 0.1, 0.0), ("B", "T", 3.0, 2.0, None, 0.0), ("C", "T", None, 3.0, None, 0.0)]
    df = spark.createDataFrame(rows, "Driver string, Team string, " + ", ".join(f"{f} double" for f in K.FEATURES))
    got = {r.Driver: r for r in K.cluster_features(df).collect()}
    assert got["C"].AvgNormalizedPace == 2.0
    assert math.isclose(got["A"].ZConsistencyStdSec, -1.224744871391589)
    assert got["B"].ZConsistencyStdSec == 0.0
    assert got["A"].ZAvgDegradationSlopeSecPerLap == 0.0  # constant after imputation
    assert got["A"].ZRaceMinusQualiDelta == 0.0


def test_single_driver_is_one_elite_cluster(spark):
    df = spark.createDataFrame([("A", "T") + (0.0,) * 8], "Driver string, Team string, "
                               + ", ".join(f"{f} double" for f in K.FEATURES + K.Z_FEATURES))
    got = K.cluster_drivers(df).assignments.collect()
    assert [(r.ClusterId, r.ClusterLabel) for r in got] == [(0, "Elite All-Rounders")]


def test_all_kmeans_starts_share_their_jobs(spark):
    points = [(f"D{i:03d}", *[math.sin(i * 7.3 + j) + (i % 4) * (j + 1) for j in range(4)]) for i in range(200)]
    z = spark.createDataFrame(points, ["Driver", *K.Z_FEATURES]).localCheckpoint()
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    runs, centres = K.kmeans_starts(z, 4)
    assert len(set(tracker.getJobIdsForGroup(None)) - before) < 100
    assert [r.seed for r in runs] == list(range(42, 62)) and len(centres) == 4
    again, same = K.kmeans_starts(z, 4)
    assert (again, same) == (runs, centres)


def test_sizes_are_lowered_for_a_while_and_never_raised(spark):
    for key, lowered, size in (
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", small_tasks, 8 << 20), ("spark.sql.autoBroadcastJoinThreshold", small_broadcasts, 1 << 20),
    ):
        before = spark.conf.get(key)
        with lowered(spark):
            assert spark.conf.get(key) == str(size)
        assert spark.conf.get(key) == before
        spark.conf.set(key, "64k")
        with lowered(spark):
            assert spark.conf.get(key) == "64k"
        spark.conf.set(key, before)
