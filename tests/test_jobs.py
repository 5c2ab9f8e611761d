"""Whole jobs: sinks, partition refresh, incremental runs, clustering laws, plans."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import clean as C
from pitwall.operators import cluster as K
from pitwall.operators import ingest as I
from pitwall.operators import metrics as M
from pitwall.plans import queries, refresh
from pitwall.plans.season import SeasonJob, read_clean_table, write_season_scorecards
from pitwall.sources import files as io
from pitwall.sources import LandedTables, load_tables
from pitwall.streaming.incremental import IncrementalLapJob, StreamLayout
from tests.conftest import assert_same_rows
from tests.test_operators import calendar, feed_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_roundtrip_keeps_text_and_reads_integers_written_as_floats(spark):
    # Invented rows with awkward text: commas, quotes, accents, an empty string.
    rows = [("Ærø, \"quoted\"", 3, "", 1.5), ("plain", None, "x", None)]
    df = spark.createDataFrame(rows, "a string, n int, e string, d double")
    path = os.path.join(_scratch(), "t")
    io.write_csv(df, path)
    back = io.read_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(
        [("Ærø, \"quoted\"", 3, None, 1.5), ("plain", None, "x", None)], key=str
    )
    # Another tool may write integers as 3.0; they still read back as int.
    other = os.path.join(_scratch(), "o")
    spark.createDataFrame([("z", 3.0, "q", 2.0)], "a string, n double, e string, d double").write.option(
        "header", True
    ).csv(other)
    assert io.read_csv(spark, other, df.schema).collect()[0].n == 3


def test_report_sink_single_file_keeps_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 500).alias("k"))
    path = os.path.join(_scratch(), "r")
    io.write_csv(df, path, ["k"], single_file=True)
    assert len(io.data_files(spark, path, "csv")) == 1
    got = [r.k for r in io.read_csv(spark, path, df.schema).collect()]
    assert got == sorted(got)


def test_partitioned_clean_table_reads_back_whole_and_by_partition(spark, small_folder):
    job = SeasonJob.from_folder(spark, small_folder)
    path = os.path.join(_scratch(), "clean")
    io.write_parquet(job.clean, path, partition_by=refresh.PARTITION_COLUMNS)
    back = read_clean_table(spark, path)
    assert_same_rows(back.collect(), job.clean.collect())
    one = back.where((F.col("Season") == 2030) & (F.col("Session") == "Race"))
    assert "PartitionFilters: [isnotnull(Season" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == job.clean.where((F.col("Season") == 2030) & (F.col("Session") == "Race")).count()


def test_session_upsert_equals_full_clean_and_is_idempotent(spark, small_folder):
    t = load_tables(spark, small_folder)
    path = os.path.join(_scratch(), "up")
    stored = refresh.session_upsert(spark, t.feed, t.calendar, t.track_types, path)
    full = SeasonJob(t, store=False).clean
    assert_same_rows(stored.collect(), full.collect())
    _, late = refresh.split_landed(t.feed, "2031-06-01 00:00:00")
    refresh.refresh_clean_table(spark, t.feed, late, t.calendar, t.track_types, path)
    assert_same_rows(read_clean_table(spark, path).collect(), full.collect())


def test_incremental_job_survives_restarts_and_matches_batch(spark, small_folder):
    t = load_tables(spark, small_folder)
    landing = os.path.join(_scratch(), "landing")
    # Land the feed in four files, in landing order, to emulate arrival.
    ordered = t.feed.withColumn("_part", F.ntile(4).over(Window.orderBy("ReceivedAt")))
    parts = [ordered.where(F.col("_part") == i).drop("_part") for i in range(1, 5)]
    layout = StreamLayout(os.path.join(_scratch(), "stream"))
    job = IncrementalLapJob(spark, t.calendar, t.track_types, layout, keep_session_fastest=True, keep_driver_pace=True)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        # Each run stops when the files present are done; the next resumes from the checkpoint.
        job.run(os.path.join(landing, "*"), files_per_batch=1)
    batch = SeasonJob(t, store=False)
    assert_same_rows(job.clean_table().collect(), batch.clean.collect())
    assert_same_rows(job.raw_table().collect(), batch.raw.collect())
    assert_same_rows(job.session_fastest_board().collect(), C.session_fastest(batch.clean).collect())
    assert_same_rows(job.driver_pace_board().collect(), M.driver_pace(M.base_laps(batch.clean)).collect())
    job.run(os.path.join(landing, "*"))  # nothing new: state unchanged
    assert_same_rows(job.clean_table().collect(), batch.clean.collect())


def test_clusters_are_stable_and_repeatable(spark, small_folder):
    job = SeasonJob.from_folder(spark, small_folder)
    z = job.features
    first = job.clustering.assignments
    again = K.cluster_drivers(z).assignments
    a = {r.Driver: r.ClusterId for r in first.collect()}
    assert a == {r.Driver: r.ClusterId for r in again.collect()}
    rows = z.join(first, "Driver").collect()
    cents = {}
    for r in rows:
        cents.setdefault(r.ClusterId, []).append([r[c] for c in K.Z_FEATURES])
    means = {g: [sum(col) / len(v) for col in zip(*v)] for g, v in cents.items()}
    for r in rows:
        own = sum((x - m) ** 2 for x, m in zip([r[c] for c in K.Z_FEATURES], means[r.ClusterId]))
        for g, m in means.items():
            other = sum((x - y) ** 2 for x, y in zip([r[c] for c in K.Z_FEATURES], m))
            assert own <= other + 1e-9
    scores = job.clustering.centroids.orderBy("ClusterId").collect()
    assert all(a.ClusterScore >= b.ClusterScore for a, b in zip(scores, scores[1:]))
    assert sum(s.Members for s in scores) == len(rows)
    for c in ("CentroidPace", "CentroidConsistency"):
        assert abs(sum(s[c] * s.Members for s in scores)) < 1e-9


def test_scorecard_laws(spark, small_folder):
    job = SeasonJob.from_folder(spark, small_folder)
    card = job.scorecard
    assert card.columns == schemas.names(schemas.SCORECARD)
    for r in card.collect():
        laps = [r[c] for c in ("LapsHighSpeed", "LapsMixed", "LapsStreet", "LapsTechnical") if r[c]]
        assert sum(laps) == r.TotalLaps
    minima = job.clean.groupBy("Season", "RaceName", "Session").agg(F.min("NormalizedPace").alias("m"))
    assert all(math.isclose(r.m, 1.0) for r in minima.collect())


def test_plans_have_no_python_udfs_and_no_single_partition_lap_work(spark, small_folder):
    job = SeasonJob.from_folder(spark, small_folder, store=False)
    for df in (job.clean, job.metrics):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Lap rows never meet in one partition: the clean job shuffles only by keys.
    assert "SinglePartition" not in job.clean._jdf.queryExecution().executedPlan().toString()


def test_csv_keeps_spaces_around_text(spark):
    # Made-up values: what matters is the space before and after.
    rows = [("HARD ", " lead"), (' a,"b" ', "é ")]
    df = spark.createDataFrame(rows, "a string, b string")
    path = os.path.join(_scratch(), "s")
    io.write_csv(df, path)
    assert sorted(map(tuple, io.read_csv(spark, path, df.schema).collect())) == sorted(rows)


def test_streams_read_a_feed_stored_as_a_folder_and_resume(spark, small_folder):
    folder = _scratch()
    t = load_tables(spark, small_folder)
    t.feed.repartition(3).write.parquet(f"{folder}/session_laps.parquet")
    t.calendar.write.parquet(f"{folder}/race_calendar.parquet")
    t.track_types.write.parquet(f"{folder}/track_types.parquet")
    expected = SeasonJob(t, store=False)
    assert_same_rows(queries.raw_lap_stream_ingest(spark, folder).collect(), expected.raw.collect())
    # New files are added to what an earlier call has stored.
    t.feed.limit(0).write.mode("append").parquet(f"{folder}/session_laps.parquet")
    again = queries.raw_lap_stream_ingest(spark, folder)
    assert_same_rows(again.collect(), expected.raw.collect())
    assert all("raw_lap_stream" in f for f in again.inputFiles())


def test_a_slice_that_loses_all_its_rows_is_emptied(spark):
    # A late, very fast, inaccurate lap makes every other lap of the session slow.
    first = [(2030, 1, "Race", f"D{i}", "T", 1, 90.0 + i, 1, True) for i in range(4)]
    late = [(2030, 1, "Race", "X", "T", 1, 20.0, 1, False)]
    events, types = calendar(spark), spark.createDataFrame([], schemas.TRACK_TYPES)
    feed, new = feed_rows(spark, first + late), feed_rows(spark, late)
    path = os.path.join(_scratch(), "laps")
    slices = [(2030, "Race")]
    refresh.replace_slices(refresh.clean_slices(feed_rows(spark, first), events, types, slices), path, slices)
    assert read_clean_table(spark, path).count() == 3
    refresh.refresh_clean_table(spark, feed, new, events, types, path)
    assert read_clean_table(spark, path).count() == 0


def test_only_named_slices_are_replaced(spark):
    columns = "Season int, Session string, Driver string"
    path = os.path.join(_scratch(), "slices")
    first = [(2030, "Race", "A"), (2030, "Qualifying", "A"), (2031, "Race", "A"), (2031, "Qualifying", "A")]
    refresh.replace_slices(spark.createDataFrame(first, columns), path, [r[:2] for r in first])
    kept = set(f for f in spark.read.parquet(path).inputFiles() if "2031" in f)
    refresh.replace_slices(spark.createDataFrame([(2030, "Race", "B")], columns), path, [(2030, "Race"), (2030, "Qualifying")])
    table = spark.read.schema(columns).parquet(path)
    assert_same_rows(table.select("Season", "Session", "Driver").collect(), [(2030, "Race", "B"), *first[2:]])
    assert kept <= set(table.inputFiles())


def test_a_season_without_laps_gets_empty_reports(spark, small_folder):
    t = load_tables(spark, small_folder)
    out = _scratch()
    old = os.path.join(out, "2030", "driver_scorecard")
    io.write_csv(spark.createDataFrame([("A",)], "Driver string"), old)
    emptied = LandedTables(t.feed.limit(0), t.calendar, t.track_types)
    assert write_season_scorecards(spark, emptied, out, 2030).count() == 0
    assert io.read_csv(spark, old, schemas.SCORECARD).count() == 0


def test_a_rerun_replaces_the_output(spark, small_folder):
    files = [set(queries.race_lap_fetch(spark, small_folder).inputFiles()) for _ in range(2)]
    assert {os.path.dirname(f) for f in files[0]} == {os.path.dirname(f) for f in files[1]}
    assert not files[0] & files[1]


def test_one_season_equals_the_pooled_report_of_that_season(spark, small_folder):
    pooled = SeasonJob.from_folder(spark, small_folder).clean.where("Season = 2030")
    assert_same_rows(SeasonJob.from_folder(spark, small_folder, season=2030).clean.collect(), pooled.collect())


def test_reports_without_reference_sql_have_their_columns_and_keys(spark, small_folder):
    keys = {
        "season_driver_summary": ["Season", "Driver"],
        "single_race_consistency": ["Driver"],
        "session_fastest_stream": ["Season", "RaceName", "Session"],
        "live_driver_pace": ["Driver"],
        "season_report_run": ["Output"],
        "single_race_exploration": None,
        "driver_lap_trace": None,
    }
    for name, key in keys.items():
        df = getattr(queries, name)(spark, small_folder)
        rows = df.count()
        assert rows > 0, name
        if key:
            assert df.select(*key).distinct().count() == rows, name


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_clean_steps_read_stored_seconds_instead_of_duration_texts(spark, small_folder):
    job = SeasonJob.from_folder(spark, small_folder)
    streamed = C.clean_laps(I.fetch_laps(job.tables.feed, job.tables.calendar), job.tables.track_types)
    for laps in (job.validated, job.clean_rows, streamed):
        assert "LapTime#" not in _plan(laps) and "RLIKE" not in _plan(laps)
    assert_same_rows(streamed.collect(), job.clean_rows.collect())


def test_season_summary_adds_up_a_drivers_laps_once(spark, small_folder):
    summary = M.season_driver_summary(SeasonJob.from_folder(spark, small_folder).base)
    assert "avg(" not in _plan(summary)
