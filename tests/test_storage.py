"""Stored stages and results, CSV text, and feeds with damaged files."""

from __future__ import annotations

import os
import tempfile
from datetime import UTC, datetime
from threading import Barrier, Thread

from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from pitwall import session
from pitwall.plans import queries, refresh
from pitwall.plans.tolerant import tolerant_fetch
from pitwall.sources import files as io
from pitwall.sources.session_files import SESSION, read_session_files
from tests.conftest import assert_same_rows
from tests.test_operators import calendar, feed_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_block_leaves_the_stages_of_other_threads_alone(spark):
    counts, opened, stored = {}, Barrier(2), Barrier(2)

    def first():
        with session.temporary_stages(spark):
            opened.wait(60)
            stored.wait(60)

    def second():
        opened.wait(60)
        with session.temporary_stages(spark):
            stage = session.materialize(spark.range(7))
            stored.wait(60)
            threads[0].join(60)
            counts["second"] = stage.count()

    threads = [Thread(target=first), Thread(target=second)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join(120)
    assert counts == {"second": 7}


def test_queries_in_two_threads_leave_only_their_results(spark, small_folder):
    root = f"{session.shared_root(spark)}/pitwall"
    before = {f"{folder}/{name}" for folder in os.listdir(root) for name in os.listdir(f"{root}/{folder}")} if os.path.isdir(root) else set()
    found = {}
    names = ("driver_team", "lap_in_stint")
    threads = [Thread(target=lambda n=n: found.update({n: getattr(queries, n)(spark, small_folder)})) for n in names]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join(300)
    assert all(found[n].count() > 0 for n in names)
    after = {f"{folder}/{name}" for folder in os.listdir(root) for name in os.listdir(f"{root}/{folder}")}
    assert {path.split("/")[0] for path in after - before} <= {"results"}


def test_csv_keeps_line_breaks(spark):
    # Made-up texts with every kind of line break, quotes and escapes.
    texts = ["a\nb", "a\r\nb", "a\rb", "\n", "x\r", "\rx,\"q\"\n", " \t", "\\n", "\"", "end\\", "#c", "'"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, a string")
    path = os.path.join(_scratch(), "t")
    io.write_csv(df, path)
    assert [r.a for r in io.read_csv(spark, path, df.schema).orderBy("n").collect()] == texts


def test_large_csv_outputs_have_many_files(spark, monkeypatch):
    monkeypatch.setattr(io, "ROWS_PER_FILE", 10)
    path = os.path.join(_scratch(), "t")
    io.write_csv(spark.range(35).coalesce(1), path)
    assert len(io.data_files(spark, path, "csv")) == 4
    io.write_csv(spark.range(35), path, single_file=True)
    assert len(io.data_files(spark, path, "csv")) == 1


def _session_files(spark, rows):
    root = os.path.join(_scratch(), "feed")
    feed_rows(spark, rows).withColumn("ReceivedAt", F.lit(datetime(2030, 3, 1, tzinfo=UTC))).repartition(*SESSION).write.partitionBy(*SESSION).parquet(root)

    def file(season, number, name):
        folder = f"{root}/Season={season}/RoundNumber={number}/SessionName={name}"
        return next(f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet"))

    return root, file


def test_fetch_goes_on_past_damaged_files(spark):
    events = calendar(spark, [(2030, i, f"Event {i}") for i in range(1, 5)])
    rows = [(2030, number, name, f"D{i}", "T", i, 90.0 + i, 1, True) for number in (1, 2, 3) for name in ("Race", "Qualifying") for i in range(1, 9)]
    root, file = _session_files(spark, rows)
    for place, content in ((file(2030, 2, "Race"), b"PAR1 no table PAR1"), (file(2030, 3, "Qualifying"), b"")):
        with open(place, "wb") as damaged:
            damaged.write(content)
    out = _scratch()
    report = {(r.RoundNumber, r.Session): (r.EventName, r.Status, r.RowsRead, r.LapsKept) for r in tolerant_fetch(spark, root, events, out).collect()}
    sound = ("fetched", 8, 7)  # below 1.07 times 91 seconds
    assert report == {
        (1, "Race"): ("Event 1", *sound), (1, "Qualifying"): ("Event 1", *sound),
        (2, "Race"): ("Event 2", "unreadable", 0, 0), (2, "Qualifying"): ("Event 2", *sound),
        (3, "Race"): ("Event 3", *sound), (3, "Qualifying"): ("Event 3", "unreadable", 0, 0),
        (4, "Race"): ("Event 4", "missing", 0, 0), (4, "Qualifying"): ("Event 4", "missing", 0, 0),
    }
    unreadable = io.read_parquet(spark, f"{out}/unreadable_files").collect()
    assert {os.path.basename(r.File) for r in unreadable} == {os.path.basename(file(2030, 2, "Race")), os.path.basename(file(2030, 3, "Qualifying"))}
    assert all(r.Error for r in unreadable)
    assert io.read_parquet(spark, f"{out}/laps").count() == 28


def test_a_session_with_lost_pages_is_left_out_whole(spark):
    rows = [(2030, 1, name, f"Driver {i * 7919 % 5000}", "T", i, 90.0 + i % 5, 1, True) for name in ("Race", "Qualifying") for i in range(5000)]
    root, file = _session_files(spark, rows)
    with open(file(2030, 1, "Race"), "r+b") as damaged:  # the footer stays whole
        damaged.seek(200)
        damaged.write(b"\xff" * 3000)
    feed, files = read_session_files(spark, root)
    assert {r.SessionName for r in feed.select("SessionName").distinct().collect()} == {"Qualifying"}
    assert feed.count() == 5000
    assert {r.SessionName: r.Error is None for r in files.collect()} == {"Race": False, "Qualifying": True}


def test_sound_files_give_the_whole_feed(spark):
    rows = [(2030, 1, "Race", f"D{i}", "T", i, 90.0, 1, True) for i in range(5)]
    root, _ = _session_files(spark, rows)
    feed, files = read_session_files(spark, root)
    assert_same_rows(feed.drop("ReceivedAt").collect(), feed_rows(spark, rows).select(feed.drop("ReceivedAt").columns).collect())
    assert files.where("Error IS NOT NULL").count() == 0


def test_slices_are_written_without_sorting_their_rows(spark, monkeypatch):
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(key)

    def watched(writer, path, *args, **keywords):
        seen.append(int(spark.conf.get(key)))
        return write(writer, path, *args, **keywords)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    rows = [(i, 2030 + i % 2, name) for i in range(20) for name in ("Race", "Qualifying")]
    path = os.path.join(_scratch(), "t")
    df = spark.createDataFrame(rows, "n int, Season int, Session string").coalesce(1)
    refresh.replace_slices(df, path, [(season, name) for season in (2030, 2031) for name in ("Race", "Qualifying")])
    assert seen[0] >= 4
    assert spark.conf.get(key) == before
    assert sorted(map(tuple, spark.read.parquet(path).select("n", "Season", "Session").collect())) == sorted(rows)


def test_stages_too_long_for_the_compiler_are_not_run_as_one_method(spark, monkeypatch):
    key, seen, write = "spark.sql.codegen.hugeMethodLimit", [], DataFrameWriter.parquet
    before = spark.conf.get(key)

    def watched(writer, path, *args, **keywords):
        seen.append(int(spark.conf.get(key)))
        return write(writer, path, *args, **keywords)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    assert session.materialize(spark.range(7)).count() == 7
    io.write_parquet(spark.range(7), os.path.join(_scratch(), "t"))
    assert len(seen) == 2 and max(seen) <= 8000  # the JVM interprets longer methods
    assert spark.conf.get(key) == before


def test_windows_of_stored_slices_are_dealt_over_more_tasks_than_the_session_asks_for(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 64 << 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    laps = spark.range(200_000).select(
        F.lit(2031).alias("Season"), F.lit("Race").alias("Session"), (F.col("id") % 5000).alias("Driver"), F.xxhash64("id").alias("n")
    )
    counted = laps.withColumn("Lap", F.row_number().over(Window.partitionBy("Driver").orderBy("n")))
    path = os.path.join(_scratch(), "t")
    try:
        refresh.replace_slices(counted, path, [(2031, "Race")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(io.data_files(spark, path, "parquet")) > 2
    assert spark.read.parquet(path).where("Lap = 40").count() == 5000
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
