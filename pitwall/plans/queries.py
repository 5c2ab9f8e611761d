"""Named queries over a folder of landed tables.

Each function takes a Spark session and the folder holding ``session_laps``,
``race_calendar`` and ``track_types`` (Parquet), runs one job or report over
the whole tables and returns its result as a DataFrame. Jobs that write
output write it below the session's ``spark.checkpoint.dir``, in one folder per
job and input that a rerun overwrites, and return what reading it back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import clean as C
from pitwall.operators import cluster as K
from pitwall.operators import compare as P
from pitwall.operators import current as U
from pitwall.operators import explore as X
from pitwall.operators import ingest as I
from pitwall.operators import metrics as M
from pitwall.operators import races as W
from pitwall.operators import rating as G
from pitwall.operators import report as R
from pitwall.plans import refresh
from pitwall.plans.season import SeasonJob, read_clean_table, run_season_report, write_season_scorecards
from pitwall.session import materialize, output_folder, stored_result, temporary_stages
from pitwall.sources import files as io
from pitwall.sources import load_tables, table_path
from pitwall.streaming.incremental import IncrementalLapJob, StreamLayout


def _job(spark: SparkSession, folder: str, **kw) -> SeasonJob:
    return SeasonJob.from_folder(spark, folder, **kw)


# Fetch -------------------------------------------------------------------------


def championship_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return I.championship_schedule(load_tables(spark, folder).calendar)


def _fetch_job(spark: SparkSession, folder: str, session: str, name: str) -> DataFrame:
    t = load_tables(spark, folder)
    out = output_folder(spark, name, folder)
    with temporary_stages(spark):
        io.write_parquet(I.fetch_laps(t.feed, t.calendar, sessions=(session,)), f"{out}/laps")
        io.write_parquet(
            I.missing_sessions(t.feed, t.calendar, sessions=(session,)), f"{out}/missing_sessions"
        )
    return io.read_parquet(spark, f"{out}/laps", schemas.RAW_LAPS).select(*I.RAW_COLUMNS)


def race_lap_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return _fetch_job(spark, folder, I.RACE, "raw_race_laps")


def qualifying_lap_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return _fetch_job(spark, folder, I.QUALIFYING, "raw_qualifying_laps")


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return I.missing_sessions(t.feed, t.calendar)


@stored_result()
def single_session_laps(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return I.single_session_laps(t.feed, t.calendar)


def lap_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return C.lap_seconds(load_tables(spark, folder).feed)


@stored_result()
def quick_laps(spark: SparkSession, folder: str) -> DataFrame:
    return I.quick_laps(load_tables(spark, folder).feed)


def current_lap_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store every lap once, in its latest version; rows without a lap number are set aside."""
    feed = load_tables(spark, folder).feed
    out = output_folder(spark, "current_laps", folder)
    io.write_parquet(U.laps_without_number(feed), f"{out}/without_lap_number")
    io.write_parquet(U.current_laps(feed), f"{out}/laps")
    return U.times_in_seconds(io.read_parquet(spark, f"{out}/laps"))


def _current_race_laps(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    # Races are chosen before versions are compared: a lap never changes its session.
    return U.championship_race_laps(U.current_laps(t.feed.where(F.col("SessionName") == I.RACE)), t.calendar)


def lap_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of every lap with the time for which it was the current one."""
    out = output_folder(spark, "lap_history", folder)
    io.write_parquet(U.lap_history(load_tables(spark, folder).feed), out)
    return U.times_in_seconds(io.read_parquet(spark, out))


@stored_result()
def race_results(spark: SparkSession, folder: str) -> DataFrame:
    return W.race_results(_current_race_laps(spark, folder))


@stored_result()
def driver_race_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of every driver from the finishing orders of all seasons together."""
    return G.driver_race_rating(W.race_results(_current_race_laps(spark, folder)))


@stored_result()
def race_overtakes(spark: SparkSession, folder: str) -> DataFrame:
    return W.race_overtakes(materialize(U.race_lap_chart(_current_race_laps(spark, folder)), "chart"))


@stored_result()
def track_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    return W.track_status_periods(materialize(_current_race_laps(spark, folder), "race_laps"))


@stored_result()
def pit_stop_loss(spark: SparkSession, folder: str) -> DataFrame:
    return W.pit_stop_loss(materialize(_current_race_laps(spark, folder), "race_laps"))


@stored_result()
def stint_survival(spark: SparkSession, folder: str) -> DataFrame:
    return W.stint_survival(_current_race_laps(spark, folder))


@stored_result()
def race_lap_chart(spark: SparkSession, folder: str) -> DataFrame:
    return U.race_lap_chart(_current_race_laps(spark, folder))


@stored_result()
def race_tyre_strategy(spark: SparkSession, folder: str) -> DataFrame:
    return U.race_tyre_strategy(_current_race_laps(spark, folder))


def raw_laps_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    out = output_folder(spark, "raw_laps_csv", folder)
    with temporary_stages(spark):
        io.write_csv(job.raw_race, f"{out}/race")
        io.write_csv(job.raw_qualifying, f"{out}/qualifying")
    return io.read_csv(spark, f"{out}/race", schemas.RAW_LAPS).unionByName(
        io.read_csv(spark, f"{out}/qualifying", schemas.RAW_LAPS)
    )


# Clean -------------------------------------------------------------------------

_VALIDATED_COLUMNS = [
    "Season",
    "RaceName",
    "Session",
    "Driver",
    "Team",
    "LapNumber",
    "Stint",
    "Compound",
    "LapTimeSec",
]


@stored_result()
def accurate_timed_laps(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder, store=False).accurate.select(*_VALIDATED_COLUMNS)


@stored_result()
def outlier_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder, store=False).cutoffs


@stored_result()
def validated_laps(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).validated.select(*_VALIDATED_COLUMNS)


@stored_result()
def approx_outlier_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_outlier_cutoffs(_job(spark, folder, store=False).accurate)


@stored_result()
def approx_validated_laps(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    cutoffs = C.approx_outlier_cutoffs(job.accurate)
    return C.below_cutoff(job.accurate, cutoffs).select(*_VALIDATED_COLUMNS)


@stored_result()
def lap_in_stint(spark: SparkSession, folder: str) -> DataFrame:
    return C.with_lap_in_stint(_job(spark, folder).validated).select(
        "Season", "RaceName", "Session", "Driver", "Stint", "LapNumber", "LapTimeSec", "LapInStint"
    )


@stored_result()
def session_fastest_laps(spark: SparkSession, folder: str) -> DataFrame:
    return C.session_fastest(_job(spark, folder).validated)


@stored_result()
def normalized_pace(spark: SparkSession, folder: str) -> DataFrame:
    return C.with_normalized_pace(_job(spark, folder).validated).select(
        "Season",
        "RaceName",
        "Session",
        "Driver",
        "LapNumber",
        "LapTimeSec",
        "SessionFastestLap",
        "NormalizedPace",
    )


@stored_result()
def lap_track_types(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return C.event_track_types(t.calendar, t.track_types)


@stored_result()
def validation_audit(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return C.validation_audit(job.raw, job.cutoff_quantile, validated=job.validated)


def clean_lap_table(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    out = output_folder(spark, "clean_laps", folder)
    with temporary_stages(spark):
        io.write_parquet(
            C.validation_audit(job.raw, job.cutoff_quantile, validated=job.validated),
            f"{out}/validation_audit",
        )
        io.write_parquet(job.clean_rows, f"{out}/laps", partition_by=refresh.PARTITION_COLUMNS)
    return read_clean_table(spark, f"{out}/laps")


def clean_laps_partitioned_sink(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    path = f"{output_folder(spark, 'clean_laps_partitioned', folder)}/laps"
    with temporary_stages(spark):
        io.write_parquet(job.clean_rows, path, partition_by=refresh.PARTITION_COLUMNS)
    table = read_clean_table(spark, path)
    rows = table.groupBy(*refresh.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("Rows"))
    # One partition read on its own must hold the rows that the whole table has for it.
    one = rows.orderBy(*refresh.PARTITION_COLUMNS).first()
    if one is not None:
        alone = table.where(refresh.slice_filter([(one["Season"], one["Session"])], "Session")).count()
        if alone != one["Rows"]:
            raise RuntimeError(f"partition {one} reads back {alone} rows")
    return rows


def clean_laps_session_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    path = f"{output_folder(spark, 'clean_laps_upsert', folder)}/laps"
    return refresh.session_upsert(spark, t.feed, t.calendar, t.track_types, path)


def clean_laps_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    path = f"{output_folder(spark, 'clean_laps_csv', folder)}/laps"
    with temporary_stages(spark):
        io.write_csv(job.clean_rows, path)
    return io.read_csv(spark, path, schemas.CLEAN_LAPS)


@stored_result("Season", "Session", "RaceName", "Driver", "LapNumber", "LapInStint", "LapTimeSec")
def lap_preview(spark: SparkSession, folder: str) -> DataFrame:
    return R.lap_preview(_job(spark, folder).clean_rows)


@stored_result()
def session_coverage(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    schedule = I.championship_schedule(job.tables.calendar)
    return R.session_coverage(job.tables.feed, schedule, job.raw, job.validated)


def raw_feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.raw_feed_null_profile(load_tables(spark, folder).feed)


def feed_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.feed_type_profile(load_tables(spark, folder).feed)


# Metrics -----------------------------------------------------------------------


@stored_result("PaceRank", "Driver")
def driver_pace(spark: SparkSession, folder: str) -> DataFrame:
    return M.driver_pace(_job(spark, folder).base_once)


@stored_result()
def driver_team(spark: SparkSession, folder: str) -> DataFrame:
    return M.driver_team(_job(spark, folder).base_once)


@stored_result()
def team_pace(spark: SparkSession, folder: str) -> DataFrame:
    return M.team_pace(M.driver_pace(_job(spark, folder).base_once))


@stored_result()
def teammate_delta(spark: SparkSession, folder: str) -> DataFrame:
    return M.teammate_delta(M.driver_pace(_job(spark, folder).base_once))


@stored_result()
def driver_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return M.driver_consistency(M.driver_profile(_job(spark, folder).base_once))


@stored_result()
def field_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return M.field_thresholds(job.pace, job.consistency)


@stored_result()
def pace_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return M.pace_quadrants(job.pace, job.consistency)


@stored_result()
def session_pace_split(spark: SparkSession, folder: str) -> DataFrame:
    return M.session_pace_split(M.driver_profile(_job(spark, folder).base_once))


@stored_result()
def stint_slopes(spark: SparkSession, folder: str) -> DataFrame:
    return M.stint_slopes(_job(spark, folder).base_once)


@stored_result()
def tire_degradation(spark: SparkSession, folder: str) -> DataFrame:
    return M.tire_degradation(M.stint_slopes(_job(spark, folder).base_once))


@stored_result()
def approx_degradation_median(spark: SparkSession, folder: str) -> DataFrame:
    return M.tire_degradation(M.stint_slopes(_job(spark, folder).base_once), approximate_median=True)


@stored_result()
def compound_performance(spark: SparkSession, folder: str) -> DataFrame:
    return M.compound_performance(M.driver_profile(_job(spark, folder).base_once))


@stored_result()
def track_performance(spark: SparkSession, folder: str) -> DataFrame:
    return M.track_performance(M.driver_profile(_job(spark, folder).base_once))


@stored_result()
def team_track_type_pace(spark: SparkSession, folder: str) -> DataFrame:
    return M.team_track_type_pace(M.team_track_cells(_job(spark, folder).base_once))


@stored_result()
def team_track_delta(spark: SparkSession, folder: str) -> DataFrame:
    return M.team_track_delta(_job(spark, folder).cells)


@stored_result()
def season_track_delta(spark: SparkSession, folder: str) -> DataFrame:
    return M.season_track_delta(_job(spark, folder).base_once)


@stored_result()
def tyre_drop_off(spark: SparkSession, folder: str) -> DataFrame:
    base = _job(spark, folder).base
    return W.tyre_drop_off(base, M.stint_slopes(base))


@stored_result()
def stint_degradation_by_compound(spark: SparkSession, folder: str) -> DataFrame:
    return M.stint_degradation_by_compound(_job(spark, folder).base)


@stored_result()
def session_driver_pace(spark: SparkSession, folder: str) -> DataFrame:
    return M.session_driver_pace(_job(spark, folder).base_once)


@stored_result()
def season_driver_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.season_driver_summary(_job(spark, folder).base)


@stored_result()
def sector_ideal_laps(spark: SparkSession, folder: str) -> DataFrame:
    return P.sector_ideal_laps(_job(spark, folder).clean_rows)


@stored_result()
def teammate_qualifying_record(spark: SparkSession, folder: str) -> DataFrame:
    return P.teammate_qualifying_record(_job(spark, folder).base)


@stored_result()
def adjusted_driver_pace(spark: SparkSession, folder: str) -> DataFrame:
    return P.adjusted_driver_pace(_job(spark, folder).base_once)


# Scorecard, clusters and reports -------------------------------------------------


def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    out = output_folder(spark, "driver_scorecard", folder)
    with temporary_stages(spark):
        io.write_csv(job.scorecard, f"{out}/driver_scorecard", R.SCORECARD_ORDER, single_file=True)
        io.write_csv(job.cluster_report, f"{out}/driver_clusters", R.CLUSTER_REPORT_ORDER, single_file=True)
    card = io.read_csv(spark, f"{out}/driver_scorecard", schemas.SCORECARD)
    io.write_parquet(R.null_profile(card), f"{out}/null_profile")
    io.write_parquet(R.value_counts(card, "SpecialistTrackType"), f"{out}/specialist_counts")
    io.write_parquet(R.value_counts(card, "ClusterLabel"), f"{out}/cluster_label_counts")
    return card


def season_scorecard(spark: SparkSession, folder: str, season: int | None = None) -> DataFrame:
    """The scorecard of one season, or of each, from that season's laps alone."""
    with temporary_stages(spark):
        return write_season_scorecards(spark, load_tables(spark, folder), output_folder(spark, "season_scorecard", folder), season)


@stored_result("-Nulls", "Column")
def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.null_profile(_job(spark, folder).scorecard)


@stored_result("-Drivers", "SpecialistTrackType")
def specialist_counts(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    # The specialist column does not depend on clustering.
    return R.value_counts(M.track_performance(job.profile), "SpecialistTrackType")


@stored_result("-Drivers", "ClusterLabel")
def cluster_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.value_counts(_job(spark, folder).scorecard, "ClusterLabel")


@stored_result()
def scorecard_report_sink(spark: SparkSession, folder: str, single_file: bool = True) -> DataFrame:
    job = _job(spark, folder)
    out = output_folder(spark, "scorecard_reports", folder)
    reports = [
        ("driver_scorecard", job.scorecard, R.SCORECARD_ORDER, schemas.SCORECARD),
        ("driver_clusters", job.cluster_report, R.CLUSTER_REPORT_ORDER, schemas.CLUSTER_REPORT),
    ]
    rows = []
    for name, df, order, schema in reports:
        path = f"{out}/{name}"
        io.write_csv(df, path, order, single_file)
        back = io.read_csv(spark, path, schema)
        rows.append((name, back.count(), len(schema), len(io.data_files(spark, path, "csv"))))
    return spark.createDataFrame(rows, "Output string, Rows bigint, Columns int, Files int")


@stored_result()
def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return R.table_shape(
        {
            "raw_race_laps": job.raw_race,
            "raw_qualifying_laps": job.raw_qualifying,
            "clean_laps": job.clean,
            "driver_scorecard": job.scorecard,
        }
    )


@stored_result()
def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).features


@stored_result()
def cluster_labels_fixed(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    quadrants = M.pace_quadrants(job.pace, job.consistency)
    return K.fixed_group_labels(job.features, quadrants, "PaceConsistencyQuadrant")


def driver_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    out = output_folder(spark, "driver_clusters", folder)
    with temporary_stages(spark):
        io.write_csv(job.cluster_report, out, R.CLUSTER_REPORT_ORDER, single_file=True)
    return io.read_csv(spark, out, schemas.CLUSTER_REPORT)


@stored_result()
def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).clustering.centroids


@stored_result()
def kmeans_restart_costs(spark: SparkSession, folder: str) -> DataFrame:
    clustering = _job(spark, folder).clustering
    rows = [(r.start, r.seed, r.cost, r.groups, r.start == clustering.chosen) for r in clustering.starts]
    return spark.createDataFrame(rows, "Start int, Seed int, Cost double, Clusters int, Chosen boolean")


@stored_result()
def season_clusters(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    summary = M.season_driver_summary(job.base)
    features = K.cluster_features(summary, by=["Season"])
    features = job._keep(features)
    seasons = [r["Season"] for r in features.select("Season").distinct().orderBy("Season").collect()]
    parts = []
    for season in seasons:
        z = features.where(F.col("Season") == season)
        clusters = K.cluster_drivers(z)
        parts.append(
            z.join(clusters.assignments, "Driver").select(
                "Season", "Driver", "ClusterId", "ClusterLabel", *K.FEATURES
            )
        )
    if not parts:
        return spark.createDataFrame(
            [],
            "Season int, Driver string, ClusterId int, ClusterLabel string, "
            + ", ".join(f"{f} double" for f in K.FEATURES),
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# One session ---------------------------------------------------------------------


def single_race_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """One session's quick laps; its consistency leaderboard and a lap trace are written beside them."""
    t = load_tables(spark, folder)
    out = output_folder(spark, "race_exploration", folder)
    with temporary_stages(spark):
        io.write_parquet(X.session_quick_laps(t.feed, t.calendar), f"{out}/laps")
    laps = io.read_parquet(spark, f"{out}/laps")
    io.write_parquet(X.consistency_leaderboard(laps), f"{out}/consistency")
    io.write_parquet(X.lap_trace(laps), f"{out}/lap_trace")
    return laps


@stored_result("LapTimeStdSec", "Driver")
def single_race_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return X.consistency_leaderboard(X.session_quick_laps(t.feed, t.calendar))


@stored_result("LapNumber")
def driver_lap_trace(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return X.lap_trace(X.session_quick_laps(t.feed, t.calendar))


@stored_result()
def race_consistency_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return X.race_consistency_by_event(_job(spark, folder).raw_race)


# Whole chain and incremental jobs ---------------------------------------------------


def season_report_run(spark: SparkSession, folder: str) -> DataFrame:
    with temporary_stages(spark):
        return run_season_report(
            spark, load_tables(spark, folder), output_folder(spark, "season_report", folder)
        )


def _incremental(spark: SparkSession, folder: str, name: str, **keep) -> IncrementalLapJob:
    t = load_tables(spark, folder)
    job = IncrementalLapJob(
        spark, t.calendar, t.track_types, StreamLayout(output_folder(spark, name, folder)), **keep
    )
    # A pattern, so the feed may be one file or a folder of files.
    job.run(table_path(folder, "{session_laps}"))
    return job


def raw_lap_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental(spark, folder, "raw_lap_stream", keep_clean=False).raw_table()


def clean_lap_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental(spark, folder, "clean_lap_stream", keep_raw=False).clean_table()


def session_fastest_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental(
        spark, folder, "session_fastest_stream", keep_raw=False, keep_session_fastest=True
    ).session_fastest_board()


def live_driver_pace(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental(
        spark, folder, "live_driver_pace", keep_raw=False, keep_driver_pace=True
    ).driver_pace_board()
