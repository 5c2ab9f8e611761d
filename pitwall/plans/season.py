"""The season job chain: landed feed -> raw laps -> clean laps -> scorecard and clusters.

:class:`SeasonJob` wires the operators together and stores each stage that
several later steps read (raw laps, clean laps, the driver metrics) once, in
the checkpoint folder, so no stage is recomputed per consumer and a lost
executor replays at most one stage. :func:`run_season_report` is the batch
entry point that writes every output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.operators import clean as C
from pitwall.operators import cluster as K
from pitwall.operators import ingest as I
from pitwall.operators import metrics as M
from pitwall.operators import report as R
from pitwall.session import materialize, many_partitions
from pitwall.sources import LandedTables, load_tables
from pitwall.sources import files as io


@dataclass
class SeasonJob:
    """Lazy, stage-by-stage view of the season jobs over one set of landed tables."""

    tables: LandedTables
    ratio: float = I.QUICK_RATIO
    cutoff_quantile: float = C.CUTOFF_QUANTILE
    starts: int = K.STARTS
    store: bool = True
    season: int | None = None  # one season only; by default all are pooled

    def __post_init__(self) -> None:
        if self.season is not None:
            own = F.col("Season") == self.season
            self.tables = LandedTables(self.tables.feed.where(own), self.tables.calendar.where(own), self.tables.track_types)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> SeasonJob:
        return cls(load_tables(spark, folder), **kw)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.store else df

    # Fetch -----------------------------------------------------------------
    @cached_property
    def raw_seconds(self) -> DataFrame:
        """Raw race and qualifying laps (quick laps, tagged) with their times in seconds, stored once."""
        return self._keep(C.with_seconds(I.fetch_laps(self.tables.feed, self.tables.calendar, ratio=self.ratio, seconds=True)))

    @property
    def raw(self) -> DataFrame:
        """The 18-column raw lap table."""
        return self.raw_seconds.select(*I.RAW_COLUMNS)

    @property
    def raw_race(self) -> DataFrame:
        return self.raw.where(F.col("Session") == I.RACE)

    @property
    def raw_qualifying(self) -> DataFrame:
        return self.raw.where(F.col("Session") == I.QUALIFYING)

    # Clean -----------------------------------------------------------------
    @cached_property
    def accurate(self) -> DataFrame:
        """Accurate, timed laps. A job that has no use for the raw laps stores these alone."""
        if not self.store or "raw_seconds" in vars(self):
            return C.accurate_timed(self.raw_seconds)
        return C.stored_accurate(C.with_seconds(I.fetch_laps(self.tables.feed, self.tables.calendar, ratio=self.ratio, seconds=True)))

    @cached_property
    def cutoffs(self) -> DataFrame:
        return C.outlier_cutoffs(self.accurate, self.cutoff_quantile)

    @cached_property
    def validated(self) -> DataFrame:
        return C.below_cutoff(self.accurate, self.cutoffs)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean lap table, stored once for the jobs that read it several times."""
        rows = self.clean_rows
        with many_partitions(rows.sparkSession):
            return self._keep(rows)

    @property
    def clean_rows(self) -> DataFrame:
        """The 18-column clean lap table, for writing it straight to its place."""
        laps = C.with_normalized_pace(C.with_lap_in_stint(self.validated), baseline=self.validated)
        table = C.with_track_type(laps, self.tables.track_types)
        return table.select(*schemas.names(schemas.CLEAN_LAPS))

    # Metrics ---------------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return M.base_laps(self.clean)

    @property
    def base_once(self) -> DataFrame:
        """Base laps for a result that reads them a single time, without storing the clean lap table."""
        return M.base_laps(self.clean_rows)

    @cached_property
    def profile(self) -> DataFrame:
        return self._keep(M.driver_profile(self.base))

    @cached_property
    def pace(self) -> DataFrame:
        return M.driver_pace(self.base, profile=self.profile)

    @cached_property
    def consistency(self) -> DataFrame:
        return M.driver_consistency(self.profile)

    @cached_property
    def slopes(self) -> DataFrame:
        return M.stint_slopes(self.base)

    @cached_property
    def cells(self) -> DataFrame:
        return M.team_track_cells(self.base)

    @cached_property
    def metrics(self) -> DataFrame:
        """The 44 unrounded non-cluster scorecard columns, stored once."""
        pace = self.pace
        delta = M.teammate_delta(pace).select(
            "Driver", "TeamAvgNormalizedPace", "DeltaToTeamAvg", "TeamMateDelta"
        )
        quadrants = M.pace_quadrants(pace, self.consistency).select(
            "Driver", "PaceConsistencyQuadrant"
        )
        parts = (
            delta,
            self.consistency,
            quadrants,
            M.session_pace_split(self.profile),
            M.tire_degradation(self.slopes),
            M.compound_performance(self.profile),
            M.track_performance(self.profile),
            M.team_track_delta(self.cells),
        )
        out = pace
        for part in parts:
            out = out.join(part, "Driver", "left")
        cols = [c for c in R.SCORECARD_COLUMNS if c not in ("ClusterId", "ClusterLabel")]
        return self._keep(out.select(*cols))

    # Clusters --------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        return self._keep(K.cluster_features(self.metrics))

    @cached_property
    def clustering(self) -> K.Clustering:
        return K.cluster_drivers(self.features, starts=self.starts)

    @cached_property
    def cluster_report(self) -> DataFrame:
        return R.cluster_report(self.features, self.clustering.assignments, self.metrics)

    @cached_property
    def scorecard(self) -> DataFrame:
        return R.scorecard(self.metrics, self.clustering.assignments)


OUTPUTS = ("raw_race_laps", "raw_qualifying_laps", "clean_laps", "driver_scorecard", "driver_clusters")


def run_season_report(
    spark: SparkSession, tables: LandedTables, out_dir: str, single_file: bool = True
) -> DataFrame:
    """Run fetch, clean, metrics and clustering, writing every output below ``out_dir``.

    Each output is written whole with overwrite, and every stage reads the
    stored result of the one before, so a rerun replaces each output whole
    and never mixes rows of two runs. Returns (Output, RowCount, ColumnCount),
    counted from what was written.
    """
    job = SeasonJob(tables, store=False)
    root = out_dir.rstrip("/")
    paths = {name: f"{root}/{name}" for name in OUTPUTS}
    io.write_parquet(job.raw_race, paths["raw_race_laps"])
    io.write_parquet(job.raw_qualifying, paths["raw_qualifying_laps"])
    io.write_parquet(I.missing_sessions(tables.feed, tables.calendar), f"{root}/_reports/missing_sessions")
    # Later stages continue from the stored tables, not from the feed.
    job.raw_seconds = C.with_seconds(
        io.read_parquet(spark, paths["raw_race_laps"], schemas.RAW_LAPS).unionByName(
            io.read_parquet(spark, paths["raw_qualifying_laps"], schemas.RAW_LAPS)
        )
    )
    job.accurate = C.stored_accurate(job.raw_seconds)
    io.write_parquet(
        C.validation_audit(job.raw, job.cutoff_quantile, validated=job.validated),
        f"{root}/_reports/validation_audit",
    )
    io.write_parquet(job.clean, paths["clean_laps"], partition_by=("Season", "Session"))
    job.clean = read_clean_table(spark, paths["clean_laps"])
    job.store = True
    io.write_csv(job.scorecard, paths["driver_scorecard"], R.SCORECARD_ORDER, single_file)
    io.write_csv(job.cluster_report, paths["driver_clusters"], R.CLUSTER_REPORT_ORDER, single_file)
    written = {
        "raw_race_laps": (io.read_parquet(spark, paths["raw_race_laps"]), len(schemas.RAW_LAPS)),
        "raw_qualifying_laps": (
            io.read_parquet(spark, paths["raw_qualifying_laps"]),
            len(schemas.RAW_LAPS),
        ),
        "clean_laps": (io.read_parquet(spark, paths["clean_laps"]), len(schemas.CLEAN_LAPS)),
        "driver_scorecard": (
            io.read_csv(spark, paths["driver_scorecard"], schemas.SCORECARD),
            len(schemas.SCORECARD),
        ),
        "driver_clusters": (
            io.read_csv(spark, paths["driver_clusters"], schemas.CLUSTER_REPORT),
            len(schemas.CLUSTER_REPORT),
        ),
    }
    rows = [(name, df.count(), n_cols) for name, (df, n_cols) in written.items()]
    return spark.createDataFrame(rows, "Output string, RowCount bigint, ColumnCount int")


def write_season_scorecards(
    spark: SparkSession, tables: LandedTables, out_dir: str, season: int | None = None
) -> DataFrame:
    """Write scorecard and cluster report of ``season``, or of every season, each from its own laps.

    Every season has a folder of its own, so only the seasons computed are
    replaced; one that has no laps left gets empty reports. Returns the
    scorecards written, with their Season.
    """
    root = out_dir.rstrip("/")
    shared = SeasonJob(tables, season=season)
    seasons = [r["Season"] for r in shared.base.select("Season").distinct().orderBy("Season").collect()]
    scheduled = [r["Season"] for r in tables.calendar.select("Season").distinct().collect()] if season is None else [season]
    for own in set(scheduled) - {None, *seasons}:
        io.write_csv(spark.createDataFrame([], schemas.SCORECARD), f"{root}/{own}/driver_scorecard", single_file=True)
        io.write_csv(spark.createDataFrame([], schemas.CLUSTER_REPORT), f"{root}/{own}/driver_clusters", single_file=True)
    doubles = {f.name for f in schemas.SCORECARD.fields if f.dataType.typeName() == "double"}
    cards = spark.createDataFrame([], T.StructType([T.StructField("Season", T.IntegerType()), *schemas.SCORECARD.fields]))
    for own in seasons:
        job = SeasonJob(tables)
        job.clean = shared.clean.where(F.col("Season") == own)
        # Values equal on paper but not in the last bit must round alike.
        snapped = job.metrics.select(*[F.round(c, 10).alias(c) if c in doubles else F.col(c) for c in job.metrics.columns])
        path = f"{root}/{own}"
        io.write_csv(R.scorecard(snapped, job.clustering.assignments), f"{path}/driver_scorecard", R.SCORECARD_ORDER, single_file=True)
        io.write_csv(job.cluster_report, f"{path}/driver_clusters", R.CLUSTER_REPORT_ORDER, single_file=True)
        card = io.read_csv(spark, f"{path}/driver_scorecard", schemas.SCORECARD)
        cards = cards.unionByName(card.withColumn("Season", F.lit(own)))
    return cards


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored clean lap table (Parquet partitioned by Season and Session)."""
    return io.read_parquet(spark, path, schemas.CLEAN_LAPS).select(*schemas.names(schemas.CLEAN_LAPS))
