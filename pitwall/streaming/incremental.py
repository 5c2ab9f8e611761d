"""Incremental fetch and clean jobs on Structured Streaming.

The landed feed is read as a file stream. Each micro-batch, in
``foreachBatch``:

1. its rows are appended to a landed-rows store under a folder named by the
   batch id (overwrite, so a replayed batch rewrites the same files),
   partitioned so that a later batch reads only the slices it touches;
2. the (Season, session type) slices it touches are recomputed from every
   stored row of those slices and swapped into the partitioned raw and clean
   tables whole, because quick-lap baselines,
   cutoffs, stint counters and session minima depend on whole slices and a
   late row can change rows stored earlier;
3. optional boards follow from the same slices: session fastest laps are
   replaced slice by slice, and driver paces are put together from stored
   sums by slice, driver and team, so older laps are not read again.

The stream's checkpoint records which files each batch read; after a stop, a
restart resumes from it, and a batch that was cut short is replayed with the
same id and the same files, so no row is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import clean as C
from pitwall.operators import metrics as M
from pitwall.plans import refresh
from pitwall.plans.season import read_clean_table
from pitwall.session import many_partitions, temporary_stages
from pitwall.sources import files as io

SESSION_FASTEST = (
    "Season int, RaceName string, Session string, SessionFastestLap double, Laps bigint, Drivers bigint"
)
DRIVER_PACE = "Driver string, Team string, AvgNormalizedPace double, TotalLaps bigint, PaceRank int"


@dataclass(frozen=True)
class StreamLayout:
    """Where an incremental job keeps its progress and tables (all on shared storage)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_laps"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_laps"

    @property
    def session_fastest(self) -> str:
        return f"{self.root}/session_fastest"

    @property
    def pace_sums(self) -> str:
        return f"{self.root}/pace_sums"

    @property
    def driver_pace(self) -> str:
        return f"{self.root}/driver_pace"


def read_landed(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Every feed row stored so far by the incremental job."""
    return spark.read.schema(schemas.FEED).option("basePath", layout.landed).parquet(f"{layout.landed}/batch=*")


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed files landing at ``path`` as a stream: a folder of files, or a pattern that names some."""
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass
class IncrementalLapJob:
    """Keeps raw and clean lap tables (and optional boards) current as feed rows land."""

    spark: SparkSession
    calendar: DataFrame
    track_types: DataFrame
    layout: StreamLayout
    keep_raw: bool = True
    keep_clean: bool = True
    keep_session_fastest: bool = False
    keep_driver_pace: bool = False

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (idempotent for a given batch id)."""
        own = f"{self.layout.landed}/batch={batch_id}"
        with refresh.unsorted_partitions(batch.sparkSession):
            batch.write.mode("overwrite").partitionBy("Season", "SessionName").parquet(own)
        slices = refresh.touched_slices(self.spark.read.schema(schemas.FEED).parquet(own))
        if slices:
            with temporary_stages(self.spark):
                self._refresh(slices)

    def _refresh(self, slices: list[tuple[int, str]]) -> None:
        landed = read_landed(self.spark, self.layout)
        if self.keep_raw:
            refresh.replace_slices(refresh.raw_slices(landed, self.calendar, slices), self.layout.raw, slices)
        if self.keep_clean or self.keep_session_fastest or self.keep_driver_pace:
            refresh.replace_slices(
                refresh.clean_slices(landed, self.calendar, self.track_types, slices),
                self.layout.clean,
                slices,
            )
        if self.keep_session_fastest or self.keep_driver_pace:
            own = read_clean_table(self.spark, self.layout.clean).where(refresh.slice_filter(slices, "Session"))
            if self.keep_session_fastest:
                refresh.replace_slices(C.session_fastest(own), self.layout.session_fastest, slices)
            if self.keep_driver_pace:
                sums = M.pace_sums(M.base_laps(own), refresh.PARTITION_COLUMNS)
                refresh.replace_slices(sums, self.layout.pace_sums, slices)
                stored = self.spark.read.schema(sums.schema).parquet(self.layout.pace_sums)
                total = stored.groupBy("Driver", "Team").agg(F.sum("PaceSum").alias("PaceSum"), F.sum("Laps").alias("Laps"))
                with many_partitions(self.spark):  # drivers and teams grow with the laps
                    io.write_parquet(M.pace_from_sums(total), self.layout.driver_pace)

    def run(self, path: str, files_per_batch: int | None = None) -> None:
        """Process every feed file available at ``path`` now, then stop (resumable)."""
        query = (
            feed_stream(self.spark, path, files_per_batch)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.layout.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def raw_table(self) -> DataFrame:
        def read(path: str) -> DataFrame:
            return io.read_parquet(self.spark, path, schemas.RAW_LAPS).select(
                *schemas.names(schemas.RAW_LAPS)
            )

        return _stored_or_empty(self.spark, self.layout.raw, schemas.RAW_LAPS, read)

    def clean_table(self) -> DataFrame:
        return _stored_or_empty(
            self.spark,
            self.layout.clean,
            schemas.CLEAN_LAPS,
            lambda path: read_clean_table(self.spark, path),
        )

    def session_fastest_board(self) -> DataFrame:
        return _stored_or_empty(
            self.spark, self.layout.session_fastest, SESSION_FASTEST, self.spark.read.schema(SESSION_FASTEST).parquet
        ).select("Season", "RaceName", "Session", "SessionFastestLap", "Laps", "Drivers")

    def driver_pace_board(self) -> DataFrame:
        return _stored_or_empty(
            self.spark, self.layout.driver_pace, DRIVER_PACE, self.spark.read.parquet
        )


def _stored_or_empty(spark: SparkSession, path: str, schema, reader) -> DataFrame:
    """A stored table, or an empty one with its schema when nothing was written yet."""
    try:
        return reader(path)
    except Exception as err:  # the folder does not exist before the first slice lands
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
