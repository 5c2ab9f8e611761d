"""The season fetch over a feed with one file per session, which goes on when files are damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import ingest as I
from pitwall.session import temporary_stages
from pitwall.sources import files as io
from pitwall.sources.session_files import SESSION, read_session_files


def tolerant_fetch(spark: SparkSession, feed_root: str, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Write the raw laps of every readable session and report what became of each.

    Below ``out_dir``: ``laps``, the raw lap table with RoundNumber, and
    ``unreadable_files`` with each damaged file's name and error. Returns one
    row per championship race and qualifying session: its ``Status``
    (``fetched``, ``missing`` or ``unreadable``), the feed rows read and the
    laps kept.
    """
    out = out_dir.rstrip("/")
    key = ["Season", "RoundNumber", "Session"]
    with temporary_stages(spark):
        feed, files = read_session_files(spark, feed_root)
        io.write_parquet(files.where(F.col("Error").isNotNull()).select("File", *SESSION, "Error"), f"{out}/unreadable_files")
        io.write_parquet(I.fetch_numbered_laps(feed, calendar), f"{out}/laps")
        kept = io.read_parquet(spark, f"{out}/laps").groupBy(*key).agg(F.count(F.lit(1)).alias("_kept"))
        sessions = files.groupBy("Season", "RoundNumber", F.col("SessionName").alias("Session")).agg(
            F.sum("Rows").alias("_rows"), F.count("Error").alias("_errors")
        )
        expected = I.championship_schedule(calendar).select(
            "Season", "RoundNumber", "EventName", F.explode(F.array(*map(F.lit, I.SESSION_TYPES))).alias("Session")
        )
        fetched = F.col("_errors") == 0
        report = expected.join(sessions, key, "left").join(kept, key, "left").select(
            "Season", "RoundNumber", "EventName", "Session",
            F.when(F.col("_errors").isNull(), "missing").when(fetched, "fetched").otherwise("unreadable").alias("Status"),
            F.when(fetched, F.col("_rows")).otherwise(0).alias("RowsRead"), F.when(fetched, F.coalesce("_kept", F.lit(0))).otherwise(0).alias("LapsKept"),
        )
        io.write_parquet(report, f"{out}/sessions")
    return io.read_parquet(spark, f"{out}/sessions")
