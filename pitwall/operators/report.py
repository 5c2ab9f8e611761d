"""Scorecard and cluster report assembly, and the data-quality summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.functions import duration_seconds, lenient_number, round6
from pitwall.functions.joins import stored_small
from pitwall.operators import metrics as M
from pitwall.operators.cluster import FEATURES

SCORECARD_COLUMNS = schemas.names(schemas.SCORECARD)
CLUSTER_REPORT_COLUMNS = schemas.names(schemas.CLUSTER_REPORT)
SCORECARD_ORDER = ["PaceRank", "Driver"]
CLUSTER_REPORT_ORDER = ["ClusterId", "PaceRank", "Driver"]


def scorecard(metrics: DataFrame, assignments: DataFrame) -> DataFrame:
    """The 46-column scorecard: metrics plus clusters, doubles rounded to 6 decimals."""
    joined = metrics.join(assignments.select("Driver", "ClusterId", "ClusterLabel"), "Driver", "left")
    types = {f.name: f.dataType for f in schemas.SCORECARD.fields}
    cols = []
    for name in SCORECARD_COLUMNS:
        c = F.col(name)
        if isinstance(types[name], T.DoubleType):
            c = round6(c)
        cols.append(c.cast(types[name]).alias(name))
    return joined.select(*cols)


def cluster_report(features: DataFrame, assignments: DataFrame, metrics: DataFrame) -> DataFrame:
    """Cluster, imputed unrounded features and the three ranks, one row per driver."""
    ranks = metrics.select("Driver", "PaceRank", "ConsistencyRank", "TireManagementRank")
    return (
        features.select("Driver", "Team", *FEATURES)
        .join(assignments, "Driver", "left")
        .join(ranks, "Driver", "left")
        .select(*CLUSTER_REPORT_COLUMNS)
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(Column, Nulls, Rows, Blank) for every column, in one aggregate pass."""
    columns = list(columns or df.columns)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        blank = F.count_if(F.col(c) == "") if c in text else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"_b{i}"))
    wide = df.agg(*aggs)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("Column"),
                    F.col(f"_n{i}").alias("Nulls"),
                    F.col(f"_b{i}").alias("Blank"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(F.col("_rows").alias("Rows"), pairs.alias("p")).select(
        "p.Column", "Rows", "p.Nulls", "p.Blank"
    )


def null_profile(card: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` columns with most NULLs, ties by column name."""
    return (
        null_counts(card)
        .select("Column", "Nulls")
        .orderBy(F.col("Nulls").desc(), F.col("Column").asc())
        .limit(top)
    )


def raw_feed_null_profile(feed: DataFrame) -> DataFrame:
    """NULL and empty-text counts of every feed column."""
    return null_counts(feed).select("Column", "Rows", "Nulls", "Blank")


def feed_type_profile(feed: DataFrame) -> DataFrame:
    """Which type fits each text column: how many values are numbers or durations, and the first that is neither.

    NULL, empty text and ``NaT`` count as missing. One pass over the feed
    answers all columns; no text can stop it.
    """
    names = [f.name for f in feed.schema.fields if isinstance(f.dataType, T.StringType)]

    def profile(name: str) -> list:
        filled = F.when(~F.col(name).isin("", "NaT"), F.col(name))
        number, duration = lenient_number(filled), duration_seconds(filled)
        return [
            F.count(filled).alias("Filled"), F.count(number).alias("Numbers"), F.count(duration).alias("Durations"),
            F.min(number).alias("MinNumber"), F.max(number).alias("MaxNumber"),
            F.min(F.when(number.isNull() & duration.isNull(), filled)).alias("FirstOther"),
        ]

    # Numbered names: columns may be called anything.
    figures = {i: profile(name) for i, name in enumerate(names)}
    labels = ["Filled", "Numbers", "Durations", "MinNumber", "MaxNumber", "FirstOther"]
    wide = feed.agg(*[figure.alias(f"_{i}_{label}") for i, own in figures.items() for figure, label in zip(own, labels)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("Column"), *[F.col(f"_{i}_{label}").alias(label) for label in labels]) for i, name in enumerate(names)
    ]))
    kind = (
        F.when((F.col("Filled") > 0) & (F.col("Filled") == F.col("Numbers")), "number")
        .when((F.col("Filled") > 0) & (F.col("Filled") == F.col("Durations")), "duration").otherwise("text")
    )
    return wide.select(rows.alias("r")).select("r.*").withColumn("Type", kind)


def value_counts(df: DataFrame, column: str, count_name: str = "Drivers") -> DataFrame:
    """Frequency of each value of ``column`` (NULL included), largest first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names of each named table."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("Rows")).select(
                F.lit(name).alias("TableName"),
                "Rows",
                F.lit(len(df.columns)).alias("Columns"),
                F.array(*[F.lit(c) for c in df.columns]).alias("ColumnNames"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lap_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` clean laps by Season, Session, RaceName, Driver, LapNumber, LapInStint, LapTimeSec."""
    keys = ["Season", "Session", "RaceName", "Driver", "LapNumber", "LapInStint", "LapTimeSec"]
    return clean.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def session_coverage(feed: DataFrame, schedule: DataFrame, raw: DataFrame, validated: DataFrame) -> DataFrame:
    """How many rows of each championship session survive each step of the fetch and clean jobs.

    One row per championship race or qualifying session with feed rows:
    DeliveredRows (feed rows), TimedRows (with a parseable lap time),
    QuickRows (kept by the quick-lap rule), AccurateRows (of those, flagged
    accurate), ValidatedRows (below the season cutoff) and the distinct
    drivers delivered and validated. Each count is at most the one before.
    """
    keys = ["Season", "RaceName", "Session"]
    delivered = (
        feed.where(F.col("SessionName").isin("Race", "Qualifying"))
        .join(stored_small(schedule.select("Season", "RoundNumber", "EventName")), ["Season", "RoundNumber"])
        .groupBy(F.col("Season"), F.col("EventName").alias("RaceName"), F.col("SessionName").alias("Session"))
        .agg(
            F.count(F.lit(1)).alias("DeliveredRows"),
            F.count(duration_seconds("LapTime")).alias("TimedRows"),
            F.countDistinct("Driver").alias("DriversDelivered"),
        )
    )
    quick = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("QuickRows"),
        F.count(F.when(F.coalesce(F.col("IsAccurate"), F.lit(False)), F.lit(1))).alias("AccurateRows"),
    )
    kept = validated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ValidatedRows"), F.countDistinct("Driver").alias("DriversValidated")
    )
    zero = F.lit(0).cast("bigint")
    return (
        delivered.join(quick, keys, "left")
        .join(kept, keys, "left")
        .select(
            *keys,
            "DeliveredRows",
            "TimedRows",
            F.coalesce("QuickRows", zero).alias("QuickRows"),
            F.coalesce("AccurateRows", zero).alias("AccurateRows"),
            F.coalesce("ValidatedRows", zero).alias("ValidatedRows"),
            "DriversDelivered",
            F.coalesce("DriversValidated", zero).alias("DriversValidated"),
        )
    )
