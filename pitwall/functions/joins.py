"""Join helpers for small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize


def stored_small(df: DataFrame) -> DataFrame:
    """Store a grouped result once, for joining it to many rows.

    The result (a schedule, per-session minima, per-season cutoffs) is not
    computed again by the plans that join it, and Spark chooses between
    broadcasting and shuffling from the size of the stored files.
    """
    return materialize(df, "small")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a global aggregate) to every row."""
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(one_row.withColumn(key, F.lit(1))), key, "left"
    ).drop(key)
