"""Remove lines that many sites share, keeping each at its first place.

A line that appears on many sites is boilerplate: menus, notices, shared
passages. Sites per line are counted with HyperLogLog sketches, which merge in
any order and stay small for lines found everywhere. Only lines whose estimate
lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Sketches have 2**12 registers: a standard error of 1.6 %.
_REGISTERS = 12
_ERROR = 1.04 / 2 ** (_REGISTERS / 2)


def boilerplate_lines(lines: DataFrame, sites: int) -> DataFrame:
    """Lines on ``sites`` sites or more: (line, first), from a stored table (doc_id, key, place, line, site)."""
    spread = materialize(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_REGISTERS))).alias("sites"),
            F.min(F.struct("doc_id", "key", "place")).alias("first"),
        ).where(F.col("sites") >= int(sites * (1 - 4 * _ERROR))),
        "line_spread",
    )
    # An estimate four standard errors from the threshold settles the case; the others are counted.
    unclear = F.col("sites") <= sites * (1 + 4 * _ERROR) + 1
    exact = (
        lines.join(spread.where(unclear).select("line"), "line")
        .select("line", "site").distinct()
        .groupBy("line").agg(F.count("*").alias("exact"))
        .where(F.col("exact") >= sites)
    )
    return spread.where(~unclear).select("line", "first").unionByName(
        spread.where(unclear).join(exact, "line", "left_semi").select("line", "first")
    )


def remove_shared_lines(
    docs: DataFrame, sites: int = 8, doc_id: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """Remove every line that ``sites`` or more distinct sites share, but for its first place.

    The first place is the one with the smallest id. Returns every row
    of ``docs`` without the removed lines in its text, and ``n_lines`` (lines
    with a word) and ``n_removed``, which replace columns of those names. Lines without a word stay. A
    NULL text stays NULL; rows without a site count as one site; a text may
    become empty. Rows repeated in ``docs`` are treated alike.
    """
    others = [c for c in docs.columns if c not in (text, "n_lines", "n_removed")]
    rows = docs.select(
        F.struct(*others).alias("others"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.xxhash64(F.col(text)).alias("key"), F.col(site).alias("site"),
    )
    lines = materialize(
        rows.select("doc_id", "key", F.xxhash64("site").alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("line", F.xxhash64("line")),
        "line_spread",
    )
    per_doc = (
        lines.join(boilerplate_lines(lines, sites), "line")
        .where(F.struct("doc_id", "key", "place") != F.col("first"))
        .groupBy(F.col("doc_id").alias("r_id"), F.col("key").alias("r_key"))
        .agg(F.sort_array(F.collect_set("place")).alias("removed"))
    )
    # What stays of a text are the runs of lines between removed ones.
    ends = F.concat(F.array(F.lit(-1)), F.col("removed"), F.array(F.size("lines")))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("removed") + 1),
        lambda i: F.slice("lines", F.get("ends", i - 1) + 2, F.get("ends", i) - F.get("ends", i - 1) - 1),
    )
    worded = F.coalesce(F.regexp_count("text", F.lit(r"(?md)^[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D]")), F.lit(0))
    return (
        rows.withColumn("n_lines", worded)
        .join(per_doc, F.col("doc_id").eqNullSafe(F.col("r_id")) & (F.col("key") == F.col("r_key")), "left")
        .withColumn("lines", F.when(F.col("removed").isNotNull(), F.split("text", "\n")))
        .withColumn("ends", ends)
        .select(
            "others.*",
            F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n")).alias(text),
            F.col("n_lines").cast("long").alias("n_lines"),
            F.when(F.col("removed").isNull(), F.lit(0)).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        )
    )
