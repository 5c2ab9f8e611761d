"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import best_fit_packing, host_quality, line_spread, simhash, source_mixing
from pitwall.session import materialize


def _same_row(docs: DataFrame, found: DataFrame) -> Column:
    """Match documents to results by id and by the hash of their text, as ids can repeat or be missing."""
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_key"])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rejected = host_quality.judge_quality(docs).where("not kept").select("doc_id", "text_key").distinct()
    return docs.join(rejected, _same_row(docs, rejected), "left_anti")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share; a document with nothing else goes."""
    cleaned = line_spread.remove_shared_lines(docs)
    return (
        cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, if any has one."""
    groups = simhash.near_duplicates(docs)
    first = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("group_key").agg(F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"))
    )
    # Rows that repeat both id and text are one document.
    return docs.join(first, _same_row(docs, first), "left_semi").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as much of every source as its weight asks for, some of it twice."""
    mixed = source_mixing.mixed_documents(docs, source_mixing.mix_sources(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens."""
    return best_fit_packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
