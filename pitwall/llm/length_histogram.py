"""Token counts for every context limit, from an exact histogram of document lengths.

Documents are counted by their encoded length once. Sums over the histogram
then give, for any limit, how many documents fit, how many tokens remain after
cutting longer ones, and which share of documents is shorter.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.byte_tokenizer import byte_tokenizer
from pitwall.llm.common import running_total
from pitwall.session import materialize


def length_histogram(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """One row per encoded length that occurs, with the answers for a limit of that length.

    ``tokenizer`` is a file of byte-pair ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. Returns
    ``length``, ``documents`` of that length, ``documents_within`` (as long at
    most), ``documents_longer``, ``tokens_within`` (tokens of the documents
    within), ``tokens_truncated`` (all tokens left if longer documents are cut
    to this length), ``tokens_lost`` and ``quantile`` (share of documents
    within). NULL and empty texts have length 0; repeated rows count each. An
    empty table gives no rows. Texts of any length are encoded whole, long runs
    of white space included. Other columns of ``docs`` are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("long")
    def encoded_length(texts: pd.Series) -> pd.Series:
        encode = byte_tokenizer(path).encode
        return pd.Series(np.fromiter((len(encode(t)) if t else 0 for t in texts), np.int64, len(texts)))

    histogram = materialize(
        docs.select(encoded_length(F.col(text)).alias("length")).groupBy("length").agg(F.count("*").alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("bucket", F.expr("length div 64")),
        "length_histogram",
    )
    all_documents, all_tokens = histogram.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    counted = materialize(running_total(histogram, "documents", "bucket", ["length"], name="shorter"), "length_histogram")
    within = F.col("shorter") + F.col("documents")
    tokens_within = F.col("shorter_tokens") + F.col("tokens")
    truncated = tokens_within + F.col("length") * (all_documents - within)
    return running_total(counted, "tokens", "bucket", ["length"], name="shorter_tokens").select(
        "length", "documents",
        within.alias("documents_within"),
        (all_documents - within).alias("documents_longer"),
        tokens_within.alias("tokens_within"),
        truncated.alias("tokens_truncated"),
        (all_tokens - truncated).alias("tokens_lost"),
        (within / max(all_documents, 1)).alias("quantile"),
    )


def totals_at_limits(histogram: DataFrame, limits: Sequence[int]) -> list[tuple[int, int, int]]:
    """For each of a few context limits: (limit, documents that fit, tokens left after cutting longer ones)."""
    out = []
    for limit in limits:
        below = histogram.where(F.col("length") <= limit).agg(F.max(F.struct("length", "documents_within", "documents_longer", "tokens_within")).alias("r")).first()["r"]
        if below is None:
            longer = histogram.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
            out.append((limit, 0, limit * longer))
        else:
            out.append((limit, below["documents_within"], below["tokens_within"] + limit * below["documents_longer"]))
    return out


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents stay within."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("length")).first()[0]
