"""Quality rules judged for documents and for the hosts they come from.

Some rules reject a document on their own. Others are weak: a table of prices
has many symbols and is fine. Failures of weak rules are counted per host and
the rates are pulled towards the usual rate by a beta prior fitted to all
hosts, so a host with few documents is not judged by them alone. The rate sets
how strict the rule is on the host: its limit holds as it is where failures are
frequent, is doubled at the usual rate, and is wider still on cleaner hosts. So
junk that is spread thinly over many hosts is rejected as well.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Most that a weak rule's limit is widened on a clean host: more symbols than words are too many anywhere.
MOST_SLACK = 10.0
_WINDOW = 5
_STATS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five which occurs twice or more."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = np.zeros(n, dtype=np.uint64)
    for i in range(_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
        windows ^= windows >> np.uint64(32)
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order][1:] == windows[order][:-1])
    if not len(same):
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges[starts] += 1
    edges[starts + _WINDOW] -= 1
    return int(np.count_nonzero(edges[:-1].cumsum()))


def text_stats(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, lines with a word, repeated lines, words in repeated windows."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - sum(map(len, words))
    symbols = sum(data.count(bytes([c])) for c in b"#*$%&|<>")
    return len(words), len(text) - spaces, symbols, len(lines), len(lines) - len(set(lines)), _repeated_words(words)


def _stats_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_stats(t) for t in texts], columns=[c.split()[0] for c in _STATS.split(", ")], dtype="int64")


def weak_rules(slack: Callable[[str], Column] = lambda rule: F.lit(1)) -> dict[str, Column]:
    """Rules whose limits depend on the host: ``slack`` gives the factor by which a rule's limit is widened."""
    symbols, lines, length = map(slack, ("symbols", "dup_lines", "word_length"))
    return {
        "symbols": 10 * F.col("n_symbols") > symbols * F.col("n_words"),
        "dup_lines": 10 * F.col("n_dup_lines") > 3 * lines * F.col("n_lines"),
        "word_length": (length * F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 10 * length * F.col("n_words")),
    }


def judge_quality(docs: DataFrame, reject_from: float = 0.5, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Judge every document by its own text and by its host's record.

    ``base_failed`` marks texts of fewer than 10 words, or with more than 20 %
    of their words in repeated five-word windows. ``kept`` is false for these,
    and for documents that fail a weak rule at the limit for their host. The
    limit is not widened where the host's shrunken failure rate is twice the
    usual rate, or ``reject_from``, or more; below that it widens as the rate
    falls, up to ``MOST_SLACK`` times. Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, ``host_failed`` (the rules its host fails at a rate of ``reject_from`` or more) and
    ``text_key`` (hash of the text, for joining rows that share an id), one row per row of ``docs``. A NULL text has no words; documents without a
    host form one. Other columns of ``docs`` are ignored.
    """
    weak = weak_rules()
    stats = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.xxhash64(F.col(text)).alias("text_key"),
            F.pandas_udf(_stats_of, _STATS)(F.col(text)).alias("s"),
        ).select("doc_id", "host", "text_key", "s.*"),
        "host_quality",
    )
    hosts = materialize(
        stats.groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(rule).alias(name) for name, rule in weak.items()]), "host_quality"
    )
    # Beta prior by moments: its mean is the overall rate, its weight follows from how much hosts differ.
    moments = hosts.agg(
        F.coalesce(F.avg(1 / F.col("n")), F.lit(1.0)).alias("per_n"),
        *[F.coalesce(F.sum(r) / F.sum("n"), F.lit(0.0)).alias(f"{r}_mean") for r in weak],
        *[F.coalesce(F.var_samp(F.col(r) / F.col("n")), F.lit(0.0)).alias(f"{r}_var") for r in weak],
    ).first()

    def rate(rule: str) -> Column:
        mean, spread = moments[f"{rule}_mean"], moments[f"{rule}_var"]
        # Rates differ by chance alone by mean * (1 - mean) / n; only the rest is between hosts.
        chance = mean * (1 - mean)
        between = max(spread - chance * moments["per_n"], 1e-6)
        strength = min(max(chance / between - 1, 2.0), 1000.0)
        return (F.col(rule) + strength * mean) / (F.col("n") + strength)

    def slack(rule: str) -> Column:
        strict_from = min(2 * moments[f"{rule}_mean"], reject_from)
        return F.least(F.greatest(strict_from / F.nullif(rate(rule), F.lit(0.0)), F.lit(1.0)), F.lit(MOST_SLACK))

    verdicts = hosts.select(
        F.col("host").alias("h"),
        F.array_compact(F.array(*[F.when(rate(r) >= reject_from, F.lit(r)) for r in weak])).alias("host_failed"),
        *[slack(r).alias(f"{r}_slack") for r in weak],
    )
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = reduce(or_, weak_rules(lambda rule: F.col(f"{rule}_slack")).values())
    return stats.join(verdicts, F.col("host").eqNullSafe(F.col("h"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~failed).alias("kept"), "host_failed", "text_key",
    )
