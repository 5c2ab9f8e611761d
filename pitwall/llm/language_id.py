"""Language identification in two steps: the family first, then the language within it.

Texts become normalised counts of hashed letter triples. Linear support vector
machines, one for every pair, tell the families apart; others, again one for
every pair, tell apart the languages of one family, which need finer
distinctions than unrelated ones.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Language families by language code; others count as one family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "mr", "ne", "ur", "pa"),
    "semitic": ("ar", "he", "am"),
}
UNKNOWN = "und"
SIZE = 1024

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), "other")


def letter_triples(text: str) -> np.ndarray:
    """Square roots of hashed counts of letter triples, scaled to length 1."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    data = _LETTERS[data].astype(np.uint32)
    a, b, c = data[:-2], data[1:-1], data[2:]
    code = (a * np.uint32(65_599) + b * np.uint32(257) + c) * np.uint32(0x9E3779B1) >> np.uint32(22)
    counts = np.sqrt(np.bincount(code[(b != 32) | ((a != 32) & (c != 32))], minlength=SIZE)[:SIZE])
    return counts / max(np.linalg.norm(counts), 1e-9)


def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([letter_triples(t or "") for t in texts])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _machines(sample: DataFrame, column: str, names: list[str]) -> dict[tuple[str, str], tuple[np.ndarray, float]]:
    """A linear SVM for every pair of ``names``; positive margins speak for the first."""
    out = {}
    for one, two in combinations(names, 2):
        pair = sample.where(F.col(column).isin(one, two)).withColumn("label", (F.col(column) == one).cast("double"))
        fitted = LinearSVC(maxIter=40, regParam=1e-3, standardization=False).fit(pair)
        out[one, two] = fitted.coefficients.toArray(), fitted.intercept
    return out


def _vote(x: np.ndarray, names: list[str], machines: dict) -> tuple[str, float]:
    """The name that wins most pairs, ties by margin, and how sure its closest win was (0 to 1)."""
    if len(names) == 1:
        return names[0], 1.0
    wins, margins, closest = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
    for one, two in combinations(names, 2):
        weights, intercept = machines[one, two]
        margin = float(x @ weights) + intercept
        wins[one if margin >= 0 else two] += 1
        for name, value in ((one, margin), (two, -margin)):
            margins[name] += value
            closest[name] = min(closest[name], value)
    best = max(names, key=lambda n: (wins[n], margins[n]))
    return best, float(1 / (1 + np.exp(-np.clip(3 * closest[best], -30, 30))))


def identify_languages(
    docs: DataFrame, per_language: int = 1000, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Learn languages from labelled documents and predict that of every document.

    Learns from about ``per_language`` documents of each language, chosen by
    hash among those not held out; a fifth is held out by id. Returns
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1), one row per
    row of ``docs``. A NULL text, or one without letters, is ``und`` with score
    0, as is everything if nothing is labelled. Other columns of ``docs`` are
    ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    labelled = rows.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    by_family: dict[str, list[str]] = {}
    for name in sorted(counts):
        by_family.setdefault(family_of(name), []).append(name)
    families = sorted(by_family)

    machines: dict = {}
    if len(counts) > 1:
        million = 1_000_000
        chance = F.coalesce(*[F.when(F.col("lang") == n, F.lit(int(million * min(1.0, per_language / c)))) for n, c in counts.items()])
        family = F.coalesce(*[F.when(F.col("lang").isin(langs), F.lit(f)) for f, langs in by_family.items()])
        sample = materialize(
            labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < chance)
            .select("lang", family.alias("family"), F.pandas_udf(_features, "array<double>")("text").alias("features")),
            "language_id",
        ).withColumn("features", array_to_vector("features")).persist()
        machines = _machines(sample, "family", families)
        for langs in by_family.values():
            machines |= _machines(sample, "lang", langs)
        sample.unpersist()

    def predict_one(t: str | None) -> tuple[str, float]:
        if not t or not families or not any(map(str.isalpha, t)):
            return UNKNOWN, 0.0
        x = letter_triples(t)
        family, sure = _vote(x, families, machines)
        name, surer = _vote(x, by_family[family], machines)
        return name, min(sure, surer)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict_one(t) for t in texts], columns=["lang_pred", "score"])

    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")
