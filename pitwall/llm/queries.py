"""Corpus jobs as functions of (spark, folder), each over its whole landed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    best_fit_packing,
    host_quality,
    language_id,
    length_histogram,
    lexical_search,
    license_scan,
    line_spread,
    piecewise_hash,
    secret_scan,
    simhash,
    source_mixing,
    token_alignment,
    url_templates,
)

#: Hosts and paths that editors have judged: verdict, host, path.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Words in host names that mark unwanted sites.
SPAM_WORDS = (
    "pills", "bets", "casino", "viagra", "porn", "payday", "replica", "spam", "cialis", "jackpot", "phishing", "malware", "warez",
    r"\bads?\b", r"\badserver", r"\badult\b", r"\bxxx\b", r"\bpoker\b", r"\bescorts?\b",
)
#: Words in paths and texts that mark unwanted pages.
SPAM_PAGE_WORDS = ("casino", "viagra", "cialis", "porn", "jackpot", "payday loan", "cheap pills", "free bets", "replica watch")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to crawl, judged by url; the pages at hand show which urls are bad."""
    return url_templates.filter_urls(_table(spark, folder, "pages"), URL_RULES, SPAM_WORDS, html="html", page_words=SPAM_PAGE_WORDS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints that stay similar when a document is edited."""
    return piecewise_hash.fingerprint_with_edits(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mixture with set source weights takes."""
    return source_mixing.words_taken(source_mixing.mix_sources(_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens."""
    return best_fit_packing.pack_documents(_table(spark, folder, "documents"))


def cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_spread.remove_shared_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that fit, remain and are lost at every context limit."""
    return length_histogram.length_histogram(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, given their host's record."""
    return host_quality.judge_quality(_table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return token_alignment.alignment_statistics(_table(spark, folder, "documents"))


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets, and how many of each kind the fixed patterns find."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    return secret_scan.scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != secret_scan.TAGGED)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item by their words."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
