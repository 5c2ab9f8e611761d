"""URL filter: curated host rules first, then a tree of path templates per host.

Every host's paths form a tree. Segments that vary (numbers, hashes, slugs
that hardly repeat) become wildcards, so many paths share one template.
Labelled urls give each branch a share of bad pages. Sibling branches whose
shares do not differ significantly are merged. Every share is smoothed towards
that of the branch above, up to the host, so templates with few labels or none
are judged like what surrounds them. A template is rejected when its share is
high enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import merged_before
from pitwall.session import materialize

#: A rule is (verdict, host, path): it fits the host and its subdomains where the url's path starts with ``path``.
Rule = tuple[str, str, str]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), or NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(
        *[
            F.when(
                ((host == h) | host.endswith("." + h)) & path.startswith(p),
                F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
            )
            for v, h, p in ordered
        ],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def _typed_segments(path: Column) -> Column:
    """Path segments with numbers, dates, hashes and long ids replaced by ``*``."""
    return F.transform(
        F.filter(F.split(path, "/"), lambda s: s != ""),
        lambda s: F.regexp_replace(s, r"^(?:[0-9][0-9_.-]*|[0-9a-fA-F-]{8,})(?=\.[a-z]+$|$)", "*"),
    )


def judge_templates(
    urls: DataFrame,
    smoothing: float = 1.0,
    reject_from: float = 0.8,
    similar: float = 1.96,
    vary_from: int = 20,
) -> DataFrame:
    """Judge every template of a stored table of (host, path, bad, prior).

    ``bad`` is true, false or NULL if unlabelled; ``prior`` is the share of bad
    pages to expect of the host before any is seen. Returns (host, segments,
    template, purity, rejected), one row per host and distinct list of typed
    segments. ``purity`` is the smoothed share of bad pages.
    """
    raw = materialize(
        urls.groupBy("host", _typed_segments(F.col("path")).alias("segments")).agg(
            F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"),
            F.max("prior").alias("prior"),
        ),
        "url_templates",
    )
    # A segment varies if its place on the host has many values that hardly repeat.
    values = (
        raw.select("host", "pages", F.posexplode("segments").alias("depth", "value"))
        .groupBy("host", "depth", "value")
        .agg(F.sum("pages").alias("pages"))
    )
    varying = (
        values.groupBy("host", "depth")
        .agg(F.count("*").alias("values"), F.sum("pages").alias("pages"))
        .where((F.col("values") >= vary_from) & (2 * F.col("values") > F.col("pages")))
        .groupBy("host")
        .agg(F.collect_set("depth").alias("varying"))
    )
    templates = raw.join(varying, "host", "left").withColumn(
        "template",
        F.when(F.col("varying").isNull(), F.col("segments")).otherwise(
            F.transform("segments", lambda s, i: F.when(F.array_contains("varying", i), F.lit("*")).otherwise(s))
        ),
    )
    # A branch is known by a hash of the segments that lead to it, so long paths do not carry all their beginnings.
    steps = F.transform("template", lambda segment, i: F.xxhash64(i, segment))
    nodes = materialize(
        templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        .select(
            "host", F.xxhash64("template").alias("leaf"), "labelled", "bad",
            merged_before(F.concat(steps, F.array(F.lit(0).cast("long"))), lambda a, b: a.bitwiseXOR(b), F.lit(0).cast("long")).alias("branches"),
        ),
        "url_templates",
    )
    parents_of = F.concat(F.array(F.lit(None).cast("long")), F.slice("branches", F.lit(1), F.size("branches") - 1))
    tree = materialize(
        nodes.where("labelled > 0")
        .select("host", "labelled", "bad", F.posexplode(F.arrays_zip(F.col("branches").alias("branch"), parents_of.alias("parent"))).alias("depth", "b"))
        .groupBy("host", "depth", "b.branch", "b.parent")
        .agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")),
        "url_templates",
    )
    parents = tree.select(
        "host", (F.col("depth") + 1).alias("depth"), F.col("branch").alias("parent"), F.col("labelled").alias("all_labelled"), F.col("bad").alias("all_bad")
    )
    # Compare each branch with the rest of its siblings: two shares differ if their z score is large.
    others, others_bad = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") - F.col("bad")
    pooled = F.col("all_bad") / F.col("all_labelled")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / F.nullif(others, F.lit(0))))
    gap = F.abs(F.col("bad") / F.col("labelled") - others_bad / F.nullif(others, F.lit(0)))
    merged = F.coalesce(gap <= similar * error, F.lit(False))
    # The host itself has no branch above it and counts as it is.
    judged = tree.join(parents, ["host", "depth", "parent"], "left").select(
        "host", "depth", "branch",
        F.when(merged, F.col("all_bad")).otherwise(F.col("bad")).alias("near_bad"),
        F.when(merged, F.col("all_labelled")).otherwise(F.col("labelled")).alias("near_labelled"),
    )
    # The labelled branches that lead to each template, from the host down.
    chains = (
        nodes.select("host", "leaf", F.posexplode("branches").alias("depth", "branch"))
        .join(judged, ["host", "depth", "branch"])
        .groupBy("host", "leaf")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "near_bad", "near_labelled"))).alias("chain"))
    )

    def smoothed(above: Column, branch: Column) -> Column:
        weight = F.when(branch["depth"] == 0, F.lit(2.0 * smoothing)).otherwise(F.lit(1.0 * smoothing))
        return (branch["near_bad"] + weight * above) / (branch["near_labelled"] + weight)

    purity = F.coalesce(F.aggregate("chain", F.col("prior"), smoothed), F.col("prior"))
    return (
        templates.select("host", "segments", "template", "prior", F.xxhash64("template").alias("leaf"))
        .join(chains, ["host", "leaf"], "left")
        .select(
            "host",
            "segments",
            F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
            purity.alias("purity"),
            (purity >= reject_from).alias("rejected"),
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    bad_words: Sequence[str],
    page_id: str = "page_id",
    url: str = "url",
    html: str | None = None,
    page_words: Sequence[str] = (),
    words_from: int = 3,
) -> DataFrame:
    """Judge every url: by its longest fitting rule, else by its path template.

    Every page is a label for the templates. It is bad if its host's name has
    one of ``bad_words``, its path one of ``page_words``, or its ``html`` (if
    that column is given) ``words_from`` of these or more. A rule for a whole
    host labels its pages; one for a part of a host says nothing about the
    rest. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``
    (``allow`` or ``block``), ``template`` and ``purity``, one row per row of
    ``pages``. A NULL url, or one without ``://``, has an empty host and path
    and is allowed. Repeated rows are judged each, paths are read whole however
    many segments they have, and an empty table gives no rows. Other columns of
    ``pages`` are ignored.
    """
    hit = matching_rule(F.col("host"), F.col("path"), rules)
    spam = F.col("host").rlike("|".join(bad_words)) if bad_words else F.lit(False)
    words = "(?i)" + "|".join(page_words)
    n_words = F.regexp_count(F.col(html), F.lit(words)) if html and page_words else F.lit(0)
    signs = F.col("path").rlike(words) | (F.col("n_words") >= words_from) if page_words else F.lit(False)
    parsed = materialize(
        pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.coalesce(n_words, F.lit(0)).alias("n_words"))
        .withColumn("hit", hit)
        .select(
            "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.col("hit.verdict").alias("ruled"),
            F.when(~F.col("hit.rule").rlike("/."), F.col("hit.verdict") == "block").otherwise(spam | signs).alias("bad"),
            F.when(spam, F.lit(1.0)).otherwise(F.lit(0.5)).alias("prior"),
        ),
        "url_templates",
    )
    judged = judge_templates(parsed)
    return (
        parsed.withColumn("segments", _typed_segments(F.col("path")))
        .join(judged, ["host", "segments"])
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce("ruled", F.when(F.col("rejected") & (F.col("host") != ""), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
            "template", "purity",
        )
    )
