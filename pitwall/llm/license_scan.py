"""Detect licences in texts by ordered signature rules.

A text is reduced to its words. Every licence has a keyword and a pattern for
its name, and each way of stating a licence is a signature, from an explicit
identifier down to the bare name. Licence texts without a name are known by
their own sentences. A rule runs only where its keyword occurs.
Where detections overlap, one that lies within another is dropped, so
``GNU Lesser General Public License`` is not also reported under the names it
contains; of equal spans the earlier signature stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import merged_before
from pitwall.llm.url_templates import lower_ascii

#: Characters of words once A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Stands between a word and its number; no word has it.
_NUMBER = "\x01"

#: Phrases reported at every place, whatever else is found there.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Label, keyword, and pattern of the name in lower-case words; exact versions come before the plain name.
LICENSES = (
    ("mit", "mit", "mit"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license| licence)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license| licence)?(?: version)? 1 1"),
    ("gpl-2.0", "general", "(?:gnu )?general public (?:license|licence)(?: version| v)? 2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public (?:license|licence)(?: version| v)? 3(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "library", "(?:gnu )?library general public"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("bsd", "bsd", "bsd"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("mpl-2.0", "mozilla", "mozilla public"),
    ("epl", "eclipse", "eclipse public"),
    ("eupl", "european", "european union public"),
    ("cddl", "distribution", "common development and distribution"),
    ("cpl", "common", "common public"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("bsl-1.0", "boost", "boost software"),
    ("artistic", "artistic", "artistic"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "sil", "sil open font"),
    ("psf", "python", "python software foundation"),
    ("php", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("x11", "x11", "x11"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "reciprocal", "microsoft reciprocal"),
    ("afl", "academic", "academic free"),
    ("osl", "open", "open software"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("lppl", "latex", "latex project public"),
    ("odbl", "database", "open (?:data commons open )?database"),
    ("unlicense", "unlicense", "unlicense"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "commons", "creative commons attribution"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial"),
)

_V = "(?: version)? ?v?"
_LATER = "(?: only| or later)?"
#: Short names and SPDX identifiers: label, start of the first word that tells them, and pattern.
SHORT_NAMES = (
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl{_V}2(?: 0)?{_LATER}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl{_V}3(?: 0)?{_LATER}"),
    ("gpl", "gpl", f"(?:gnu )?gpl(?:{_V}1(?: 0)?{_LATER})?"),
    ("lgpl", "lgpl", f"(?:gnu )?lgpl(?:{_V}[23](?: [01])?{_LATER})?"),
    ("agpl", "agpl", f"(?:gnu )?agpl(?:{_V}[13](?: 0)?{_LATER})?"),
    ("gfdl", "gfdl", f"(?:gnu )?gfdl(?:{_V}1(?: [1-3])?{_LATER})?"),
    ("mpl-1.1", "mpl", f"mpl{_V}1(?: [01])?"),
    ("mpl-2.0", "mpl", f"mpl(?:{_V}2(?: 0)?)?"),
    ("epl", "epl", f"epl(?:{_V}[12](?: 0)?)?"),
    ("eupl", "eupl", f"eupl(?:{_V}1(?: [0-2])?)?"),
    ("cddl", "cddl", f"cddl(?:{_V}1(?: [01])?)?"),
    ("cpl", "cpl", f"cpl(?:{_V}1(?: 0)?)?"),
    ("bsl-1.0", "bsl", f"bsl{_V}1 0"),
    ("0bsd", "0bsd", "0bsd"),
    ("ofl-1.1", "ofl", f"ofl(?:{_V}1(?: 1)?)?"),
    ("psf", "psf", "psf(?: 2 0)?"),
    ("psf", "python", "python 2 0(?: 1)?"),
    ("ms-pl", "ms", "ms pl"),
    ("ms-rl", "ms", "ms rl"),
    ("afl", "afl", f"afl(?:{_V}[1-3](?: [0-2])?)?"),
    ("osl", "osl", f"osl(?:{_V}[1-3](?: [01])?)?"),
    ("lppl", "lppl", f"lppl(?:{_V}1(?: [0-3][ac]?)?)?"),
    ("odbl", "odbl", f"odbl(?:{_V}1(?: 0)?)?"),
)
#: Short names that state a licence without any word around them.
BARE = ("gpl", "lgpl", "agpl")

#: Sentences that only the body of a licence has: label, keyword, and pattern.
BODIES = (
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("mit", "hereby", "permission is hereby granted free of charge(?! to any person or organization)(?: to any person obtaining a copy)?"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("zlib", "implied", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
)

#: Ways to state a licence, most explicit first: pattern around the name, and how sure it is.
SIGNATURES = (
    ("spdx license identifier {name}", 1.0),
    ("(?:licensed|released|distributed|published|available|provided) under (?:the )?terms of (?:the |an? )?{name}(?: license| licence)?(?: version [0-9]+(?: [0-9]+)?)?", 1.0),
    ("(?:licensed|released|distributed|published|available|provided) under (?:the |an? )?{name}(?: license| licence)?(?: version [0-9]+(?: [0-9]+)?)?", 0.95),
    ("(?:subject to|governed by|covered by) (?:the |an? )?{name} (?:license|licence)", 0.9),
    ("(?:license|licence) (?:is |type )?{name}", 0.7),
    ("{name} (?:license|licence)", 0.6),
)


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """All rules in order: keyword, pattern, label, priority, score."""
    names = [(label, f" {keyword}{_NUMBER}", name) for label, keyword, name in LICENSES]
    names += [(label, f" {start}", name) for label, start, name in SHORT_NAMES]
    stated = [(label, keyword, pattern.format(name=name), score) for pattern, score in SIGNATURES for label, keyword, name in names]
    stated += [(label, f" {keyword}{_NUMBER}", sentence, 0.95) for label, keyword, sentence in BODIES]
    stated += [(label, f" {start}", name, 0.5) for label, start, name in SHORT_NAMES if start in BARE]
    return [(keyword, numbered_pattern(pattern), label, order, score) for order, (label, keyword, pattern, score) in enumerate(stated)]


def numbered_pattern(pattern: str) -> str:
    """A pattern of words as it reads where every word is followed by its number."""
    return f"(?<= ){pattern.replace(' ', f'(?:{_NUMBER}[0-9]+ )')}{_NUMBER}[0-9]+(?= )"


def _places(words: Column, pattern: Column) -> Column:
    """(first, last) word of every match in ``words``."""
    return F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), lambda hit: F.struct(
        F.regexp_extract(hit, f"{_NUMBER}([0-9]+)", 1).cast("int").alias("first"), F.substring_index(hit, _NUMBER, -1).cast("int").alias("last"),
    ))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence statements in every text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, words
    counted from 0; NULL without one), ``base_labels``, ``labels`` (all, sorted
    and joined by commas), ``score`` (of the surest statement; 0 without one)
    and ``detections`` (first, last, label of each statement that stands), one
    row per row of ``docs``. A NULL text counts as empty. Texts are read whole, in
    time that grows with their length and hits. Nothing is shuffled.
    Other columns of ``docs`` are ignored.
    """
    rule_type = "array<struct<keyword:string,pattern:string,label:string,priority:int,score:double>>"
    rules = F.array(*[F.struct(*map(F.lit, r)) for r in signature_rules()]).cast(rule_type)
    phrases = F.array(*[F.struct(F.lit(numbered_pattern(p)), F.lit(label)) for p, label in PHRASES]).cast("array<struct<pattern:string,label:string>>")

    def detect(rule: Column) -> Column:
        return F.transform(
            _places(F.col("words"), rule["pattern"]),
            lambda p: F.struct(
                p["first"].alias("first"), (-p["last"]).alias("back"), rule["priority"].alias("priority"),
                rule["label"].alias("label"), rule["score"].alias("score"),
            ),
        )

    # Hits come by start, longest first: one that ends no later than an earlier one lies within it.
    ends = F.transform("hits", lambda hit: -hit["back"])
    standing = F.transform(
        F.filter(F.arrays_zip(F.col("hits").alias("hit"), merged_before(ends, lambda a, b: F.greatest(a, b), F.lit(-1)).alias("before")), lambda z: -z["hit"]["back"] > z["before"]),
        lambda z: F.struct(z["hit"]["first"].alias("first"), (-z["hit"]["back"]).alias("last"), z["hit"]["label"].alias("label"), z["hit"]["score"].alias("score")),
    )
    whole = F.coalesce(F.col(text), F.lit(""))
    scanned = (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.regexp_count(whole, F.lit(_WORD_ANY_CASE)).cast("long").alias("n_words"),
            # Every signature and phrase has a word that contains these letters.
            F.when(whole.rlike("(?i)licen|spdx|released|distributed|published|available|provided|gpl|hereby|redistribution|endorse"), F.regexp_extract_all(lower_ascii(whole), F.lit(WORD), F.lit(0))).alias("split"),
        )
        .withColumn("words", F.concat(F.lit(" "), F.array_join(F.transform("split", lambda w, i: F.concat(w, F.lit(_NUMBER), i)), " "), F.lit(" ")))
        .withColumn("base", F.flatten(F.transform(phrases, lambda p: F.transform(
            _places(F.col("words"), p["pattern"]), lambda at: F.struct(at["first"].alias("first"), p["label"].alias("label"))))))
        .withColumn("hits", F.sort_array(F.flatten(F.transform(F.filter(rules, lambda r: F.contains(F.col("words"), r["keyword"])), detect))))
        .withColumn("detections", standing)
    )
    empty = F.expr("array()").cast("array<string>")
    base_labels = F.coalesce(F.array_distinct(F.transform("base", lambda b: b["label"])), empty)
    own_labels = F.coalesce(F.transform("detections", lambda d: d["label"]), empty)
    starts = F.transform("base", lambda b: b["first"])
    return scanned.select(
        "doc_id", "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, own_labels)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.when(F.size("base") > 0, F.lit(0.6)), F.lit(0.0)).alias("score"),
        F.coalesce("detections", F.expr("array()").cast("array<struct<first:int,last:int,label:string,score:double>>")).alias("detections"),
    )
