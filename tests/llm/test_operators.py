"""The other corpus operators against plain versions of the same rules."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import (
    best_fit_packing,
    host_quality,
    language_id,
    length_histogram,
    license_scan,
    line_spread,
    piecewise_hash,
    source_mixing,
    url_templates,
)
from pitwall.llm.queries import SPAM_PAGE_WORDS, SPAM_WORDS, URL_RULES
from pitwall.llm.word_tokenizer import word_tokenizer
from tests.llm.conftest import SCHEMA, made_up_text, rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- url templates


def url_frame(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")


def test_longest_rule_wins_and_fits_subdomains(spark):
    cases = {
        "http://A.Example.NET/en/1": ("example.net/en/", "allow"),
        "http://a.example.net/de/1": ("net/", "block"),
        "https://example.com/de/7?x=/en/": ("example.com/de/", "block"),
        "https://badexample.com/de/7": (None, "allow"),
        "http://b.org/fr/": ("org/fr/", "allow"),
        "http://b.net": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    rows = url_templates.filter_urls(url_frame(spark, list(cases)), URL_RULES, SPAM_WORDS).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in rows} == dict(enumerate(cases.values()))


def test_templates_of_bad_pages_are_rejected(spark):
    urls = [f"http://cheap-pills.example.com/en/{i}.html" for i in range(9)] + [f"http://fine.example.com/en/{i}" for i in range(9)]
    rows = url_templates.filter_urls(url_frame(spark, urls), URL_RULES, SPAM_WORDS).collect()
    assert Counter((r["host"], r["template"], r["verdict"]) for r in rows) == {
        ("cheap-pills.example.com", "/en/*.html", "block"): 9, ("fine.example.com", "/en/*", "allow"): 9,
    }


def test_thin_templates_are_judged_like_their_host(spark):
    urls = ["http://casino-win.example.org/en/1", "http://casino-win.example.org/es/2.html", "http://m.ads-track.example.com/en/3", "http://spam-farm.example.com/a/b/c"]
    # German pages are blocked by a rule, which says nothing about the others.
    urls += [f"http://fine.example.com/de/{i}" for i in range(30)] + ["http://fine.example.com/en/1", "http://downloads.example.com/en/1"]
    rows = url_templates.filter_urls(url_frame(spark, urls), URL_RULES, SPAM_WORDS).collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "allow"} == {34, 35}


def test_pages_show_which_templates_are_bad(spark):
    # Made-up pages: a host without a telling name has spam in one folder; its other pages are fine.
    pages = [(i, f"http://plain.example.com/{'offers' if i % 2 else 'news'}/{i}", "Casino! casino, CASINO" if i % 2 and i > 1 else "a casino burnt down") for i in range(40)]
    frame = spark.createDataFrame([*pages, (40, "http://plain.example.com/offers/40", None)], "page_id long, url string, html string")
    rows = url_templates.filter_urls(frame, (), SPAM_WORDS, html="html", page_words=SPAM_PAGE_WORDS).collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == {*range(1, 40, 2), 40}


def test_odd_urls(spark):
    deep = "http://deep.example.com" + "/a/b" * 25_000
    urls = [deep, deep + "?x", None, None, "", "://", "http://HOST", "http://host/?", "http://deep.example.com/a/b"]
    rows = url_templates.filter_urls(url_frame(spark, urls), URL_RULES, SPAM_WORDS).collect()
    assert len(rows) == len(urls) and {r["verdict"] for r in rows} == {"allow"}
    assert {r["path"] for r in rows if r["page_id"] < 2} == {"/a/b" * 25_000}
    assert url_templates.filter_urls(url_frame(spark, urls).limit(0), URL_RULES, SPAM_WORDS).count() == 0


def plain_purity(urls, bad, prior, smoothing=1.0, similar=1.96):
    """The smoothed share of bad pages of each path of one host, by walking the tree of its segments."""
    paths = [tuple(s for s in u.split("/") if s) for u in urls]

    def counts(branch):
        own = [b for p, b in zip(paths, bad) if p[:len(branch)] == branch and b is not None]
        return sum(own), len(own)

    def purity(path):
        share = prior
        for depth in range(len(path) + 1):
            n_bad, n = counts(path[:depth])
            if not n:
                break
            if depth:
                all_bad, all_n = counts(path[:depth - 1])
                rest = all_n - n
                if rest:
                    pooled = all_bad / all_n
                    error = (pooled * (1 - pooled) * (1 / n + 1 / rest)) ** 0.5
                    if abs(n_bad / n - (all_bad - n_bad) / rest) <= similar * error:
                        n_bad, n = all_bad, all_n
            weight = smoothing * (1 if depth else 2)
            share = (n_bad + weight * share) / (n + weight)
        return share

    return {u: purity(p) for u, p in zip(urls, paths)}


def test_purity_equals_plain_version(spark):
    rng = np.random.default_rng(8)
    urls = ["/" + "/".join(rng.choice(["a", "b", "c"], rng.integers(0, 5))) for _ in range(300)]
    bad = [None if rng.random() < 0.3 else bool(rng.random() < (0.9 if u.startswith("/a/b") else 0.2)) for u in urls]
    frame = spark.createDataFrame([("h", u, b, 0.5) for u, b in zip(urls, bad)], "host string, path string, bad boolean, prior double")
    found = {r["template"].rstrip("/") or "/": r["purity"] for r in url_templates.judge_templates(frame).collect()}
    expected = plain_purity(urls, bad, 0.5)
    assert {u.rstrip("/") or "/" for u in urls} == set(found)
    assert all(abs(found[u.rstrip("/") or "/"] - share) < 1e-9 for u, share in expected.items())


# --- piecewise hashes


def test_fingerprints_follow_the_text(odd_documents, no_documents):
    rows = piecewise_hash.fingerprint_with_edits(odd_documents, rows_per_range=3).collect()
    assert len(rows) == 13
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    assert piecewise_hash.fingerprint_with_edits(no_documents).count() == 0


def test_edit_takes_the_start_of_the_next_document(spark):
    texts = [made_up_text(i, 50 + 40 * i) for i in range(30)]
    ids = [7 * i for i in range(30)]
    docs = spark.createDataFrame(rows_of(texts, ids), SCHEMA).orderBy("text")
    rows = {r["doc_id"]: r for r in piecewise_hash.fingerprint_with_edits(docs, rows_per_range=4).collect()}
    for i, text in enumerate(texts):
        after = texts[(i + 1) % 30]
        tail = len(text) // 4
        row = rows[ids[i]]
        assert row["edited_fingerprint"] == piecewise_hash.fingerprint(text[:len(text) - tail] + after[:tail])
        assert row["next_fingerprint"] == piecewise_hash.fingerprint(after)
        assert row["near_edited"] > 0.4 > row["near_next"]


def test_long_repetitive_texts_get_whole_signatures(spark):
    texts = [" ".join(np.random.default_rng(i).choice(["again", "and", "over"], 3000)) for i in range(8)]
    for text in [*texts, *(" ".join(made_up_text(i, 12).split() * 200) for i in range(8))]:
        assert len(piecewise_hash.fingerprint(text).split(":")[1]) >= piecewise_hash.PIECES // 2
    rows = piecewise_hash.fingerprint_with_edits(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert all(r["near_edited"] > 0.6 > r["near_next"] for r in rows), rows


# --- source mixing


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation_visits_everything_once(size):
    assert sorted(source_mixing.permute(np.arange(size), size, 3)) == list(range(size))


def test_targets_stop_at_twice_the_size():
    assert source_mixing.targets([100, 100, 10], [5, 2, 1], 315, 2) == [200.0, 95.0, 20.0]


def test_mixture_meets_its_targets(spark):
    texts = [made_up_text(i, 20 + 13 * (i % 40)) for i in range(200)]
    docs = spark.createDataFrame(rows_of(texts, sources=["b" if i % 3 else ("a" if i % 2 else None) for i in range(200)]), SCHEMA)
    mixture = source_mixing.mix_sources(docs, block=64, shard_slots=50)
    rows = source_mixing.words_taken(mixture).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]])) and r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    again = source_mixing.words_taken(source_mixing.mix_sources(docs, block=64, shard_slots=50)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    mixed = source_mixing.mixed_documents(docs, mixture).collect()
    words = Counter()
    for r in mixed:
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
        assert r["hits"] == 1
    assert words == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})


def test_mixing_odd_rows(odd_documents, no_documents):
    assert source_mixing.words_taken(source_mixing.mix_sources(odd_documents)).count() == 13
    mixture = source_mixing.mix_sources(no_documents)
    assert source_mixing.words_taken(mixture).count() == 0
    assert source_mixing.mixed_documents(no_documents, mixture).count() == 0


# --- packing


def test_word_tokenizer_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, fast = Tokenizer.from_file(path), word_tokenizer(path)
    odd = ["", "It's 42% of Œuvres—naïve!! don't_we", "ÀÉÎ ŸŽ ĲĳŉſK İstanbul", "a b\x1cc\x85d", "é 漢字 😀", "<|endoftext|> x", "a\x7fb", "'ss 'LL x''re"]
    for text in [*odd, made_up_text(9, 3000)]:
        assert fast(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_best_fit_takes_the_tightest_room():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(1, 101, 500))[::-1]
    rooms, expected = [], []
    for length in lengths:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        expected.append(100 - min(fits)[0] if fits else 0)
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(100 - length)
    sequence, offset = best_fit_packing.best_fit(lengths, 100)
    assert offset.tolist() == expected and sequence.max() + 1 == len(rooms)


def test_packing_round_trip(odd_documents, no_documents):
    rows = best_fit_packing.pack_documents(odd_documents, capacity=512).collect()
    encode = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc in odd_documents.collect():
        ids = np.append(encode(doc["text"] or ""), 1).astype("<u4")
        for i in range(0, len(ids), 512):
            expected[doc["doc_id"], i // 512, i, len(ids[i:i + 512]), zlib.crc32(ids[i:i + 512].tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 512
    assert best_fit_packing.pack_documents(no_documents).count() == 0


# --- shared lines


def test_shared_lines_stay_once(spark):
    notice, rare = "all rights reserved by nobody", "a line on few sites"
    texts = [f"own text {i}\n{notice}\n\n" + (rare if i < 3 else f"more {i}") for i in range(12)] + [notice, None, ""]
    docs = spark.createDataFrame(rows_of(texts, sources=[f"s{i}" for i in range(15)]), SCHEMA)
    rows = {r["doc_id"]: r for r in line_spread.remove_shared_lines(docs, sites=4).collect()}
    assert rows[0]["text"] == texts[0] and rows[0]["n_removed"] == 0 and rows[0]["n_lines"] == 3
    assert all(rows[i]["text"] == texts[i].replace(notice + "\n", "") for i in range(1, 12))
    assert rows[12]["text"] == "" and rows[13]["text"] is None and rows[14]["text"] == ""


@pytest.mark.parametrize("sites", [5, 6])
def test_the_threshold_is_exact(spark, sites):
    docs = spark.createDataFrame(rows_of(["the same line here"] * 10, sources=[f"s{i % 5}" for i in range(10)]), SCHEMA)
    assert line_spread.remove_shared_lines(docs, sites=sites).where("n_removed > 0").count() == (9 if sites == 5 else 0)


def test_line_spread_odd_rows(odd_documents, no_documents):
    out = line_spread.remove_shared_lines(odd_documents)
    assert set(out.columns) == {*odd_documents.columns, "n_lines", "n_removed"} and out.count() == 13
    assert line_spread.remove_shared_lines(no_documents).count() == 0


# --- token counts


def test_long_white_space_is_counted(spark):
    texts = ["a" + " " * 5_000_000 + "b", "\n" * 2_000_000]
    frame = spark.createDataFrame(rows_of(texts), SCHEMA)
    assert {r["length"] for r in length_histogram.length_histogram(frame).collect()} == {5_000_001, 1_000_000}


def test_histogram_answers_every_limit(odd_documents, no_documents):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = [len(whole.encode(r["text"] or "", add_special_tokens=False).ids) for r in odd_documents.collect()]
    histogram = length_histogram.length_histogram(odd_documents)
    for r in histogram.collect():
        limit = r["length"]
        assert r["documents_within"] == sum(n <= limit for n in lengths)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in lengths) == sum(lengths) - r["tokens_lost"]
    for limit, fit, left in length_histogram.totals_at_limits(histogram, [1, 60, 10**6]):
        assert (fit, left) == (sum(n <= limit for n in lengths), sum(min(n, limit) for n in lengths))
    assert length_histogram.length_quantile(histogram, 0.5) == sorted(lengths)[6]
    assert length_histogram.length_histogram(no_documents).count() == 0


# --- quality


def slow_stats(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("text", [None, "", "a b", "To be " * 9, "x # y | z\n\n \nx # y | z", "a b c d e f a b c d e g h", made_up_text(8, 400) + "\n" + made_up_text(8, 60)])
def test_text_stats_match_their_definition(text):
    assert host_quality.text_stats(text) == slow_stats(text)


def test_weak_rules_count_only_on_hosts_that_fail_them(spark):
    table = " | ".join(made_up_text(3, 40).split())
    texts = [table] * 40 + [made_up_text(i, 60) for i in range(41)] + [table]
    sources = ["tables"] * 41 + ["prose"] * 41
    rows = host_quality.judge_quality(spark.createDataFrame(rows_of(texts, sources=sources), SCHEMA)).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert not any(kept[i] for i in range(40)) and all(kept[i] for i in range(40, 82))


def test_junk_spread_thinly_over_hosts_is_rejected(spark):
    # Made-up junk: one document in 15 of every host has symbols after each word, another one is a menu.
    junk = " ".join(f"{w}###" for w in made_up_text(5, 60).split())
    menu = " | ".join(made_up_text(6, 60).split())
    texts = [junk if i % 15 == 0 else menu if i % 15 == 7 else made_up_text(i, 60) for i in range(600)]
    docs = spark.createDataFrame(rows_of(texts, sources=[f"s{i // 30}" for i in range(600)]), SCHEMA)
    rows = host_quality.judge_quality(docs).collect()
    assert not any(r["host_failed"] for r in rows)
    assert {r["doc_id"] for r in rows if not r["kept"]} == {i for i in range(600) if i % 15 in (0, 7)}


def test_a_clean_host_does_not_excuse_symbol_junk(spark):
    # Made-up junk on one of 200 documents of a clean host, beside a host of tables.
    table = " | ".join(made_up_text(3, 40).split())
    texts = [table] * 40 + [made_up_text(i, 60) for i in range(199)] + [" ".join(f"{w}$$$" for w in made_up_text(5, 60).split())]
    docs = spark.createDataFrame(rows_of(texts, sources=["tables"] * 40 + ["prose"] * 200), SCHEMA)
    assert {r["doc_id"] for r in host_quality.judge_quality(docs).where("not kept").collect()} == {*range(40), 239}


def test_quality_odd_rows(odd_documents, no_documents):
    rows = host_quality.judge_quality(odd_documents).collect()
    assert len(rows) == 13 and all(r["kept"] is not None and not (r["base_failed"] and r["kept"]) for r in rows)
    assert host_quality.judge_quality(no_documents).count() == 0


# --- licences


def test_rules_are_many_and_ordered():
    rules = license_scan.signature_rules()
    assert len(rules) > 200 and [r[3] for r in rules] == list(range(len(rules)))


def test_license_statements(spark):
    # Made-up texts around well-known licence names.
    texts = [
        "Released under the MIT License. MIT license, mit-license!",
        "x Licensed under the GNU Lesser General Public License y",
        "Licensed under CC BY-NC 4.0.",
        "the mit  License",
        "permit licenses",
        "under the terms of the GNU General Public License, version 3",
        None,
    ]
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert [rows[0][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")] == [9, 3, 3, 7, "mit", "mit", 0.95]
    assert rows[1]["base_labels"] == "gpl" and rows[1]["labels"] == "gpl,lgpl" and len(rows[1]["detections"]) == 1
    assert rows[2]["labels"] == "cc-by-nc" and rows[2]["n_base"] == 0 and rows[2]["first_word"] is None
    assert rows[3]["first_word"] == 1
    assert rows[4]["labels"] == "" and rows[4]["score"] == 0
    assert rows[5]["n_base"] == 1
    assert rows[6]["n_words"] == 0 and rows[6]["labels"] == ""


def test_short_names_and_licence_bodies(spark):
    # Made-up notices around well-known identifiers and sentences.
    expected = {
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "// SPDX-License-Identifier: LGPL-2.1": "lgpl",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "SPDX-License-Identifier: EPL-2.0": "epl",
        "licensed under the GPL v2": "gpl-2.0",
        "Covered by the GPLv3+.": "gpl-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "bsl-1.0",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "An example of a simple sample, provided as it is": "",
    }
    rows = license_scan.scan_licenses(spark.createDataFrame(rows_of(list(expected)), SCHEMA)).collect()
    assert {list(expected)[r["doc_id"]]: r["labels"] for r in rows} == expected
    assert all((r["score"] > 0) == (r["labels"] != "") for r in rows)


def test_long_lists_of_licences(spark):
    # A made-up text that names one licence 100,000 times.
    frame = spark.createDataFrame(rows_of(["x " + "mit license " * 100_000]), SCHEMA)
    row = license_scan.scan_licenses(frame).select("n_base", "first_word", "last_word", "labels").first()
    assert tuple(row) == (100_000, 1, 199_999, "mit")


def test_statements_equal_plain_version(spark):
    """Every rule by Python's own matcher; hits inside an earlier one fall away."""
    rng = np.random.default_rng(6)
    parts = "licensed released under the terms of mit apache bsd 2 3 0 clause gnu general lesser public license licence version gpl v2 cc by sa spdx identifier and x".split()
    texts = [" ".join(rng.choice(parts, 40)) for _ in range(150)]
    rules = license_scan.signature_rules()
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        numbered = " " + " ".join(f"{w}\x01{n}" for n, w in enumerate(text.split())) + " "
        hits = []
        for _, pattern, label, order, score in rules:
            for hit in [m[0] for m in re.finditer(pattern, numbered)]:
                places = [int(n) for n in re.findall(r"\x01([0-9]+)", hit)]
                hits.append((places[0], -places[-1], order, label))
        standing, last = [], -1
        for first, back, _, label in sorted(hits):
            if -back > last:
                standing.append((first, -back, label))
                last = -back
        assert [(d["first"], d["last"], d["label"]) for d in rows[i]["detections"]] == standing


def test_license_odd_rows(odd_documents, no_documents):
    assert license_scan.scan_licenses(odd_documents).count() == 13
    assert license_scan.scan_licenses(no_documents).count() == 0


# --- languages


def test_held_out_languages_are_recognised(spark):
    words = {
        "en": "the of and to in that was with for this which from have not they".split(),
        "de": "der die und das nicht mit ist ein auf sich für werden auch durch über".split(),
        "fr": "le de la et les des est que dans une pour qui pas sur avec".split(),
        "es": "el de la que y en los se del las por un para con una".split(),
    }
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(words[lang], 25)), lang) for i, lang in enumerate(list(words) * 60)]
    rows += [(1000, None, "en"), (1001, "12 + 3 = ?", None), (None, "the of and", None)]
    out = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {i: lang for i, _, lang in rows[:240]}
    tested = [r for r in out if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 20 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in tested) > 0.95 * len(tested)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in out)
    assert {r["lang_pred"] for r in out if r["doc_id"] in (1000, 1001)} == {"und"}


def test_languages_odd_rows(odd_documents, no_documents):
    rows = language_id.identify_languages(odd_documents).collect()
    assert len(rows) == 13 and {r["lang_pred"] for r in rows} == {"en", "und"}
    assert language_id.identify_languages(no_documents).count() == 0
