"""Finds secrets such as passwords, keys and access tokens in texts.

Three fixed patterns find the usual forms. A linear-chain conditional random
field adds what they miss: it tags every token as the beginning of a secret,
inside one or outside, from the token's shape, its neighbours and what the
document looks like as a whole. It learns from documents in which the patterns
mark secrets, and from made-up credentials put into their texts.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that the tagger learns from, and the longest text used for that. Bounds what the driver holds.
LEARNED_DOCUMENTS = 1000
LEARNED_CHARACTERS = 50_000
#: Patterns by kind, in the order in which kinds at the same place are listed. The last group must have the stated length.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
#: Kind of the spans that only the tagger finds.
TAGGED = "tagged"

_TOKEN = re.compile(r"\w+(?:[+/.-]+\w+)*|[^\w\s]+")
_OUTSIDE, _BEGIN, _INSIDE = range(3)
#: Neighbours whose words count: three tokens before, one after.
_OFFSETS = (-1, -2, -3, 1)
_FEATURES = 1 << 14
#: Tokens on each side of a stretch's centre to learn from.
_WINDOW = 10
_KNOWN = 1_000_000
#: Beginnings that some services give to their keys.
_PREFIXES = ("ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk-", "rk_live_", "eyJ", "AIza", "ya29.", "npm_", "pypi-", "SG.", "hf_")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then by kind; each kind's spans do not overlap."""
    found = [Span(kind, *m.span()) for kind, (pattern, least) in PATTERNS.items() for m in pattern.finditer(text) if len(m[1]) >= least]
    return sorted(found, key=lambda span: span.start)


def _shape(token: str) -> str:
    """What kind of token this is: a word, a sign, a number or something that looks random."""
    if token.isalpha():
        case = "lower" if token.islower() else "upper" if token.isupper() else "title" if token[1:].islower() else "mixed"
        return f"word {case} {min(len(token), 24) // 8}"
    if not any(c.isalnum() for c in token):
        return f"sign {token[:3]}"
    kinds = "".join("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-" for c in token)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    has = "".join(k for k in "0Aa-" if k in kinds)
    prefix = next((p for p in _PREFIXES if token.startswith(p)), "")
    return f"code {has} {min(int(math.log2(len(token)) * 2), 14)} {min(8 * changes // len(token), 4)} {prefix}"


def _features(shape: str, word: str) -> list[str]:
    """Features of a token for its own tag."""
    parts = shape.split(" ")
    return ["any", f"shape {shape}", f"word {word}", *[f"part {i} {p}" for i, p in enumerate(parts)], f"kind {parts[:2]}", f"size {parts[0]} {parts[2:3]}"]


def _numbers(features: list[str]) -> list[int]:
    return [crc32(f.encode()) % _FEATURES for f in features]


class _Types(dict):
    """Maps each token to a row of scores, made when the token is first seen."""

    def __init__(self, lexicon: frozenset[str], weights: np.ndarray) -> None:
        super().__init__()
        self._lexicon, self._weights = lexicon, weights
        self._rows: dict[tuple[str, str], int] = {}
        self.scores: list[np.ndarray] = []
        self.sign: list[tuple[bool, bool]] = []

    def describe(self, token: str) -> tuple[str, str]:
        word = token.lower() if len(token) <= 24 else ""
        return _shape(token), word if word in self._lexicon else ""

    def __missing__(self, token: str) -> int:
        key = self.describe(token)
        row = self._rows.get(key)
        if row is None:
            shape, word = key
            own = self._weights[_numbers(_features(shape, word))].sum(0)
            beside = [self._weights[_numbers([f"at {o} {word or shape}"])].sum(0) for o in _OFFSETS]
            row = self._rows[key] = len(self.scores)
            self.scores.append(np.concatenate([own, *beside]))
            self.sign.append((shape.startswith("sign"), shape.startswith("code")))
        self[token] = row
        return row


def _document_features(signs: float, codes: float) -> list[str]:
    """How a document looks as a whole, from its shares of signs and of tokens with digits."""
    return [f"signs {min(int(signs * 10), 5)}", f"codes {min(int(codes * 20), 5)}"]


class Tagger:
    """Tags tokens with the weights of a linear-chain conditional random field."""

    def __init__(self, lexicon: frozenset[str], weights: np.ndarray, steps: np.ndarray) -> None:
        self._lexicon, self._weights, self._steps = lexicon, weights, steps
        self._types = _Types(lexicon, weights)
        gain = steps[:, :, None] + steps[None, :, :] - steps[:, :1, None] - steps[None, :1, :]
        #: The most that neighbours can add to a tag over "outside".
        self._slack = float(gain[:, 1:, :].max())

    def __reduce__(self):
        return Tagger, (self._lexicon, self._weights, self._steps)

    def _best_path(self, scores: np.ndarray) -> list[int]:
        """Viterbi: the best tags for tokens whose neighbours on both sides are outside."""
        total, back = scores[0] + self._steps[_OUTSIDE], []
        for own in scores[1:]:
            ways = total[:, None] + self._steps
            back.append(ways.argmax(0))
            total = ways.max(0) + own
        tags = [int((total + self._steps[:, _OUTSIDE]).argmax())]
        for way in reversed(back):
            tags.append(int(way[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[Span]:
        """The secrets in ``text``.

        Where "outside" leads by more than neighbours can make up for, it is
        the tag on the best path. Only the stretches between need decoding.
        """
        if len(self._types) > _KNOWN:
            self._types = _Types(self._lexicon, self._weights)
        types = self._types
        rows = np.array([types[t] for t in _TOKEN.findall(text)], np.int64)
        if not len(rows):
            return []
        table = np.array(types.scores)
        scores = table[rows, :3]
        for i, offset in enumerate(_OFFSETS, 1):
            near = table[:, 3 * i:3 * i + 3]
            if offset < 0:
                scores[-offset:] += near[rows[:offset]]
            else:
                scores[:-offset] += near[rows[offset:]]
        scores += self._weights[_numbers(_document_features(*np.array(types.sign)[rows].mean(0)))].sum(0)
        open_ = np.flatnonzero(scores[:, 1:].max(1) + self._slack >= scores[:, 0])
        if not len(open_):
            return []
        found, places = [], None
        for stretch in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            tags = self._best_path(scores[stretch])
            for token, tag, before in zip(stretch.tolist(), tags, [_OUTSIDE, *tags]):
                if tag != _OUTSIDE:
                    places = places or [m.span() for m in _TOKEN.finditer(text)]
                    start, end = places[token]
                    if tag == _INSIDE and before != _OUTSIDE:
                        start = found.pop().start
                    found.append(Span(TAGGED, start, end))
        return found


def _made_up_lines(rng: random.Random) -> tuple[str, str, str]:
    """Text before, a made-up credential or a harmless code, and text after. None of these values is real."""
    def chars(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    letters, hexadecimal = string.ascii_letters + string.digits, "0123456789abcdef"
    if rng.random() < 0.45:  # harmless
        return rng.choice([
            ("id ", f"{chars(hexadecimal, 8, 8)}-{chars(hexadecimal, 4, 4)}-{chars(hexadecimal, 4, 4)}-{chars(hexadecimal, 12, 12)}", ""),
            ("", f"{chars(string.ascii_lowercase, 3, 9)}.{rng.randint(1, 99)}@mail.example.com", ""), ("call ", chars(string.digits, 9, 16), ""),
            ("version ", f"{rng.randint(0, 20)}.{rng.randint(0, 99)}.{rng.randint(0, 9)}", ""), ("on ", f"20{rng.randint(10, 40)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", ""),
            ("see https://", f"www.example.com/{chars(string.ascii_lowercase, 3, 9)}/{chars(string.digits, 2, 8)}", ""), ("name = \"", chars(string.ascii_lowercase, 4, 12), "\""),
            ("part ", f"{chars(string.ascii_uppercase, 2, 4)}-{chars(string.digits, 3, 6)}", ""), ("color: #", chars(hexadecimal, 6, 6), ";"), ("the ", chars(string.ascii_lowercase, 12, 30), " of"),
        ]) + ("harmless",)
    quote = rng.choice(["", "\"", "'"])
    key = rng.choice([chars(letters, 20, 64), chars(hexadecimal, 16, 31), chars(letters, 8, 20), f"{chars(letters, 12, 40)}/{chars(letters, 8, 20)}"])
    name = rng.choice(["pwd", "pass", "passphrase", "auth", "auth_key", "access_key", "private_key", "client_key", "credential", "credentials", "key", "PWD", "AUTH_KEY", "SigningKey"])
    return rng.choice([
        (f"{name}{rng.choice(['=', ': ', ' = ', ' := '])}{quote}", key, quote), ("Authorization: Bearer ", chars(letters, 24, 60), ""), ("Authorization: Basic ", chars(letters, 16, 40), ""),
        ("", rng.choice(_PREFIXES[:9]) + chars(letters, 24, 44), ""), (f"{name} {quote}", rng.choice(_PREFIXES) + chars(letters, 24, 44), quote),
        ("", f"eyJ{chars(letters, 20, 40)}.eyJ{chars(letters, 30, 60)}.{chars(letters, 30, 43)}", ""),
    ]) + ("secret",)


def _windows(texts: list[str]) -> Iterator[tuple[list[str], list[int], list[str]]]:
    """Tokens, tags and document features of stretches to learn from."""
    rng = random.Random(5)
    for text in texts:
        marked = []
        for kind, (pattern, least) in PATTERNS.items():
            marked += [m.span(1) for m in pattern.finditer(text) if len(m[1]) >= least]
        tokens = [(m[0], m.start()) for m in _TOKEN.finditer(text)]
        if not tokens:
            continue
        signs = sum(not any(c.isalnum() for c in t) for t, _ in tokens) / len(tokens)
        codes = sum(not t.isalpha() and any(c.isalnum() for c in t) for t, _ in tokens) / len(tokens)
        seen = _document_features(signs, codes)
        tags = []
        for _, start in tokens:
            own = next((s for s in marked if s[0] <= start < s[1]), None)
            tags.append(_OUTSIDE if own is None else _INSIDE if tags and last == own else _BEGIN)
            last = own
        centres = [i for i, tag in enumerate(tags) if tag == _BEGIN][:4] + [rng.randrange(len(tokens))]
        for centre in centres:
            part = slice(max(0, centre - _WINDOW), centre + _WINDOW)
            yield [t for t, _ in tokens[part]], tags[part], seen
        for _ in range(2):
            before, value, after, sort = _made_up_lines(rng)
            lead, rest = [[t for t, _ in tokens[start:start + _WINDOW // 2]] for start in rng.choices(range(len(tokens)), k=2)]
            inner = [(m[0], len(before) <= m.start() < len(before + value)) for m in _TOKEN.finditer(before + value + after)]
            first = next(i for i, (_, own) in enumerate(inner) if own)
            inner_tags = [_OUTSIDE if not own or sort == "harmless" else _BEGIN if i == first else _INSIDE for i, (_, own) in enumerate(inner)]
            yield lead + [t for t, _ in inner] + rest, [_OUTSIDE] * len(lead) + inner_tags + [_OUTSIDE] * len(rest), seen


def learn_tagger(texts: list[str], rounds: int = 40, decay: float = 1e-4) -> Tagger:
    """Fit the tagger to texts by maximum likelihood, with made-up credentials put into them."""
    windows = [w for w in _windows(texts) if w[0]]
    if not windows:
        return Tagger(frozenset(), np.zeros((_FEATURES, 3)), np.zeros((3, 3)))
    near = Counter(
        t.lower() for tokens, tags, _ in windows for i, tag in enumerate(tags) if tag == _BEGIN for t in {*tokens[max(0, i - 3):i], *tokens[i + 1:i + 2]} if len(t) <= 24
    )
    lexicon = frozenset(word for word, n in near.items() if n >= 3 and word.isalpha())
    describe = _Types(lexicon, np.zeros((1, 3))).describe
    length = max(len(tokens) for tokens, _, _ in windows)
    width = len(_features("code a 1 1 x", "")) + len(_OFFSETS) + 2
    # Feature 0 of the padded table stands for "none" and keeps the weight 0.
    features = np.zeros((len(windows), length, width), np.int32)
    tags, sizes = np.zeros((len(windows), length), np.int64), np.array([len(tokens) for tokens, _, _ in windows])
    for row, (tokens, own_tags, seen) in enumerate(windows):
        kinds = [describe(t) for t in tokens]
        tags[row, :len(tokens)] = own_tags
        for i, (shape, word) in enumerate(kinds):
            beside = [f"at {o} {kinds[i + o][1] or kinds[i + o][0]}" for o in _OFFSETS if 0 <= i + o < len(kinds)]
            numbers = _numbers(_features(shape, word) + beside + seen)
            features[row, i, :len(numbers)] = np.array(numbers) + 1
    inside = np.arange(length) < sizes[:, None]
    truth = np.eye(3)[tags] * inside[..., None]
    weights, steps = np.zeros((_FEATURES + 1, 3)), np.zeros((3, 3))
    rows = np.arange(len(windows))
    true_steps = np.zeros((3, 3))
    padded = np.concatenate([np.zeros((len(windows), 1), np.int64), tags, np.zeros((len(windows), 1), np.int64)], 1)
    for i in range(length + 1):
        live = i <= sizes
        np.add.at(true_steps, (padded[live, i], padded[live, i + 1]), 1)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, steps)]
    for turn in range(1, rounds + 1):
        scores = weights[features].sum(2)
        # Forward and backward sums in logarithms; "outside" stands before and after every stretch.
        ahead, behind = np.zeros((length, len(windows), 3)), np.zeros((length, len(windows), 3))
        ahead[0] = scores[:, 0] + steps[_OUTSIDE]
        for i in range(1, length):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, :, None] + steps, 1) + scores[:, i]
        for i in range(length - 1, -1, -1):
            ends = (sizes == i + 1)[:, None]
            inner = np.logaddexp.reduce(steps + (scores[:, i + 1] + behind[i + 1])[:, None, :], 2) if i + 1 < length else 0
            behind[i] = np.where(ends, steps[:, _OUTSIDE], inner)
        whole = np.logaddexp.reduce(ahead[sizes - 1, rows] + steps[:, _OUTSIDE], 1)
        share = np.exp(ahead + behind - whole[:, None]).transpose(1, 0, 2) * inside[..., None]
        expected = np.zeros((3, 3))
        expected[_OUTSIDE] += share[:, 0].sum(0)
        expected[:, _OUTSIDE] += share[rows, sizes - 1].sum(0)
        for i in range(length - 1):
            live = i + 1 < sizes
            pair = ahead[i][live][:, :, None] + steps + (scores[:, i + 1] + behind[i + 1])[live][:, None, :] - whole[live][:, None, None]
            expected += np.exp(pair).sum(0)
        miss = truth - share
        flat = features.ravel()
        slope = np.stack([np.bincount(flat, np.repeat(miss[..., tag].ravel(), width), _FEATURES + 1) for tag in range(3)], 1)
        slope[0] = 0
        for value, gradient, (mean, square) in zip((weights, steps), (slope, true_steps - expected), moments):
            gradient = gradient / len(windows) - decay * value
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value += 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Tagger(lexicon, weights[1:], steps)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """The secrets in every document.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (``kind``, ``start``, ``end``) in code points, by start and then by kind as
    in PATTERNS, with what only the tagger finds last. Tagged spans that touch
    one of the patterns' are left out. NULL and empty texts have no spans;
    texts are scanned whole, however long; repeated rows are scanned each; an
    empty table gives no rows. Other columns are ignored. By default the tagger
    learns from up to LEARNED_DOCUMENTS of the documents.
    """
    if tagger is None:
        named = docs.select(F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("draw")).where(F.length("text") <= LEARNED_CHARACTERS)
        share = min(1.0, 2 * LEARNED_DOCUMENTS / max(docs.count(), 1))
        drawn = named.where(F.pmod("draw", F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("draw", "text").limit(LEARNED_DOCUMENTS)
        tagger = learn_tagger([row["text"] for row in drawn.collect()])
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([find_secrets(t, shared.value) for t in texts])

    return docs.select(F.col(doc_id).alias("doc_id"), spans(F.col(text)).alias("spans"))


def find_secrets(text: str | None, tagger: Tagger) -> list[Span]:
    """The patterns' spans of one text and those that only the tagger finds."""
    if not text:
        return []
    found = pattern_spans(text)
    covered: list[list[int]] = []  # stretches without gaps, by position
    for span in found:
        if covered and span.start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], span.end)
        else:
            covered.append([span.start, span.end])
    added, ahead = [], 0
    for span in tagger.spans(text):
        while ahead < len(covered) and covered[ahead][1] <= span.start:
            ahead += 1
        if ahead == len(covered) or covered[ahead][0] >= span.end:
            added.append(span)
    return sorted(found + added, key=lambda span: span.start)
