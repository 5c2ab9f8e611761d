"""Ratings from finishing orders: known values, the laws of the model, and a plain gradient."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from pitwall.operators import rating

SCHEMA = "Season int, RoundNumber int, Driver string, Place int"


def rate(spark, places):
    return {r.Driver: (r.Strength, r.Races) for r in rating.driver_race_rating(spark.createDataFrame(places, SCHEMA)).collect()}


def gradient(places, s):
    """How the model's value changes with each driver's number, race by race and place by place."""
    change = {d: -v for d, v in s.items()}
    for race in {p[:2] for p in places}:
        field = [(p[3], p[2]) for p in places if p[:2] == race]
        for place, driver in field:
            left = [d for other, d in field if other >= place]
            total = sum(math.exp(s[d]) for d in left)
            change[driver] += 1
            for d in left:
                change[d] -= math.exp(s[d]) / total
    return change


def test_one_race_of_two(spark):
    got = rate(spark, [(2030, 1, "A", 1), (2030, 1, "B", 2)])
    assert got["A"] == (pytest.approx(1.4013, abs=1e-4), 1)
    assert got["B"] == (pytest.approx(0.7136, abs=1e-4), 1)


def test_ratings_are_the_best_values_of_the_model(spark, monkeypatch):
    monkeypatch.setattr(rating, "PLACE_RANGE", 4)  # several ranges in a race
    random.seed(5)
    places = []
    for season, number in [(2030, 1), (2030, 2), (2030, 3), (2031, 1), (2031, 2)]:
        field = random.sample([f"D{i:02}" for i in range(30)], 14)
        places += [(season, number, d, i + 1) for i, d in enumerate(field)]
    # A race apart from all others, with a shared place; its drivers meet twice.
    apart = [("X", 1), ("Y", 2), ("Z", 2), ("V", 4)]
    places += [(2031, number, d, place) for number in (8, 9) for d, place in apart]
    got = rate(spark, places)
    assert {d: n for d, (_, n) in got.items()} == Counter(p[2] for p in places)
    s = {d: math.log(v) for d, (v, _) in got.items()}
    assert max(map(abs, gradient(places, s).values())) < 1e-9
    assert abs(sum(s.values())) < 1e-9
    assert got["Y"] == got["Z"]


def test_nobody_to_rate_and_nobody_to_beat(spark):
    assert rate(spark, []) == {}
    assert rate(spark, [(2030, 1, "A", 1), (2030, 2, "B", None)]) == {"A": (pytest.approx(1.0), 1)}
