"""Small numeric column helpers shared by the metric jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ranks, best-category picks and thresholds compare values snapped to this
# many decimals, so values equal on paper but not in the last bit tie.
COMPARE_DECIMALS = 10


def snapped(c: Column | str, decimals: int = COMPARE_DECIMALS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, decimals)


def round6(c: Column | str) -> Column:
    """Round to 6 decimals, halves to even on the double product; -0.0 becomes 0.0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * F.lit(1e6)) / F.lit(1e6) + F.lit(0.0)


# A sign, ASCII digits with at most one point among or around them, and an exponent.
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def lenient_number(text: Column | str) -> Column:
    """The number that a text states, spaces around it aside; NULL for any other text and for values beyond a double."""
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    value = F.when(c.rlike(_NUMBER), c.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def integral(c: Column | str) -> Column:
    """An integral double (lap counter, stint, position) as int, NULL kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c).try_cast("int")


def best_label(options: list[tuple[Column | str, str]]) -> Column:
    """Label of the option with the lowest non-null value.

    Values are snapped before comparing; ties go to the earlier option in the
    list. NULL when every value is NULL.
    """
    structs = [
        F.struct(
            snapped(v).alias("v"),
            F.lit(i).alias("p"),
            F.lit(label).alias("label"),
        )
        for i, (v, label) in enumerate(options)
    ]
    present = F.filter(F.array(*structs), lambda s: s["v"].isNotNull())
    return F.array_min(present)["label"]
