"""Duration text to seconds, as a pure column expression.

The feed carries lap and sector times as text such as ``0 days 00:01:37.284000``
or a bare ``00:01:37.284``. The conversion stays inside Spark's generated code:
one regular expression decides whether the text is well formed, the parts are
summed as exact integer microseconds, and a single division by 1e6 yields the
double nearest to the exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional "D days " prefix, then HH:MM:SS, then an optional 1-6 digit fraction.
DURATION_PATTERN = r"^(?:\d+ days )?\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"


def _micros(c: Column) -> Column:
    """Microseconds of a duration text; NULL for NULL, empty, ``NaT`` or any other form.

    One regular-expression match validates the whole text; the fields are
    then cut at fixed places of the clock part, which is cheaper than one
    regular-expression extraction, or one split, per field.
    """
    clock = F.substring_index(c, " ", -1)
    days = F.when(c.contains(" "), F.substring_index(c, " ", 1).try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    minutes = F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")
    # At most eight digits: the nearest whole number is the exact one.
    micros = F.rint(F.substring(clock, 7, 9).cast("double") * 1e6).cast("bigint")
    total = F.try_add(F.try_multiply(days, F.lit(86_400_000_000)), minutes * F.lit(60_000_000).cast("bigint") + micros)
    return F.when(c.rlike(DURATION_PATTERN), total)


def duration_seconds(text: Column | str) -> Column:
    """Seconds of a duration text; NULL for NULL, empty, ``NaT`` or any other form."""
    return _micros(F.col(text) if isinstance(text, str) else text).cast("double") / F.lit(1e6)


def duration_interval(text: Column | str) -> Column:
    """A duration text as a native day-time interval; NULL where :func:`duration_seconds` is."""
    return _micros(F.col(text) if isinstance(text, str) else text) * F.expr("INTERVAL '0.000001' SECOND")


def interval_seconds(interval: Column | str) -> Column:
    """Seconds of a native day-time interval, with their fraction."""
    c = F.col(interval) if isinstance(interval, str) else interval
    return c.cast("interval second").cast("decimal(20,6)").cast("double")
