"""Drivers rated from finishing orders alone, so that those who never met compare through shared rivals.

The model is Plackett and Luce's: the winner of a race is drawn in proportion
to the strengths of all who take part, the second from those who are left, and
so on. The logarithms of the strengths have a standard normal prior, which
keeps them finite for those who always win or always lose.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import materialize, small_broadcasts

RACE = ["Season", "RoundNumber"]
#: Places of a race that are added up together.
PLACE_RANGE = 4096
#: Earlier steps that each new one is put together from.
MEMORY = 8
MOST_STEPS = 500


def _running(places: DataFrame, value: str, name: str, last_first: bool = False) -> DataFrame:
    """Add the sum of ``value`` over the places of a race up to each one, itself included.

    Ranges of places are added up on their own and begin with the total of the
    ranges before them, so a race is never in one task.
    """
    def order(column: str) -> Column:
        return F.desc(column) if last_first else F.asc(column)

    before = Window.partitionBy(*RACE).orderBy(order("range")).rowsBetween(Window.unboundedPreceding, -1)
    starts = places.groupBy(*RACE, "range").agg(F.sum(value).alias("_total")).select(
        *RACE, "range", F.coalesce(F.sum("_total").over(before), F.lit(0.0)).alias("_start")
    )
    inside = F.sum(value).over(Window.partitionBy(*RACE, "range").orderBy(order("Place")).rowsBetween(Window.unboundedPreceding, 0))
    return places.withColumn("_inside", inside).join(starts, [*RACE, "range"]).withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside")


def _improved(entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """One step of minorisation and maximisation from the value ``s`` of every driver.

    With the sums over rivals held at their present values, each driver's best
    value follows from its own races: it solves ``races = load * exp(s) + s``.
    The results ``to`` and the changes ``by`` are put before those of earlier steps.
    """
    weight = F.sum(F.exp("s")).alias("weight")
    places = entries.join(drivers.select("Driver", "s"), "Driver").groupBy(*RACE, "range", "Place").agg(F.count(F.lit(1)).alias("n"), weight)
    # Everybody at a place was drawn from those at the same or a later one.
    drawn = _running(places, "weight", "left", last_first=True).select(*RACE, "range", "Place", (F.col("n") / F.col("left")).alias("chance"))
    loads = entries.join(_running(drawn, "chance", "load").select(*RACE, "Place", "load"), [*RACE, "Place"])
    # At most one value per race of the calendar; in fixed order, so equal records give equal sums.
    total = F.aggregate(F.array_sort(F.collect_list("load")), F.lit(0.0), lambda a, b: a + b)

    def newton(s: Column, _: Column) -> Column:
        pull = F.col("load") * F.exp(s)
        return s + (F.col("races") - pull - s) / (pull + 1)

    return (
        drivers.join(loads.groupBy("Driver").agg(total.alias("load")), "Driver")
        .withColumn("new", F.aggregate(F.sequence(F.lit(1), F.lit(6)), F.col("s"), newton))
        .select(
            "Driver", "races",
            F.slice(F.concat(F.array("new"), "to"), 1, MEMORY).alias("to"),
            F.slice(F.concat(F.array(F.col("new") - F.col("s")), "by"), 1, MEMORY).alias("by"),
        )
    )


def driver_race_rating(results: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Strength of every driver with a ``Place`` in ``results`` (one row per race and driver).

    Plain steps close in slowly on drivers with few shared rivals. So each new
    value is the mix of the latest results whose changes cancel out best
    (Anderson's acceleration); only the products of the changes, a matrix of
    ``MEMORY`` rows, come to the driver node. Ends when no value changes by more
    than ``tolerance``. Tables of many drivers are shuffled in each step, as
    sending them to all executors would bring them to the driver node every time.
    """
    with small_broadcasts(results.sparkSession):
        return _rated(results, tolerance)


def _rated(results: DataFrame, tolerance: float) -> DataFrame:
    place = F.expr(f"(Place - 1) div {PLACE_RANGE}").alias("range")
    entries = materialize(results.where(F.col("Place").isNotNull()).select(*RACE, place, "Place", "Driver"), "rating")
    none = F.array().cast("array<double>")
    drivers = entries.groupBy("Driver").agg(F.count(F.lit(1)).alias("races")).select("Driver", "races", F.lit(0.0).alias("s"), none.alias("to"), none.alias("by"))
    products = np.zeros((0, 0))
    for _ in range(MOST_STEPS):
        stored = materialize(_improved(entries, drivers), "rating")
        largest, *latest = stored.agg(
            F.max(F.abs(F.col("by")[0])), *[F.sum(F.col("by")[0] * F.get("by", F.lit(i))) for i in range(MEMORY)]
        ).first()
        if largest is None or largest <= tolerance:
            return stored.select("Driver", F.exp(F.col("to")[0]).alias("Strength"), F.col("races").alias("Races"))
        size = min(len(products) + 1, MEMORY)
        products = np.pad(products, ((1, 0), (1, 0)))[:size, :size]
        products[0, :] = products[:, 0] = latest[:size]
        drivers = stored.withColumn("s", _mix(F.col("to"), _shares(products)))
    raise RuntimeError(f"ratings still change by {largest} after {MOST_STEPS} steps")


def _shares(products: np.ndarray) -> list[float]:
    """Shares, 1 in total, with which the changes add up to the shortest vector."""
    matrix = products / np.trace(products) + 1e-14 * np.eye(len(products))
    shares = np.linalg.solve(matrix, np.ones(len(products)))
    return (shares / shares.sum()).tolist()


def _mix(values: Column, shares: list[float]) -> Column:
    return F.aggregate(F.zip_with(values, F.lit(shares), lambda v, share: v * share), F.lit(0.0), lambda a, b: a + b)
