"""What happened in races, from the current version of every lap: results, overtakes, stops, stints, track status.

A race's field can be as large as the whole entry list, so no step brings a
race to one task: ranks, counts of passed rivals and running totals over time
are computed in ranges and put together from the ranges' totals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import interval_seconds, rank_by
from pitwall.functions.joins import stored_small
from pitwall.operators.current import RACE_DRIVER, race_stints
from pitwall.session import materialize

RACE_KEY = ["Season", "RoundNumber", "RaceName"]
#: Running orders that are compared one by one; beyond, whole ranges are counted.
ORDER_RANGE = 2048
#: Seconds of a race whose laps are counted together to tell where a track status may change.
STATUS_RANGE = 10


def race_results(race_laps: DataFrame) -> DataFrame:
    """Finishing order of every race: most laps first, then the earlier finish, unknown finishes last."""
    last = F.max(F.struct("LapNumber", "Team", (F.col("LapStartDate") + F.col("LapTime")).alias("Finish")))
    drivers = materialize(
        race_laps.groupBy(*RACE_DRIVER).agg(last.alias("l"))
        .select(*RACE_DRIVER, "l.Team", F.col("l.LapNumber").alias("Laps"), F.unix_micros("l.Finish").alias("_finish")),
        "results",
    )
    # One row per race and number of laps completed.
    level = Window.partitionBy(*RACE_KEY).orderBy(F.desc("Laps"))
    levels = drivers.groupBy(*RACE_KEY, "Laps").agg(F.count(F.lit(1)).alias("_n"), F.count("_finish").alias("_known"), F.min("_finish").alias("_first")).select(
        *RACE_KEY, "Laps", "_known",
        F.coalesce(F.sum("_n").over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ahead"),
        F.first("Laps").over(level).alias("_most"), F.first("_first").over(level).alias("_winner"),
    )
    placed = rank_by(drivers, "_finish", "_rank", [*RACE_KEY, "Laps"], decimals=None)
    behind = F.col("_most") - F.col("Laps")
    return placed.join(levels, [*RACE_KEY, "Laps"]).select(
        *RACE_DRIVER, "Team", (F.col("_ahead") + F.coalesce("_rank", F.col("_known") + 1)).cast("int").alias("Place"), "Laps",
        behind.alias("LapsBehind"), F.when(behind == 0, (F.col("_finish") - F.col("_winner")) / 1e6).alias("GapSec"),
    )


def _rivals(now: np.ndarray, after: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of some drivers on the same lap: how many others it passed, and was passed by.

    Drivers with the same ``known`` value are not compared with each other.
    """
    passed, passed_by = np.zeros(len(now), np.int64), np.zeros(len(now), np.int64)
    for i in range(0, len(now), 512):
        own = slice(i, i + 512)
        apart = known != known[own, None]
        passed[own] = (apart & (now < now[own, None]) & (after > after[own, None])).sum(1)
        passed_by[own] = (apart & (now > now[own, None]) & (after < after[own, None])).sum(1)
    return passed, passed_by


def race_overtakes(chart: DataFrame, size: int = ORDER_RANGE) -> DataFrame:
    """How many rivals each driver passed on each lap, and was passed by, from the running orders of a lap chart.

    Drivers are put into ranges of running orders, now and one lap later.
    Rivals in other ranges of both kinds are counted by range; only those that
    share a range are compared one by one, once for each kind.
    """
    lap = [*RACE_KEY, "LapNumber"]
    later = chart.select(*RACE_DRIVER, (F.col("LapNumber") - 1).alias("LapNumber"), F.col("RunningOrder").alias("next"))
    moves = materialize(
        chart.select(*lap, "Driver", F.col("RunningOrder").alias("now")).join(later, [*lap, "Driver"])
        .withColumns({"a": F.expr(f"(now - 1) div {size}"), "b": F.expr(f"(next - 1) div {size}")}),
        "overtakes",
    )
    schema = "Season int, RoundNumber int, RaceName string, LapNumber int, Driver string, Passed long, PassedBy long"

    def compare(within: str, known: str) -> DataFrame:
        """Compare the drivers in each range of ``within``, unless they share their ``known`` value."""
        def count(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values("LapNumber", ignore_index=True)
            columns = [frame[c].to_numpy() for c in ("now", "next", known)]
            each = [_rivals(*[c[rows] for c in columns]) for rows in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(frame["LapNumber"])) + 1)]
            return frame[[*lap, "Driver"]].assign(Passed=np.concatenate([e[0] for e in each]), PassedBy=np.concatenate([e[1] for e in each]))

        # A group has one range of every lap of a race.
        return moves.groupBy(*RACE_KEY, within).applyInPandas(count, schema)

    cells = moves.groupBy(*lap, "a", "b").agg(F.count(F.lit(1)).alias("n"))
    far, own = cells.select(*lap, F.col("a").alias("c"), F.col("b").alias("d"), "n"), cells.select(*lap, "a", "b")
    whole = (
        own.join(far, lap).where(((F.col("c") < F.col("a")) & (F.col("d") > F.col("b"))) | ((F.col("c") > F.col("a")) & (F.col("d") < F.col("b"))))
        .groupBy(*lap, "a", "b")
        .agg(F.sum(F.when(F.col("c") < F.col("a"), F.col("n"))).alias("Passed"), F.sum(F.when(F.col("c") > F.col("a"), F.col("n"))).alias("PassedBy"))
    )
    zero = F.lit(0).cast("long")
    ranges = moves.join(whole, [*lap, "a", "b"]).select(*lap, "Driver", F.coalesce("Passed", zero).alias("Passed"), F.coalesce("PassedBy", zero).alias("PassedBy"))
    return (
        compare("a", "now").unionByName(compare("b", "a")).unionByName(ranges)
        .groupBy(*lap, "Driver").agg(F.sum("Passed").alias("Passed"), F.sum("PassedBy").alias("PassedBy"))
    )


def track_status_periods(race_laps: DataFrame, seconds: int = STATUS_RANGE) -> DataFrame:
    """When more than half of a race's laps under way reported each track status.

    A status has a lead: the laps under way that report it less those that do
    not. It holds while the lead is above zero. Laps that start and end are
    first counted in short ranges of time. These counts bound the lead within a
    range, so single laps are looked at only where it may cross zero.
    """
    laps = race_laps.where(F.col("LapStartDate").isNotNull() & F.col("LapTime").isNotNull() & F.col("TrackStatus").isNotNull()).select(
        *RACE_KEY, F.unix_micros("LapStartDate").alias("start"), F.unix_micros(F.col("LapStartDate") + F.col("LapTime")).alias("end"),
        F.array_distinct(F.filter(F.split("TrackStatus", ""), lambda c: c != "")).alias("statuses"),
    )
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))
    steps = laps.select(*RACE_KEY, "statuses", ends.alias("e")).select(*RACE_KEY, "statuses", "e.at", "e.step", F.expr(f"e.at div {seconds * 1_000_000}").alias("range"))
    key = [*RACE_KEY, "Status"]
    # Every lap counts once without a status, for all laps, and once for each of its own.
    counts = materialize(
        steps.select(*RACE_KEY, "range", "step", F.explode(F.concat(F.array(F.lit(None).cast("string")), "statuses")).alias("Status"))
        .groupBy(*key, "range").agg(F.count_if(F.col("step") > 0).alias("starts"), F.count_if(F.col("step") < 0).alias("ends")),
        "track_status",
    )
    own = counts.where(F.col("Status").isNotNull())
    everyone = counts.where(F.col("Status").isNull()).select(*RACE_KEY, "range", F.col("starts").alias("all_starts"), F.col("ends").alias("all_ends"))
    starts, finishes = F.coalesce("starts", F.lit(0)), F.coalesce("ends", F.lit(0))
    before = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    open_ranges = (
        everyone.join(own.select(*key).distinct(), RACE_KEY).join(own, [*key, "range"], "left")
        .select(*key, "range", (starts + F.col("all_ends") - finishes).alias("up"), (F.col("all_starts") - starts + finishes).alias("down"))
        .withColumn("lead", F.coalesce(F.sum(F.col("up") - F.col("down")).over(before), F.lit(0)))
        .where("lead + up > 0 AND lead - down <= 0").select(*key, "range", "lead")
    )
    change = F.when(F.array_contains("statuses", F.col("Status")), F.col("step")).otherwise(-F.col("step"))
    changes = steps.join(stored_small(open_ranges), [*RACE_KEY, "range"]).groupBy(*key, "range", "lead", "at").agg(F.sum(change).alias("change"))
    inside = Window.partitionBy(*key, "range").orderBy("at")
    states = changes.withColumn("holds", F.col("lead") + F.sum("change").over(inside) > 0)
    turns = states.withColumn("last", F.coalesce(F.lag("holds").over(inside), F.col("lead") > 0)).where("last != holds")
    return (
        turns.withColumn("until", F.lead("at").over(Window.partitionBy(*key).orderBy("at"))).where("holds")
        .select(*key, F.timestamp_micros("at").alias("StartTime"), F.timestamp_micros("until").alias("EndTime"))
    )


def pit_stop_loss(race_laps: DataFrame) -> DataFrame:
    """Every change of tyres: compounds before and after, and the time lost against two normal laps of the driver.

    The time runs from the start of the last lap on the old tyres to the start
    of the second lap after it. A normal lap is the median of the driver's laps
    that neither begin nor end a stint.
    """
    of_stint = Window.partitionBy(*RACE_DRIVER, "Stint")
    two_on = Window.partitionBy(*RACE_DRIVER).orderBy("LapNumber").rangeBetween(2, 2)
    start = F.unix_micros("LapStartDate")
    edge = F.col("LapNumber").isin(F.min("LapNumber").over(of_stint), F.max("LapNumber").over(of_stint))
    laps = materialize(
        race_laps.withColumn("_lost", F.max(start).over(two_on) - start).where(F.col("Stint").isNotNull())
        .select(*RACE_DRIVER, "Stint", "LapNumber", "TrackStatus", "_lost", F.when(~edge, interval_seconds("LapTime")).alias("_normal")),
        "pit_stops",
    )
    normal = laps.groupBy(*RACE_DRIVER).agg(F.median("_normal").alias("_normal"))
    ends = laps.groupBy(*RACE_DRIVER, "Stint").agg(F.min("LapNumber").alias("_from"), F.max(F.struct("LapNumber", "TrackStatus", "_lost")).alias("_last"))
    order = Window.partitionBy(*RACE_DRIVER).orderBy("Stint")
    follows = F.col("_from") == F.col("_in.LapNumber") + 1
    return (
        ends.join(race_stints(race_laps), [*RACE_DRIVER, "Stint"])
        .select(
            *RACE_DRIVER, "_from", (F.row_number().over(order) - 1).alias("Stop"), F.lag("_last").over(order).alias("_in"),
            F.lag("Compound").over(order).alias("CompoundBefore"), F.col("Compound").alias("CompoundAfter"),
        )
        .where("Stop > 0").join(normal, RACE_DRIVER)
        .select(
            *RACE_DRIVER, "Stop", F.when(follows, F.col("_in.LapNumber")).alias("InLap"), "CompoundBefore", "CompoundAfter",
            F.when(follows, F.col("_in.TrackStatus")).alias("TrackStatus"), F.when(follows, F.col("_in._lost") / 1e6 - 2 * F.col("_normal")).alias("TimeLostSec"),
        )
    )


def stint_survival(race_laps: DataFrame) -> DataFrame:
    """The estimated share of stints on each compound that last longer than each length.

    The last stint of a driver's race ended with the race, not with the tyres.
    It counts among the stints at risk up to its length, but not as changed.
    """
    order = Window.partitionBy(*RACE_DRIVER).orderBy("Stint")
    lengths = (
        race_stints(race_laps).withColumn("_changed", F.lead("Stint").over(order).isNotNull()).where(F.col("Compound").isNotNull())
        .groupBy("Compound", "Laps").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_changed").alias("Changed"))
    )
    # One row per compound and length: a race's laps bound them.
    longer = Window.partitionBy("Compound").orderBy(F.desc("Laps"))
    up_to = Window.partitionBy("Compound").orderBy("Laps")
    return lengths.withColumn("AtRisk", F.sum("_n").over(longer)).select(
        "Compound", "Laps", "AtRisk", "Changed", F.product(1 - F.col("Changed") / F.col("AtRisk")).over(up_to).alias("ShareLeft")
    )


def tyre_drop_off(base: DataFrame, slopes: DataFrame, least: int = 3) -> DataFrame:
    """The lap of each race stint from which the lap times follow another line, and the slopes before and after.

    Every split with ``least`` different laps on both sides is judged by the
    squared errors of a line through each side. Running sums over the stint
    give the errors of all its splits in one pass.
    """
    stint = ["Season", "Driver", "RaceName", "Stint"]
    laps = (
        base.where((F.col("Session") == "Race") & F.col("LapInStint").isNotNull() & F.col("LapNumber").isNotNull())
        .join(slopes.select(*stint), stint).select(*stint, "LapNumber", "LapTimeSec")
    )
    whole = Window.partitionBy(*stint)
    # Values near zero keep the sums of squares exact.
    x, y = F.col("LapNumber") - F.min("LapNumber").over(whole), F.col("LapTimeSec") - F.avg("LapTimeSec").over(whole)
    sums = {"n": F.lit(1.0), "x": F.col("_x"), "y": F.col("_y"), "xx": F.col("_x") * F.col("_x"), "xy": F.col("_x") * F.col("_y"), "yy": F.col("_y") * F.col("_y")}
    points = (
        laps.select(*stint, "LapNumber", x.cast("double").alias("_x"), y.alias("_y"))
        .groupBy(*stint, "LapNumber").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    )
    earlier = Window.partitionBy(*stint).orderBy("LapNumber").rowsBetween(Window.unboundedPreceding, -1)
    split = points.select(
        *stint, "LapNumber", F.count("n").over(earlier).alias("_before"), F.count("n").over(whole).alias("_laps"),
        F.struct(*[F.coalesce(F.sum(s).over(earlier), F.lit(0.0)).alias(s) for s in sums]).alias("left"),
        F.struct(*[F.sum(s).over(whole).alias(s) for s in sums]).alias("both"),
    ).withColumn("right", F.struct(*[(F.col(f"both.{s}") - F.col(f"left.{s}")).alias(s) for s in sums]))

    def line(side: str):
        n, sx, sy = F.col(f"{side}.n"), F.col(f"{side}.x"), F.col(f"{side}.y")
        across, along = F.col(f"{side}.xy") - sx * sy / n, F.col(f"{side}.xx") - sx * sx / n
        return across / along, F.greatest(F.col(f"{side}.yy") - sy * sy / n - across * across / along, F.lit(0.0))

    (before, error_before), (after, error_after), (_, single) = line("left"), line("right"), line("both")
    usable = split.where((F.col("_before") >= least) & (F.col("_laps") - F.col("_before") >= least))
    best = F.min(F.struct(
        F.round(error_before + error_after, 6).alias("rounded"), "LapNumber", (error_before + error_after).alias("error"), single.alias("single"), before.alias("before"), after.alias("after"),
    ))
    return usable.groupBy(*stint).agg(best.alias("b")).select(
        *stint, F.col("b.LapNumber").alias("DropOffLap"), F.round("b.before", 10).alias("SlopeBefore"), F.round("b.after", 10).alias("SlopeAfter"),
        F.when(F.round("b.single", 6) != 0, F.round(F.col("b.error") / F.col("b.single"), 10)).alias("ErrorShare"),
    )
