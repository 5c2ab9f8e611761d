"""Fair comparisons of drivers: ideal laps, team-mate duels, and pace adjusted for events and tyres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import rank_by
from pitwall.operators.metrics import QUALIFYING, RACE, driver_team
from pitwall.session import materialize

SECTORS = ["Sector1Sec", "Sector2Sec", "Sector3Sec"]


def sector_ideal_laps(clean: DataFrame) -> DataFrame:
    """Each driver's best sectors of a session put together, against its best real lap.

    Sums are made in whole microseconds, so times equal on paper tie.
    """
    session = ["Season", "RaceName", "Session"]
    micros = {c: F.round(F.col(c) * 1e6).cast("bigint") for c in ("LapTimeSec", *SECTORS)}
    best = clean.groupBy(*session, "Driver").agg(*[F.min(m).alias(c) for c, m in micros.items()])
    ideal = F.col(SECTORS[0]) + F.col(SECTORS[1]) + F.col(SECTORS[2])
    laps = best.select(
        *session, "Driver",
        (F.col("LapTimeSec") / 1e6).alias("BestLapSec"),
        *[(F.col(c) / 1e6).alias(f"Best{c}") for c in SECTORS],
        (ideal / 1e6).alias("IdealLapSec"),
        ((F.col("LapTimeSec") - ideal) / 1e6).alias("TimeLeftSec"),
    )
    return rank_by(laps, "IdealLapSec", "IdealLapRank", session).select(*laps.columns, "IdealLapRank")


def teammate_qualifying_record(base: DataFrame) -> DataFrame:
    """How many team-mates each driver beat in qualifying over a season, session by session.

    Nobody is paired with anybody: a driver's place in its team's order of
    times tells how many were faster and slower.
    """
    race = ["Season", "RaceName"]
    laps = base.where(F.col("Session") == QUALIFYING)
    times = laps.groupBy(*race, "Driver").agg(F.min("LapTimeSec").alias("time"))
    entries = times.join(driver_team(laps, race).select(*race, "Driver", "Team"), [*race, "Driver"])
    team = Window.partitionBy(*race, "Team")
    everyone, so_far = F.count(F.lit(1)).over(team), F.count(F.lit(1)).over(team.orderBy("time"))
    duels = entries.select(
        "Season", "Driver",
        (everyone - 1).alias("duels"),
        (everyone - so_far).alias("won"),  # the count so far includes equal times
        (F.rank().over(team.orderBy("time")) - 1).alias("lost"),
    )
    return (
        duels.groupBy("Season", "Driver")
        .agg(F.count(F.lit(1)).alias("Sessions"), F.sum("duels").alias("Duels"), F.sum("won").alias("Won"), F.sum("lost").cast("bigint").alias("Lost"))
        .withColumn("WinShare", F.col("Won") / F.nullif("Duels", F.lit(0)))
    )


def adjusted_driver_pace(base: DataFrame) -> DataFrame:
    """Race pace of every driver once events, tyres and the age of the stint are accounted for.

    Ridge regression of normalised pace on event, driver, compound and lap in
    stint, solved exactly. Given the other numbers a driver's own one follows
    from its sums alone, so drivers are eliminated first, in parallel. What
    remains is one equation per event and compound, solved on the driver node.
    """
    age, pace = F.col("LapInStint").cast("double"), F.col("NormalizedPace") - 1
    cells = materialize(
        base.where((F.col("Session") == RACE) & F.col("LapInStint").isNotNull())
        .groupBy(
            "Driver",
            F.concat_ws(" ", F.lit("event"), "Season", "RaceName").alias("event"),
            F.concat_ws(" ", F.lit("compound"), F.upper("Compound")).alias("compound"),
        )
        .agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum(age).alias("age"), F.sum(age * age).alias("age_age"),
            F.sum(pace).alias("pace"), F.sum(age * pace).alias("age_pace"),
        ),
        "adjusted_pace",
    )
    sums = ["n", "age", "age_age", "pace", "age_pace"]
    totals = cells.groupBy("event", "compound").agg(*[F.sum(c).alias(c) for c in sums]).collect()

    # Per driver, the sum of every column of the model over its laps.
    terms = [(F.lit("mean"), "n"), (F.lit("age"), "age"), (F.lit("pace"), "pace"), (F.col("event"), "n"), (F.col("compound"), "n")]
    by_term = F.explode(F.array(*[F.struct(t.alias("term"), F.col(v).alias("value")) for t, v in terms])).alias("t")
    own = materialize(
        cells.select("Driver", by_term).groupBy("Driver", "t.term").agg(F.sum("t.value").alias("value")), "adjusted_pace"
    )
    rows = own.groupBy("Driver").agg(
        F.collect_list(F.struct("term", "value")).alias("row"), F.max(F.when(F.col("term") == "mean", F.col("value"))).alias("n")
    )
    explained = (
        rows.select("n", "row", F.explode("row").alias("a")).select("n", "a", F.explode("row").alias("b"))
        .groupBy(F.col("a.term").alias("a"), F.col("b.term").alias("b"))
        .agg(F.sum(F.col("a.value") * F.col("b.value") / (F.col("n") + 1)).alias("value"))
        .collect()
    )

    names = ["mean", "age", *sorted({r["event"] for r in totals}), *sorted({r["compound"] for r in totals}), "pace"]
    at = {name: i for i, name in enumerate(names)}
    moments = np.diag([0.0] + [1.0] * (len(names) - 1))  # the penalties; the mean has none
    for r in totals:
        ones = [at["mean"], at[r["event"]], at[r["compound"]]]
        moments[np.ix_(ones, ones)] += r["n"]
        for column, total in (("age", r["age"]), ("pace", r["pace"])):
            moments[ones, at[column]] += total
            moments[at[column], ones] += total
        moments[at["age"], at["age"]] += r["age_age"]
        moments[at["age"], at["pace"]] += r["age_pace"]
    for r in explained:
        moments[at[r["a"]], at[r["b"]]] -= r["value"]
    fitted = np.linalg.solve(moments[:-1, :-1], moments[:-1, -1]).tolist() if totals else []

    effects = base.sparkSession.createDataFrame(list(zip(names, fitted)), "term string, effect double")
    mean = fitted[0] if fitted else 0.0
    total = F.max(F.when(F.col("term") == "pace", F.col("value")))
    laps = F.max(F.when(F.col("term") == "mean", F.col("value")))
    modelled = F.sum(F.coalesce(F.col("value") * F.col("effect"), F.lit(0.0)))
    return own.join(effects, "term", "left").groupBy("Driver").agg(
        (1 + mean + (total - modelled) / (laps + 1)).alias("AdjustedPace"),
        (1 + total / laps).alias("AvgNormalizedPace"),
        laps.cast("bigint").alias("Laps"),
    )
