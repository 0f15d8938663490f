"""What each carrier, airport, month and so on adds to a flight's delay, all else being equal.

A least-squares fit with one effect per level of each factor. All it needs of the flights is how often
each two levels meet and the delay minutes of each level, which Spark adds up in one aggregation. The
equations that remain have one unknown per level, some thousand at most, whatever the number of flights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import age_class
from contrail.operators.delays import known_delays
from contrail.operators.enrich import plane_year
from contrail.operators.joins import left_join_text_key

FACTORS = ["unique_carrier", "origin", "dest", "month", "day_of_week", "hour", "age_class"]
EFFECTS = "factor string, level string, flights long, effect double"

Level = tuple[str, str | None]


def with_factors(flights: DataFrame, plane_years: DataFrame) -> DataFrame:
    """``delay`` and the columns of ``FACTORS`` for each flight with both elapsed times.

    ``plane_years`` has one build year per tail number, as register text.
    """
    years = plane_years.select(F.col("tailnum").alias("_tail"), plane_year(F.col("year")).alias("built"))
    rows = left_join_text_key(known_delays(flights), "tail_num", years, "_tail", "flight_id")
    age = F.when(F.col("built") > 0, age_class("year", "built")).otherwise("unknown")
    return (rows.withColumn("hour", F.floor(F.col("crs_dep_time") / 100)).withColumn("age_class", age)
                .select("delay", *FACTORS))


def fitted(levels: list[Level], flights: np.ndarray, minutes: np.ndarray) -> tuple[float, np.ndarray]:
    """The base delay and the effect of each level.

    ``flights[i, j]`` is the number of flights that have levels i and j, ``minutes[i]`` the delay minutes of
    those with level i. The squared effects are added to what is minimised, so that levels which
    always occur together share their effect.
    """
    own = np.array([[factor == f for factor, _ in levels] for f in FACTORS], float)
    per_level = flights.diagonal()
    total = own[0] @ per_level
    # Each factor's effects add up to 0 in the solution. Asking for it as well leaves the solution as
    # it is and keeps the equations well-conditioned for any number of flights.
    sums = (own.T * (total / own.sum(axis=1) ** 2)) @ own
    left = np.block([[np.array([[total]]), per_level[None, :]], [per_level[:, None], flights + np.eye(len(levels)) + sums]])
    found = np.linalg.solve(left, np.concatenate([[own[0] @ minutes], minutes]))
    return float(found[0]), found[1:]


def delay_effects(flights: DataFrame, plane_years: DataFrame) -> DataFrame:
    """``(factor, level, flights, effect)``: minutes that each level adds to the base delay.

    ``flights`` has one row per flight. The base is the row with factor ``base`` and level ``all``. Without
    flights there is nothing to fit, and no row.
    """
    own = F.array(*[F.struct(F.lit(i).alias("factor"), F.col(f).cast("string").alias("level")) for i, f in enumerate(FACTORS)])
    one = with_factors(flights, plane_years).select("delay", own.alias("levels"))
    first = one.select("delay", "levels", F.explode("levels").alias("a"))
    pairs = first.select("delay", "a", F.explode(F.filter("levels", lambda b: b["factor"] >= F.col("a.factor"))).alias("b"))
    met = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("flights"), F.sum("delay").alias("minutes")).collect()

    spark = flights.sparkSession
    if not met:
        return spark.createDataFrame([], EFFECTS)
    place = {r.a: i for i, r in enumerate(r for r in met if r.a == r.b)}
    levels = [(FACTORS[a.factor], a.level) for a in place]
    together, minutes = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in met:
        i, j = place[r.a], place[r.b]
        together[i, j] = together[j, i] = r.flights
        if i == j:
            minutes[i] = r.minutes
    base, effects = fitted(levels, together, minutes)
    counts = together.diagonal()
    total = int(sum(n for n, (factor, _) in zip(counts, levels) if factor == FACTORS[0]))
    rows = [(*level, int(n), float(e)) for level, n, e in zip(levels, counts, effects)]
    return spark.createDataFrame([("base", "all", total, base), *rows], EFFECTS)
