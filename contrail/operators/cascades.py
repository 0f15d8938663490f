"""Cascades (Q4): chains of faster- (or slower-) than-scheduled legs flown by one aircraft in a day.

Legs are grouped per aircraft-day into an array sorted by departure time. Among legs with the
same departure time only the lowest ``flight_id`` stays; that de-duplication runs as its own
aggregation keyed by (aircraft-day, dep_time), with map-side partial aggregation, before the
legs are collected. So the collected array never holds more than one leg per distinct
departure time, even for a hot aircraft-day such as a placeholder tail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flights import flight_date, is_placeholder_tail
from contrail.functions.legs import chain_airports, chain_links, chain_text, first_break, is_chain

DAY_KEYS = ["tail_num", "year", "month", "day_of_month"]

# Q4 keeps legs at least this many minutes faster (default) or slower than scheduled.
DEFAULT_MINUTES = 15


def delayed_legs(enriched: DataFrame, minutes: int = DEFAULT_MINUTES,
                 direction: str = "faster") -> DataFrame:
    """Legs of real aircraft (placeholder tails dropped) with |delay| >= minutes in ``direction``."""
    if direction == "faster":
        cond = F.col("delay") <= -minutes
    elif direction == "slower":
        cond = F.col("delay") >= minutes
    else:
        raise ValueError("direction must be 'faster' or 'slower'")
    return enriched.where(~is_placeholder_tail("tail_num") & cond)


def daily_itineraries(rows: DataFrame, order_col: str = "flight_id",
                      keys: list[str] = DAY_KEYS) -> DataFrame:
    """One row per aircraft-day with ``n_legs`` and ``legs`` sorted by departure time.

    ``rows`` needs the day keys and ``dep_time, origin, dest, delay`` plus ``order_col`` (the
    arrival order that breaks departure-time ties; the lowest wins). Rows repeated with the same
    ``order_col`` count once.
    """
    first_per_time = (
        rows.groupBy(*keys, "dep_time")
            .agg(F.min(F.struct(F.col(order_col).alias("k"), F.col("origin").alias("o"),
                                F.col("dest").alias("d"), F.col("delay").alias("dl"))).alias("_m"))
    )
    leg = F.struct(F.col("dep_time").alias("t"), F.col("_m.k").alias("k"), F.col("_m.o").alias("o"),
                   F.col("_m.d").alias("d"), F.col("_m.dl").alias("dl"))
    grouped = first_per_time.groupBy(*keys).agg(F.array_sort(F.collect_list(leg)).alias("_legs"))
    legs = F.transform(F.col("_legs"), lambda x: F.struct(
        x["k"].alias(order_col), x["t"].alias("dep_time"), x["o"].alias("origin"),
        x["d"].alias("dest"), x["dl"].alias("delay")))
    return grouped.select(*keys, F.size("_legs").alias("n_legs"), legs.alias("legs"))


def merge_itineraries(a: DataFrame, b: DataFrame, order_col: str = "flight_id",
                      keys: list[str] = DAY_KEYS) -> DataFrame:
    """Combine itineraries built from two loads into those of the whole.

    Legs of equal keys are pooled, re-ordered by departure time, and on equal departure times the
    lowest ``order_col`` stays; a key on one side only passes unchanged. The legs are exploded
    and re-aggregated, so the result equals ``daily_itineraries`` over both loads together.
    """
    legs = (a.select(*keys, F.explode("legs").alias("l"))
             .unionByName(b.select(*keys, F.explode("legs").alias("l")))
             .select(*keys, "l.*"))
    return daily_itineraries(legs, order_col=order_col, keys=keys)


def cascading_delays(enriched: DataFrame, minutes: int = DEFAULT_MINUTES, direction: str = "faster",
                     order_col: str = "flight_id") -> DataFrame:
    """Q4: aircraft-days whose kept legs form one connected chain of two or more legs.

    Output: day keys, ``n_legs``, ``result`` (each leg as 'origin dest delay ') and ``legs``.
    """
    its = daily_itineraries(delayed_legs(enriched, minutes, direction), order_col=order_col)
    return (its.where(is_chain(F.col("legs")))
               .select(*DAY_KEYS, "n_legs", chain_text(F.col("legs")).alias("result"), "legs"))


def cascade_broken_days(enriched: DataFrame, minutes: int = DEFAULT_MINUTES,
                        direction: str = "faster") -> DataFrame:
    """Aircraft-days with two or more kept legs rejected because a link is broken."""
    its = daily_itineraries(delayed_legs(enriched, minutes, direction))
    with_break = its.where(F.col("n_legs") > 1).withColumn("first_break", first_break(F.col("legs")))
    return with_break.where(F.col("first_break") > 0).select(*DAY_KEYS, "n_legs", "first_break")


def cascade_link_counts(cascades: DataFrame) -> DataFrame:
    """Per year, how many cascades run along each directed link (once per cascade)."""
    links = cascades.select("year", F.explode(chain_links(F.col("legs"))).alias("l"))
    return (links.groupBy("year", F.col("l.origin").alias("origin"), F.col("l.dest").alias("dest"))
                 .agg(F.count(F.lit(1)).alias("cascades")))


def cascade_airport_counts(cascades: DataFrame) -> DataFrame:
    """Per year, how many cascades touch each airport (an airport counts once per cascade)."""
    airports = cascades.select("year", F.explode(chain_airports(F.col("legs"))).alias("airport"))
    return airports.groupBy("year", "airport").agg(F.count(F.lit(1)).alias("cascades"))


def cascade_length_by_airport(cascades: DataFrame) -> DataFrame:
    """Per year and airport: the cascades that touch it, their legs in all, and the average length."""
    airports = cascades.select("year", "n_legs", F.explode(chain_airports(F.col("legs"))).alias("airport"))
    return (airports.groupBy("year", "airport")
                    .agg(F.count(F.lit(1)).alias("cascades"), F.sum(F.col("n_legs").cast("long")).alias("legs"))
                    .withColumn("avg_length", F.col("legs") / F.col("cascades")))


def overnight_cascades(enriched: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Chains over two consecutive days of one aircraft, with legs on both.

    A day's legs are settled and ordered first. Each day then goes out twice, as the first day of a
    pair and as the second of the pair before, so one grouping brings the pairs together.
    """
    days = (daily_itineraries(delayed_legs(enriched, minutes)).withColumn("date", flight_date())
            .where("date is not null"))
    pairs = days.select("tail_num", "legs", F.explode(F.array(
        F.struct(F.col("date").alias("first"), F.lit(0).alias("part")),
        F.struct(F.date_sub("date", 1).alias("first"), F.lit(1).alias("part")))).alias("p"))
    both = (pairs.groupBy("tail_num", "p.first").agg(F.array_sort(F.collect_list(F.struct("p.part", "legs"))).alias("days"))
                 .where(F.size("days") == 2).withColumn("legs", F.flatten("days.legs")).where(is_chain(F.col("legs"))))
    return both.select("tail_num", F.year("first").alias("year"), F.month("first").alias("month"),
                       F.dayofmonth("first").alias("day_of_month"), F.size("legs").alias("n_legs"),
                       chain_text(F.col("legs")).alias("result"))


def cascade_airports_from_text(lines: DataFrame) -> DataFrame:
    """Airports of stored cascade lines: tokens of ``result`` but empty ones and the delays, which are negative."""
    tokens = F.split(F.col("result"), " ")
    codes = F.array_distinct(F.filter(tokens, lambda t: (F.length(t) > 0) & ~t.rlike(r"^-[0-9]+\z")))
    return lines.select("year", F.explode(codes).alias("airport"))


def cascade_length_distribution(cascades: DataFrame) -> DataFrame:
    return cascades.groupBy("year", "n_legs").agg(F.count(F.lit(1)).alias("cascades"))


def cascades_by_month(cascades: DataFrame) -> DataFrame:
    return (cascades.groupBy("year", "month")
                    .agg(F.count(F.lit(1)).alias("cascades"),
                         F.sum(F.col("n_legs").cast("long")).alias("legs")))


def top_per_year(counts: DataFrame, order: list, k: int = 10) -> DataFrame:
    """The first ``k`` rows of each year under ``order``, with ``rank`` 1..k.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group limit before the
    shuffle, so each task forwards at most ``k`` candidates per year.
    """
    w = Window.partitionBy("year").orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_cascade_links(link_counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_per_year(link_counts, [F.desc("cascades"), F.asc("origin"), F.asc("dest")], k)
    return ranked.select("year", F.col("rank").cast("int"), "origin", "dest", "cascades")


def top_cascade_airports(airport_counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_per_year(airport_counts, [F.desc("cascades"), F.asc("airport")], k)
    return ranked.select("year", F.col("rank").cast("int"), "airport", "cascades")
