"""Delay aggregates: per weekday (Q1), per aircraft age class (Q2) and related breakdowns.

Every average is carried as a 64-bit ``delay_sum`` and a ``flights`` count and divided last,
so partial results (per window, per load) merge exactly by adding sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flights import age_class, both_elapsed_known, delay, is_placeholder_tail


def delay_totals(df: DataFrame, *keys: str, delay_col: str = "delay") -> DataFrame:
    """``keys..., delay_sum bigint, flights bigint, avg_delay double`` over the rows of ``df``."""
    return (df.groupBy(*keys)
              .agg(F.sum(F.col(delay_col).cast("long")).alias("delay_sum"),
                   F.count(F.lit(1)).alias("flights"))
              .withColumn("avg_delay", F.col("delay_sum") / F.col("flights")))


def merge_delay_totals(partials: DataFrame, *keys: str) -> DataFrame:
    """Combine partial (delay_sum, flights) rows into totals, weighting by the counts."""
    return (partials.groupBy(*keys)
                    .agg(F.sum("delay_sum").cast("long").alias("delay_sum"),
                         F.sum("flights").cast("long").alias("flights"))
                    .withColumn("avg_delay", F.col("delay_sum") / F.col("flights")))


def avg_delay_by_weekday(enriched: DataFrame) -> DataFrame:
    """Q1: average delay per weekday over every enriched row (missing times count as 0)."""
    return delay_totals(enriched, "day_of_week")


def with_age_class(df: DataFrame) -> DataFrame:
    """Rows with a known plane year, tagged Old (older than 20 years) or New."""
    return df.where(F.col("year_of_plane") > 0).withColumn("age_class", age_class())


def avg_delay_by_plane_age(enriched: DataFrame) -> DataFrame:
    """Q2: average delay of old against new aircraft, over rows with a known plane year."""
    return delay_totals(with_age_class(enriched), "age_class")


def known_delays(flights: DataFrame) -> DataFrame:
    """Raw flights that have both elapsed times, with ``delay``; nothing is filled."""
    return flights.where(both_elapsed_known()).withColumn("delay", delay())


def avg_delay_by_weekday_known_times(flights: DataFrame) -> DataFrame:
    """Q1 leaving out flights that lack an elapsed time, instead of counting them as 0."""
    return delay_totals(known_delays(flights), "day_of_week")


def avg_delay_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Average delay per weekday and scheduled departure hour (0 to 24)."""
    rows = known_delays(flights).withColumn("hour", F.floor(F.col("crs_dep_time") / 100).cast("int"))
    return delay_totals(rows, "day_of_week", "hour")


def avg_delay_by_origin_month(flights: DataFrame) -> DataFrame:
    """Average delay of departures per origin airport and month."""
    return delay_totals(known_delays(flights), "origin", "year", "month")


def flights_with_build_year(flights: DataFrame, plane_years: DataFrame) -> DataFrame:
    """Flights with both elapsed times joined to a one-row-per-tail build-year lookup.

    ``plane_years`` is ``(tailnum, year)`` with year as register text; flights whose year is not
    a whole number above 0, or without a match, are left out. Adds ``build_year``, ``age`` and
    ``delay``.
    """
    years = (plane_years
             .where(F.col("year").rlike(r"^[0-9]+$"))
             .select(F.col("tailnum").alias("_tail"), F.col("year").try_cast("int").alias("build_year"))
             .where(F.col("build_year") > 0))
    rows = known_delays(flights)
    joined = rows.join(years, F.col("tail_num") == F.col("_tail"), "inner")
    return joined.drop("_tail").withColumn("age", (F.col("year") - F.col("build_year")).cast("int"))


def avg_delay_by_plane_age_year(flights: DataFrame, plane_years: DataFrame) -> DataFrame:
    """Average delay per aircraft age in whole years."""
    return delay_totals(flights_with_build_year(flights, plane_years), "age")


def delay_age_trend(flights: DataFrame, plane_years: DataFrame) -> DataFrame:
    """Least-squares line delay = intercept + slope * age, with the Pearson correlation.

    Built from one pass of sufficient statistics (regr_* aggregates); null when fewer than two
    distinct ages occur.
    """
    rows = flights_with_build_year(flights, plane_years)
    y, x = F.col("delay").cast("double"), F.col("age").cast("double")
    stats = rows.agg(F.count(F.lit(1)).alias("flights"),
                     F.regr_slope(y, x).alias("slope"),
                     F.regr_intercept(y, x).alias("intercept"),
                     F.corr(x, y).alias("correlation"),
                     F.min("age").alias("_min_age"), F.max("age").alias("_max_age"))
    enough = F.col("_min_age") < F.col("_max_age")
    return stats.select(
        "flights",
        *[F.when(enough, F.col(c)).alias(c) for c in ("slope", "intercept", "correlation")])


def approx_delay_quantiles_by_weekday(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile delay per weekday from one pass of quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges partial summaries across
    tasks; with ``accuracy`` A the rank error is at most 1/A.
    """
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (known_delays(flights).groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
            .select("day_of_week", "flights", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]
LATE_MINUTES = 15


def delay_cause_report(flights: DataFrame) -> DataFrame:
    """Cancellations, late arrivals and delay minutes by cause per carrier and month, with totals.

    ``flights`` has one row per flight. Totals stand in the same table, the columns they sum over
    null: per carrier and year, per carrier, and one for all flights. Months are counted first;
    the rollup then adds up those few rows.
    """
    keys = ["unique_carrier", "year", "month"]
    one = {"flights": F.lit(1), "cancelled": (F.col("cancelled") == 1).cast("int"), "diverted": (F.col("diverted") == 1).cast("int"),
           "late_arrivals": (F.col("arr_delay") >= LATE_MINUTES).cast("int"), **{f"{c}_minutes": F.col(f"{c}_delay") for c in CAUSES}}
    months = flights.groupBy(*keys).agg(*[F.sum(F.coalesce(v, F.lit(0)).cast("long")).alias(k) for k, v in one.items()])
    return months.rollup(*keys).agg(*[F.sum(k).alias(k) for k in one])


def delay_spread_by_airport(flights: DataFrame) -> DataFrame:
    """How often a late arrival is followed by a late departure of the same aircraft, per airport.

    ``flights`` has one row per flight. A turnaround is two flights of an aircraft in a row on one
    day where the second leaves from where the first landed.
    """
    known = flights.where(~is_placeholder_tail("tail_num") & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    day = Window.partitionBy("tail_num", "year", "month", "day_of_month").orderBy("crs_dep_time", "flight_id")
    turns = (known.select("origin", (F.col("dep_delay") >= LATE_MINUTES).alias("out"),
                          F.lag("dest").over(day).alias("airport"), (F.lag("arr_delay").over(day) >= LATE_MINUTES).alias("in"))
                  .where("airport = origin"))
    counts = turns.groupBy("airport").agg(
        F.count(F.lit(1)).alias("turnarounds"), F.count_if("in").alias("late_arrivals"),
        F.count_if("out").alias("late_departures"), F.count_if(F.col("in") & F.col("out")).alias("late_both"))
    return (counts.withColumn("share_after_late", F.try_divide("late_both", "late_arrivals"))
                  .withColumn("share_after_on_time", F.try_divide(F.col("late_departures") - F.col("late_both"),
                                                                  F.col("turnarounds") - F.col("late_arrivals"))))
