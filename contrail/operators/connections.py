"""Scheduled connections between flights, and those that late arrivals break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import flight_date

# Minutes between two flights that passengers can connect in.
SHORTEST, LONGEST = 30, 240


def minute_of_day(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def missed_connections(flights: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """``(airport, unique_carrier, connections, missed, missed_share)``.

    ``flights`` has one row per flight; those without a calendar date or a known delay take no part. Two
    flights of a carrier connect if the second is due out ``shortest`` to ``longest`` minutes after the
    first is due in, and doesn't return to where the first came from. The connection is missed if the
    second left before the first arrived.

    Flights meet by carrier, airport and period of ``longest`` minutes, so however many flights an airport
    has over the years, each meets only those of a few hours. Pairs are counted as they are found.
    """
    midnight = F.unix_date(flight_date()).cast("long") * 1440
    due_out = midnight + minute_of_day("crs_dep_time")
    next_day = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    due_in = midnight + minute_of_day("crs_arr_time") + next_day

    def period(minute: Column) -> Column:
        return F.floor(minute / longest)

    arrivals = (flights.select("unique_carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"),
                               due_in.alias("due_in"), (due_in + F.col("arr_delay")).alias("arrived"))
                       .where("arrived is not null")
                       .withColumn("period", F.explode(F.sequence(period(F.col("due_in") + shortest), period(F.col("due_in") + longest)))))
    departures = (flights.select("unique_carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"),
                                 due_out.alias("due_out"), (due_out + F.col("dep_delay")).alias("left_at"))
                         .where("left_at is not null").withColumn("period", period(F.col("due_out"))))
    pairs = (arrivals.join(departures, ["unique_carrier", "airport", "period"])
                     .where((F.col("due_out") - F.col("due_in")).between(shortest, longest) & (F.col("goes_to") != F.col("came_from"))))
    return (pairs.groupBy("airport", "unique_carrier")
                 .agg(F.count(F.lit(1)).alias("connections"), F.count_if(F.col("left_at") < F.col("arrived")).alias("missed"))
                 .withColumn("missed_share", F.col("missed") / F.col("connections")))
