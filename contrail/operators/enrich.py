"""Enrichment: attach aircraft build year and airport states to each flight.

Flights are left-joined to the aircraft register on the tail number and twice to the airport
register (origin and destination). Every missing value is then filled with 0 (text columns with
'0'), and the delay is computed from the filled elapsed times. Repeated register lines repeat
the flight, as a plain left join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import decimal_to_int, delay
from contrail.operators.joins import left_join_text_key

INT_COLUMNS = ["year", "month", "day_of_month", "day_of_week", "dep_time",
               "actual_elapsed_time", "crs_elapsed_time", "year_of_plane"]
TEXT_COLUMNS = ["tail_num", "origin", "dest", "origin_state", "dest_state"]

ENRICHED_COLUMNS = ["flight_id", "year", "month", "day_of_month", "day_of_week", "dep_time",
                    "tail_num", "actual_elapsed_time", "crs_elapsed_time", "origin", "dest",
                    "year_of_plane", "origin_state", "dest_state", "delay"]


def join_registers(flights: DataFrame, planes: DataFrame, airports: DataFrame) -> DataFrame:
    """Left joins of flights to planes (tail number) and airports (origin, dest); no fill yet.

    Adds ``plane_year_text`` (the register's year text, null if unmatched), ``origin_state``
    and ``dest_state``. Column names are made distinct before joining, so the flight ``year``
    and the register ``year`` never collide.
    """
    f = flights.select("flight_id", "year", "month", "day_of_month", "day_of_week", "dep_time",
                       "tail_num", "actual_elapsed_time", "crs_elapsed_time", "origin", "dest")
    p = planes.select(F.col("tailnum").alias("_plane_tail"), F.col("year").alias("plane_year_text"))
    states = airports.select(F.col("iata").alias("_iata"), F.col("state").alias("_state"))
    for end in ("origin", "dest"):
        own = states.select(F.col("_iata").alias("_end"), F.col("_state").alias(f"{end}_state"))
        f = left_join_text_key(f, end, own, "_end", "flight_id")
    return left_join_text_key(f, "tail_num", p, "_plane_tail", "flight_id")


def fill_missing(df: DataFrame, int_columns: list[str] = INT_COLUMNS,
                 text_columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Every missing value becomes 0 in integer columns and the text '0' in text columns."""
    present = set(df.columns)
    return (df.fillna(0, subset=[c for c in int_columns if c in present])
              .fillna("0", subset=[c for c in text_columns if c in present]))


def plane_year(text: Column) -> Column:
    """Register year text as an int: the decimal number truncated, 0 for None/null/unreadable."""
    return F.coalesce(decimal_to_int(text), F.lit(0))


def enrich_flights(flights: DataFrame, planes: DataFrame, airports: DataFrame,
                   keep_plane_year_text: bool = False) -> DataFrame:
    """The enriched flight table: joins, fill, and ``delay``.

    With ``keep_plane_year_text`` the register's year text is kept as ``plane_year_text``
    (null when unmatched), which the line encoder prints verbatim.
    """
    joined = join_registers(flights, planes, airports)
    typed = joined.withColumn("year_of_plane", plane_year(F.col("plane_year_text")))
    filled = fill_missing(typed).withColumn("delay", delay())
    cols = ENRICHED_COLUMNS + (["plane_year_text"] if keep_plane_year_text else [])
    return filled.select(*cols)


def encode_lines(enriched: DataFrame) -> DataFrame:
    """Each enriched flight as a 13-field comma-separated line: ``(flight_id, value)``.

    Needs ``plane_year_text`` (see ``enrich_flights(keep_plane_year_text=True)``); the plane year
    prints as stored, or 0 when there is no match.
    """
    def num(c: str) -> Column:
        return F.col(c).cast("string")

    fields = [num("year"), num("month"), num("day_of_month"), num("day_of_week"), num("dep_time"),
              F.col("tail_num"), num("actual_elapsed_time"), num("crs_elapsed_time"),
              F.col("origin"), F.col("dest"), F.coalesce(F.col("plane_year_text"), F.lit("0")),
              F.col("origin_state"), F.col("dest_state")]
    return enriched.select("flight_id", F.concat_ws(",", *fields).alias("value"))
