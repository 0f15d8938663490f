"""Declared schemas of the input tables.

Every reader passes one of these, so no job depends on schema inference.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INT, LONG, STR, DBL, TS = IntegerType(), LongType(), StringType(), DoubleType(), TimestampType()

# Raw flight records, one row per delivered record.
FLIGHTS = _schema(
    ("flight_id", LONG), ("year", INT), ("month", INT), ("day_of_month", INT),
    ("day_of_week", INT), ("dep_time", INT), ("crs_dep_time", INT), ("arr_time", INT),
    ("crs_arr_time", INT), ("unique_carrier", STR), ("flight_num", INT), ("tail_num", STR),
    ("actual_elapsed_time", INT), ("crs_elapsed_time", INT), ("air_time", INT),
    ("arr_delay", INT), ("dep_delay", INT), ("origin", STR), ("dest", STR), ("distance", INT),
    ("taxi_in", INT), ("taxi_out", INT), ("cancelled", INT), ("cancellation_code", STR),
    ("diverted", INT), ("carrier_delay", INT), ("weather_delay", INT), ("nas_delay", INT),
    ("security_delay", INT), ("late_aircraft_delay", INT), ("received_at", TS),
)

# Aircraft register; later lines (higher line_no) are newer. Short lines fill only the first two.
PLANES = _schema(
    ("line_no", LONG), ("tailnum", STR), ("type", STR), ("manufacturer", STR),
    ("issue_date", STR), ("model", STR), ("status", STR), ("aircraft_type", STR),
    ("engine_type", STR), ("year", STR),
)

# Airport register.
AIRPORTS = _schema(
    ("iata", STR), ("airport", STR), ("city", STR), ("state", STR), ("country", STR),
    ("lat", DBL), ("long", DBL),
)

# Enriched flight lines as a feeder sends them.
FEED_LINES = _schema(("line_no", LONG), ("received_at", TS), ("value", STR))

# Quotations for the word counts.
QUOTES = _schema(("author", STR), ("quote", STR), ("genre", STR))

# The two columns the word-count CSV files carry.
QUOTES_CSV = _schema(("author", STR), ("quote", STR))

TABLES = {
    "flights": FLIGHTS,
    "planes": PLANES,
    "airports": AIRPORTS,
    "feed_lines": FEED_LINES,
    "quotes": QUOTES,
}

# The ten raw flight columns the delay, traffic and cascade queries use, in line order.
FLIGHT_QUERY_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "origin", "dest",
]
