"""Decoding of enriched flight lines into typed rows, with a quarantine for bad lines.

A line is ``year,month,day_of_month,day_of_week,dep_time,tail_num,actual_elapsed_time,
crs_elapsed_time,origin,dest,year_of_plane,origin_state,dest_state``. One trailing carriage
return is removed, empty fields count, a field that is exactly ``NA`` reads as 0, numbers may be
printed as decimals and are truncated toward zero, and ``None`` gives a plane year of 0 or an
empty state. Extra fields are ignored. Lines that do not decode (short, non-numeric, headers)
go to the quarantine with their ``line_no`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from contrail.functions.flights import decimal_value, nearest_int

# Output columns of a decoded line, in line order (line_no first).
DECODED_COLUMNS = ["line_no", "year", "month", "day_of_month", "day_of_week", "dep_time",
                   "tail_num", "actual_elapsed_time", "crs_elapsed_time", "origin", "dest",
                   "year_of_plane", "origin_state", "dest_state"]

_TEXT_COLUMNS = {"tail_num", "origin", "dest", "origin_state", "dest_state"}


def _decoded_field(name: str) -> StructField:
    if name == "line_no":
        return StructField(name, LongType())
    return StructField(name, StringType() if name in _TEXT_COLUMNS else IntegerType())


# The decoded feed table: typed fields, arrival time, the raw line for quarantined rows only,
# and the partition column ``decoded``.
DECODED_FEED = StructType(
    [_decoded_field(c) for c in DECODED_COLUMNS]
    + [StructField("received_at", TimestampType()), StructField("value", StringType()),
       StructField("decoded", BooleanType())])


_NUMBER_FIELDS = {1: "year", 2: "month", 3: "day_of_month", 4: "day_of_week", 5: "dep_time",
                  7: "actual_elapsed_time", 8: "crs_elapsed_time"}
_TEXT_FIELDS = {6: "tail_num", 9: "origin", 10: "dest"}


def _fields(value: Column) -> Column:
    """The line's fields after removing one trailing carriage return; empty fields count, ``NA`` reads as 0."""
    line = F.regexp_replace(value, r"\r\z", "")
    return F.split(F.regexp_replace(line, r"NA(?=,|\z)(?<=(?:^|,)NA)", "0"), ",", -1)


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with further columns that are computed once per row, however often they are used.

    Filters on columns of a projection are rewritten in terms of its input, with a copy of the
    expression for every use. They stay above a generator, here of one row for each row.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_decoded(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds the typed fields and a boolean ``decoded`` to every line (nothing is dropped).

    Each number is read once, in a step of its own. As one expression, the fields would make code that is
    too long for the JVM to compile, and many times slower.
    """
    def field(pos: int) -> Column:
        return F.get("_f", pos - 1)

    numbers = {name: decimal_value(field(pos)) for pos, name in _NUMBER_FIELDS.items()}
    numbers["year_of_plane"] = F.when(field(11) == "None", F.lit(0.0)).otherwise(decimal_value(field(11)))
    texts = {name: field(pos) for pos, name in _TEXT_FIELDS.items()}
    for pos, name in ((12, "origin_state"), (13, "dest_state")):
        texts[name] = F.when(field(pos) == "None", F.lit("")).otherwise(field(pos))
    split = _once(lines, _fields(F.col(value_col)).alias("_f"))
    read = _once(split, *[c.alias(f"_{name}") for name, c in numbers.items()])
    decoded = F.coalesce(F.size("_f") >= 13, F.lit(False))
    for name in numbers:
        decoded = decoded & F.col(f"_{name}").isNotNull()
    typed = {name: nearest_int(f"_{name}") for name in numbers} | texts
    return read.select(*lines.columns, *[typed[name].alias(name) for name in DECODED_COLUMNS if name in typed],
                       decoded.alias("decoded"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that decode; columns ``DECODED_COLUMNS`` plus any extra kept."""
    return with_decoded(lines).where("decoded").select(*DECODED_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, value)`` of the lines that do not decode."""
    return with_decoded(lines).where(~F.col("decoded")).select("line_no", "value")
