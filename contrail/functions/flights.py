"""Column expressions over flight rows: delay, aircraft age, number parsing, calendar checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tail numbers the feeders use when the aircraft is unknown.
PLACEHOLDER_TAILS = ["0", "000000"]

# Aircraft older than this many years are "Old"; exactly this age or younger is "New".
OLD_AFTER_YEARS = 20

# A decimal number as the line decoder accepts it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


INT_RANGE = (-2147483648.0, 2147483647.0)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: str | Column) -> Column:
    """True when the text reads as a decimal number (null stays null)."""
    return col_of(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: str | Column) -> Column:
    """Text read as a decimal number; null when unreadable."""
    text = col_of(c)
    return F.when(is_decimal(text), text.try_cast("double"))


def nearest_int(number: str | Column) -> Column:
    """A double truncated toward zero; beyond the int range, the nearest int."""
    n = col_of(number)
    return F.when(n.isNotNull(), F.greatest(F.lit(INT_RANGE[0]), F.least(F.lit(INT_RANGE[1]), n)).cast("int"))


def decimal_to_int(c: str | Column) -> Column:
    """Text read as a decimal number and truncated toward zero; null when unreadable.

    A number beyond the int range becomes the nearest int.
    """
    return nearest_int(decimal_value(c))


def delay(actual: str | Column = "actual_elapsed_time",
          scheduled: str | Column = "crs_elapsed_time") -> Column:
    """Actual minus scheduled gate-to-gate minutes: negative when faster than scheduled."""
    return (col_of(actual) - col_of(scheduled)).cast("int")


def both_elapsed_known() -> Column:
    return F.col("actual_elapsed_time").isNotNull() & F.col("crs_elapsed_time").isNotNull()


def age_class(flight_year: str | Column = "year", plane_year: str | Column = "year_of_plane",
              old_after: int = OLD_AFTER_YEARS) -> Column:
    """'Old' when the aircraft is more than ``old_after`` years old at the flight, else 'New'."""
    age = col_of(flight_year) - col_of(plane_year)
    return F.when(age > old_after, F.lit("Old")).otherwise(F.lit("New"))


def is_placeholder_tail(c: str | Column = "tail_num") -> Column:
    return col_of(c).isin(*PLACEHOLDER_TAILS)


def known_state(c: str | Column) -> Column:
    """A state code counts as known unless it is null, empty or the fill value '0'."""
    s = col_of(c)
    return s.isNotNull() & ~s.isin("0", "")


def flight_date(year: str | Column = "year", month: str | Column = "month",
                day: str | Column = "day_of_month") -> Column:
    """The calendar date of the flight, null when the three fields do not form one."""
    return F.try_make_timestamp(col_of(year), col_of(month), col_of(day), F.lit(0), F.lit(0),
                                F.lit(0)).cast("date")


def is_hhmm(c: str | Column, allow_2400: bool = True) -> Column:
    """True when the value is a clock time HHMM (hours 0-23, minutes 0-59); 2400 optional."""
    t = col_of(c)
    ok = (t >= 0) & (F.floor(t / 100) <= 23) & (t % 100 <= 59)
    return (ok | (t == 2400)) if allow_2400 else ok


# Weekday names for day_of_week 1 (Monday) to 7 (Sunday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(c: str | Column = "day_of_week") -> Column:
    """Monday ... Sunday for 1 ... 7, null for any other value."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    d = col_of(c)
    return F.when((d >= 1) & (d <= 7), F.element_at(names, d))
