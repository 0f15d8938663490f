"""Data-quality jobs on raw flight records and the aircraft register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import delay, flight_date, is_hhmm

# Validation rules for raw flight records, by name.
RULES = ["bad_date", "bad_weekday", "bad_dep_time", "missing_schedule"]


def rule_flags(flights: DataFrame) -> DataFrame:
    """Adds one boolean column per rule (true = the row breaks it)."""
    date = flight_date()
    iso_weekday = ((F.dayofweek(date) + 5) % 7) + 1  # Spark: 1 = Sunday; ISO: 1 = Monday
    return flights.select(
        "*",
        date.isNull().alias("bad_date"),
        (date.isNull() | (iso_weekday != F.col("day_of_week"))).alias("bad_weekday"),
        (F.col("dep_time").isNotNull() & ~is_hhmm("dep_time")).alias("bad_dep_time"),
        (F.col("crs_elapsed_time").isNull() | (F.col("crs_elapsed_time") <= 0)).alias("missing_schedule"),
    )


def quarantine_reasons(flights: DataFrame) -> DataFrame:
    """One ``(flight_id, reason)`` row per broken rule; rows breaking none give none."""
    flagged = rule_flags(flights)
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return flagged.select("flight_id", F.explode(reasons).alias("reason"))


def with_reasons(flights: DataFrame) -> DataFrame:
    """Adds ``reasons`` (the rules a row breaks, possibly empty) and ``passed``."""
    flagged = rule_flags(flights)
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return (flagged.withColumn("reasons", reasons).drop(*RULES)
                   .withColumn("passed", F.size("reasons") == 0))


def split_by_rules(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, failing)``: rows breaking no rule, and the failing rows with a ``reasons`` array."""
    tagged = with_reasons(flights)
    return (tagged.where("passed").drop("reasons", "passed"),
            tagged.where(~F.col("passed")).drop("passed"))


def content_columns(flights: DataFrame) -> list[str]:
    """Columns that make two deliveries of one record equal (all but id and arrival time)."""
    return [c for c in flights.columns if c not in ("flight_id", "received_at")]


def dedupe_groups(flights: DataFrame) -> DataFrame:
    """One row per group of copies: the smallest ``flight_id`` and the group size ``copies``.

    Grouping treats nulls as equal. The aggregation is partial on the map side, so a record
    delivered many times shrinks to one row per task before the shuffle.
    """
    return (flights.groupBy(*content_columns(flights))
                   .agg(F.min("flight_id").alias("flight_id"), F.count(F.lit(1)).alias("copies"))
                   .select("flight_id", "copies"))


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """One row per group of copies: the record with its lowest flight_id and that delivery's
    received_at, plus ``copies``. One aggregation gives both the de-duplicated table and the
    group sizes."""
    content = content_columns(flights)
    return (flights.groupBy(*content)
                   .agg(F.min("flight_id").alias("flight_id"),
                        F.min_by("received_at", "flight_id").alias("received_at"),
                        F.count(F.lit(1)).alias("copies"))
                   .select(*flights.columns, "copies"))


def aircraft_day_lookup(flights: DataFrame, tail_num: str, month: int, day: int) -> DataFrame:
    """All raw records of one aircraft on one month and day (any year), with their delay."""
    rows = flights.where((F.col("tail_num") == tail_num) & (F.col("month") == month)
                         & (F.col("day_of_month") == day))
    return rows.select("flight_id", "year", "month", "tail_num", "day_of_month", "dep_time",
                       "origin", "dest", delay().alias("delay"))


def plane_year_lookup(planes: DataFrame) -> DataFrame:
    """Build-year text per tail: short lines (null year) skipped, the highest line_no wins."""
    full = planes.where(F.col("year").isNotNull())
    return (full.groupBy("tailnum")
                .agg(F.max_by("year", "line_no").alias("year")))
