"""Itineraries and the cascade report, kept current as flights are delivered load by load.

A store is a folder with one part per load. A load writes again only the aircraft-days that it has
flights of, merged with what was stored of them; a day's current itinerary is in its newest part.
Aircraft are dealt into buckets, so a load reads only the files that can hold its days, and taking a
load again replaces its part with the same content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType

from contrail.functions.legs import chain_text, is_chain
from contrail.operators.cascades import DAY_KEYS, daily_itineraries, merge_itineraries
from contrail.streaming.sources import read_batches

BUCKETS = 64

DAY = (StructType().add("tail_num", StringType()).add("year", IntegerType()).add("month", IntegerType())
       .add("day_of_month", IntegerType()))
LEG = (StructType().add("flight_id", LongType()).add("dep_time", IntegerType()).add("origin", StringType())
       .add("dest", StringType()).add("delay", IntegerType()))
PARTS = StructType([*DAY.fields, StructField("n_legs", IntegerType()), StructField("legs", ArrayType(LEG)),
                    StructField("load", LongType()), StructField("bucket", IntegerType())])
REVISIONS = StructType([StructField("load_date", DateType()), *DAY.fields, StructField("change", StringType()),
                        StructField("n_legs", IntegerType()), StructField("result", StringType())])

# Stands for all loads before those of a call.
BEFORE = "0001-01-01"


def stored_itineraries(spark: SparkSession, store: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The current itineraries, or those before load ``before``; only of some ``buckets`` if given."""
    parts = read_batches(spark, store, PARTS)
    if before is not None:
        parts = parts.where(F.col("load") < before)
    if buckets is not None:
        parts = parts.where(F.col("bucket").isin(buckets))
    newest = parts.groupBy(*DAY_KEYS).agg(F.max_by(F.struct("n_legs", "legs"), "load").alias("newest"))
    return newest.select(*DAY_KEYS, "newest.*")


def _touched(spark: SparkSession, store: str, load: int, days: DataFrame) -> DataFrame:
    """What earlier loads stored of the aircraft-days in ``days``."""
    buckets = days.agg(F.collect_set(_bucket())).first()[0]
    return stored_itineraries(spark, store, load, buckets).join(days.select(*DAY_KEYS).distinct(), DAY_KEYS, "left_semi")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("tail_num"), F.lit(BUCKETS)).cast("int")


def add_load(spark: SparkSession, store: str, load: int, flights: DataFrame) -> None:
    """Merge the flights of load number ``load`` into the stored itineraries.

    ``flights`` has the columns that ``daily_itineraries`` needs. Loads are numbered in the order in
    which they are taken; an empty one changes nothing.
    """
    new = daily_itineraries(flights).persist()
    try:
        merged = merge_itineraries(_touched(spark, store, load, new), new).withColumn("bucket", _bucket())
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/load={load}")
    finally:
        new.unpersist()


def add_revisions(spark: SparkSession, work: str, load: int, legs: DataFrame) -> None:
    """Take the legs of further deliveries, and write how the cascade report changes with each.

    ``legs`` are those that count for cascades, with the ``load_date`` of their delivery. All dates are
    later than those of earlier calls. ``work/legs`` stores the legs by aircraft-day, and
    ``work/revisions`` gets a row per date and aircraft-day whose cascade appears (``new``), gets other
    legs (``changed``) or no longer holds (``withdrawn``).

    Only aircraft-days with new legs can change. For each of their dates the itinerary is built from the
    legs received until then, and compared with that of the date before.
    """
    legs = legs.select(*DAY_KEYS, "flight_id", "dep_time", "origin", "dest", "delay", "load_date").persist()
    try:
        known = _touched(spark, f"{work}/legs", load, legs).select(*DAY_KEYS, F.explode("legs").alias("l")).select(*DAY_KEYS, "l.*")
        received = legs.unionByName(known.withColumn("load_date", F.lit(BEFORE).cast("date")))
        dates = received.groupBy(*DAY_KEYS).agg(F.collect_set("load_date").alias("dates"))
        until = F.explode(F.filter("dates", lambda d: d >= F.col("load_date"))).alias("until")
        states = daily_itineraries(received.join(dates, DAY_KEYS).select(*DAY_KEYS, "flight_id", "dep_time", "origin", "dest", "delay", until),
                                   keys=[*DAY_KEYS, "until"])
        chain = F.when(is_chain(F.col("legs")), F.struct("n_legs", chain_text(F.col("legs")).alias("result")))
        by_date = Window.partitionBy(*DAY_KEYS).orderBy("until")
        reports = states.withColumn("now", chain).withColumn("was", F.lag("now").over(by_date))
        change = (F.when(F.col("was").isNull(), "new").when(F.col("now").isNull(), "withdrawn").otherwise("changed"))
        changed = reports.where((F.col("until") > F.lit(BEFORE).cast("date")) & ~F.col("now").eqNullSafe(F.col("was")))
        (changed.select(F.col("until").alias("load_date"), *DAY_KEYS, change.alias("change"), "now.n_legs", "now.result")
                .write.mode("overwrite").parquet(f"{work}/revisions/load={load}"))
        add_load(spark, f"{work}/legs", load, legs)
    finally:
        legs.unpersist()


def revisions(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/revisions", REVISIONS)


def current_report(spark: SparkSession, work: str) -> DataFrame:
    """The cascade report after the last delivery: day keys, ``n_legs`` and ``result``."""
    days = stored_itineraries(spark, f"{work}/legs").where(is_chain(F.col("legs")))
    return days.select(*DAY_KEYS, "n_legs", chain_text(F.col("legs")).alias("result"))
