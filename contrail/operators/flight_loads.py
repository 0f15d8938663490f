"""Deliveries of flight records, taken into a store that accounts for every record.

The store is one table of received records, divided by what became of them: ``stored`` flights,
``rejected`` records with the rules they break, and ``repeated`` ones, of which only the id, the
arrival time and the year are kept. All that a call takes in is written by one append. Records are
known by their ``flight_id``, so a load that is taken again adds nothing, and one that failed half-way
is completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from contrail.operators.quality import content_columns, with_reasons
from contrail.sources.schemas import FLIGHTS
from contrail.streaming.sources import read_batches

RECORDS = StructType([*FLIGHTS.fields]).add("reasons", ArrayType(StringType())).add("outcome", StringType())


def records(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, store, RECORDS)


def stored_flights(spark: SparkSession, store: str) -> DataFrame:
    """The accepted flights; no two are equal but for ``flight_id`` and ``received_at``."""
    return records(spark, store).where("outcome = 'stored'").select(*FLIGHTS.names)


def rejected_flights(spark: SparkSession, store: str) -> DataFrame:
    """The records set aside, with ``reasons``."""
    return records(spark, store).where("outcome = 'rejected'").select(*FLIGHTS.names, "reasons")


def take_loads(spark: SparkSession, store: str, flights: DataFrame) -> None:
    """Take in the records of one or more days, none of which is older than what the store has.

    Of equal records the first to arrive is stored, ties going to the smaller ``flight_id``. They are
    looked for only among stored flights of the same years.
    """
    span = flights.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"),
                       F.collect_set("year").alias("years")).first()
    if span.first is None:
        return
    known = records(spark, store).where(F.col("received_at").between(span.first, span.last)).select("flight_id")
    checked = with_reasons(flights.join(known, "flight_id", "left_anti"))
    passed = checked.where("passed").select(*FLIGHTS.names)

    content = content_columns(flights)
    firsts = (passed.groupBy(*content).agg(F.min(F.struct("received_at", "flight_id")).alias("first"))
                    .select(*content, "first.*").alias("new"))
    before = stored_flights(spark, store).where(F.col("year").isin(span.years)).alias("old")
    equal = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in content]
    added = firsts.join(before, equal, "left_anti")
    repeated = passed.select("flight_id", "received_at", "year").join(added.select("flight_id"), "flight_id", "left_anti")

    taken = (checked.where("not passed").drop("passed").withColumn("outcome", F.lit("rejected"))
                    .unionByName(added.withColumn("outcome", F.lit("stored")), allowMissingColumns=True)
                    .unionByName(repeated.withColumn("outcome", F.lit("repeated")), allowMissingColumns=True))
    taken.write.mode("append").partitionBy("outcome", "year").parquet(store)


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """Per day of arrival, how many records were received, and what became of them."""
    outcomes = [F.count_if(F.col("outcome") == o).alias(o) for o in ("rejected", "repeated", "stored")]
    return (records(spark, store).groupBy(F.to_date("received_at").alias("load_date"))
                                 .agg(F.count(F.lit(1)).alias("received"), *outcomes))
