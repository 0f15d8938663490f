"""A landing area that puts the lines of a feed in the order in which they were received.

Files arrive in any order: a parallel write finishes its parts at random, and Spark streams read
files by modification time. Jobs whose result depends on the order of lines read them from here
instead. Arriving files are decoded and rewritten as ranges of ``received_at``, each of a bounded number
of lines, and a manifest lists the ranges. Jobs take one range after the other, so a run that fails repeats the
range that it was at, however long the backlog is.

A line is late if its event-time window was closed by a line before it. Ranges are read in order, so
that is known line by line, and late lines can be kept instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from contrail.functions.flights import col_of
from contrail.operators.decode import DECODED_FEED, with_decoded
from contrail.sources.schemas import TABLES
from contrail.streaming.sources import backlog_stream, read_batches, run_available

# Lines of a range, and of the part of it that one task writes.
LINES_PER_RANGE = 50_000_000
LINES_PER_TASK = 250_000

ORDER = ["received_at", "line_no"]

LANDED = StructType([*DECODED_FEED.fields, StructField("task", IntegerType())])
MANIFEST = (StructType().add("range", LongType()).add("batch", LongType()).add("lines", LongType())
            .add("first", TimestampType()).add("last", TimestampType()))
REACHED = StructType().add("range", LongType()).add("reached", TimestampType())

# Microseconds of a second.
SECOND = 1_000_000


def land_in_order(spark: SparkSession, data_dir: str, landing: str, lines_per_range: int = LINES_PER_RANGE) -> None:
    """Add the feed lines that have arrived since the last call to ``landing``, decoded, as ranges in order.

    Ranges are numbered on from those of earlier calls. A call that fails is repeated as a whole by
    the next one; its ranges count once they are in the manifest.
    """
    lines = backlog_stream(spark, data_dir, "feed_lines")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        count = batch.count()
        if not count:
            return
        ranges, tasks = -(-count // lines_per_range), -(-min(count, lines_per_range) // LINES_PER_TASK)
        known = read_batches(spark, f"{landing}/manifest", MANIFEST).where(F.col("batch") < batch_id)
        start = known.agg(F.coalesce(F.max("range") + 1, F.lit(0))).first()[0]
        placed = (batch.repartitionByRange(ranges * tasks, *ORDER).withColumn("task", F.spark_partition_id())
                       .withColumn("range", F.floor(F.col("task") / tasks) + start).sortWithinPartitions(*ORDER))
        target = f"{landing}/decoded/batch={batch_id}"
        with_decoded(placed).write.mode("overwrite").partitionBy("range").parquet(target)
        written = spark.read.schema(StructType([*LANDED.fields, StructField("range", LongType())])).parquet(target)
        (written.groupBy("range").agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first"),
                                      F.max("received_at").alias("last"))
                .coalesce(1).write.mode("overwrite").parquet(f"{landing}/manifest/batch={batch_id}"))

    query = (lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{landing}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)


def ranges_after(spark: SparkSession, landing: str, done: str) -> list[Row]:
    """The manifest's ranges, in order, after the last one that ``done`` has a record of."""
    last = read_batches(spark, done, REACHED).agg(F.max("range")).first()[0]
    ranges = read_batches(spark, f"{landing}/manifest", MANIFEST)
    return (ranges if last is None else ranges.where(F.col("range") > last)).orderBy("range").collect()


def lines_of(spark: SparkSession, landing: str, landed: Row) -> DataFrame:
    """The decoded lines of one range, with the ``task`` whose place in the range they share."""
    return spark.read.schema(LANDED).parquet(f"{landing}/decoded/batch={landed.batch}/range={landed.range}")


def latest_before(rows: DataFrame, event: str, reached: Column) -> DataFrame:
    """Adds ``seen``: the latest event time before each row of a range, ``reached`` being that of earlier ranges.

    It is found among the rows of the row's task and the maxima of the tasks before, so no task sorts
    the whole range.
    """
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("task").agg(F.max(event).alias("_most")).select("task", F.max("_most").over(earlier).alias("_before"))
    within = Window.partitionBy("task").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(F.broadcast(tasks), "task")
                .withColumn("seen", F.greatest(F.col("_before"), F.max(event).over(within), reached)).drop("_before"))


def judged(rows: DataFrame, event: str, size: int, delay: int) -> DataFrame:
    """Adds ``window_start``, ``window_end`` and ``late`` to rows that have ``seen``, the latest event time before them.

    Windows of ``size`` seconds are aligned to the epoch. One closes when a row comes whose event time
    is ``delay`` seconds or more after its end. Rows without event time have no window and aren't late.
    """
    start = F.floor(F.unix_seconds(event) / size) * size
    late = F.unix_micros("seen") >= (F.unix_seconds("window_end") + delay) * SECOND
    return (rows.withColumn("window_start", F.timestamp_seconds(start)).withColumn("window_end", F.timestamp_seconds(start + size))
                .withColumn("late", F.coalesce(late, F.lit(False))).drop("seen", "task"))


def take_ranges(spark: SparkSession, landing: str, work: str, event: tuple[str, str | Column | Callable[[], Column]],
                size: int, delay: int, handle: Callable[[DataFrame, str], None]) -> Iterator[Row]:
    """Judge the landed ranges that ``work`` has not had yet; yields after each one.

    ``event`` is the name and value of the event time; a function is asked for the value once per range.
    ``size`` and ``delay`` are the windows' in seconds. ``handle`` gets the rows in time of each range and
    a name under which it may write them. Late lines are appended to ``work/late`` with the window that
    they missed, lines that don't decode to ``work/quarantine``. The record in ``work/done`` comes last:
    until it is there, a further call repeats the range and replaces its output.
    """
    name, value = event
    done = f"{work}/done"
    reached = read_batches(spark, done, REACHED).agg(F.unix_micros(F.max("reached"))).first()[0]
    for landed in ranges_after(spark, landing, done):
        part = f"landed={landed.range}"
        lines = lines_of(spark, landing, landed)
        lines.where("not decoded").select("line_no", "value").write.mode("overwrite").parquet(f"{work}/quarantine/{part}")
        rows = lines.where("decoded").withColumn(name, col_of(value() if callable(value) else value))
        first, last = rows.agg(F.unix_micros(F.min(name)), F.unix_micros(F.max(name))).first()
        before = F.timestamp_micros(F.lit(reached).cast("long"))
        # Rows in order of event time close no window of later rows, nor do those of nearly the same time.
        apart = name != ORDER[0] and first is not None and last >= (first // (size * SECOND) + 1) * size * SECOND + delay * SECOND
        rows = judged(latest_before(rows, name, before) if apart else rows.withColumn("seen", before), name, size, delay)
        (rows.where("late").select("line_no", "value", "window_start", "window_end")
             .write.mode("overwrite").parquet(f"{work}/late/{part}"))
        handle(rows.where("not late"), part)
        reached = max((t for t in (reached, last) if t is not None), default=None)
        (spark.range(1).select(F.lit(landed.range).cast("long").alias("range"), F.timestamp_micros(F.lit(reached).cast("long")).alias("reached"))
              .write.mode("overwrite").parquet(f"{done}/{part}"))
        yield landed


LATE = StructType().add("line_no", LongType()).add("value", "string").add("window_start", TimestampType()).add("window_end", TimestampType())


def late_lines(spark: SparkSession, work: str) -> DataFrame:
    """``(line_no, value, window_start, window_end)`` of the lines that came too late for their window."""
    return read_batches(spark, f"{work}/late", LATE)
