"""Streaming versions of the flight jobs and the word count.

Three shapes are used:

* Whole-stream totals (Q1-Q3 jobs, state upserts): Spark keeps the running
  aggregate in its checkpointed state store and emits, in update mode, the keys each batch
  changed. ``foreachBatch`` merges those rows into a stored table whose version number is the
  batch id, so a batch replayed after a failure rewrites the same version. The word count, with
  its many keys, appends the changed rows to a log instead.
* Whole-stream cascades (Q4 job): no streaming state; each batch logs its legs and re-tests
  only the aircraft-days it touched, appending their verdicts to a change log.
* Event-time windows (hourly partials, daily cascades): append mode with a watermark; a window
  is written once, when the watermark passes its end. Bounded replays close the last windows
  with the end-of-input signal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contrail.functions.flights import age_class, delay, flight_date, is_placeholder_tail, known_state
from contrail.functions.legs import chain_text, is_chain, order_distinct_legs
from contrail.operators.storage import merge_replace
from contrail.sources import stored
from contrail.streaming.sources import END_OF_INPUT_TIME, MARKER, read_batches, run_available, with_control

DAY_KEYS = ["tail_num", "year", "month", "day_of_month"]

# Groups of aircraft that share the files of a leg log.
LEG_BUCKETS = 16


# ---------------------------------------------------------------- whole-stream totals

def upsert_totals(totals: DataFrame, keys: list[str], table: str, checkpoint: str,
                  lines: Callable[[DataFrame], Column] | None = None,
                  lines_path: str | None = None,
                  finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run a streaming aggregate in update mode and merge each batch into ``table``.

    ``finish`` turns the emitted aggregate rows into stored rows (for example, testing the
    collected legs of a day). When ``lines`` is given, the whole stored table is also written as
    text lines to ``lines_path`` after every batch.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = (finish(batch) if finish else batch).persist()
        try:
            merge_replace(spark, table, updates, keys, version=batch_id)
            if lines is not None and lines_path is not None:
                current = stored.read_stored(spark, table, updates.schema)
                current.select(lines(current).alias("value")).write.mode("overwrite").text(lines_path)
        finally:
            updates.unpersist()

    query = (totals.writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)


def log_totals(totals: DataFrame, log: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode; each batch appends the keys it changed to ``log``.

    For aggregates with very many keys: a batch costs as much as it changes (see ``latest_per_key``).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    query = (totals.writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)


def retest_affected_days(legs: DataFrame, leg_log: str, day_log: str, checkpoint: str,
                         buckets: int = LEG_BUCKETS) -> None:
    """Chain-test, batch by batch, only the aircraft-days each batch touches.

    Each batch appends its legs to ``leg_log/batch=<id>``, one file for each of ``buckets`` groups of
    aircraft. The days it touched are then rebuilt from every logged leg of those days, with the batch
    itinerary builder and its tie de-duplication, and their verdicts are appended to
    ``day_log/batch=<id>``. That reads only the buckets of the batch's aircraft, and in them only the
    row groups between its first and last date, as files are sorted by date. No aircraft-day is held in
    streaming state, and a replayed batch rewrites its own folders with the same content. A log keeps
    the number of buckets that it was begun with.
    """
    from contrail.operators.cascades import daily_itineraries

    bucket = F.pmod(F.xxhash64("tail_num"), F.lit(buckets)).cast("int")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("flight_date", flight_date()).withColumn("bucket", bucket).persist()
        try:
            first, last, touched = batch.agg(F.min("flight_date"), F.max("flight_date"), F.collect_set("bucket")).first()
            (batch.repartition(buckets, "bucket").sortWithinPartitions("bucket", "flight_date")
                  .write.mode("overwrite").partitionBy("bucket").parquet(f"{leg_log}/batch={batch_id}"))
            if not touched:
                return
            # Fields that form no date are grouped like any others.
            near = F.col("flight_date").isNull() | F.col("flight_date").between(F.lit(first), F.lit(last))
            logged = spark.read.schema(batch.schema).parquet(leg_log).where(F.col("bucket").isin(touched) & near)
            legs_of_days = logged.join(batch.select(*DAY_KEYS).distinct(), DAY_KEYS, "left_semi")
            its = daily_itineraries(legs_of_days, order_col="line_no")
            verdicts = its.select(*DAY_KEYS, "n_legs", is_chain(F.col("legs")).alias("is_chain"),
                                  chain_text(F.col("legs")).alias("result"))
            verdicts.write.mode("overwrite").parquet(f"{day_log}/batch={batch_id}")
        finally:
            batch.unpersist()

    rows = legs.select(*DAY_KEYS, "dep_time", "line_no", "origin", "dest", delay().alias("delay"))
    query = (rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)


def latest_per_key(spark: SparkSession, log: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current table of a change log: per key, the row of the highest batch."""
    rows = read_batches(spark, log, StructType([*schema.fields, StructField("batch", LongType())]))
    others = [c for c in rows.columns if c not in keys and c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_row"))
    return newest.select(*keys, "_row.*")


def delay_totals(rows: DataFrame, key: str) -> DataFrame:
    return (rows.groupBy(key)
                .agg(F.sum(delay().cast("long")).alias("delay_sum"), F.count(F.lit(1)).alias("flights"))
                .withColumn("avg_delay", F.col("delay_sum") / F.col("flights")))


def average_line(key: str) -> Callable[[DataFrame], Column]:
    """``key,avg`` with the average printed to two decimals, rounded half away from zero.

    A negative average keeps its sign, also where it rounds to zero.
    """
    sign = F.when(F.col("avg_delay") < 0, "-").otherwise("")
    return lambda df: F.format_string("%s,%s%.2f", F.col(key).cast("string"), sign, F.abs(F.round("avg_delay", 2)))


def weekday_totals(decoded: DataFrame) -> DataFrame:
    """Q1 running totals per decoded weekday."""
    return delay_totals(decoded, "day_of_week")


def age_class_totals(decoded: DataFrame) -> DataFrame:
    """Q2 running totals per aircraft age class, over rows with a known plane year."""
    known = decoded.where(F.col("year_of_plane") > 0).withColumn("age_class", age_class())
    return delay_totals(known, "age_class")


def state_totals(decoded: DataFrame) -> DataFrame:
    """Q3 running endpoint counts per (year, month, state)."""
    known = decoded.where(known_state("origin_state") & known_state("dest_state"))
    ends = known.select("year", "month", F.explode(F.array("origin_state", "dest_state")).alias("state"))
    return ends.groupBy("year", "month", "state").agg(F.count(F.lit(1)).alias("flights"))


def traffic_line(df: DataFrame) -> Column:
    return F.format_string("%d,%d,%s,%d", F.col("year"), F.col("month"), F.col("state"), F.col("flights"))


def cascade_legs(decoded: DataFrame, minutes: int = 15) -> DataFrame:
    """Legs of real aircraft at least ``minutes`` faster than scheduled."""
    return decoded.where(~is_placeholder_tail("tail_num") & (delay() <= -minutes))


def tested_days(days: DataFrame) -> DataFrame:
    """Collected legs -> ordered, tie-free legs with the chain test and the printed chain."""
    legs = order_distinct_legs(F.col("_legs"))
    staged = days.withColumn("_l", legs)
    return staged.select(*[c for c in days.columns if c != "_legs"],
                         F.size("_l").alias("n_legs"), is_chain(F.col("_l")).alias("is_chain"),
                         chain_text(F.col("_l")).alias("result"))


def cascade_line(df: DataFrame) -> Column:
    return F.concat_ws(",", F.col("tail_num"), F.col("year").cast("string"), F.col("month").cast("string"),
                       F.col("day_of_month").cast("string"), F.col("result"))


# ---------------------------------------------------------------- event-time windows

def hourly_partials(rows: DataFrame, key: str, size: str = "1 hour",
                    event_col: str = "received_at") -> DataFrame:
    """Tumbling-window partial sums ``(window_start, window_end, key, delay_sum, flights, avg)``."""
    agg = (rows.groupBy(F.window(event_col, size), key)
               .agg(F.sum(F.col("delay").cast("long")).alias("delay_sum"), F.count(F.lit(1)).alias("flights")))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      key, "delay_sum", "flights",
                      (F.col("delay_sum") / F.col("flights")).alias("avg_delay"))


def with_delay(rows: DataFrame) -> DataFrame:
    return rows.withColumn("delay", delay())


def known_age_class(rows: DataFrame) -> DataFrame:
    """Rows with a known plane year, tagged Old or New, with their delay."""
    return with_delay(rows.where(F.col("year_of_plane") > 0).withColumn("age_class", age_class()))


def state_endpoints(rows: DataFrame, event_col: str = "received_at") -> DataFrame:
    """One row per endpoint state of each flight whose two states are known."""
    known = rows.where(known_state("origin_state") & known_state("dest_state"))
    return known.select(event_col, "year", "month",
                        F.explode(F.array("origin_state", "dest_state")).alias("state"))


def hourly_state_counts(ends: DataFrame, size: str = "1 hour", event_col: str = "received_at") -> DataFrame:
    agg = ends.groupBy(F.window(event_col, size), "year", "month", "state").agg(
        F.count(F.lit(1)).alias("flights"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "year", "month", "state", "flights")


def windowed_to_sink(spark: SparkSession, prepared: DataFrame, control_dir: str, event_col: str,
                     delay_threshold: str, aggregate: Callable[[DataFrame], DataFrame], sink: str,
                     checkpoint: str, lines: Callable[[DataFrame], Column] | None = None,
                     lines_path: str | None = None) -> StructType:
    """Run an append-mode windowed query over prepared rows plus the control stream.

    ``prepared`` holds the data rows after every row-level filter and with ``event_col``; the
    control rows join it, the watermark trails ``event_col`` by ``delay_threshold``, and
    ``aggregate`` groups what is left once the control rows and rows without event time are
    dropped. Row filters stay on the data side: placed after the watermark, Spark would push
    them below it and drop the control rows before they move the watermark.

    Each batch writes the windows it closed to ``sink/batch=<id>`` and, with ``lines``, their text
    lines to ``lines_path/batch=<id>``, so a replayed batch replaces its own output. Returns the
    schema of the windows.
    """
    rows = with_control(prepared, spark, control_dir, event_col).withWatermark(event_col, delay_threshold)
    # The filter names the event-time column, so Spark keeps it above the watermark operator.
    kept = rows.where(F.col(event_col) < F.lit(END_OF_INPUT_TIME)).drop(MARKER)
    windows = aggregate(kept)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
            if lines is not None:
                batch.select(lines(batch).alias("value")).write.mode("overwrite").text(
                    f"{lines_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (windows.writeStream.outputMode("append").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return windows.schema


def first_leg_per_time(legs: DataFrame, window: Column) -> DataFrame:
    """Per event-time window, aircraft-day and departure time, the leg that arrived first.

    A stateful aggregation of its own, so a busy aircraft-day holds at most one leg per distinct
    departure time in the next step's state.
    """
    first = F.min(F.struct(F.col("line_no").alias("line_no"), F.col("origin").alias("origin"),
                           F.col("dest").alias("dest"), delay().alias("delay")))
    return (legs.groupBy(window.alias("window"), *DAY_KEYS, "dep_time").agg(first.alias("_first"))
                .select("window", *DAY_KEYS, "dep_time", "_first.*"))


def daily_cascades(legs: DataFrame) -> DataFrame:
    """Cascades per aircraft-day in one-day event-time windows, tested when the day closes.

    Two chained stateful aggregations: ties on departure time are settled first, then the
    remaining legs of each aircraft-day are collected and chain-tested.
    """
    firsts = first_leg_per_time(legs, F.window("event_day", "1 day"))
    leg = F.struct(F.col("dep_time"), F.col("line_no"), F.col("origin"), F.col("dest"), F.col("delay"))
    days = firsts.groupBy(F.window("window", "1 day"), *DAY_KEYS).agg(F.collect_list(leg).alias("_legs"))
    return tested_days(days).where("is_chain").select(*DAY_KEYS, "result")
