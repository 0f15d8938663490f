"""Streaming jobs as runnable plans.

Each ``run_*`` function takes a work folder that holds the job's checkpoints, tables and sinks;
calling it again with the same folder resumes from the checkpoints and processes only new input.
The ``(spark, data_dir)`` functions run a job once, from a fresh work folder, over everything
available, and return its result table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.flights import col_of
from contrail.operators.decode import with_decoded
from contrail.operators.delays import merge_delay_totals
from contrail.operators.enrich import encode_lines, enrich_flights
from contrail.operators.words import clean_first_tokens
from contrail.plans.oracle_sql import (CLEAN_FIRST_TOKENS_CTE, DECODED_FEED_CTE, FEED_CASCADES_CTE,
                                       hour_start)
from contrail.plans.records import ENRICH_FLIGHT_FEED_SQL
from contrail.session import fresh_folder
from contrail.sources import stored
from contrail.sources.schemas import TABLES
from contrail.sources.tables import read_airports, read_feed_lines, read_planes
from contrail.streaming import jobs
from contrail.streaming.decode import decode_feed_stream, decoded_stream, quarantine_table
from contrail.streaming.landing import LINES_PER_RANGE, land_in_order, late_lines, take_ranges
from contrail.streaming.sources import (backlog_stream, create_control, read_batches, run_available, signal_end_of_input,
                                        table_stream)


def _decode(spark: SparkSession, data_dir: str, work: str, max_files_per_trigger: int | None,
            decoded: str | None = None) -> str:
    """The decoded-feed table a job reads: ``decoded`` when the caller has one already (shared by
    several jobs), else the job's own, brought up to date by the decode stream."""
    if decoded is not None:
        return decoded
    path = f"{work}/decoded"
    decode_feed_stream(spark, data_dir, path, f"{work}/checkpoints/decode", max_files_per_trigger)
    return path


def _totals(spark: SparkSession, totals, keys: list[str], data_dir: str, work: str, max_files_per_trigger: int | None,
            decoded: str | None, line) -> DataFrame:
    """Bring the stored totals ``work/result`` and their lines up to date with the feed."""
    decoded = _decode(spark, data_dir, work, max_files_per_trigger, decoded)
    running = totals(decoded_stream(spark, decoded, max_files_per_trigger))
    jobs.upsert_totals(running, keys, f"{work}/result", f"{work}/checkpoints/totals", line, f"{work}/lines")
    return stored.read_stored(spark, f"{work}/result", running.schema)


# Chain-test results of aircraft-days, as the cascade job logs them.
VERDICTS = (StructType().add("tail_num", "string").add("year", "integer").add("month", "integer")
            .add("day_of_month", "integer").add("n_legs", "integer").add("is_chain", "boolean").add("result", "string"))


# ---------------------------------------------------------------- whole-stream jobs

def run_best_day_of_week(spark: SparkSession, data_dir: str, work: str,
                         max_files_per_trigger: int | None = None, decoded: str | None = None) -> DataFrame:
    """Q1 over the feed: stored totals in ``work/result``, ``day,avg`` lines in ``work/lines``."""
    return _totals(spark, jobs.weekday_totals, ["day_of_week"], data_dir, work, max_files_per_trigger, decoded,
                   jobs.average_line("day_of_week"))


def best_day_of_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 as a streaming job over the feed lines: average delay per weekday, written as lines."""
    return run_best_day_of_week(spark, data_dir, fresh_folder(spark, "best-day-of-week"))


def run_older_planes_delay(spark: SparkSession, data_dir: str, work: str,
                           max_files_per_trigger: int | None = None, decoded: str | None = None) -> DataFrame:
    return _totals(spark, jobs.age_class_totals, ["age_class"], data_dir, work, max_files_per_trigger, decoded,
                   jobs.average_line("age_class"))


BEST_DAY_OF_WEEK_JOB_SQL = DECODED_FEED_CTE + """
SELECT day_of_week, CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM decoded GROUP BY day_of_week
"""


def older_planes_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2 as a streaming job over the feed lines: average delay of old and new aircraft."""
    return run_older_planes_delay(spark, data_dir, fresh_folder(spark, "older-planes-delay"))


OLDER_PLANES_DELAY_JOB_SQL = DECODED_FEED_CTE + """
SELECT CASE WHEN year - year_of_plane > 20 THEN 'Old' ELSE 'New' END AS age_class,
       CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM decoded WHERE year_of_plane > 0 GROUP BY 1
"""


def run_state_traffic(spark: SparkSession, data_dir: str, work: str,
                      max_files_per_trigger: int | None = None, decoded: str | None = None) -> DataFrame:
    """Q3 over the feed, merged into the stored (year, month, state) table ``work/result``."""
    return _totals(spark, jobs.state_totals, ["year", "month", "state"], data_dir, work, max_files_per_trigger, decoded,
                   jobs.traffic_line)


def state_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 as a streaming job over the feed lines: endpoints per state and month, written as lines."""
    return run_state_traffic(spark, data_dir, fresh_folder(spark, "state-traffic"))


def upsert_state_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state-by-month traffic table, kept current by merging each batch's new totals."""
    return run_state_traffic(spark, data_dir, fresh_folder(spark, "state-traffic-table"))


STATE_TRAFFIC_JOB_SQL = DECODED_FEED_CTE + """
, known AS (SELECT * FROM decoded WHERE origin_state NOT IN ('0', '') AND dest_state NOT IN ('0', ''))
SELECT year, month, state, CAST(COUNT(*) AS BIGINT) AS flights FROM (
  SELECT year, month, origin_state AS state FROM known
  UNION ALL SELECT year, month, dest_state AS state FROM known)
GROUP BY 1, 2, 3
"""

UPSERT_STATE_TRAFFIC_SQL = STATE_TRAFFIC_JOB_SQL


def run_cascading_delays(spark: SparkSession, data_dir: str, work: str,
                         max_files_per_trigger: int | None = None, decoded: str | None = None) -> DataFrame:
    """Q4 over the feed: the aircraft-days each batch touches are rebuilt and re-tested.

    Legs go to a log in groups of aircraft (``work/legs``) and each batch appends the verdicts of
    the days it touched to ``work/days``; a day's current verdict is its newest row, and cascades
    are the days that pass. ``work/lines`` has them as text.
    """
    decoded = _decode(spark, data_dir, work, max_files_per_trigger, decoded)
    log = f"{work}/days"
    rows = decoded_stream(spark, decoded, max_files_per_trigger)
    jobs.retest_affected_days(jobs.cascade_legs(rows), f"{work}/legs", log,
                              f"{work}/checkpoints/days")
    cascades = jobs.latest_per_key(spark, log, jobs.DAY_KEYS, VERDICTS).where("is_chain").select(*jobs.DAY_KEYS, "result")
    cascades.select(jobs.cascade_line(cascades).alias("value")).write.mode("overwrite").text(f"{work}/lines")
    return cascades


def cascading_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4 as a streaming job over the feed lines: cascades written as lines."""
    return run_cascading_delays(spark, data_dir, fresh_folder(spark, "cascading-delays"))


CASCADING_DELAYS_JOB_SQL = FEED_CASCADES_CTE + "SELECT * FROM cascades"


def run_word_count_stream(spark: SparkSession, data_dir: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    quotes = table_stream(spark, data_dir, "quotes", max_files_per_trigger)
    counts = clean_first_tokens(quotes).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    jobs.log_totals(counts, f"{work}/counts", f"{work}/checkpoints/counts")
    return jobs.latest_per_key(spark, f"{work}/counts", ["word"], counts.schema)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-first word count over the quotes read as a stream."""
    return run_word_count_stream(spark, data_dir, fresh_folder(spark, "word-count-stream"))


WORD_COUNT_STREAM_SQL = CLEAN_FIRST_TOKENS_CTE + """
SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM words GROUP BY word
"""


def run_enrich_flight_stream(spark: SparkSession, data_dir: str, work: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Flights streamed through the enrichment against static registers, appended as lines.

    Each batch writes its lines (text) and its (flight_id, value) rows under a folder named by
    the batch id, so a replayed batch replaces its own output.
    """
    flights = table_stream(spark, data_dir, "flights", max_files_per_trigger)
    planes = read_planes(spark, data_dir)
    airports = read_airports(spark, data_dir)
    lines = encode_lines(enrich_flights(flights, planes, airports, keep_plane_year_text=True))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.select("value").write.mode("overwrite").text(f"{work}/lines/batch={batch_id}")
            batch.write.mode("overwrite").parquet(f"{work}/rows/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (lines.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{work}/checkpoints/enrich").trigger(availableNow=True).start())
    run_available(query)
    return read_batches(spark, f"{work}/rows", lines.schema).select("flight_id", "value")


def enrich_flight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming feeder: flights enriched and encoded as lines as they arrive."""
    return run_enrich_flight_stream(spark, data_dir, fresh_folder(spark, "enrich-flight-stream"))


ENRICH_FLIGHT_STREAM_SQL = ENRICH_FLIGHT_FEED_SQL


def run_feed_without_resends(spark: SparkSession, data_dir: str, work: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each feed line once: ``(line_no, value)`` of the first line of every text.

    Each run takes all new files as one batch, in whatever order they landed and whatever
    ``max_files_per_trigger`` says; the lines of a later run have higher numbers. State keeps the first and last ``line_no`` of each
    text; a text is new if its first line comes after all lines of earlier batches. Each batch
    writes its lines, as rows and as text, and how far it got under its own id.
    """
    lines = backlog_stream(spark, data_dir, "feed_lines")
    texts = lines.groupBy("value").agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("last"))
    reached = StructType().add("last", "long").add("batch", "long")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(spark, f"{work}/reached", reached).where(F.col("batch") < batch_id).agg(F.max("last")).first()[0]
        batch = batch.persist()
        try:
            new = batch if before is None else batch.where(F.col("line_no") > before)
            new.select("line_no", "value").write.mode("overwrite").parquet(f"{work}/rows/batch={batch_id}")
            new.select("value").write.mode("overwrite").text(f"{work}/lines/batch={batch_id}")
            batch.agg(F.max("last").alias("last")).write.mode("overwrite").parquet(f"{work}/reached/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (texts.writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", f"{work}/checkpoints/texts").trigger(availableNow=True).start())
    run_available(query)
    return read_batches(spark, f"{work}/rows", texts.select("line_no", "value").schema)


def feed_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line feed without the lines that were sent again."""
    return run_feed_without_resends(spark, data_dir, fresh_folder(spark, "feed-without-resends"))


FEED_WITHOUT_RESENDS_SQL = "SELECT MIN(line_no) AS line_no, value FROM feed_lines GROUP BY value"


# Line numbers of a text file: more than it can have bytes.
NUMBERS_PER_FILE = 1 << 36

FILES = StructType().add("file", "string").add("place", "long")


def _place_files(spark: SparkSession, names: DataFrame, placed: str, part: str) -> None:
    """Give the files in ``names (file)`` that have no place yet the next ones, in the order of their names."""
    known = read_batches(spark, placed, FILES)
    start = known.agg(F.coalesce(F.max("place") + 1, F.lit(0))).first()[0]
    place = F.row_number().over(Window.orderBy("file")).cast("long") + start - 1
    new = names.join(known, "file", "left_anti").withColumn("place", place)
    new.write.mode("append").parquet(f"{placed}/{part}")


def land_text_lines(spark: SparkSession, text: str, data_dir: str, work: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Stream a folder of text lines into the ``feed_lines`` table of ``data_dir``.

    Every feed job then runs from that folder. Lines are numbered in the order of the files' names and
    their place in the file, whatever the files' times and batches; files that come after a run follow
    those before. ``work/files`` lists the files in that order. Lines arrive when their file does.

    A line's number is the place of its file, then the first byte of the split that it is in plus the
    lines before it there. Numbers have gaps, and no sort is needed to give them.
    """
    files = f"{work}/files"
    there = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(text)
    _place_files(spark, there.select(F.col("_metadata.file_path").alias("file")), files, "found=listed")
    lines = (spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger or 1000)
             .text(text).select("value", F.col("_metadata.file_path").alias("file"),
                                F.col("_metadata.file_block_start").alias("start"),
                                F.col("_metadata.file_modification_time").alias("received_at")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Files that came after the list was made.
        _place_files(spark, batch.select("file").distinct(), files, "found=arrived")
        read = batch.withColumn("at", F.monotonically_increasing_id()).persist()
        try:
            splits = read.groupBy("file", "start").agg(F.min("at").alias("first"))
            number = F.col("place") * NUMBERS_PER_FILE + F.col("start") + F.col("at") - F.col("first")
            (read.join(splits.join(read_batches(spark, files, FILES), "file"), ["file", "start"])
                 .select(number.alias("line_no"), "received_at", "value")
                 .write.mode("overwrite").parquet(f"{data_dir}/feed_lines.parquet/batch={batch_id}"))
        finally:
            read.unpersist()

    query = (lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work}/checkpoints/text")
             .trigger(availableNow=True).start())
    run_available(query)


def run_flight_questions_from_text(spark: SparkSession, text: str, work: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """All four questions from a folder of text lines: ``(question, line)`` of the result files."""
    land_text_lines(spark, text, f"{work}/feed", f"{work}/landing", max_files_per_trigger)
    decoded = _decode(spark, f"{work}/feed", work, max_files_per_trigger)
    answers = {"Q1": run_best_day_of_week, "Q2": run_older_planes_delay, "Q3": run_state_traffic, "Q4": run_cascading_delays}
    lines = spark.createDataFrame([], StructType().add("question", "string").add("line", "string"))
    for question, run in answers.items():
        run(spark, f"{work}/feed", f"{work}/{question}", max_files_per_trigger, decoded)
        lines = lines.union(spark.read.option("lineSep", "\n").text(f"{work}/{question}/lines").select(F.lit(question), "value"))
    return lines


def flight_questions_from_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as plain text files, read as a stream to answer all four flight questions."""
    out = fresh_folder(spark, "text-feed")
    ordered = read_feed_lines(spark, data_dir).repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select("value").write.text(f"{out}/text")
    return run_flight_questions_from_text(spark, f"{out}/text", f"{out}/work")


FLIGHT_QUESTIONS_FROM_TEXT_FEED_SQL = FEED_CASCADES_CTE + """
, known AS (SELECT * FROM decoded WHERE origin_state NOT IN ('0', '') AND dest_state NOT IN ('0', '')),
averages AS (
  SELECT 'Q1' AS question, CAST(day_of_week AS VARCHAR) AS key, SUM(delay) / COUNT(*) AS a FROM decoded GROUP BY 2
  UNION ALL SELECT 'Q2', CASE WHEN year - year_of_plane > 20 THEN 'Old' ELSE 'New' END, SUM(delay) / COUNT(*)
  FROM decoded WHERE year_of_plane > 0 GROUP BY 2)
SELECT question, key || ',' || CASE WHEN a < 0 THEN '-' ELSE '' END || printf('%.2f', ROUND(ABS(a), 2)) AS line FROM averages
UNION ALL SELECT 'Q3', concat_ws(',', year, month, state, COUNT(*)) FROM (
  SELECT year, month, origin_state AS state FROM known UNION ALL SELECT year, month, dest_state FROM known)
GROUP BY year, month, state
UNION ALL SELECT 'Q4', concat_ws(',', tail_num, year, month, day_of_month, result) FROM cascades
"""


# ---------------------------------------------------------------- event-time windows

# How many lines the feed had when its end was declared.
LINES_READ = StructType().add("lines", "long")

HOUR, DAY = 3_600, 86_400

RECEIVED = ("received_at", "received_at")


def _windowed(spark: SparkSession, data_dir: str, work: str, event, size: int, delay: int, prepare, aggregate,
              lines_per_range: int | None = None, finish_input: bool = False, lines=None, landing: str | None = None,
              ranges_per_batch: int = 1) -> DataFrame:
    """Run a windowed query over the feed in arrival order, ``ranges_per_batch`` landed ranges at a time.

    ``event`` is the event time (see ``take_ranges``), ``size`` and ``delay`` are in seconds. ``prepare``
    maps decoded rows to the rows to aggregate, ``aggregate`` groups them by window. Lines that are too
    late for their window go to ``work/late``. ``landing`` is a landing area that is up to date;
    without it the job keeps its own.

    Windows that new lines may still reach stay open. With ``finish_input`` the feed is declared
    complete: once all of it has been read, the remaining windows close. From then on the work
    folder takes no new lines, and a call that finds some raises an error.
    """
    control, ended, inbox = f"{work}/control", f"{work}/ended", f"{work}/in_time"
    create_control(spark, control, event[0])
    last = read_batches(spark, ended, LINES_READ).first()
    if last and last.lines != read_feed_lines(spark, data_dir).count():
        raise RuntimeError(f"{work} was told that its input had ended, and there are new lines; use a new work folder")
    if landing is None:
        landing = f"{work}/landing"
        land_in_order(spark, data_dir, landing, lines_per_range or LINES_PER_RANGE)

    def to_aggregate(rows: DataFrame) -> DataFrame:
        return prepare(rows.drop("value", "decoded", "window_start", "window_end", "late"))

    value = event[1]() if callable(event[1]) else event[1]
    none = with_decoded(spark.createDataFrame([], TABLES["feed_lines"])).withColumn(event[0], col_of(value))
    schema = to_aggregate(none).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{inbox}/empty")

    def run() -> StructType:
        rows = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(inbox)
        return jobs.windowed_to_sink(spark, rows, control, event[0], f"{delay} seconds", aggregate, f"{work}/windows",
                                     f"{work}/checkpoints/windows", lines, f"{work}/lines")

    waiting = []

    def take(rows: DataFrame, part: str) -> None:
        if len(waiting) == ranges_per_batch:
            run()
            waiting.clear()
        to_aggregate(rows).write.mode("overwrite").parquet(f"{inbox}/{part}")
        waiting.append(part)

    for _ in take_ranges(spark, landing, work, event, size, delay, take):
        pass
    # The last ranges, with the end of the input, and what an earlier call had taken but not finished.
    if finish_input and not last:
        signal_end_of_input(spark, control, event[0])
    windows = run()
    if finish_input and not last:
        count = read_feed_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("lines"))
        count.write.mode("overwrite").parquet(ended)
    return read_batches(spark, f"{work}/windows", windows)


def run_windowed_weekday_delay(spark: SparkSession, data_dir: str, work: str, lines_per_range: int | None = None,
                               finish_input: bool = False, landing: str | None = None) -> DataFrame:
    return _windowed(spark, data_dir, work, RECEIVED, HOUR, 2, jobs.with_delay,
                     lambda rows: jobs.hourly_partials(rows, "day_of_week"), lines_per_range, finish_input, landing=landing)


def windowed_weekday_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly partial delay sums per weekday by arrival time (append mode, closed windows)."""
    return run_windowed_weekday_delay(spark, data_dir, fresh_folder(spark, "weekday-delay-windows"), finish_input=True)


WINDOWED_WEEKDAY_DELAY_STREAM_SQL = DECODED_FEED_CTE + f"""
SELECT {hour_start("received_at")} AS window_start,
       {hour_start("received_at")} + INTERVAL 1 HOUR AS window_end, day_of_week,
       CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM decoded GROUP BY 1, 2, 3
"""


def run_windowed_plane_age_delay(spark: SparkSession, data_dir: str, work: str, lines_per_range: int | None = None,
                                 finish_input: bool = False, landing: str | None = None) -> DataFrame:
    return _windowed(spark, data_dir, work, RECEIVED, HOUR, 2, jobs.known_age_class,
                     lambda rows: jobs.hourly_partials(rows, "age_class"), lines_per_range, finish_input, landing=landing)


def windowed_plane_age_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly partial delay sums for old and new aircraft by arrival time."""
    return run_windowed_plane_age_delay(spark, data_dir, fresh_folder(spark, "plane-age-windows"), finish_input=True)


WINDOWED_PLANE_AGE_DELAY_STREAM_SQL = DECODED_FEED_CTE + f"""
SELECT {hour_start("received_at")} AS window_start,
       {hour_start("received_at")} + INTERVAL 1 HOUR AS window_end,
       CASE WHEN year - year_of_plane > 20 THEN 'Old' ELSE 'New' END AS age_class,
       CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM decoded WHERE year_of_plane > 0 GROUP BY 1, 2, 3
"""


def run_windowed_state_traffic(spark: SparkSession, data_dir: str, work: str, lines_per_range: int | None = None,
                               finish_input: bool = False, landing: str | None = None) -> DataFrame:
    return _windowed(spark, data_dir, work, RECEIVED, HOUR, 2, jobs.state_endpoints, jobs.hourly_state_counts,
                     lines_per_range, finish_input, landing=landing)


def windowed_state_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per state and flight month, counted in hourly arrival windows."""
    return run_windowed_state_traffic(spark, data_dir, fresh_folder(spark, "state-traffic-windows"), finish_input=True)


WINDOWED_STATE_TRAFFIC_STREAM_SQL = DECODED_FEED_CTE + f"""
, known AS (SELECT * FROM decoded WHERE origin_state NOT IN ('0', '') AND dest_state NOT IN ('0', '')),
ends AS (
  SELECT received_at, year, month, origin_state AS state FROM known
  UNION ALL SELECT received_at, year, month, dest_state AS state FROM known)
SELECT {hour_start("received_at")} AS window_start,
       {hour_start("received_at")} + INTERVAL 1 HOUR AS window_end, year, month, state,
       CAST(COUNT(*) AS BIGINT) AS flights
FROM ends GROUP BY 1, 2, 3, 4, 5
"""


def flight_day():
    """Midnight UTC of the flight date; null when the fields do not form a calendar date."""
    return F.try_make_timestamp(F.col("year"), F.col("month"), F.col("day_of_month"), F.lit(0), F.lit(0),
                                F.lit(0), F.lit("UTC"))


def run_windowed_cascades(spark: SparkSession, data_dir: str, work: str, lines_per_range: int | None = None,
                          finish_input: bool = False, landing: str | None = None) -> DataFrame:
    """Q4 with flight-date event time: one-day windows and a 35-day watermark; each closed
    day's cascades are appended as ``tail,year,month,day,result`` lines to ``work/lines``."""
    return _windowed(spark, data_dir, work, ("event_day", flight_day()), DAY, 35 * DAY, jobs.cascade_legs, jobs.daily_cascades,
                     lines_per_range, finish_input, lines=jobs.cascade_line, landing=landing)


def windowed_cascades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming Q4: each aircraft-day is chain-tested when its day closes."""
    return run_windowed_cascades(spark, data_dir, fresh_folder(spark, "cascade-windows"), finish_input=True)


WINDOWED_CASCADES_STREAM_SQL = FEED_CASCADES_CTE + """
SELECT * FROM cascades
WHERE TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) IS NOT NULL
"""


def run_late_window_lines(spark: SparkSession, data_dir: str, work: str, lines_per_range: int | None = None,
                          landing: str | None = None) -> DataFrame:
    """Lines whose flight day had closed when they arrived: ``(line_no, value, window_start, window_end)``.

    A day closes with the first line of a flight two days later or more. ``work/counts`` gets the
    number of lines in time per window and range (see ``window_counts``). Together with the late
    lines these are all lines that decode and have a calendar date.
    """
    if landing is None:
        landing = f"{work}/landing"
        land_in_order(spark, data_dir, landing, lines_per_range or LINES_PER_RANGE)

    def counted(rows: DataFrame, part: str) -> None:
        windows = rows.where("window_start is not null").groupBy("window_start", "window_end")
        windows.agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(f"{work}/counts/{part}")

    for _ in take_ranges(spark, landing, work, ("event_day", flight_day()), DAY, 2, counted):
        pass
    return late_lines(spark, work)


def window_counts(spark: SparkSession, work: str) -> DataFrame:
    """``(window_start, window_end, lines)``: how many lines came in time for each window."""
    counts = StructType().add("window_start", "timestamp").add("window_end", "timestamp").add("lines", "long")
    return read_batches(spark, f"{work}/counts", counts).groupBy("window_start", "window_end").agg(F.sum("lines").alias("lines"))


def late_window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that arrived after the window of their flight day had closed, with that window."""
    return run_late_window_lines(spark, data_dir, fresh_folder(spark, "late-lines"))


LATE_WINDOW_LINES_SQL = DECODED_FEED_CTE + """
, dated AS (
  SELECT line_no, received_at, CAST(TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS TIMESTAMP) AS day
  FROM decoded
), seen AS (
  SELECT *, MAX(day) OVER (ORDER BY received_at, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM dated
)
SELECT line_no, value, day AS window_start, day + INTERVAL 1 DAY AS window_end
FROM seen JOIN feed_lines USING (line_no)
WHERE latest >= day + INTERVAL 1 DAY + INTERVAL 2 SECOND
"""


def merge_window_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window partial delay sums merged into the final per-weekday average."""
    partials = windowed_weekday_delay_stream(spark, data_dir)
    return merge_delay_totals(partials, "day_of_week")


MERGE_WINDOW_PARTIALS_SQL = BEST_DAY_OF_WEEK_JOB_SQL


# ---------------------------------------------------------------- wall-clock windows

# Lines that get one arrival stamp, that of the moment when the job takes them.
LINES_PER_STAMP = 1_000_000


def _now():
    """The moment of the call, as a column."""
    return F.lit(datetime.datetime.now(datetime.timezone.utc))


def _ingestion_time(spark: SparkSession, data_dir: str, work: str, prepare, aggregate, lines_per_stamp: int,
                    landing: str | None = None) -> DataFrame:
    """A windowed query on wall-clock arrival stamps (``ts``), after ``prepare``'s row filters.

    Lines are stamped in small ranges, and aggregated in batches as large as those of other windowed queries.
    """
    return _windowed(spark, data_dir, work, ("ts", _now), 2, 2, prepare, aggregate, lines_per_stamp, finish_input=True,
                     landing=landing, ranges_per_batch=max(1, LINES_PER_RANGE // lines_per_stamp))


def ingestion_time_delay_stream(spark: SparkSession, data_dir: str, size: str = "2 seconds",
                                lines_per_stamp: int = LINES_PER_STAMP) -> DataFrame:
    """Q1 and Q2 on wall-clock arrival stamps: partial averages per tumbling window."""
    work = fresh_folder(spark, "ingestion-delay")

    def weekday(rows: DataFrame) -> DataFrame:
        return _wall_clock_partials(rows, F.col("day_of_week").cast("string"), "day_of_week", size)

    def age(rows: DataFrame) -> DataFrame:
        return _wall_clock_partials(rows, F.col("age_class"), "age_class", size)

    landing = f"{work}/landing"
    land_in_order(spark, data_dir, landing, lines_per_stamp)
    q1 = _ingestion_time(spark, data_dir, f"{work}/weekday", jobs.with_delay, weekday, lines_per_stamp, landing)
    q2 = _ingestion_time(spark, data_dir, f"{work}/age", jobs.known_age_class, age, lines_per_stamp, landing)
    return q1.unionByName(q2)


def _wall_clock_partials(rows: DataFrame, key, name: str, size: str) -> DataFrame:
    agg = (rows.groupBy(F.window("ts", size), key.alias("key"))
               .agg(F.sum(F.col("delay").cast("long")).alias("delay_sum"), F.count(F.lit(1)).alias("flights")))
    return agg.select(F.lit(name).alias("grouping"), F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "key", "delay_sum", "flights",
                      (F.col("delay_sum") / F.col("flights")).alias("avg_delay"))


def ingestion_time_state_traffic_stream(spark: SparkSession, data_dir: str, inner: str = "2 seconds",
                                        outer: str = "1 hour", lines_per_stamp: int = LINES_PER_STAMP) -> DataFrame:
    """Q3 on wall-clock stamps: endpoints counted in short windows, summed again per state and
    month in an outer window."""
    def aggregate(ends: DataFrame) -> DataFrame:
        inner_counts = ends.groupBy(F.window("ts", inner), "year", "month", "state").agg(
            F.count(F.lit(1)).alias("flights"))
        outer_counts = inner_counts.groupBy(F.window("window", outer), "year", "month", "state").agg(
            F.sum("flights").alias("flights"))
        return outer_counts.select(F.col("window.start").alias("window_start"),
                                   F.col("window.end").alias("window_end"), "year", "month", "state", "flights")

    return _ingestion_time(spark, data_dir, fresh_folder(spark, "ingestion-traffic"),
                           lambda rows: jobs.state_endpoints(rows, "ts"), aggregate, lines_per_stamp)


def ingestion_time_cascades_stream(spark: SparkSession, data_dir: str, size: str = "2 seconds",
                                   lines_per_stamp: int = LINES_PER_STAMP) -> DataFrame:
    """Q4 on wall-clock stamps: each aircraft's legs gathered per window and tested when it closes."""
    def aggregate(legs: DataFrame) -> DataFrame:
        firsts = jobs.first_leg_per_time(legs, F.window("ts", size))
        leg = F.struct(F.col("dep_time"), F.col("line_no"), F.col("origin"), F.col("dest"), F.col("delay"))
        days = firsts.groupBy(F.window("window", size), *jobs.DAY_KEYS).agg(F.collect_list(leg).alias("_legs"))
        return jobs.tested_days(days).where("is_chain").select(
            F.col("window.start").alias("window_start"), *jobs.DAY_KEYS, "n_legs", "result")

    return _ingestion_time(spark, data_dir, fresh_folder(spark, "ingestion-cascades"), jobs.cascade_legs,
                           aggregate, lines_per_stamp)


# ---------------------------------------------------------------- all feed jobs

def run_feed_jobs(spark: SparkSession, data_dir: str, work: str, finish_input: bool = False,
                  max_files_per_trigger: int | None = None, lines_per_range: int | None = None) -> dict[str, DataFrame]:
    """Bring every feed job up to date.

    The jobs over the whole stream share one decoded table, ``work/decoded``; the windowed ones
    share a landing area, ``work/landing``, that has the lines in arrival order.

    Each job keeps its own checkpoints and outputs under ``work/<job>``; calling again with the
    same folder resumes all of them. Returns each job's current result.
    """
    decoded = f"{work}/decoded"
    decode_feed_stream(spark, data_dir, decoded, f"{work}/checkpoints/decode", max_files_per_trigger)
    landing = f"{work}/landing"
    land_in_order(spark, data_dir, landing, lines_per_range or LINES_PER_RANGE)
    shared = {"decoded": decoded, "max_files_per_trigger": max_files_per_trigger}
    windows = {"finish_input": finish_input, "landing": landing}
    return {
        "best_day_of_week_job": run_best_day_of_week(spark, data_dir, f"{work}/best_day_of_week", **shared),
        "older_planes_delay_job": run_older_planes_delay(spark, data_dir, f"{work}/older_planes", **shared),
        "state_traffic_job": run_state_traffic(spark, data_dir, f"{work}/state_traffic", **shared),
        "cascading_delays_job": run_cascading_delays(spark, data_dir, f"{work}/cascades", **shared),
        "windowed_weekday_delay_stream": run_windowed_weekday_delay(
            spark, data_dir, f"{work}/weekday_windows", **windows),
        "windowed_plane_age_delay_stream": run_windowed_plane_age_delay(
            spark, data_dir, f"{work}/plane_age_windows", **windows),
        "windowed_state_traffic_stream": run_windowed_state_traffic(
            spark, data_dir, f"{work}/state_traffic_windows", **windows),
        "windowed_cascades_stream": run_windowed_cascades(
            spark, data_dir, f"{work}/cascade_windows", **windows),
    }


def all_feed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed job run from one decode of the feed; one row per job with its result size.

    Also reports the quarantine: the lines that did not decode.
    """
    work = fresh_folder(spark, "feed-jobs")
    results = run_feed_jobs(spark, data_dir, work, finish_input=True)

    sizes = [df.groupBy().count().select(F.lit(name).alias("job"), F.col("count").alias("rows"))
             for name, df in results.items()]
    sizes.append(quarantine_table(spark, f"{work}/decoded").groupBy().count()
                 .select(F.lit("quarantine").alias("job"), F.col("count").alias("rows")))
    out = sizes[0]
    for df in sizes[1:]:
        out = out.unionByName(df)
    return out
