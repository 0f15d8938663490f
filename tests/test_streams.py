"""Streaming jobs: stream equals batch, restarts neither lose nor repeat output, late rows drop.

Feeds are split into several Parquet files in a data folder of the test's own; a "restart" runs
the job again on the same work folder after more files have landed.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from contrail.operators.decode import decode_lines
from contrail.plans import streams
from contrail.sources.tables import read_table
from contrail.streaming import jobs
from contrail.streaming.landing import land_in_order, late_lines, lines_of, ranges_after, take_ranges
from contrail.streaming.sources import create_control
from conftest import data_dir
from oracle import duck, rows_of_spark, rows_of_sql


def rows(df):
    return rows_of_spark(df)


def split_table(spark, src_folder, name, folder, parts, order_col):
    """Write table ``name`` as ``parts`` files, in ``order_col`` order, under ``folder/name.parquet``."""
    df = read_table(spark, src_folder, name)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    out = f"{folder}/{name}.parquet"
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(out)
    return out


def staged_copy(spark, src_folder, name, folder, parts, order_col):
    """All parts written to a staging folder; returns a function that publishes the next part."""
    staging = split_table(spark, src_folder, name, f"{folder}/staging", parts, order_col)
    files = sorted((f for f in os.listdir(staging) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(f"{staging}/{f}"))
    target = f"{folder}/data/{name}.parquet"
    os.makedirs(target, exist_ok=True)

    def publish(i):
        os.link(f"{staging}/{files[i]}", f"{target}/{files[i]}")

    return f"{folder}/data", publish, len(files)


@pytest.fixture(scope="module")
def feed_src():
    return data_dir("sf0.001")


def sql_rows(folder, sql):
    return rows_of_sql(duck(folder), sql)


def test_q1_job_restart(spark, tmp_folder, feed_src):
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 3, "line_no")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_best_day_of_week(spark, data, work)
    publish(1)
    publish(2)
    got = rows(streams.run_best_day_of_week(spark, data, work))
    again = rows(streams.run_best_day_of_week(spark, data, work))
    want = sql_rows(feed_src, streams.BEST_DAY_OF_WEEK_JOB_SQL)
    assert got == want and again == want
    lines = sorted(r.value for r in spark.read.text(f"{work}/lines").collect())
    assert lines == sorted(f"{d},{round(s / c + (1e-12 if s >= 0 else -1e-12), 2):.2f}" for d, s, c, _ in want)


def test_state_traffic_upsert_restart(spark, tmp_folder, feed_src):
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 3, "line_no")
    work = f"{tmp_folder}/work"
    for i in range(n):
        publish(i)
        got = streams.run_state_traffic(spark, data, work, max_files_per_trigger=1)
    keys = [(r.year, r.month, r.state) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert rows(got) == sql_rows(feed_src, streams.STATE_TRAFFIC_JOB_SQL)


def test_cascades_job_restart(spark, tmp_folder, feed_src):
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 2, "line_no")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_cascading_delays(spark, data, work)
    publish(1)
    got = rows(streams.run_cascading_delays(spark, data, work))
    assert got == sql_rows(feed_src, streams.CASCADING_DELAYS_JOB_SQL)


def test_windows_restart_and_last_window(spark, tmp_folder, feed_src):
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 3, "line_no")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_windowed_weekday_delay(spark, data, work, finish_input=False)
    publish(1)
    streams.run_windowed_weekday_delay(spark, data, work, finish_input=False)
    publish(2)
    got = rows(streams.run_windowed_weekday_delay(spark, data, work, finish_input=True))
    assert got == sql_rows(feed_src, streams.WINDOWED_WEEKDAY_DELAY_STREAM_SQL)


def test_daily_cascade_windows_restart(spark, tmp_folder, feed_src):
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 2, "line_no")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_windowed_cascades(spark, data, work, finish_input=False)
    publish(1)
    got = rows(streams.run_windowed_cascades(spark, data, work, finish_input=True))
    assert got == sql_rows(feed_src, streams.WINDOWED_CASCADES_STREAM_SQL)


def t(seconds):
    return datetime.datetime.fromtimestamp(seconds, tz=datetime.timezone.utc)


def test_late_rows_dropped(spark, tmp_folder):
    """Append mode with a 2-second watermark: a row for a closed window is dropped."""
    schema = "ts timestamp, o string, d string, received_at timestamp"
    src = f"{tmp_folder}/src"
    batches = [[(t(1), "A", "B"), (t(3), "B", "B")], [(t(7300), "A", "C")], [(t(7400), "A", "C")], [(t(2), "L", "L")]]
    control = f"{tmp_folder}/control"
    create_control(spark, control, "ts")
    out = f"{tmp_folder}/out"

    def aggregate(rows_df):
        agg = rows_df.groupBy(F.window("ts", "2 seconds"), "o").agg(F.count(F.lit(1)).alias("n"))
        return agg.select(F.col("window.start").alias("start"), "o", "n")

    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, "ts timestamp, o string, d string").coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema("ts timestamp, o string, d string").parquet(src)
        jobs.windowed_to_sink(spark, stream, control, "ts", "2 seconds", aggregate, out, f"{tmp_folder}/ck")
    got = sorted((r.start, r.o, r.n) for r in spark.read.parquet(out).collect())
    # (2, L) arrived after the watermark passed its window and is dropped; the window of the
    # last row (7400) is still open because no end-of-input signal was sent.
    assert got == [(t(0).replace(tzinfo=None), "A", 1), (t(2).replace(tzinfo=None), "B", 1),
                   (t(7300).replace(tzinfo=None), "A", 1)]


def test_word_count_stream_restart(spark, tmp_folder):
    src = data_dir("sf0.001")
    data, publish, n = staged_copy(spark, src, "quotes", tmp_folder, 1, "author")
    quotes = read_table(spark, src, "quotes")
    # A second made-up file of quotes arrives after the first run.
    extra = spark.createDataFrame([("Zed", "Hello again, hello", None)], quotes.schema)
    extra.coalesce(1).write.mode("append").parquet(f"{tmp_folder}/data/quotes.parquet/../extra")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_word_count_stream(spark, data, work)
    for f in os.listdir(f"{tmp_folder}/data/extra"):
        if f.endswith(".parquet"):
            os.link(f"{tmp_folder}/data/extra/{f}", f"{tmp_folder}/data/quotes.parquet/extra-{f}")
    got = rows(streams.run_word_count_stream(spark, data, work))
    again = rows(streams.run_word_count_stream(spark, data, work))
    from contrail.operators.words import word_count_clean_first

    want = rows(word_count_clean_first(quotes.unionByName(extra)))
    assert got == want and again == want


def test_enrich_stream_restart(spark, tmp_folder):
    src = data_dir("sf0.001")
    data, publish, n = staged_copy(spark, src, "flights", tmp_folder, 3, "flight_id")
    for table in ("planes", "airports"):
        read_table(spark, src, table).write.parquet(f"{data}/{table}.parquet")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_enrich_flight_stream(spark, data, work)
    publish(1)
    publish(2)
    got = rows(streams.run_enrich_flight_stream(spark, data, work))
    assert got == sql_rows(src, streams.ENRICH_FLIGHT_STREAM_SQL)
    lines = sorted(r.value for r in spark.read.text(f"{work}/lines").collect())
    assert lines == sorted(v for _, v in got)


def test_feed_jobs_file_by_file(spark, tmp_folder, feed_src):
    """One file or range of lines per batch: every job gives the answer of the whole table."""
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 3, "line_no")
    for i in range(n):
        publish(i)
    results = streams.run_feed_jobs(spark, data, f"{tmp_folder}/work", finish_input=True, max_files_per_trigger=1,
                                    lines_per_range=250)
    checks = {
        "best_day_of_week_job": streams.BEST_DAY_OF_WEEK_JOB_SQL,
        "older_planes_delay_job": streams.OLDER_PLANES_DELAY_JOB_SQL,
        "state_traffic_job": streams.STATE_TRAFFIC_JOB_SQL,
        "cascading_delays_job": streams.CASCADING_DELAYS_JOB_SQL,
        "windowed_weekday_delay_stream": streams.WINDOWED_WEEKDAY_DELAY_STREAM_SQL,
        "windowed_plane_age_delay_stream": streams.WINDOWED_PLANE_AGE_DELAY_STREAM_SQL,
        "windowed_state_traffic_stream": streams.WINDOWED_STATE_TRAFFIC_STREAM_SQL,
        "windowed_cascades_stream": streams.WINDOWED_CASCADES_STREAM_SQL,
    }
    for name, sql in checks.items():
        assert rows(results[name]) == sql_rows(feed_src, sql), name
    assert not os.path.exists(f"{tmp_folder}/work/best_day_of_week/decoded")
    for job in ("best_day_of_week/checkpoints/totals", "weekday_windows/checkpoints/windows"):
        assert len([f for f in os.listdir(f"{tmp_folder}/work/{job}/commits") if f.isdigit()]) >= 3


def test_files_that_landed_out_of_order(spark, tmp_folder, feed_src):
    """The newest lines have the oldest files, and a batch is asked to hold one file."""
    out = split_table(spark, feed_src, "feed_lines", tmp_folder, 5, "line_no")
    files = sorted((f for f in os.listdir(out) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(f"{out}/{f}"))
    for i, f in enumerate(files):
        os.utime(f"{out}/{f}", (1_700_000_000 - 60 * i,) * 2)
    windows = streams.run_windowed_weekday_delay(spark, tmp_folder, f"{tmp_folder}/windows", 200, finish_input=True)
    assert rows(windows) == sql_rows(feed_src, streams.WINDOWED_WEEKDAY_DELAY_STREAM_SQL)
    once = streams.run_feed_without_resends(spark, tmp_folder, f"{tmp_folder}/once", 1)
    assert rows(once) == sql_rows(feed_src, streams.FEED_WITHOUT_RESENDS_SQL)


def test_windows_resume_by_default_and_refuse_lines_after_the_end(spark, tmp_folder, feed_src):
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 3, "line_no")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_windowed_weekday_delay(spark, data, work)
    publish(1)
    got = rows(streams.run_windowed_weekday_delay(spark, data, work, finish_input=True))
    assert sum(r[4] for r in got) == decode_lines(read_table(spark, data, "feed_lines")).count()
    assert rows(streams.run_windowed_weekday_delay(spark, data, work)) == got
    publish(2)
    with pytest.raises(RuntimeError, match="new work folder"):
        streams.run_windowed_weekday_delay(spark, data, work)


@pytest.mark.parametrize("lines", [[], ["2005,1,3,1,900,N1,60,60,AAA,BBB,None,None,None", "no flight line"]])
def test_feeds_without_results(spark, tmp_folder, lines):
    """An empty feed, and one made-up flight that was on time and has no known states or plane year."""
    feed = [(i, t(i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(feed, "line_no long, received_at timestamp, value string").write.parquet(f"{tmp_folder}/feed_lines.parquet")
    results = streams.run_feed_jobs(spark, tmp_folder, f"{tmp_folder}/work", finish_input=True)
    sizes = {name: df.count() for name, df in results.items()}
    assert {name for name, size in sizes.items() if size} == (
        {"best_day_of_week_job", "windowed_weekday_delay_stream"} if lines else set())


def test_word_count_of_no_quotes(spark, tmp_folder):
    spark.createDataFrame([], "author string, quote string, genre string").write.parquet(f"{tmp_folder}/quotes.parquet")
    assert streams.word_count_stream(spark, tmp_folder).count() == 0


def test_late_lines_are_kept_with_their_window(spark, tmp_folder, feed_src):
    """In one range, in many, and in two runs: reading order alone decides which lines are late."""
    want = sql_rows(feed_src, streams.LATE_WINDOW_LINES_SQL)
    assert want and rows(streams.late_window_lines(spark, feed_src)) == want
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 2, "line_no")
    work = f"{tmp_folder}/work"
    publish(0)
    streams.run_late_window_lines(spark, data, work, 150)
    publish(1)
    got = streams.run_late_window_lines(spark, data, work, 150)
    assert rows(got) == want
    assert rows(streams.run_late_window_lines(spark, data, work, 150)) == want
    dated = decode_lines(read_table(spark, feed_src, "feed_lines")).where(streams.flight_day().isNotNull()).count()
    assert streams.window_counts(spark, work).agg(F.sum("lines")).first()[0] + got.count() == dated


def test_windows_and_late_lines_add_up_to_the_feed(spark, tmp_folder, feed_src):
    """The second file has older lines than the first: their windows have closed, and no line is lost."""
    data, publish, n = staged_copy(spark, feed_src, "feed_lines", tmp_folder, 2, "line_no")
    work = f"{tmp_folder}/work"
    publish(1)
    streams.run_windowed_weekday_delay(spark, data, work)
    publish(0)
    windows = streams.run_windowed_weekday_delay(spark, data, work, finish_input=True)
    late = late_lines(spark, work)
    assert late.count() > 0
    assert windows.agg(F.sum("flights")).first()[0] + late.count() == decode_lines(read_table(spark, feed_src, "feed_lines")).count()


def test_failed_run_repeats_one_range(spark, tmp_folder, feed_src):
    """A run stops in its third range; the next one takes up that range and gives the whole answer."""
    landing, work = f"{tmp_folder}/landing", f"{tmp_folder}/work"
    land_in_order(spark, feed_src, landing, 100)
    taken = []

    def handle(df, part):
        taken.append(part)
        if len(taken) == 3:
            raise OSError("made up for the test")
        df.select("line_no").write.mode("overwrite").parquet(f"{work}/rows/{part}")

    def take():
        for _ in take_ranges(spark, landing, work, streams.RECEIVED, 3600, 2, handle):
            pass

    with pytest.raises(OSError):
        take()
    take()
    assert taken[2] == taken[3] and len(taken) == len(set(taken)) + 1
    assert spark.read.parquet(f"{work}/rows").count() == decode_lines(read_table(spark, feed_src, "feed_lines")).count()


def test_wall_clock_windows_of_several_stamps(spark, feed_src):
    got = streams.ingestion_time_delay_stream(spark, feed_src, lines_per_stamp=200).where("grouping = 'day_of_week'")
    assert got.select("window_start").distinct().count() > 1
    totals = got.groupBy(F.col("key").cast("int")).agg(F.sum("delay_sum"), F.sum("flights"))
    assert rows(totals) == sorted((r[:3] for r in sql_rows(feed_src, streams.BEST_DAY_OF_WEEK_JOB_SQL)), key=repr)


def test_wall_clock_stamps_share_a_run_of_the_query(spark, feed_src, monkeypatch):
    """The windowed query starts once for Q1 and once for Q2, however many stamps the lines get."""
    runs, run = [], jobs.windowed_to_sink
    monkeypatch.setattr(jobs, "windowed_to_sink", lambda *args: runs.append(args) or run(*args))
    got = streams.ingestion_time_delay_stream(spark, feed_src, lines_per_stamp=200).where("grouping = 'day_of_week'")
    assert got.agg(F.sum("flights")).first()[0] == decode_lines(read_table(spark, feed_src, "feed_lines")).count()
    assert len(runs) == 2


def test_lines_are_decoded_when_they_land(spark, tmp_folder, feed_src):
    """Jobs that share a landing area needn't each decode its lines."""
    land_in_order(spark, feed_src, tmp_folder, 200)
    landed = [lines_of(spark, tmp_folder, r).where("decoded") for r in ranges_after(spark, tmp_folder, f"{tmp_folder}/none")]
    want = decode_lines(read_table(spark, feed_src, "feed_lines"))
    assert len(landed) > 1 and sorted(r for df in landed for r in rows(df.select(want.columns))) == sorted(rows(want))


def test_leg_log_has_a_bounded_number_of_files(spark, tmp_folder, feed_src):
    streams.run_cascading_delays(spark, feed_src, f"{tmp_folder}/work")
    files = [f for _, _, names in os.walk(f"{tmp_folder}/work/legs") for f in names if f.endswith(".parquet")]
    assert 0 < len(files) <= jobs.LEG_BUCKETS


def test_lines_of_odd_values(spark, tmp_folder):
    """Made-up flights: an average just below zero, and a tail number with a line feed."""
    feed = [(i, t(i), f"2005,1,3,1,{900 + i},N1,60,60,AAA,BBB,0,XX,YY") for i in range(300)]
    feed += [(300, t(300), "2005,1,3,1,900,N2,59,60,AAA,BBB,0,XX,YY"),
             (301, t(301), "2005,1,3,1,900,N\n3,30,60,AAA,BBB,0,XX,YY"), (302, t(302), "2005,1,3,1,999,N\n3,89,60,BBB,AAA,0,XX,YY"),
             (303, t(303), "2005,1,3,1,950,N\n3,30,60,BBB,CCC,0,XX,YY"), (304, t(304), "2005,1,3,1,999,N4,91,60,BBB,AAA,0,XX,YY")]
    spark.createDataFrame(feed, "line_no long, received_at timestamp, value string").write.parquet(f"{tmp_folder}/feed_lines.parquet")
    streams.run_best_day_of_week(spark, tmp_folder, f"{tmp_folder}/q1")
    assert [r.value for r in spark.read.text(f"{tmp_folder}/q1/lines").collect()] == ["1,-0.00"]
    assert rows(streams.run_cascading_delays(spark, tmp_folder, f"{tmp_folder}/q4")) == [
        ("N\n3", 2005, 1, 3, "AAA BBB -30 BBB CCC -30 ")]


def test_text_feed_in_the_order_of_file_names(spark, tmp_folder, feed_src):
    """One file per batch, and the first lines have the newest file: names decide, not times."""
    text = f"{tmp_folder}/text"
    lines = read_table(spark, feed_src, "feed_lines")
    lines.repartitionByRange(4, "line_no").sortWithinPartitions("line_no").select("value").write.text(text)
    names = sorted(f for f in os.listdir(text) if f.endswith(".txt"))
    for i, f in enumerate(names):
        os.utime(f"{text}/{f}", (1_700_000_000 - 60 * i,) * 2)
    got = streams.run_flight_questions_from_text(spark, text, f"{tmp_folder}/work", 1)
    assert len(names) == 4 and rows(got) == sql_rows(feed_src, streams.FLIGHT_QUESTIONS_FROM_TEXT_FEED_SQL)
    landed = spark.read.parquet(f"{tmp_folder}/work/feed/feed_lines.parquet").orderBy("line_no")
    assert [r.value for r in landed.collect()] == [r.value for r in lines.orderBy("line_no").collect()]
