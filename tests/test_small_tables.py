"""Reports over small made-up tables, with results worked out by hand."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from contrail.operators import cascades, delays, quality, traffic
from contrail.operators.decode import decode_lines, with_decoded
from contrail.operators.graph import connected_components, reachability
from contrail.sources.csv_files import read_quotes_csv, write_quotes_csv

FLIGHT = ("flight_id long, year int, month int, day_of_month int, day_of_week int, dep_time int, crs_dep_time int, "
          "tail_num string, origin string, dest string, actual_elapsed_time int, crs_elapsed_time int, dep_delay int, arr_delay int")


def values(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_traffic_changes_over_a_gap_and_a_new_year(spark):
    rows = [(2005, 11, "CA", 4), (2005, 12, "CA", 6), (2006, 1, "CA", 3), (2006, 3, "CA", 9), (2006, 1, "NY", 5)]
    months = spark.createDataFrame(rows, "year int, month int, state string, flights long")
    assert values(traffic.state_traffic_change(months), "state", "year", "month") == [
        (2005, 11, "CA", 4, None, None, None), (2005, 12, "CA", 6, 4, 2, 1.5), (2006, 1, "CA", 3, 6, -3, 0.5),
        (2006, 3, "CA", 9, None, None, None), (2006, 1, "NY", 5, None, None, None)]
    assert values(traffic.state_traffic_yearly_growth(months)) == [
        ("CA", 2005, 10, None, None), ("CA", 2006, 12, 10, 1.2), ("NY", 2006, 5, None, None)]


@pytest.fixture(scope="module")
def flights(spark):
    rows = [
        # id, date, weekday, departure, scheduled departure, tail, from, to, flown and scheduled minutes, delays
        (1, 2005, 12, 30, 5, 800, 755, "N1", "AAA", "BBB", 80, 100, 0, 20),
        (2, 2005, 12, 30, 5, 1000, 955, "N1", "BBB", "AAA", 70, 100, 30, 10),
        (3, 2005, 12, 30, 5, 1200, 1155, "N1", "AAA", "BBB", 75, 100, 0, 0),
        (4, 2005, 12, 31, 6, 700, 655, "N1", "BBB", "CCC", 60, 100, 0, 15),
        (5, 2006, 1, 1, 7, 900, 855, "N1", "CCC", "AAA", 85, 100, 15, 0),
        (6, 2006, 1, 1, 7, 900, 805, "N2", "AAA", "BBB", 130, 100, 0, 0),
        (7, 2006, 1, 2, 1, 900, 805, "N2", "AAA", "DDD", None, 100, None, None),
    ]
    return spark.createDataFrame(rows, FLIGHT).cache()


def test_traffic_between_states(spark, flights):
    airports = spark.createDataFrame([("AAA", "CA"), ("BBB", "TX"), ("CCC", "CA"), ("DDD", None)], "iata string, state string")
    pairs = traffic.state_pair_traffic(flights, airports)
    assert values(pairs) == [(2005, 12, "CA", "TX", 2), (2005, 12, "TX", "CA", 2), (2006, 1, "CA", "CA", 1), (2006, 1, "CA", "TX", 1)]
    assert (2006, 1, "CA", "TX", 1, 2, -1, 0.5) in values(traffic.state_pair_traffic_change(pairs))


def test_average_delays(spark, flights):
    assert values(delays.avg_delay_by_weekday_hour(flights)) == [
        (5, 7, -20, 1, -20.0), (5, 9, -30, 1, -30.0), (5, 11, -25, 1, -25.0), (6, 6, -40, 1, -40.0), (7, 8, 15, 2, 7.5)]
    assert values(delays.avg_delay_by_origin_month(flights)) == [
        ("AAA", 2005, 12, -45, 2, -22.5), ("AAA", 2006, 1, 30, 1, 30.0), ("BBB", 2005, 12, -70, 2, -35.0), ("CCC", 2006, 1, -15, 1, -15.0)]
    years = spark.createDataFrame([("N1", "1990"), ("N2", "2004"), ("N3", "None")], "tailnum string, year string")
    assert values(delays.avg_delay_by_plane_age_year(flights, years)) == [
        (2, 30, 1, 30.0), (15, -115, 4, -28.75), (16, -15, 1, -15.0)]
    trend = delays.delay_age_trend(flights.where("flight_id in (5, 6)"), years).first()
    assert (trend.flights, round(trend.slope, 6), round(trend.intercept, 6)) == (2, round(-45 / 14, 6), round(30 + 90 / 14, 6))


def test_cascades_and_what_they_touch(flights):
    rows = flights.withColumn("delay", F.col("actual_elapsed_time") - F.col("crs_elapsed_time"))
    found = cascades.cascading_delays(rows)
    assert values(found.drop("legs")) == [("N1", 2005, 12, 30, 3, "AAA BBB -20 BBB AAA -30 AAA BBB -25 ")]
    # The link from AAA to BBB is flown twice and counts once.
    links = cascades.cascade_link_counts(found)
    assert values(links) == [(2005, "AAA", "BBB", 1), (2005, "BBB", "AAA", 1)]
    assert values(cascades.top_cascade_links(links)) == [(2005, 1, "AAA", "BBB", 1), (2005, 2, "BBB", "AAA", 1)]
    assert values(cascades.cascade_length_by_airport(found)) == [(2005, "AAA", 1, 3, 3.0), (2005, "BBB", 1, 3, 3.0)]
    assert values(cascades.cascade_length_distribution(found)) == [(2005, 3, 1)]
    assert values(cascades.cascades_by_month(found)) == [(2005, 12, 1, 3)]
    assert values(cascades.overnight_cascades(rows)) == [
        ("N1", 2005, 12, 30, 4, "AAA BBB -20 BBB AAA -30 AAA BBB -25 BBB CCC -40 "), ("N1", 2005, 12, 31, 2, "BBB CCC -40 CCC AAA -15 ")]


def test_delays_that_spread(flights):
    assert values(delays.delay_spread_by_airport(flights)) == [("AAA", 1, 0, 0, 0, None, 0.0), ("BBB", 1, 1, 1, 1, 1.0, None)]


def test_quarantine_rules(spark):
    good = (2007, 2, 28, 3, 2400, 60)
    rows = {1: good, 2: (2007, 2, 29, 3, 800, 60), 3: (2007, 2, 28, 4, 800, 60), 4: (2007, 2, 28, 3, 2401, 60), 5: (2007, 2, 28, 3, None, 0)}
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()],
                                  "flight_id long, year int, month int, day_of_month int, day_of_week int, dep_time int, crs_elapsed_time int")
    assert values(quality.quarantine_reasons(table)) == [
        (2, "bad_date"), (2, "bad_weekday"), (3, "bad_weekday"), (4, "bad_dep_time"), (5, "missing_schedule")]


def test_numbers_of_feed_lines(spark):
    line = "2007,1,2,2,{},N1,{},20,A,B,1999,CA,TX"
    lines = spark.createDataFrame([(1, line.format("900\n", 5)), (2, line.format("9e99", "-1e10")), (3, line.format("900", "3000000000"))],
                                  "line_no long, value string")
    rows = values(decode_lines(lines).select("line_no", "dep_time", "actual_elapsed_time"))
    assert rows == [(2, 2147483647, -2147483648), (3, 900, 2147483647)]


def test_only_whole_fields_read_as_missing(spark):
    """Made-up lines: NA is a missing value where it is all of a field, also next to another and at the end."""
    lines = spark.createDataFrame([(1, "2007,1,2,2,NA,NA,NA,20,ANA,NAB,NA,NA,NA\r"), (2, "NA,1,2,2,900,N1,5,20,NA,B,None,None,NA ")],
                                  "line_no long, value string")
    assert values(decode_lines(lines)) == [(1, 2007, 1, 2, 2, 0, "0", 0, 20, "ANA", "NAB", 0, "0", "0"),
                                           (2, 0, 1, 2, 2, 900, "N1", 5, 20, "0", "B", 0, "", "NA ")]


def test_decoding_is_short_enough_to_compile(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which made decoding eight times slower."""
    lines = spark.createDataFrame([(1, "2007")], "line_no long, value string")
    with_decoded(lines).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_quotes_with_control_characters(spark, tmp_folder):
    rows = [("\x00", ""), (None, "\x00"), ("", None), ("a\x00b", "line\nbreak\r, \"quoted\" ")]
    write_quotes_csv(spark.createDataFrame(rows, "author string, quote string"), f"{tmp_folder}/quotes")
    assert sorted(map(repr, map(tuple, read_quotes_csv(spark, f"{tmp_folder}/quotes").collect()))) == sorted(map(repr, rows))


def test_long_chains_are_followed_to_the_end(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(1000, 1001)], "src long, dst long")
    found = {r.node: (r.component, r.size) for r in connected_components(edges).collect()}
    assert found == {i: (0, 301) for i in range(301)} | {1000: (1000, 2), 1001: (1000, 2)}
    assert reachability(edges.where("src < 9")).count() == 36
