"""Hand-written flight lines covering the decoding rules and the Q1-Q4 edge cases.

The lines are made up for the test. Arrival order (line_no) is the line's position.
"""

from __future__ import annotations

import pytest

from contrail.functions.flights import delay
from contrail.operators import cascades, delays, traffic
from contrail.operators.decode import decode_lines, quarantined_lines

LINES = [
    "2007,12,23,7,1300.0,N1,80.0,100.0,BBB,CCC,1986,TX,NY",
    "2007,12,23,7,900.0,N1,85.0,100.0,AAA,BBB,1986,CA,TX",
    "2007,12,24,1,600.0,N1,70.0,100.0,CCC,AAA,1986,NY,CA",
    "2007,12,23,7,800.0,N2,80.0,100.0,AAA,BBB,1987,CA,TX",
    "2007,12,23,7,1100.0,N2,80.0,100.0,BBB,CCC,1987,TX,NY",
    "2007,12,23,7,2400.0,N2,80.0,100.0,AAA,DDD,1987,CA,CA",
    "2007,12,23,7,0.0,N3,0.0,90.0,AAA,BBB,None,CA,TX",
    "2007,12,23,7,NA,N3,NA,95.0,BBB,AAA,None,TX,CA",
    "2007,12,23,7,700.0,N4,84.0,100.0,AAA,BBB,0,CA,TX",
    "2007,12,23,7,1000.0,N4,86.0,100.0,BBB,EEE,0,TX,0",
    "2007,12,23,7,1300.0,N4,130.9,100.0,EEE,BBB,0,0,TX",
    "2007,12,23,7,1600.0,N4,83.0,100.0,BBB,AAA,0,TX,CA",
    "2007,12,24,1,700.0,000000,50.0,100.0,AAA,BBB,0,CA,TX",
    "2007,12,24,1,1000.0,000000,50.0,100.0,BBB,AAA,0,TX,CA",
    "2007,12,24,1,800.0,N5,120.0,100.0,AAA,CCC,2008,CA,NY",
    "2007,12,24,1,1200.0,N5,115.0,100.0,CCC,AAA,2008,NY,CA",
]

# Lines that must be quarantined: short, non-numeric, header, empty numeric field.
BAD_LINES = [
    "2007,8,8,3,1515.0,N1,175.0,160.0,BBB",
    "x2006,1,25,3,12.0,N1,403.0,386.0,AAA,BBB,1986,CA,TX",
    "Year,Month,DayofMonth,DayOfWeek,DepTime,TailNum,ActualElapsedTime,CRSElapsedTime,Origin,Dest,year,s1,s2",
    "2007,12,23,7,,N1,80.0,100.0,BBB,CCC,1986,TX,NY",
    "2007,12,23,7,900.0,N1,80.0,100.0,BBB,CCC,abc,TX,NY",
]


@pytest.fixture(scope="module")
def decoded(spark):
    lines = spark.createDataFrame([(i + 1, v) for i, v in enumerate(LINES)], "line_no long, value string")
    return decode_lines(lines).withColumn("delay", delay()).cache()


def test_decoding(spark, decoded):
    rows = {r.line_no: r for r in decoded.collect()}
    assert len(rows) == 16
    assert rows[8].dep_time == 0 and rows[8].actual_elapsed_time == 0 and rows[8].year_of_plane == 0
    assert rows[11].actual_elapsed_time == 130 and rows[11].origin_state == "0"
    assert rows[6].dep_time == 2400


def test_decoding_edge_cases(spark):
    lines = spark.createDataFrame(
        [(1, "2007,1,2,2,5.0,N1,10,20,A,B,None,None,TX\r"), (2, "2007,1,2,2,5,N1,10,20,A,B,1999,CA,TX,extra"),
         (3, "2007,1,2,2,-7.9,N1,10.5,20,A,B,0000,CA,")],
        "line_no long, value string")
    rows = {r.line_no: r for r in decode_lines(lines).collect()}
    assert rows[1].origin_state == "" and rows[1].dest_state == "TX" and rows[1].year_of_plane == 0
    assert rows[2].year_of_plane == 1999
    assert rows[3].dep_time == -7 and rows[3].actual_elapsed_time == 10 and rows[3].dest_state == ""
    bad = spark.createDataFrame([(i, v) for i, v in enumerate(BAD_LINES)], "line_no long, value string")
    assert decode_lines(bad).count() == 0
    assert quarantined_lines(bad).count() == len(BAD_LINES)


def test_q1(decoded):
    got = {r.day_of_week: round(r.avg_delay, 2) for r in delays.avg_delay_by_weekday(decoded).collect()}
    assert got == {1: -19.00, 7: -27.00}


def test_q2(decoded):
    got = {r.age_class: round(r.avg_delay, 2) for r in delays.avg_delay_by_plane_age(decoded).collect()}
    assert got == {"New": -5.00, "Old": -21.67}


def test_q3(decoded):
    got = {(r.year, r.month, r.state): r.flights for r in traffic.state_month_traffic(decoded).collect()}
    assert got == {(2007, 12, "CA"): 13, (2007, 12, "NY"): 5, (2007, 12, "TX"): 10}
    deps = traffic.departures_by_state_month(decoded)
    arrs = traffic.arrivals_by_state_month(decoded)
    summed = {(r.year, r.month, r.state): r.flights
              for r in traffic.sum_traffic(traffic.union_traffic(deps, arrs)).collect()}
    assert summed == got


def test_q4(decoded):
    got = {(r.tail_num, r.year, r.month, r.day_of_month): r.result
           for r in cascades.cascading_delays(decoded, order_col="line_no").collect()}
    assert got == {("N1", 2007, 12, 23): "AAA BBB -15 BBB CCC -20 ",
                   ("N4", 2007, 12, 23): "AAA BBB -16 BBB AAA -17 "}


def test_q4_slower(decoded):
    got = [(r.tail_num, r.day_of_month, r.result)
           for r in cascades.cascading_delays(decoded, direction="slower", order_col="line_no").collect()]
    assert got == [("N5", 24, "AAA CCC 20 CCC AAA 15 ")]


def test_cascade_airports(decoded):
    q4 = cascades.cascading_delays(decoded, order_col="line_no")
    got = {r.airport: r.cascades for r in cascades.cascade_airport_counts(q4).collect()}
    assert got == {"AAA": 2, "BBB": 2, "CCC": 1}
    top = cascades.top_cascade_airports(cascades.cascade_airport_counts(q4)).orderBy("rank").collect()
    assert [(r.rank, r.airport) for r in top] == [(1, "AAA"), (2, "BBB"), (3, "CCC")]


def test_broken_days(decoded):
    got = {(r.tail_num, r.day_of_month): (r.n_legs, r.first_break)
           for r in cascades.cascade_broken_days(decoded.withColumnRenamed("line_no", "flight_id")).collect()}
    assert got == {("N2", 23): (3, 3)}


def test_tie_keeps_first_arrival(spark):
    rows = spark.createDataFrame(
        [(1, "T", 2007, 1, 1, 900, "A", "B", -20), (2, "T", 2007, 1, 1, 900, "C", "D", -20),
         (3, "T", 2007, 1, 1, 1000, "B", "C", -30)],
        "flight_id long, tail_num string, year int, month int, day_of_month int, dep_time int, "
        "origin string, dest string, delay int")
    its = cascades.daily_itineraries(rows).collect()
    assert [(l.flight_id, l.origin) for l in its[0].legs] == [(1, "A"), (3, "B")]
    merged = cascades.merge_itineraries(
        cascades.daily_itineraries(rows.where("flight_id = 2")),
        cascades.daily_itineraries(rows.where("flight_id <> 2"))).collect()
    assert merged[0].legs == its[0].legs
