"""Text-line sources and sinks, CSV-registered tables and raw register files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from contrail.operators.cascades import daily_itineraries
from contrail.operators.decode import with_decoded
from contrail.sources.lines import (plane_year_lookup_from_text, read_dimension_csv, read_flight_lines,
                                    register_csv_table, write_lines)
from contrail.sources.schemas import QUOTES_CSV


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_lines_keep_arrival_order(spark, tmp_folder):
    # Two made-up feed files; the second re-sends a leg with the same departure time.
    write(f"{tmp_folder}/feed/a.txt", "2007,1,2,2,900.0,N7,80.0,100.0,AAA,BBB,1990,CA,TX\n"
                                      "2007,1,2,2,1200.0,N7,70.0,100.0,BBB,CCC,1990,TX,NY\n")
    write(f"{tmp_folder}/feed/b.txt", "2007,1,2,2,900.0,N7,80.0,100.0,XXX,BBB,1990,CA,TX\n")
    lines = read_flight_lines(spark, f"{tmp_folder}/feed")
    decoded = with_decoded(lines).where("decoded").withColumn(
        "delay", F.col("actual_elapsed_time") - F.col("crs_elapsed_time"))
    legs = daily_itineraries(decoded, order_col="seq").first().legs
    assert [(leg.dep_time, leg.origin) for leg in legs] == [(900, "AAA"), (1200, "BBB")]


def test_line_stream_and_single_file_sink(spark, tmp_folder):
    write(f"{tmp_folder}/in/a.txt", "x\ny\n")
    stream = read_flight_lines(spark, f"{tmp_folder}/in", streaming=True)
    assert stream.isStreaming
    df = spark.createDataFrame([(i,) for i in range(50)], "n int").repartition(5)
    write_lines(df, F.format_string("%d", "n"), f"{tmp_folder}/out", single_file=True)
    parts = [f for f in os.listdir(f"{tmp_folder}/out") if f.startswith("part-")]
    assert len(parts) == 1
    assert sorted(int(r.value) for r in spark.read.text(f"{tmp_folder}/out").collect()) == list(range(50))


def test_registered_csv_table(spark, tmp_folder):
    write(f"{tmp_folder}/q/quotes.csv", 'Ann,"Hello, world"\nBob,\n')
    table = register_csv_table(spark, "quotes_csv_test", f"{tmp_folder}/q", QUOTES_CSV)
    assert sorted(tuple(r) for r in spark.table("quotes_csv_test").collect()) == [("Ann", "Hello, world"), ("Bob", None)]
    assert table.count() == 2


def test_dimension_csv_and_raw_register(spark, tmp_folder):
    write(f"{tmp_folder}/airports.csv", "iata,airport,state\nAAA,One,CA\nBBB,Two,NA\n")
    got = sorted(tuple(r) for r in read_dimension_csv(spark, f"{tmp_folder}/airports.csv", ["iata", "state"]).collect())
    assert got == [("AAA", "CA"), ("BBB", None)]
    write(f"{tmp_folder}/planes.csv",
          "line_no,tailnum,type,manufacturer,issue_date,model,status,aircraft_type,engine_type,year\n"
          "1,N0\n2,N1,,,,,,,,1985\n3,N1,,,,,,,,1986\n4,N3,,,,,,,,None\n")
    lookup = sorted(tuple(r) for r in plane_year_lookup_from_text(spark, f"{tmp_folder}/planes.csv").collect())
    assert lookup == [("N1", "1986"), ("N3", "None")]
