"""Round trips through fresh folders: quotes CSV, yearly flight CSV, the ragged register,
partitioned Parquet and stored-table merges."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from contrail.operators.quality import plane_year_lookup
from contrail.operators.storage import merge_newest, read_partitioned_by_year, write_partitioned_by_year
from contrail.sources import stored
from contrail.sources.csv_files import (read_flights_csv, read_plane_register, read_quotes_csv,
                                        write_flights_csv_by_year, write_plane_register, write_quotes_csv)
from contrail.sources.schemas import FLIGHT_QUERY_COLUMNS, FLIGHTS, PLANES
from contrail.sources.tables import read_flights, read_planes, read_quotes
from conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_quotes_csv_round_trip(spark, tmp_folder):
    # made-up quotes with separators, quotes, line breaks, blanks, empty and null values
    odd = [("a,b", 'x "q" y'), (None, ""), ("", None), (" lead", "trail \t"),
           ("nl", "line1\nline2\r\nline3\r"), ("uni", "é 中　x"), ("dup", "same"), ("dup", "same")]
    df = spark.createDataFrame(odd, "author string, quote string")
    write_quotes_csv(df, f"{tmp_folder}/q")
    assert rows(read_quotes_csv(spark, f"{tmp_folder}/q")) == rows(df)


def test_quotes_table_round_trip(spark, tmp_folder):
    quotes = read_quotes(spark, data_dir("odd")).select("author", "quote")
    write_quotes_csv(quotes, f"{tmp_folder}/q")
    assert rows(read_quotes_csv(spark, f"{tmp_folder}/q")) == rows(quotes)


def test_flight_csv_by_name(spark, tmp_folder):
    flights = read_flights(spark, data_dir("odd"))
    cols = ["flight_id"] + FLIGHT_QUERY_COLUMNS
    shuffled = list(reversed(flights.columns))
    write_flights_csv_by_year(flights, f"{tmp_folder}/csv", columns=shuffled)
    years = sorted(os.listdir(f"{tmp_folder}/csv"))
    assert [y for y in years if y.startswith("_year=")] == ["_year=2005", "_year=2006", "_year=2007"]
    for y in years:
        if y.startswith("_year="):
            assert len([f for f in os.listdir(f"{tmp_folder}/csv/{y}") if f.endswith(".csv")]) == 1
    back = read_flights_csv(spark, f"{tmp_folder}/csv", cols)
    expected = flights.select(*[F.when(F.col(c).cast("string") == "NA", None).otherwise(F.col(c)).alias(c)
                                if dict(flights.dtypes)[c] == "string" else F.col(c) for c in cols])
    assert rows(back) == rows(expected)


def test_yearly_files_are_written_without_sorting(spark, tmp_folder, monkeypatch):
    setting, seen, csv = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.csv
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, *args: seen.append(int(spark.conf.get(setting))) or csv(self, *args))
    write_flights_csv_by_year(read_flights(spark, data_dir("odd")), f"{tmp_folder}/csv")
    # Three years at most may share a task.
    assert len(seen) == 1 and seen[0] >= 3
    assert spark.conf.get(setting) == before


def test_yearly_files_are_dealt_to_few_tasks(spark, tmp_folder, monkeypatch):
    """However many partitions shuffles have, rows on their way to a year's file needn't be held and sorted."""
    setting, plans, csv = "spark.sql.shuffle.partitions", [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, *args: plans.append(
        self._df._jdf.queryExecution().executedPlan().toString()) or csv(self, *args))
    before = spark.conf.get(setting)
    spark.conf.set(setting, 1000)
    try:
        write_flights_csv_by_year(read_flights(spark, data_dir("odd")), f"{tmp_folder}/csv")
    finally:
        spark.conf.set(setting, before)
    assert 0 < max(int(n) for n in re.findall(r"hashpartitioning\(_year#\d+, (\d+)\)", plans[0])) <= 200


def test_ragged_register(spark, tmp_folder):
    path = f"{tmp_folder}/planes.csv"
    with open(path, "w") as fh:
        fh.write("line_no,tailnum,type,manufacturer,issue_date,model,status,aircraft_type,engine_type,year\n"
                 "1,N0\n2,N1,,,,,,,,1985\n3,N1,,,,,,,,1986\n4,N3,,,,,,,,None\n")
    reg = read_plane_register(spark, path)
    got = rows(reg.select("line_no", "tailnum", "year"))
    assert got == [(1, "N0", None), (2, "N1", "1985"), (3, "N1", "1986"), (4, "N3", "None")]
    assert rows(plane_year_lookup(reg)) == [("N1", "1986"), ("N3", "None")]


def test_register_write_read(spark, tmp_folder):
    planes = read_planes(spark, data_dir("odd"))
    write_plane_register(planes, f"{tmp_folder}/reg", files=3)
    back = read_plane_register(spark, f"{tmp_folder}/reg")
    assert rows(back.select("line_no", "tailnum", "year")) == rows(planes.select("line_no", "tailnum", "year"))


def test_partitioned_by_year_overwrites_one_year(spark, tmp_folder):
    flights = read_flights(spark, data_dir("sf0.001"))
    out = f"{tmp_folder}/fy"
    write_partitioned_by_year(flights, out)
    back = read_partitioned_by_year(spark, out, flights.schema)
    assert rows(back) == rows(flights)
    write_partitioned_by_year(flights.where("year = 2006").limit(5), out)
    counts = {r.year: r["count"] for r in spark.read.parquet(out).groupBy("year").count().collect()}
    full = {r.year: r["count"] for r in flights.groupBy("year").count().collect()}
    assert counts[2006] == 5 and counts[2005] == full[2005] and counts[2007] == full[2007]


def test_merge_newest_idempotent(spark, tmp_folder):
    planes = read_planes(spark, data_dir("odd")).where("year is not null").select(
        "tailnum", "line_no", "manufacturer", "model", "engine_type", "year")
    table = f"{tmp_folder}/dim"
    merge_newest(spark, table, planes.where("line_no % 2 = 0"), ["tailnum"], "line_no")
    merge_newest(spark, table, planes.where("line_no % 2 = 1"), ["tailnum"], "line_no")
    once = rows(stored.read_stored(spark, table, planes.schema))
    merge_newest(spark, table, planes, ["tailnum"], "line_no")
    assert rows(stored.read_stored(spark, table, planes.schema)) == once
    expected = planes.groupBy("tailnum").agg(F.max("line_no").alias("line_no")).join(planes, ["tailnum", "line_no"])
    assert once == rows(expected.select(*planes.columns))


def test_texts_with_line_breaks_in_flight_and_register_files(spark, tmp_folder):
    """Made-up tail numbers with line breaks, backslashes, quotes, commas and blanks come back unchanged."""
    odd = ["N1\nN2", "N\r3", "N\r\n4", "N\\n5", "N\\", "\\s", 'N"6,', " N7 ", "\n"]
    flights = read_flights(spark, data_dir("sf0.001")).take(len(odd))
    table = spark.createDataFrame([r.asDict() | {"tail_num": t} for r, t in zip(flights, odd)], FLIGHTS)
    write_flights_csv_by_year(table, f"{tmp_folder}/flights")
    got = read_flights_csv(spark, f"{tmp_folder}/flights", ["flight_id", "tail_num", "dep_time"])
    assert rows(got) == rows(table.select("flight_id", "tail_num", "dep_time"))
    planes = spark.createDataFrame([(i, t, *[t] * 7, "1999" if i % 2 else None) for i, t in enumerate(odd)], PLANES)
    write_plane_register(planes, f"{tmp_folder}/planes")
    got = read_plane_register(spark, f"{tmp_folder}/planes").select("line_no", "tailnum", "year")
    assert sorted((r.line_no, r.tailnum, r.year) for r in got.collect()) == [(i, t, "1999" if i % 2 else None) for i, t in enumerate(odd)]
