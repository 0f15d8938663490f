"""Stored itineraries and the revised cascade report: load by load gives what one load of everything gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.operators.cascades import daily_itineraries
from contrail.operators.itinerary_store import add_load, add_revisions, current_report, revisions, stored_itineraries
from contrail.plans import cascades
from contrail.plans.flights import load_enriched
from oracle import duck, rows_of_spark, rows_of_sql


def test_a_load_writes_only_its_days(spark, tmp_folder):
    flights, store = load_enriched(spark, data_dir("sf0.001")), f"{tmp_folder}/store"
    late = F.col("flight_id") % 40 == 0
    add_load(spark, store, 0, flights.where(~late))
    for _ in range(2):  # a load that is taken again changes nothing
        add_load(spark, store, 1, flights.where(late))
        assert rows_of_spark(stored_itineraries(spark, store)) == rows_of_spark(daily_itineraries(flights))
    written = spark.read.parquet(f"{store}/load=1").count()
    assert written == daily_itineraries(flights.where(late)).count() < daily_itineraries(flights).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revisions_match_sql(spark, folder):
    got = rows_of_spark(cascades.cascade_revisions(spark, data_dir(folder)))
    assert got and got == rows_of_sql(duck(data_dir(folder)), cascades.CASCADE_REVISIONS_SQL)


def test_revisions_in_several_calls_end_at_the_report(spark, tmp_folder):
    folder = data_dir("sf0.01")
    legs = cascades.delivered_legs(spark, folder)
    cuts = ["0001-01-01", "2005-09-03", "2006-11-20", "9999-01-01"]
    for load, (first, end) in enumerate(zip(cuts, cuts[1:])):
        add_revisions(spark, tmp_folder, load, legs.where((F.col("load_date") >= first) & (F.col("load_date") < end)))
    got = revisions(spark, tmp_folder)
    assert rows_of_spark(got) == rows_of_spark(cascades.cascade_revisions(spark, folder))
    report = rows_of_spark(cascades.cascading_delays(spark, folder))
    assert rows_of_spark(current_report(spark, tmp_folder)) == report
    newest = got.groupBy("tail_num", "year", "month", "day_of_month").agg(F.max_by(F.struct("change", "n_legs", "result"), "load_date").alias("r"))
    assert rows_of_spark(newest.where("r.change <> 'withdrawn'").select("tail_num", "year", "month", "day_of_month", "r.n_legs", "r.result")) == report


def test_cascades_appear_change_and_are_withdrawn(spark, tmp_folder):
    """Made-up legs of one aircraft on one day, delivered over four dates."""
    day = ("N1", 2005, 1, 3)
    legs = [(*day, 1, 900, "AAA", "BBB", -20, "2005-01-03"), (*day, 2, 1000, "BBB", "CCC", -20, "2005-01-03"),
            (*day, 3, 1100, "CCC", "DDD", -20, "2005-01-04"), (*day, 4, 950, "XXX", "YYY", -20, "2005-01-05"),
            (*day, 0, 950, "BBB", "BBB", -30, "2005-01-06")]
    schema = "tail_num string, year int, month int, day_of_month int, flight_id long, dep_time int, origin string, dest string, delay int, load_date string"
    table = spark.createDataFrame(legs, schema).withColumn("load_date", F.col("load_date").cast("date"))
    add_revisions(spark, tmp_folder, 0, table)
    got = [(str(r.load_date), r.change, r.n_legs) for r in revisions(spark, tmp_folder).orderBy("load_date").collect()]
    assert got == [("2005-01-03", "new", 2), ("2005-01-04", "changed", 3), ("2005-01-05", "withdrawn", None), ("2005-01-06", "new", 4)]
    add_revisions(spark, f"{tmp_folder}/none", 0, table.limit(0))
    assert revisions(spark, f"{tmp_folder}/none").count() == 0 == current_report(spark, f"{tmp_folder}/none").count()
