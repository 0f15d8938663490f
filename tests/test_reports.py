"""Queries whose output is a report or a stream without a fixed shape, checked against the
queries they are built from."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import cascades, flights, streams
from conftest import data_dir


def test_traffic_pivot_cells_match_heatmap(spark):
    folder = data_dir("odd")
    heat = {(r.year_month, r.state): r.share_of_peak for r in flights.traffic_heatmap_report(spark, folder).collect()}
    pivot = flights.traffic_pivot(spark, folder)
    states = pivot.columns[1:]
    assert pivot.columns[0] == "year_month" and states == sorted({s for _, s in heat})
    rows = pivot.collect()
    assert [r.year_month for r in rows] == sorted({m for m, _ in heat})
    for r in rows:
        for s in states:
            assert r[s] == heat.get((r.year_month, s))


def test_nightly_reports_match_queries(spark):
    folder = data_dir("sf0.001")
    got = {r.table: r.rows for r in flights.all_flight_reports(spark, folder).collect()}
    singles = {
        "enriched_flights": flights.enriched_flights, "avg_delay_by_weekday": flights.avg_delay_by_weekday,
        "avg_delay_by_plane_age": flights.avg_delay_by_plane_age,
        "state_month_traffic": flights.state_month_traffic, "cascading_delays": cascades.cascading_delays,
        "weekday_delay_report": flights.weekday_delay_report,
        "traffic_heatmap_report": flights.traffic_heatmap_report,
        "cascade_airport_report": cascades.cascade_airport_report,
        "top_cascade_links": cascades.top_cascade_links,
    }
    assert got == {name: fn(spark, folder).count() for name, fn in singles.items()}


def test_wall_clock_streams_add_up_to_totals(spark):
    folder = data_dir("sf0.001")
    partials = streams.ingestion_time_delay_stream(spark, folder)
    weekday = {int(r.key): (r.delay_sum, r.flights) for r in
               partials.where("grouping = 'day_of_week'").groupBy("key")
               .agg(F.sum("delay_sum").alias("delay_sum"), F.sum("flights").alias("flights")).collect()}
    want = {r.day_of_week: (r.delay_sum, r.flights) for r in streams.best_day_of_week_job(spark, folder).collect()}
    assert weekday == want
    traffic = {(r.year, r.month, r.state): r.flights for r in
               streams.ingestion_time_state_traffic_stream(spark, folder).groupBy("year", "month", "state")
               .agg(F.sum("flights").alias("flights")).collect()}
    assert traffic == {(r.year, r.month, r.state): r.flights
                       for r in streams.state_traffic_job(spark, folder).collect()}
    chains = {(r.tail_num, r.year, r.month, r.day_of_month, r.result)
              for r in streams.ingestion_time_cascades_stream(spark, folder).collect()}
    # One input file arrives in one micro-batch, so every aircraft-day falls in one window.
    assert chains == {tuple(r) for r in streams.cascading_delays_job(spark, folder).collect()}
