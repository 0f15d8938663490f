"""Physical-plan checks: broadcast dimension joins, one fact scan for Q3, pushed filters and
pruned columns, and no Python evaluation in the batch aggregates."""

from __future__ import annotations

import contextlib
import io

import pytest

from contrail.plans import cascades, flights, text
from conftest import data_dir


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_enrichment_broadcasts_dimensions(spark, folder):
    p = plan(flights.enriched_flights(spark, folder))
    assert p.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in p


def test_q3_scans_flights_once(spark, folder):
    p = plan(flights.state_month_traffic(spark, folder))
    assert p.count("flights.parquet") == 1
    assert "Generate explode" in p


def test_known_times_prunes_and_pushes(spark, folder):
    p = plan(flights.avg_delay_by_weekday_known_times(spark, folder))
    assert "PushedFilters: [IsNotNull(actual_elapsed_time), IsNotNull(crs_elapsed_time)]" in p
    assert "ReadSchema: struct<day_of_week:int,actual_elapsed_time:int,crs_elapsed_time:int>" in p


@pytest.mark.parametrize("query", [flights.avg_delay_by_weekday, flights.state_month_traffic,
                                   cascades.cascading_delays, cascades.cascade_airport_report,
                                   text.top_words])
def test_no_python_evaluation(spark, folder, query):
    p = plan(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_top_k_limits_before_shuffle(spark, folder):
    p = plan(cascades.top_cascade_links(spark, folder))
    assert "WindowGroupLimit" in p
