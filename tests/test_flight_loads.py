"""Flight deliveries taken in day by day, missed connections and delay effects."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.operators.connections import missed_connections
from contrail.operators.delay_effects import FACTORS, delay_effects, with_factors
from contrail.operators.flight_loads import load_report, rejected_flights, stored_flights, take_loads
from contrail.operators.quality import content_columns, dedupe_flights, plane_year_lookup, quarantine_reasons
from contrail.plans import flights as plans
from contrail.plans import records
from contrail.sources.tables import read_flights, read_planes
from oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_taken_one_after_the_other(spark, tmp_folder, folder):
    flights, store = read_flights(spark, data_dir(folder)), f"{tmp_folder}/store"
    cuts = ["0001-01-01", "2005-09-03", "2006-11-20", "9999-01-01"]
    loads = [flights.where((F.to_date("received_at") >= a) & (F.to_date("received_at") < b)) for a, b in zip(cuts, cuts[1:])]
    for load in loads:
        take_loads(spark, store, load)
    report = rows_of_spark(load_report(spark, store))
    assert report == rows_of_spark(records.daily_flight_loads(spark, data_dir(folder)))
    stored = rows_of_spark(stored_flights(spark, store))
    for load in (loads[1], flights, flights.limit(0)):
        take_loads(spark, store, load)
    assert rows_of_spark(load_report(spark, store)) == report
    assert rows_of_spark(stored_flights(spark, store)) == stored
    assert stored_flights(spark, store).select(*content_columns(flights)).distinct().count() == len(stored)
    reasons = rejected_flights(spark, store).select("flight_id", F.explode("reasons"))
    assert rows_of_spark(reasons) == rows_of_spark(quarantine_reasons(flights))


def test_a_load_that_failed_half_way_is_completed(spark, tmp_folder):
    flights = read_flights(spark, data_dir("odd"))
    take_loads(spark, f"{tmp_folder}/whole", flights)
    whole = spark.read.parquet(f"{tmp_folder}/whole")
    whole.where("flight_id % 3 = 0").write.partitionBy("outcome", "year").parquet(f"{tmp_folder}/part")
    take_loads(spark, f"{tmp_folder}/part", flights)
    assert rows_of_spark(load_report(spark, f"{tmp_folder}/part")) == rows_of_spark(load_report(spark, f"{tmp_folder}/whole"))


def test_connections_at_their_limits(spark):
    """Made-up flights into HUB, due in at 23:50 and 0:10 of the next day, and out of it."""
    rows = [("C", 31, "AAA", "HUB", 2200, 2350, 0, 45), ("C", 31, "BBB", "HUB", 2200, 10, 0, 0),
            ("C", 32, "CCC", "HUB", 2200, 2350, 0, 0), ("D", 31, "AAA", "HUB", 2200, 2350, 0, None)]
    out = [("C", 1, "HUB", "DDD", 20, 100, 0, 0), ("C", 1, "HUB", "AAA", 40, 100, 0, 0), ("C", 1, "HUB", "DDD", 350, 500, 0, 0),
           ("C", 1, "HUB", "DDD", 411, 500, 0, 0), ("C", 1, "HUB", "EEE", 100, 200, None, 0), ("D", 1, "HUB", "EEE", 100, 200, 0, 0)]
    table = spark.createDataFrame([(2005, 12, *r) for r in rows] + [(2006, 1, *r) for r in out],
                                  "year int, month int, unique_carrier string, day_of_month int, origin string, dest string, "
                                  "crs_dep_time int, crs_arr_time int, dep_delay int, arr_delay int")
    # From AAA: out at 0:20 (missed, as it came in at 0:35) and 3:50. From BBB: out at 0:40 and 3:50.
    assert [tuple(r) for r in missed_connections(table).collect()] == [("HUB", "C", 4, 1, 0.25)]
    assert missed_connections(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_match_a_plain_least_squares_fit(spark, folder):
    path = data_dir(folder)
    flights, years = dedupe_flights(read_flights(spark, path)), plane_year_lookup(read_planes(spark, path))
    rows = with_factors(flights, years).toPandas()
    levels = sorted({(f, str(v)) for f in FACTORS for v in rows[f]})
    table = np.array([[1.0] + [float(str(r[f]) == v) for f, v in levels] for r in rows.to_dict("records")])
    penalty = np.eye(len(levels) + 1)[1:]
    found = np.linalg.lstsq(np.vstack([table, penalty]), np.concatenate([rows["delay"], np.zeros(len(levels))]), rcond=None)[0]
    expected = [("base", "all", len(rows), found[0])] + [(*v, int(n), e) for v, n, e in zip(levels, table[:, 1:].sum(axis=0), found[1:])]
    got = plans.delay_effects(spark, path)
    assert_same(sorted(map(tuple, got.collect())), sorted(expected))
    assert all(abs(r.total) < 1e-6 for r in got.where("factor <> 'base'").groupBy("factor").agg(F.sum("effect").alias("total")).collect())
    assert delay_effects(flights.limit(0), years).count() == 0
