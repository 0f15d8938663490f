"""Delay-risk model: trained without 2007, saved, and ranking 2007 flights better than chance."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.operators.model import CATEGORICAL, NUMERIC, fit_delay_risk, model_rows, score_delay_risk
from contrail.operators.quality import plane_year_lookup
from contrail.sources.tables import read_flights, read_planes
from conftest import data_dir

FORBIDDEN = {"arr_time", "dep_time", "actual_elapsed_time", "air_time", "arr_delay", "dep_delay",
             "taxi_in", "taxi_out", "cancelled", "diverted", "carrier_delay", "weather_delay",
             "nas_delay", "security_delay", "late_aircraft_delay"}


def auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().values
    labels = pd.Series(labels).values
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_model_quality_and_holdout(spark, tmp_folder, name):
    folder = data_dir(name)
    rows = model_rows(read_flights(spark, folder), plane_year_lookup(read_planes(spark, folder)), [2005, 2006]).cache()
    assert not FORBIDDEN & set(CATEGORICAL + NUMERIC)
    model = fit_delay_risk(rows.where(F.col("year") < 2007), [2005, 2006])
    model.write().overwrite().save(f"{tmp_folder}/model")
    assert os.path.isdir(f"{tmp_folder}/model/stages")
    scored = score_delay_risk(model, rows.where(F.col("year") == 2007)).toPandas()
    assert scored.probability.between(0, 1).all()
    assert auc(scored.label, scored.probability) >= 0.62


def test_calibration_table(spark):
    from contrail.plans.model import delay_risk_model_calibration

    folder = data_dir("sf0.001")
    table = delay_risk_model_calibration(spark, folder).collect()
    flights = read_flights(spark, folder).where(
        "year = 2007 and actual_elapsed_time is not null and crs_elapsed_time is not null")
    assert sum(r.flights for r in table) == flights.count()
    assert all(0 <= r.bucket <= 9 and r.bucket / 10 <= r.mean_probability <= (r.bucket + 1) / 10 for r in table)
    slower = flights.where("actual_elapsed_time > crs_elapsed_time").count()
    assert abs(sum(r.observed_share * r.flights for r in table) - slower) < 1e-6
