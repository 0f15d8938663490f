"""Delay-risk job: learn from 2005-2006, score every 2007 flight, save the fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.model import fit_delay_risk, model_rows, score_delay_risk
from contrail.operators.quality import plane_year_lookup
from contrail.session import fresh_folder
from contrail.sources.tables import read_flights, read_planes

TRAIN_YEARS = [2005, 2006]
SCORE_YEAR = 2007


def scored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(flight_id, label, probability)`` of every 2007 flight; the fitted model is saved."""
    rows = model_rows(read_flights(spark, data_dir), plane_year_lookup(read_planes(spark, data_dir)),
                      TRAIN_YEARS).checkpoint()
    model = fit_delay_risk(rows, TRAIN_YEARS)
    model.write().overwrite().save(fresh_folder(spark, "delay-risk-model"))
    return score_delay_risk(model, rows.where(F.col("year") == SCORE_YEAR))


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each 2007 flight runs slower than scheduled."""
    return scored_flights(spark, data_dir).select("flight_id", "probability")


def delay_risk_model_calibration(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Reliability table of the 2007 scores: per probability bucket, the flights in it, their
    mean predicted probability and the share that actually ran slower than scheduled."""
    bucket = F.least(F.floor(F.col("probability") * buckets), F.lit(buckets - 1)).cast("int")
    return (scored_flights(spark, data_dir).groupBy(bucket.alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("flights"), F.avg("probability").alias("mean_probability"),
                       F.avg("label").alias("observed_share"))
                  .orderBy("bucket"))
