"""Delay-risk model: which flights run slower than scheduled, learned with Spark ML.

Only what is known before departure is used: weekday, scheduled hour, carrier, how busy both
airports are and the aircraft's age. Actual times, delays,
delay causes, cancellations and diversions never enter the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import both_elapsed_known, delay
from contrail.operators.joins import left_join_text_key

CATEGORICAL = ["unique_carrier", "day_of_week"]
NUMERIC = ["dep_hour", "plane_age", "origin_share", "dest_share"]


def airport_shares(flights: DataFrame, end: str) -> DataFrame:
    """``(_end, <end>_share)``: the share of flights that leave from or go to each airport."""
    total = flights.agg(F.count(F.lit(1)).alias("_all"))
    counts = flights.groupBy(F.col(end).alias("_end")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("_end", (F.col("_n") / total.scalar()).alias(f"{end}_share"))


def model_rows(flights: DataFrame, plane_years: DataFrame, train_years: list[int]) -> DataFrame:
    """Flights with both elapsed times, their label (delay > 0) and pre-departure features.

    How busy an airport is comes from the flights of the training years. Missing numbers take the
    mean of the column.
    """
    rows = flights.where(both_elapsed_known()).select(
        "flight_id", "year", (delay() > 0).cast("double").alias("label"), "tail_num", "origin", "dest",
        F.coalesce("unique_carrier", F.lit("?")).alias("unique_carrier"),
        F.col("day_of_week").cast("string").alias("day_of_week"),
        F.floor(F.col("crs_dep_time") / 100).cast("double").alias("dep_hour"))
    for end in ("origin", "dest"):
        shares = airport_shares(rows.where(F.col("year").isin(*train_years)), end)
        rows = left_join_text_key(rows, end, shares, "_end", "flight_id")
    build = F.when(F.col("year").rlike(r"^[0-9]+$"), F.col("year").try_cast("int"))
    years = plane_years.select(F.col("tailnum").alias("_tail"), F.when(build > 0, build).alias("_built"))
    rows = left_join_text_key(rows, "tail_num", years, "_tail", "flight_id")
    return rows.select("flight_id", "year", "label", *CATEGORICAL, "dep_hour",
                       (F.col("year") - F.col("_built")).cast("double").alias("plane_age"),
                       F.coalesce("origin_share", F.lit(0.0)).alias("origin_share"),
                       F.coalesce("dest_share", F.lit(0.0)).alias("dest_share"))


def delay_risk_pipeline(reg_param: float = 0.1) -> Pipeline:
    """Logistic regression on one-hot categories and numbers.

    Features and penalty are those that ranked the flights of 2006 best when trained on 2005.
    """
    index, hot = [f"{c}_index" for c in CATEGORICAL], [f"{c}_hot" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=hot, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=NUMERIC),
        VectorAssembler(inputCols=[*hot, *NUMERIC], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=reg_param)])


def fit_delay_risk(rows: DataFrame, train_years: list[int]) -> PipelineModel:
    return delay_risk_pipeline().fit(rows.where(F.col("year").isin(*train_years)))


def score_delay_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(flight_id, label, probability)``."""
    return model.transform(rows).select("flight_id", "label", vector_to_array("probability")[1].alias("probability"))
