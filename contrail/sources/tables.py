"""Readers for the Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def read_planes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "planes")


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quotes")
