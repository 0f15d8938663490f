"""Stored tables kept as numbered versions of a Parquet folder.

Version ``n`` lives in ``<table>/v=<n>``. It counts once its commit record
``<table>/commits/version=<n>`` exists, which is written after the version's data; readers take
the highest committed version, so a half-written version is never read. A writer that names its
version (for example after a streaming batch id) can repeat a write after a failure and get the
same folder again, which keeps merges idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of the stored table, ascending."""
    try:
        commits = spark.read.parquet(f"{table.rstrip('/')}/commits").select("version").distinct()
        return sorted(int(r.version) for r in commits.collect())
    except AnalysisException:
        return []


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:012d}"


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    vs = [v for v in versions(spark, table) if before is None or v < before]
    return vs[-1] if vs else None


def read_stored(spark: SparkSession, table: str, schema, before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` if given); empty if none exists."""
    v = latest_version(spark, table, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, v))


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write version ``version`` of the table, then its commit record."""
    df.write.mode("overwrite").parquet(version_path(table, version))
    record = df.sparkSession.createDataFrame([(True,)], "committed boolean").coalesce(1)
    record.write.mode("overwrite").parquet(f"{table.rstrip('/')}/commits/version={version}")
