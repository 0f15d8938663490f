"""Writes that keep tables current: year-partitioned flights and keyed merges (upserts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources import stored


def write_partitioned_by_year(flights: DataFrame, path: str, replace_years_only: bool = True) -> None:
    """Write flights as Parquet under ``year=<y>`` folders.

    With ``replace_years_only`` an overwrite replaces just the years present in ``flights``
    (dynamic partition overwrite); other years stay untouched. A reader filtering on year then
    lists and reads only those folders.

    Every task writes the years of its own rows, so the write is as parallel as the input; no
    shuffle funnels a year into one task.
    """
    mode = "dynamic" if replace_years_only else "static"
    (flights.write.mode("overwrite")
        .option("partitionOverwriteMode", mode).partitionBy("year").parquet(path))


def read_partitioned_by_year(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a year-partitioned table back with the declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def newest_per_key(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the highest ``order_col`` (max_by over a struct of all columns)."""
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (rows.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_w"))
                .select(*keys, "_w.*"))


def merge_newest(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str],
                 order_col: str, version: int | None = None) -> int:
    """Merge ``incoming`` into a stored table: per key the row with the highest ``order_col`` wins.

    Writes the merged result as a new version and returns its number. Merging rows that are
    already in the table changes nothing, in any order or batching.
    """
    current = stored.latest_version(spark, table)
    base = stored.read_stored(spark, table, incoming.schema, before=version)
    merged = newest_per_key(base.unionByName(incoming), keys, order_col).select(*incoming.columns)
    target = version if version is not None else (current or 0) + 1
    stored.write_version(merged, table, target)
    return target


def merge_replace(spark: SparkSession, table: str, updates: DataFrame, keys: list[str],
                  version: int) -> None:
    """Replace the stored rows of the updated keys and insert unseen keys; writes ``version``.

    The base is the newest version older than ``version``, so repeating a version after a
    failure gives the same result.
    """
    base = stored.read_stored(spark, table, updates.schema, before=version)
    kept = base.join(updates.select(*keys), keys, "left_anti")
    stored.write_version(kept.unionByName(updates), table, version)
