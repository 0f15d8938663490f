"""Stored tables written per streaming batch: replaying a batch must not change the result."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators.storage import merge_replace
from contrail.sources import stored
from contrail.streaming.jobs import latest_per_key


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_merge_is_idempotent(spark, tmp_folder):
    table = f"{tmp_folder}/totals"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("b", 5), ("c", 1)], "k string, n long")
    merge_replace(spark, table, first, ["k"], version=0)
    merge_replace(spark, table, second, ["k"], version=1)
    once = rows(stored.read_stored(spark, table, first.schema))
    merge_replace(spark, table, second, ["k"], version=1)
    assert rows(stored.read_stored(spark, table, first.schema)) == once == [("a", 1), ("b", 5), ("c", 1)]


def test_change_log_keeps_newest_row(spark, tmp_folder):
    log = f"{tmp_folder}/log"
    batches = [[("d1", False, "x")], [("d1", True, "y"), ("d2", False, "z")], [("d2", True, "w")]]
    for i, batch in enumerate(batches):
        df = spark.createDataFrame(batch, "day string, is_chain boolean, result string")
        df.write.mode("overwrite").parquet(f"{log}/batch={i}")
    df = spark.createDataFrame(batches[1], "day string, is_chain boolean, result string")
    df.write.mode("overwrite").parquet(f"{log}/batch=1")
    got = rows(latest_per_key(spark, log, ["day"], df.schema).select("day", "is_chain", "result"))
    assert got == [("d1", True, "y"), ("d2", True, "w")]
    assert latest_per_key(spark, log, ["day"], df.schema).where(F.col("is_chain")).count() == 2
