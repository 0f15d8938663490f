"""What several training-data operators share: words, row keys, stored tables, running totals.

A word is a run of characters other than space and the controls tab to carriage return. Rows are
told apart by ``(doc_id, text)``: ids may be null or repeated, so decisions about a document are
keyed by its id together with a 64-bit hash of its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import fresh_folder
from contrail.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Cuts the lineage: later steps read the files, whichever executors have been lost meanwhile.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def value_filter(rows: DataFrame, column: str, bits: int) -> bytes:
    """A filter of ``bits`` bits, a power of two, for the longs in ``column``.

    Bit ``v % bits`` is set for every value ``v``. What the filter excludes is not in the column; the
    more values there are, the less it excludes. Its size doesn't depend on them.
    """
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    parts = (rows.groupBy(F.bitmap_bucket_number(place).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = bytearray(bits // 8)
    for row in parts:
        out[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = row.bits
    return bytes(out)


def running_total(rows: DataFrame, group: list[str], shard: str, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``shard`` and then ``order``. Only the rows of one shard meet in one task;
    the totals of whole shards, one row each, give every shard its starting value. So a group may
    hold most of the table, as long as the shards divide it well. Group columns may be null.
    """
    keys = [*group, shard]
    rows = rows.withColumn("_value", value)
    per_group = Window.partitionBy(*group).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
                  .select(*[F.col(k).alias(f"_{k}") for k in keys],
                          F.coalesce(F.sum("_sum").over(per_group), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (inner.join(starts, same)
                 .withColumn(name, F.col("_start") + F.col("_inner"))
                 .drop(*[f"_{k}" for k in keys], "_start", "_inner", "_value"))


def rows_of(docs: DataFrame, decisions: DataFrame, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One input row per row of ``decisions (id, text_key, ...)``, with the columns of ``docs``.

    ``pick`` gets the joined rows, the document as the struct ``doc`` beside the decision's
    columns, and may filter them or change ``doc``. Of rows that agree in id and text one is
    used. The struct keeps any column names of ``docs`` apart from the decision's.
    """
    whole = docs.select(F.struct("*").alias("doc"),
                        F.col("doc_id").alias("_id"), text_key(F.col("text")).alias("_key"))
    joined = whole.join(decisions, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("text_key")))
    one = Window.partitionBy("_id", "_key").orderBy(F.xxhash64("doc"))
    first = joined.withColumn("_row", F.row_number().over(one)).where("_row = 1")
    return pick(first).select("doc.*")
