"""Remove boilerplate lines: lines that many distinct sites repeat.

Sketches count the distinct sites of every line in one aggregation. Where a sketch's estimate is
too close to the threshold to trust, sites are counted exactly. A text that many sites copied is no
boilerplate: its lines must also stand in as many texts that are not near duplicates of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shared import read, stored, text_key
from contrail.llm.simhash import near_duplicates

MIN_SITES = 5
MIN_CHARS = 20
# Sketch size as a power of two. HyperLogLog estimates are off by 1.04 / sqrt(2**LOG_SIZE) on
# average; lines within ERRORS times that of the threshold are counted exactly.
LOG_SIZE = 8
ERRORS = 4.0


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def document_lines(docs: DataFrame, site: str = "source", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(id, text_key, site, key)`` per line of ``min_chars`` characters or more."""
    return (docs.select(F.col("doc_id").alias("id"), text_key(F.col("text")).alias("text_key"),
                        F.col(site).cast("string").alias("site"),
                        F.explode(F.split("text", "\n")).alias("line"))
                .where(F.length("line") >= min_chars)
                .select("id", "text_key", "site", line_key(F.col("line")).alias("key")))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``key`` of each line found on ``min_sites`` distinct sites or more. A null site counts as none."""
    sketched = stored(lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_SIZE))).alias("sites"))
                           .where(F.col("sites") >= min_sites * (1 - ERRORS * 1.04 / 2 ** (LOG_SIZE / 2))), "line-sites")
    sure = F.col("sites") > min_sites * (1 + ERRORS * 1.04 / 2 ** (LOG_SIZE / 2))
    exact = (lines.join(sketched.where(~sure), "key", "left_semi").groupBy("key")
                  .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return sketched.where(sure).select("key").unionByName(exact.select("key"))


def boilerplate_lines(docs: DataFrame, lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``key`` of each spread line that as many groups of near duplicates have as it needs sites.

    ``lines`` are those of ``docs``. A text without near duplicates is a group of its own.
    """
    spread = stored(spread_lines(lines, min_sites), "spread-lines")
    groups = near_duplicates(docs).groupBy("text_key").agg(F.min("root").alias("root"))
    places = lines.where("site is not null").join(spread, "key", "left_semi").select("key", "text_key").distinct()
    return (places.join(groups, "text_key").groupBy("key").agg(F.count_distinct("root").alias("texts"))
                  .where(F.col("texts") >= min_sites).select("key"))


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc, lines_removed)`` per row of ``docs``: its columns as a struct, boilerplate cut from ``text``.

    Lines are compared without blanks around them; shorter ones than ``min_chars`` always stay. A
    document of boilerplate only is left with an empty text. Null and empty texts, null ids and
    repeated rows pass through.
    """
    lines = document_lines(docs, site, min_chars)
    found = stored(boilerplate_lines(docs, lines, min_sites), "boilerplate")
    cuts = (lines.join(found, "key", "left_semi").groupBy("id", "text_key")
                 .agg(F.collect_set("key").alias("cut")))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), text_key(F.col("text")).alias("_key"))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("text_key"))
    all_lines = F.split("doc.text", "\n")
    kept = F.filter(all_lines, lambda x: (F.length(x) < min_chars) | ~F.array_contains("cut", line_key(x)))
    cut_rows = rows.join(cuts, same, "left").withColumn("_kept", F.when(F.col("cut").isNotNull(), kept))
    changed = F.col("_kept").isNotNull()
    return cut_rows.select(F.when(changed, F.col("doc").withField("text", F.array_join("_kept", "\n"))).otherwise(F.col("doc")).alias("doc"),
                           F.when(changed, F.size(all_lines) - F.size("_kept")).otherwise(0).alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that five sources or more share."""
    return without_boilerplate(read(spark, data_dir, "documents")).select("doc.*", "lines_removed")
