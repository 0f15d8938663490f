"""Joins of fact rows to registers.

Spark picks the join from the sizes it measures, and splits partitions that a frequent key makes
large. What it can't split are null keys, which match nothing but would all land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key that no register has starts with this character.
NO_KEY = "\u0000"
SPREAD = 4096


def left_join_text_key(rows: DataFrame, key: str, register: DataFrame, register_key: str,
                       spread_by: str) -> DataFrame:
    """Left join on a text key; rows without one are spread over the tasks by ``spread_by``."""
    number = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("string")
    return (rows.withColumn("_key", F.coalesce(F.col(key), F.concat(F.lit(NO_KEY), number)))
                .join(register, F.col("_key") == F.col(register_key), "left").drop("_key", register_key))
