"""Streaming decode of the flight-line feed into a typed table with a quarantine.

One query reads the feed as a stream, decodes each line once and appends every line to a
Parquet table partitioned by ``decoded``: typed fields for lines that decode, ``line_no`` and
``value`` for the quarantine. Downstream jobs stream from this table. The file sink's commit
log makes the table exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.decode import DECODED_COLUMNS, DECODED_FEED, with_decoded
from contrail.streaming.sources import folder_stream, run_available, table_stream


def decode_feed_stream(spark: SparkSession, data_dir: str, decoded_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Run the decode query over all feed lines available now."""
    lines = table_stream(spark, data_dir, "feed_lines", max_files_per_trigger)
    tagged = with_decoded(lines)
    rows = tagged.select(*DECODED_COLUMNS, "received_at",
                         F.when(~F.col("decoded"), F.col("value")).alias("value"), "decoded")
    query = (rows.writeStream.format("parquet").partitionBy("decoded")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .start(decoded_path))
    run_available(query)


def decoded_stream(spark: SparkSession, decoded_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded feed rows as a stream (quarantined lines left out), in no particular order."""
    rows = folder_stream(spark, decoded_path, DECODED_FEED, max_files_per_trigger)
    return rows.where(F.col("decoded")).drop("value", "decoded")


def quarantine_table(spark: SparkSession, decoded_path: str) -> DataFrame:
    """``(line_no, value)`` of the feed lines that did not decode."""
    return (spark.read.schema(DECODED_FEED).parquet(decoded_path)
            .where(~F.col("decoded")).select("line_no", "value"))
