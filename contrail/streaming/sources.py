"""Streaming sources: tables read as file streams, and the end-of-input control stream."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from contrail.sources.schemas import TABLES

# Event time of the end-of-input signal: later than any real record.
END_OF_INPUT_TIME = datetime.datetime(9999, 12, 30, tzinfo=datetime.timezone.utc)

MARKER = "end_of_input"

# Files per micro-batch unless a job asks otherwise: a large backlog is then processed, and
# checkpointed, in bounded steps instead of one batch.
DEFAULT_FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a data folder read as a file stream (the table may be a file or a folder of any depth)."""
    reader = (spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER))
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def backlog_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a file stream that takes all files landed since its last run as one micro-batch.

    For jobs that depend on the order of rows: files are read by modification time, and those of a
    parallel write don't finish in the order of their rows.
    """
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", True)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def folder_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    return reader.parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream's batches have written below ``path``; no rows if none has written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def control_schema(event_col: str) -> StructType:
    return StructType([StructField(event_col, TABLES["feed_lines"]["received_at"].dataType),
                       StructField(MARKER, BooleanType())])


def create_control(spark: SparkSession, control_dir: str, event_col: str) -> None:
    """An empty control folder, unless it exists already; the end-of-input signal is appended later."""
    spark.createDataFrame([], control_schema(event_col)).write.mode("ignore").parquet(control_dir)


def control_stream(spark: SparkSession, control_dir: str, event_col: str) -> DataFrame:
    """Control rows, one file per micro-batch so the two end-of-input rows land in two batches."""
    return (spark.readStream.schema(control_schema(event_col)).option("maxFilesPerTrigger", 1)
            .parquet(control_dir))


def with_control(data: DataFrame, spark: SparkSession, control_dir: str, event_col: str) -> DataFrame:
    """``data`` plus the control rows; data rows get ``end_of_input = false``."""
    marked = data.withColumn(MARKER, F.lit(False))
    return marked.unionByName(control_stream(spark, control_dir, event_col), allowMissingColumns=True)


def signal_end_of_input(spark: SparkSession, control_dir: str, event_col: str) -> None:
    """Append the end-of-input signal: two rows at a far-future event time, in two files.

    The first moves the watermark past every real window; the second gives the query another
    batch, in which Spark evicts and emits the windows the new watermark has closed. Both rows
    are filtered out before any aggregation. After the signal the stream accepts no new
    event-time data, so it is sent once, when the input is complete.
    """
    schema = control_schema(event_col)
    for _ in range(2):
        spark.createDataFrame([(END_OF_INPUT_TIME, True)], schema).coalesce(1).write.mode("append").parquet(control_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
