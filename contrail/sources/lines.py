"""Text-line sources and sinks, and readers for raw register files.

Lines are the feed's wire format: one flight per line, fields separated by commas. A folder of
text files can be read as a batch or as a stream; later steps accept any DataFrame with a
``value`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.sources.csv_files import null_marker, restored_texts


def read_flight_lines(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as ``(value)``; a stream when ``streaming``.

    The batch form adds ``seq``, a sortable arrival order: file path, then the byte offset of
    the file split, then an id that grows with the position inside the split. It is computed
    per task, without gathering lines into one partition; use it wherever arrival order breaks
    ties (for example as the ``order_col`` of the itinerary builders). Streams have no such
    order; give them a sequence column upstream when ties must be broken by arrival.
    """
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path)
    seq = F.struct(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("offset"),
                   F.monotonically_increasing_id().alias("position"))
    return spark.read.text(path).select(seq.alias("seq"), "value")


def write_lines(df: DataFrame, line: Column, path: str, single_file: bool = False) -> None:
    """Write one text line per row; ``single_file`` funnels the lines through one writer task.

    The single writer is a ``repartition(1)`` after the lines are built, so only the write itself
    is serial, not the stage that computes the lines.
    """
    lines = df.select(line.alias("value"))
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("overwrite").text(path)


def register_csv_table(spark: SparkSession, name: str, path: str, schema: StructType,
                       header: bool = False) -> DataFrame:
    """Register comma-separated files as a temporary table ``name`` and return it."""
    (spark.read.schema(schema).option("header", header).option("escape", '"').option("multiLine", True)
        .option("nullValue", null_marker()).csv(path).createOrReplaceTempView(name))
    return spark.table(name)


def read_dimension_csv(spark: SparkSession, path: str, columns: list[str], escaped: bool = True) -> DataFrame:
    """A headed register CSV (``NA`` for missing) reduced to ``columns``, all read as text.

    ``escaped`` says that line breaks in texts are written as they are in flight files.
    """
    raw = spark.read.option("header", True).option("nullValue", "NA").option("escape", '"').csv(path).select(*columns)
    return restored_texts(raw) if escaped else raw


def plane_year_lookup_from_text(spark: SparkSession, path: str, min_fields: int = 10) -> DataFrame:
    """Build-year text per tail from a raw register file: ``(tailnum, year)``.

    The header and lines with fewer than ``min_fields`` fields are skipped; among the remaining
    lines of a tail, the one with the highest line number (first field) wins. Fields are split on
    commas, as the register carries no quoted commas in these columns.
    """
    fields = F.split(F.col("value"), ",", -1)
    rows = (spark.read.text(path).select(fields.alias("f"))
            .where((F.size("f") >= min_fields) & F.get(F.col("f"), 0).rlike(r"^[0-9]+$"))
            .select(F.get(F.col("f"), 0).cast("long").alias("line_no"),
                    F.get(F.col("f"), 1).alias("tailnum"), F.get(F.col("f"), min_fields - 1).alias("year")))
    return rows.groupBy("tailnum").agg(F.max_by("year", "line_no").alias("year"))
