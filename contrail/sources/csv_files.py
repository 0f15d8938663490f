"""CSV and text-line readers and writers.

* Quotes: headerless ``(author, quote)`` CSV that round-trips any text (commas, quotes, line
  breaks, surrounding blanks, empty versus null).
* Flight CSV: yearly files with a header and ``NA`` for missing values, read by column name.
* Aircraft register: a headed CSV whose short lines end early.

Flight and register files have one record per line, so that Spark can split them among tasks. Line
breaks inside a text, and backslashes, are written as a backslash and a letter. Readers undo this;
for files of other origin, in which a backslash is just that, pass ``escaped=False``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from contrail.functions.text import on_one_line, with_line_breaks
from contrail.sources.schemas import FLIGHTS, PLANES, QUOTES_CSV

# Yearly files that a task writes at once; with more years than that, it sorts the rest.
YEARS_PER_TASK = 100
# Tasks that years are dealt to. A shuffle to over 200 holds and sorts the rows that a task sends.
YEAR_TASKS = 200


def one_line_texts(df: DataFrame) -> DataFrame:
    """``df`` with every text column written on one line."""
    return df.select(*[on_one_line(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in df.schema])


def restored_texts(df: DataFrame) -> DataFrame:
    """``df`` with every text column as it was before ``one_line_texts``."""
    return df.select(*[with_line_breaks(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in df.schema])


def null_marker() -> str:
    """A text that reads as null. It is made anew for every read, so no stored text equals it.

    A null is written as an unquoted empty field and an empty string as "". With the default
    marker, the empty string, both would read as null.
    """
    return f"null-{uuid.uuid4().hex}"


def write_quotes_csv(quotes: DataFrame, path: str) -> None:
    """Write ``(author, quote)`` as headerless CSV; text is kept byte for byte."""
    (quotes.select("author", "quote").write.mode("overwrite")
        .option("header", False).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_quotes_csv(spark: SparkSession, path: str, schema: StructType = QUOTES_CSV) -> DataFrame:
    """Read headerless quote CSV with a declared schema; quoted line breaks are supported.

    Because of those, a file is read by one task: keep large collections in many files.
    """
    return (spark.read.schema(schema).option("header", False).option("escape", '"')
            .option("multiLine", True).option("nullValue", null_marker()).csv(path))


@contextmanager
def files_open_side_by_side(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task that writes folders by value keep up to ``files`` files open, so it needn't sort its rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_flights_csv_by_year(flights: DataFrame, path: str, files_per_year: int = 1,
                              columns: list[str] | None = None) -> None:
    """Write flights as headed CSV under one folder per year, nulls as ``NA``.

    ``columns`` sets the column order in the files (default: the table's order). Each year gets
    ``files_per_year`` files; raise it for large years so no single task writes a whole year.
    Rows are written as they come, so a task's memory doesn't depend on the size of its years.
    """
    cols = columns or flights.columns
    df = one_line_texts(flights.select(*cols)).withColumn("_year", F.col("year"))
    if files_per_year <= 1:
        df = df.repartition(YEAR_TASKS, "_year")
    else:
        df = df.repartition(F.col("_year"), (F.rand(7) * files_per_year).cast("int"))
    with files_open_side_by_side(flights.sparkSession, YEARS_PER_TASK):
        (df.write.mode("overwrite").partitionBy("_year")
           .option("header", True).option("nullValue", "NA").option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))


def read_flights_csv(spark: SparkSession, path: str, columns: list[str],
                     schema: StructType = FLIGHTS, escaped: bool = True) -> DataFrame:
    """Read headed flight CSV files, selecting ``columns`` by header name with declared types.

    Every field is read as text under its header name, so the position of a column in the
    files does not matter; ``NA`` reads as null. All files of one read share one header layout.
    """
    raw = (spark.read.option("header", True).option("nullValue", "NA").option("escape", '"')
           .option("multiLine", False).csv(path))
    types = {f.name: f.dataType for f in schema.fields}
    rows = raw.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])
    return restored_texts(rows) if escaped else rows


def _csv_field(c: Column) -> Column:
    """A text field quoted for CSV ("" doubled); null stays an empty unquoted field."""
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(c.cast("string"), F.lit('"'), F.lit('""')), F.lit('"')))


def register_lines(planes: DataFrame) -> DataFrame:
    """Register rows as CSV lines; a row without a year becomes a short ``line_no,tailnum`` line."""
    planes = one_line_texts(planes)
    full = F.concat_ws(",", F.col("line_no").cast("string"),
                       *[_csv_field(F.col(c)) for c in PLANES.names[1:]])
    short = F.concat_ws(",", F.col("line_no").cast("string"), _csv_field(F.col("tailnum")))
    return planes.select("line_no", F.when(F.col("year").isNull(), short).otherwise(full).alias("value"))


def write_plane_register(planes: DataFrame, path: str, files: int = 1) -> None:
    """Write the register as headed CSV text in line_no order; every file starts with the header.

    Lines are range-partitioned on line_no into ``files`` sorted files, and each task puts the
    header in front of its own lines.
    """
    header = ",".join(PLANES.names)

    def with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for pdf in batches:
            if first:
                yield pd.DataFrame({"value": [header]})
                first = False
            yield pdf[["value"]]

    lines = register_lines(planes).repartitionByRange(max(files, 1), "line_no").sortWithinPartitions("line_no")
    lines.mapInPandas(with_header, "value string").write.mode("overwrite").text(path)


def read_plane_register(spark: SparkSession, path: str, schema: StructType = PLANES, escaped: bool = True) -> DataFrame:
    """Read the headed register with a declared schema; short lines give nulls."""
    rows = (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("mode", "PERMISSIVE").option("nullValue", null_marker())
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return restored_texts(rows) if escaped else rows
