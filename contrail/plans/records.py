"""Record-keeping jobs: feed encoding and decoding, validation, de-duplication, ingestion,
partitioned storage and the stored aircraft dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import quality
from contrail.plans.oracle_sql import DECODED_FEED_CTE
from contrail.operators.decode import DECODED_COLUMNS, DECODED_FEED, with_decoded
from contrail.operators.enrich import enrich_flights, encode_lines
from contrail.operators.flight_loads import load_report, take_loads
from contrail.operators.sketches import approx_distinct_tails_by_month as approx_tails_op
from contrail.operators.storage import merge_newest, read_partitioned_by_year, write_partitioned_by_year
from contrail.session import fresh_folder
from contrail.sources import stored
from contrail.sources.csv_files import (read_flights_csv, read_plane_register, write_flights_csv_by_year,
                                        write_plane_register)
from contrail.sources.schemas import FLIGHTS, FLIGHT_QUERY_COLUMNS
from contrail.sources.tables import read_airports, read_feed_lines, read_flights, read_planes


def decode_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the enriched feed lines; undecodable lines go to a quarantine table.

    Lines are decoded once and written as one Parquet table partitioned by outcome
    (``<out>/lines``); the decoded rows are read back from it, and the quarantine table
    ``<out>/quarantine`` holds (line_no, value) of the rest, read from its own partition only.
    """
    out = fresh_folder(spark, "decoded-feed")
    tagged = with_decoded(read_feed_lines(spark, data_dir))
    rows = tagged.select(*DECODED_COLUMNS, "received_at",
                         F.when(~F.col("decoded"), F.col("value")).alias("value"), "decoded")
    rows.write.partitionBy("decoded").parquet(f"{out}/lines")
    read_quarantine(spark, f"{out}/lines").write.parquet(f"{out}/quarantine")
    return (spark.read.schema(DECODED_FEED).parquet(f"{out}/lines")
            .where(F.col("decoded")).select(*DECODED_COLUMNS))


DECODE_FEED_LINES_SQL = DECODED_FEED_CTE + """
SELECT line_no, year, month, day_of_month, day_of_week, dep_time, tail_num, actual_elapsed_time,
       crs_elapsed_time, origin, dest, year_of_plane, origin_state, dest_state FROM decoded
"""


def read_quarantine(spark: SparkSession, decoded_folder: str) -> DataFrame:
    return (spark.read.schema(DECODED_FEED).parquet(decoded_folder)
            .where(~F.col("decoded")).select("line_no", "value"))


def enrich_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch feeder: enriched flights as 13-field lines, written to a text folder."""
    enriched = enrich_flights(read_flights(spark, data_dir), read_planes(spark, data_dir),
                              read_airports(spark, data_dir), keep_plane_year_text=True)
    out = fresh_folder(spark, "flight-feed")
    encode_lines(enriched).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    rows.select("value").write.text(f"{out}/lines")
    return rows


ENRICH_FLIGHT_FEED_SQL = """
SELECT f.flight_id,
       concat_ws(',', COALESCE(CAST(f.year AS VARCHAR), '0'), COALESCE(CAST(f.month AS VARCHAR), '0'),
         COALESCE(CAST(f.day_of_month AS VARCHAR), '0'), COALESCE(CAST(f.day_of_week AS VARCHAR), '0'),
         COALESCE(CAST(f.dep_time AS VARCHAR), '0'), COALESCE(f.tail_num, '0'),
         COALESCE(CAST(f.actual_elapsed_time AS VARCHAR), '0'),
         COALESCE(CAST(f.crs_elapsed_time AS VARCHAR), '0'), COALESCE(f.origin, '0'),
         COALESCE(f.dest, '0'), COALESCE(p.year, '0'), COALESCE(ao.state, '0'),
         COALESCE(ad.state, '0')) AS value
FROM flights f
LEFT JOIN planes p ON f.tail_num = p.tailnum
LEFT JOIN airports ao ON f.origin = ao.iata
LEFT JOIN airports ad ON f.dest = ad.iata
"""


def dedupe_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of repeated deliveries (smallest flight_id, copies); writes the de-duplicated table."""
    out = fresh_folder(spark, "flights-deduped")
    quality.dedupe_flights(read_flights(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("flight_id", "copies")


DEDUPE_FLIGHT_RECORDS_SQL = (
    "SELECT MIN(flight_id) AS flight_id, CAST(COUNT(*) AS BIGINT) AS copies FROM flights GROUP BY "
    + ", ".join(c for c in FLIGHTS.names if c not in ("flight_id", "received_at")))


def quarantine_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of raw flights, one row per (flight_id, reason).

    Flights are checked in one pass and written once, partitioned by ``passed``: the
    ``passed=true`` folder is the clean table, ``passed=false`` the quarantine with the reasons.
    """
    out = fresh_folder(spark, "flights-validated")
    quality.with_reasons(read_flights(spark, data_dir)).write.partitionBy("passed").parquet(out)
    checked = spark.read.parquet(out)
    return (checked.where(~F.col("passed"))
                   .select("flight_id", F.explode("reasons").alias("reason")))


QUARANTINE_FLIGHT_RECORDS_SQL = """
WITH d AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS dt FROM flights
), r AS (
  SELECT flight_id, 'bad_date' AS reason FROM d WHERE dt IS NULL
  UNION ALL SELECT flight_id, 'bad_weekday' FROM d WHERE dt IS NULL OR isodow(dt) <> day_of_week
  UNION ALL SELECT flight_id, 'bad_dep_time' FROM d WHERE dep_time IS NOT NULL
    AND NOT (dep_time = 2400 OR (dep_time >= 0 AND dep_time // 100 <= 23 AND dep_time % 100 <= 59))
  UNION ALL SELECT flight_id, 'missing_schedule' FROM d WHERE crs_elapsed_time IS NULL OR crs_elapsed_time <= 0
)
SELECT * FROM r
"""


def write_flights_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights stored as Parquet partitioned by year; returns rows written per year, read back."""
    out = fresh_folder(spark, "flights-by-year")
    write_partitioned_by_year(read_flights(spark, data_dir), out)
    return (read_partitioned_by_year(spark, out, FLIGHTS)
            .groupBy("year").agg(F.count(F.lit(1)).alias("rows")))


WRITE_FLIGHTS_BY_YEAR_SQL = "SELECT year, CAST(COUNT(*) AS BIGINT) AS rows FROM flights GROUP BY year"


def ingest_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights written as headed yearly CSV files (NA for nulls) and read back by column name."""
    out = fresh_folder(spark, "flights-csv")
    write_flights_csv_by_year(read_flights(spark, data_dir), out)
    return read_flights_csv(spark, out, ["flight_id"] + FLIGHT_QUERY_COLUMNS)


INGEST_FLIGHT_CSV_SQL = """
SELECT flight_id, year, month, day_of_month, day_of_week, dep_time,
       CASE WHEN tail_num = 'NA' THEN NULL ELSE tail_num END AS tail_num,
       actual_elapsed_time, crs_elapsed_time,
       CASE WHEN origin = 'NA' THEN NULL ELSE origin END AS origin,
       CASE WHEN dest = 'NA' THEN NULL ELSE dest END AS dest
FROM flights
"""


def ingest_plane_register_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register written as a headed CSV with short lines, and read back keeping every line."""
    out = fresh_folder(spark, "plane-register")
    write_plane_register(read_planes(spark, data_dir), out)
    return read_plane_register(spark, out).select("line_no", "tailnum", "year")


INGEST_PLANE_REGISTER_CSV_SQL = "SELECT line_no, tailnum, year FROM planes"


DIMENSION_COLUMNS = ["tailnum", "line_no", "manufacturer", "model", "engine_type", "year"]


def upsert_plane_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge register lines into a stored aircraft dimension; the newest line per tail wins.

    Short lines (no year) are skipped. Merging the same lines again changes nothing.
    """
    table = fresh_folder(spark, "plane-dimension")
    incoming = read_planes(spark, data_dir).where(F.col("year").isNotNull()).select(*DIMENSION_COLUMNS)
    version = merge_newest(spark, table, incoming, ["tailnum"], "line_no")
    return spark.read.parquet(stored.version_path(table, version))


UPSERT_PLANE_DIMENSION_SQL = """
SELECT tailnum, line_no, manufacturer, model, engine_type, year FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tailnum ORDER BY line_no DESC) AS rn
  FROM planes WHERE year IS NOT NULL) WHERE rn = 1
"""


def daily_flight_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take all deliveries into a new store; per day, how many records were rejected, repeated and stored."""
    store = fresh_folder(spark, "flight-loads")
    take_loads(spark, store, read_flights(spark, data_dir))
    return load_report(spark, store)


DAILY_FLIGHT_LOADS_SQL = "WITH broken AS (" + QUARANTINE_FLIGHT_RECORDS_SQL + """
), checked AS (
  SELECT *, flight_id IN (SELECT flight_id FROM broken) AS rejected FROM flights
), classed AS (
  SELECT received_at, rejected, ROW_NUMBER() OVER (PARTITION BY rejected, """ + ", ".join(c for c in FLIGHTS.names if c not in ("flight_id", "received_at")) + """
                                                   ORDER BY received_at, flight_id) > 1 AS again
  FROM checked
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_date, COUNT(*) AS received, COUNT(*) FILTER (rejected) AS rejected,
       COUNT(*) FILTER (NOT rejected AND again) AS repeated, COUNT(*) FILTER (NOT rejected AND NOT again) AS stored
FROM classed GROUP BY 1
"""


def approx_distinct_tails_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tail numbers per month (HyperLogLog++)."""
    return approx_tails_op(read_flights(spark, data_dir))
