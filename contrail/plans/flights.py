"""Batch flight jobs: enrichment, delays (Q1, Q2), state traffic (Q3) and their reports.

Each job reads ``flights``, ``planes`` and ``airports`` from a data folder. The ``*_SQL``
constants state the same results in plain SQL over those tables, for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.flights import weekday_name
from contrail.operators import delays, traffic
from contrail.operators.cascades import cascading_delays
from contrail.operators.connections import missed_connections as missed_connections_op
from contrail.operators.delay_effects import delay_effects as delay_effects_op
from contrail.operators.enrich import encode_lines, enrich_flights
from contrail.operators.quality import dedupe_flights
from contrail.operators.quality import plane_year_lookup as plane_year_lookup_op
from contrail.plans.oracle_sql import (ENRICHED_CTE, KNOWN_DELAYS_CTE, PLANE_YEARS_CTE,
                                       STATE_MONTH_TRAFFIC_CTE, cascades_cte)
from contrail.session import fresh_folder
from contrail.sources.csv_files import (one_line_texts, read_flights_csv, read_plane_register,
                                        write_flights_csv_by_year, write_plane_register)
from contrail.sources.lines import read_dimension_csv
from contrail.sources.schemas import FLIGHT_QUERY_COLUMNS, FLIGHTS
from contrail.sources.tables import read_airports, read_flights, read_planes
from contrail.streaming.jobs import average_line, cascade_line, traffic_line


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_flights(read_flights(spark, data_dir), read_planes(spark, data_dir),
                          read_airports(spark, data_dir))


def enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with plane build year, airport states, the missing-value fill and the delay."""
    return load_enriched(spark, data_dir)


ENRICHED_FLIGHTS_SQL = ENRICHED_CTE + "SELECT * FROM enriched"


def avg_delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1: average delay per weekday over all enriched flights."""
    return delays.avg_delay_by_weekday(load_enriched(spark, data_dir))


AVG_DELAY_BY_WEEKDAY_SQL = ENRICHED_CTE + """
SELECT day_of_week, CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM enriched GROUP BY day_of_week
"""


def avg_delay_by_plane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2: average delay of aircraft older than 20 years against newer ones."""
    return delays.avg_delay_by_plane_age(load_enriched(spark, data_dir))


AVG_DELAY_BY_PLANE_AGE_SQL = ENRICHED_CTE + """
SELECT CASE WHEN year - year_of_plane > 20 THEN 'Old' ELSE 'New' END AS age_class,
       CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM enriched WHERE year_of_plane > 0 GROUP BY 1
"""


def departures_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.departures_by_state_month(load_enriched(spark, data_dir))


DEPARTURES_BY_STATE_MONTH_SQL = STATE_MONTH_TRAFFIC_CTE + """
SELECT year, month, origin_state AS state, CAST(COUNT(*) AS BIGINT) AS flights
FROM known GROUP BY 1, 2, 3
"""


def arrivals_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.arrivals_by_state_month(load_enriched(spark, data_dir))


ARRIVALS_BY_STATE_MONTH_SQL = STATE_MONTH_TRAFFIC_CTE + """
SELECT year, month, dest_state AS state, CAST(COUNT(*) AS BIGINT) AS flights
FROM known GROUP BY 1, 2, 3
"""


def state_month_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3: flight endpoints (departures plus arrivals) per state and month."""
    return traffic.state_month_traffic(load_enriched(spark, data_dir))


STATE_MONTH_TRAFFIC_SQL = STATE_MONTH_TRAFFIC_CTE + "SELECT * FROM traffic"


def avg_delay_by_weekday_known_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 over flights with both elapsed times only (no fill, no joins)."""
    return delays.avg_delay_by_weekday_known_times(read_flights(spark, data_dir))


AVG_DELAY_BY_WEEKDAY_KNOWN_TIMES_SQL = KNOWN_DELAYS_CTE + """
SELECT day_of_week, CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM known GROUP BY day_of_week
"""


def avg_delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per weekday and scheduled departure hour."""
    return delays.avg_delay_by_weekday_hour(read_flights(spark, data_dir))


AVG_DELAY_BY_WEEKDAY_HOUR_SQL = KNOWN_DELAYS_CTE + """
SELECT day_of_week, CAST(FLOOR(crs_dep_time / 100) AS INTEGER) AS hour,
       CAST(SUM(delay) AS BIGINT) AS delay_sum, CAST(COUNT(*) AS BIGINT) AS flights,
       SUM(delay) / COUNT(*) AS avg_delay
FROM known GROUP BY 1, 2
"""


def avg_delay_by_origin_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay of departures per airport and month."""
    return delays.avg_delay_by_origin_month(read_flights(spark, data_dir))


AVG_DELAY_BY_ORIGIN_MONTH_SQL = KNOWN_DELAYS_CTE + """
SELECT origin, year, month, CAST(SUM(delay) AS BIGINT) AS delay_sum,
       CAST(COUNT(*) AS BIGINT) AS flights, SUM(delay) / COUNT(*) AS avg_delay
FROM known GROUP BY 1, 2, 3
"""


def plane_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build-year text per tail number from the register: last full line wins."""
    return plane_year_lookup_op(read_planes(spark, data_dir))


PLANE_YEAR_LOOKUP_SQL = """
SELECT tailnum, arg_max(year, line_no) AS year FROM planes WHERE year IS NOT NULL GROUP BY tailnum
"""


def avg_delay_by_plane_age_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per aircraft age in whole years."""
    lookup = plane_year_lookup_op(read_planes(spark, data_dir))
    return delays.avg_delay_by_plane_age_year(read_flights(spark, data_dir), lookup)


AVG_DELAY_BY_PLANE_AGE_YEAR_SQL = KNOWN_DELAYS_CTE + PLANE_YEARS_CTE + """
SELECT CAST(age AS INTEGER) AS age, CAST(SUM(delay) AS BIGINT) AS delay_sum,
       CAST(COUNT(*) AS BIGINT) AS flights, SUM(delay) / COUNT(*) AS avg_delay
FROM aged GROUP BY 1
"""


def delay_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of delay against aircraft age, with the correlation."""
    lookup = plane_year_lookup_op(read_planes(spark, data_dir))
    return delays.delay_age_trend(read_flights(spark, data_dir), lookup)


DELAY_AGE_TREND_SQL = KNOWN_DELAYS_CTE + PLANE_YEARS_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS flights,
       CASE WHEN MIN(age) < MAX(age) THEN regr_slope(delay, age) END AS slope,
       CASE WHEN MIN(age) < MAX(age) THEN regr_intercept(delay, age) END AS intercept,
       CASE WHEN MIN(age) < MAX(age) THEN corr(age, delay) END AS correlation
FROM aged
"""


def approx_delay_quantiles_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile delay per weekday, in one pass."""
    return delays.approx_delay_quantiles_by_weekday(read_flights(spark, data_dir))


def state_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights between each ordered pair of states per month."""
    return traffic.state_pair_traffic(read_flights(spark, data_dir), read_airports(spark, data_dir))


STATE_PAIR_TRAFFIC_SQL = """
SELECT f.year, f.month, ao.state AS origin_state, ad.state AS dest_state,
       CAST(COUNT(*) AS BIGINT) AS flights
FROM flights f JOIN airports ao ON f.origin = ao.iata JOIN airports ad ON f.dest = ad.iata
WHERE ao.state IS NOT NULL AND ao.state <> '' AND ad.state IS NOT NULL AND ad.state <> ''
GROUP BY 1, 2, 3, 4
"""


def state_traffic_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each state's flight endpoints."""
    return traffic.state_traffic_change(traffic.state_month_traffic(load_enriched(spark, data_dir)))


STATE_TRAFFIC_CHANGE_SQL = STATE_MONTH_TRAFFIC_CTE + """
SELECT t.year, t.month, t.state, t.flights, p.flights AS prev_flights,
       t.flights - p.flights AS change, t.flights / p.flights AS ratio
FROM traffic t LEFT JOIN traffic p
  ON p.state = t.state AND p.year * 12 + p.month = t.year * 12 + t.month - 1
"""


def state_traffic_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's yearly flight endpoints and the growth over the previous year."""
    return traffic.state_traffic_yearly_growth(traffic.state_month_traffic(load_enriched(spark, data_dir)))


STATE_TRAFFIC_YEARLY_GROWTH_SQL = STATE_MONTH_TRAFFIC_CTE + """
, yearly AS (SELECT state, year, CAST(SUM(flights) AS BIGINT) AS flights FROM traffic GROUP BY 1, 2)
SELECT y.state, y.year, y.flights, p.flights AS prev_flights, y.flights / p.flights AS growth
FROM yearly y LEFT JOIN yearly p ON p.state = y.state AND p.year = y.year - 1
"""


def traffic_heatmap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map table: monthly endpoints per state as a share of the state's busiest month."""
    return traffic.traffic_heatmap(traffic.state_month_traffic(load_enriched(spark, data_dir)))


TRAFFIC_HEATMAP_REPORT_SQL = STATE_MONTH_TRAFFIC_CTE + """
SELECT printf('%d-%02d', year, month) AS year_month, state, flights,
       flights / MAX(flights) OVER (PARTITION BY state) AS share_of_peak
FROM traffic
"""


def traffic_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x state matrix of the heat-map shares; one column per state, absent cells null."""
    heat = traffic.traffic_heatmap(traffic.state_month_traffic(load_enriched(spark, data_dir)))
    states = [r.state for r in heat.select("state").distinct().collect()]
    return traffic.traffic_pivot(heat, states)


def weekday_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table for Q1: weekday name and the negated two-decimal average delay."""
    q1 = delays.avg_delay_by_weekday(load_enriched(spark, data_dir))
    return q1.select("day_of_week", weekday_name().alias("day_name"),
                     (-F.round(F.col("avg_delay"), 2)).alias("avg_delay_minutes"))


WEEKDAY_DELAY_REPORT_SQL = ENRICHED_CTE + """
, q1 AS (SELECT day_of_week, SUM(delay) AS s, COUNT(*) AS n FROM enriched GROUP BY 1)
SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
            WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
            WHEN 7 THEN 'Sunday' END AS day_name,
       -(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0) AS avg_delay_minutes
FROM q1
"""


def all_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly batch: enrich once, then write every flight result and report table.

    The enriched table is written once and every result reads it back, so the joins run once.
    Results that reports build on (Q1, Q3, and Q4 with its legs) are written first and the
    reports read those tables, so no aggregation runs twice. Returns one row per written table
    with its row count, read back from storage.
    """
    from contrail.operators import cascades as cascade_ops
    from contrail.session import fresh_folder

    out = fresh_folder(spark, "flight-reports")

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    enriched = save("enriched_flights", load_enriched(spark, data_dir))
    q1 = save("avg_delay_by_weekday", delays.avg_delay_by_weekday(enriched))
    save("avg_delay_by_plane_age", delays.avg_delay_by_plane_age(enriched))
    q3 = save("state_month_traffic", traffic.state_month_traffic(enriched))
    q4 = save("cascade_itineraries", cascade_ops.cascading_delays(enriched))
    save("cascading_delays", q4.drop("legs"))
    save("weekday_delay_report", q1.select("day_of_week", weekday_name().alias("day_name"),
                                           (-F.round(F.col("avg_delay"), 2)).alias("avg_delay_minutes")))
    save("traffic_heatmap_report", traffic.traffic_heatmap(q3))
    save("cascade_airport_report", cascade_ops.top_cascade_airports(cascade_ops.cascade_airport_counts(q4)))
    save("top_cascade_links", cascade_ops.top_cascade_links(cascade_ops.cascade_link_counts(q4)))
    names = ["enriched_flights", "avg_delay_by_weekday", "avg_delay_by_plane_age", "state_month_traffic",
             "cascading_delays", "weekday_delay_report", "traffic_heatmap_report", "cascade_airport_report",
             "top_cascade_links"]
    counts = [spark.read.parquet(f"{out}/{n}").groupBy().count().select(F.lit(n).alias("table"),
                                                                         F.col("count").alias("rows"))
              for n in names]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def state_pair_traffic_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of the flights between each ordered pair of states."""
    return traffic.state_pair_traffic_change(
        traffic.state_pair_traffic(read_flights(spark, data_dir), read_airports(spark, data_dir)))


STATE_PAIR_TRAFFIC_CHANGE_SQL = """
WITH pairs AS (
  SELECT f.year, f.month, ao.state AS origin_state, ad.state AS dest_state,
         CAST(COUNT(*) AS BIGINT) AS flights
  FROM flights f JOIN airports ao ON f.origin = ao.iata JOIN airports ad ON f.dest = ad.iata
  WHERE ao.state IS NOT NULL AND ao.state <> '' AND ad.state IS NOT NULL AND ad.state <> ''
  GROUP BY 1, 2, 3, 4
)
SELECT c.year, c.month, c.origin_state, c.dest_state, c.flights, p.flights AS prev_flights,
       c.flights - p.flights AS change, c.flights / p.flights AS ratio
FROM pairs c LEFT JOIN pairs p
  ON p.origin_state = c.origin_state AND p.dest_state = c.dest_state
 AND p.year * 12 + p.month = c.year * 12 + c.month - 1
"""


def delay_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where delay minutes come from, per carrier and month, with totals."""
    return delays.delay_cause_report(dedupe_flights(read_flights(spark, data_dir)))


_ONE_COPY_CTE = ("WITH one AS (SELECT MIN(flight_id) AS flight_id, * EXCLUDE (flight_id, received_at) FROM flights GROUP BY "
                 + ", ".join(c for c in FLIGHTS.names if c not in ("flight_id", "received_at")) + ")")

DELAY_CAUSE_REPORT_SQL = _ONE_COPY_CTE + """
SELECT unique_carrier, year, month, CAST(COUNT(*) AS BIGINT) AS flights,
       COUNT(*) FILTER (cancelled = 1) AS cancelled, COUNT(*) FILTER (diverted = 1) AS diverted,
       COUNT(*) FILTER (arr_delay >= 15) AS late_arrivals,
       CAST(COALESCE(SUM(carrier_delay), 0) AS BIGINT) AS carrier_minutes,
       CAST(COALESCE(SUM(weather_delay), 0) AS BIGINT) AS weather_minutes,
       CAST(COALESCE(SUM(nas_delay), 0) AS BIGINT) AS nas_minutes,
       CAST(COALESCE(SUM(security_delay), 0) AS BIGINT) AS security_minutes,
       CAST(COALESCE(SUM(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes
FROM one GROUP BY ROLLUP (unique_carrier, year, month) HAVING COUNT(*) > 0
"""


def delay_spread_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether late arrivals at an airport make the next departure late."""
    return delays.delay_spread_by_airport(dedupe_flights(read_flights(spark, data_dir)))


DELAY_SPREAD_BY_AIRPORT_SQL = _ONE_COPY_CTE + """
, flown AS (
  SELECT *, LAG(dest) OVER w AS airport, LAG(arr_delay) OVER w >= 15 AS late_in, dep_delay >= 15 AS late_out
  FROM one WHERE tail_num NOT IN ('0', '000000') AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
  WINDOW w AS (PARTITION BY tail_num, year, month, day_of_month ORDER BY crs_dep_time, flight_id)
), counts AS (
  SELECT airport, COUNT(*) AS turnarounds, COUNT(*) FILTER (late_in) AS late_arrivals,
         COUNT(*) FILTER (late_out) AS late_departures, COUNT(*) FILTER (late_in AND late_out) AS late_both
  FROM flown WHERE airport = origin GROUP BY 1
)
SELECT *, late_both / NULLIF(late_arrivals, 0) AS share_after_late,
       (late_departures - late_both) / NULLIF(turnarounds - late_arrivals, 0) AS share_after_on_time
FROM counts
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and carrier, how many scheduled connections late flights broke.

    The flights are written once, one copy each, and read for both sides of a connection.
    """
    out = fresh_folder(spark, "connecting-flights")
    (dedupe_flights(read_flights(spark, data_dir))
        .select("year", "month", "day_of_month", "unique_carrier", "origin", "dest", "crs_dep_time", "crs_arr_time", "dep_delay", "arr_delay")
        .write.parquet(out))
    return missed_connections_op(spark.read.parquet(out))


MISSED_CONNECTIONS_SQL = _ONE_COPY_CTE + """
, dated AS (
  SELECT *, (TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) - DATE '1970-01-01') * 1440 AS midnight FROM one
), due AS (
  SELECT *, midnight + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS due_out,
         midnight + crs_arr_time // 100 * 60 + crs_arr_time % 100 + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS due_in
  FROM dated WHERE midnight IS NOT NULL
)
SELECT a.dest AS airport, a.unique_carrier, COUNT(*) AS connections,
       COUNT(*) FILTER (b.due_out + b.dep_delay < a.due_in + a.arr_delay) AS missed,
       COUNT(*) FILTER (b.due_out + b.dep_delay < a.due_in + a.arr_delay) / COUNT(*) AS missed_share
FROM due a JOIN due b ON b.origin = a.dest AND b.unique_carrier = a.unique_carrier AND b.dest <> a.origin
 AND b.due_out BETWEEN a.due_in + 30 AND a.due_in + 240
WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL GROUP BY 1, 2
"""


def delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that each carrier, airport, month, weekday, hour and plane age adds to the delay."""
    return delay_effects_op(dedupe_flights(read_flights(spark, data_dir)), plane_year_lookup_op(read_planes(spark, data_dir)))


RESULT_LINE = StructType().add("question", "string").add("line", "string")


def flight_questions_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw yearly flight files and both registers, and answer all questions from them."""
    out = fresh_folder(spark, "raw-files")
    write_flights_csv_by_year(read_flights(spark, data_dir), f"{out}/flights")
    write_plane_register(read_planes(spark, data_dir), f"{out}/planes")
    (one_line_texts(read_airports(spark, data_dir)).write.option("header", True).option("nullValue", "NA").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{out}/airports"))
    return answer_questions(spark, f"{out}/flights", f"{out}/planes", f"{out}/airports", f"{out}/results")


def answer_questions(spark: SparkSession, flights: str, planes: str, airports: str, results: str) -> DataFrame:
    """The four flight questions from raw CSV files: ``(question, line)``.

    Below ``results`` go the enriched flights as text lines (``flights``) and one folder of result
    lines per question.
    """
    register = read_plane_register(spark, planes).replace("NA", None)
    enriched = enrich_flights(read_flights_csv(spark, flights, ["flight_id", *FLIGHT_QUERY_COLUMNS]), register,
                              read_dimension_csv(spark, airports, ["iata", "state"]), keep_plane_year_text=True)
    enriched.write.parquet(f"{results}/enriched")
    enriched = spark.read.parquet(f"{results}/enriched")
    encode_lines(enriched).select("value").write.text(f"{results}/flights")
    answers = {"Q1": (delays.avg_delay_by_weekday(enriched), average_line("day_of_week")),
               "Q2": (delays.avg_delay_by_plane_age(enriched), average_line("age_class")),
               "Q3": (traffic.state_month_traffic(enriched), traffic_line),
               "Q4": (cascading_delays(enriched), cascade_line)}
    lines = spark.createDataFrame([], RESULT_LINE)
    for question, (rows, line) in answers.items():
        rows.select(line(rows).alias("value")).write.text(f"{results}/{question}")
        lines = lines.union(spark.read.text(f"{results}/{question}").select(F.lit(question), "value"))
    return lines


FLIGHT_QUESTIONS_FROM_RAW_FILES_SQL = cascades_cte("delay <= -15") + """
, known AS (SELECT * FROM enriched WHERE origin_state NOT IN ('0', '') AND dest_state NOT IN ('0', '')),
averages AS (
  SELECT 'Q1' AS question, CAST(day_of_week AS VARCHAR) AS key, SUM(delay) / COUNT(*) AS a FROM enriched GROUP BY 2
  UNION ALL SELECT 'Q2', CASE WHEN year - year_of_plane > 20 THEN 'Old' ELSE 'New' END, SUM(delay) / COUNT(*)
  FROM enriched WHERE year_of_plane > 0 GROUP BY 2)
SELECT question, key || ',' || CASE WHEN a < 0 THEN '-' ELSE '' END || printf('%.2f', ROUND(ABS(a), 2)) AS line FROM averages
UNION ALL SELECT 'Q3', concat_ws(',', year, month, state, COUNT(*)) FROM (
  SELECT year, month, origin_state AS state FROM known UNION ALL SELECT year, month, dest_state FROM known)
GROUP BY year, month, state
UNION ALL SELECT 'Q4', concat_ws(',', tail_num, year, month, day_of_month, result) FROM cascades
"""
