"""Batch cascade jobs (Q4) and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.flights import delay
from contrail.operators import cascades as ops
from contrail.operators.enrich import enrich_flights, fill_missing
from contrail.operators.itinerary_store import add_load, add_revisions, revisions, stored_itineraries
from contrail.operators.quality import aircraft_day_lookup as aircraft_day_lookup_op
from contrail.plans.flights import load_enriched
from contrail.plans.oracle_sql import ENRICHED_CTE, FEED_CASCADES_CTE, cascades_cte
from contrail.plans.streams import run_cascading_delays
from contrail.session import fresh_folder
from contrail.sources.tables import read_airports, read_flights, read_planes

ITINERARY_COLUMNS = ["tail_num", "year", "month", "day_of_month", "n_legs", "legs"]


def _cascades(spark: SparkSession, data_dir: str, direction: str = "faster") -> DataFrame:
    return ops.cascading_delays(load_enriched(spark, data_dir), direction=direction)


def daily_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's legs per day, ordered by departure time; ties keep the lowest flight_id."""
    return ops.daily_itineraries(load_enriched(spark, data_dir))


DAILY_ITINERARIES_SQL = ENRICHED_CTE + """
, firsts AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY tail_num, year, month, day_of_month, dep_time
                                 ORDER BY flight_id) AS rn FROM enriched) WHERE rn = 1
)
SELECT tail_num, year, month, day_of_month, CAST(COUNT(*) AS INTEGER) AS n_legs,
       LIST({'flight_id': flight_id, 'dep_time': dep_time, 'origin': origin, 'dest': dest,
             'delay': delay} ORDER BY dep_time) AS legs
FROM firsts GROUP BY 1, 2, 3, 4
"""


def cascading_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4: aircraft-days whose legs 15+ minutes faster than scheduled form one chain."""
    return _cascades(spark, data_dir).drop("legs")


CASCADING_DELAYS_SQL = cascades_cte("delay <= -15") + """
SELECT tail_num, year, month, day_of_month, n_legs, result FROM cascades
"""


def cascading_delays_slower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4 with legs 15+ minutes slower than scheduled."""
    return _cascades(spark, data_dir, "slower").drop("legs")


CASCADING_DELAYS_SLOWER_SQL = cascades_cte("delay >= 15") + """
SELECT tail_num, year, month, day_of_month, n_legs, result FROM cascades
"""


def cascade_broken_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft-days with several qualifying legs rejected because one link is broken."""
    return ops.cascade_broken_days(load_enriched(spark, data_dir))


CASCADE_BROKEN_DAYS_SQL = cascades_cte("delay <= -15") + """
SELECT tail_num, year, month, day_of_month, n_legs, CAST(first_break AS INTEGER) AS first_break
FROM days WHERE n_legs >= 2 AND first_break IS NOT NULL
"""


def cascade_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many cascades run along each directed link."""
    return ops.cascade_link_counts(_cascades(spark, data_dir))


_LINKS_CTE = cascades_cte("delay <= -15") + """
, links AS (
  SELECT c.year, l.origin, l.dest, CAST(COUNT(DISTINCT c.tail_num || '|' || c.month || '|' || c.day_of_month) AS BIGINT) AS cascades
  FROM cascades c JOIN linked l USING (tail_num, year, month, day_of_month)
  GROUP BY 1, 2, 3
)
"""

CASCADE_LINK_COUNTS_SQL = _LINKS_CTE + "SELECT * FROM links"


def top_cascade_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten links used by the most cascades."""
    return ops.top_cascade_links(ops.cascade_link_counts(_cascades(spark, data_dir)))


TOP_CASCADE_LINKS_SQL = _LINKS_CTE + """
SELECT * FROM (
  SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY cascades DESC, origin, dest) AS INTEGER) AS rank,
         origin, dest, cascades FROM links) WHERE rank <= 10
"""


def cascade_airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many cascades touch each airport."""
    return ops.cascade_airport_counts(_cascades(spark, data_dir))


_AIRPORTS_CTE = cascades_cte("delay <= -15") + """
, touched AS (
  SELECT DISTINCT tail_num, year, month, day_of_month, origin AS airport FROM linked
    WHERE (tail_num, year, month, day_of_month) IN (SELECT (tail_num, year, month, day_of_month) FROM cascades)
  UNION
  SELECT DISTINCT tail_num, year, month, day_of_month, dest AS airport FROM linked
    WHERE (tail_num, year, month, day_of_month) IN (SELECT (tail_num, year, month, day_of_month) FROM cascades)
), airport_counts AS (
  SELECT year, airport, CAST(COUNT(*) AS BIGINT) AS cascades FROM touched GROUP BY 1, 2
)
"""

CASCADE_AIRPORT_COUNTS_SQL = _AIRPORTS_CTE + "SELECT * FROM airport_counts"


def cascade_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart table: per year, the ten airports touched by the most cascades."""
    return ops.top_cascade_airports(ops.cascade_airport_counts(_cascades(spark, data_dir)))


CASCADE_AIRPORT_REPORT_SQL = _AIRPORTS_CTE + """
SELECT * FROM (
  SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY cascades DESC, airport) AS INTEGER) AS rank,
         airport, cascades FROM airport_counts) WHERE rank <= 10
"""


def cascade_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cascades per year and number of legs."""
    return ops.cascade_length_distribution(_cascades(spark, data_dir))


CASCADE_LENGTH_DISTRIBUTION_SQL = cascades_cte("delay <= -15") + """
SELECT year, n_legs, CAST(COUNT(*) AS BIGINT) AS cascades FROM cascades GROUP BY 1, 2
"""


def cascades_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cascades per month and the legs in them."""
    return ops.cascades_by_month(_cascades(spark, data_dir))


CASCADES_BY_MONTH_SQL = cascades_cte("delay <= -15") + """
SELECT year, month, CAST(COUNT(*) AS BIGINT) AS cascades, CAST(SUM(n_legs) AS BIGINT) AS legs
FROM cascades GROUP BY 1, 2
"""


def merge_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored itineraries after two loads of flights, split at the middle flight_id: those of the whole."""
    flights, store = read_flights(spark, data_dir), fresh_folder(spark, "itineraries")
    cut = flights.agg(((F.min("flight_id") + F.max("flight_id")) / 2).cast("long")).first()[0] or 0
    for load, part in enumerate((F.col("flight_id") <= cut, F.col("flight_id") > cut)):
        enriched = enrich_flights(flights.where(part), read_planes(spark, data_dir), read_airports(spark, data_dir))
        add_load(spark, store, load, enriched)
    return stored_itineraries(spark, store)


MERGE_ITINERARIES_SQL = DAILY_ITINERARIES_SQL


def delivered_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legs that count for cascades, with the UTC date on which their record was delivered.

    The registers add nothing that an itinerary has, so flights aren't joined to them.
    """
    flights = fill_missing(read_flights(spark, data_dir)).withColumn("delay", delay())
    return ops.delayed_legs(flights).withColumn("load_date", F.to_date("received_at"))


def cascade_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the cascade report changes with each day's delivery: cascades new, changed or withdrawn."""
    work = fresh_folder(spark, "cascade-revisions")
    add_revisions(spark, work, 0, delivered_legs(spark, data_dir))
    return revisions(spark, work)


CASCADE_REVISIONS_SQL = """
WITH legs AS (
  SELECT flight_id, tail_num, year, month, day_of_month, COALESCE(dep_time, 0) AS dep_time, origin, dest,
         COALESCE(actual_elapsed_time, 0) - COALESCE(crs_elapsed_time, 0) AS delay, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_date
  FROM (SELECT * REPLACE (CAST(received_at AS TIMESTAMPTZ) AS received_at) FROM flights)
  WHERE tail_num NOT IN ('0', '000000') AND COALESCE(actual_elapsed_time, 0) - COALESCE(crs_elapsed_time, 0) <= -15
), firsts AS (
  SELECT l.* EXCLUDE (load_date), d.load_date FROM legs l
  JOIN (SELECT DISTINCT tail_num, year, month, day_of_month, load_date FROM legs) d
    ON l.tail_num = d.tail_num AND l.year = d.year AND l.month = d.month AND l.day_of_month = d.day_of_month AND l.load_date <= d.load_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.tail_num, l.year, l.month, l.day_of_month, d.load_date, dep_time ORDER BY flight_id) = 1
), linked AS (
  SELECT *, origin <> LAG(dest) OVER (PARTITION BY tail_num, year, month, day_of_month, load_date ORDER BY dep_time) AS broken FROM firsts
), reports AS (
  SELECT load_date, tail_num, year, month, day_of_month, COUNT(*) > 1 AND NOT COALESCE(BOOL_OR(broken), FALSE) AS holds,
         CASE WHEN holds THEN CAST(COUNT(*) AS INTEGER) END AS n_legs,
         CASE WHEN holds THEN STRING_AGG(origin || ' ' || dest || ' ' || delay || ' ', '' ORDER BY dep_time) END AS result
  FROM linked GROUP BY 1, 2, 3, 4, 5
), compared AS (
  SELECT *, LAG(result) OVER (PARTITION BY tail_num, year, month, day_of_month ORDER BY load_date) AS was FROM reports
)
SELECT load_date, tail_num, year, month, day_of_month,
       CASE WHEN was IS NULL THEN 'new' WHEN result IS NULL THEN 'withdrawn' ELSE 'changed' END AS change, n_legs, result
FROM compared WHERE result IS DISTINCT FROM was
"""


def aircraft_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the aircraft-day behind the longest reported cascade (ties by key)."""
    top = (_cascades(spark, data_dir)
           .orderBy(F.desc("n_legs"), "tail_num", "year", "month", "day_of_month").first())
    flights = read_flights(spark, data_dir)
    if top is None:
        return aircraft_day_lookup_op(flights, "", 0, 0)
    return aircraft_day_lookup_op(flights, top["tail_num"], top["month"], top["day_of_month"])


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    from contrail.operators.graph import cascade_graph_from

    return cascade_graph_from(_cascades(spark, data_dir)).checkpoint()


def cascade_airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports in the graph of links that cascades run along."""
    from contrail.operators.graph import pagerank

    return pagerank(_graph(spark, data_dir)).select(F.col("node").alias("airport"),
                                                    F.col("rank").alias("pagerank"))


def cascade_airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of airports in the cascade graph (direction ignored)."""
    from contrail.operators.graph import connected_components

    return connected_components(_graph(spark, data_dir)).select(
        F.col("node").alias("airport"), "component", "size")


def cascade_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports reachable from each airport along cascade links, with the fewest hops."""
    from contrail.operators.graph import reachability

    return reachability(_graph(spark, data_dir)).select("source", "target", F.col("hops").cast("int"))


def cascade_airport_components_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of airports tied together by each year's cascades (direction ignored)."""
    from contrail.operators.graph import components_by_year

    links = ops.cascade_link_counts(_cascades(spark, data_dir)).checkpoint()
    return components_by_year(links).select("year", F.col("node").alias("airport"), "component", "size")


def cascade_length_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and airport, how long the cascades are that touch it."""
    return ops.cascade_length_by_airport(_cascades(spark, data_dir))


CASCADE_LENGTH_BY_AIRPORT_SQL = _AIRPORTS_CTE + """
SELECT t.year, airport, CAST(COUNT(*) AS BIGINT) AS cascades, CAST(SUM(n_legs) AS BIGINT) AS legs,
       SUM(n_legs) / COUNT(*) AS avg_length
FROM touched t JOIN cascades c USING (tail_num, year, month, day_of_month) GROUP BY 1, 2
"""


def overnight_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of delayed legs that run over two consecutive days."""
    return ops.overnight_cascades(load_enriched(spark, data_dir))


OVERNIGHT_CASCADES_SQL = cascades_cte("delay <= -15") + """
, dated AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS dt FROM firsts
), paired AS (
  SELECT tail_num, dt AS first, * EXCLUDE (tail_num) FROM dated WHERE dt IS NOT NULL
  UNION ALL SELECT tail_num, dt - 1 AS first, * EXCLUDE (tail_num) FROM dated WHERE dt IS NOT NULL
), ordered AS (
  SELECT *, LAG(dest) OVER (PARTITION BY tail_num, first ORDER BY dt, dep_time) AS before FROM paired
)
SELECT tail_num, CAST(YEAR(first) AS INTEGER) AS year, CAST(MONTH(first) AS INTEGER) AS month,
       CAST(DAY(first) AS INTEGER) AS day_of_month, CAST(COUNT(*) AS INTEGER) AS n_legs,
       STRING_AGG(origin || ' ' || dest || ' ' || CAST(delay AS VARCHAR) || ' ', '' ORDER BY dt, dep_time) AS result
FROM ordered GROUP BY tail_num, first
HAVING COUNT(DISTINCT dt) = 2 AND COUNT(CASE WHEN before <> origin THEN 1 END) = 0
"""


def airport_report_from_cascade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten airports that most lines of the streamed cascade job name."""
    work = fresh_folder(spark, "cascade-lines")
    run_cascading_delays(spark, data_dir, work)
    return report_from_lines(spark, f"{work}/lines")


def report_from_lines(spark: SparkSession, path: str) -> DataFrame:
    """The airport report from stored ``tail_num,year,month,day_of_month,result`` lines.

    A tail number or airport code may hold commas; the three numbers tell where the result starts.
    """
    line = r"(?s)^.*?,(-?\d+),-?\d+,-?\d+,(.*)$"
    rows = spark.read.text(path).select(F.regexp_extract("value", line, 1).cast("int").alias("year"),
                                        F.regexp_extract("value", line, 2).alias("result"))
    counts = ops.cascade_airports_from_text(rows).groupBy("year", "airport").agg(F.count(F.lit(1)).alias("cascades"))
    return ops.top_cascade_airports(counts)


AIRPORT_REPORT_FROM_CASCADE_LINES_SQL = FEED_CASCADES_CTE + """
, named AS (SELECT DISTINCT tail_num, year, month, day_of_month, UNNEST(string_split(result, ' ')) AS airport FROM cascades),
counts AS (
  SELECT year, airport, CAST(COUNT(*) AS BIGINT) AS cascades FROM named
  WHERE airport <> '' AND NOT regexp_full_match(airport, '-[0-9]+') GROUP BY 1, 2)
SELECT * FROM (
  SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY cascades DESC, airport) AS INTEGER) AS rank, airport, cascades
  FROM counts) WHERE rank <= 10
"""
