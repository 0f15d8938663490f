"""Shared SQL fragments for the DuckDB cross-checks of the batch queries.

The cross-checks run plain SQL over views named like the tables (flights, planes, airports,
feed_lines, quotes). They state what a query returns independently of the Spark plan.
"""

# Enriched flights: left joins to planes and airports, the 0 / '0' fill, and the delay.
ENRICHED_CTE = """
WITH enriched AS (
  SELECT f.flight_id,
         COALESCE(f.year, 0) AS year, COALESCE(f.month, 0) AS month,
         COALESCE(f.day_of_month, 0) AS day_of_month, COALESCE(f.day_of_week, 0) AS day_of_week,
         COALESCE(f.dep_time, 0) AS dep_time, COALESCE(f.tail_num, '0') AS tail_num,
         COALESCE(f.actual_elapsed_time, 0) AS actual_elapsed_time,
         COALESCE(f.crs_elapsed_time, 0) AS crs_elapsed_time,
         COALESCE(f.origin, '0') AS origin, COALESCE(f.dest, '0') AS dest,
         COALESCE(CAST(TRUNC(TRY_CAST(p.year AS DOUBLE)) AS INTEGER), 0) AS year_of_plane,
         COALESCE(ao.state, '0') AS origin_state, COALESCE(ad.state, '0') AS dest_state,
         COALESCE(f.actual_elapsed_time, 0) - COALESCE(f.crs_elapsed_time, 0) AS delay
  FROM flights f
  LEFT JOIN planes p ON f.tail_num = p.tailnum
  LEFT JOIN airports ao ON f.origin = ao.iata
  LEFT JOIN airports ad ON f.dest = ad.iata
)
"""

# Q3 endpoints over enriched flights with both states known.
STATE_MONTH_TRAFFIC_CTE = ENRICHED_CTE + """
, known AS (
  SELECT * FROM enriched
  WHERE origin_state NOT IN ('0', '') AND dest_state NOT IN ('0', '')
), traffic AS (
  SELECT year, month, state, CAST(COUNT(*) AS BIGINT) AS flights FROM (
    SELECT year, month, origin_state AS state FROM known
    UNION ALL
    SELECT year, month, dest_state AS state FROM known)
  GROUP BY year, month, state
)
"""


def cascades_cte(condition: str) -> str:
    """Q4 cascades over enriched flights, written with row_number and lag."""
    return ENRICHED_CTE + f"""
, legs AS (
  SELECT * FROM enriched WHERE tail_num NOT IN ('0', '000000') AND {condition}
), firsts AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY tail_num, year, month, day_of_month, dep_time
                                 ORDER BY flight_id) AS rn
    FROM legs) WHERE rn = 1
), linked AS (
  SELECT *, LAG(dest) OVER (PARTITION BY tail_num, year, month, day_of_month ORDER BY dep_time) AS prev_dest,
         ROW_NUMBER() OVER (PARTITION BY tail_num, year, month, day_of_month ORDER BY dep_time) AS pos
  FROM firsts
), days AS (
  SELECT tail_num, year, month, day_of_month, CAST(COUNT(*) AS INTEGER) AS n_legs,
         MIN(CASE WHEN pos > 1 AND origin <> prev_dest THEN pos END) AS first_break,
         STRING_AGG(origin || ' ' || dest || ' ' || CAST(delay AS VARCHAR) || ' ', '' ORDER BY dep_time) AS result
  FROM linked GROUP BY tail_num, year, month, day_of_month
), cascades AS (
  SELECT * FROM days WHERE n_legs >= 2 AND first_break IS NULL
)
"""


# Rows of flights with both elapsed times, and their delay.
KNOWN_DELAYS_CTE = """
WITH known AS (
  SELECT *, actual_elapsed_time - crs_elapsed_time AS delay FROM flights
  WHERE actual_elapsed_time IS NOT NULL AND crs_elapsed_time IS NOT NULL
)
"""

# Build year per tail: last full register line wins; only whole numbers above 0 kept.
PLANE_YEARS_CTE = """
, lookup AS (
  SELECT tailnum, arg_max(year, line_no) AS year FROM planes WHERE year IS NOT NULL GROUP BY tailnum
), build AS (
  SELECT tailnum, CAST(year AS INTEGER) AS build_year FROM lookup
  WHERE regexp_full_match(year, '[0-9]+') AND CAST(year AS INTEGER) > 0
), aged AS (
  SELECT k.*, b.build_year, k.year - b.build_year AS age FROM known k JOIN build b ON k.tail_num = b.tailnum
)
"""

# Word tokens, clean-first: lower-case, delete the nine punctuation characters, split on whitespace.
CLEAN_FIRST_TOKENS_CTE = r"""
WITH tokens AS (
  SELECT UNNEST(regexp_split_to_array(translate(lower(quote), '",;.?!():', ''),
                                      '[\s\x0b\x1c-\x1f\x85\p{Z}]+')) AS word
  FROM quotes WHERE quote IS NOT NULL
), words AS (SELECT word FROM tokens WHERE word <> '')
"""

# Feed lines decoded by the line rules: one trailing CR removed, split on commas (empty fields
# count), NA read as 0, numbers read as decimals and truncated, None as plane year 0 or empty state.
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _int(i: int) -> str:
    number = f"TRY_CAST(f[{i}] AS DOUBLE)"
    return f"CASE WHEN {number} IS NOT NULL THEN CAST(TRUNC(GREATEST(-2147483648, LEAST(2147483647, {number}))) AS INTEGER) END"


DECODED_FEED_CTE = f"""
WITH raw AS (
  SELECT line_no, received_at, value,
         list_transform(string_split(regexp_replace(value, '\\r$', ''), ','),
                        lambda x: CASE WHEN x = 'NA' THEN '0' ELSE x END) AS f
  FROM feed_lines
), typed AS (
  SELECT line_no, received_at, value, len(f) >= 13
           AND regexp_full_match(f[1], '{_NUM}') AND regexp_full_match(f[2], '{_NUM}')
           AND regexp_full_match(f[3], '{_NUM}') AND regexp_full_match(f[4], '{_NUM}')
           AND regexp_full_match(f[5], '{_NUM}') AND regexp_full_match(f[7], '{_NUM}')
           AND regexp_full_match(f[8], '{_NUM}')
           AND (f[11] = 'None' OR regexp_full_match(f[11], '{_NUM}')) AS ok,
         {_int(1)} AS year, {_int(2)} AS month, {_int(3)} AS day_of_month, {_int(4)} AS day_of_week,
         {_int(5)} AS dep_time, f[6] AS tail_num, {_int(7)} AS actual_elapsed_time,
         {_int(8)} AS crs_elapsed_time, f[9] AS origin, f[10] AS dest,
         CASE WHEN f[11] = 'None' THEN 0 ELSE {_int(11)} END AS year_of_plane,
         CASE WHEN f[12] = 'None' THEN '' ELSE f[12] END AS origin_state,
         CASE WHEN f[13] = 'None' THEN '' ELSE f[13] END AS dest_state
  FROM raw
), decoded AS (
  SELECT * EXCLUDE (ok, value), actual_elapsed_time - crs_elapsed_time AS delay FROM typed
  WHERE ok AND year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND actual_elapsed_time IS NOT NULL
    AND crs_elapsed_time IS NOT NULL AND year_of_plane IS NOT NULL
)
"""

# Q4 over decoded feed lines: arrival order (line_no) breaks departure-time ties.
FEED_CASCADES_CTE = DECODED_FEED_CTE + """
, legs AS (SELECT * FROM decoded WHERE tail_num NOT IN ('0', '000000') AND delay <= -15),
firsts AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY tail_num, year, month, day_of_month, dep_time
                                 ORDER BY line_no) AS rn FROM legs) WHERE rn = 1
), linked AS (
  SELECT *, LAG(dest) OVER (PARTITION BY tail_num, year, month, day_of_month ORDER BY dep_time) AS prev_dest,
         ROW_NUMBER() OVER (PARTITION BY tail_num, year, month, day_of_month ORDER BY dep_time) AS pos
  FROM firsts
), cascades AS (
  SELECT tail_num, year, month, day_of_month,
         STRING_AGG(origin || ' ' || dest || ' ' || CAST(delay AS VARCHAR) || ' ', '' ORDER BY dep_time) AS result
  FROM linked GROUP BY 1, 2, 3, 4
  HAVING COUNT(*) >= 2 AND COUNT(CASE WHEN pos > 1 AND origin <> prev_dest THEN 1 END) = 0
)
"""


def hour_start(col: str) -> str:
    """Epoch-aligned hour of a UTC timestamp, as a plain (zone-less) UTC timestamp."""
    return f"CAST(to_timestamp(FLOOR(epoch({col}) / 3600) * 3600) AT TIME ZONE 'UTC' AS TIMESTAMP)"
