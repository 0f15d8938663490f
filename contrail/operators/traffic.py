"""State traffic (Q3): flight endpoints per state and month, and its derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import known_state


def with_known_states(enriched: DataFrame) -> DataFrame:
    """Flights whose origin and destination states are both known (not '0' or empty)."""
    return enriched.where(known_state("origin_state") & known_state("dest_state"))


def departures_by_state_month(enriched: DataFrame) -> DataFrame:
    return (with_known_states(enriched)
            .groupBy("year", "month", F.col("origin_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("flights")))


def arrivals_by_state_month(enriched: DataFrame) -> DataFrame:
    return (with_known_states(enriched)
            .groupBy("year", "month", F.col("dest_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("flights")))


def union_traffic(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Departure and arrival rows together, duplicates kept."""
    return departures.unionByName(arrivals)


def state_month_traffic(enriched: DataFrame) -> DataFrame:
    """Q3: departures plus arrivals per (year, month, state).

    Each flight emits its two endpoint states and one aggregation counts them, so the fact table
    is scanned once (a union of the departure and arrival aggregates would scan it twice). A
    flight within one state adds two.
    """
    endpoints = with_known_states(enriched).select(
        "year", "month", F.explode(F.array("origin_state", "dest_state")).alias("state"))
    return endpoints.groupBy("year", "month", "state").agg(F.count(F.lit(1)).alias("flights"))


def sum_traffic(rows: DataFrame) -> DataFrame:
    """Totals of (year, month, state, flights) rows, e.g. of a union or of windowed partials."""
    return (rows.groupBy("year", "month", "state")
                .agg(F.sum("flights").cast("long").alias("flights")))


def state_pair_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights between each ordered pair of states per month (airport codes are unique)."""
    states = airports.select(F.col("iata").alias("_iata"), F.col("state").alias("_state"))
    o = states.select(F.col("_iata").alias("_o"), F.col("_state").alias("origin_state"))
    d = states.select(F.col("_iata").alias("_d"), F.col("_state").alias("dest_state"))
    rows = (flights.select("year", "month", "origin", "dest")
            .join(o, F.col("origin") == F.col("_o"))
            .join(d, F.col("dest") == F.col("_d"))
            .where((F.length("origin_state") > 0) & (F.length("dest_state") > 0)))
    return (rows.groupBy("year", "month", "origin_state", "dest_state")
                .agg(F.count(F.lit(1)).alias("flights")))


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


def state_traffic_change(traffic: DataFrame) -> DataFrame:
    """Month-over-month change per state; the previous calendar month must have a row.

    The previous month is found by an equi-join on (state, month index - 1) rather than a
    row-offset window, so a gap month gives null and each state's history is never gathered
    into one task.
    """
    cur = traffic.withColumn("_m", _month_index())
    prev = traffic.select(F.col("state").alias("_ps"), (_month_index() + 1).alias("_pm"),
                          F.col("flights").alias("prev_flights"))
    joined = cur.join(prev, (F.col("state") == F.col("_ps")) & (F.col("_m") == F.col("_pm")), "left")
    return joined.select(
        "year", "month", "state", "flights", "prev_flights",
        (F.col("flights") - F.col("prev_flights")).alias("change"),
        (F.col("flights") / F.col("prev_flights")).alias("ratio"))


def state_traffic_yearly_growth(traffic: DataFrame) -> DataFrame:
    """Yearly endpoint totals per state and the ratio to the previous year."""
    yearly = traffic.groupBy("state", "year").agg(F.sum("flights").cast("long").alias("flights"))
    prev = yearly.select(F.col("state").alias("_ps"), (F.col("year") + 1).alias("_py"),
                         F.col("flights").alias("prev_flights"))
    joined = yearly.join(prev, (F.col("state") == F.col("_ps")) & (F.col("year") == F.col("_py")), "left")
    return joined.select("state", "year", "flights", "prev_flights",
                         (F.col("flights") / F.col("prev_flights")).alias("growth"))


def normalize_by_state_max(traffic: DataFrame) -> DataFrame:
    """Adds ``share_of_peak``: flights over the state's busiest month.

    The per-state maximum is a small aggregate joined back, so a state's months are not
    gathered into one window partition.
    """
    peaks = traffic.groupBy(F.col("state").alias("_peak_state")).agg(F.max("flights").alias("_peak"))
    joined = traffic.join(peaks, F.col("state") == F.col("_peak_state"))
    return joined.withColumn("share_of_peak", F.col("flights") / F.col("_peak")).drop("_peak_state", "_peak")


def year_month_label(year: str = "year", month: str = "month"):
    """Sortable label YYYY-MM with a zero-padded month."""
    return F.format_string("%d-%02d", F.col(year), F.col(month))


def traffic_heatmap(traffic: DataFrame) -> DataFrame:
    """Heat-map table: ``year_month, state, flights, share_of_peak``."""
    return normalize_by_state_max(traffic).select(
        year_month_label().alias("year_month"), "state", "flights", "share_of_peak")


def traffic_pivot(heatmap: DataFrame, states: list[str]) -> DataFrame:
    """Month x state matrix of ``share_of_peak``: one column per state code, absent cells null.

    ``states`` fixes the output columns (sorted); passing them avoids the extra job Spark runs
    to discover pivot values.
    """
    return (heatmap.groupBy("year_month").pivot("state", sorted(states))
                   .agg(F.first("share_of_peak")).orderBy("year_month"))


def state_pair_traffic_change(pairs: DataFrame) -> DataFrame:
    """Month-over-month change per ordered pair of states (previous calendar month must exist)."""
    cur = pairs.withColumn("_m", _month_index())
    prev = pairs.select(F.col("origin_state").alias("_po"), F.col("dest_state").alias("_pd"),
                        (_month_index() + 1).alias("_pm"), F.col("flights").alias("prev_flights"))
    cond = ((F.col("origin_state") == F.col("_po")) & (F.col("dest_state") == F.col("_pd"))
            & (F.col("_m") == F.col("_pm")))
    joined = cur.join(prev, cond, "left")
    return joined.select(
        "year", "month", "origin_state", "dest_state", "flights", "prev_flights",
        (F.col("flights") - F.col("prev_flights")).alias("change"),
        (F.col("flights") / F.col("prev_flights")).alias("ratio"))
