"""Laws that tie the queries together, checked on the odd tables (nulls, repeats, dirty keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators import cascades, traffic
from contrail.operators.decode import decode_lines
from contrail.operators.enrich import ENRICHED_COLUMNS, encode_lines, enrich_flights
from contrail.operators.quality import dedupe_groups
from contrail.plans import cascades as cascade_plans
from contrail.plans import text
from contrail.sources.tables import read_airports, read_flights, read_planes
from conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def enriched(spark, folder="odd", keep=False):
    f = data_dir(folder)
    return enrich_flights(read_flights(spark, f), read_planes(spark, f), read_airports(spark, f),
                          keep_plane_year_text=keep)


def test_encode_then_decode_gives_enriched(spark):
    e = enriched(spark, keep=True)
    lines = encode_lines(e).withColumnRenamed("flight_id", "line_no")
    decoded = decode_lines(lines).withColumn("delay", F.col("actual_elapsed_time") - F.col("crs_elapsed_time"))
    assert rows(decoded.withColumnRenamed("line_no", "flight_id").select(*ENRICHED_COLUMNS)) == \
        rows(e.select(*ENRICHED_COLUMNS))


def test_traffic_total_is_twice_counted_flights(spark):
    e = enriched(spark)
    total = traffic.state_month_traffic(e).agg(F.sum("flights")).first()[0]
    assert total == 2 * traffic.with_known_states(e).count()


def test_merge_itineraries_any_cut(spark):
    e = enriched(spark, "sf0.001")
    whole = rows(cascades.daily_itineraries(e))
    for cut in (0, 500, 1500, 10**9):
        merged = cascades.merge_itineraries(cascades.daily_itineraries(e.where(F.col("flight_id") <= cut)),
                                            cascades.daily_itineraries(e.where(F.col("flight_id") > cut)))
        assert rows(merged) == whole


def test_broken_and_chained_days_cover_multi_leg_days(spark):
    e = enriched(spark, "sf0.001")
    legs = cascades.delayed_legs(e)
    multi = cascades.daily_itineraries(legs).where("n_legs > 1").count()
    assert cascades.cascading_delays(e).count() + cascades.cascade_broken_days(e).count() == multi


def test_dedupe_laws(spark):
    flights = read_flights(spark, data_dir("odd"))
    groups = dedupe_groups(flights)
    assert groups.agg(F.sum("copies")).first()[0] == flights.count()
    assert groups.select("flight_id").distinct().count() == groups.count()


def test_word_counts_agree_apart_from_empty_word(spark):
    folder = data_dir("sf0.01")
    clean = {r.word: r["count"] for r in text.word_count_clean_first_job(spark, folder).collect()}
    split = {r.word: r["count"] for r in text.word_count_split_first_job(spark, folder).collect()}
    split.pop("", None)
    assert clean == split


def test_aircraft_day_lookup_matches_filter(spark):
    folder = data_dir("sf0.001")
    got = cascade_plans.aircraft_day_lookup(spark, folder)
    first = got.first()
    flights = read_flights(spark, folder)
    same = flights.where((F.col("tail_num") == first.tail_num) & (F.col("month") == first.month)
                         & (F.col("day_of_month") == first.day_of_month))
    assert got.count() == same.count()


def test_enrichment_without_broadcasting(spark):
    f = data_dir("odd")
    args = (read_flights(spark, f), read_planes(spark, f), read_airports(spark, f))
    want = rows(enrich_flights(*args))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows(enrich_flights(*args)) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_airports_from_printed_chains(spark):
    e = enriched(spark, "sf0.001")
    q4 = cascades.cascading_delays(e)
    from_legs = rows(cascades.cascade_airport_counts(q4))
    from_text = rows(cascades.cascade_airports_from_text(q4.select("year", "result"))
                     .groupBy("year", "airport").count())
    assert from_text == from_legs


def test_rule_split_matches_reasons(spark):
    from contrail.operators.quality import quarantine_reasons, split_by_rules
    from contrail.plans.records import quarantine_flight_records

    folder = data_dir("odd")
    flights = read_flights(spark, folder)
    clean, failing = split_by_rules(flights)
    assert clean.count() + failing.count() == flights.count()
    assert rows(quarantine_reasons(flights)) == rows(quarantine_flight_records(spark, folder))
    assert failing.select("flight_id").distinct().count() == quarantine_reasons(flights).select("flight_id").distinct().count()


def test_hot_aircraft_day(spark):
    """One made-up aircraft-day holds most rows: many repeats of few departure times."""
    import random

    rng = random.Random(5)
    hot = [(i, "0", 2007, 3, 4, rng.choice([600, 700, 800, 900]), rng.choice(["A", "B"]), rng.choice(["A", "B"]),
            rng.randint(-40, 40)) for i in range(1, 20001)]
    cold = [(30000 + i, f"N{i % 50}", 2007, 3, 1 + i % 28, 600 + 100 * (i % 5), "A", "B", -20) for i in range(5000)]
    rows_in = hot + cold
    df = spark.createDataFrame(rows_in, "flight_id long, tail_num string, year int, month int, day_of_month int, "
                                        "dep_time int, origin string, dest string, delay int").repartition(8)
    got = {(r.tail_num, r.day_of_month): [tuple(leg) for leg in r.legs] for r in cascades.daily_itineraries(df).collect()}
    want = {}
    for fid, tail, y, m, d, t, o, de, dl in sorted(rows_in):
        legs = want.setdefault((tail, d), {})
        legs.setdefault(t, (fid, t, o, de, dl))
    want = {k: [v[t] for t in sorted(v)] for k, v in want.items()}
    assert got == want
    assert len(got[("0", 4)]) == 4
