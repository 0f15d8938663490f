"""Approximate aggregates checked against exact answers within their stated error."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from contrail.operators.delays import approx_delay_quantiles_by_weekday, known_delays
from contrail.operators.sketches import approx_distinct_tails_by_month, frequent_words
from contrail.operators.words import clean_first_tokens
from contrail.sources.tables import read_flights, read_quotes
from conftest import data_dir


def test_quantiles_within_rank_error(spark):
    flights = read_flights(spark, data_dir("sf0.01"))
    got = {r.day_of_week: r for r in approx_delay_quantiles_by_weekday(flights).collect()}
    by_day = {}
    for r in known_delays(flights).select("day_of_week", "delay").collect():
        by_day.setdefault(r.day_of_week, []).append(r.delay)
    assert got.keys() == by_day.keys()
    for day, values in by_day.items():
        n = len(values)
        assert got[day].flights == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90)):
            assert v in values
            assert sum(x <= v for x in values) / n >= q - 0.01
            assert sum(x < v for x in values) / n <= q + 0.01


def test_distinct_tails_within_five_percent(spark):
    flights = read_flights(spark, data_dir("odd"))
    got = {(r.year, r.month): r.tails_estimate for r in approx_distinct_tails_by_month(flights).collect()}
    exact = {(r.year, r.month): r.n for r in
             flights.groupBy("year", "month").agg(F.countDistinct("tail_num").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_frequent_words_on_quotes(spark):
    quotes = read_quotes(spark, data_dir("sf0.01"))
    tokens = clean_first_tokens(quotes)
    exact = Counter(r.word for r in tokens.collect())
    total = sum(exact.values())
    got = {r.word: r.count_estimate for r in frequent_words(tokens).collect()}
    for w, c in exact.items():
        if c >= 0.005 * total:
            assert w in got
        if c < 0.004 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * total
