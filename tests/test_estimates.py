"""Estimates checked against exact answers on the dataset and on built rows."""

from __future__ import annotations

import bisect

from textcite import queries as Q
from textcite.operators import sketches


def test_unique_words_estimate_within_five_percent(spark, sf001):
    exact = Q.word_stats(spark, sf001).first().unique_words
    estimate = Q.approx_unique_words(spark, sf001).first().unique_words_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_no_words_estimate_zero(spark):
    empty = spark.createDataFrame([], "word string")
    assert sketches.approx_distinct(empty, "word", "n").first().n == 0.0


def _rank_ok(sorted_values, q, value, slack):
    n = len(sorted_values)
    first = bisect.bisect_left(sorted_values, value) + 1
    last = bisect.bisect_right(sorted_values, value)
    return first <= last and first <= q * n + slack * n and last >= q * n - slack * n


def test_in_degree_quantiles_within_rank_tolerance(spark, sf001):
    degrees = sorted(r.freq for r in Q.citation_count(spark, sf001).collect())
    rows = Q.approx_in_degree_quantiles(spark, sf001).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert _rank_ok(degrees, r.q, r.in_degree, 0.001)


def test_quantiles_of_built_values(spark):
    values = [(i * 7919) % 10007 for i in range(10007)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    ordered = sorted(values)
    for r in sketches.quantiles(df, "v").collect():
        assert _rank_ok(ordered, r.q, r.value, 0.001)
    assert sketches.quantiles(df.limit(0), "v").count() == 0
