"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import pytest

from rivulet.operators.sketches import approx_distinct, hll_precision
from rivulet.plans import word_stream
from tests.compare import duckdb_rows


def test_distinct_words_within_two_percent(spark, sf01, odd):
    for folder in (sf01, odd):
        est = {r.day: r.distinct_words for r in word_stream.approx_distinct_words(spark, folder).collect()}
        _, exact = duckdb_rows(folder, word_stream.EXACT_DISTINCT_WORDS_SQL)
        assert set(est) == {d for d, _ in exact}
        for day, n in exact:
            assert abs(est[day] - n) <= 0.02 * n


def test_word_count_estimates_bounded(spark, odd):
    est = {r.word: r.est for r in word_stream.approx_word_counts(spark, odd).collect()}
    _, exact = duckdb_rows(odd, word_stream.EXACT_WORD_COUNTS_SQL)
    total = sum(c for _, c in exact)
    assert set(est) == {w for w, _ in exact}
    for w, c in exact:
        assert c <= est[w] <= c + 0.001 * total


def test_distinct_counts_of_groups_of_any_size(spark):
    sizes = {0: 1, 1: 40, 2: 3000, 3: 20000}
    rows = [(g, f"v{i}") for g, n in sizes.items() for i in range(n)] * 2 + [(0, None), (4, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.d for r in approx_distinct(df, ["g"], "v", 0.02, "d").collect()}
    assert set(got) == set(sizes)
    assert all(abs(got[g] - n) <= 0.02 * n for g, n in sizes.items())


def test_too_small_an_error_is_refused():
    assert hll_precision(0.005) == 21
    with pytest.raises(ValueError):
        hll_precision(0.001)
