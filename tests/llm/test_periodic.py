"""Periodic runs against a comparison of all words at every lag."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from recspark.llm import periodic


def brute_force(words, least=12):
    n, found = len(words), {}
    for lag in range(1, n // 2 + 1):
        start = 0
        while start + lag < n:
            end = start
            while end + lag < n and words[end] == words[end + lag]:
                end += 1
            if end > start and end + lag - start >= max(least, 2 * lag):
                found.setdefault((start, end + lag), lag)
            start = end + 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=120), st.integers(0, 119), st.integers(1, 60))
def test_runs_equal_brute_force(words, start, period):
    looped = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    for case in (words, looped, looped + words):
        assert periodic.periodic_runs(np.array(case, np.uint64)) == brute_force(case)


def test_long_periodic_texts_are_quick():
    assert periodic.periodic_runs(np.ones(200_000, np.uint64)) == [(0, 200_000, 1)]
    assert periodic.periodic_runs(np.tile(np.arange(1, 50_001, dtype=np.uint64), 3)) == [(0, 150_000, 50_000)]


def test_texts_keep_the_first_period_of_each_run(spark):
    texts = {1: "x " + "a b c " * 5 + "y", 2: None, 3: "", 4: "no run here", 5: "\tla" * 20, None: "é\u00a0 b " * 9}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(1, texts[1], "again")]
    found = periodic.collapsed(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.text for r in found}
    assert kept == {1: "x a b c y", 2: "", 3: "", 4: "no run here", 5: "la", None: "é\u00a0 b"}
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in found} == {
        1: [(1, 15, 3)], 2: [], 3: [], 4: [], 5: [(0, 20, 1)], None: [(0, 18, 2)]}
    assert all(r.sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in found)


def test_an_empty_table_gives_an_empty_result(spark):
    assert periodic.collapsed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
