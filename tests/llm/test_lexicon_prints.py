"""Lexicon fingerprints: the band of terms, equal texts, and likeness against the true share of common terms."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from recspark.llm import lexicon_prints as L

RANDOM = random.Random(5)
VOCABULARY = [f"term{i}" for i in range(3000)]


def hashed(*words):
    return sorted(xxhash.xxh64_intdigest(w.encode()) for w in words)


def test_the_lexicon_is_the_band_of_document_frequencies(spark):
    texts = ["all two, once", "All two TWO", "all; half", "all half", "all half", "all half", None]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert L.lexicon(docs, least_share=0.28, most_share=0.8).tolist() == hashed("two", "half")
    assert L.lexicon(docs, least_share=0, most_share=1).tolist() == hashed("all", "two", "half", "once")
    assert L.lexicon(docs.limit(0)).tolist() == []


def test_likeness_follows_the_share_of_common_terms():
    known = np.array(hashed(*VOCABULARY), np.uint64)
    for size in (60, 300, 1500):
        for common in (0, 1 / 3, 2 / 3, 1):
            found = []
            for _ in range(30):
                both = round(size * 2 * common / (1 + common))
                drawn = RANDOM.sample(VOCABULARY, 2 * size - both)
                a, b = drawn[:size], drawn[size - both:]
                found.append(L.alike(*(L.fingerprint(" ".join(w).encode(), known) for w in (a, b))))
            assert abs(sum(found) / len(found) - common) < 0.1


def test_order_repeats_case_and_foreign_terms_do_not_count():
    known = np.array(hashed("a", "b", "c"), np.uint64)
    assert L.fingerprint(b"a b b c", known) == L.fingerprint(b"C, unknown a! B", known)
    assert L.fingerprint(b"unknown words", known) != L.fingerprint(b"other words", known)


def test_odd_rows(spark):
    texts = [None, "", "a", "a", "x " * 100_000, "!!! ..."]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, fingerprint string")
    prints = L.fingerprints_of(L.lexicon(docs))
    found = [r.p for r in docs.select(prints("text").alias("p")).collect()]
    assert found[0] == found[1] == found[5] and found[2] == found[3] != found[4]
    pairs = spark.createDataFrame([(found[2], found[3]), (found[2], found[4]), (found[0], found[2]), (None, found[2]),
                                   (found[0], found[1])], "a string, b string")
    assert [r.l for r in pairs.select(L.likeness("a", "b").alias("l")).collect()] == [1, 0, 0, 0, 1]
    assert docs.where(F.lit(False)).select(prints("text")).count() == 0
