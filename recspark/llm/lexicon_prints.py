"""Document fingerprints from the terms of a lexicon: I-Match with randomised subsets of the lexicon."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.llm.common import Memo, map_batches

#: Terms in more documents than one in 10 say little, and terms in fewer than one in 10,000 are mostly misprints.
MOST_SHARE, LEAST_SHARE = 0.1, 1e-4
#: Random subsets of the lexicon: ``DRAWS`` independent ones of each size. Each size keeps a quarter of the terms of the one before.
DRAWS, SIZES = 24, 7
PARTS = DRAWS * SIZES
SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
KEYS = np.random.default_rng(13).integers(1, 1 << 63, DRAWS, np.uint64) * np.uint64(2) + np.uint64(1)
LIMITS = np.array([(1 << 64 - 2 * size) - 1 for size in range(SIZES)], np.uint64)


@lru_cache(maxsize=1)
def term_hashes() -> Memo:
    return Memo(xxhash.xxh64_intdigest, 200_000)


def terms(text: bytes) -> np.ndarray:
    """The hashes of the distinct terms of a UTF-8 text, sorted. A-Z count as lower case, ASCII punctuation as space."""
    words = set(text.lower().translate(SPACES).split())
    return np.sort(np.fromiter(map(term_hashes().__getitem__, words), np.uint64, len(words)))


def lexicon(docs: DataFrame, text_col: str = "text", least_share: float = LEAST_SHARE,
            most_share: float = MOST_SHARE) -> np.ndarray:
    """The sorted hashes of all terms that a share of the documents within a band has, counted over every whole text.

    A document has some hundred distinct terms, so at most ``1 / least_share`` times as many can reach the least
    share, whatever the number of documents. That bounds the result, about a megabyte for ordinary prose.
    """
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found = [terms(text.as_py()) for text in batch.column(0).cast(pa.large_binary())]
        if not found:
            return None
        of_batch, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.record_batch([pa.array(of_batch.view(np.int64)), pa.array(n.astype(np.int64))], names=["term", "n"])

    n_docs = docs.count()
    band = map_batches(texts, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).where(
        F.col("n").between(least_share * n_docs, most_share * n_docs))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(text: bytes, known: np.ndarray) -> str:
    """The fingerprint of a text: the number of its terms in the lexicon and a hash for each lexicon subset."""
    found = terms(text)
    if len(known):
        at = np.searchsorted(known, found)
        in_band = known[np.minimum(at, len(known) - 1)] == found
        found = found[in_band] if in_band.any() else found
    mixed = found[None, :] * KEYS[:, None]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    subsets = [np.where(mixed <= limit, mixed * np.uint64(0x9E3779B97F4A7C15), np.uint64(0)).sum(axis=1, dtype=np.uint64)
               for limit in LIMITS]
    hashes = (np.stack(subsets, axis=1) >> np.uint64(56)).astype(np.uint8)
    return f"{len(found):08x}{hashes.tobytes().hex()}"


def alike(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1: about the share of terms that both texts have.

    Two texts agree on a lexicon subset if it holds none of the terms in which they differ. The mean number of
    subset sizes on which they disagree therefore grows with the logarithm of the number of such terms.
    """
    if a == b:
        return 1.0
    n, m = int(a[:8], 16), int(b[:8], 16)
    disagree = np.frombuffer(bytes.fromhex(a[8:]), np.uint8) != np.frombuffer(bytes.fromhex(b[8:]), np.uint8)
    differing = terms_behind(disagree.sum() / DRAWS)
    return float(np.clip((n + m - differing) / (n + m + differing), 0, 1)) if n and m else 0.0


@lru_cache(maxsize=1)
def expected() -> tuple[np.ndarray, np.ndarray]:
    """Numbers of differing terms, and the mean number of subset sizes that each makes disagree."""
    number = np.unique(np.round(np.logspace(0, 6, 400)))
    share = 0.25 ** np.arange(SIZES)
    return number, (1 - (1 - share[None, :]) ** number[:, None]).sum(axis=1) * 255 / 256


def terms_behind(disagreements: float) -> float:
    number, mean = expected()
    return float(np.interp(disagreements, mean, number))


def fingerprints_of(known: np.ndarray) -> Callable[[Column], Column]:
    """A column function that gives the fingerprint of every whole text for the lexicon ``known``.

    Terms outside the lexicon are left out, unless a text has no others. A null text counts as empty. Equal texts
    have equal fingerprints.
    """

    @F.pandas_udf(T.StringType())
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint((text or "").encode(), known))

    return prints


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`alike` for two columns of fingerprints; a missing one is like no other."""
    return pd.Series([alike(x, y) if x and y else 0.0 for x, y in zip(a, b)], dtype="float64")
