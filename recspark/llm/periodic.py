"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recspark.llm.common import map_batches, texts_of
from recspark.llm.passages import run_hashes

LEAST_WORDS = 12
#: Lags of the first class; each later class spans twice the lags of the one before.
FIRST_LAGS = 8
FIRST_GRAM = 3
RUN = "struct<start:long,length:long,period:long>"


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays have in common before they first differ."""
    size, at, piece = min(len(a), len(b)), 0, 32
    while at < size:
        differ = a[at:min(at + piece, size)] != b[at:min(at + piece, size)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at += len(differ)
        piece *= 2
    return size


def lag_classes(n_words: int) -> Iterator[tuple[int, int, int]]:
    """``(first lag, end of lags, gram)``: a run with one of these lags repeats over twice the words of a gram."""
    low, high, gram = 1, FIRST_LAGS, FIRST_GRAM
    while 2 * low <= n_words:
        yield low, high, gram
        low, high, gram = high, 2 * high, high // 2


def seeds(words: np.ndarray, low: int, high: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lags of equal grams whose lag is at least ``low`` and under ``high``, sorted by lag and start.

    Only grams at multiples of their length are looked up among all grams. A run repeats over at least
    ``2 * gram - 1`` words, and one such gram lies in any stretch of that length.
    """
    hashes = run_hashes(words, gram)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    at = np.arange(0, len(hashes), gram)
    # the rank of each distinct gram, then one sorted key for gram and place
    rank = np.cumsum(np.concatenate([[0], (ranked[1:] != ranked[:-1]).astype(np.int64)]))
    size = np.int64(len(hashes) + high)
    keys = rank * size + order
    own = np.empty(len(hashes), np.int64)
    own[order] = rank
    first = np.searchsorted(keys, own[at] * size + at + low)
    last = np.searchsorted(keys, own[at] * size + at + high)
    count = last - first
    starts = np.repeat(at, count)
    found = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(starts))
    lags = order[found] - starts
    by_lag = np.lexsort((starts, lags))
    return starts[by_lag], lags[by_lag]


def periodic_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers as (start, length, period), sorted by start and then period.

    A run is a stretch in which elements one period apart are equal, with its smallest period, at least two periods
    and ``least`` (12 or more) elements long, that can't be extended on either side.

    A run with period p repeats at lag p over at least p elements, and over at least 6. So the equal grams that lie
    p apart give it away. From such a seed, the repetition is extended along its diagonal in both directions.
    ``covered`` holds how far each lag has been followed, so no stretch is extended twice, and seeds inside a run
    whose period divides their lag are left out, since they only find that run again.
    """
    n = len(words)
    found: dict[tuple[int, int], int] = {}
    # for each place, the end and the period of the known run that reaches furthest
    reach, period = np.zeros(n, np.int64), np.ones(n, np.int64)
    for low, high, gram in lag_classes(n):
        starts, lags = seeds(words, low, high, gram)
        if not len(starts):
            continue
        known = (reach[starts] >= starts + lags + gram) & (lags % period[starts] == 0)
        covered: dict[int, int] = {}
        for start, lag in zip(starts[~known].tolist(), lags[~known].tolist()):
            if start < covered.get(lag, 0):
                continue
            after = agreeing(words[start:], words[start + lag:])
            before = agreeing(words[:start][::-1], words[:start + lag][::-1])
            covered[lag] = start + after
            first, end = start - before, start + after + lag
            if after and end - first >= max(least, 2 * lag) and (first, end) not in found:
                found[first, end] = lag
                further = reach[first:end] < end
                reach[first:end][further] = end
                period[first:end][further] = lag
    return sorted((first, end - first, lag) for (first, end), lag in found.items())


def without_repeats(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of the words stay when each run is cut down to its first period."""
    kept = np.ones(n_words, bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return kept


def collapsed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, runs, text, sha256)``: the periodic runs of every whole text, and what is left without them.

    ``runs`` lists (start, length, period) in words, sorted by start and then period. In ``text`` every run is cut
    down to its first period; its words are joined by one space, and ``sha256`` is its hexadecimal digest. Words end
    at ASCII white space and are compared as they are. Null and empty texts have no runs and an empty text; repeated
    rows stay, an empty table gives an empty result, and other columns are left out.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        all_runs, texts = [], []
        for text in batch.column(1).cast(pa.large_binary()):
            words = text.as_py().split()
            numbers: dict[bytes, int] = {}
            runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.uint64))
            if runs:
                kept = without_repeats(len(words), runs)
                words = [word for word, stays in zip(words, kept.tolist()) if stays]
            all_runs.append([{"start": s, "length": l, "period": p} for s, l, p in runs])
            texts.append(b" ".join(words))
        digests = [hashlib.sha256(text).hexdigest() for text in texts]
        return pa.record_batch([batch.column(0), pa.array(all_runs, run_type), pa.array(texts, pa.binary()).cast(
            pa.string()), pa.array(digests)], names=["doc_id", "runs", "text", "sha256"])

    rows = texts_of(docs, id_col, text_col)
    return map_batches(rows, collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, "
                                       "text string, sha256 string")
