"""Removal of passages that repeat across documents, by factoring each document against all earlier ones."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import Memo, map_batches, saved, texts_of

BASE = np.uint64(0x9E3779B97F4A7C15)
MEMO_WORDS = 500_000
#: A phrase is hot if more than one in so many indexed phrases equals it. So there are never more hot ones than this.
HOT_SHARE = 10_000


@lru_cache(maxsize=1)
def word_hashes() -> Memo:
    return Memo(xxhash.xxh64_intdigest, MEMO_WORDS)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd number ``BASE`` and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, equal wherever the same words follow each other."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    up, down = powers(1 << (len(hashes) + 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)])
    mixed = (sums[length:] - sums[:-length]) * down[:len(hashes) - length + 1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def phrases_and_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each phrase of ``window`` words, and its anchor: the least hash of its half-length runs."""
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    half = window // 2 + 1
    runs = run_hashes(hashes, half)
    if len(words) < window:
        return runs[:0], runs[:0]
    return run_hashes(hashes, window), np.lib.stride_tricks.sliding_window_view(runs, window - half + 1).min(axis=1)


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, kept_sha256, spans)``: each document without its repeated passages.

    A word goes if it lies in ``window`` consecutive words that also occur in a document with a smaller id. This
    is a relative Lempel-Ziv parse: the documents before each one are its reference, a factor is a longest run
    that continues to match there, and only factors of at least ``window`` words count. ``spans`` lists them as
    (start, end) in words, end exclusive, joined where they touch.

    The reference is an index of phrases, each with the first document that has it. Only phrases whose anchor
    occurs in several documents can repeat, so the others, most of the corpus, are never indexed. Every phrase
    inside a factor is looked up, which also settles where the factor begins and ends.

    Words end at ASCII white space. Null texts have none. Rows with the same id don't repeat each other, and each is
    judged by its own text. Rows without an id keep all their words and remove none elsewhere. An empty table gives
    an empty result.
    """
    rows = texts_of(docs, id_col, text_col).select("doc_id", "text", F.xxhash64("text").alias("mark"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    #: what tells rows apart; copies of a row share their result
    row_key = ["doc_id", "mark"]

    def survey(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, anchors = [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            words = text.split()
            sizes.append(len(words))
            digests.append(digest(words))
            least = phrases_and_anchors(words, window)[1]
            anchors.append(np.unique(least).view(np.int64))
        ends = np.cumsum([0, *map(len, anchors)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(anchors)))
        return pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests), lists],
                               names=[*row_key, "n_words", "sha256", "anchors"]) if sizes else None

    whole = saved(map_batches(rows, survey, f"doc_id {id_type}, mark long, n_words long, sha256 string, "
                                            "anchors array<long>"), "passage-anchors")
    anchors = whole.select(*row_key, F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("anchor")
    suspects = anchors.join(shared, "anchor").groupBy(*row_key).agg(F.collect_set("anchor").alias("shared"))
    suspects = saved(rows.join(suspects, row_key), "passage-suspects")

    def index(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, places, found = [], [], []
        for row, (text, shared) in enumerate(zip(batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3))):
            phrases, least = phrases_and_anchors(text.split(), window)
            at = np.flatnonzero(np.isin(least.view(np.int64), shared.values.to_numpy()))
            ids.append(np.full(len(at), row))
            places.append(at)
            found.append(phrases[at].view(np.int64))
        row = pa.array(np.concatenate(ids)) if ids else None
        return pa.record_batch([batch.column(0).take(row), batch.column(1).take(row),
                                pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(found))],
                               names=[*row_key, "at", "phrase"]) if ids else None

    phrases = saved(map_batches(suspects, index, f"doc_id {id_type}, mark long, at int, phrase long"), "phrases")
    reference = saved(phrases.groupBy("phrase").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")).where(
        "first < last").select("phrase", "first", (F.col("n") * HOT_SHARE > phrases.count()).alias("hot")), "reference")
    # hot phrases are few, so their references go to the phrases and not the other way round
    hot = F.broadcast(reference.where("hot"))
    found = phrases.join(hot, "phrase").unionByName(
        phrases.join(hot, "phrase", "left_anti").join(reference.where("not hot"), "phrase"))
    repeats = found.where("first < doc_id").groupBy(*row_key).agg(F.collect_set("at").alias("at"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, digests, spans = [], [], []
        for text, at in zip(batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3)):
            words = text.split()
            starts = np.sort(at.values.to_numpy())
            breaks = np.flatnonzero(np.diff(starts) > window) + 1
            factors = [(int(run[0]), int(run[-1]) + window) for run in np.split(starts, breaks)]
            kept, end = [], 0
            for first, last in factors:
                kept += words[end:first]
                end = last
            kept += words[end:]
            removed.append(len(words) - len(kept))
            digests.append(digest(kept))
            spans.append([{"start": a, "end": b} for a, b in factors])
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(digests), pa.array(
            spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=[*row_key, "n_removed", "cut_sha256", "spans"]) if removed else None

    changed = map_batches(suspects.select(*row_key, "text").join(repeats, row_key), cut,
                          f"doc_id {id_type}, mark long, n_removed long, cut_sha256 string, "
                          "spans array<struct<start:int,end:int>>").dropDuplicates(row_key)
    return whole.select(*row_key, "n_words", "sha256").join(changed, row_key, "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"), "spans")
