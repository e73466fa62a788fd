"""Audit of a chain of filters: what each filter removes in every order in which the chain could run."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recspark.llm.common import map_batches

#: The filters of :func:`failures`; filter number i is bit i of a mask.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

#: What is counted at every step of every order.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
AUDIT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(
    f"{name} long" for name in (*OUTCOMES, "shapley"))


def text_mask(text: bytes, n_chars: int) -> int:
    """The filters A to D that a UTF-8 text fails: few words, few distinct words, many capitals, symbols."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * capitals > MOST_CAPITALS_PERCENT * n_chars, len(text.translate(None, SYMBOLS)) < len(text))
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


def failures(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Count the documents of each combination ``(part, mask, good, toxic)``.

    ``mask`` has a bit for each filter that a whole text fails. Filter E is failed by a text that a document with a
    smaller id has too, in any part. ``labels`` has ``(doc_id, quality, toxic)``; documents without a label are
    neither good nor toxic, and of several labels of an id any one that says so counts. Null texts are empty, null
    parts are the empty string, null ids come after all others, and rows with the same id don't repeat each other.

    Equal texts are counted by their digest before anything is compared, so a large group of copies never meets in
    one task.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{part_col}`"), F.lit("")).alias("part"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(2)
        lengths = pc.utf8_length(texts).to_pylist()
        masks, digests = [], []
        for text, n_chars in zip(texts.cast(pa.large_binary()), lengths):
            text = text.as_py()
            masks.append(text_mask(text, n_chars))
            digests.append(hashlib.sha256(text).digest())
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(masks, pa.int32()),
                                pa.array(digests, pa.binary())], names=["doc_id", "part", "mask", "digest"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    judged = map_batches(rows, judge, f"doc_id {id_type}, part string, mask int, digest binary")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").fillna({"good": 0, "toxic": 0})
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_id = marked.groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "n"))
    alike = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), first.alias("first"))
    # a text has few kinds, whatever the number of its copies
    place = F.struct("first.no_id", "first.doc_id")
    alike = alike.withColumn("new", F.when(place == F.min(place).over(Window.partitionBy("digest")),
                                           F.col("first.n")).otherwise(0))
    copy = 1 << FILTERS.index("E")
    split = F.inline(F.array(F.struct("mask", F.col("new").alias("n")),
                             F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("new")).alias("n"))))
    return alike.select("part", "good", "toxic", split).groupBy("part", "mask", "good", "toxic").agg(
        F.sum("n").alias("n")).where("n > 0")


def step_outcomes(mask: int, good: bool, toxic: bool, n_filters: int) -> int:
    """What happens to a document at every step of every order, as one integer of 64-bit fields that are 0 or 1."""
    fields = []
    for order in permutations(range(n_filters)):
        gone = False
        for number in order:
            fails = bool(mask >> number & 1)
            removed = fails and not gone
            fields += (not (gone or fails), removed, fails and gone, mask == 1 << number, removed and good,
                       removed and toxic)
            gone = gone or fails
    return int.from_bytes(np.array(fields, dtype="<u8").tobytes(), "little")


def audited(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Return the audit of each part: one row for every order of ``filters`` and every step of it.

    ``counts`` says how many documents ``n`` of each ``part`` have which ``mask``. Every mask stands for an integer
    whose fields hold the outcomes of all steps of all orders. These integers are summed for each part, and the
    fields of the sum are the counts; a field of 64 bits never overflows into the next one.

    A step counts the documents that are kept after it, removed in it, redundant (failing, but removed earlier),
    failing this filter alone, and good or toxic among the removed. ``shapley`` is what the step's filter removes,
    summed over all orders. An empty table has an empty audit.
    """
    filters = list(filters)
    orders = [(order, step) for order in permutations(filters) for step in range(len(filters))]

    def sum_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(int(row.n) * step_outcomes(row.mask, row.good == 1, row.toxic == 1, len(filters))
                    for row in rows.itertuples())
        fields = np.frombuffer(total.to_bytes(8 * len(OUTCOMES) * len(orders), "little"), dtype="<i8")
        out = pd.DataFrame(fields.reshape(-1, len(OUTCOMES)), columns=list(OUTCOMES))
        at_step = pd.Series([order[step] for order, step in orders])
        out["shapley"] = out["removed"].groupby(at_step).transform("sum")
        out["part"] = rows["part"].iloc[0]
        out["filter_order"] = ["".join(order) for order, _ in orders]
        out["step"] = [step + 1 for _, step in orders]
        return out[["part", "filter_order", "step", *OUTCOMES, "shapley"]]

    return counts.groupBy("part").applyInPandas(sum_up, AUDIT_SCHEMA)
