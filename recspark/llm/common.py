"""Helpers shared by the text operators: intermediate tables, Arrow mapping, bounded memos."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.session import checkpoint_root, output_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to shared storage and return a scan of it.

    The rows go to a new folder below the cluster's checkpoint folder (``spark.checkpoint.dir``), or below the
    output root when none is set, so that later steps survive lost executors and never recompute this one.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark) or output_path(spark, "_work")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; a batch may give no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def texts_of(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and the whole text of each row; a null text counts as the empty text."""
    return df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


class Memo(dict):
    """A dictionary of words that computes missing values and is emptied when it holds ``limit`` of them.

    Natural text repeats its words, so work per distinct word is done once for each worker process. The limit, and
    not keeping words over 64 characters, bounds memory and has no effect on results.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def sized(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark a saved table for broadcast if it has at most ``most_rows`` narrow rows; else Spark shuffles the join."""
    return F.broadcast(df) if df.count() <= most_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
