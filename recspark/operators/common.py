"""Small shared helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (fitted edges, bounds, totals) to every row.

    The one-row side is broadcast and matched on a constant key, so the plan
    is a hash join against a single row rather than a nested loop.
    """
    one = scalars.withColumn("_scalar_key", F.lit(0))
    return df.withColumn("_scalar_key", F.lit(0)).join(F.broadcast(one), "_scalar_key", "left").drop("_scalar_key")


def union_all(frames):
    """Union by name of a non-empty sequence of DataFrames."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
