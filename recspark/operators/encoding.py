"""Model-input encoding: dense indices, scaling, padded histories and vector arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.operators.common import with_scalars
from recspark.operators.ordering import with_group_positions

NORM_EPS = 1e-12


def dense_index(df: DataFrame, col: str = "item_id", start: int = 1, idx_col: str = "idx") -> DataFrame:
    """Distinct ids numbered ``start``, ``start + 1``, ... in ascending id order.

    The numbering is a distributed position over the distinct ids, so no
    single task sorts the whole id set; 0 stays free for padding and unknown
    ids with the default ``start=1``.
    """
    ids = df.select(col).where(F.col(col).isNotNull()).distinct()
    pos = with_group_positions(ids, [], [col], pos_col="_pos")
    return pos.select(col, (F.col("_pos") + start).cast("int").alias(idx_col))


def minmax_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``<c>__min`` and ``<c>__max`` per column, nulls read as 0; reusable on other rows."""
    aggs = []
    for c in cols:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    return df.agg(*aggs)


def minmax_apply(df: DataFrame, bounds: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per column, nulls read as 0, a constant column giving 0."""
    scaled = with_scalars(df, bounds)
    out = {}
    for c in cols:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        out[c] = F.when(hi > lo, (v - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return scaled.withColumns(out).drop(*[f"{c}__{b}" for c in cols for b in ("min", "max")])


def encode_sequence(seqs: DataFrame, index: DataFrame, seq_col: str = "pos_seq", key: str = "user_id",
                    id_col: str = "item_id", idx_col: str = "idx") -> DataFrame:
    """Map each sequence's ids to indices in order, dropping unknown ids."""
    exploded = seqs.select(key, F.posexplode(seq_col).alias("_p", id_col))
    known = exploded.join(index.select(id_col, idx_col), id_col, "inner")
    coll = known.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_p", idx_col))).alias("_s"))
    encoded = coll.select(key, F.transform("_s", lambda s: s[idx_col]).alias("_enc"))
    return seqs.select(key).join(encoded, key, "left").withColumn(
        "_enc", F.coalesce("_enc", F.array().cast("array<int>")))


def pad_left(arr: Column, length: int) -> Column:
    """Last ``length`` elements, left-padded with 0."""
    start = F.greatest(F.size(arr) - F.lit(length - 1), F.lit(1))
    tail = F.when(F.size(arr) == 0, arr).otherwise(F.slice(arr, start, length))
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(tail), F.lit(0)))
    return F.concat(pad.cast("array<int>"), tail.cast("array<int>"))


def pad_mask(arr: Column, length: int) -> Column:
    """1 where :func:`pad_left` holds an element, else 0."""
    n = F.least(F.size(arr), F.lit(length))
    return F.concat(F.array_repeat(F.lit(0), F.lit(length) - n), F.array_repeat(F.lit(1), n))


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def as_double_vec(c: Column) -> Column:
    return F.transform(c, lambda x: x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length arrays, in double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, x: acc + x)


def l2_normalize(v: Column, eps: float = NORM_EPS) -> Column:
    """v / max(||v||, eps)."""
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.transform(v, lambda x: x.cast("double") / F.greatest(norm, F.lit(eps)))


def vector_sum(vectors: Column) -> Column:
    """Element-wise sum of an array of equal-length vectors (null for an empty array)."""
    return F.aggregate(F.slice(vectors, 2, 1 << 30), as_double_vec(F.element_at(vectors, 1)),
                       lambda acc, v: F.zip_with(acc, v, lambda x, y: x + y.cast("double")))


def mean_pool(seqs: DataFrame, vectors: DataFrame, dim: int, seq_col: str = "pos_seq", key: str = "user_id",
              id_col: str = "item_id") -> DataFrame:
    """Unit-length mean of the vectors of a bounded history; zeros when none.

    Histories are bounded (at most 50 items), so collecting one user's
    vectors is a bounded group.
    """
    exploded = seqs.select(key, F.explode(seq_col).alias(id_col))
    joined = exploded.join(vectors.select(id_col, F.col("vec")), id_col, "inner")
    pooled = joined.groupBy(key).agg(F.collect_list("vec").alias("_vs"), F.count(F.lit(1)).alias("_n"))
    mean = F.transform(vector_sum(F.col("_vs")), lambda x: x / F.col("_n"))
    pooled = pooled.select(key, l2_normalize(mean).alias("vec"), F.col("_n").cast("int").alias("hist_items"))
    return seqs.select(key).join(pooled, key, "left").select(
        key, F.coalesce("vec", zeros(dim)).alias("vec"), F.coalesce("hist_items", F.lit(0)).alias("hist_items"))
