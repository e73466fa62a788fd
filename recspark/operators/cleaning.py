"""Cleaning operators: key normalization, dedup, validity filters, cold-start filters.

Every operator takes and returns a DataFrame, so a cleaning chain composes
with ``df.transform``. Dedup uses grouped ``min``/``max`` over structs rather
than a window: the aggregate combines on the map side, so a (user, item) pair
replayed many times never lands in one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions.stats import nan_to_null
from recspark.operators.common import with_scalars
from recspark.operators.ordering import with_group_positions


def normalize_keys(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename id columns to the canonical names (``video_id`` becomes ``item_id``)."""
    aliases = aliases or {"video_id": "item_id"}
    present = {k: v for k, v in aliases.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def nan_as_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read NaN as null in the given double columns."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def epoch_to_timestamp(c: Column, unit_seconds: bool = True) -> Column:
    """Epoch seconds (integer or fractional) to a timestamp, null when null.

    Fractional seconds are rounded to whole microseconds, so a value like
    1736123456.789 is exactly .789 and never .788999.
    """
    micros = F.round(c.cast("double") * F.lit(1_000_000.0)).cast("long")
    return F.when(c.isNull(), None).otherwise(F.timestamp_micros(micros))


def pseudo_time(df: DataFrame, order: Sequence, time_col: str) -> DataFrame:
    """Number all rows from 0 in ``order``, as a time for logs that have none."""
    return with_group_positions(df, [], order, pos_col=time_col)


def dedup_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``.

    This is "first in input order": ``order_col`` is the log position. Rows
    with equal keys and equal positions must be copies.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.min(F.struct(order_col, *others)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)


def dedup_best(df: DataFrame, keys: Sequence[str], score_col: str, tiebreak_col: str) -> DataFrame:
    """Keep, per key, the row with the largest ``score_col``, ties to the smallest ``tiebreak_col``."""
    others = [c for c in df.columns if c not in keys and c not in (score_col, tiebreak_col)]
    picked = (df.withColumn("_neg_tb", -F.col(tiebreak_col))
              .groupBy(*keys)
              .agg(F.max(F.struct(score_col, "_neg_tb", tiebreak_col, *others)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [score_col, tiebreak_col, *others]]) \
        .select(*df.columns)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any listed column."""
    return df.dropna(subset=list(cols))


def filter_range(df: DataFrame, col: str, lo: float = 1, hi: float = 5) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``."""
    return df.where(F.col(col).between(lo, hi))


def fill_clip(df: DataFrame, col: str, fill: float = 0.0, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Fill missing (and NaN) values, then clamp to [lo, hi]."""
    filled = F.coalesce(nan_to_null(F.col(col)), F.lit(fill))
    return df.withColumn(col, F.least(F.greatest(filled, F.lit(lo)), F.lit(hi)))


def _min_count(df: DataFrame, key: str, min_count: int) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_count).select(key))


def filter_cold(df: DataFrame, key: str, min_count: int) -> DataFrame:
    """Keep rows whose ``key`` has at least ``min_count`` rows.

    The counts come from a partial aggregate and are applied with a semi-join:
    the planner broadcasts the surviving keys when they are small, and a
    skewed key is split by the adaptive skew-join handling otherwise.
    """
    return df.join(_min_count(df, key, min_count), key, "left_semi")


def filter_cold_joint(df: DataFrame, user_col: str = "user_id", item_col: str = "item_id",
                      min_user: int = 10, min_item: int = 5) -> DataFrame:
    """Apply both minimums with counts taken on the same input."""
    users = _min_count(df, user_col, min_user)
    items = _min_count(df, item_col, min_item)
    return df.join(users, user_col, "left_semi").join(items, item_col, "left_semi")


def add_label(df: DataFrame, col: str, threshold: float, label_col: str = "label") -> DataFrame:
    """``label`` is 1 when ``col >= threshold``, else 0; missing gives 0."""
    return df.withColumn(label_col, F.when(F.col(col) >= threshold, 1).otherwise(0).cast("int"))


def cleaning_funnel(stages: Sequence[tuple[str, DataFrame]], total_step: str = "total") -> DataFrame:
    """Rows before, after, removed and percent removed per step, then the total.

    ``stages`` lists (name, DataFrame) in order: the first is the input, each
    later one the rows leaving the named step. The counts are one-row
    aggregates stacked by a union; the lag runs over those few rows only.
    """
    from pyspark.sql import Window
    counted = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("_i"), F.lit(name).alias("step"), "n")
               for i, (name, df) in enumerate(stages)]
    stacked = counted[0]
    for part in counted[1:]:
        stacked = stacked.unionByName(part)
    w = Window.orderBy("_i")
    steps = (stacked.withColumn("rows_before", F.lag("n").over(w)).where(F.col("_i") > 0)
             .select(F.col("_i").alias("seq"), "step", "rows_before", F.col("n").alias("rows_after")))
    first = stacked.where(F.col("_i") == 0).select(F.col("n").alias("rows_before"))
    last = stacked.where(F.col("_i") == len(stages) - 1).select(F.col("n").alias("rows_after"))
    total = with_scalars(first, last).select(F.lit(len(stages)).alias("seq"), F.lit(total_step).alias("step"),
                                                 "rows_before", "rows_after")
    out = steps.unionByName(total)
    removed = F.col("rows_before") - F.col("rows_after")
    pct = F.when(F.col("rows_before") == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * removed / F.col("rows_before"), 2))
    return out.select(F.col("seq").cast("int"), "step", F.col("rows_before").cast("long"),
                      F.col("rows_after").cast("long"), removed.cast("long").alias("removed"),
                      pct.cast("double").alias("removed_pct"))
