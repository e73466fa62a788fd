"""Order-dependent building blocks that stay balanced under skewed keys.

A ``Window.partitionBy(key)`` puts every row of a key into one task. With a
crawler account or a viral video holding a large share of all rows, that task
becomes the whole job. The helpers here give the same answers while spreading
a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.operators.common import with_scalars

#: About how many sort keys of a hot group are looked at to split it.
SAMPLE_KEYS = 20_000


def order_spec(name: str, ascending: bool = True, nulls_last: bool | None = None) -> tuple[str, bool, bool]:
    """A sort key: column name, direction and null placement (Spark's defaults when None)."""
    return (name, ascending, (not ascending) if nulls_last is None else nulls_last)


def _norm(spec) -> tuple[str, bool, bool]:
    return order_spec(spec) if isinstance(spec, str) else order_spec(*spec)


def sort_column(spec) -> Column:
    name, asc, nulls_last = _norm(spec)
    c = F.col(name)
    if asc:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def _sort_key(df: DataFrame, specs: Sequence[tuple[str, bool, bool]]) -> Column:
    """A struct whose ascending order is the order of ``specs``, up to the first column that has no reverse."""
    parts = [F.lit(0).alias("k")]
    for i, (name, ascending, nulls_last) in enumerate(specs):
        c, kind = F.col(name), df.schema[name].dataType
        place = F.when(c.isNull(), 2 if nulls_last else -2)
        if isinstance(kind, (T.FloatType, T.DoubleType)):
            place = place.when(F.isnan(c), 1 if ascending else -1)
            value = F.when(~F.isnan(c), c if ascending else -c)
        elif ascending:
            value = c
        elif isinstance(kind, T.IntegralType):
            value = F.bitwise_not(c)
        else:
            break
        parts += [place.otherwise(0).alias(f"p{i}"), value.alias(f"v{i}")]
    return F.struct(*parts)


def _bucket(key: Column, cuts: Column, splits: int) -> Column:
    """How many of the ascending ``cuts`` are not above ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(splits.bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda at, step: F.when(key >= F.get(cuts, at + step - 1), at + step).otherwise(at))


def with_group_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence,
                         pos_col: str = "pos", size_col: str | None = None, weight_col: str | None = None,
                         hot_rows: int = 200_000, splits: int = 255) -> DataFrame:
    """Add each row's 0-based position within its group, in ``order``.

    ``order`` lists column names or ``order_spec`` tuples; it must be total
    within a group (end it with a unique column), or positions among tied rows
    are arbitrary. With ``size_col`` the group's row count is added too. With
    ``weight_col`` a row stands for that many equal rows, and its position is
    that of the first of them.

    Plan. Groups are counted with a partial aggregate. A group with more than
    ``hot_rows`` rows is split into buckets at quantiles of its whole sort key,
    taken from about ``SAMPLE_KEYS`` of its keys, so its rows spread over
    ``splits + 1`` tasks even if the leading column is constant; other groups
    form one bucket. Rows are numbered by a window over (group, bucket), and
    the row counts of earlier buckets of the same group, taken from a table
    with one row per (group, bucket), are added. Every step is deterministic,
    so recomputing a lost partition gives the same numbers.
    """
    group_cols = list(group_cols)
    specs = [_norm(s) for s in order]
    weight = F.col(weight_col) if weight_col else F.lit(1)
    hot = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_gsize")).where(F.col("_gsize") > hot_rows)
    keyed = df.withColumn("_key", _sort_key(df, specs))
    one_in = F.ceil(F.col("_gsize") / SAMPLE_KEYS)
    # one row for each hot group: without broadcasts, each of them would meet its rows in a single task
    of_hot = keyed.join(F.broadcast(hot), group_cols) if group_cols else with_scalars(keyed, hot)
    sampled = of_hot.where(F.pmod(F.xxhash64("_key"), one_in) == 0).groupBy(*group_cols).agg(
        F.sort_array(F.collect_set("_key")).alias("_keys"))
    cuts = sampled.select(*group_cols, F.transform(
        F.sequence(F.lit(1), F.lit(splits)),
        lambda i: F.get("_keys", F.floor(i * F.size("_keys") / (splits + 1)).cast("int"))).alias("_cuts"))
    with_cuts = keyed.join(F.broadcast(cuts), group_cols, "left") if group_cols else with_scalars(keyed, cuts)
    bucketed = with_cuts.withColumn("_bucket", F.when(F.col("_cuts").isNull(), 0).otherwise(
        _bucket(F.col("_key"), F.col("_cuts"), splits))).drop("_cuts", "_key")

    blocks = bucketed.groupBy(*group_cols, "_bucket").agg(F.sum(weight).alias("_bcnt"))
    by_group = Window.partitionBy(*group_cols)
    earlier = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_bcnt").over(earlier), F.lit(0)))
    if size_col:
        blocks = blocks.withColumn("_size", F.sum("_bcnt").over(by_group))
    blocks = blocks.drop("_bcnt")
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(*[sort_column(s) for s in specs])
    local = (F.coalesce(F.sum(weight).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
             if weight_col else F.row_number().over(in_bucket) - 1)
    joined = bucketed.withColumn("_local", local).join(blocks, [*group_cols, "_bucket"], "inner")
    out = joined.withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("_size").cast("long"))
    return out.select(*df.columns, pos_col, *([size_col] if size_col else []))


def group_quantiles(df: DataFrame, group_col: str, value_col: str, fractions: Sequence[float],
                    accuracy: int = 20_000) -> DataFrame:
    """Exact quantiles of each group as the array ``quantiles``, interpolated between the closest ranks.

    A first pass finds approximate quantiles a little below and above each one asked for. They enclose the exact
    values, so a second pass counts the values between them one by one and all others in bulk. What is left to
    number is about one value in ``accuracy / 10`` for each quantile. Nulls are ignored; a group without values has
    no row.
    """
    value = F.col(value_col)
    given = df.where(value.isNotNull()).select(group_col, value_col)
    slack = 4 / accuracy
    ends = [min(1.0, max(0.0, f + side)) for f in fractions for side in (-slack, slack)]
    near = given.groupBy(group_col).agg(F.count(F.lit(1)).alias("_all"), F.percentile_approx(
        value, ends, accuracy).alias("_ends"))
    spans = near.select(group_col, "_all", F.transform(
        F.sequence(F.lit(1), F.lit(len(ends)), F.lit(2)),
        lambda i: F.struct(F.element_at("_ends", i).alias("low"), F.element_at("_ends", i + 1).alias("high"))).alias("_spans"))
    # in a small group, the ends may lie less than a rank away, and all of its values can be numbered
    enclosed = (F.col("_all") <= accuracy) | F.exists("_spans", lambda s: value.between(s["low"], s["high"]))
    below = F.array_max(F.transform("_spans", lambda s: F.when(s["high"] < value, s["high"])))
    counted = given.join(F.broadcast(spans), group_col).withColumn("_bulk", ~enclosed).select(
        group_col, "_all", "_bulk", F.when(F.col("_bulk"), below).otherwise(value).alias("_value")).groupBy(
        group_col, "_all", "_bulk", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group_col).orderBy(F.col("_value").asc_nulls_first(), "_bulk").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = counted.withColumn("_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)))

    asked = F.array(*[F.lit(float(f)) for f in fractions])
    rank = lambda f: f * (F.col("_all") - 1)
    ranks = F.array_distinct(F.concat(F.transform(asked, lambda f: F.floor(rank(f))), F.transform(
        asked, lambda f: F.ceil(rank(f)))))
    hits = placed.where(~F.col("_bulk")).select(group_col, "_all", "_value", F.explode(F.filter(
        ranks, lambda r: (r >= F.col("_first")) & (r < F.col("_first") + F.col("_rows")))).alias("_rank"))
    values = hits.groupBy(group_col, "_all").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at"))

    def between_ranks(f: Column) -> Column:
        low, high = F.col("_at")[F.floor(rank(f))], F.col("_at")[F.ceil(rank(f))]
        return F.when(F.floor(rank(f)) == F.ceil(rank(f)), low).otherwise(
            (F.ceil(rank(f)) - rank(f)) * low + (rank(f) - F.floor(rank(f))) * high)

    found = values.withColumn("quantiles", F.transform(asked, between_ranks))
    return found.select(group_col, F.when(F.exists("quantiles", lambda q: q.isNull()), F.raise_error(F.lit(
        "approximate quantiles did not enclose the exact ones; raise the accuracy"))).otherwise(F.col("quantiles")).alias("quantiles"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` is planned as a group limit that also runs on the
    map side before the shuffle, so each task sends at most ``k`` rows per
    group and a hot group costs no more than a cold one downstream.
    """
    w = Window.partitionBy(*group_cols).orderBy(*[sort_column(s) for s in order])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
