"""Feature engineering: per-user, per-item and per-sequence tables.

All statistics are grouped aggregates that combine on the map side; fitted
values that every row needs (quantile edges, medians) are computed once as a
one-row table and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.operators.common import with_scalars
from recspark.operators.ordering import order_spec, top_k_per_group

# Activity tier edges: the ratings tiers count edges reached (left-closed),
# the watch tiers count edges exceeded (right-closed).
RATING_TIER_EDGES = (20, 50, 100, 200)
WATCH_TIER_EDGES = (10, 50, 200, 500)
POPULARITY_QUANTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
NO_GENRES = "(no genres listed)"


def sample_std(c: str) -> Column:
    """Sample standard deviation, 0 for a single value."""
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def tier_reached(count: Column, edges: Sequence[int]) -> Column:
    """How many edges ``count`` reaches: 20 gives 1 with edges (20, 50, ...)."""
    return sum(((count >= e).cast("int") for e in edges), F.lit(0)).cast("int")


def tier_exceeded(count: Column, edges: Sequence[int]) -> Column:
    """How many edges ``count`` exceeds: 10 gives 0 with edges (10, 50, ...)."""
    return sum(((count > e).cast("int") for e in edges), F.lit(0)).cast("int")


def user_rating_stats(df: DataFrame) -> DataFrame:
    """Per-user rating statistics and activity span."""
    stats = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.count_distinct("item_id").alias("unique_items"),
        F.min("rated_at").alias("first_active"),
        F.max("rated_at").alias("last_active"),
        F.avg("rating").alias("avg_rating"),
        sample_std("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("label").cast("double").alias("positive_rate"),
    )
    return stats.withColumns({
        "active_days": F.bround((F.col("last_active") - F.col("first_active")) / F.lit(86400.0), 1),
        "activity_tier": tier_reached(F.col("interaction_count"), RATING_TIER_EDGES),
    })


def user_features(stats: DataFrame, users: DataFrame) -> DataFrame:
    """Attach demographics; an unmatched user keeps nulls."""
    demo = users.select(
        "user_id",
        F.when(F.upper(F.trim(F.col("gender"))) == "M", 1).otherwise(0).cast("int").alias("gender_enc"),
        F.col("age").cast("int").alias("age"),
        F.col("occupation").cast("int").alias("occupation"),
    )
    return stats.join(demo, "user_id", "left")


def user_watch_stats(df: DataFrame) -> DataFrame:
    """Per-user watch statistics and right-closed activity tier."""
    stats = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.avg("watch_ratio").alias("avg_watch_ratio"),
        sample_std("watch_ratio").alias("std_watch_ratio"),
        F.avg("label").cast("double").alias("positive_rate"),
        F.max("watch_ratio").alias("max_watch_ratio"),
    )
    return stats.withColumn("activity_tier", tier_exceeded(F.col("interaction_count"), WATCH_TIER_EDGES))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def attach_side_numeric(stats: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Left-join the side table's numeric columns and turn every null into 0."""
    cols = numeric_columns(side, exclude=[key])
    joined = stats.join(side.select(key, *cols), key, "left")
    fill = {c: 0 for c in numeric_columns(joined, exclude=[key])}
    return joined.fillna(fill)


def item_rating_stats(df: DataFrame) -> DataFrame:
    """Per-item rating statistics."""
    return df.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("rating").alias("avg_rating"),
        sample_std("rating").alias("std_rating"),
        F.avg("label").cast("double").alias("ctr_proxy"),
    )


def item_watch_stats(df: DataFrame) -> DataFrame:
    """Per-item watch statistics."""
    return df.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.avg("watch_ratio").alias("avg_watch_ratio"),
        F.avg("label").cast("double").alias("ctr_proxy"),
        sample_std("watch_ratio").alias("std_watch_ratio"),
    )


def popularity_tier(stats: DataFrame, col: str = "play_count", quantiles=POPULARITY_QUANTILES,
                    out_col: str = "popularity_tier") -> DataFrame:
    """Right-closed tiers at exact interpolated quantiles of ``col``.

    Edges are rounded to 9 places and merged when equal, so equal values share
    a tier and fewer tiers appear when edges coincide. The tier is the number
    of inner edges strictly below the value. The exact percentile keeps one
    counter per distinct value, which for counts is small.
    """
    edges = stats.agg(F.percentile(F.col(col).cast("double"), list(quantiles)).alias("_q")).select(
        F.array_distinct(F.transform("_q", lambda q: F.round(q, 9))).alias("_edges"))
    tiered = with_scalars(stats, edges)
    inner_below = F.filter("_edges", lambda e, i: (i > 0) & (i < F.size("_edges") - 1) & (e < F.col(col)))
    return tiered.withColumn(out_col, F.coalesce(F.size(inner_below), F.lit(0)).cast("int")).drop("_edges")


def extract_year(title: Column) -> Column:
    """The first four digits enclosed directly in parentheses, as a double."""
    found = F.regexp_extract(title, r"\((\d{4})\)", 1)
    return F.when(found == "", None).otherwise(found.cast("double"))


def genre_tokens(genres: Column) -> Column:
    """Sorted distinct pipe-separated genre tokens, whole tokens only.

    ``(no genres listed)`` and empty tokens are dropped; a null list gives an
    empty array.
    """
    tokens = F.filter(F.split(genres, r"\|"), lambda t: (t != F.lit(NO_GENRES)) & (t != F.lit("")))
    return F.coalesce(F.array_sort(F.array_distinct(tokens)), F.array().cast("array<string>"))


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill missing values with the exact median of the column over ``df``."""
    med = df.agg(F.percentile(F.col(col), 0.5).alias("_median"))
    return with_scalars(df, med).withColumn(col, F.coalesce(F.col(col), F.col("_median"))).drop("_median")


def item_features(df: DataFrame, items: DataFrame) -> DataFrame:
    """Item statistics, popularity tier, release year and genres."""
    stats = popularity_tier(item_rating_stats(df))
    side = items.select("item_id", extract_year(F.col("title")).alias("year"),
                        genre_tokens(F.col("genres")).alias("genres"))
    joined = stats.join(side, "item_id", "left").withColumn(
        "genres", F.coalesce(F.col("genres"), F.array().cast("array<string>")))
    return impute_median(joined, "year")


def tag_vocabulary(tags: DataFrame, col: str = "tag_list", limit: int = 20) -> DataFrame:
    """The first ``limit`` distinct trimmed non-empty tokens in string order.

    The distinct tokens are few; ``orderBy().limit()`` keeps only ``limit``
    of them in a bounded top-k.
    """
    tokens = tags.select(F.explode(F.split(F.col(col), ",")).alias("tag")).select(F.trim("tag").alias("tag"))
    return tokens.where(F.col("tag") != "").distinct().orderBy("tag").limit(limit)


def item_tags(tags: DataFrame, vocab: DataFrame, key: str = "item_id", col: str = "tag_list") -> DataFrame:
    """Each item's tokens that are in the vocabulary, sorted and distinct."""
    exploded = tags.select(key, F.explode(F.split(F.col(col), ",")).alias("tag")).select(
        key, F.trim("tag").alias("tag"))
    kept = exploded.join(F.broadcast(vocab), "tag", "left_semi")
    return kept.groupBy(key).agg(F.array_sort(F.collect_set("tag")).alias("tags"))


def daily_means(daily: DataFrame, key: str = "item_id", exclude: Sequence[str] = ()) -> DataFrame:
    """Per-item mean of every numeric column over its rows as given, nulls ignored."""
    cols = numeric_columns(daily, exclude=[key, *exclude])
    return daily.groupBy(key).agg(*[F.avg(c).cast("double").alias(c) for c in cols])


def watch_item_features(df: DataFrame, tags: DataFrame, daily: DataFrame) -> DataFrame:
    """Item watch statistics, popularity tier, tag flags and daily means."""
    stats = popularity_tier(item_watch_stats(df))
    vocab = tag_vocabulary(tags)
    tagged = item_tags(tags, vocab)
    means = daily_means(daily)
    out = stats.join(tagged, "item_id", "left").join(means, "item_id", "left")
    out = out.withColumn("tags", F.coalesce(F.col("tags"), F.array().cast("array<string>")))
    return out.fillna({c: 0.0 for c in means.columns if c != "item_id"})


def behavior_sequences(df: DataFrame, time_col: str, max_len: int = 50) -> DataFrame:
    """Per user, the last ``max_len`` items and last ``max_len`` positive items, oldest first.

    Rows are ordered by time then item, null times last. The newest rows are
    picked by a group limit that also runs before the shuffle, so a heavy user
    sends at most ``max_len`` rows per task; the short lists are then
    collected and put in time order.
    """
    newest_first = [order_spec(time_col, ascending=False, nulls_last=False),
                    order_spec("item_id", ascending=False)]

    def last_items(rows: DataFrame, name: str) -> DataFrame:
        picked = top_k_per_group(rows.select("user_id", "item_id", time_col), ["user_id"], newest_first,
                                 max_len, rank_col="_r")
        coll = picked.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct(-F.col("_r"), "item_id")))
                                             .alias("_s"))
        return coll.select("user_id", F.transform("_s", lambda s: s["item_id"]).alias(name))

    all_seq = last_items(df, "all_seq")
    pos_seq = last_items(df.where(F.col("label") == 1), "pos_seq")
    empty = F.array().cast("array<bigint>")
    out = all_seq.join(pos_seq, "user_id", "left").withColumn("pos_seq", F.coalesce("pos_seq", empty))
    return out.select("user_id", "all_seq", "pos_seq", F.size("all_seq").cast("int").alias("seq_len"),
                      F.size("pos_seq").cast("int").alias("pos_seq_len"))
