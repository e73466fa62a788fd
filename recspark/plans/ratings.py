"""The explicit-ratings job chain: raw rating log to cleaned ratings, features and reports.

Each public function here takes ``(spark, data_dir)``, reads the raw tables
from ``data_dir``, runs its part of the chain and returns a DataFrame. Steps
that publish a table write it below the session's output root and return a
scan of what was written. The ``*_SQL`` constants state the same results in
plain SQL over the raw tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import cleaning as C
from recspark.operators import features as FE
from recspark.operators import quality as Q
from recspark.operators.ordering import order_spec, with_group_positions
from recspark.sources.tables import read_table, write_stage

RATING_MIN, RATING_MAX = 1.0, 5.0
POSITIVE_RATING = 4.0
MIN_USER_ROWS, MIN_ITEM_ROWS = 20, 10
TEST_RATIO = 0.2
MAX_SEQ_LEN = 50


# --------------------------------------------------------------------------- cleaning

def ratings_cleaning_stages(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    """The cleaning chain as (step, rows leaving the step), starting with the raw log.

    NaN ratings are read as missing. Dedup keeps the first log line per
    (user, item), so an invalid first line hides a valid later one.
    """
    log = C.nan_as_null(raw, ["rating"])
    dedup = C.dedup_first(log, ["user_id", "item_id"], "line_no")
    present = C.drop_missing(dedup, ["user_id", "item_id", "rating"])
    in_range = C.filter_range(present, "rating", RATING_MIN, RATING_MAX)
    warm_users = C.filter_cold(in_range, "user_id", MIN_USER_ROWS)
    warm_items = C.filter_cold(warm_users, "item_id", MIN_ITEM_ROWS)
    return [("input", log), ("dedup", dedup), ("missing", present), ("range", in_range),
            ("cold_users", warm_users), ("cold_items", warm_items)]


def finish_cleaned_ratings(rows: DataFrame) -> DataFrame:
    labelled = C.add_label(rows, "rating", POSITIVE_RATING)
    return labelled.select("user_id", "item_id", "rating", "rated_at", "line_no",
                           C.epoch_to_timestamp(F.col("rated_at")).alias("event_time"), "label")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled ratings: the start of every ratings feature and sample.

    Writes the cleaned table and its cleaning funnel, replacing earlier ones.
    """
    stages = ratings_cleaning_stages(read_table(spark, data_dir, "rating_log"))
    cleaned = write_stage(finish_cleaned_ratings(stages[-1][1]), spark, "ratings/cleaned")
    write_stage(C.cleaning_funnel(stages), spark, "ratings/cleaning_funnel")
    return cleaned


def ratings_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each ratings cleaning step, then the total."""
    stages = ratings_cleaning_stages(read_table(spark, data_dir, "rating_log"))
    return C.cleaning_funnel(stages)


CLEANED_RATINGS_CTES = """
raw AS (
  SELECT user_id, item_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, rated_at, line_no
  FROM rating_log),
dedup AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_no) = 1),
present AS (SELECT * FROM dedup WHERE rating IS NOT NULL),
in_range AS (SELECT * FROM present WHERE rating BETWEEN 1 AND 5),
warm_users AS (
  SELECT * FROM in_range WHERE user_id IN (SELECT user_id FROM in_range GROUP BY user_id HAVING count(*) >= 20)),
warm_items AS (
  SELECT * FROM warm_users WHERE item_id IN (SELECT item_id FROM warm_users GROUP BY item_id HAVING count(*) >= 10)),
cleaned AS (
  SELECT user_id, item_id, rating, rated_at, line_no,
         make_timestamp(rated_at * 1000000) AS event_time, CAST(rating >= 4 AS INTEGER) AS label
  FROM warm_items)"""

CLEAN_RATINGS_SQL = f"WITH {CLEANED_RATINGS_CTES}\nSELECT * FROM cleaned"

RATINGS_CLEANING_FUNNEL_SQL = f"""WITH {CLEANED_RATINGS_CTES},
counts AS (
  SELECT 0 AS i, 'input' AS step, (SELECT count(*) FROM raw) AS n
  UNION ALL SELECT 1, 'dedup', (SELECT count(*) FROM dedup)
  UNION ALL SELECT 2, 'missing', (SELECT count(*) FROM present)
  UNION ALL SELECT 3, 'range', (SELECT count(*) FROM in_range)
  UNION ALL SELECT 4, 'cold_users', (SELECT count(*) FROM warm_users)
  UNION ALL SELECT 5, 'cold_items', (SELECT count(*) FROM warm_items)),
steps AS (
  SELECT i AS seq, step, lag(n) OVER (ORDER BY i) AS rows_before, n AS rows_after FROM counts
  UNION ALL SELECT 6, 'total', (SELECT n FROM counts WHERE i = 0), (SELECT n FROM counts WHERE i = 5))
SELECT CAST(seq AS INTEGER) AS seq, step, rows_before, rows_after, rows_before - rows_after AS removed,
       CASE WHEN rows_before = 0 THEN 0.0
            ELSE round_even(100.0 * (rows_before - rows_after) / rows_before, 2) END AS removed_pct
FROM steps WHERE seq > 0"""


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(spark, data_dir)


# --------------------------------------------------------------------------- features

USER_FEATURE_COLUMNS = ["user_id", "interaction_count", "unique_items", "first_active", "last_active",
                        "avg_rating", "std_rating", "min_rating", "max_rating", "positive_rate", "active_days",
                        "activity_tier", "gender_enc", "age", "occupation"]
ITEM_FEATURE_COLUMNS = ["item_id", "play_count", "unique_users", "avg_rating", "std_rating", "ctr_proxy",
                        "popularity_tier", "year", "genres"]


def build_user_features(cleaned: DataFrame, viewers: DataFrame) -> DataFrame:
    return FE.user_features(FE.user_rating_stats(cleaned), viewers).select(*USER_FEATURE_COLUMNS)


def build_item_features(cleaned: DataFrame, titles: DataFrame) -> DataFrame:
    return FE.item_features(cleaned, titles).select(*ITEM_FEATURE_COLUMNS)


def build_sequences(cleaned: DataFrame) -> DataFrame:
    return FE.behavior_sequences(cleaned, "rated_at", MAX_SEQ_LEN)


def ratings_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating statistics joined to demographics; writes the user feature table."""
    out = build_user_features(_cleaned(spark, data_dir), read_table(spark, data_dir, "viewers"))
    return write_stage(out, spark, "ratings/user_features")


def ratings_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item rating statistics, popularity tier, year and genres; writes the item feature table."""
    out = build_item_features(_cleaned(spark, data_dir), read_table(spark, data_dir, "titles"))
    return write_stage(out, spark, "ratings/item_features")


def ratings_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last 50 rated items and last 50 positively rated items; writes the sequence table."""
    return write_stage(build_sequences(_cleaned(spark, data_dir)), spark, "ratings/sequences")


USER_FEATURES_PART = """
ustats AS (
  SELECT user_id, count(*) AS interaction_count, count(DISTINCT item_id) AS unique_items,
         min(rated_at) AS first_active, max(rated_at) AS last_active, avg(rating) AS avg_rating,
         coalesce(stddev_samp(rating), 0) AS std_rating, min(rating) AS min_rating, max(rating) AS max_rating,
         avg(label) AS positive_rate
  FROM cleaned GROUP BY user_id),
user_features AS (
  SELECT s.*, round_even((last_active - first_active) / 86400.0, 1) AS active_days,
         CAST((interaction_count >= 20)::INT + (interaction_count >= 50)::INT + (interaction_count >= 100)::INT
              + (interaction_count >= 200)::INT AS INTEGER) AS activity_tier,
         CASE WHEN v.user_id IS NULL THEN NULL WHEN upper(trim(v.gender)) = 'M' THEN 1 ELSE 0 END AS gender_enc,
         v.age, v.occupation
  FROM ustats s LEFT JOIN viewers v USING (user_id))"""

RATINGS_USER_FEATURES_SQL = f"WITH {CLEANED_RATINGS_CTES},{USER_FEATURES_PART}\nSELECT * FROM user_features"

ITEM_FEATURES_PART = """
stats AS (
  SELECT item_id, count(*) AS play_count, count(DISTINCT user_id) AS unique_users, avg(rating) AS avg_rating,
         coalesce(stddev_samp(rating), 0) AS std_rating, avg(label) AS ctr_proxy
  FROM cleaned GROUP BY item_id),
edges AS (
  SELECT list_distinct(list_transform(quantile_cont(play_count, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]),
                                      lambda x: round(x, 9))) AS e FROM stats),
tiered AS (
  SELECT s.*, CAST(len(list_filter(e, lambda x: x > list_min(e) AND x < list_max(e) AND x < s.play_count))
                   AS INTEGER) AS popularity_tier
  FROM stats s, edges),
side AS (
  SELECT item_id, CAST(nullif(regexp_extract(title, '\\((\\d{4})\\)', 1), '') AS DOUBLE) AS year,
         list_sort(list_distinct(list_filter(string_split(genres, '|'),
                                             lambda t: t <> '(no genres listed)' AND t <> ''))) AS genres
  FROM titles),
joined AS (SELECT t.*, side.year, coalesce(side.genres, []) AS genres FROM tiered t LEFT JOIN side USING (item_id)),
item_features AS (
  SELECT item_id, play_count, unique_users, avg_rating, std_rating, ctr_proxy, popularity_tier,
         coalesce(year, (SELECT quantile_cont(year, 0.5) FROM joined)) AS year, genres
  FROM joined)"""

ITEM_FEATURES_CTES = f"{CLEANED_RATINGS_CTES},{ITEM_FEATURES_PART}"
RATINGS_ITEM_FEATURES_SQL = f"WITH {ITEM_FEATURES_CTES}\nSELECT * FROM item_features"

SEQUENCES_PART = """
recent AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS FIRST,
                                              item_id DESC) AS r
  FROM cleaned),
recent_pos AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS FIRST,
                                              item_id DESC) AS r
  FROM cleaned WHERE label = 1),
a AS (SELECT user_id, list(item_id ORDER BY r DESC) AS all_seq FROM recent WHERE r <= 50 GROUP BY user_id),
p AS (SELECT user_id, list(item_id ORDER BY r DESC) AS pos_seq FROM recent_pos WHERE r <= 50 GROUP BY user_id),
sequences AS (
  SELECT a.user_id, all_seq, coalesce(pos_seq, []::BIGINT[]) AS pos_seq, CAST(len(all_seq) AS INTEGER) AS seq_len,
         CAST(len(coalesce(pos_seq, []::BIGINT[])) AS INTEGER) AS pos_seq_len
  FROM a LEFT JOIN p USING (user_id))"""

SEQUENCES_CTES = f"{CLEANED_RATINGS_CTES},{SEQUENCES_PART}"
RATINGS_SEQUENCES_SQL = f"WITH {SEQUENCES_CTES}\nSELECT * FROM sequences"


# --------------------------------------------------------------------------- split and pool

def temporal_split(cleaned: DataFrame, test_ratio: float = TEST_RATIO) -> DataFrame:
    """Per user, the first max(1, floor(n * (1 - r))) rows in time are train, the rest test.

    Rows are ordered by ``rated_at`` (nulls last), then item. Positions come
    from a skew-safe numbering, so one very active user does not end up in a
    single task.
    """
    pos = with_group_positions(cleaned, ["user_id"], [order_spec("rated_at", True, True), "item_id"],
                               pos_col="_pos", size_col="_n")
    n_train = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(1.0 - test_ratio)))
    return pos.withColumn("split", F.when(F.col("_pos") < n_train, "train").otherwise("test")).drop("_pos", "_n")


def split_tables(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    split = temporal_split(cleaned)
    written = write_stage(split, spark, "ratings/split")
    return written


def ratings_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's earlier 80 percent of cleaned ratings as train, the rest test; writes both tables."""
    split = split_tables(spark, _cleaned(spark, data_dir))
    write_stage(split.where(F.col("split") == "train").drop("split"), spark, "ratings/train")
    write_stage(split.where(F.col("split") == "test").drop("split"), spark, "ratings/test")
    return split.select("user_id", "item_id", "rating", "rated_at", "label", "split")


RATINGS_TEMPORAL_SPLIT_SQL = f"""WITH {CLEANED_RATINGS_CTES},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at ASC NULLS LAST, item_id) - 1 AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM cleaned)
SELECT user_id, item_id, rating, rated_at, label,
       CASE WHEN pos < greatest(1, floor(n * 0.8)) THEN 'train' ELSE 'test' END AS split
FROM ordered"""


def hot_pool(df: DataFrame, size: int = 2000) -> DataFrame:
    """The ``size`` most frequent items, ties to the smaller id, with draw weights.

    The counts are a partial aggregate; the cut is a bounded top-k, and the
    rank and weights are computed over at most ``size`` rows.
    """
    from pyspark.sql import Window
    counts = df.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.col("cnt").desc(), F.col("item_id").asc()).limit(size)
    w = Window.orderBy(F.col("cnt").desc(), F.col("item_id").asc())
    return top.select("item_id", "cnt", F.row_number().over(w).cast("int").alias("rank"),
                      (F.col("cnt") / F.sum("cnt").over(Window.partitionBy())).alias("weight"))


def hot_item_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most frequent cleaned-rating items with draw weights for popularity sampling."""
    return hot_pool(_cleaned(spark, data_dir))


HOT_ITEM_POOL_SQL = f"""WITH {CLEANED_RATINGS_CTES},
counts AS (SELECT item_id, count(*) AS cnt FROM cleaned GROUP BY item_id),
ranked AS (SELECT item_id, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, item_id) AS INTEGER) AS rank FROM counts)
SELECT item_id, cnt, rank, cnt / sum(cnt) OVER () AS weight FROM ranked WHERE rank <= 2000"""


# --------------------------------------------------------------------------- reports

ACTIVITY_BANDS = [("0-20", 0, 20), ("20-50", 20, 50), ("50-100", 50, 100), ("100-200", 100, 200),
                  ("200+", 200, 9999)]


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings and distinct raters per calendar month (UTC)."""
    return Q.monthly_volume(_cleaned(spark, data_dir), "rated_at", value_name="ratings")


MONTHLY_VOLUME_SQL = f"""WITH {CLEANED_RATINGS_CTES}
SELECT strftime(event_time, '%Y-%m') AS month, count(*) AS ratings, count(DISTINCT user_id) AS users
FROM cleaned WHERE event_time IS NOT NULL GROUP BY 1"""


def activity_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per right-closed band of their cleaned rating count; empty bands kept."""
    per_user = _cleaned(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return Q.band_distribution(spark, per_user, "n", ACTIVITY_BANDS)


ACTIVITY_BAND_DISTRIBUTION_SQL = f"""WITH {CLEANED_RATINGS_CTES},
per_user AS (SELECT user_id, count(*) AS n FROM cleaned GROUP BY user_id),
bands(band, band_no, lo, hi) AS (VALUES ('0-20', 0, 0, 20), ('20-50', 1, 20, 50), ('50-100', 2, 50, 100),
                                        ('100-200', 3, 100, 200), ('200+', 4, 200, 9999))
SELECT band, CAST(band_no AS INTEGER) AS band_no, count(p.user_id) AS users
FROM bands b LEFT JOIN per_user p ON p.n > b.lo AND p.n <= b.hi GROUP BY band, band_no"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histograms and medians of cleaned ratings per user and per item."""
    cleaned = _cleaned(spark, data_dir)
    parts = []
    for entity, key in (("user", "user_id"), ("item", "item_id")):
        degrees = cleaned.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("d"))
        hist = Q.histogram(spark, degrees, "d", bins=50)
        med = degrees.agg(F.percentile("d", 0.5).alias("median"))
        from recspark.operators.common import with_scalars
        parts.append(with_scalars(hist, med).select(F.lit(entity).alias("entity"), "bin", "lo", "hi", "cnt",
                                                    "median"))
    return parts[0].unionByName(parts[1])


DEGREE_DISTRIBUTION_SQL = f"""WITH {CLEANED_RATINGS_CTES},
deg AS (
  SELECT 'user' AS entity, count(*)::DOUBLE AS d FROM cleaned GROUP BY user_id
  UNION ALL SELECT 'item', count(*)::DOUBLE FROM cleaned GROUP BY item_id),
stats AS (SELECT entity, min(d) AS mn, max(d) AS mx, quantile_cont(d, 0.5) AS median FROM deg GROUP BY entity),
binned AS (
  SELECT d.entity, CASE WHEN s.mx = s.mn THEN 0
                        ELSE least(CAST(floor((d.d - s.mn) / ((s.mx - s.mn) / 50.0)) AS INTEGER), 49) END AS bin
  FROM deg d JOIN stats s USING (entity)),
bins AS (SELECT entity, CAST(b AS INTEGER) AS bin, mn, mx, median FROM stats, range(50) t(b))
SELECT b.entity, b.bin, b.mn + b.bin * ((b.mx - b.mn) / 50.0) AS lo, b.mn + (b.bin + 1) * ((b.mx - b.mn) / 50.0) AS hi,
       (SELECT count(*) FROM binned x WHERE x.entity = b.entity AND x.bin = b.bin) AS cnt, b.median
FROM bins b"""


# --------------------------------------------------------------------------- samples and store

def _train_test(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    return split_tables(spark, cleaned)


def build_negatives(train: DataFrame, cleaned: DataFrame, seed: int = 42) -> DataFrame:
    """Four unseen items per positive train rating, half uniform, half by popularity."""
    from recspark.operators.sampling import negatives_per_positive
    positives = train.where(F.col("label") == 1).select("user_id", "item_id", "rated_at", F.col("line_no").alias("_pid"))
    drawn = negatives_per_positive(positives, train, cleaned, hot_pool(cleaned), ratio=4, seed=seed)
    return drawn.join(positives.select("_pid", "rated_at"), "_pid").select(
        "user_id", "item_id", F.lit(0.0).alias("rating"), F.lit(0).cast("int").alias("label"), "rated_at",
        F.col("_pid").alias("src_line_no"))


def ratings_negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four sampled unseen items per positive training rating, as labelled negatives."""
    cleaned = _cleaned(spark, data_dir)
    split = _train_test(spark, cleaned)
    return build_negatives(split.where(F.col("split") == "train"), cleaned)


def _feature_tables(spark: SparkSession, data_dir: str, cleaned: DataFrame):
    users = write_stage(build_user_features(cleaned, read_table(spark, data_dir, "viewers")), spark,
                        "ratings/user_features")
    items = write_stage(build_item_features(cleaned, read_table(spark, data_dir, "titles")), spark,
                        "ratings/item_features")
    seqs = write_stage(build_sequences(cleaned), spark, "ratings/sequences")
    return users, items, seqs


SAMPLE_BASE = ["user_id", "item_id", "rating", "label", "rated_at"]


def attach_features(samples: DataFrame, users: DataFrame, items: DataFrame, seqs: DataFrame) -> DataFrame:
    """Left-join user, item and sequence features; the item's rating stats get an ``_i`` suffix."""
    items = items.withColumnsRenamed({"avg_rating": "avg_rating_i", "std_rating": "std_rating_i"})
    return (samples.join(users, "user_id", "left").join(items, "item_id", "left")
            .join(seqs, "user_id", "left"))


FEATURE_ORDER = (USER_FEATURE_COLUMNS[1:] + ["play_count", "unique_users", "avg_rating_i", "std_rating_i",
                                             "ctr_proxy", "popularity_tier", "year", "genres",
                                             "all_seq", "pos_seq", "seq_len", "pos_seq_len"])


def ratings_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed positive train ratings plus sampled negatives, with features; writes the table."""
    from recspark.operators.sampling import seeded_shuffle
    cleaned = _cleaned(spark, data_dir)
    split = _train_test(spark, cleaned)
    train = split.where(F.col("split") == "train")
    negatives = build_negatives(train, cleaned)
    rows = (train.where(F.col("label") == 1).select(*SAMPLE_BASE, F.lit(False).alias("sampled"))
            .unionByName(negatives.select(*SAMPLE_BASE, F.lit(True).alias("sampled"))))
    users, items, seqs = _feature_tables(spark, data_dir, cleaned)
    out = attach_features(rows, users, items, seqs).select(*SAMPLE_BASE, "sampled", *FEATURE_ORDER)
    return write_stage(seeded_shuffle(out), spark, "ratings/training_samples")


def ratings_test_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out rating with features attached and no sampled negatives; writes the table."""
    cleaned = _cleaned(spark, data_dir)
    split = _train_test(spark, cleaned)
    test = split.where(F.col("split") == "test").select(*SAMPLE_BASE)
    users, items, seqs = _feature_tables(spark, data_dir, cleaned)
    out = attach_features(test, users, items, seqs).select(*SAMPLE_BASE, *FEATURE_ORDER)
    return write_stage(out, spark, "ratings/test_samples")


def publish_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, item and sequence features as one keyed store, partitioned by kind; replaces the earlier one."""
    from recspark.sources.store import publish_features
    users, items, seqs = _feature_tables(spark, data_dir, _cleaned(spark, data_dir))
    store = publish_features(users, items, seqs)
    written = write_stage(store, spark, "ratings/feature_store", partition_by=["kind"])
    return written.select("key", "kind", "entity_id", "features", "all_seq", "pos_seq", "seq_len")


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-store records of every user who was served an impression."""
    from recspark.sources.store import lookup_features
    store = publish_feature_store(spark, data_dir)
    served = read_table(spark, data_dir, "impressions").select("user_id")
    return lookup_features(store, served)


def ratings_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output sizes of the ratings job chain, from raw log to feature store, one metric per row."""
    raw = read_table(spark, data_dir, "rating_log")
    cleaned = _cleaned(spark, data_dir)
    split = _train_test(spark, cleaned)
    users, items, seqs = _feature_tables(spark, data_dir, cleaned)
    from recspark.sources.store import publish_features
    store = publish_features(users, items, seqs)
    parts = [
        raw.agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("metric", F.lit("raw_rows")),
        cleaned.agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("metric", F.lit("cleaned_rows")),
        cleaned.agg(F.count_distinct("user_id").cast("double").alias("value")).withColumn("metric", F.lit("users")),
        cleaned.agg(F.count_distinct("item_id").cast("double").alias("value")).withColumn("metric", F.lit("items")),
        split.where(F.col("split") == "test").agg(F.count(F.lit(1)).cast("double").alias("value"))
        .withColumn("metric", F.lit("test_rows")),
        spark.range(1).select(F.lit(float(len(users.columns))).alias("value"),
                              F.lit("user_feature_columns").alias("metric")),
        spark.range(1).select(F.lit(float(len(items.columns))).alias("value"),
                              F.lit("item_feature_columns").alias("metric")),
        store.agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("metric", F.lit("store_keys")),
        seqs.agg(F.avg("seq_len").alias("value")).withColumn("metric", F.lit("mean_seq_len")),
        seqs.agg(F.avg("pos_seq_len").alias("value")).withColumn("metric", F.lit("mean_pos_seq_len")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("double"))


SPLIT_PART = """
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at ASC NULLS LAST, item_id) - 1 AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM cleaned),
split AS (
  SELECT *, CASE WHEN pos < greatest(1, floor(n * 0.8)) THEN 'train' ELSE 'test' END AS split FROM ordered)"""

RATINGS_TEST_SAMPLES_SQL = f"""WITH {CLEANED_RATINGS_CTES},{USER_FEATURES_PART},{ITEM_FEATURES_PART},{SEQUENCES_PART},
{SPLIT_PART}
SELECT t.user_id, t.item_id, t.rating, t.label, t.rated_at, u.interaction_count, u.unique_items, u.first_active,
       u.last_active, u.avg_rating, u.std_rating, u.min_rating, u.max_rating, u.positive_rate, u.active_days,
       u.activity_tier, u.gender_enc, u.age, u.occupation, i.play_count, i.unique_users, i.avg_rating AS avg_rating_i,
       i.std_rating AS std_rating_i, i.ctr_proxy, i.popularity_tier, i.year, i.genres, q.all_seq, q.pos_seq, q.seq_len,
       q.pos_seq_len
FROM split t LEFT JOIN user_features u USING (user_id) LEFT JOIN item_features i USING (item_id)
     LEFT JOIN sequences q USING (user_id)
WHERE t.split = 'test'"""

RATINGS_RUN_SUMMARY_SQL = f"""WITH {CLEANED_RATINGS_CTES},{USER_FEATURES_PART},{ITEM_FEATURES_PART},{SEQUENCES_PART},
{SPLIT_PART}
SELECT 'raw_rows' AS metric, CAST((SELECT count(*) FROM rating_log) AS DOUBLE) AS value
UNION ALL SELECT 'cleaned_rows', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM cleaned)
UNION ALL SELECT 'items', (SELECT count(DISTINCT item_id) FROM cleaned)
UNION ALL SELECT 'test_rows', (SELECT count(*) FROM split WHERE split = 'test')
UNION ALL SELECT 'user_feature_columns', 15
UNION ALL SELECT 'item_feature_columns', 9
UNION ALL SELECT 'store_keys', (SELECT count(*) FROM user_features) + (SELECT count(*) FROM item_features)
                               + (SELECT count(*) FROM sequences)
UNION ALL SELECT 'mean_seq_len', (SELECT avg(seq_len) FROM sequences)
UNION ALL SELECT 'mean_pos_seq_len', (SELECT avg(pos_seq_len) FROM sequences)"""

_STORE_PART = """
user_rows AS (
  SELECT 'user:' || user_id AS key, 'user' AS kind, user_id AS entity_id,
         map_from_entries(list_filter([
           {'k': 'interaction_count', 'v': round_even(interaction_count::DOUBLE, 6)},
           {'k': 'unique_items', 'v': round_even(unique_items::DOUBLE, 6)},
           {'k': 'first_active', 'v': round_even(first_active::DOUBLE, 6)},
           {'k': 'last_active', 'v': round_even(last_active::DOUBLE, 6)},
           {'k': 'avg_rating', 'v': round_even(avg_rating, 6)},
           {'k': 'std_rating', 'v': round_even(std_rating, 6)},
           {'k': 'min_rating', 'v': round_even(min_rating, 6)},
           {'k': 'max_rating', 'v': round_even(max_rating, 6)},
           {'k': 'positive_rate', 'v': round_even(positive_rate, 6)},
           {'k': 'active_days', 'v': round_even(active_days, 6)},
           {'k': 'activity_tier', 'v': round_even(activity_tier::DOUBLE, 6)},
           {'k': 'gender_enc', 'v': round_even(gender_enc::DOUBLE, 6)},
           {'k': 'age', 'v': round_even(age::DOUBLE, 6)},
           {'k': 'occupation', 'v': round_even(occupation::DOUBLE, 6)}], lambda e: e.v IS NOT NULL)) AS features,
         CAST(NULL AS BIGINT[]) AS all_seq, CAST(NULL AS BIGINT[]) AS pos_seq, CAST(NULL AS INTEGER) AS seq_len
  FROM user_features),
item_rows AS (
  SELECT 'item:' || item_id, 'item', item_id,
         map_from_entries(list_concat(list_filter([
           {'k': 'play_count', 'v': round_even(play_count::DOUBLE, 6)},
           {'k': 'unique_users', 'v': round_even(unique_users::DOUBLE, 6)},
           {'k': 'avg_rating', 'v': round_even(avg_rating, 6)},
           {'k': 'std_rating', 'v': round_even(std_rating, 6)},
           {'k': 'ctr_proxy', 'v': round_even(ctr_proxy, 6)},
           {'k': 'popularity_tier', 'v': round_even(popularity_tier::DOUBLE, 6)},
           {'k': 'year', 'v': round_even(year, 6)}], lambda e: e.v IS NOT NULL),
           list_transform(genres, lambda g: {'k': 'genre_' || g, 'v': 1.0}))),
         CAST(NULL AS BIGINT[]), CAST(NULL AS BIGINT[]), CAST(NULL AS INTEGER)
  FROM item_features),
seq_rows AS (
  SELECT 'seq:' || user_id, 'seq', user_id, MAP {}::MAP(VARCHAR, DOUBLE), all_seq, pos_seq, seq_len FROM sequences),
store AS (SELECT * FROM user_rows UNION ALL SELECT * FROM item_rows UNION ALL SELECT * FROM seq_rows)"""

PUBLISH_FEATURE_STORE_SQL = f"""WITH {CLEANED_RATINGS_CTES},{USER_FEATURES_PART},{ITEM_FEATURES_PART},{SEQUENCES_PART},
{_STORE_PART}
SELECT * FROM store"""

FEATURE_LOOKUP_SQL = f"""WITH {CLEANED_RATINGS_CTES},{USER_FEATURES_PART},{ITEM_FEATURES_PART},{SEQUENCES_PART},
{_STORE_PART},
ids AS (SELECT DISTINCT user_id FROM impressions)
SELECT i.user_id, u.features IS NOT NULL AS found, coalesce(u.features, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS features,
       coalesce(s.all_seq, []::BIGINT[]) AS all_seq, CAST(len(coalesce(s.all_seq, []::BIGINT[])) AS INTEGER) AS seq_len
FROM ids i LEFT JOIN store u ON u.kind = 'user' AND u.entity_id = i.user_id
           LEFT JOIN store s ON s.kind = 'seq' AND s.entity_id = i.user_id"""
