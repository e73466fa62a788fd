"""The implicit-feedback (watch) job chain: raw watch log to cleaned rows, features and model inputs.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame;
steps that publish a table write it below the session's output root. The
``*_SQL`` constants state the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import cleaning as C
from recspark.operators import encoding as EN
from recspark.operators import features as FE
from recspark.operators.ordering import order_spec, with_group_positions
from recspark.sources.tables import read_table, write_stage

RATIO_CAP = 5.0
POSITIVE_RATIO = 0.5
MIN_USER_ROWS, MIN_ITEM_ROWS = 10, 5
TEST_RATIO = 0.2
MAX_SEQ_LEN = 50
VEC_DIM = 64

CLEANED_COLUMNS = ["user_id", "item_id", "play_duration", "video_duration", "watch_ratio", "label",
                   "timestamp_unix", "event_time", "row_no"]


def watch_cleaning_stages(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    """(step, rows leaving it) for the watch cleaning chain, starting with the raw log.

    Missing ratios become 0 and every ratio is clamped to [0, 5] before the
    label and the dedup, so negative and very large ratios are kept, not
    dropped. Dedup keeps the largest ratio per (user, item), ties to the
    earliest arrival; the cold-start minimums are counted on the deduplicated
    rows and applied together.
    """
    log = C.fill_clip(C.normalize_keys(raw), "watch_ratio", 0.0, 0.0, RATIO_CAP)
    dedup = C.dedup_best(log, ["user_id", "item_id"], "watch_ratio", "row_no")
    warm = C.filter_cold_joint(dedup, "user_id", "item_id", MIN_USER_ROWS, MIN_ITEM_ROWS)
    return [("input", log), ("dedup", dedup), ("cold_joint", warm)]


def finish_cleaned_watch(rows: DataFrame) -> DataFrame:
    labelled = C.add_label(rows, "watch_ratio", POSITIVE_RATIO)
    return labelled.select("user_id", "item_id", "play_duration", "video_duration", "watch_ratio", "label",
                           F.col("epoch_time").alias("timestamp_unix"),
                           C.epoch_to_timestamp(F.col("epoch_time")).alias("event_time"), "row_no")


def clean_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled watch rows; writes the cleaned table and its funnel, replacing earlier ones."""
    stages = watch_cleaning_stages(read_table(spark, data_dir, "watch_log"))
    cleaned = write_stage(finish_cleaned_watch(stages[-1][1]), spark, "watch/cleaned")
    write_stage(C.cleaning_funnel(stages), spark, "watch/cleaning_funnel")
    return cleaned


def watch_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each watch cleaning step, then the total."""
    return C.cleaning_funnel(watch_cleaning_stages(read_table(spark, data_dir, "watch_log")))


CLEANED_WATCH_CTES = """
w AS (
  SELECT user_id, video_id AS item_id, play_duration, video_duration, epoch_time, row_no,
         least(greatest(coalesce(CASE WHEN isnan(watch_ratio) THEN NULL ELSE watch_ratio END, 0.0), 0.0), 5.0)
           AS watch_ratio
  FROM watch_log),
w_dedup AS (
  SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY watch_ratio DESC, row_no) = 1),
w_warm AS (
  SELECT * FROM w_dedup
  WHERE user_id IN (SELECT user_id FROM w_dedup GROUP BY user_id HAVING count(*) >= 10)
    AND item_id IN (SELECT item_id FROM w_dedup GROUP BY item_id HAVING count(*) >= 5)),
watch_cleaned AS (
  SELECT user_id, item_id, play_duration, video_duration, watch_ratio, CAST(watch_ratio >= 0.5 AS INTEGER) AS label,
         epoch_time AS timestamp_unix, make_timestamp(CAST(round(epoch_time * 1000000) AS BIGINT)) AS event_time,
         row_no
  FROM w_warm)"""

CLEAN_WATCH_SQL = f"WITH {CLEANED_WATCH_CTES}\nSELECT * FROM watch_cleaned"

WATCH_CLEANING_FUNNEL_SQL = f"""WITH {CLEANED_WATCH_CTES},
counts AS (
  SELECT 0 AS i, (SELECT count(*) FROM w) AS n
  UNION ALL SELECT 1, (SELECT count(*) FROM w_dedup)
  UNION ALL SELECT 2, (SELECT count(*) FROM w_warm)),
steps AS (
  SELECT 1 AS seq, 'dedup' AS step, (SELECT n FROM counts WHERE i = 0) AS rows_before,
         (SELECT n FROM counts WHERE i = 1) AS rows_after
  UNION ALL SELECT 2, 'cold_joint', (SELECT n FROM counts WHERE i = 1), (SELECT n FROM counts WHERE i = 2)
  UNION ALL SELECT 3, 'total', (SELECT n FROM counts WHERE i = 0), (SELECT n FROM counts WHERE i = 2))
SELECT CAST(seq AS INTEGER) AS seq, step, rows_before, rows_after, rows_before - rows_after AS removed,
       CASE WHEN rows_before = 0 THEN 0.0
            ELSE round_even(100.0 * (rows_before - rows_after) / rows_before, 2) END AS removed_pct
FROM steps"""


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_watch(spark, data_dir)


# --------------------------------------------------------------------------- features

USER_FEATURE_COLUMNS = ["user_id", "interaction_count", "avg_watch_ratio", "std_watch_ratio", "positive_rate",
                        "max_watch_ratio", "activity_tier", "is_low_active", "follow_count", "fan_count",
                        "friend_count", "register_days", "device_score"]
ITEM_FEATURE_COLUMNS = ["item_id", "play_count", "avg_watch_ratio", "ctr_proxy", "std_watch_ratio",
                        "popularity_tier", "tags", "show_cnt", "play_cnt", "complete_cnt", "like_cnt", "share_cnt",
                        "play_seconds"]


def build_user_features(cleaned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Watch statistics plus numeric profile columns, nulls as 0; only users in the log."""
    return FE.attach_side_numeric(FE.user_watch_stats(cleaned), profiles, "user_id").select(*USER_FEATURE_COLUMNS)


def build_item_features(cleaned: DataFrame, tags: DataFrame, daily: DataFrame) -> DataFrame:
    """Item watch statistics, popularity tier, tag flags and daily means."""
    tags = C.normalize_keys(tags)
    daily = C.normalize_keys(daily)
    return FE.watch_item_features(cleaned, tags, daily).select(*ITEM_FEATURE_COLUMNS)


def user_feature_table(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    cleaned = cleaned if cleaned is not None else _cleaned(spark, data_dir)
    out = build_user_features(cleaned, read_table(spark, data_dir, "viewer_profiles"))
    return write_stage(out, spark, "watch/user_features")


def watch_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user watch statistics plus numeric profile columns; writes the user feature table."""
    return user_feature_table(spark, data_dir)


def watch_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item watch statistics, popularity tier, tags and daily means; writes the item feature table."""
    out = build_item_features(_cleaned(spark, data_dir), read_table(spark, data_dir, "video_tags"),
                              read_table(spark, data_dir, "video_daily"))
    return write_stage(out, spark, "watch/item_features")


def sequence_table(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    cleaned = cleaned if cleaned is not None else _cleaned(spark, data_dir)
    return write_stage(FE.behavior_sequences(cleaned, "timestamp_unix", MAX_SEQ_LEN), spark, "watch/sequences")


def watch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last 50 watched items and last 50 positive ones; writes the sequence table."""
    return sequence_table(spark, data_dir)


WATCH_USER_FEATURES_SQL = f"""WITH {CLEANED_WATCH_CTES},
stats AS (
  SELECT user_id, count(*) AS interaction_count, avg(watch_ratio) AS avg_watch_ratio,
         coalesce(stddev_samp(watch_ratio), 0) AS std_watch_ratio, avg(label) AS positive_rate,
         max(watch_ratio) AS max_watch_ratio
  FROM watch_cleaned GROUP BY user_id)
SELECT s.user_id, interaction_count, avg_watch_ratio, std_watch_ratio, positive_rate, max_watch_ratio,
       CAST((interaction_count > 10)::INT + (interaction_count > 50)::INT + (interaction_count > 200)::INT
            + (interaction_count > 500)::INT AS INTEGER) AS activity_tier,
       coalesce(p.is_low_active, 0) AS is_low_active, coalesce(p.follow_count, 0) AS follow_count,
       coalesce(p.fan_count, 0) AS fan_count, coalesce(p.friend_count, 0) AS friend_count,
       coalesce(p.register_days, 0) AS register_days, coalesce(p.device_score, 0.0) AS device_score
FROM stats s LEFT JOIN viewer_profiles p USING (user_id)"""

WATCH_ITEM_FEATURES_SQL = f"""WITH {CLEANED_WATCH_CTES},
stats AS (
  SELECT item_id, count(*) AS play_count, avg(watch_ratio) AS avg_watch_ratio, avg(label) AS ctr_proxy,
         coalesce(stddev_samp(watch_ratio), 0) AS std_watch_ratio
  FROM watch_cleaned GROUP BY item_id),
edges AS (
  SELECT list_distinct(list_transform(quantile_cont(play_count, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]),
                                      lambda x: round(x, 9))) AS e FROM stats),
tiered AS (
  SELECT s.*, CAST(len(list_filter(e, lambda x: x > list_min(e) AND x < list_max(e) AND x < s.play_count))
                   AS INTEGER) AS popularity_tier
  FROM stats s, edges),
tokens AS (
  SELECT video_id AS item_id, trim(unnest(string_split(tag_list, ','))) AS tag FROM video_tags),
vocab AS (SELECT DISTINCT tag FROM tokens WHERE tag <> '' ORDER BY tag LIMIT 20),
item_tags AS (
  SELECT item_id, list_sort(list_distinct(list(tag))) AS tags FROM tokens WHERE tag IN (SELECT tag FROM vocab)
  GROUP BY item_id),
daily AS (
  SELECT video_id AS item_id, avg(show_cnt) AS show_cnt, avg(play_cnt) AS play_cnt, avg(complete_cnt) AS complete_cnt,
         avg(like_cnt) AS like_cnt, avg(share_cnt) AS share_cnt, avg(play_seconds) AS play_seconds
  FROM video_daily GROUP BY video_id)
SELECT t.item_id, play_count, avg_watch_ratio, ctr_proxy, std_watch_ratio, popularity_tier,
       coalesce(it.tags, []::VARCHAR[]) AS tags,
       coalesce(d.show_cnt, 0.0) AS show_cnt, coalesce(d.play_cnt, 0.0) AS play_cnt,
       coalesce(d.complete_cnt, 0.0) AS complete_cnt, coalesce(d.like_cnt, 0.0) AS like_cnt,
       coalesce(d.share_cnt, 0.0) AS share_cnt, coalesce(d.play_seconds, 0.0) AS play_seconds
FROM tiered t LEFT JOIN item_tags it USING (item_id) LEFT JOIN daily d USING (item_id)"""

WATCH_SEQUENCES_CTES = f"""{CLEANED_WATCH_CTES},
w_recent AS (
  SELECT user_id, item_id, label, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_unix DESC NULLS FIRST,
                                                     item_id DESC) AS r
  FROM watch_cleaned),
w_recent_pos AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_unix DESC NULLS FIRST,
                                              item_id DESC) AS r
  FROM watch_cleaned WHERE label = 1),
w_a AS (SELECT user_id, list(item_id ORDER BY r DESC) AS all_seq FROM w_recent WHERE r <= 50 GROUP BY user_id),
w_p AS (SELECT user_id, list(item_id ORDER BY r DESC) AS pos_seq FROM w_recent_pos WHERE r <= 50 GROUP BY user_id),
watch_seqs AS (
  SELECT w_a.user_id, all_seq, coalesce(pos_seq, []::BIGINT[]) AS pos_seq, CAST(len(all_seq) AS INTEGER) AS seq_len,
         CAST(len(coalesce(pos_seq, []::BIGINT[])) AS INTEGER) AS pos_seq_len
  FROM w_a LEFT JOIN w_p USING (user_id))"""

WATCH_SEQUENCES_SQL = f"WITH {WATCH_SEQUENCES_CTES}\nSELECT * FROM watch_seqs"


# --------------------------------------------------------------------------- holdout

def temporal_holdout(cleaned: DataFrame, test_ratio: float = TEST_RATIO) -> DataFrame:
    """Per user, the last max(1, floor(n * r)) rows in time are test, the rest train.

    Rows are ordered by ``timestamp_unix`` (nulls last), then item, and
    numbered with the skew-safe positions.
    """
    pos = with_group_positions(cleaned, ["user_id"], [order_spec("timestamp_unix", True, True), "item_id"],
                               pos_col="_pos", size_col="_n")
    n_test = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(test_ratio)))
    return pos.withColumn("split", F.when(F.col("_pos") >= F.col("_n") - n_test, "test").otherwise("train")) \
        .drop("_pos", "_n")


def holdout_table(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    cleaned = cleaned if cleaned is not None else _cleaned(spark, data_dir)
    split = write_stage(temporal_holdout(cleaned), spark, "watch/split")
    return split


def watch_temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest 20 percent of cleaned watch rows as test, the rest train; writes both tables."""
    split = holdout_table(spark, data_dir)
    write_stage(split.where(F.col("split") == "train").drop("split"), spark, "watch/train")
    write_stage(split.where(F.col("split") == "test").drop("split"), spark, "watch/test")
    return split.select("user_id", "item_id", "watch_ratio", "label", "timestamp_unix", "split")


HOLDOUT_CTES = f"""{CLEANED_WATCH_CTES},
w_ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_unix ASC NULLS LAST, item_id) - 1 AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM watch_cleaned),
holdout AS (
  SELECT user_id, item_id, watch_ratio, label, timestamp_unix,
         CASE WHEN pos >= n - greatest(1, floor(n * 0.2)) THEN 'test' ELSE 'train' END AS split
  FROM w_ordered)"""

WATCH_TEMPORAL_HOLDOUT_SQL = f"WITH {HOLDOUT_CTES}\nSELECT * FROM holdout"


# --------------------------------------------------------------------------- model inputs

def index_table(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    cleaned = cleaned if cleaned is not None else _cleaned(spark, data_dir)
    return write_stage(EN.dense_index(cleaned, "item_id"), spark, "watch/item_index")


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned watch items numbered 1, 2, ... in id order, 0 left for padding; writes the index table."""
    return index_table(spark, data_dir)


DENSE_INDEX_SQL = f"""WITH {CLEANED_WATCH_CTES}
SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) AS INTEGER) AS idx
FROM (SELECT DISTINCT item_id FROM watch_cleaned)"""

SCALED_COLUMNS = USER_FEATURE_COLUMNS[1:]


def scaled_user_features(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Min-max scale the user feature table, storing the bounds for reuse on other rows."""
    bounds = write_stage(EN.minmax_bounds(users, SCALED_COLUMNS), spark, "watch/user_feature_bounds")
    return EN.minmax_apply(users, bounds, SCALED_COLUMNS).select("user_id", *SCALED_COLUMNS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric watch user feature scaled to [0, 1]; the bounds are written for reuse."""
    return scaled_user_features(spark, user_feature_table(spark, data_dir))


MINMAX_SCALE_SQL = f"""WITH uf AS ({WATCH_USER_FEATURES_SQL})
SELECT user_id, {", ".join(
    f"CASE WHEN max({c}) OVER () > min({c}) OVER () THEN ({c} - min({c}) OVER ()) / (max({c}) OVER () - "
    f"min({c}) OVER ()) ELSE 0.0 END::DOUBLE AS {c}" for c in SCALED_COLUMNS)}
FROM uf"""


def build_encoded_sequences(seqs: DataFrame, index: DataFrame, length: int = MAX_SEQ_LEN) -> DataFrame:
    enc = EN.encode_sequence(seqs, index, "pos_seq")
    return enc.select("user_id", EN.pad_left(F.col("_enc"), length).alias("seq"),
                      EN.pad_mask(F.col("_enc"), length).alias("mask"),
                      F.least(F.size("_enc"), F.lit(length)).cast("int").alias("hist_len"))


def encoded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive watch histories as item indices, left-padded to 50 with a mask."""
    cleaned = _cleaned(spark, data_dir)
    return build_encoded_sequences(sequence_table(spark, data_dir, cleaned), index_table(spark, data_dir, cleaned))


ENCODED_SEQUENCES_SQL = f"""WITH {WATCH_SEQUENCES_CTES},
idx AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) AS INTEGER) AS idx
        FROM (SELECT DISTINCT item_id FROM watch_cleaned)),
ex AS (SELECT user_id, unnest(pos_seq) AS item_id, generate_subscripts(pos_seq, 1) AS p FROM watch_seqs),
enc AS (SELECT user_id, list(idx ORDER BY p) AS e FROM ex JOIN idx USING (item_id) GROUP BY user_id),
full_enc AS (SELECT s.user_id, coalesce(e, []::INTEGER[]) AS e FROM watch_seqs s LEFT JOIN enc USING (user_id))
SELECT user_id,
       list_concat(list_transform(range(50 - len(e)), lambda x: 0), e)::INTEGER[] AS seq,
       list_concat(list_transform(range(50 - len(e)), lambda x: 0), list_transform(e, lambda x: 1))::INTEGER[]
         AS mask,
       CAST(len(e) AS INTEGER) AS hist_len
FROM full_enc"""


def history_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length mean of the item vectors in each user's positive watch history."""
    seqs = sequence_table(spark, data_dir)
    return EN.mean_pool(seqs, read_table(spark, data_dir, "item_vecs"), VEC_DIM)


HISTORY_MEAN_POOL_SQL = f"""WITH {WATCH_SEQUENCES_CTES},
ex AS (SELECT user_id, unnest(pos_seq) AS item_id FROM watch_seqs),
j AS (SELECT ex.user_id, row_number() OVER () AS k, iv.vec FROM ex JOIN item_vecs iv USING (item_id)),
el AS (SELECT user_id, k, generate_subscripts(vec, 1) AS d, unnest(vec)::DOUBLE AS x FROM j),
means AS (SELECT user_id, d, sum(x) / count(*) AS m FROM el GROUP BY user_id, d),
norms AS (SELECT user_id, sqrt(sum(m * m)) AS nrm FROM means GROUP BY user_id),
pooled AS (
  SELECT user_id, list(m / greatest(nrm, 1e-12) ORDER BY d) AS vec FROM means JOIN norms USING (user_id)
  GROUP BY user_id),
counts AS (SELECT user_id, count(*) AS n FROM j GROUP BY user_id)
SELECT s.user_id, coalesce(p.vec, list_transform(range(64), lambda x: 0.0)) AS vec,
       CAST(coalesce(c.n, 0) AS INTEGER) AS hist_items
FROM watch_seqs s LEFT JOIN pooled p USING (user_id) LEFT JOIN counts c USING (user_id)"""


# --------------------------------------------------------------------------- samples

POOL_SIZE = 2000
NEGATIVE_RATIO = 4


def build_watch_negatives(train: DataFrame, cleaned: DataFrame, seed: int = 42) -> DataFrame:
    """Per user with n train rows, floor(n * 4 / 2) unseen items uniformly and as many from the popular pool."""
    from recspark.operators.sampling import draw_distinct
    from recspark.plans.ratings import hot_pool
    per_user = train.groupBy("user_id").agg(
        F.floor(F.count(F.lit(1)) * NEGATIVE_RATIO / 2).cast("long").alias("k"),
        F.max("timestamp_unix").alias("timestamp_unix"))
    seen = train.select("user_id", "item_id")
    pool = hot_pool(cleaned, POOL_SIZE).select("item_id")
    uniform = draw_distinct(per_user.select("user_id", "k"), cleaned.select("item_id"), seen, seed, "uniform") \
        .withColumn("source", F.lit("uniform"))
    popular = draw_distinct(per_user.select("user_id", "k"), pool, seen, seed, "pool") \
        .withColumn("source", F.lit("pool"))
    drawn = uniform.unionByName(popular)
    return drawn.join(per_user.select("user_id", "timestamp_unix"), "user_id").select(
        "user_id", "item_id", F.lit(0.0).alias("watch_ratio"), F.lit(0).cast("int").alias("label"),
        "timestamp_unix", "source")


#: The cleaned rows and the negatives drawn for them, per application and data folder.
_NEGATIVES: dict[tuple[str, str], tuple[DataFrame, DataFrame]] = {}


def negative_table(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The written negative-sample table of one data folder.

    The draws are seeded, so within one application the table is reused while
    the cleaned rows are the same version (the sampler cuts its lineage with
    checkpoints, so its plans never compare equal).
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    cleaned = cleaned if cleaned is not None else _cleaned(spark, data_dir)
    if key not in _NEGATIVES or _NEGATIVES[key][0] is not cleaned:
        split = holdout_table(spark, data_dir, cleaned)
        negatives = build_watch_negatives(split.where(F.col("split") == "train"), cleaned)
        _NEGATIVES[key] = cleaned, write_stage(negatives, spark, "watch/negative_samples")
    return _NEGATIVES[key][1]


def watch_negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen items per user drawn uniformly and from the popular pool, as implicit negatives; writes the table."""
    return negative_table(spark, data_dir)


TRAIN_COLUMNS = ["user_id", "item_id", "watch_ratio", "label", "timestamp_unix"]


def training_rows(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    from recspark.operators.sampling import seeded_shuffle
    cleaned = cleaned if cleaned is not None else _cleaned(spark, data_dir)
    split = holdout_table(spark, data_dir, cleaned)
    train = split.where(F.col("split") == "train")
    negatives = negative_table(spark, data_dir, cleaned)
    rows = train.select(*TRAIN_COLUMNS, F.lit(False).alias("sampled")).unionByName(
        negatives.select(*TRAIN_COLUMNS, F.lit(True).alias("sampled")))
    return write_stage(seeded_shuffle(rows), spark, "watch/training_samples")


def watch_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed train row plus the sampled negatives, in a seeded shuffle; writes the table."""
    return training_rows(spark, data_dir)


def embeddings_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item vectors rebuilt from their flat per-dimension export (a lossless round trip)."""
    from recspark.sources.store import embeddings_from_wide as from_wide
    from recspark.sources.store import embeddings_to_wide
    wide = embeddings_to_wide(read_table(spark, data_dir, "item_vecs"), "item_id", "item_emb", VEC_DIM)
    return from_wide(wide, "item_id", "item_emb")


EMBEDDINGS_FROM_WIDE_SQL = "SELECT item_id, vec FROM item_vecs"
