"""Streaming jobs over the arriving watch and impression logs.

Each job runs its stream over what has arrived (an available-now trigger),
waits for it, and returns a scan of the table it maintains. Running a job
again resumes from its checkpoint: rows already written are not written
again, and new files in the source are picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.plans.watch import CLEANED_WATCH_CTES, MAX_SEQ_LEN
from recspark.session import output_path
from recspark.sources.tables import table_path
from recspark.streaming import ingest as S


def watch_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving watch rows to the raw watch table, each row_no once; returns the table."""
    source = table_path(data_dir, "watch_log")
    name = f"watch_raw_{S.source_tag(source)}"
    table = output_path(spark, f"streams/{name}")
    S.start_watch_ingest(spark, source, table, S.stream_checkpoint(spark, name)).awaitTermination()
    return spark.read.parquet(table).select(*S.RAW_WATCH_COLUMNS)


def served_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume, clicks and mean score per model version from the impression stream; returns the table."""
    source = table_path(data_dir, "impressions")
    name = f"serving_hourly_{S.source_tag(source)}"
    table = output_path(spark, f"streams/{name}")
    S.start_serving_monitor(spark, source, table, S.stream_checkpoint(spark, name)).awaitTermination()
    return S.read_hourly(spark, table)


def live_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's watch statistics and recent history, kept current from the watch stream; returns the table.

    Defined like the offline features, but no user or item is left out for having few plays.
    """
    source = table_path(data_dir, "watch_log")
    name = f"live_features_{S.source_tag(source)}"
    table = output_path(spark, f"streams/{name}")
    S.start_live_features(spark, source, table, S.stream_checkpoint(spark, name), MAX_SEQ_LEN).awaitTermination()
    return S.read_live_features(spark, table)


LIVE_USER_FEATURES_SQL = f"""WITH {CLEANED_WATCH_CTES},
plays AS (SELECT *, CAST(watch_ratio >= 0.5 AS INTEGER) AS label FROM w_dedup),
stats AS (
  SELECT user_id, count(*) AS interaction_count, avg(watch_ratio) AS avg_watch_ratio,
         coalesce(stddev_samp(watch_ratio), 0) AS std_watch_ratio, avg(label) AS positive_rate,
         max(watch_ratio) AS max_watch_ratio
  FROM plays GROUP BY user_id),
recent AS (
  SELECT user_id, item_id, label, row_number() OVER (
    PARTITION BY user_id, label ORDER BY epoch_time DESC NULLS FIRST, item_id DESC) AS in_label, row_number() OVER (
    PARTITION BY user_id ORDER BY epoch_time DESC NULLS FIRST, item_id DESC) AS r
  FROM plays),
seqs AS (
  SELECT user_id, list(item_id ORDER BY r DESC) FILTER (r <= 50) AS all_seq,
         list(item_id ORDER BY r DESC) FILTER (label = 1 AND in_label <= 50) AS pos_seq
  FROM recent GROUP BY user_id)
SELECT user_id, interaction_count, avg_watch_ratio, std_watch_ratio, positive_rate, max_watch_ratio,
       CAST((interaction_count > 10)::INT + (interaction_count > 50)::INT + (interaction_count > 200)::INT
            + (interaction_count > 500)::INT AS INTEGER) AS activity_tier,
       all_seq, coalesce(pos_seq, []::BIGINT[]) AS pos_seq
FROM stats JOIN seqs USING (user_id)"""

WATCH_STREAM_INGEST_SQL = """SELECT DISTINCT row_no, user_id, video_id AS item_id, play_duration, video_duration,
       epoch_time, watch_ratio, CAST(ingest_time AS TIMESTAMP) AS ingest_time,
       make_timestamp(CAST(round(epoch_time * 1000000) AS BIGINT)) AS event_time
FROM watch_log"""

SERVED_SCORE_STREAM_SQL = """WITH once AS (SELECT DISTINCT * FROM impressions)
SELECT model_version, date_trunc('hour', CAST(served_at AS TIMESTAMP)) AS hour, count(*) AS impressions,
       sum(clicked)::BIGINT AS clicks, sum(clicked) / count(*) AS ctr, avg(score) AS mean_score,
       count(score) AS scored
FROM once GROUP BY 1, 2"""
