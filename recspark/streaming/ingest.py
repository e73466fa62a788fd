"""Structured Streaming jobs over arriving logs.

All jobs read their log as a file stream with a declared schema, so a new
file in the source folder is picked up by the next micro-batch and nothing
is inferred. Rows may arrive however late, in any order of files.

Replayed copies share their key (``row_no`` or ``imp_id``) and all their
times. A batch therefore drops the rows whose key is already written under
the same day, and reads only the days it touches. Each batch writes a folder
named by its number: a batch repeated after a failure replaces its own rows,
and no other files ever change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.cleaning import add_label, dedup_best, epoch_to_timestamp, fill_clip, normalize_keys
from recspark.operators.features import behavior_sequences, user_watch_stats
from recspark.session import checkpoint_root, output_path
from recspark.sources.schemas import IMPRESSIONS, WATCH_LOG

RAW_WATCH_COLUMNS = ["row_no", "user_id", "item_id", "play_duration", "video_duration", "epoch_time", "watch_ratio",
                     "ingest_time", "event_time"]
RATIO_CAP, POSITIVE_RATIO = 5.0, 0.5
#: Parts that the plays of each batch are written in, by user.
USER_PARTS = 64
LIVE_PLAYS = "user_id long, item_id long, watch_ratio double, epoch_time double, row_no long, batch_id long, part int"
LIVE_COLUMNS = ["user_id", "interaction_count", "avg_watch_ratio", "std_watch_ratio", "positive_rate", "max_watch_ratio",
                "activity_tier", "all_seq", "pos_seq"]
HOURLY_COLUMNS = ["model_version", "hour", "impressions", "clicks", "ctr", "mean_score", "scored"]


def source_tag(source: str) -> str:
    """A short stable name for a source path, so outputs of different sources never mix."""
    return hashlib.md5(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def file_stream(spark: SparkSession, schema, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source``, a table folder or a single Parquet file.

    A file stream watches a folder; for a single-file table the stream
    watches the file's folder, filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of one streaming query, on the cluster's shared checkpoint storage."""
    root = checkpoint_root(spark)
    base = root.rstrip("/") if root else output_path(spark, "_checkpoints")
    return f"{base}/streams/{name}"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def has_batches(spark: SparkSession, table: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batch_id=*")
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return found is not None and len(found) > 0


def append_new(batch: DataFrame, batch_id: int, table: str, key: str, time: str) -> DataFrame:
    """Write the rows of ``batch`` that ``table`` lacks, each ``key`` once, and return them.

    ``day`` is the day of ``time`` and partitions each batch's folder.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key]).withColumn("day", F.to_date(time))
    if has_batches(spark, table):
        # one value for each day in the batch
        days = [r.day for r in rows.select("day").distinct().collect()]
        written = spark.read.parquet(table).where((F.col("batch_id") != batch_id) & F.col("day").isin(days))
        rows = rows.join(written.select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("overwrite").partitionBy("day").parquet(batch_folder(table, batch_id))
    return spark.read.schema(rows.schema).parquet(batch_folder(table, batch_id))


def raw_watch_rows(rows: DataFrame) -> DataFrame:
    """Raw watch rows, renamed and with the event time added; nothing filtered."""
    return rows.select("row_no", "user_id", F.col("video_id").alias("item_id"), "play_duration", "video_duration",
                       "epoch_time", "watch_ratio", "ingest_time",
                       epoch_to_timestamp(F.col("epoch_time")).alias("event_time"))


def started(stream: DataFrame, handle, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_watch_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start appending arriving watch rows from ``source`` to the Parquet table ``table``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running. Returns the ``StreamingQuery``.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        append_new(raw_watch_rows(batch), batch_id, table, "row_no", "ingest_time")

    return started(file_stream(spark, WATCH_LOG, source, files_per_batch), ingest, checkpoint, available_now)


def best_plays(rows: DataFrame) -> DataFrame:
    """The one play that counts per user and item: the largest ratio, ties to the earliest arrival."""
    return dedup_best(rows, ["user_id", "item_id"], "watch_ratio", "row_no")


def features_of(plays: DataFrame, max_len: int) -> DataFrame:
    """Watch statistics and recent history of each user in ``plays``, one play per user and item."""
    labelled = add_label(plays, "watch_ratio", POSITIVE_RATIO)
    return user_watch_stats(labelled).join(behavior_sequences(labelled, "epoch_time", max_len), "user_id").select(
        *LIVE_COLUMNS)


def start_live_features(spark: SparkSession, source: str, table: str, checkpoint: str, max_len: int = 50,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Start keeping every user's features and history up to date from the watch stream.

    Each batch adds its best play per user and item to ``<table>/plays``, in parts by user. The features of the users
    it touches are then computed again from all their plays and go to ``<table>/features``, where a user's latest
    batch is the valid one. Only the parts of touched users are read. A copy that is replayed, or a play that is
    worse than an earlier one, changes nothing.
    """
    plays, features = f"{table}/plays", f"{table}/features"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = fill_clip(normalize_keys(batch), "watch_ratio", 0.0, 0.0, RATIO_CAP)
        new = best_plays(rows.select("user_id", "item_id", "watch_ratio", "epoch_time", "row_no"))
        parted = new.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int"))
        # the rebalance hint writes few files per part, and splits a part that one heavy user fills
        parted.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(batch_folder(plays, batch_id))
        written = batch.sparkSession.read.schema(LIVE_PLAYS).parquet(plays).where(F.col("batch_id") <= batch_id)
        users = written.where(F.col("batch_id") == batch_id).select("user_id", "part").distinct()
        # at most USER_PARTS numbers
        parts = [r.part for r in users.select("part").distinct().collect()]
        touched = written.where(F.col("part").isin(parts)).join(users.select("user_id"), "user_id", "left_semi")
        features_of(best_plays(touched.drop("batch_id", "part")), max_len).write.mode("overwrite").parquet(
            batch_folder(features, batch_id))

    return started(file_stream(spark, WATCH_LOG, source, files_per_batch), update, checkpoint, available_now)


def read_live_features(spark: SparkSession, table: str) -> DataFrame:
    """The features that :func:`start_live_features` keeps, one row per user."""
    rows = spark.read.parquet(f"{table}/features")
    latest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["user_id", "batch_id"]).select(*LIVE_COLUMNS)


def hourly_serving(rows: DataFrame) -> DataFrame:
    """Impressions, clicks, click rate and mean score (null when nothing was scored) per model version and hour."""
    counted = rows.groupBy("model_version", F.date_trunc("hour", F.col("served_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("impressions"), F.sum(F.col("clicked").cast("long")).alias("clicks"),
        F.avg("score").alias("mean_score"), F.count("score").alias("scored"))
    return counted.withColumn("ctr", F.col("clicks") / F.col("impressions")).select(*HOURLY_COLUMNS)


def start_serving_monitor(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start keeping hourly serving figures up to date from the impression stream.

    New impressions go to ``<table>/impressions``. The hours that they touch
    are counted again from all their impressions, and the new figures go to
    ``<table>/hourly``, where the latest batch of an hour is the valid one.
    """
    raw, hourly = f"{table}/impressions", f"{table}/hourly"

    def monitor(batch: DataFrame, batch_id: int) -> None:
        new = append_new(batch, batch_id, raw, "imp_id", "served_at")
        hours = new.select(F.date_trunc("hour", F.col("served_at")).alias("_hour")).distinct()
        # one value for each day in the batch
        days = [r.day for r in new.select("day").distinct().collect()]
        touched = batch.sparkSession.read.parquet(raw).where(F.col("day").isin(days)).join(
            hours, F.date_trunc("hour", F.col("served_at")) == F.col("_hour"), "left_semi")
        hourly_serving(touched).write.mode("overwrite").parquet(batch_folder(hourly, batch_id))

    return started(file_stream(spark, IMPRESSIONS, source, files_per_batch), monitor, checkpoint, available_now)


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The hourly figures that :func:`start_serving_monitor` keeps, one row per model version and hour."""
    rows = spark.read.parquet(f"{table}/hourly")
    latest = rows.groupBy("model_version", "hour").agg(F.max_by(
        F.struct(*HOURLY_COLUMNS[2:]), "batch_id").alias("_latest"))
    return latest.select("model_version", "hour", "_latest.*").select(*HOURLY_COLUMNS)
