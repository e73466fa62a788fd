"""Profiling reports over the raw logs: size, missing values, duplicates, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import quality as Q
from recspark.sources.tables import read_table

# Age codes of the viewer table and their band labels.
AGE_LABELS = {1: "Under 18", 18: "18-24", 25: "25-34", 35: "35-44", 45: "45-49", 50: "50-55", 56: "56+"}
DUPLICATE_KEYS = [
    ("rating_log", ["user_id", "item_id"]),
    ("watch_log", ["user_id", "video_id"]),
    ("video_daily", ["video_id", "day"]),
    ("impressions", ["imp_id"]),
]


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, users, items, time range and positive rate of the raw rating and watch logs."""
    ratings = Q.dataset_summary(read_table(spark, data_dir, "rating_log"), "ratings", "user_id", "item_id",
                                "rated_at", "rating", 4.0)
    watch = Q.dataset_summary(read_table(spark, data_dir, "watch_log"), "watch", "user_id", "video_id",
                              "epoch_time", "watch_ratio", 0.5)
    return ratings.unionByName(watch)


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw logs against a five percent alert level."""
    return Q.null_report(read_table(spark, data_dir, "rating_log"), "rating_log").unionByName(
        Q.null_report(read_table(spark, data_dir, "watch_log"), "watch_log"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate rows of the raw logs by whole row and by natural key."""
    parts = []
    for table, key in DUPLICATE_KEYS:
        df = read_table(spark, data_dir, table)
        parts += [Q.duplicate_report(df, table), Q.duplicate_report(df, table, key)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of each numeric raw watch-log column."""
    return Q.numeric_summary(read_table(spark, data_dir, "watch_log"), exclude=["ingest_time"])


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers per age band in code order, with each band's share."""
    out = Q.value_distribution(read_table(spark, data_dir, "viewers"), "age", AGE_LABELS)
    return out.select(F.col("age").cast("int"), "label", F.col("users").cast("long"), "share")


def watch_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw watch ratios clipped to [0, 3] in 60 equal-width density bins."""
    log = read_table(spark, data_dir, "watch_log")
    # greatest/least skip nulls, so missing values are dropped before the clip
    present = log.where(F.col("watch_ratio").isNotNull() & ~F.isnan("watch_ratio"))
    clipped = present.select(F.least(F.greatest(F.col("watch_ratio"), F.lit(0.0)), F.lit(3.0)).alias("r"))
    return Q.density(Q.histogram(spark, clipped, "r", 60))


DATASET_SUMMARY_SQL = """
SELECT 'ratings' AS dataset, count(*) AS rows, 5 AS columns, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items, make_timestamp(min(rated_at) * 1000000) AS min_time,
       make_timestamp(max(rated_at) * 1000000) AS max_time,
       avg(CASE WHEN NOT isnan(rating) AND rating >= 4 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM rating_log
UNION ALL
SELECT 'watch', count(*), 8, count(DISTINCT user_id), count(DISTINCT video_id),
       make_timestamp(CAST(round(min(epoch_time) * 1000000) AS BIGINT)),
       make_timestamp(CAST(round(max(epoch_time) * 1000000) AS BIGINT)),
       avg(CASE WHEN NOT isnan(watch_ratio) AND watch_ratio >= 0.5 THEN 1.0 ELSE 0.0 END)
FROM watch_log"""


def _null_sql(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_float in cols:
        cond = f"{c} IS NULL OR isnan({c})" if is_float else f"{c} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count_if({cond}) AS missing, "
                     f"count(*) AS n FROM {table}")
    return "\n  UNION ALL ".join(parts)


NULL_REPORT_SQL = f"""WITH m AS (
  {_null_sql('rating_log', [('user_id', False), ('item_id', False), ('rating', True), ('rated_at', False),
                            ('line_no', False)])}
  UNION ALL
  {_null_sql('watch_log', [('user_id', False), ('video_id', False), ('play_duration', False),
                           ('video_duration', False), ('epoch_time', True), ('watch_ratio', True),
                           ('row_no', False), ('ingest_time', False)])}),
p AS (SELECT table_name, column_name, missing,
             CASE WHEN n = 0 THEN 0.0 ELSE round_even(100.0 * missing / n, 2) END AS missing_pct FROM m)
SELECT *, CASE WHEN missing_pct > 5 THEN 'alert' WHEN missing_pct > 0 THEN 'warn' ELSE 'ok' END AS status FROM p"""


def _dup_sql(table: str, key: list[str] | None) -> str:
    cols = "*" if key is None else ", ".join(key)
    name = "all" if key is None else "+".join(key)
    return (f"SELECT '{table}' AS table_name, '{name}' AS key_name, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) "
            f"AS duplicates")


DUPLICATE_REPORT_SQL = "WITH d AS (\n  " + "\n  UNION ALL ".join(
    _dup_sql(t, k) for table, key in DUPLICATE_KEYS for t, k in ((table, None), (table, key))) + \
    ")\nSELECT *, CASE WHEN duplicates > 0 THEN 'alert' ELSE 'ok' END AS status FROM d"


def _numeric_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
         min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
         max(v) AS max FROM (SELECT {v} AS v FROM watch_log)""")
    return "\nUNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = _numeric_sql(["user_id", "video_id", "play_duration", "video_duration", "epoch_time",
                                    "watch_ratio", "row_no"])

AGE_DISTRIBUTION_SQL = """WITH labels(age, label) AS (
  VALUES (1, 'Under 18'), (18, '18-24'), (25, '25-34'), (35, '35-44'), (45, '45-49'), (50, '50-55'), (56, '56+')),
c AS (SELECT l.age, l.label, count(*) AS users FROM viewers v JOIN labels l ON v.age = l.age GROUP BY l.age, l.label)
SELECT CAST(age AS INTEGER) AS age, label, users, users / sum(users) OVER () AS share FROM c"""

WATCH_RATIO_HISTOGRAM_SQL = """WITH v AS (
  SELECT least(greatest(watch_ratio, 0.0), 3.0) AS r FROM watch_log WHERE watch_ratio IS NOT NULL AND NOT isnan(watch_ratio)),
s AS (SELECT min(r) AS mn, max(r) AS mx, count(*) AS n FROM v),
b AS (SELECT CASE WHEN mx = mn THEN 0 ELSE least(CAST(floor((r - mn) / ((mx - mn) / 60.0)) AS INTEGER), 59) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin, mn + i * ((mx - mn) / 60.0) AS lo, mn + (i + 1) * ((mx - mn) / 60.0) AS hi, n
      FROM s, range(60) t(i))
SELECT g.bin, lo, hi, coalesce(cnt, 0) AS cnt,
       CASE WHEN n > 0 AND hi - lo > 0 THEN coalesce(cnt, 0) / (n * (hi - lo)) ELSE 0.0 END AS density
FROM g LEFT JOIN c USING (bin)"""
