"""Drift monitoring jobs: feature stability between periods and between user cohorts."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import drift as D
from recspark.plans import watch as W
from recspark.sources.tables import read_table

BASELINE_END = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
CURRENT_START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
COHORT_SPLIT = dt.datetime(2025, 4, 14, tzinfo=dt.timezone.utc)
WATCH_FEATURES = ["watch_ratio", "play_duration", "video_duration"]
#: User features that are sums of doubles; the order of the rows decides their last digits.
AVERAGED_FEATURES = ["avg_watch_ratio", "std_watch_ratio", "positive_rate"]


def _epoch(t: dt.datetime) -> int:
    return calendar.timegm(t.utctimetuple())


def watch_periods(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw watch rows played before the baseline end and from the current start; null times in neither."""
    log = read_table(spark, data_dir, "watch_log")
    base = log.where(F.col("epoch_time") < _epoch(BASELINE_END))
    cur = log.where(F.col("epoch_time") >= _epoch(CURRENT_START))
    return base, cur


def psi_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of watch-log features between an early and a late period, ten equal-width bins."""
    base, cur = watch_periods(spark, data_dir)
    return D.psi_equal_width(spark, base, cur, WATCH_FEATURES).drop("_order")


def psi_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of watch-log features between an early and a late period, bins at baseline deciles."""
    base, cur = watch_periods(spark, data_dir)
    return D.psi_quantile(spark, base, cur, WATCH_FEATURES).drop("_order")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift status per watch-log feature, flagging the features that call for retraining.

    ``recspark.operators.drift.features_to_retrain`` turns the result into the
    list of feature names to retrain on.
    """
    base, cur = watch_periods(spark, data_dir)
    report = D.with_status(D.psi_quantile(spark, base, cur, WATCH_FEATURES))
    return report.select("feature", "psi", "status", "retrain")


def cohort_drift(spark: SparkSession, data_dir: str, split: dt.datetime = COHORT_SPLIT) -> DataFrame:
    """Drift of watch user features between users served early and users served late.

    Averages are read to 13 places, so that a user whose average lies on an edge is always inside it.
    """
    users = W.user_feature_table(spark, data_dir).withColumns({c: F.round(c, 13) for c in AVERAGED_FEATURES})
    imps = read_table(spark, data_dir, "impressions").select("user_id", "served_at")
    early = F.unix_micros("served_at") < F.lit(_epoch(split) * 1_000_000)
    base_users = imps.where(early).select("user_id").distinct()
    cur_users = imps.where(~early).select("user_id").distinct()
    base = users.join(base_users, "user_id", "left_semi")
    cur = users.join(cur_users, "user_id", "left_semi")
    cols = [c for c in W.USER_FEATURE_COLUMNS if c != "user_id"]
    report = D.with_status(D.psi_quantile(spark, base, cur, cols))
    return report.select("feature", "base_n", "cur_n", "out_of_range", "psi", "status", "retrain")


def stacked_values_sql(base: str, cur: str, features: list[str]) -> str:
    parts = []
    for f in features:
        parts.append(f"SELECT '{f}' AS f, 'base' AS side, CAST({f} AS DOUBLE) AS v FROM {base}")
        parts.append(f"SELECT '{f}', 'cur', CAST({f} AS DOUBLE) FROM {cur}")
    return "\n  UNION ALL ".join(parts)


def psi_quantile_sql(values_cte: str) -> str:
    """SQL CTEs computing quantile PSI from a CTE ``vals(f, side, v)``; the result CTE is ``psi_q``."""
    return f"""{values_cte},
clean AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
edges AS (
  SELECT f, list_sort(list_distinct(list_transform(
           quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]), lambda x: round(x, 9)))) AS e
  FROM clean WHERE side = 'base' GROUP BY f),
tagged AS (
  SELECT c.f, c.side,
         CASE WHEN c.v >= e[1] AND c.v <= e[len(e)]
              THEN len(list_filter(list_slice(e, 2, len(e) - 1), lambda x: x <= c.v)) END AS bin
  FROM clean c LEFT JOIN edges USING (f)),
totals AS (
  SELECT f, count_if(side = 'base') AS base_n, count_if(side = 'cur') AS cur_n,
         count_if(side = 'cur' AND bin IS NULL) AS out_of_range,
         count_if(side = 'base' AND bin IS NOT NULL) AS bt, count_if(side = 'cur' AND bin IS NOT NULL) AS ct
  FROM tagged GROUP BY f),
cnts AS (
  SELECT f, bin, count_if(side = 'base') AS cb, count_if(side = 'cur') AS cc FROM tagged WHERE bin IS NOT NULL
  GROUP BY f, bin),
grid AS (SELECT f, b AS bin FROM edges, range(0, greatest(len(e) - 1, 0)) t(b)),
shares AS (
  SELECT g.f, CASE WHEN coalesce(cb, 0) = 0 THEN 1e-6 ELSE cb / bt END AS pb,
              CASE WHEN coalesce(cc, 0) = 0 THEN 1e-6 ELSE cc / ct END AS pc
  FROM grid g JOIN totals USING (f) LEFT JOIN cnts USING (f, bin)),
sums AS (SELECT f, sum((pc - pb) * ln(pc / pb)) AS s FROM shares GROUP BY f),
psi_q AS (
  SELECT t.f AS feature, base_n, cur_n, out_of_range,
         CASE WHEN base_n = 0 OR cur_n = 0 THEN NULL WHEN len(e) < 2 THEN 0.0 WHEN ct = 0 THEN NULL ELSE s END AS psi
  FROM totals t LEFT JOIN edges USING (f) LEFT JOIN sums USING (f))"""


STATUS_SQL = ("CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.2 THEN 'warn' "
              "ELSE 'alert' END")

_PERIOD_CTES = """
base_rows AS (SELECT * FROM watch_log WHERE epoch_time < 1738368000),
cur_rows AS (SELECT * FROM watch_log WHERE epoch_time >= 1740787200)"""

PSI_QUANTILE_SQL = "WITH " + psi_quantile_sql(
    f"{_PERIOD_CTES},\nvals AS (\n  {stacked_values_sql('base_rows', 'cur_rows', WATCH_FEATURES)})") + \
    "\nSELECT * FROM psi_q"

FEATURE_DRIFT_REPORT_SQL = "WITH " + psi_quantile_sql(
    f"{_PERIOD_CTES},\nvals AS (\n  {stacked_values_sql('base_rows', 'cur_rows', WATCH_FEATURES)})") + \
    f"\nSELECT feature, psi, {STATUS_SQL} AS status, coalesce(psi >= 0.2, false) AS retrain FROM psi_q"

PSI_EQUAL_WIDTH_SQL = f"""WITH {_PERIOD_CTES},
vals AS (
  {stacked_values_sql('base_rows', 'cur_rows', WATCH_FEATURES)}),
clean AS (SELECT * FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
rng AS (SELECT f, min(v) AS mn, max(v) AS mx, count_if(side = 'base') AS bn, count_if(side = 'cur') AS cn
        FROM clean GROUP BY f),
binned AS (
  SELECT c.f, c.side, CASE WHEN mx = mn THEN 0 ELSE least(CAST(floor((v - mn) / ((mx - mn) / 10.0)) AS INTEGER), 9) END
         AS b
  FROM clean c JOIN rng USING (f)),
cnt AS (SELECT f, b, count_if(side = 'base') AS cb, count_if(side = 'cur') AS cc FROM binned GROUP BY f, b),
grid AS (SELECT f, b FROM rng, range(10) t(b)),
sh AS (
  SELECT g.f, (coalesce(cb, 0) + 1e-8) / bn AS pb, (coalesce(cc, 0) + 1e-8) / cn AS pc
  FROM grid g JOIN rng USING (f) LEFT JOIN cnt USING (f, b))
SELECT f AS feature, bn AS base_n, cn AS cur_n, sum((pc - pb) * ln(pc / pb)) AS psi
FROM sh JOIN rng USING (f) GROUP BY f, bn, cn"""


def _cohort_sql() -> str:
    from recspark.plans.watch import WATCH_USER_FEATURES_SQL
    cols = [c for c in W.USER_FEATURE_COLUMNS if c != "user_id"]
    rounded = ", ".join(f"round({c}, 13) AS {c}" for c in AVERAGED_FEATURES)
    ctes = f"""uf AS (SELECT * REPLACE ({rounded}) FROM ({WATCH_USER_FEATURES_SQL})),
base_u AS (SELECT * FROM uf WHERE user_id IN (SELECT user_id FROM impressions WHERE served_at < TIMESTAMPTZ '2025-04-14 00:00:00+00')),
cur_u AS (SELECT * FROM uf WHERE user_id IN (SELECT user_id FROM impressions WHERE served_at >= TIMESTAMPTZ '2025-04-14 00:00:00+00')),
vals AS (
  {stacked_values_sql('base_u', 'cur_u', cols)})"""
    return ("WITH " + psi_quantile_sql(ctes) +
            f"\nSELECT feature, base_n, cur_n, out_of_range, psi, {STATUS_SQL} AS status, "
            "coalesce(psi >= 0.2, false) AS retrain FROM psi_q")


COHORT_DRIFT_SQL = _cohort_sql()
