"""Jobs over served recommendations: ranking quality, experiments and score drift.

The impression log holds what the ranker served, its score and the outcome.
Scored rows are the impressions with replayed copies counted once (one row
per ``imp_id``) and rows without a score left out; ``pred`` is the score and
``label`` the click.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import drift as D
from recspark.operators import experiments as X
from recspark.operators import metrics as M
from recspark.operators.common import with_scalars
from recspark.operators.quality import histogram
from recspark.sources.tables import read_table, write_stage

SPLIT_DAY = dt.datetime(2025, 4, 14, tzinfo=dt.timezone.utc)
DEFAULT_EXPERIMENT = "rank_attention_v1"
OVERLAP_EXPERIMENTS = ("rank_attention_v1", "feed_diversity_mmr")
TARGETS = {"auc": (0.72, "above"), "gauc": (0.68, "above"), "log_loss": (0.50, "below")}


def scored_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per imp_id with a score: pred, label and the serving context."""
    imps = read_table(spark, data_dir, "impressions").dropDuplicates(["imp_id"])
    return imps.where(F.col("score").isNotNull()).select(
        F.col("imp_id").alias("_row_id"), "user_id", "item_id", "model_version", "served_at",
        F.col("score").alias("pred"), F.col("clicked").cast("int").alias("label"), "watch_ratio")


def _scoped(spark, data_dir):
    return M.with_scopes(scored_impressions(spark, data_dir), "model_version")


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of served scores against clicks, per model version and overall."""
    return M.auc(_scoped(spark, data_dir))


def gauc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted mean of per-user AUC, per model version and overall."""
    return M.gauc(_scoped(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of served scores, per model version and overall."""
    return M.log_loss(_scoped(spark, data_dir)).select("scope", F.col("rows").cast("long"), "log_loss")


def ranking_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG@10 of served scores with the ideal from positives inside the top 10."""
    return M.ranking_ndcg(_scoped(spark, data_dir), k=10, ideal="topk")


def ranking_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clicking users with a click among their top 10 served items by score."""
    return M.ranking_hit_rate(_scoped(spark, data_dir), k=10)


def multi_task_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click (weight 1.0) plus watch-ratio (weight 0.8) cross-entropy of served scores."""
    return M.multi_task_loss(_scoped(spark, data_dir)).select("scope", "click_loss", "watch_loss", "loss")


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking scorecard over all scored rows, each metric beside its target."""
    scored = M.with_scopes(scored_impressions(spark, data_dir), None)
    parts = [
        M.auc(scored).select(F.lit("auc").alias("metric"), F.col("auc").alias("value")),
        M.gauc(scored).select(F.lit("gauc").alias("metric"), F.col("gauc").alias("value")),
        M.log_loss(scored).select(F.lit("log_loss").alias("metric"), F.col("log_loss").alias("value")),
        M.ranking_ndcg(scored, 10).select(F.lit("ndcg_10").alias("metric"), F.col("ndcg").alias("value")),
        M.ranking_ndcg(scored, 20).select(F.lit("ndcg_20").alias("metric"), F.col("ndcg").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    target = F.lit(None).cast("double")
    direction = F.lit(None).cast("string")
    for name, (value, way) in TARGETS.items():
        target = F.when(F.col("metric") == name, F.lit(value)).otherwise(target)
        direction = F.when(F.col("metric") == name, F.lit(way)).otherwise(direction)
    out = out.withColumn("target", target).withColumn("direction", direction)
    meets = (F.when(F.col("direction") == "above", F.col("value") > F.col("target"))
             .when(F.col("direction") == "below", F.col("value") < F.col("target")))
    return out.withColumn("meets", meets)


SCORED_CTES = """
scored AS (
  SELECT imp_id, user_id, item_id, model_version, served_at, score AS pred, clicked AS label, watch_ratio
  FROM (SELECT DISTINCT * FROM impressions) WHERE score IS NOT NULL),
scoped AS (
  SELECT model_version AS scope, * FROM scored UNION ALL SELECT 'all' AS scope, * FROM scored)"""

AUC_SQL = f"""WITH {SCORED_CTES},
ranked AS (
  SELECT scope, label, rank() OVER (PARTITION BY scope ORDER BY pred)
         + (count(*) OVER (PARTITION BY scope, pred) - 1) / 2.0 AS r
  FROM scoped),
agg AS (SELECT scope, count(*) AS rows, sum(label) AS positives, sum(label * r) AS rs FROM ranked GROUP BY scope)
SELECT scope, rows, CAST(positives AS BIGINT) AS positives,
       CASE WHEN positives = 0 OR positives = rows THEN 0.5
            ELSE (rs - positives * (positives + 1) / 2.0) / (positives * (rows - positives)) END AS auc
FROM agg"""

GAUC_SQL = f"""WITH {SCORED_CTES},
ranked AS (
  SELECT scope, user_id, label, rank() OVER (PARTITION BY scope, user_id ORDER BY pred)
         + (count(*) OVER (PARTITION BY scope, user_id, pred) - 1) / 2.0 AS r
  FROM scoped),
per_user AS (
  SELECT scope, user_id, count(*) AS n, sum(label) AS p, sum(label * r) AS rs FROM ranked GROUP BY scope, user_id),
ok AS (SELECT *, (rs - p * (p + 1) / 2.0) / (p * (n - p)) AS a FROM per_user WHERE p > 0 AND p < n),
scopes AS (SELECT DISTINCT scope FROM scoped)
SELECT s.scope, count(ok.user_id) AS users, coalesce(sum(a * n) / sum(n), 0.0) AS gauc
FROM scopes s LEFT JOIN ok USING (scope) GROUP BY s.scope"""

BCE = "-(label * ln(least(greatest(pred, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(pred, 1e-15), 1 - 1e-15)))"

LOG_LOSS_SQL = f"""WITH {SCORED_CTES}
SELECT scope, count(*) AS rows, avg({BCE}) AS log_loss FROM scoped GROUP BY scope"""

MULTI_TASK_LOSS_SQL = f"""WITH {SCORED_CTES},
w AS (SELECT *, CASE WHEN watch_ratio IS NOT NULL THEN least(greatest(watch_ratio, 0.0), 1.0) END AS wt FROM scoped),
losses AS (
  SELECT scope, avg({BCE}) AS click_loss,
         avg(CASE WHEN wt IS NOT NULL THEN
             -(wt * ln(least(greatest(pred, 1e-15), 1 - 1e-15)) + (1 - wt) * ln(1 - least(greatest(pred, 1e-15), 1 - 1e-15)))
             END) AS watch_loss
  FROM w GROUP BY scope)
SELECT scope, click_loss, watch_loss, 1.0 * click_loss + 0.8 * watch_loss AS loss FROM losses"""


def _ndcg_sql(k: int, scope_from: str = "scoped") -> str:
    return f"""ranked AS (
  SELECT scope, user_id, label, row_number() OVER (PARTITION BY scope, user_id ORDER BY pred DESC, item_id, imp_id) AS rk
  FROM {scope_from}),
per_user AS (
  SELECT scope, user_id, sum(label) AS all_pos,
         sum(CASE WHEN rk <= {k} THEN label / log2(rk + 1) ELSE 0 END) AS dcg,
         sum(CASE WHEN rk <= {k} THEN label ELSE 0 END) AS top_pos
  FROM ranked GROUP BY scope, user_id),
scored_users AS (
  SELECT scope, CASE WHEN top_pos = 0 THEN 0.0
                     ELSE dcg / (SELECT sum(1 / log2(i + 1)) FROM range(1, CAST(top_pos AS BIGINT) + 1) t(i)) END AS v
  FROM per_user WHERE all_pos > 0),
scopes AS (SELECT DISTINCT scope FROM {scope_from})"""


RANKING_NDCG_SQL = f"""WITH {SCORED_CTES},
{_ndcg_sql(10)}
SELECT s.scope, count(v) AS users, avg(v) AS ndcg FROM scopes s LEFT JOIN scored_users USING (scope) GROUP BY s.scope"""

RANKING_HIT_RATE_SQL = f"""WITH {SCORED_CTES},
ranked AS (
  SELECT scope, user_id, label, row_number() OVER (PARTITION BY scope, user_id ORDER BY pred DESC, item_id, imp_id) AS rk
  FROM scoped),
per_user AS (
  SELECT scope, user_id, max(label) AS anyc, max(CASE WHEN rk <= 10 THEN label ELSE 0 END) AS hit
  FROM ranked GROUP BY scope, user_id),
scopes AS (SELECT DISTINCT scope FROM scoped),
agg AS (SELECT scope, count(*) AS users, avg(hit) AS hit_rate FROM per_user WHERE anyc > 0 GROUP BY scope)
SELECT s.scope, coalesce(users, 0) AS users, hit_rate FROM scopes s LEFT JOIN agg USING (scope)"""


# --------------------------------------------------------------------------- experiments

def experiment_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user click rate and NDCG@10 (ideal from all the user's labels): the unit of analysis."""
    return M.user_ctr_ndcg(scored_impressions(spark, data_dir), k=10)


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.assign_variants(read_table(spark, data_dir, "viewers"), read_table(spark, data_dir, "experiments"))


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewer's arm in every registered experiment; writes the assignment table."""
    return write_stage(assignments(spark, data_dir), spark, "experiments/assignments")


def assignment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per arm and the control share, per experiment."""
    return X.assignment_stats(assignments(spark, data_dir))


def assignment_overlap(spark: SparkSession, data_dir: str, exp_a: str = OVERLAP_EXPERIMENTS[0],
                       exp_b: str = OVERLAP_EXPERIMENTS[1]) -> DataFrame:
    """Viewers per pair of arms in two experiments, all four pairs shown.

    Both arms are computed on the same viewer row, so no join on users is
    needed; only the two registry rows are broadcast.
    """
    experiments = read_table(spark, data_dir, "experiments")
    X.require_experiments(experiments, [exp_a, exp_b])
    viewers = read_table(spark, data_dir, "viewers").select("user_id")
    ratios = experiments.where(F.col("exp_id").isin(exp_a, exp_b)).agg(
        F.max(F.when(F.col("exp_id") == exp_a, F.col("control_ratio"))).alias("_ra"),
        F.max(F.when(F.col("exp_id") == exp_b, F.col("control_ratio"))).alias("_rb"))
    both = with_scalars(viewers, ratios)
    _, arm_a = X.arm_of(F.col("user_id"), F.lit(exp_a), F.col("_ra"))
    _, arm_b = X.arm_of(F.col("user_id"), F.lit(exp_b), F.col("_rb"))
    counts = both.groupBy(arm_a.alias("arm_a"), arm_b.alias("arm_b")).agg(F.count(F.lit(1)).alias("users"))
    pairs = spark.createDataFrame([(a, b) for a in X.ARMS for b in X.ARMS], "arm_a string, arm_b string")
    return pairs.join(F.broadcast(counts), ["arm_a", "arm_b"], "left").select(
        "arm_a", "arm_b", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def _experiment_values(spark: SparkSession, data_dir: str, exp_ids=None) -> DataFrame:
    users = experiment_user_metrics(spark, data_dir)
    arms = assignments(spark, data_dir)
    if exp_ids is not None:
        arms = arms.where(F.col("exp_id").isin(*exp_ids))
    return arms.join(users, "user_id", "inner")


def experiment_ttest(spark: SparkSession, data_dir: str, exp_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Two-sided t-test and effect size of one experiment on per-user CTR and NDCG@10."""
    X.require_experiments(read_table(spark, data_dir, "experiments"), [exp_id])
    values = _experiment_values(spark, data_dir, [exp_id])
    return X.ttest(values, ["ctr", "ndcg_10"])


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The t-test of every registered experiment on every per-user metric; writes the report."""
    out = X.ttest(_experiment_values(spark, data_dir), ["ctr", "ndcg_10"], group=["exp_id"])
    return write_stage(out, spark, "experiments/report")


USER_METRICS_CTES = f"""{SCORED_CTES},
ranked_u AS (
  SELECT user_id, label, row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, item_id, imp_id) AS rk FROM scored),
user_metrics AS (
  SELECT user_id, count(*) AS rows, avg(label) AS ctr,
         CASE WHEN sum(label) = 0 THEN 0.0
              ELSE sum(CASE WHEN rk <= 10 THEN label / log2(rk + 1) ELSE 0 END)
                   / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(CAST(sum(label) AS BIGINT), 10) + 1) t(i))
         END AS ndcg_10
  FROM ranked_u GROUP BY user_id)"""

EXPERIMENT_USER_METRICS_SQL = f"WITH {USER_METRICS_CTES}\nSELECT * FROM user_metrics"

ASSIGN_CTES = """
assigned AS (
  SELECT e.exp_id, v.user_id,
         CAST(('0x' || md5(CAST(v.user_id AS VARCHAR) || '_' || e.exp_id))::UHUGEINT % 100 AS INTEGER) AS bucket,
         e.control_ratio
  FROM viewers v, experiments e),
arms AS (
  SELECT exp_id, user_id, bucket,
         CASE WHEN CAST(bucket AS DOUBLE) < control_ratio * 100.0 THEN 'control' ELSE 'treatment' END AS arm
  FROM assigned)"""

ASSIGN_VARIANTS_SQL = f"WITH {ASSIGN_CTES}\nSELECT exp_id, user_id, bucket, arm FROM arms"

ASSIGNMENT_STATS_SQL = f"""WITH {ASSIGN_CTES}
SELECT exp_id, count_if(arm = 'control') AS control, count_if(arm = 'treatment') AS treatment, count(*) AS total,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if(arm = 'control') / count(*) END AS control_pct
FROM arms GROUP BY exp_id"""

ASSIGNMENT_OVERLAP_SQL = f"""WITH {ASSIGN_CTES},
pairs AS (
  SELECT a.arm AS arm_a, b.arm AS arm_b FROM arms a JOIN arms b USING (user_id)
  WHERE a.exp_id = 'rank_attention_v1' AND b.exp_id = 'feed_diversity_mmr'),
grid(arm_a, arm_b) AS (VALUES ('control', 'control'), ('control', 'treatment'), ('treatment', 'control'),
                              ('treatment', 'treatment'))
SELECT g.arm_a, g.arm_b, count(p.arm_a) AS users FROM grid g LEFT JOIN pairs p USING (arm_a, arm_b)
GROUP BY g.arm_a, g.arm_b"""


def _ttest_sql(where: str, group_cols: str) -> str:
    sel = f"{group_cols}, " if group_cols else ""
    return f"""WITH {USER_METRICS_CTES}, {ASSIGN_CTES},
vals AS (
  SELECT a.exp_id, a.arm, m.ctr, m.ndcg_10 FROM arms a JOIN user_metrics m USING (user_id) {where}),
long AS (
  SELECT exp_id, arm, 'ctr' AS metric, ctr AS v FROM vals UNION ALL SELECT exp_id, arm, 'ndcg_10', ndcg_10 FROM vals),
agg AS (
  SELECT {sel}metric, count_if(arm = 'control') AS n1, count_if(arm = 'treatment') AS n2,
         avg(v) FILTER (WHERE arm = 'control') AS m1, avg(v) FILTER (WHERE arm = 'treatment') AS m2,
         var_samp(v) FILTER (WHERE arm = 'control') AS s1, var_samp(v) FILTER (WHERE arm = 'treatment') AS s2,
         var_pop(v) FILTER (WHERE arm = 'control') AS p1, var_pop(v) FILTER (WHERE arm = 'treatment') AS p2
  FROM long GROUP BY {sel}metric),
st AS (
  SELECT *, (coalesce(s1, 0) * (n1 - 1) + coalesce(s2, 0) * (n2 - 1)) / nullif(n1 + n2 - 2, 0) AS sp FROM agg)
SELECT {sel}metric, n1 AS ctrl_n, n2 AS trt_n, m1 AS ctrl_mean, m2 AS trt_mean,
       CASE WHEN m1 > 0 THEN 100.0 * (m2 - m1) / m1 ELSE 0.0 END AS lift,
       CASE WHEN n1 > 0 AND n2 > 0 AND n1 + n2 > 2 AND sp > 0 THEN (m2 - m1) / sqrt(sp * (1.0 / n1 + 1.0 / n2)) END
         AS t_stat,
       CAST(NULL AS DOUBLE) AS p_value, CAST(NULL AS BOOLEAN) AS significant,
       CASE WHEN (p1 + p2) / 2 > 0 THEN (m2 - m1) / sqrt((p1 + p2) / 2) WHEN (p1 + p2) / 2 = 0 THEN 0.0 END
         AS cohens_d
FROM st"""


# The p-value needs the incomplete beta function, which plain SQL lacks; the
# SQL versions leave it null and the tests check it separately.
EXPERIMENT_TTEST_PARTIAL_SQL = _ttest_sql("WHERE a.exp_id = 'rank_attention_v1'", "")
EXPERIMENT_REPORT_PARTIAL_SQL = _ttest_sql("", "exp_id")


# --------------------------------------------------------------------------- score drift

def score_periods(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT_DAY) -> tuple[DataFrame, DataFrame]:
    """Served scores before and from ``split``."""
    cut = calendar.timegm(split.utctimetuple())
    scores = scored_impressions(spark, data_dir).select(
        F.col("pred").alias("score"), (F.unix_micros("served_at") < F.lit(cut * 1_000_000)).alias("_early"))
    return scores.where(F.col("_early")).select("score"), scores.where(~F.col("_early")).select("score")


def prediction_drift(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT_DAY) -> DataFrame:
    """Served-score PSI (baseline deciles) between two periods, with 50-bin densities per period."""
    base, cur = score_periods(spark, data_dir, split)
    psi = D.with_status(D.psi_quantile(spark, base, cur, ["score"])).select("psi", "status", "retrain")
    parts = []
    for period, df in (("baseline", base), ("current", cur)):
        h = histogram(spark, df, "score", 50, lo=0.0, hi=1.0)
        total = h.agg(F.sum("cnt").alias("_n"))
        h = with_scalars(h, total).withColumn("density", F.try_divide(F.col("cnt"), F.col("_n") * 0.02))
        parts.append(h.select(F.lit(period).alias("period"), "bin", "cnt", "density"))
    return with_scalars(parts[0].unionByName(parts[1]), psi)
