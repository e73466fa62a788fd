"""A/B experiment assignment and analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.hashing import md5_mod
from recspark.functions.stats import student_t_two_sided_p

ARMS = ("control", "treatment")


def require_experiments(experiments: DataFrame, exp_ids: Sequence[str]) -> None:
    """Raise for an experiment id that is not registered (ids are case-sensitive)."""
    wanted = experiments.where(F.col("exp_id").isin(list(exp_ids))).select("exp_id").distinct()
    missing = sorted(set(exp_ids) - {r.exp_id for r in wanted.collect()})
    if missing:
        raise KeyError(f"unknown experiment(s): {missing}")


def arm_of(user_col, exp_id_col, ratio_col):
    """Bucket = MD5('<user>_<exp>') mod 100; control when bucket < ratio * 100."""
    bucket = md5_mod(F.concat(user_col.cast("string"), F.lit("_"), exp_id_col), 100)
    arm = F.when(bucket.cast("double") < ratio_col * F.lit(100.0), "control").otherwise("treatment")
    return bucket, arm


def assign_variants(users: DataFrame, experiments: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Every user's bucket and arm in every registered experiment.

    The result has a row for each user and experiment; the planner broadcasts the registry while it is small.
    """
    paired = users.select(user_col).crossJoin(experiments.select("exp_id", "control_ratio"))
    bucket, arm = arm_of(F.col(user_col), F.col("exp_id"), F.col("control_ratio"))
    return paired.select("exp_id", F.col(user_col).alias("user_id"), bucket.alias("bucket"), arm.alias("arm"))


def assignment_stats(assigned: DataFrame) -> DataFrame:
    """Users per arm, total and percent in control per experiment."""
    out = assigned.groupBy("exp_id").agg(F.count_if(F.col("arm") == "control").alias("control"),
                                         F.count_if(F.col("arm") == "treatment").alias("treatment"))
    total = F.col("control") + F.col("treatment")
    return out.select("exp_id", "control", "treatment", total.alias("total"),
                      F.when(total == 0, F.lit(0.0)).otherwise(100.0 * F.col("control") / total)
                      .alias("control_pct"))


def ttest(values: DataFrame, metric_cols: Sequence[str], group: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled-variance t-test of treatment minus control per metric.

    ``values`` has ``arm`` and one column per metric. All statistics come
    from one aggregate of counts, means and variances. Zero pooled variance
    or an empty arm gives null t and p and is not significant.
    """
    group = list(group)
    stacked = values.select(*group, "arm", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metric_cols])).alias("_m")) \
        .select(*group, "arm", "_m.metric", "_m.v")
    is_c, is_t = F.col("arm") == "control", F.col("arm") == "treatment"
    agg = stacked.groupBy(*group, "metric").agg(
        F.count(F.when(is_c, F.col("v"))).alias("ctrl_n"), F.count(F.when(is_t, F.col("v"))).alias("trt_n"),
        F.avg(F.when(is_c, F.col("v"))).alias("ctrl_mean"), F.avg(F.when(is_t, F.col("v"))).alias("trt_mean"),
        F.var_samp(F.when(is_c, F.col("v"))).alias("_vc"), F.var_samp(F.when(is_t, F.col("v"))).alias("_vt"),
        F.var_pop(F.when(is_c, F.col("v"))).alias("_pc"), F.var_pop(F.when(is_t, F.col("v"))).alias("_pt"))
    n1, n2 = F.col("ctrl_n"), F.col("trt_n")
    dof = n1 + n2 - 2
    pooled = (F.coalesce(F.col("_vc"), F.lit(0.0)) * (n1 - 1) + F.coalesce(F.col("_vt"), F.lit(0.0)) * (n2 - 1)) / dof
    diff = F.col("trt_mean") - F.col("ctrl_mean")
    valid = (n1 > 0) & (n2 > 0) & (dof > 0) & (pooled > 0)
    t = F.when(valid, diff / F.sqrt(pooled * (1.0 / n1 + 1.0 / n2)))
    p = F.when(valid, student_t_two_sided_p(t, dof.cast("double")))
    d_den = F.sqrt((F.col("_pc") + F.col("_pt")) / 2.0)
    return agg.select(
        *group, "metric", F.col("ctrl_n").cast("long"), F.col("trt_n").cast("long"), "ctrl_mean", "trt_mean",
        F.when(F.col("ctrl_mean") > 0, 100.0 * diff / F.col("ctrl_mean")).otherwise(F.lit(0.0)).alias("lift"),
        t.alias("t_stat"), p.alias("p_value"), F.coalesce(p < alpha, F.lit(False)).alias("significant"),
        F.when(d_den > 0, diff / d_den).when(d_den == 0, F.lit(0.0)).alias("cohens_d"))
