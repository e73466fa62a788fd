"""Offline ranking and retrieval metrics over scored rows.

Scored rows carry ``label`` (0/1), ``pred`` and an optional ``scope`` column
that groups rows into independent evaluations (one per model version and
one for all rows). Every metric is exact and computed with aggregates and
skew-safe positions, never by collecting a user's or a scope's rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions.stats import binary_cross_entropy, clip
from recspark.operators.ordering import order_spec, top_k_per_group, with_group_positions


def ideal_dcg_prefix(k: int) -> list[float]:
    """IDCG for 1..k relevant items: cumulative sums of 1 / log2(i + 1)."""
    out, acc = [], 0.0
    for i in range(1, k + 1):
        acc += 1.0 / math.log2(i + 1)
        out.append(acc)
    return out


def ideal_dcg(hits: Column, k: int) -> Column:
    """IDCG for ``hits`` relevant items placed first, capped at ``k``; 0 for none."""
    table = F.array(*[F.lit(x) for x in ideal_dcg_prefix(k)])
    n = F.least(hits, F.lit(k))
    return F.when(n > 0, F.element_at(table, n.cast("int"))).otherwise(F.lit(0.0))


def with_scopes(scored: DataFrame, scope_col: str | None, all_label: str = "all") -> DataFrame:
    """One copy of each row per scope: its ``scope_col`` value and ``all_label``."""
    if scope_col is None:
        return scored.withColumn("scope", F.lit(all_label))
    return scored.withColumn("scope", F.explode(F.array(F.col(scope_col), F.lit(all_label))))


def auc(scored: DataFrame, group: Sequence[str] = ("scope",)) -> DataFrame:
    """Exact ROC AUC per group, ties counting half; 0.5 when one class is missing.

    Uses the rank-sum form: rows are numbered by ``pred`` within the group
    (skew-safe positions, so one huge group is spread over many tasks), tied
    predictions share their average rank, and
    AUC = (sum of positive ranks - P(P + 1) / 2) / (P N).
    Returns the group columns, ``rows``, ``positives`` and ``auc``.
    """
    group = list(group)
    pos = with_group_positions(scored.select(*group, "pred", "label", "_row_id"), group, ["pred", "_row_id"],
                               pos_col="_p")
    ties = pos.groupBy(*group, "pred").agg(
        F.min("_p").alias("_lo"), F.max("_p").alias("_hi"), F.count(F.lit(1)).alias("_n"),
        F.sum("label").alias("_pos"))
    per = ties.groupBy(*group).agg(
        F.sum("_n").alias("rows"), F.sum("_pos").alias("positives"),
        F.sum(F.col("_pos") * ((F.col("_lo") + F.col("_hi")) / 2.0 + 1.0)).alias("_rank_sum"))
    p = F.col("positives").cast("double")
    n = (F.col("rows") - F.col("positives")).cast("double")
    value = F.when((p == 0) | (n == 0), F.lit(0.5)).otherwise(
        (F.col("_rank_sum") - p * (p + 1) / 2.0) / (p * n))
    return per.select(*group, F.col("rows").cast("long"), F.col("positives").cast("long"), value.alias("auc"))


def gauc(scored: DataFrame, user_col: str = "user_id", group: Sequence[str] = ("scope",)) -> DataFrame:
    """Per-user AUC averaged with weights by the user's row count, per group.

    Users with a single class are skipped; a group where none remains has 0.
    Returns the group columns, ``users`` and ``gauc``.
    """
    group = list(group)
    per_user = auc(scored, [*group, user_col])
    qualified = per_user.where((F.col("positives") > 0) & (F.col("positives") < F.col("rows")))
    agg = qualified.groupBy(*group).agg(F.count(F.lit(1)).alias("users"),
                                        F.sum(F.col("auc") * F.col("rows")).alias("_w"),
                                        F.sum("rows").alias("_r"))
    groups = scored.select(*group).distinct()
    return groups.join(agg, group, "left").select(
        *group, F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce(F.col("_w") / F.col("_r"), F.lit(0.0)).alias("gauc"))


def log_loss(scored: DataFrame, group: Sequence[str] = ("scope",)) -> DataFrame:
    """Mean binary cross-entropy with p clipped to [1e-15, 1 - 1e-15]."""
    return scored.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg(binary_cross_entropy(F.col("label"), F.col("pred"))).alias("log_loss"))


def multi_task_loss(scored: DataFrame, watch_col: str = "watch_ratio", click_weight: float = 1.0,
                    watch_weight: float = 0.8, group: Sequence[str] = ("scope",)) -> DataFrame:
    """Weighted click and watch-ratio cross-entropies of one prediction.

    The watch target is the ratio clipped to [0, 1]; rows without it are left
    out of the watch term.
    """
    w = clip(F.col(watch_col).cast("double"), 0.0, 1.0)
    out = scored.groupBy(*group).agg(
        F.avg(binary_cross_entropy(F.col("label"), F.col("pred"))).alias("click_loss"),
        F.avg(F.when(w.isNotNull(), binary_cross_entropy(w, F.col("pred")))).alias("watch_loss"))
    return out.withColumn("loss", click_weight * F.col("click_loss") + watch_weight * F.col("watch_loss"))


def ranked_top(scored: DataFrame, k: int, user_col: str = "user_id", group: Sequence[str] = ("scope",),
               tiebreak: Sequence[str] = ("item_id", "_row_id")) -> DataFrame:
    """Each user's first ``k`` rows by pred descending, ties to the smaller tiebreak columns."""
    order = [order_spec("pred", ascending=False)] + [order_spec(c) for c in tiebreak]
    return top_k_per_group(scored, [*group, user_col], order, k, rank_col="rank")


def ranking_ndcg(scored: DataFrame, k: int = 10, ideal: str = "topk", user_col: str = "user_id",
                 group: Sequence[str] = ("scope",)) -> DataFrame:
    """Mean NDCG@k over users with at least one positive.

    ``ideal='topk'`` places only the positives found inside the top k first;
    ``ideal='all'`` uses all the user's positives, capped at k. A user with
    no positive in the top k scores 0.
    """
    group = list(group)
    keys = [*group, user_col]
    totals = scored.groupBy(*keys).agg(F.sum("label").alias("_all_pos")).where(F.col("_all_pos") > 0)
    top = ranked_top(scored, k, user_col, group)
    dcg = top.groupBy(*keys).agg(
        F.sum(F.col("label") / F.log2(F.col("rank") + 1.0)).alias("_dcg"),
        F.sum("label").alias("_top_pos"))
    per_user = totals.join(dcg, keys, "left")
    hits = F.col("_top_pos") if ideal == "topk" else F.col("_all_pos")
    idcg = ideal_dcg(F.coalesce(hits, F.lit(0)), k)
    per_user = per_user.withColumn("_ndcg", F.when(idcg > 0, F.coalesce("_dcg", F.lit(0.0)) / idcg)
                                   .otherwise(F.lit(0.0)))
    out = per_user.groupBy(*group).agg(F.count(F.lit(1)).alias("users"), F.avg("_ndcg").alias("ndcg"))
    return scored.select(*group).distinct().join(out, group, "left").select(
        *group, F.coalesce("users", F.lit(0)).cast("long").alias("users"), "ndcg")


def ranking_hit_rate(scored: DataFrame, k: int = 10, user_col: str = "user_id",
                     group: Sequence[str] = ("scope",)) -> DataFrame:
    """Share of users with a positive who have one among their top k rows."""
    group = list(group)
    keys = [*group, user_col]
    clicked = scored.groupBy(*keys).agg(F.max("label").alias("_any")).where(F.col("_any") > 0)
    top = ranked_top(scored, k, user_col, group).groupBy(*keys).agg(F.max("label").alias("_hit"))
    per_user = clicked.join(top, keys, "left")
    out = per_user.groupBy(*group).agg(F.count(F.lit(1)).alias("users"),
                                       F.avg(F.coalesce("_hit", F.lit(0)).cast("double")).alias("hit_rate"))
    return scored.select(*group).distinct().join(out, group, "left").select(
        *group, F.coalesce("users", F.lit(0)).cast("long").alias("users"), "hit_rate")


def user_ctr_ndcg(scored: DataFrame, k: int = 10, user_col: str = "user_id") -> DataFrame:
    """Per user: rows, CTR (mean label) and NDCG@k with the ideal from all labels.

    A user without a positive has NDCG 0 and is kept.
    """
    stats = scored.groupBy(user_col).agg(F.count(F.lit(1)).alias("rows"),
                                         F.avg(F.col("label").cast("double")).alias("ctr"),
                                         F.sum("label").alias("_pos"))
    top = ranked_top(scored, k, user_col, group=[])
    dcg = top.groupBy(user_col).agg(F.sum(F.col("label") / F.log2(F.col("rank") + 1.0)).alias("_dcg"))
    out = stats.join(dcg, user_col, "left")
    idcg = ideal_dcg(F.col("_pos"), k)
    return out.select(user_col, F.col("rows").cast("long"), "ctr",
                      F.when(idcg > 0, F.coalesce("_dcg", F.lit(0.0)) / idcg).otherwise(F.lit(0.0))
                      .alias(f"ndcg_{k}"))


def retrieval_metrics(recs: DataFrame, positives: DataFrame, users: DataFrame, ks: Sequence[int] = (10, 20, 50),
                      group: Sequence[str] = ()) -> DataFrame:
    """Recall, hit rate and NDCG at each k over the given users.

    ``recs`` has user_id, rank, item_id (plus ``group`` columns);
    ``positives`` distinct (user_id, item_id) held-out positives; ``users``
    the users to count (with ``group`` columns). A counted user without
    recommendations scores 0. The ideal DCG has min(positives, k) hits.
    """
    group = list(group)
    pos = positives.select("user_id", "item_id").distinct()
    counted = users.select(*group, "user_id").distinct().join(pos.select("user_id").distinct(), "user_id")
    n_pos = pos.groupBy("user_id").agg(F.count(F.lit(1)).alias("_npos"))
    hits = recs.select(*group, "user_id", "item_id", "rank").join(pos, ["user_id", "item_id"])
    ks_col = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    per_hit = hits.select(*group, "user_id", "rank", ks_col).where(F.col("rank") <= F.col("k")).groupBy(
        *group, "user_id", "k").agg(F.count(F.lit(1)).alias("_hits"),
                                    F.sum(1.0 / F.log2(F.col("rank") + 1.0)).alias("_dcg"))
    base = counted.join(n_pos, "user_id").select(*group, "user_id", "_npos", ks_col)
    per_user = base.join(per_hit, [*group, "user_id", "k"], "left").fillna({"_hits": 0, "_dcg": 0.0})
    idcg = F.lit(0.0)
    for k in ks:
        idcg = F.when(F.col("k") == k, ideal_dcg(F.col("_npos"), k)).otherwise(idcg)
    per_user = per_user.withColumn("_idcg", idcg)
    return per_user.groupBy(*group, "k").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.col("_hits") / F.col("_npos")).alias("recall"),
        F.avg((F.col("_hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("_dcg") / F.col("_idcg")).alias("ndcg")).select(
        *group, F.col("k").cast("int"), F.col("users").cast("long"), "recall", "hit_rate", "ndcg")


def _infonce(temperature: float):
    import numpy as np
    import pandas as pd

    def run(pdf):
        m = len(pdf)
        if m < 2:
            return pd.DataFrame({"batch": pd.Series(dtype="int64"), "m": pd.Series(dtype="int64"),
                                 "loss": pd.Series(dtype="float64")})
        u = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["uvec"]])
        v = np.vstack([np.asarray(x, dtype=np.float64) for x in pdf["ivec"]])
        logits = u @ v.T / temperature

        def ce(mat):
            mx = mat.max(axis=1, keepdims=True)
            lse = mx[:, 0] + np.log(np.exp(mat - mx).sum(axis=1))
            return float(np.mean(lse - np.diag(mat)))

        loss = (ce(logits) + ce(logits.T)) / 2.0
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], "m": [m], "loss": [loss]})
    return run


def contrastive_loss(pairs: DataFrame, users: DataFrame, items: DataFrame, batch_size: int = 1024,
                     temperature: float = 0.07) -> DataFrame:
    """Symmetric in-batch InfoNCE over consecutive batches of (user, item) pairs.

    ``users`` has user_id and vec, ``items`` item_id and vec; pairs without both vectors don't count. Pairs are
    ordered by user then item and cut into batches of ``batch_size`` by their ids alone, so no vector is sorted.
    Each batch is one bounded group scored with a NumPy matrix product. Batches with fewer than two pairs are
    skipped and the rest weigh equally.
    """
    pairs = pairs.select("user_id", "item_id").join(users.select("user_id"), "user_id", "left_semi").join(
        items.select("item_id"), "item_id", "left_semi")
    pos = with_group_positions(pairs, [], ["user_id", "item_id"], pos_col="_pos")
    batched = pos.select("user_id", "item_id", F.floor(F.col("_pos") / batch_size).cast("long").alias("batch")).join(
        users.select("user_id", F.col("vec").alias("uvec")), "user_id").join(
        items.select("item_id", F.col("vec").alias("ivec")), "item_id")
    per_batch = batched.groupBy("batch").applyInPandas(_infonce(temperature), "batch long, m long, loss double")
    total = pairs.agg(F.count(F.lit(1)).alias("pairs"))
    agg = per_batch.agg(F.count(F.lit(1)).alias("batches"), F.avg("loss").alias("loss"))
    from recspark.operators.common import with_scalars
    return with_scalars(total, agg).select(F.col("pairs").cast("long"),
                                           F.coalesce("batches", F.lit(0)).cast("long").alias("batches"), "loss")


def compare_strategies(results: dict[str, DataFrame], baseline: str) -> DataFrame:
    """Metrics of several retrieval strategies at one k, with percent recall lift over ``baseline``.

    Each value of ``results`` is a one-k output of :func:`retrieval_metrics`.
    The lift is 0 when the baseline recall is 0 or missing.
    """
    from recspark.operators.common import union_all, with_scalars
    tagged = union_all([df.select(F.lit(name).alias("strategy"), "users", "recall", "hit_rate", "ndcg")
                        for name, df in results.items()])
    base = tagged.where(F.col("strategy") == baseline).select(F.col("recall").alias("_base"))
    lift = F.when(F.col("_base") > 0, F.lit(100.0) * (F.col("recall") - F.col("_base")) / F.col("_base")) \
        .otherwise(F.lit(0.0))
    return with_scalars(tagged, base).select("strategy", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                                             "recall", "hit_rate", "ndcg", lift.alias("lift_pct"))
