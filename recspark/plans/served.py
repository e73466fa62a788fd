"""Training rows from served impressions, and a ranker for clicks and watch time that learns from them.

An impression's features hold only what had arrived when it was served: how often its user and its item had been
shown and clicked, and what the user had watched. Whatever arrives later, its own outcome included, stays out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import metrics as M
from recspark.operators import models as ML
from recspark.operators.common import with_scalars
from recspark.operators.known_before import latest_before, totals_before
from recspark.operators.ordering import with_group_positions
from recspark.plans import watch as W
from recspark.session import output_path
from recspark.sources.tables import read_table, write_stage

SAMPLE_COLUMNS = ["imp_id", "user_id", "item_id", "served_at", "score", "label", "watch_ratio", "user_shown", "user_ctr",
                  "item_shown", "item_ctr", "pos_seq"]
TEST_SHARE = 0.2
#: Feature groups and regularization that the ranker is tried with.
MULTI_TASK_SETTINGS = [(parts, reg) for parts in (["signals"], ["signals", "day"]) for reg in (0.0, 0.01)]


def build_served_samples(impressions: DataFrame, watch_log: DataFrame) -> DataFrame:
    """One training row for each ``imp_id``; see :func:`served_training_samples`."""
    shown = impressions.dropDuplicates(["imp_id"])
    known = shown.select("user_id", "item_id", "ingest_time", "clicked")
    rows = shown.drop("model_version")
    own = (F.col("ingest_time") < F.col("served_at")).cast("long")
    for side in ("user", "item"):
        counted = totals_before(rows, known, f"{side}_id", "served_at", "ingest_time", {
            f"{side}_shown": F.lit(1), f"{side}_clicks": F.col("clicked")})
        # an impression whose arrival is dated before its serving must not count itself
        rows = counted.withColumns({f"{side}_shown": F.col(f"{side}_shown") - own,
                                    f"{side}_clicks": F.col(f"{side}_clicks") - own * F.col("clicked")})
    ratio, time = F.col("watch_ratio"), F.col("epoch_time")
    plays = watch_log.where((ratio >= W.POSITIVE_RATIO) & ~F.isnan(ratio)).dropDuplicates(["row_no"]).select(
        "user_id", F.col("ingest_time").alias("at"), F.when(time.isNull(), 2).when(F.isnan(time), 1).otherwise(0).alias("untimed"),
        F.coalesce(F.nanvl(time, F.lit(0.0)), F.lit(0.0)).alias("time"), "video_id", "row_no")
    seqs = latest_before(shown.select("user_id", F.col("served_at").alias("at"), F.col("imp_id").alias("id")), plays,
                         "user_id", ["untimed", "time", "video_id", "row_no"], W.MAX_SEQ_LEN, ["video_id"])
    joined = rows.join(seqs.select(F.col("id").alias("imp_id"), F.col("video_id").alias("pos_seq")), "imp_id")
    rates = {f"{side}_ctr": F.when(F.col(f"{side}_shown") == 0, 0.0).otherwise(
        F.col(f"{side}_clicks") / F.greatest(F.col(f"{side}_shown"), F.lit(1))) for side in ("user", "item")}
    return joined.withColumns(rates).withColumn("label", F.col("clicked")).select(*SAMPLE_COLUMNS)


def served_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training row for each served impression, with what was known when it was served; writes the sample table.

    ``user_shown`` and ``item_shown`` count the earlier impressions that had arrived, ``user_ctr`` and ``item_ctr`` are
    their click rates (0 without any), and ``pos_seq`` lists the user's last 50 positive watches, oldest first.
    """
    samples = build_served_samples(read_table(spark, data_dir, "impressions"), read_table(spark, data_dir, "watch_log"))
    return write_stage(samples, spark, "serving/training_samples")


def multi_task_features(samples: DataFrame) -> DataFrame:
    """Add ``signals`` (score, history counts and rates) and ``day`` (days since the first impression) as arrays.

    A rate of few impressions says little. So each rate is scaled by n / (n + 10), and that factor is a signal too.
    """
    score = F.least(F.greatest(F.col("score"), F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = F.col("score").isNotNull() & ~F.isnan("score")
    signals = [F.when(scored, F.log(score / (1 - score))).otherwise(0.0), scored.cast("double"),
               F.size("pos_seq") / W.MAX_SEQ_LEN]
    for side in ("user", "item"):
        trust = F.col(f"{side}_shown") / (F.col(f"{side}_shown") + 10)
        signals += [trust, trust * F.col(f"{side}_ctr"), F.log1p(f"{side}_shown")]
    first = samples.agg(F.min("served_at").alias("_first"))
    days = (F.unix_micros("served_at") - F.unix_micros("_first")) / 86_400_000_000
    return with_scalars(samples, first).withColumns({"signals": F.array(*signals), "day": F.array(days)}).drop("_first")


def fit_tasks(rows: DataFrame, parts: list[str], reg: float) -> tuple:
    """One model for ``label`` and one for ``watched``, on the same features; rows without ``watched`` teach only the first."""
    featured = ML.row_features(rows, parts)
    return (ML.fit_rate(featured, "label", reg),
            ML.fit_rate(featured.where(F.col("watched").isNotNull()), "watched", reg))


def predict_tasks(tasks: tuple, rows: DataFrame, parts: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns plus ``p_click`` and ``p_watch``."""
    clicks = ML.predict(tasks[0], ML.row_features(rows, parts), [*keep, "features"]).withColumnRenamed("pred", "p_click")
    return ML.predict(tasks[1], clicks, [*keep, "p_click"]).withColumnRenamed("pred", "p_watch")


def two_task_loss(scored: DataFrame, watch_weight: float = 0.8) -> float:
    """Cross-entropy of clicks plus the weighted one of clipped watch ratios; infinite without rows."""
    loss = scored.agg((F.avg(M.binary_cross_entropy(F.col("label"), F.col("p_click"))) + watch_weight * F.coalesce(F.avg(
        M.binary_cross_entropy(F.col("watched"), F.col("p_watch"))), F.lit(0.0))).alias("loss")).first()["loss"]
    return float("inf") if loss is None else loss


def train_multi_task_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability and expected watch ratio of the latest 20 percent of served impressions, learned from the rest.

    Features and regularization are chosen by the joint loss on the latest 20 percent of the train rows, then both
    models are fitted on all train rows. Writes the two models and the scored test table.
    """
    samples = served_training_samples(spark, data_dir)
    ratio = F.nanvl(F.col("watch_ratio"), F.lit(None).cast("double"))
    placed = with_group_positions(multi_task_features(samples), [], ["served_at", "imp_id"], "_place", "_all")
    rows = placed.withColumn("watched", F.when(ratio.isNotNull(), F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)))) \
        .withColumn("_train", F.col("_all") - F.floor(F.col("_all") * TEST_SHARE)) \
        .select("imp_id", "label", "watch_ratio", "watched", "signals", "day", "_place", "_train")
    rows = write_stage(rows, spark, "models/multi_task_rows")
    train, test = rows.where("_place < _train"), rows.where("_place >= _train")
    is_later = F.col("_place") >= F.ceil(F.col("_train") * (1 - TEST_SHARE))
    earlier, later = train.where(~is_later), train.where(is_later)
    parts, reg = min(MULTI_TASK_SETTINGS, key=lambda setting: two_task_loss(predict_tasks(
        fit_tasks(earlier, *setting), later, setting[0], ["label", "watched"])))
    tasks = fit_tasks(train, parts, reg)
    for name, model in zip(("click", "watch"), tasks):
        model.write().overwrite().save(output_path(spark, f"models/multi_task_{name}"))
    return write_stage(predict_tasks(tasks, test, parts, ["imp_id", "label", "watch_ratio"]), spark, "models/multi_task_scored")


SERVED_TRAINING_SAMPLES_SQL = """WITH shown AS (SELECT DISTINCT * FROM impressions),
by_user AS (
  SELECT i.imp_id, count(*) AS user_shown, avg(k.clicked) AS user_ctr
  FROM shown i JOIN shown k ON k.user_id = i.user_id AND k.ingest_time < i.served_at AND k.imp_id <> i.imp_id
  GROUP BY i.imp_id),
by_item AS (
  SELECT i.imp_id, count(*) AS item_shown, avg(k.clicked) AS item_ctr
  FROM shown i JOIN shown k ON k.item_id = i.item_id AND k.ingest_time < i.served_at AND k.imp_id <> i.imp_id
  GROUP BY i.imp_id),
plays AS (SELECT DISTINCT * FROM watch_log WHERE watch_ratio >= 0.5 AND NOT isnan(watch_ratio)),
recent AS (
  SELECT i.imp_id, w.video_id, row_number() OVER (
    PARTITION BY i.imp_id ORDER BY w.epoch_time DESC NULLS FIRST, w.video_id DESC, w.row_no DESC) AS r
  FROM shown i JOIN plays w ON w.user_id = i.user_id AND w.ingest_time < i.served_at),
seqs AS (SELECT imp_id, list(video_id ORDER BY r DESC) AS pos_seq FROM recent WHERE r <= 50 GROUP BY imp_id)
SELECT imp_id, user_id, item_id, CAST(served_at AS TIMESTAMP) AS served_at, score, clicked AS label, watch_ratio,
       coalesce(user_shown, 0) AS user_shown, coalesce(user_ctr, 0.0) AS user_ctr,
       coalesce(item_shown, 0) AS item_shown, coalesce(item_ctr, 0.0) AS item_ctr,
       coalesce(pos_seq, []::BIGINT[]) AS pos_seq
FROM shown LEFT JOIN by_user USING (imp_id) LEFT JOIN by_item USING (imp_id) LEFT JOIN seqs USING (imp_id)"""
