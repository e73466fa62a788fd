import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from recspark.operators.known_before import latest_before, totals_before
from recspark.functions.stats import binary_cross_entropy
from recspark.plans import served as SV
from recspark.plans import streams as ST
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(SV.served_training_samples, SV.SERVED_TRAINING_SAMPLES_SQL),
                                     (ST.live_user_features, ST.LIVE_USER_FEATURES_SQL)], ids=["samples", "live"])
def test_matches_sql(spark, job, sql, scale):
    assert assert_same(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


@pytest.mark.parametrize("piece_rows", [7, 100_000])
def test_latest_before_in_pieces(spark, piece_rows):
    """Many small pieces, whose ends are passed on over several levels, give what one piece gives."""
    draw = random.Random(5)
    known = [(draw.randrange(3), draw.randrange(60), draw.randrange(20), i) for i in range(400)]
    asked = [(draw.randrange(4), draw.randrange(62), i) for i in range(80)]
    got = latest_before(spark.createDataFrame(asked, "k long, at long, id long"),
                        spark.createDataFrame(known, "k long, at long, played long, row long"),
                        "k", ["played", "row"], 5, ["row"], piece_rows).collect()
    want = {i: [r[1] for r in sorted((p, row) for o, a, p, row in known if o == k and a < at)[-5:]] for k, at, i in asked}
    assert {r.id: r.row for r in got} == want and len(got) == len(asked)


def test_totals_before_counts_strictly_earlier_rows(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    draw = random.Random(6)
    known = [(draw.randrange(3), draw.randrange(400), draw.randrange(2)) for _ in range(300)]
    asked = [(draw.randrange(4), draw.randrange(400), i) for i in range(60)]
    when = lambda rows: [(r[0], start + dt.timedelta(seconds=r[1]), r[2]) for r in rows]
    got = totals_before(spark.createDataFrame(when(asked), "k long, at timestamp, id long"),
                        spark.createDataFrame(when(known), "k long, came timestamp, hit long"),
                        "k", "at", "came", {"rows": F.lit(1), "hits": F.col("hit")}).collect()
    want = {i: (sum(o == k and a < at for o, a, _ in known), sum(h for o, a, h in known if o == k and a < at))
            for k, at, i in asked}
    assert {r.id: (r.rows, r.hits) for r in got} == want


def test_multi_task_ranker_beats_constants(spark):
    scored = SV.train_multi_task_ranker(spark, data_dir("sf0.01"))
    samples = SV.served_training_samples(spark, data_dir("sf0.01"))
    n = samples.count()
    assert scored.count() == scored.distinct().count() == int(n * 0.2)
    assert scored.where("p_click IS NULL OR p_watch IS NULL OR NOT p_click BETWEEN 0 AND 1 OR NOT p_watch BETWEEN 0 AND 1").isEmpty()
    first = samples.join(scored, "imp_id").agg(F.min("served_at")).first()[0]
    train = samples.join(scored, "imp_id", "left_anti")
    assert train.agg(F.max("served_at")).first()[0] <= first

    watched = F.least(F.greatest("watch_ratio", F.lit(0.0)), F.lit(1.0))
    watched = F.when(F.col("watch_ratio").isNotNull(), watched)
    clicks, watches = train.agg(F.avg("label"), F.avg(watched)).first()
    loss = lambda p, q: F.avg(binary_cross_entropy(F.col("label"), p)) + 0.8 * F.avg(binary_cross_entropy(watched, q))
    learned, constant = scored.agg(loss(F.col("p_click"), F.col("p_watch")), loss(F.lit(clicks), F.lit(watches))).first()
    assert learned < constant
