"""Samples, the feature store and lookups: oracle comparisons plus sampling properties."""

import pytest
from recspark.plans import ratings as R
from recspark.plans import watch as W
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_query

CASES = [
    (R.ratings_test_samples, R.RATINGS_TEST_SAMPLES_SQL),
    (R.ratings_run_summary, R.RATINGS_RUN_SUMMARY_SQL),
    (R.publish_feature_store, R.PUBLISH_FEATURE_STORE_SQL),
    (R.feature_lookup, R.FEATURE_LOOKUP_SQL),
    (W.embeddings_from_wide, W.EMBEDDINGS_FROM_WIDE_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_ratings_negatives_properties(spark):
    d = data_dir("sf0.01")
    neg = R.ratings_negative_samples(spark, d).toPandas()
    split = duckdb_query("WITH " + R.CLEANED_RATINGS_CTES + "," + R.SPLIT_PART + " SELECT * FROM split", d)
    train = split[split.split == "train"]
    seen = set(zip(train.user_id, train.item_id))
    assert not any((u, i) in seen for u, i in zip(neg.user_id, neg.item_id))
    per_pos = neg.groupby("src_line_no").size()
    assert per_pos.max() <= 4
    positives = train[train.label == 1]
    assert set(per_pos.index) <= set(positives.line_no)
    assert (per_pos == 4).mean() > 0.95
    again = R.ratings_negative_samples(spark, d).toPandas()
    key = ["src_line_no", "item_id"]
    assert neg.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_watch_negatives_counts(spark):
    d = data_dir("sf0.01")
    neg = W.watch_negative_samples(spark, d).toPandas()
    hold = duckdb_query("WITH " + W.HOLDOUT_CTES + " SELECT * FROM holdout", d)
    train = hold[hold.split == "train"]
    n = train.groupby("user_id").size()
    n_items = hold.item_id.nunique()
    seen = train.groupby("user_id").item_id.apply(set)
    uni = neg[neg.source == "uniform"].groupby("user_id").item_id.agg(["count", "nunique"])
    for u, row in uni.iterrows():
        want = min(n[u] * 4 // 2, n_items - len(seen[u]))
        assert row["count"] == row["nunique"] == want
    assert not any(i in seen[u] for u, i in zip(neg.user_id, neg.item_id))
    pool = neg[neg.source == "pool"].groupby("user_id").item_id.agg(["count", "nunique"])
    assert (pool["count"] == pool["nunique"]).all()


def test_training_samples(spark):
    d = data_dir("sf0.001")
    ws = W.watch_training_samples(spark, d).toPandas()
    assert ws.sampled.any() and (~ws.sampled).any()
    assert (ws[ws.sampled].label == 0).all()
    rs = R.ratings_training_samples(spark, d).toPandas()
    assert (rs[~rs.sampled].label == 1).all() and (rs[rs.sampled].label == 0).all()
    assert "avg_rating_i" in rs.columns and len(rs.columns) == 32
