import pytest

from recspark.plans import watch as W
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (W.clean_watch, W.CLEAN_WATCH_SQL),
    (W.watch_cleaning_funnel, W.WATCH_CLEANING_FUNNEL_SQL),
    (W.watch_user_features, W.WATCH_USER_FEATURES_SQL),
    (W.watch_item_features, W.WATCH_ITEM_FEATURES_SQL),
    (W.watch_sequences, W.WATCH_SEQUENCES_SQL),
    (W.watch_temporal_holdout, W.WATCH_TEMPORAL_HOLDOUT_SQL),
    (W.dense_index, W.DENSE_INDEX_SQL),
    (W.minmax_scale, W.MINMAX_SCALE_SQL),
    (W.encoded_sequences, W.ENCODED_SEQUENCES_SQL),
    (W.history_mean_pool, W.HISTORY_MEAN_POOL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))
