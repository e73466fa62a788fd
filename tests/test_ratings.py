import pytest

from recspark.plans import ratings as R
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (R.clean_ratings, R.CLEAN_RATINGS_SQL),
    (R.ratings_cleaning_funnel, R.RATINGS_CLEANING_FUNNEL_SQL),
    (R.ratings_user_features, R.RATINGS_USER_FEATURES_SQL),
    (R.ratings_item_features, R.RATINGS_ITEM_FEATURES_SQL),
    (R.ratings_sequences, R.RATINGS_SEQUENCES_SQL),
    (R.ratings_temporal_split, R.RATINGS_TEMPORAL_SPLIT_SQL),
    (R.hot_item_pool, R.HOT_ITEM_POOL_SQL),
    (R.monthly_volume, R.MONTHLY_VOLUME_SQL),
    (R.activity_band_distribution, R.ACTIVITY_BAND_DISTRIBUTION_SQL),
    (R.degree_distribution, R.DEGREE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))
