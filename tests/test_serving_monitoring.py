import math

import duckdb
import pytest
from recspark.plans import monitoring as MO
from recspark.plans import serving as S
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_query


def test_cohort_drift(spark, tmp_path):
    """Watch ratios are rounded to quarters, so that sums and means don't depend on the order of rows."""
    for name, columns in (("watch_log", "* REPLACE (round(watch_ratio * 4) / 4 AS watch_ratio)"),
                          ("viewer_profiles", "*"), ("impressions", "*")):
        duckdb.execute(f"COPY (SELECT {columns} FROM read_parquet('{data_dir('sf0.01')}/{name}.parquet')) "
                       f"TO '{tmp_path}/{name}.parquet' (FORMAT parquet)")
    # engines compute the standard deviation by different formulas
    got = MO.cohort_drift(spark, str(tmp_path)).where("feature != 'std_watch_ratio'")
    assert assert_same(got, f"SELECT * FROM ({MO.COHORT_DRIFT_SQL}) WHERE feature != 'std_watch_ratio'", str(tmp_path)) > 5


def test_average_on_the_outer_edge_is_in_range(spark, tmp_path):
    """0.1 + 0.1 + 0.1 is a little over 0.3 in doubles, in any order, so user 6 has an average just over the edge 0.03."""
    tables = {
        "watch_log": """SELECT u AS user_id, v AS video_id, 10::BIGINT AS play_duration, 100::BIGINT AS video_duration,
                               1.7e9::DOUBLE AS epoch_time, (CASE WHEN u = 6 AND v < 3 THEN 0.1 ELSE 0 END)::DOUBLE AS watch_ratio,
                               u * 10 + v AS row_no FROM range(1, 7) a(u), range(10) b(v)""",
        "viewer_profiles": "SELECT u AS user_id, 1.0::DOUBLE AS device_score FROM range(1, 7) a(u)",
        "impressions": """SELECT u AS user_id, t AS served_at FROM range(1, 7) a(u),
                          (VALUES (TIMESTAMPTZ '2025-04-01 00:00:00+00'), (TIMESTAMPTZ '2025-04-20 00:00:00+00')) b(t)"""}
    for name, sql in tables.items():
        duckdb.execute(f"COPY ({sql}) TO '{tmp_path}/{name}.parquet' (FORMAT parquet)")
    row = MO.cohort_drift(spark, str(tmp_path)).where("feature = 'avg_watch_ratio'").first()
    assert (row.base_n, row.cur_n, row.out_of_range, row.psi) == (6, 6, 0, 0.0)


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p of Student's t by Simpson integration of the density (independent of the library)."""
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)

    def f(x):
        return c * (1 + x * x / dof) ** (-(dof + 1) / 2)

    a, b, n = 0.0, abs(t), 20000
    h = (b - a) / n
    s = f(a) + f(b) + sum((4 if i % 2 else 2) * f(a + i * h) for i in range(1, n))
    return 1.0 - 2.0 * s * h / 3.0


@pytest.mark.parametrize("job,sql", [(S.experiment_ttest, S.EXPERIMENT_TTEST_PARTIAL_SQL),
                                     (S.experiment_report, S.EXPERIMENT_REPORT_PARTIAL_SQL)])
def test_ttest_matches_sql_and_p_values(spark, job, sql):
    d = data_dir("sf0.01")
    got = job(spark, d).toPandas()
    want = duckdb_query(sql, d)
    keys = [c for c in ("exp_id", "metric") if c in got.columns]
    got, want = got.sort_values(keys).reset_index(drop=True), want.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(want)
    for col in ["ctrl_n", "trt_n", "ctrl_mean", "trt_mean", "lift", "t_stat", "cohens_d"]:
        for a, b in zip(got[col], want[col]):
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    for _, r in got.iterrows():
        if r.t_stat is None or math.isnan(r.t_stat):
            assert r.p_value is None or math.isnan(r.p_value)
            assert not r.significant
        else:
            p = t_two_sided_p(r.t_stat, r.ctrl_n + r.trt_n - 2)
            assert math.isclose(r.p_value, p, abs_tol=1e-6)
            assert r.significant == (r.p_value < 0.05)


def test_unknown_experiment_is_an_error(spark):
    with pytest.raises(KeyError):
        S.experiment_ttest(spark, data_dir("sf0.001"), exp_id="RANK_ATTENTION_V1")


def test_prediction_drift_shape(spark):
    out = S.prediction_drift(spark, data_dir("sf0.001")).toPandas()
    assert len(out) == 100
    for period in ("baseline", "current"):
        side = out[out.period == period]
        assert abs((side.density * 0.02).sum() - 1.0) < 1e-9
    assert out.psi.nunique() == 1
