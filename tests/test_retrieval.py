import numpy as np
import pytest
from recspark.plans import retrieval as RP
from recspark.sources.tables import stage_path
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_query

CASES = [
    (RP.topk_inner_product, RP.TOPK_INNER_PRODUCT_SQL),
    (RP.retrieval_metrics, RP.RETRIEVAL_METRICS_SQL),
    (RP.popular_recall, RP.POPULAR_RECALL_SQL),
    (RP.model_inputs, RP.MODEL_INPUTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_random_recall(spark):
    d = data_dir("sf0.01")
    out = RP.random_recall(spark, d).toPandas()
    per = out.groupby("user_id").item_id.agg(["count", "nunique"])
    assert (per["count"] == per["nunique"]).all() and (per["count"] == 50).all()
    assert sorted(out[out.user_id == out.user_id.iloc[0]]["rank"]) == list(range(1, 51))


def test_ivf_recall_against_exact(spark):
    d = data_dir("sf0.01")
    exact = RP.topk_inner_product(spark, d).toPandas()
    approx = RP.ivf_topk(spark, d).toPandas()
    e = exact.groupby("user_id").item_id.apply(set)
    a = approx.groupby("user_id").item_id.apply(set)
    overlap = np.mean([len(a[u] & e[u]) / max(len(a[u]), 1) for u in a.index])
    assert overlap >= 0.8


def brute_mmr(cands, vecs, lam=0.7, n=10):
    ids = sorted(cands)
    chosen, out = [], []
    for _ in range(min(n, len(ids))):
        best, best_v = None, None
        for i in ids:
            if i in chosen:
                continue
            pen = max((float(np.dot(vecs[i], vecs[j])) for j in chosen), default=0.0)
            v = lam * cands[i] - (1 - lam) * pen
            if best_v is None or v > best_v:
                best, best_v = i, v
        chosen.append(best)
        out.append((best, best_v))
    return out


def test_mmr_matches_brute_force(spark):
    d = data_dir("sf0.001")
    got = RP.mmr_rerank(spark, d).toPandas()
    cand = RP.topk_inner_product(spark, d).toPandas()
    vecs = {r.item_id: np.asarray(r.vec, dtype=np.float64)
            for r in duckdb_query("SELECT * FROM item_vecs", d).itertuples()}
    for uid in got.user_id.unique()[:10]:
        c = cand[cand.user_id == uid]
        want = brute_mmr(dict(zip(c.item_id, c.score)), vecs)
        g = got[got.user_id == uid].sort_values("rank")
        assert list(g.item_id) == [w[0] for w in want]
        assert np.allclose(g.mmr, [w[1] for w in want])


def test_contrastive_loss_example(spark):
    from recspark.operators.metrics import contrastive_loss
    # made-up pairs: both matrices are the 2 x 2 identity, temperature 1
    vecs = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    users, items = (spark.createDataFrame(vecs, f"{key} long, vec array<double>") for key in ("user_id", "item_id"))
    pairs = spark.createDataFrame([(1, 1), (2, 2), (2, 3), (4, 1)], "user_id long, item_id long")
    row = contrastive_loss(pairs, users, items, temperature=1.0).collect()[0]
    assert row.pairs == 2 and row.batches == 1 and abs(row.loss - 0.313262) < 1e-6


def brute_attention(target, history, vecs):
    if not history:
        return np.zeros(64)
    s = np.vstack([vecs.get(h, np.zeros(64)) for h in history])
    a = s @ target
    w = np.exp(a - a.max())
    w /= w.sum()
    return w @ s


def test_attention_pool_matches_brute_force(spark):
    d = data_dir("sf0.001")
    inputs = RP.model_inputs(spark, d).toPandas()
    index = duckdb_query("SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) AS INTEGER) AS idx FROM "
                         "(SELECT DISTINCT item_id FROM read_parquet('" + stage_path(spark, "watch/cleaned") + "/*.parquet'))", d)
    item_of = dict(zip(index.idx, index.item_id))
    vecs = {r.item_id: np.asarray(r.vec, dtype=np.float64)
            for r in duckdb_query("SELECT * FROM item_vecs", d).itertuples()}
    got = RP.attention_pool(spark, d).toPandas().set_index(["user_id", "item_id"])
    assert len(got) == len(inputs) > 0
    for r in inputs.itertuples():
        history = [item_of[int(i)] for i, m in zip(r.seq, r.mask) if m == 1]
        want = brute_attention(np.asarray(r.item_vec, dtype=np.float64), history, vecs)
        assert np.allclose(np.asarray(got.loc[(r.user_id, r.item_id), "pooled"]), want, atol=1e-9)
