"""Retrieval jobs over user and item vectors and the watch chain's held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators import encoding as EN
from recspark.operators import metrics as M
from recspark.operators import retrieval as RT
from recspark.operators import similarity as SIM
from recspark.operators.common import union_all
from recspark.plans import watch as W
from recspark.sources.tables import read_table, write_stage

RECALL_K = 200
BASELINE_K = 50
EVAL_KS = (10, 20, 50)
SIMILAR_K = 50
COMPARE_K = 20


def candidates(spark: SparkSession, data_dir: str, k: int = RECALL_K) -> DataFrame:
    out = RT.blocked_topk(read_table(spark, data_dir, "user_vecs"), read_table(spark, data_dir, "item_vecs"), k)
    return write_stage(out, spark, "retrieval/candidates")


def topk_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user with a vector, the 200 items with the largest inner product; writes the candidate table."""
    return candidates(spark, data_dir)


TOPK_INNER_PRODUCT_SQL = """WITH s AS (
  SELECT u.user_id, i.item_id,
         list_sum(list_transform(list_zip(u.vec, i.vec), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) AS score
  FROM user_vecs u, item_vecs i),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 200"""


def _holdout(spark, data_dir):
    return W.holdout_table(spark, data_dir)


def test_positives(split: DataFrame) -> DataFrame:
    return split.where((F.col("split") == "test") & (F.col("label") == 1)).select("user_id", "item_id").distinct()


def retrieval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, hit rate and NDCG at 10, 20 and 50 of vector retrieval against held-out positive watches."""
    split = _holdout(spark, data_dir)
    recs = candidates(spark, data_dir)
    users = read_table(spark, data_dir, "user_vecs").select("user_id")
    return M.retrieval_metrics(recs, test_positives(split), users, EVAL_KS)


RETRIEVAL_METRICS_SQL = None  # set below, once the candidate SQL exists


def popular_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent train items, the same list for every test user."""
    split = _holdout(spark, data_dir)
    train = split.where(F.col("split") == "train")
    users = split.where(F.col("split") == "test").select("user_id")
    return RT.popular_recall(train, users, BASELINE_K)


def random_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 distinct items drawn uniformly per test user from the cleaned watch items."""
    cleaned = W.clean_watch(spark, data_dir)
    split = W.holdout_table(spark, data_dir, cleaned)
    return RT.random_recall(cleaned.select("item_id"), split.where(F.col("split") == "test"), BASELINE_K)


def ivf_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-200 that searches the 10 nearest of 100 item clusters per user."""
    return RT.ivf_topk(read_table(spark, data_dir, "user_vecs"), read_table(spark, data_dir, "item_vecs"),
                       RECALL_K, nlist=100, nprobe=10)


def mmr_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top 200 candidates re-ranked to 10 by maximal marginal relevance (lambda 0.7)."""
    return RT.mmr_rerank(candidates(spark, data_dir), read_table(spark, data_dir, "item_vecs"), 0.7, 10)


def contrastive_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric in-batch contrastive loss of the given vectors over positive train pairs."""
    split = _holdout(spark, data_dir)
    pairs = split.where((F.col("split") == "train") & (F.col("label") == 1)).select("user_id", "item_id").distinct()
    return M.contrastive_loss(pairs, read_table(spark, data_dir, "user_vecs"), read_table(spark, data_dir, "item_vecs"))


# --------------------------------------------------------------------------- model inputs

def build_model_inputs(spark: SparkSession, data_dir: str, rows: DataFrame | None = None,
                       with_index: bool = False, with_history: bool = True):
    """Attach item index, scaled user features, both vectors and, if wanted, the padded history to rows.

    With ``with_index`` the item index table is returned too, so later steps
    reuse it instead of rewriting it.
    """
    cleaned = W.clean_watch(spark, data_dir)
    split = W.holdout_table(spark, data_dir, cleaned)
    if rows is None:
        rows = split.where(F.col("split") == "test").select("user_id", "item_id", "label")
    index = W.index_table(spark, data_dir, cleaned)
    scaled = W.scaled_user_features(spark, W.user_feature_table(spark, data_dir, cleaned))
    feats = scaled.select("user_id", F.array(*[F.col(c) for c in W.SCALED_COLUMNS]).alias("user_feats"))
    uv = read_table(spark, data_dir, "user_vecs").select("user_id", EN.as_double_vec(F.col("vec")).alias("user_vec"))
    iv = read_table(spark, data_dir, "item_vecs").select("item_id", EN.as_double_vec(F.col("vec")).alias("item_vec"))
    out = (rows.join(index, "item_id", "left").join(feats, "user_id", "left").join(uv, "user_id", "left")
           .join(iv, "item_id", "left"))
    history = []
    if with_history:
        seqs = W.build_encoded_sequences(W.sequence_table(spark, data_dir, cleaned), index)
        out = out.join(seqs.select("user_id", "seq", "mask"), "user_id", "left")
        zeros_seq = F.array_repeat(F.lit(0), W.MAX_SEQ_LEN)
        history = [F.coalesce(c, zeros_seq).alias(c) for c in ("seq", "mask")]
    result = out.select(
        "user_id", "item_id", *[c for c in rows.columns if c not in ("user_id", "item_id")],
        F.coalesce("idx", F.lit(0)).cast("int").alias("item_idx"),
        F.coalesce("user_feats", F.array_repeat(F.lit(0.0), len(W.SCALED_COLUMNS))).alias("user_feats"),
        F.coalesce("user_vec", EN.zeros(W.VEC_DIM)).alias("user_vec"),
        F.coalesce("item_vec", EN.zeros(W.VEC_DIM)).alias("item_vec"), *history)
    return (result, index) if with_index else result


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out watch rows with indices, scaled features, vectors and padded history, ready for scoring."""
    return build_model_inputs(spark, data_dir)


def attention_pool_rows(spark: SparkSession, data_dir: str, inputs: DataFrame, index: DataFrame) -> DataFrame:
    """Softmax-weighted sum of each row's history vectors, weights from dot products with the target.

    A user's history (at most 50 items) is built once as an array of vectors
    and joined to that user's rows; the scoring, softmax and pooling run as
    array functions inside the JVM.
    """
    iv = read_table(spark, data_dir, "item_vecs").select("item_id", EN.as_double_vec(F.col("vec")).alias("_s"))
    hist = inputs.select("user_id", "seq", "mask").dropDuplicates(["user_id"]).select(
        "user_id", F.posexplode(F.arrays_zip("seq", "mask")).alias("_p", "_e")).where(F.col("_e.mask") == 1) \
        .select("user_id", "_p", F.col("_e.seq").alias("idx"))
    hist = hist.join(index, "idx", "left").join(iv, "item_id", "left").withColumn(
        "_s", F.coalesce("_s", EN.zeros(W.VEC_DIM)))
    per_user = hist.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("_p", "_s"))).alias("_h")) \
        .select("user_id", F.transform("_h", lambda h: h["_s"]).alias("_hist"))
    rows = inputs.select("user_id", "item_id", "item_vec").join(per_user, "user_id", "left")
    # each step is its own projection, so every array is computed once per row
    # rather than re-derived inside the next step's lambdas
    scored = rows.select("user_id", "item_id", "_hist",
                         F.transform("_hist", lambda s: EN.dot(s, F.col("item_vec"))).alias("_a"))
    shifted = scored.select("user_id", "item_id", "_hist",
                            F.transform("_a", lambda a: F.exp(a - F.array_max("_a"))).alias("_e"))
    summed = shifted.select("user_id", "item_id", "_hist", "_e",
                            F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x).alias("_z"))
    weighted = summed.select("user_id", "item_id", "_hist",
                             F.transform("_e", lambda x: x / F.col("_z")).alias("_w"))
    pooled = F.aggregate(F.arrays_zip(F.col("_hist").alias("s"), F.col("_w").alias("w")), EN.zeros(W.VEC_DIM),
                         lambda acc, e: F.zip_with(acc, e["s"], lambda a, x: a + x * e["w"]))
    has_hist = F.coalesce(F.size("_hist"), F.lit(0)) > 0
    return weighted.select("user_id", "item_id",
                           F.when(has_hist, pooled).otherwise(EN.zeros(W.VEC_DIM)).alias("pooled"))


def attention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out row's history pooled with softmax weights from similarity to the target item."""
    inputs, index = build_model_inputs(spark, data_dir, with_index=True)
    return attention_pool_rows(spark, data_dir, inputs, index)


RETRIEVAL_METRICS_SQL = f"""WITH {W.HOLDOUT_CTES},
cand AS ({TOPK_INNER_PRODUCT_SQL}),
pos AS (SELECT DISTINCT user_id, item_id FROM holdout WHERE split = 'test' AND label = 1),
users AS (SELECT DISTINCT p.user_id FROM pos p JOIN user_vecs u USING (user_id)),
npos AS (SELECT user_id, count(*) AS n FROM pos GROUP BY user_id),
ks(k) AS (VALUES (10), (20), (50)),
hits AS (SELECT c.user_id, c.rank FROM cand c JOIN pos USING (user_id, item_id)),
per AS (
  SELECT u.user_id, ks.k, n.n,
         (SELECT count(*) FROM hits h WHERE h.user_id = u.user_id AND h.rank <= ks.k) AS h,
         coalesce((SELECT sum(1 / log2(h.rank + 1)) FROM hits h WHERE h.user_id = u.user_id AND h.rank <= ks.k), 0)
           AS dcg,
         (SELECT sum(1 / log2(i + 1)) FROM range(1, least(n.n, ks.k) + 1) t(i)) AS idcg
  FROM users u JOIN npos n USING (user_id), ks)
SELECT CAST(k AS INTEGER) AS k, count(*) AS users, avg(h / n) AS recall, avg(CASE WHEN h > 0 THEN 1.0 ELSE 0.0 END)
       AS hit_rate, avg(dcg / idcg) AS ndcg
FROM per GROUP BY k"""

POPULAR_RECALL_SQL = f"""WITH {W.HOLDOUT_CTES},
counts AS (SELECT item_id, count(*) AS cnt FROM holdout WHERE split = 'train' GROUP BY item_id),
top AS (SELECT item_id, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, item_id) AS INTEGER) AS rank FROM counts),
users AS (SELECT DISTINCT user_id FROM holdout WHERE split = 'test')
SELECT u.user_id, t.rank, t.item_id, t.cnt FROM users u, top t WHERE t.rank <= 50"""

MODEL_INPUTS_SQL = f"""WITH {W.WATCH_SEQUENCES_CTES},
w_ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_unix ASC NULLS LAST, item_id) - 1 AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM watch_cleaned),
holdout AS (
  SELECT user_id, item_id, label, CASE WHEN pos >= n - greatest(1, floor(n * 0.2)) THEN 'test' ELSE 'train' END AS split
  FROM w_ordered),
idx AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) AS INTEGER) AS idx
        FROM (SELECT DISTINCT item_id FROM watch_cleaned)),
uf AS ({W.MINMAX_SCALE_SQL.replace("WITH uf AS (", "SELECT * FROM (WITH uf AS (", 1)})),
ex AS (SELECT user_id, unnest(pos_seq) AS item_id, generate_subscripts(pos_seq, 1) AS p FROM watch_seqs),
enc AS (SELECT user_id, list(idx ORDER BY p) AS e FROM ex JOIN idx USING (item_id) GROUP BY user_id),
full_enc AS (SELECT s.user_id, coalesce(e, []::INTEGER[]) AS e FROM watch_seqs s LEFT JOIN enc USING (user_id)),
seqs AS (
  SELECT user_id, list_concat(list_transform(range(50 - len(e)), lambda x: 0), e)::INTEGER[] AS seq,
         list_concat(list_transform(range(50 - len(e)), lambda x: 0), list_transform(e, lambda x: 1))::INTEGER[] AS mask
  FROM full_enc)
SELECT h.user_id, h.item_id, h.label, coalesce(idx.idx, 0) AS item_idx,
       coalesce([{", ".join(f"uf.{c}" for c in W.SCALED_COLUMNS)}]::DOUBLE[],
                list_transform(range({len(W.SCALED_COLUMNS)}), lambda x: 0.0)) AS user_feats,
       coalesce(list_transform(u.vec, lambda x: x::DOUBLE), list_transform(range(64), lambda x: 0.0)) AS user_vec,
       coalesce(list_transform(i.vec, lambda x: x::DOUBLE), list_transform(range(64), lambda x: 0.0)) AS item_vec,
       coalesce(s.seq, list_transform(range(50), lambda x: 0)::INTEGER[]) AS seq,
       coalesce(s.mask, list_transform(range(50), lambda x: 0)::INTEGER[]) AS mask
FROM holdout h LEFT JOIN idx USING (item_id) LEFT JOIN uf ON uf.user_id = h.user_id
     LEFT JOIN user_vecs u ON u.user_id = h.user_id LEFT JOIN item_vecs i ON i.item_id = h.item_id
     LEFT JOIN seqs s ON s.user_id = h.user_id
WHERE h.split = 'test'"""


# --------------------------------------------------------------------------- item-to-item retrieval

def train_positive_pairs(split: DataFrame) -> DataFrame:
    return split.where((F.col("split") == "train") & (F.col("label") == 1)).select("user_id", "item_id").distinct()


def neighbor_table(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> DataFrame:
    split = split if split is not None else _holdout(spark, data_dir)
    out = SIM.item_similarity(train_positive_pairs(split), SIMILAR_K)
    return write_stage(out, spark, "retrieval/item_neighbors")


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's 50 most similar items by cosine co-occurrence of positive train watches; writes the table."""
    return neighbor_table(spark, data_dir)


def i2i_candidates(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None,
                   split: DataFrame | None = None) -> DataFrame:
    cleaned = cleaned if cleaned is not None else W.clean_watch(spark, data_dir)
    split = split if split is not None else W.holdout_table(spark, data_dir, cleaned)
    neighbors = neighbor_table(spark, data_dir, split)
    return SIM.i2i_recall(W.sequence_table(spark, data_dir, cleaned), neighbors, RECALL_K)


def i2i_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, 200 candidates scored by summed similarity to the items of the positive history."""
    return i2i_candidates(spark, data_dir)


def merge_recall_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candidate table for the ranker: what vectors, similar items and popularity suggest, with each one's rank.

    A pair that several channels suggest is one row. Writes the merged table.
    """
    channels = {"vector_rank": topk_inner_product, "i2i_rank": i2i_recall, "popular_rank": popular_recall}
    stacked = union_all(job(spark, data_dir).select("user_id", "item_id", F.col("rank").cast("int").alias(name))
                        for name, job in channels.items())
    merged = stacked.groupBy("user_id", "item_id").agg(*[F.min(name).alias(name) for name in channels])
    known = sum((F.col(name).isNotNull().cast("int") for name in channels), F.lit(0))
    return write_stage(merged.withColumn("channels", known), spark, "retrieval/merged_candidates")


def compare_retrievers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector, item-to-item and popularity retrieval at 20, with recall lift over the popular baseline."""
    cleaned = W.clean_watch(spark, data_dir)
    split = W.holdout_table(spark, data_dir, cleaned)
    pos = test_positives(split)
    pos_users = pos.select("user_id").distinct()
    vec_users = read_table(spark, data_dir, "user_vecs").select("user_id")
    test_users = split.where(F.col("split") == "test").select("user_id")
    strategies = {
        "vector": (candidates(spark, data_dir), vec_users),
        "i2i": (i2i_candidates(spark, data_dir, cleaned, split), pos_users),
        "popular": (RT.popular_recall(split.where(F.col("split") == "train"), test_users, BASELINE_K), pos_users),
    }
    return M.compare_strategies({name: M.retrieval_metrics(recs, pos, users, (COMPARE_K,))
                                 for name, (recs, users) in strategies.items()}, "popular")


ITEM_SIMILARITY_CTES = f"""{W.HOLDOUT_CTES},
tp AS (SELECT DISTINCT user_id, item_id FROM holdout WHERE split = 'train' AND label = 1),
n AS (SELECT item_id, count(*) AS n FROM tp GROUP BY item_id),
co AS (SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS co
       FROM tp a JOIN tp b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
sims AS (SELECT co.item_id, neighbor_id, co, co / sqrt(CAST(n1.n AS DOUBLE) * n2.n) AS sim
         FROM co JOIN n n1 ON n1.item_id = co.item_id JOIN n n2 ON n2.item_id = co.neighbor_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id) AS rank FROM sims),
neighbors AS (SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, co, sim FROM ranked WHERE rank <= 50)"""

ITEM_SIMILARITY_SQL = f"WITH {ITEM_SIMILARITY_CTES}\nSELECT * FROM neighbors"

SEQUENCE_TAIL_CTES = W.WATCH_SEQUENCES_CTES[len(W.CLEANED_WATCH_CTES) + 1:]

I2I_RECALL_CTES = f"""{ITEM_SIMILARITY_CTES},{SEQUENCE_TAIL_CTES},
hist AS (SELECT DISTINCT user_id, unnest(pos_seq) AS src FROM watch_seqs),
i2i_scores AS (SELECT h.user_id, nb.neighbor_id AS item_id, sum(nb.sim) AS score
               FROM hist h JOIN neighbors nb ON nb.item_id = h.src GROUP BY 1, 2),
i2i_ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
               FROM i2i_scores),
i2i AS (SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM i2i_ranked WHERE rank <= 200)"""

I2I_RECALL_SQL = f"WITH {I2I_RECALL_CTES}\nSELECT * FROM i2i"


def _metrics_at_20(recs: str, users: str) -> str:
    return f"""(SELECT count(*) AS users, avg(h / n) AS recall, avg(CASE WHEN h > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
        avg(dcg / idcg) AS ndcg FROM (
  SELECT u.user_id, np.n,
         (SELECT count(*) FROM {recs} r JOIN pos p USING (user_id, item_id)
          WHERE r.user_id = u.user_id AND r.rank <= 20) AS h,
         coalesce((SELECT sum(1 / log2(r.rank + 1)) FROM {recs} r JOIN pos p USING (user_id, item_id)
                   WHERE r.user_id = u.user_id AND r.rank <= 20), 0) AS dcg,
         (SELECT sum(1 / log2(i + 1)) FROM range(1, least(np.n, 20) + 1) t(i)) AS idcg
  FROM {users} u JOIN npos np USING (user_id)))"""


COMPARE_RETRIEVERS_SQL = f"""WITH {I2I_RECALL_CTES},
cand AS ({TOPK_INNER_PRODUCT_SQL}),
pos AS (SELECT DISTINCT user_id, item_id FROM holdout WHERE split = 'test' AND label = 1),
npos AS (SELECT user_id, count(*) AS n FROM pos GROUP BY user_id),
pos_users AS (SELECT DISTINCT user_id FROM pos),
vec_users AS (SELECT DISTINCT p.user_id FROM pos p JOIN user_vecs u USING (user_id)),
counts AS (SELECT item_id, count(*) AS cnt FROM holdout WHERE split = 'train' GROUP BY item_id),
top AS (SELECT item_id, row_number() OVER (ORDER BY cnt DESC, item_id) AS rank FROM counts),
test_users AS (SELECT DISTINCT user_id FROM holdout WHERE split = 'test'),
popular AS (SELECT u.user_id, t.rank, t.item_id FROM test_users u, top t WHERE t.rank <= 50),
m AS (
  SELECT 'vector' AS strategy, * FROM {_metrics_at_20('cand', 'vec_users')}
  UNION ALL SELECT 'i2i', * FROM {_metrics_at_20('i2i', 'pos_users')}
  UNION ALL SELECT 'popular', * FROM {_metrics_at_20('popular', 'pos_users')})
SELECT strategy, users, recall, hit_rate, ndcg,
       CASE WHEN (SELECT recall FROM m WHERE strategy = 'popular') > 0
            THEN 100 * (recall - (SELECT recall FROM m WHERE strategy = 'popular'))
                 / (SELECT recall FROM m WHERE strategy = 'popular')
            ELSE 0.0 END AS lift_pct
FROM m"""

MERGE_RECALL_CHANNELS_SQL = f"""WITH stacked AS (
  SELECT user_id, item_id, rank AS vector_rank, NULL AS i2i_rank, NULL AS popular_rank FROM ({TOPK_INNER_PRODUCT_SQL})
  UNION ALL SELECT user_id, item_id, NULL, rank, NULL FROM ({I2I_RECALL_SQL})
  UNION ALL SELECT user_id, item_id, NULL, NULL, rank FROM ({POPULAR_RECALL_SQL}))
SELECT user_id, item_id, min(vector_rank) AS vector_rank, min(i2i_rank) AS i2i_rank, min(popular_rank) AS popular_rank,
       CAST(count(vector_rank) + count(i2i_rank) + count(popular_rank) AS INTEGER) AS channels
FROM stacked GROUP BY user_id, item_id"""
