"""Streaming jobs survive a restart and write each replayed row once.

The source folder is filled in two turns from slices of the watch and
impression tables; the second turn also replays copies of rows that the
first run already wrote.
"""

import os

import pyarrow.parquet as pq

from recspark.plans.streams import LIVE_USER_FEATURES_SQL
from recspark.streaming import ingest as S
from tests.conftest import data_dir
from tests.oracle import assert_same


def _fill(folder, table, turns):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(turns):
        pq.write_table(part, os.path.join(folder, f"part-{table}-{i}.parquet"))


def test_watch_ingest_restart_writes_each_row_once(spark, tmp_path):
    whole = pq.read_table(os.path.join(data_dir("sf0.001"), "watch_log.parquet"))
    cut = whole.num_rows // 2
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _fill(src, "a", [whole.slice(0, cut)])
    S.start_watch_ingest(spark, src, table, ckpt).awaitTermination()
    first = spark.read.parquet(table).count()
    _fill(src, "b", [whole.slice(cut), whole.slice(0, 40)])
    S.start_watch_ingest(spark, src, table, ckpt).awaitTermination()
    out = spark.read.parquet(table).toPandas()
    distinct = whole.to_pandas().drop_duplicates()
    assert first > 0
    assert len(out) == out.row_no.nunique() == distinct.row_no.nunique()
    assert sorted(out.row_no) == sorted(distinct.row_no)
    assert out.item_id.sum() == distinct.video_id.sum()


def test_serving_monitor_restart_counts_once(spark, tmp_path):
    whole = pq.read_table(os.path.join(data_dir("sf0.001"), "impressions.parquet"))
    cut = whole.num_rows // 3
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    _fill(src, "a", [whole.slice(0, cut)])
    S.start_serving_monitor(spark, src, table, ckpt).awaitTermination()
    _fill(src, "b", [whole.slice(cut), whole.slice(0, 25)])
    S.start_serving_monitor(spark, src, table, ckpt).awaitTermination()
    got = S.read_hourly(spark, table).toPandas()
    once = whole.to_pandas().drop_duplicates(subset=["imp_id"])
    assert got.impressions.sum() == len(once)
    assert got.clicks.sum() == once.clicked.sum()
    assert got.scored.sum() == once.score.notna().sum()
    assert ((got.ctr >= 0) & (got.ctr <= 1)).all()


def test_older_file_arriving_last_loses_nothing(spark, tmp_path):
    whole = pq.read_table(os.path.join(data_dir("sf0.001"), "watch_log.parquet"))
    cut = whole.num_rows // 2
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _fill(src, "late", [whole.slice(cut)])
    S.start_watch_ingest(spark, src, table, ckpt).awaitTermination()
    _fill(src, "early", [whole.slice(0, cut)])
    S.start_watch_ingest(spark, src, table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == whole.to_pandas().row_no.nunique()


def test_live_features_do_not_depend_on_batches(spark, tmp_path):
    """Rows in three turns, the latest first and some replayed, give what the whole table gives at once."""
    whole = pq.read_table(os.path.join(data_dir("sf0.001"), "watch_log.parquet"))
    third = whole.num_rows // 3
    turns = [[whole.slice(2 * third)], [whole.slice(0, third), whole.slice(2 * third, 50)], [whole.slice(third, third)]]
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "live"), str(tmp_path / "ckpt")
    for i, parts in enumerate(turns):
        _fill(src, f"turn{i}", parts)
        S.start_live_features(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    os.makedirs(tmp_path / "once")
    pq.write_table(whole, tmp_path / "once" / "watch_log.parquet")
    assert assert_same(S.read_live_features(spark, table), LIVE_USER_FEATURES_SQL, str(tmp_path / "once")) > 0
