"""Stage tables: scans stay valid, and changed inputs give new results."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from recspark.plans import ratings as R
from recspark.session import output_path
from recspark.sources.tables import input_state, read_stage, write_stage
from tests.conftest import data_dir


def test_results_of_two_folders_are_both_readable(spark):
    first = R.hot_item_pool(spark, data_dir("sf0.001"))
    second = R.hot_item_pool(spark, data_dir("odd"))
    again = R.hot_item_pool(spark, data_dir("sf0.001"))
    assert sorted(first.collect()) == sorted(again.collect())
    assert second.count() > 0


def test_another_writer_leaves_earlier_scans_valid(spark):
    mine = write_stage(spark.range(5), spark, "stage-test")
    write_stage(spark.range(7), spark, "stage-test")
    assert mine.count() == 5
    assert read_stage(spark, "stage-test").count() == 7
    assert write_stage(spark.range(5), spark, "stage-test") is mine
    assert read_stage(spark, "stage-test").count() == 5


def test_growing_log_is_read_again(spark, tmp_path):
    log = pq.read_table(os.path.join(data_dir("sf0.01"), "rating_log.parquet"))
    folder = tmp_path / "growing"
    os.makedirs(folder / "rating_log.parquet")
    pq.write_table(log.slice(0, log.num_rows // 2), folder / "rating_log.parquet" / "a.parquet")
    half = R.clean_ratings(spark, str(folder)).count()
    pq.write_table(log.slice(log.num_rows // 2), folder / "rating_log.parquet" / "b.parquet")
    assert half < R.clean_ratings(spark, str(folder)).count() == R.clean_ratings(spark, data_dir("sf0.01")).count()


def test_single_file_table_beside_a_folder_table(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "folder.parquet"))
    part = next((tmp_path / "folder.parquet").glob("*.parquet"))
    (tmp_path / "single.parquet").write_bytes(part.read_bytes())
    rows = spark.read.parquet(str(tmp_path / "single.parquet"))
    assert [size for _, (size, _) in input_state(rows)] == [part.stat().st_size]


def test_a_cluster_writes_below_its_warehouse():
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": "file:/shared/spark-warehouse"},
                              sparkContext=SimpleNamespace(master="spark://somewhere:7077"))
    assert output_path(session, "watch/cleaned") == "file:/shared/spark-warehouse/recspark/watch/cleaned"


def test_files_that_only_executors_see_are_an_error(spark, monkeypatch):
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.inputFiles", lambda self: [])
    with pytest.raises(OSError, match="not shared"):
        write_stage(spark.range(3), spark, "unshared-test")
