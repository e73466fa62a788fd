"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
given by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from recspark.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    out = tmp_path_factory.mktemp("out")
    ckpt = tmp_path_factory.mktemp("ckpt")
    session = build_session(
        "local[4]", app_name="recspark-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": str(out), "spark.recspark.output.dir": str(out / "tables"),
               "spark.checkpoint.dir": str(ckpt), "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(ckpt))
    yield session
    session.stop()
