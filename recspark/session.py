"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.recspark.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "recspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume.

    Times are handled as UTC instants, AQE is on so that joins pick broadcast
    or sort-merge by measured size and skewed partitions are split, and the
    web UI is off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder that receives the tables the jobs write.

    ``spark.recspark.output.dir`` wins; otherwise the session's warehouse
    folder, where Spark keeps its own tables. On a cluster it must be storage
    that all machines share.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/recspark"


def output_path(spark: SparkSession, name: str) -> str:
    """Path of one output table below :func:`output_root`."""
    return f"{output_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
