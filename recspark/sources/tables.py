"""Readers and writers for raw tables and job stages.

Raw tables live as Parquet folders named after the table inside one data
folder. Stage outputs are Parquet tables below the session's output root;
writing a stage and reading it back both publishes the table and cuts the
lineage, so a lost executor recomputes from the last written stage.

A stage is a folder of versions. Each write makes a new version and then
switches the small file ``current.txt`` to it, so files that a scan may still
read are never replaced, and readers always find a whole table.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.functions.stats import nan_to_null
from recspark.session import OUTPUT_DIR_CONF, output_path
from recspark.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = schema or RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::") -> DataFrame:
    """Read headerless Latin-1 text with a multi-character separator, one row for each line.

    ``line_no`` counts the lines from 1, in a folder over its files by name. Empty fields and NaN are null. A line
    with a wrong number of fields, or with a value that doesn't fit its column's type, has null columns and its
    text in ``malformed``.
    """
    from recspark.operators.ordering import with_group_positions
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
             F.monotonically_increasing_id().alias("_row")]
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    lines = materialize(spark.read.text(path).select(*place, text.alias("_line")), "text_lines")
    numbered = with_group_positions(lines, [], ["_file", "_block", "_row"], "_before").withColumn(
        "_fields", F.split("_line", re.escape(sep), -1))
    written = [F.nullif(F.get("_fields", F.lit(i)), F.lit("")) for i in range(len(schema))]
    typed = [value.try_cast(field.dataType) for value, field in zip(written, schema)]
    fits = F.size("_fields") == len(schema)
    for value, cast in zip(written, typed):
        fits = fits & (value.isNull() | cast.isNotNull())
    checked = numbered.withColumn("_fits", fits)
    return checked.select(
        (F.col("_before") + 1).alias("line_no"),
        *[F.when(F.col("_fits"), nan_to_null(cast) if isinstance(field.dataType, T.DoubleType) else cast)
          .alias(field.name) for cast, field in zip(typed, schema)],
        F.when(~F.col("_fits"), F.col("_line")).alias("malformed"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV whose header names the columns of ``schema``, in any order; values that don't fit are null."""
    rows = spark.read.option("header", "true").csv(path)
    return rows.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])


#: Versions written by each application, per stage: the plan, the state of its input files and the scan.
_WRITTEN: dict[tuple[str, str], list[tuple[DataFrame, tuple, DataFrame, str]]] = {}


def _plain(path: str) -> str:
    return re.sub(r"^file:/+", "/", unquote(path))


def _hadoop_path(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def input_state(df: DataFrame) -> tuple:
    """Name, size and modification time of every file that ``df`` reads."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    known = {}
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        fs, where = _hadoop_path(spark, unquote(folder))
        for status in fs.listStatus(where):
            # folders, such as other tables beside a table that is a single file, have no length
            found = re.search(r"path=(.*?); .*?length=(\d+);.*?modification_time=(\d+)", status.toString())
            if found:
                known[_plain(found[1])] = int(found[2]), int(found[3])
    return tuple((_plain(f), known.get(_plain(f))) for f in files)


def table_state(spark: SparkSession, data_dir: str, names: Iterable[str]) -> tuple:
    """:func:`input_state` of several raw tables."""
    return tuple(input_state(read_table(spark, data_dir, name)) for name in names)


def _point_to(spark: SparkSession, path: str, version: str) -> None:
    fs, pointer = _hadoop_path(spark, f"{path}/current.txt")
    out = fs.create(pointer, True)
    out.write(bytearray(version.encode()))
    out.close()


def stage_path(spark: SparkSession, name: str) -> str:
    """Folder of the current version of the stage table ``name``."""
    path = output_path(spark, name)
    return f"{path}/{spark.read.text(f'{path}/current.txt').first()[0]}"


def write_stage(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current version of the stage table ``name`` and return a scan of it.

    Scans of earlier versions stay valid. Within one application, the version
    that the same plan gave is used again while the files it reads are
    unchanged in name, size and time.
    """
    path = output_path(spark, name)
    versions = _WRITTEN.setdefault((spark.sparkContext.applicationId, path), [])
    state = input_state(df)
    for plan, seen, scan, version in reversed(versions):
        if seen == state and plan.sameSemantics(df):
            _point_to(spark, path, version)
            return scan
    version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    writer = df.write.option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    # the declared schema lets an empty result read back as an empty table
    scan = spark.read.schema(df.schema).parquet(f"{path}/{version}").select(*df.columns)
    # Spark writes a file even for no rows, unless they are partitioned
    if not partition_by and not scan.inputFiles():
        raise OSError(f"{path} is not shared: the executors' files can't be seen from here. Set {OUTPUT_DIR_CONF} "
                      "to a folder that all machines of the cluster share")
    _point_to(spark, path, version)
    versions.append((df, state, scan, version))
    return scan


def read_stage(spark: SparkSession, name: str) -> DataFrame:
    """Scan the current version of a stage table written by :func:`write_stage`."""
    return spark.read.parquet(stage_path(spark, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of an intermediate result that later steps read several times.

    Uses ``checkpoint()`` into the cluster's checkpoint folder when the
    session names one (``spark.checkpoint.dir``); otherwise writes the rows as
    a work table below the output root. Either way the data sit on shared
    storage, so a lost executor does not force recomputing the whole chain.
    """
    from recspark.session import checkpoint_root
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return df.checkpoint(eager=True)
    return write_stage(df, spark, f"_work/{name}")
