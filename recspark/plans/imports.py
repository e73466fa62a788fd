"""Loading raw text exports: delimited rating files and watch logs without times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.operators import cleaning as C
from recspark.operators.common import union_all
from recspark.operators.ordering import order_spec
from recspark.plans import watch as W
from recspark.sources.schemas import RATING_LOG, TITLES, VIEWERS, WATCH_LOG
from recspark.sources.tables import read_csv, read_delimited, write_stage


def _without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema if f.name not in names])


RATING_FILES = {"ratings": _without(RATING_LOG, "line_no"), "users": VIEWERS, "items": TITLES}
UNTIMED_WATCH_LOG = _without(WATCH_LOG, "epoch_time", "ingest_time")


def import_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed lines of the '::'-separated files ``ratings``, ``users`` and ``items`` in ``folder``.

    Writes a typed table for each file, and one with the malformed lines of all.
    """
    good, bad = [], []
    for name, schema in RATING_FILES.items():
        lines = read_delimited(spark, f"{folder.rstrip('/')}/{name}", schema)
        read = write_stage(lines, spark, f"imports/{name}_lines")
        table = write_stage(read.where("malformed is null").drop("malformed"), spark, f"imports/{name}")
        good.append(table.select(F.lit(name).alias("file"), "*"))
        bad.append(read.where("malformed is not null").select(F.lit(name).alias("file"), "line_no", "malformed"))
    write_stage(union_all(bad), spark, "imports/malformed")
    return union_all(good).select("file", "line_no", "user_id", "item_id", "rating", "rated_at", "gender", "age",
                                  "occupation", "zip_code", "title", "genres")


def import_untimed_watch(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned watch rows from CSV files without times; writes the cleaned table.

    The best row of each user and item is kept, and its position by watch ratio, best first, stands in for time.
    """
    log = C.fill_clip(C.normalize_keys(read_csv(spark, path, UNTIMED_WATCH_LOG)), "watch_ratio", 0.0, 0.0, W.RATIO_CAP)
    best = C.dedup_best(log, ["user_id", "item_id"], "watch_ratio", "row_no")
    timed = C.pseudo_time(best, [order_spec("watch_ratio", False), "row_no"], "timestamp_unix")
    warm = C.filter_cold_joint(timed, "user_id", "item_id", W.MIN_USER_ROWS, W.MIN_ITEM_ROWS)
    labelled = C.add_label(warm, "watch_ratio", W.POSITIVE_RATIO)
    return write_stage(labelled.select("user_id", "item_id", "play_duration", "video_duration", "watch_ratio", "label",
                                       "timestamp_unix", "row_no"), spark, "watch/cleaned_untimed")
