"""Declared schemas of the raw input tables.

Reading with a declared schema avoids inference passes over large folders and
fails fast when an upstream producer changes a column type.
"""

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS = T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VIEWERS = _schema(("user_id", L), ("gender", S), ("age", I), ("occupation", I), ("zip_code", S))
TITLES = _schema(("item_id", L), ("title", S), ("genres", S))
RATING_LOG = _schema(("user_id", L), ("item_id", L), ("rating", D), ("rated_at", L), ("line_no", L))
WATCH_LOG = _schema(("user_id", L), ("video_id", L), ("play_duration", L), ("video_duration", L),
                    ("epoch_time", D), ("watch_ratio", D), ("row_no", L), ("ingest_time", TS))
VIEWER_PROFILES = _schema(("user_id", L), ("active_degree", S), ("is_low_active", I), ("follow_count", L),
                          ("fan_count", L), ("friend_count", L), ("register_days", L), ("device_score", D))
VIDEO_TAGS = _schema(("video_id", L), ("tag_list", S))
VIDEO_DAILY = _schema(("video_id", L), ("day", T.DateType()), ("show_cnt", L), ("play_cnt", L),
                      ("complete_cnt", L), ("like_cnt", L), ("share_cnt", L), ("play_seconds", D),
                      ("upload_kind", S))
IMPRESSIONS = _schema(("imp_id", L), ("user_id", L), ("item_id", L), ("model_version", S), ("served_at", TS),
                      ("ingest_time", TS), ("score", D), ("clicked", I), ("watch_ratio", D))
USER_VECS = _schema(("user_id", L), ("vec", T.ArrayType(T.FloatType())))
ITEM_VECS = _schema(("item_id", L), ("vec", T.ArrayType(T.FloatType())))
EXPERIMENTS = _schema(("exp_id", S), ("control_ratio", D), ("descr", S))
NET_UNITS = _schema(("unit_no", L), ("net", S), ("layer", I), ("unit", I), ("weights", T.ArrayType(T.FloatType())),
                    ("bias", T.FloatType()), ("norm", T.ArrayType(T.FloatType())))
USER_NET_VECS = _schema(("user_id", L), ("tower_vec", T.ArrayType(T.FloatType())))
ITEM_NET_VECS = _schema(("item_id", L), *((name, T.ArrayType(T.FloatType())) for name in (
    "tower_vec", "history_vec", "rank_vec")))

RAW_TABLES = {
    "viewers": VIEWERS,
    "titles": TITLES,
    "rating_log": RATING_LOG,
    "watch_log": WATCH_LOG,
    "viewer_profiles": VIEWER_PROFILES,
    "video_tags": VIDEO_TAGS,
    "video_daily": VIDEO_DAILY,
    "impressions": IMPRESSIONS,
    "user_vecs": USER_VECS,
    "item_vecs": ITEM_VECS,
    "experiments": EXPERIMENTS,
    "net_units": NET_UNITS,
    "user_net_vecs": USER_NET_VECS,
    "item_net_vecs": ITEM_NET_VECS,
}
