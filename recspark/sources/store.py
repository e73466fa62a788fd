"""A keyed feature store as a Parquet table partitioned by entity kind.

One row per ``user:<id>``, ``item:<id>`` and ``seq:<id>`` key. Numeric
features live in a ``map<string, double>``; sequence rows carry their item
lists. Partitioning by kind lets a lookup of one kind read only its files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_MAP = T.MapType(T.StringType(), T.DoubleType())


def empty_map() -> Column:
    return F.create_map().cast(FEATURE_MAP)
ID_LIST = T.ArrayType(T.LongType())


def _numeric(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def feature_map(df: DataFrame, key: str, extra_entries: Column | None = None) -> Column:
    """Map of every numeric column except ``key`` to its value rounded half-even to 6 places; nulls left out."""
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.bround(F.col(c).cast("double"), 6).alias("v"))
                        for c in _numeric(df, [key])])
    entries = F.filter(entries, lambda e: e["v"].isNotNull())
    if extra_entries is not None:
        entries = F.concat(entries, extra_entries)
    return F.map_from_entries(entries).cast(FEATURE_MAP)


def _records(df: DataFrame, kind: str, key: str, features: Column, seqs: bool = False) -> DataFrame:
    return df.select(
        F.concat(F.lit(f"{kind}:"), F.col(key).cast("long").cast("string")).alias("key"),
        F.lit(kind).alias("kind"), F.col(key).cast("long").alias("entity_id"), features.alias("features"),
        (F.col("all_seq") if seqs else F.lit(None)).cast(ID_LIST).alias("all_seq"),
        (F.col("pos_seq") if seqs else F.lit(None)).cast(ID_LIST).alias("pos_seq"),
        (F.col("seq_len") if seqs else F.lit(None)).cast("int").alias("seq_len"))


def publish_features(users: DataFrame, items: DataFrame, seqs: DataFrame, genre_col: str = "genres") -> DataFrame:
    """Store records for users, items and sequences.

    Ids are written as plain integers. Item genre tokens become
    ``genre_<token> -> 1`` entries. Sequence records have an empty feature map.
    """
    genre_entries = None
    if genre_col in items.columns:
        genre_entries = F.transform(F.coalesce(F.col(genre_col), F.array().cast("array<string>")),
                                    lambda g: F.struct(F.concat(F.lit("genre_"), g).alias("k"),
                                                       F.lit(1.0).alias("v")))
    u = _records(users, "user", "user_id", feature_map(users, "user_id"))
    i = _records(items, "item", "item_id", feature_map(items, "item_id", genre_entries))
    s = _records(seqs, "seq", "user_id", empty_map(), seqs=True)
    return u.unionByName(i).unionByName(s)


def lookup_features(store: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Batch lookup of user and sequence records for the given users.

    A missing user record gives an empty map and ``found`` false; a missing
    sequence gives an empty list. Reading never changes the store.
    """
    users = store.where(F.col("kind") == "user").select(F.col("entity_id").alias("user_id"), "features")
    seqs = store.where(F.col("kind") == "seq").select(F.col("entity_id").alias("user_id"), "all_seq")
    ids = user_ids.select("user_id").distinct()
    out = ids.join(users, "user_id", "left").join(seqs, "user_id", "left")
    all_seq = F.coalesce("all_seq", F.array().cast(ID_LIST))
    return out.select("user_id", F.col("features").isNotNull().alias("found"),
                      F.coalesce("features", empty_map()).alias("features"), all_seq.alias("all_seq"),
                      F.size(all_seq).cast("int").alias("seq_len"))


def embeddings_to_wide(df: DataFrame, key: str, prefix: str, dim: int, vec_col: str = "vec") -> DataFrame:
    """A vector column as ``<prefix>_0`` ... ``<prefix>_<dim-1>`` float columns, id first."""
    return df.select(key, *[F.col(vec_col)[i].cast("float").alias(f"{prefix}_{i}") for i in range(dim)])


def embeddings_from_wide(df: DataFrame, key: str, prefix: str, vec_col: str = "vec") -> DataFrame:
    """The prefixed columns, in table order, back into one float array."""
    cols = [c for c in df.columns if c.startswith(f"{prefix}_")]
    return df.select(key, F.array(*[F.col(c).cast("float") for c in cols]).alias(vec_col))
