"""The corpus pipeline: from raw documents to the piece ids of a clean, unique and private training set.

Every stage takes the rows that the stage before it kept, written as Parquet, and ``data_dir`` for side tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm import fertility, pseudonyms, simhash, spaced_seeds, viterbi
from recspark.llm.common import free_name, saved
from recspark.llm.queries import pseudonym_key, vocabulary
from recspark.session import checkpoint_root, output_path
from recspark.sources.tables import read_table


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """All rows with a number of their own, as ids may be null or repeat, and its column. Written, so that it stays."""
    row = free_name(docs, "row_number")
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like ordinary text of their language."""
    return fertility.good_documents(docs, vocabulary("piece_bpe_32k.model"))


def unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near duplicates.

    Null ids come last, and of rows with the same id the first one stays.
    """
    rows, row = keyed(docs)
    places = rows.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row).alias("place"), "text")
    first = simhash.near_duplicates(places, "place").where(f"doc_id.{row} = component_id.{row}").select(f"doc_id.{row}")
    return rows.join(first, row, "left_semi").select(*docs.columns)


def untested(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    rows, row = keyed(docs)
    return spaced_seeds.clean_documents(rows, read_table(spark, data_dir, "benchmark"), row).select(*docs.columns)


def private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    count = free_name(docs, "n_private")
    changed = pseudonyms.pseudonymized(docs, pseudonym_key(spark), count_col=count).drop(count)
    return changed.withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of all documents."""
    return viterbi.encode(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good),
    ("near duplicates", unique),
    ("benchmark decontamination", untested),
    ("personal data", private),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read back."""
    root = checkpoint_root(spark) or output_path(spark, "_work")
    folder = f"{root.rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
