"""The text operators applied to the tables of one data folder, with their production parameters."""

from __future__ import annotations

import os
import secrets
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm import credentials, fertility, filter_audit, lattice, passages, simhash, spaced_seeds, templates, token_store, viterbi
from recspark.llm import pseudonyms as private
from recspark.session import checkpoint_root, output_path
from recspark.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns and all spans."""
    found = credentials.secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                                     s["end"])))
    fixed = F.filter("spans", lambda s: s["kind"] != credentials.LEARNED)
    return found.select("doc_id", *map(count, credentials.KINDS),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like ordinary text to a subword vocabulary, and the figures behind it."""
    judged = fertility.judged(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"),
                              ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy", "outside")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents, with the best alignment of each pair."""
    return spaced_seeds.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


@lru_cache
def random_key(application: str) -> str:
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the pseudonyms: ``spark.recspark.pseudonym.key``, or a random one for each application.

    Set it to link values across runs. Query plans and event logs show the key, so keep them as safe as the key.
    """
    return spark.conf.get("spark.recspark.pseudonym.key", None) or random_key(spark.sparkContext.applicationId)


def pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return private.pseudonymized(docs, pseudonym_key(spark))


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is to a word model and to a subword lattice model."""
    return lattice.scored(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = templates.main_texts(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that earlier documents have."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the checksum of the text that they decode to."""
    coded = viterbi.encode(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"), checksum=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "text_crc32")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    classes = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back and give each one's place, length and checksum."""
    root = checkpoint_root(spark) or output_path(spark, "_work")
    path = f"{root.rstrip('/')}/token-store-{uuid.uuid4().hex}"
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                                       F.crc32("ids").alias("ids_crc32"))


def filter_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove in every order, for the documents of each language."""
    failed = filter_audit.failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audited(failed)
