"""SimHash near-duplicate detection through an inverted index on fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import map_batches, saved, texts_of
from recspark.llm.components import components

SEED = 42
PIECE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    A-Z count as lower case and words end at ASCII white space. Shingles count as often as they occur; a text
    with fewer words is one shingle, and a text without words has fingerprint zero. A bit is set when more than
    half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), PIECE):
        bits = np.unpackbits(hashes[at:at + PIECE].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` with the fingerprint as a long; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).cast(pa.binary()) if not pa.types.is_large_string(batch.column(1).type) \
            else batch.column(1).cast(pa.large_binary())
        return pa.record_batch([batch.column(0), pa.array([fingerprint(t.as_py(), shingle_words) for t in texts],
                                                          pa.int64())], names=["doc_id", "fingerprint"])

    rows = texts_of(docs, id_col, text_col)
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _links_within(members: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that join each cluster of one posting list: a spanning forest, never all pairs.

    Members share all bytes but ``max_bits`` of them, so each has a fixed number of possible neighbours, which
    are looked up once the list is longer than that.
    """
    root = {m: m for m in members}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    free = 0
    for m in members:
        free |= m ^ members[0]
    bits = [1 << i for i in range(64) if free >> i & 1]
    flips = [sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)]
    links = []
    if len(members) <= len(flips):
        near = ((a, b) for a, b in combinations(members, 2) if (a ^ b).bit_count() <= max_bits)
    else:
        near = ((a, a ^ f) for a in members for f in flips if a ^ f in root)
    for a, b in near:
        if (x := find(a)) != (y := find(b)):
            root[x] = y
            links.append((a, b))
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Return links ``(a, b)`` that connect all fingerprints at most ``max_bits`` (0 to 2) bits apart.

    Two fingerprints that differ in d bits agree in at least 8 - d byte positions. The inverted index therefore
    lists each distinct fingerprint under every choice of 8 - d (position, byte) pairs: fingerprints in one list
    share the guaranteed minimum of positional bytes, and no others are compared. Only their d free bytes
    differ, so a list has at most 65,536 members whatever the number of documents. Each list is verified by bit
    distance and gives the links that join its clusters, fewer than its members.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    left_out = list(combinations(range(8), max_bits))
    masks = [~sum(0xFF << (8 * p) for p in c) & (1 << 64) - 1 for c in left_out]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])))
             .groupBy("pos", "col").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
             .select("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = (1 << 64) - 1
        for batch in batches:
            found = [link for members in batch.column(0).to_pylist()
                     for link in _links_within([m & word for m in members], max_bits)]
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).astype(np.int64)
            yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return lists.mapInArrow(run, "a long, b long").select(F.least("a", "b").alias("a"),
                                                          F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is a long and ``component_id`` the smallest id that links of at most ``max_bits`` differing
    bits lead to, the document's own included. Equal fingerprints, such as those of exact copies or of the many
    texts without words, are one node of the link graph, so a large group of copies costs one row. Repeated rows
    stay; an empty table gives an empty result; other columns of ``docs`` are left out.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(fingerprint_links(first, max_bits), "fingerprint-links")
    named = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
