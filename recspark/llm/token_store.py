"""Token ids on disk: documents compressed one by one with a shared dictionary, readable one by one.

A store is a Parquet table of blocks. A block holds a run of documents in id order: their ids, token counts, and
the end of each document's zstandard frame in ``payload``. Reading one document takes its slice of the payload
and the dictionary named by ``dictionary_hash``, which the table ``dictionary`` beside the blocks holds.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recspark.llm.common import Memo, texts_of

#: How the vocabulary's byte-level step divides text before it merges bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_START = re.compile(r" (?=\S)")
ODD_SPACE = re.compile(r"[^\S \n]")
MEMO_WORDS = 800_000
SAMPLE_DOCUMENTS = 1_000
SAMPLE_TEXT_CHARS = 20_000
DICTIONARY_BYTES = 64 * 1024
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 1 << 20
LEVEL = 3
BLOCKS = ("part int, position long, doc_ids array<{id}>, n_tokens array<int>, ends array<int>, width int, "
          "dictionary_hash string, payload binary")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def single_spaced(text: str) -> bool:
    """Whether every space stands between two words, so that splitting at spaces is splitting before words."""
    return not ("  " in text or " \n" in text or text[:1] == " " or text[-1:] == " " or ODD_SPACE.search(text))


class TokenEncoder:
    """Encodes texts with a byte-level vocabulary of the tokenizers library, to packed little-endian ids.

    The byte-level step always cuts before a space that a word follows, so the text is encoded word by word, and
    each worker keeps the ids of recent words. Texts with an added token of the vocabulary, such as <|endoftext|>,
    are encoded whole by the library, which gives that token its single id.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        self.model = tokenizer.model
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.parts = regex.compile(BYTE_LEVEL_PATTERN)
        self.characters = byte_characters()
        self.words = Memo(lambda word: self.encode_part(" " + word), MEMO_WORDS)

    def encode_part(self, text: str) -> bytes:
        ids = [token.id for part in self.parts.findall(text)
               for token in self.model.tokenize("".join(map(self.characters.__getitem__, part.encode())))]
        return self.packed(ids)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *words = text.split(" ") if single_spaced(text) else WORD_START.split(text)
        return self.encode_part(first) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def token_encoder(vocabulary: str) -> TokenEncoder:
    return TokenEncoder(vocabulary)


@lru_cache(maxsize=4)
def codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data), zstandard.ZstdDecompressor(dict_data=data)


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A zstandard dictionary from the id arrays of at most ``SAMPLE_DOCUMENTS`` documents.

    The sample takes documents in the order of a hash of their ids, without those of over ``SAMPLE_TEXT_CHARS``
    characters, which gain nothing from a dictionary. Too few documents give an empty dictionary.
    """
    ids = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        SAMPLE_DOCUMENTS)
    sample = docs.where(F.col("doc_id").isin([row.doc_id for row in ids.collect()])).where(
        F.length("text").between(1, SAMPLE_TEXT_CHARS)).select("text").limit(SAMPLE_DOCUMENTS).collect()
    coder = token_encoder(vocabulary)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [coder.encode(row.text) for row in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to a new store at ``path``.

    Documents are stored in ascending order of their id, rows with the same id in order of their text and null
    ids first. A null text counts as empty and still has its end id. An empty table gives an empty store.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = texts_of(docs, id_col, text_col)
    dictionary = train_dictionary(rows, vocabulary)
    mark = hashlib.sha256(dictionary).hexdigest()
    schema = BLOCKS.format(id=rows.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, (compressor, _) = token_encoder(vocabulary), codec(dictionary)
        end = np.array([end_id], dtype=f"<u{coder.width}").tobytes()
        part, position = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(f) for f in frames]).astype(np.int32)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([position], pa.int64()),
                pa.array([ids], pa.list_(id_type)), pa.array([counts], pa.list_(pa.int32())),
                pa.array([ends], pa.list_(pa.int32())), pa.array([coder.width], pa.int32()), pa.array([mark]),
                pa.array([b"".join(frames)], pa.binary())],
                names=["part", "position", "doc_ids", "n_tokens", "ends", "width", "dictionary_hash", "payload"])

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = coder.encode(text.as_py()) + end
                ids.append(doc_id)
                counts.append(len(coded) // coder.width)
                frames.append(compressor.compress(coded))
                size += len(frames[-1])
                if len(ids) == BLOCK_DOCUMENTS or size > BLOCK_BYTES:
                    yield block()
                    position += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(mark, dictionary)], "dictionary_hash string, data binary").write.parquet(
        f"{path}/dictionary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` of every document in a store.

    ``ids`` are little-endian unsigned 32-bit integers as binary, and ``start`` counts the ids of all documents
    before this one.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    dictionaries = {row.dictionary_hash: bytes(row.data) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    # one row for each file of the store
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))
                                       .alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, decompressor = codec(dictionaries[row["dictionary_hash"]])
                starts = row["start"] + np.cumsum([0, *row["n_tokens"][:-1]])
                frames = zip([0, *row["ends"]], row["ends"])
                ids = [np.frombuffer(decompressor.decompress(row["payload"][a:b]), f"<u{row['width']}")
                       .astype("<u4").tobytes() for a, b in frames]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(starts, pa.int64()),
                    pa.array(row["n_tokens"], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(before), "part").select(
        "doc_ids", "n_tokens", "ends", "width", "dictionary_hash", "payload",
        (F.col("before") + F.col("position")).alias("start"))
    return placed.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids binary")
