"""SentencePiece encoding by streaming Viterbi search, and decoding."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recspark.llm.common import Memo, map_batches, texts_of
from recspark.llm.pieces import Pieces, load_pieces, model_bytes

SPACED_WORD = re.compile(" +[^ ]*")
#: Words whose ids a worker keeps, at most about 80 MB.
MEMO_WORDS = 500_000
COMMIT_EVERY = 64


def best_pieces(text: str, pieces: Pieces) -> list[int]:
    """Ids of the most probable segmentation of ``text``.

    Only states that a piece can still reach are kept, so the window is no longer than the longest piece. Each
    state holds its score and its path, a chain of ids back to the last commit. Once the paths of all states in
    the window share a boundary, the ids before it are final and leave the chains. A character without a piece
    of its own may also become its UTF-8 bytes.
    """
    ids: list[int] = []
    longest = pieces.longest
    scores, paths = {0: 0.0}, {0: ()}
    committed = 0
    for start in range(len(text)):
        score, path = scores.pop(start, None), paths.pop(start, None)
        if score is None:
            continue
        node, end = pieces.tree, start
        for character in text[start:start + longest]:
            node = node.get(character)
            if node is None:
                break
            end += 1
            if 0 in node:
                gain, piece = node[0]
                if end not in scores or score + gain > scores[end]:
                    scores[end], paths[end] = score + gain, (path, piece)
        character = text[start]
        if 0 not in pieces.tree.get(character, ()):
            if start + 1 not in scores or score + pieces.unknown > scores[start + 1]:
                for byte in character.encode():
                    path = (path, pieces.byte_ids[byte])
                scores[start + 1], paths[start + 1] = score + pieces.unknown, path
        if start - committed >= COMMIT_EVERY:
            committed = start
            ids += commit(paths)
    return ids + unwound(paths[len(text)])


def unwound(path: tuple) -> list[int]:
    out = []
    while path:
        path, piece = path
        out.append(piece)
    return out[::-1]


def commit(paths: dict[int, tuple]) -> list[int]:
    """Take the ids that all paths begin with out of the chains and return them."""
    whole = {end: unwound(path) for end, path in paths.items()}
    shared = min(map(len, whole.values()))
    first, last = min(whole.values()), max(whole.values())
    same = next((i for i in range(shared) if first[i] != last[i]), shared)
    for end, ids in whole.items():
        path = ()
        for piece in ids[same:]:
            path = (path, piece)
        paths[end] = path
    return first[:same]


class Encoder:
    """Encodes texts to little-endian 32-bit ids; a space is put before each text, as SentencePiece does."""

    def __init__(self, model: bytes):
        self.pieces = load_pieces(model)
        self.words = Memo(lambda word: self.segment(" " + word), MEMO_WORDS)
        self.surface = {i: s.encode() for i, s in self.pieces.surfaces.items()} | {
            i: bytes([b]) for b, i in enumerate(self.pieces.byte_ids)}

    def segment(self, text: str) -> bytes:
        return np.array(best_pieces(text, self.pieces), dtype="<i4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.pieces.word_bound:
            return self.segment(" " + text)
        if "  " in text or text[0] == " " or text[-1] == " ":
            return b"".join(self.words[w[1:]] if w[1:2] != " " else self.segment(w)
                            for w in SPACED_WORD.findall(" " + text))
        return b"".join(map(self.words.__getitem__, text.split(" ")))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.surface.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
           checksum: bool = False) -> DataFrame:
    """Return ``(doc_id, ids)`` with the piece ids of every whole text as ``array<int>``.

    With ``checksum``, the ids are decoded again and ``text_crc32`` is the checksum of the text that they give. A
    null or empty text has an empty array. Repeated rows stay, an empty table gives an empty result, and other
    columns are left out. Words repeat, so each worker keeps the ids of recent words; a word never shares a piece
    with the next one, which is where the search would commit its ids anyway.
    """
    model = model_bytes(model_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = encoder(model)
        coded = [coder.encode(text) for text in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
        columns = {"doc_id": batch.column(0), "ids": ids}
        if checksum:
            columns["text_crc32"] = pa.array([zlib.crc32(coder.decode(np.frombuffer(c, "<i4"))) for c in coded], pa.int64())
        return pa.record_batch(columns)

    rows = texts_of(docs, id_col, text_col)
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
                       + ", text_crc32 long" * checksum)


def decode(coded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Return ``(doc_id, text)``, the exact text that :func:`encode` was given; null ids give an empty text."""
    model = model_bytes(model_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = encoder(model)
        texts = [coder.decode(ids.values.to_numpy(zero_copy_only=False)).decode("utf-8", "replace") if ids.is_valid
                 else "" for ids in batch.column(1)]
        return pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    rows = coded.select(coded[id_col].alias("doc_id"), coded[ids_col].alias("ids"))
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
