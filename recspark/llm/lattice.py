"""Language-model scores from all subword segmentations of a text."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import map_batches, saved, texts_of
from recspark.llm.pieces import Pieces, load_pieces, model_bytes

FOLDS = 10
BLOCK_DOCUMENTS = 4096
BLOCK_CHARS = 1 << 24
#: Distinct words that one task builds from pieces.
TASK_WORDS = 50_000
SMOOTHING = 0.1
#: Weight of the vocabulary's own scores, as a number of pieces seen, beside what the training texts show.
PRIOR_PIECES = 50_000.0


def held_out(doc_id) -> bool:
    """Whether a document is kept for testing: one in ten, by a hash of its id, and all without an id."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % FOLDS == 0


def word_list(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def marginal(word: str, pieces: Pieces, scores: dict[str, float]) -> float:
    """Natural log probability of ``word`` over all ways to build it from pieces, by forward recursion.

    The sum over segmentations is kept in log space. A character that no piece covers is built from its bytes.
    """
    total: list[float | None] = [None] * (len(word) + 1)
    total[0] = 0.0
    tree, unknown = pieces.tree, scores[""]
    for start, character in enumerate(word):
        here = total[start]
        if here is None:
            continue
        node = tree.get(character, {})
        if 0 not in node:
            before, score = total[start + 1], here + unknown * len(character.encode())
            total[start + 1] = score if before is None else add_logs(before, score)
        node, end = tree, start
        for follower in word[start:start + pieces.longest]:
            node = node.get(follower)
            if node is None:
                break
            end += 1
            if 0 in node:
                score, before = here + scores[word[start:end]], total[end]
                total[end] = score if before is None else add_logs(before, score)
    return total[-1]


def add_logs(a: float, b: float) -> float:
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


def piece_scores(counts: dict[int, float], ends: int, pieces: Pieces) -> tuple[dict[str, float], float]:
    """Log probability of each surface, of one byte of an unknown character (under ""), and of an end.

    ``counts`` are the pieces of training texts or words, and ``ends`` the number of these. The vocabulary's own
    scores count as ``PRIOR_PIECES`` further pieces.
    """
    total = math.log(sum(counts.values()) + ends + PRIOR_PIECES + 2 * SMOOTHING)
    scores = {surface: math.log(counts.get(pieces.ids[surface], 0) + PRIOR_PIECES * math.exp(score)) - total
              for surface, score in pieces.scores.items()}
    return scores | {"": math.log(SMOOTHING) - total - math.log(256)}, math.log(ends + SMOOTHING) - total


def scored(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return word and subword scores of every whole text, learned from nine tenths of the documents.

    ``base_score`` is the smoothed word unigram score and ``score`` the lattice score, both as log10
    probabilities that include the end of the text. ``n_tokens`` counts the words and the end, ``n_known`` those
    that training texts hold, ``train_tokens`` all tokens of the training texts. A null text counts as empty and
    is scored for its end alone; repeated rows count as often as they occur; documents without an id are scored but
    not learned from; an empty table gives an empty result.

    The text is cut into words, which no unit spans, so its marginal probability is the product over its words, each
    the sum over all ways to build it. The units are pieces and the whole words of the training texts: with c of N
    training tokens and T distinct words, a word of piece probability p has (c + T p) / (N + T). Pieces then spell out
    what was never seen, so they are counted in the distinct words.

    ``piece_score`` has pieces as its only units, counted in the running text.

    Documents are dealt into blocks of bounded size by a hash of their id and text; each block meets every distinct
    word it holds once, with the word's count and marginal, so that neither vocabulary nor texts are ever in one
    place.
    """
    model = model_bytes(model_file)
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    blocks = max(1, math.ceil(max(size["rows"] / BLOCK_DOCUMENTS, size["chars"] / BLOCK_CHARS)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def count_words(key, table):
        counts: dict[bytes, int] = {}
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()):
            one = 0 if held_out(doc_id) else 1
            for word in word_list(text):
                counts[word] = counts.get(word, 0) + one
        return pa.table({"block": pa.array([key[0].as_py()] * len(counts), pa.int32()),
                         "word": pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                         "n": pa.array(counts.values(), pa.int64())})

    seen = saved(rows.groupBy("block").applyInArrow(count_words, "block int, word string, n long"), "block-words")
    words = saved(seen.groupBy("word").agg(F.sum("n").alias("n")), "words")

    def split_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        coded = load_pieces(model).processor.encode(batch.column(0).to_pylist())
        ids = np.concatenate([np.array(ids, np.int64) for ids in coded])
        in_words = np.bincount(ids).astype(np.float64)
        in_texts = np.bincount(ids, np.repeat(batch.column(1).to_numpy(), [len(ids) for ids in coded]))
        used = np.flatnonzero(in_words)
        return pa.record_batch([pa.array(used), pa.array(in_words[used]), pa.array(in_texts[used])],
                               names=["piece", "in_words", "in_texts"])

    # at most one row for each piece of the vocabulary
    pieces_seen = map_batches(words.where("n > 0"), split_words, "piece long, in_words double, in_texts double").groupBy(
        "piece").agg(F.sum("in_words").alias("in_words"), F.sum("in_texts").alias("in_texts")).collect()
    train = rows.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)) != 0).count()
    known = words.where("n > 0").agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias(
        "all")).first()
    n_all, distinct = known["all"] + train, known["distinct"] + (train > 0)
    smoothed = math.log10(n_all + SMOOTHING * (distinct + 1))
    end_base = math.log10(train + SMOOTHING) - smoothed

    vocabulary = load_pieces(model)
    text_scores, text_end = piece_scores({r.piece: r.in_texts for r in pieces_seen}, train, vocabulary)
    word_scores, word_end = piece_scores({r.piece: r.in_words for r in pieces_seen}, known["distinct"], vocabulary)
    new = math.log(max(1, known["distinct"]))
    all_tokens = math.log(max(1, n_all + known["distinct"]))
    end_score = (math.log(train + SMOOTHING) - all_tokens) / math.log(10)
    end_pieces = text_end / math.log(10)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = load_pieces(model)
        of_pieces, of_all = [], []
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            of_pieces.append(marginal(" " + word, vocabulary, text_scores) / math.log(10))
            built = word_end + marginal(" " + word, vocabulary, word_scores)
            of_all.append(((add_logs(math.log(n), new + built) if n else new + built) - all_tokens) / math.log(10))
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(of_all, pa.float64()),
                                pa.array(of_pieces, pa.float64())], names=["word", "n", "marginal", "of_pieces"])

    spread = words.repartition(max(1, math.ceil(words.count() / TASK_WORDS)))
    weighed = saved(map_batches(spread, weigh, "word string, n long, marginal double, of_pieces double"), "word-scores")
    of_blocks = seen.select("block", "word").join(weighed, "word")

    def score(key, texts, table):
        place = {w: i for i, w in enumerate(table["word"].cast(pa.binary()).to_pylist())}
        counts = table["n"].to_numpy()
        base = np.log10(counts + SMOOTHING) - smoothed
        lattice, of_pieces = table["marginal"].to_numpy(), table["of_pieces"].to_numpy()
        out = []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].cast(pa.binary()).to_pylist()):
            words = word_list(text)
            at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            out.append((held_out(doc_id), len(words) + 1, int((counts[at] > 0).sum()) + (train > 0), n_all,
                        float(base[at].sum()) + end_base, float(lattice[at].sum()) + end_score,
                        float(of_pieces[at].sum()) + end_pieces))
        columns = zip(*out)
        types = (pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        names = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "piece_score")
        return pa.table({"doc_id": texts["doc_id"]} | {
            n: pa.array(c, t) for n, c, t in zip(names, columns, types)})

    return rows.groupBy("block").cogroup(of_blocks.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double, piece_score double")
