"""Quality rules on how a public subword vocabulary splits a text, with bands for each language."""

from __future__ import annotations

import math
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import Memo, free_name, map_batches, saved
from recspark.llm.pieces import model_bytes

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: The usual width for outliers, in robust standard deviations.
BAND_WIDTH = 3.0
#: Quartiles of fewer documents say little about a language.
MIN_BAND_DOCUMENTS = 20
#: A text of so many pieces has twice the variance of a very long one.
SHORT_TEXT_PIECES = 300
#: Standard deviation of a normal distribution over its quartile distance.
SIGMA_PER_QUARTILES = 0.7413
#: Least widths, in the unit of each measure: below them a band would reject ordinary variation.
LEAST_SIGMA = {"chars_per_token": 0.02, "byte_share": 0.02, "token_entropy": 0.1}
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_pieces long, "
            "chars_per_token double, byte_share double, token_entropy double, script string")
ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
BLANKS = " \t\n\v\f\r"
#: Stands for the scripts that the vocabulary spells in bytes.
BYTES = "BYTES"


def script_of(piece: str) -> str:
    """The script of the first letter, such as LATIN, or an empty string."""
    return next((unicodedata.name(c, "").split(" ")[0] for c in piece if c.isalpha()), "")


class Measurer:
    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte_pieces = np.array([processor.is_byte(i) for i in range(processor.get_piece_size())])
        scripts = [BYTES if is_byte else script_of(processor.id_to_piece(i))
                   for i, is_byte in enumerate(self.byte_pieces.tolist())]
        self.scripts = sorted({"", *scripts})  # no script comes first
        self.piece_scripts = np.array([self.scripts.index(s) for s in scripts])
        self.words = Memo(lambda word: np.array(processor.encode(word), dtype=np.int32).tobytes())

    def measure(self, text: str) -> tuple:
        words = text.encode().split()  # at ASCII white space only
        if not words:
            return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0, None, None, None, None
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        word_chars = len(text) - sum(map(text.count, BLANKS))
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32)
        distinct, counts = np.unique(ids, return_counts=True)
        scripts = np.bincount(self.piece_scripts[distinct], counts)
        scripts[0] = 0
        return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                repeated_words(words), len(ids), word_chars / len(ids), float(self.byte_pieces[ids].mean()),
                float(math.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)),
                self.scripts[scripts.argmax()])


def repeated_words(words: list) -> int:
    """Words inside a three-word window that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(seen := set(windows)) == len(windows):
        return 0
    once = {}
    for window in windows:
        once[window] = window not in once
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if not once[window]:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


@lru_cache(maxsize=1)
def measurer(model: bytes) -> Measurer:
    return Measurer(model)


def measures(docs: DataFrame, model_file: str, carry: list[str], text_col: str = "text") -> DataFrame:
    """Return the measures of each whole text, beside a struct ``row`` of the columns to carry along.

    A null text has no words; a text without words has null fertility measures. ``script`` is the one that most
    pieces with letters are in.
    """
    model = model_bytes(model_file)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = zip(*map(measurer(model).measure, batch.column(1).to_pylist()))
        names = [part.split()[0] for part in MEASURES.split(", ")]
        types = [ARROW_TYPES[part.split()[1]] for part in MEASURES.split(", ")]
        return pa.record_batch([batch.column(0), *(pa.array(v, t) for v, t in zip(found, types))],
                               names=["row", *names]) if batch.num_rows else None

    return map_batches(rows, run, f"row {rows.schema['row'].dataType.simpleString()}, {MEASURES}")


def judged(docs: DataFrame, model_file: str, carry: list[str], text_col: str = "text",
           lang_col: str = "lang") -> DataFrame:
    """Return :func:`measures` with ``base_failed``, ``outside`` and ``kept``.

    The base rules reject texts under 50 words and texts of which over half the words lie in repeated three-word
    windows. Of the others, each language has a band for every measure: its median plus or minus three robust
    standard deviations over all its documents, wider for short texts, whose figures vary more. ``outside`` names
    the measures that leave their band, and any such measure rejects a document. A document whose language has
    fewer than 20 measured documents is held to the band of its script, and in a script as rare to the band of all
    documents. A null language is a language of its own. Repeated rows are judged alike, and an empty table gives
    an empty result.
    """
    lang = free_name(docs, "judged_lang")
    docs = docs.withColumn(lang, F.coalesce(F.col(f"`{lang_col}`"), F.lit("")))
    found = saved(measures(docs, model_file, [*carry, lang], text_col), "fertility").withColumn(
        "lang", F.col(f"row.{lang}")).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))

    def bands(name: str, *by: str) -> DataFrame:
        quarters = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        quartiles = found.where("not base_failed").groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), *[F.percentile_approx(m, quarters, 10_000).alias(m) for m in LEAST_SIGMA])
        return quartiles.where(F.col("n") >= (MIN_BAND_DOCUMENTS if by else 0)).select(*by, F.struct(*[F.struct(
            F.col(m)[1].alias("middle"),
            (BAND_WIDTH * F.greatest((F.col(m)[2] - F.col(m)[0]) * SIGMA_PER_QUARTILES, F.lit(least))).alias("width"),
        ).alias(m) for m, least in LEAST_SIGMA.items()]).alias(name))

    leeway = F.sqrt(1 + SHORT_TEXT_PIECES / F.col("n_pieces"))
    outside = F.filter(F.array(*[
        F.when(F.abs(F.col(m) - F.col(f"band.{m}.middle")) > F.col(f"band.{m}.width") * leeway, F.lit(m))
        for m in LEAST_SIGMA]), lambda m: m.isNotNull())
    # one row for each language, for each script and for all documents
    placed = found.join(F.broadcast(bands("of_lang", "lang")), "lang", "left").join(
        F.broadcast(bands("of_script", "script")), "script", "left").crossJoin(F.broadcast(bands("of_all")))
    return placed.withColumn("band", F.coalesce("of_lang", "of_script", "of_all")).withColumn(
        "outside", outside).withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0)).drop(
        "band", "of_lang", "of_script", "of_all")


def good_documents(docs: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with all their columns."""
    kept = judged(docs, model_file, docs.columns, text_col, lang_col).where("kept")
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
