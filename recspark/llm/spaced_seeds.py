"""Benchmark decontamination with spaced seeds, in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import saved, sized

#: Offsets that each mask compares; it ignores the words between. Together they hit every window of 10 to 20 words
#: in which no more than a fifth of the words differ.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 2, 4, 6), (0, 3, 4, 5, 6))
SPAN = 7
WINDOW = 20
LEAST_WORDS = 10
LEAST_SHARE = 0.8
#: Scripts that put no blanks between words; each of their characters counts as a word.
#: Thai, Lao, Myanmar, Khmer, Japanese and Chinese as ranges, which match much faster than the names of scripts.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\uF900-\uFAFF\x{20000}-\x{3FFFF}]")


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; a null text has none."""
    spaced = F.when((F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED), F.regexp_replace(
        text, UNSPACED, " $0 ")).otherwise(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def seeded(rows: DataFrame, id_name: str, masks: Sequence[Sequence[int]] = MASKS) -> DataFrame:
    """One row ``(id, at, seed)`` for each mask and word position of the column ``words``."""
    span = max(map(max, masks)) + 1
    hashed = rows.select(id_name, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Exploded first, seeds are computed in generated code. The outer form keeps Spark from adding a filter on the
    # size below, for which it would split the words twice.
    placed = hashed.select(id_name, "hashes", F.posexplode_outer("hashes").alias("at", "first")).where(
        F.col("at") <= F.size("hashes") - span)
    seeds = [F.xxhash64(F.lit(number), *[F.get("hashes", F.col("at") + o) for o in mask])
             for number, mask in enumerate(masks)]
    return placed.select(id_name, "at", F.explode(F.array(*seeds)).alias("seed"))


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return the benchmark passages in ``docs``, substitutions included.

    A row ``(doc_id, item_id, start, n_equal, n_compared)`` says that a window of 20 words of the item, or the
    whole item if shorter, has at least four fifths of its words at the same places in the document; ``start`` is
    the document word at which the item would begin. Only the best alignment of each pair is given. Candidates are
    the pairs that share a spaced seed; each is verified word by word. Items under 10 words are looked up whole and
    must agree in every word. Null texts have no words; repeated rows count once, and so do rows without an id as one
    document.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(f"`{text_col}`").alias("mark"),
                        words(F.col(f"`{text_col}`")).alias("words"))
    items = saved(benchmark.select(F.col(f"`{item_col}`").alias("item_id"), words(F.col(f"`{item_text_col}`")).alias(
        "words")).where(F.size("words") > 0).distinct(), "benchmark")
    n_words = F.size("words")
    short = [r.n for r in items.where(n_words < LEAST_WORDS).select(n_words.alias("n")).distinct().collect()]

    def found_seeds(items: DataFrame, masks: Sequence[Sequence[int]]) -> DataFrame:
        wanted = saved(seeded(items, "item_id", masks).withColumnRenamed("at", "item_at"), "benchmark-seeds")
        return seeded(texts, "mark", masks).join(sized(wanted), "seed").select(
            "mark", "item_id", (F.col("at") - F.col("item_at")).alias("start"))

    hits = found_seeds(items.where(n_words >= LEAST_WORDS), MASKS)
    for n in short:
        hits = hits.unionByName(found_seeds(items.where(n_words == n), [tuple(range(n))]))
    hits = saved(hits.distinct(), "seed-hits")

    near = texts.join(sized(hits), "mark").withColumnRenamed("words", "doc_words").join(items, "item_id")
    equal = F.transform("words", lambda w, at: F.coalesce(
        (F.get("doc_words", F.col("start") + at) == w).cast("int"), F.lit(0)))
    compared = F.least(F.size("words"), F.lit(WINDOW))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("words") - compared + 1), lambda at: F.aggregate(
        F.slice("equal", at, compared), F.lit(0), lambda total, one: total + one)))
    least = F.when(F.col("n_compared") < LEAST_WORDS, F.col("n_compared")).otherwise(
        LEAST_SHARE * F.col("n_compared"))
    found = near.withColumn("equal", equal).withColumn("n_equal", best).withColumn("n_compared", compared).where(
        F.col("n_equal") >= least)
    return found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_equal", (-F.col("start")).alias("early"), "n_compared")).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.early")).alias("start"), "best.n_equal", "best.n_compared")


def clean_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no benchmark passage of at least 10 words.

    Shorter items are phrases of ordinary text and no reason to drop a document.
    """
    found = overlaps(docs, benchmark, id_col, text_col, item_col, item_text_col).where(
        F.col("n_compared") >= LEAST_WORDS)
    found = saved(found.select(F.col("doc_id").alias(id_col)).distinct(), "contaminated")
    return docs.join(sized(found), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
