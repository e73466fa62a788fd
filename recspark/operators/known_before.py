"""Features as they were known at a given time.

A training row may only use what had arrived when its item was served. The functions here look up, for each
asked row, the rows of the same key that arrived strictly earlier. Neither puts a hot key into one task.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.operators.ordering import order_spec, top_k_per_group, with_group_positions
from recspark.sources.tables import materialize


def totals_before(asked: DataFrame, known: DataFrame, key: str, at: str, arrived: str,
                  totals: dict[str, Column]) -> DataFrame:
    """Add to ``asked`` sums over the rows of ``known`` with the same ``key`` and an ``arrived`` before ``at``.

    ``totals`` maps each new column to the whole number that a known row adds to it. Rows are summed within their
    minute, and the totals of earlier minutes are added, so a hot key is spread over as many tasks as it has minutes.
    Neither ``key`` nor the times may be null.
    """
    adds = known.select(key, F.col(arrived).alias("_time"), F.lit(1).alias("_known"), *[
        value.cast("long").alias(f"_{name}") for name, value in totals.items()])
    asks = asked.select(key, F.col(at).alias("_time"), F.lit(0).alias("_known"), *[
        F.lit(0).cast("long").alias(f"_{name}") for name in totals], F.struct(*asked.columns).alias("_row"))
    minute = F.date_trunc("minute", "_time").alias("_minute")
    events = asks.unionByName(adds, allowMissingColumns=True).select("*", minute)
    minutes = events.groupBy(key, "_minute").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
    earlier = Window.partitionBy(key).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    offsets = minutes.select(key, "_minute", *[
        F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals])
    # at equal times, asked rows come first and so don't see what arrives with them
    within = Window.partitionBy(key, "_minute").orderBy("_time", "_known").rowsBetween(Window.unboundedPreceding, -1)
    placed = events.select(key, "_minute", "_known", "_row", *[
        F.coalesce(F.sum(f"_{name}").over(within), F.lit(0)).alias(f"_within_{name}") for name in totals])
    return placed.where(F.col("_known") == 0).join(offsets, [key, "_minute"]).select(
        "_row.*", *[(F.col(f"_before_{name}") + F.col(f"_within_{name}")).alias(name) for name in totals])


def latest_before(asked: DataFrame, known: DataFrame, key: str, order: Sequence[str], length: int,
                  returned: Sequence[str], piece_rows: int = 100_000) -> DataFrame:
    """For each asked row, the last ``length`` known rows in ``order`` among those that had arrived before it.

    ``asked`` has the columns (``key``, ``at``, ``id``) and ``known`` (``key``, ``at``, and those of ``order``); none
    is null, and ``order`` tells all known rows of a key apart. Known rows may arrive in any order. Returns ``key``,
    ``id`` and an array for each column in ``returned``, first in order first, empty where nothing was known.

    Plan: the asked and known rows of a key are put in order of time and cut into pieces of ``piece_rows``. A task
    goes through a piece row by row and holds ``length`` rows. What a piece needs from earlier ones is the same
    question again, asked once for each piece of the few last rows of each.
    """
    order, returned = list(order), list(returned)
    events = asked.select(key, "at", F.lit(0).alias("_known"), "id").unionByName(
        known.select(key, "at", F.lit(1).alias("_known"), *order), allowMissingColumns=True)
    numbered = with_group_positions(events, [key], ["at", "_known", "id", *order], "_place").withColumn(
        "_piece", F.floor(F.col("_place") / piece_rows)).drop("at")
    numbered = materialize(numbered, "known_before")
    pieces = numbered.where(F.col("_piece") > 0).select(key, "_piece").distinct()
    if not pieces.isEmpty():
        ends = top_k_per_group(numbered.where(F.col("_known") == 1).join(pieces.select(key).distinct(), key, "left_semi"),
                               [key, "_piece"], [order_spec(c, ascending=False) for c in order], length)
        carried = latest_before(pieces.select(key, F.col("_piece").alias("at"), F.col("_piece").alias("id")),
                                ends.select(key, F.col("_piece").alias("at"), *order), key, order, length, order, piece_rows)
        numbered = numbered.unionByName(carried.select(
            key, F.col("id").alias("_piece"), F.lit(1).alias("_known"), F.lit(-1).cast("long").alias("_place"),
            F.explode(F.arrays_zip(*order)).alias("_row")).select("*", "_row.*").drop("_row"), allowMissingColumns=True)

    fields = {f.name: f.dataType for f in numbered.schema}
    schema = T.StructType([T.StructField(key, fields[key]), T.StructField("id", fields["id"]), *[
        T.StructField(c, T.ArrayType(fields[c])) for c in returned]])
    picks = [order.index(c) for c in returned]

    def go_through(batches):
        current, last = None, []
        for batch in batches:
            keys, ids, found = [], [], [[] for _ in picks]
            columns = [batch.column(c).to_pylist() for c in (key, "_piece", "_known", "id", *order)]
            for owner, piece, is_known, asked_id, *row in zip(*columns):
                if (owner, piece) != current:
                    current, last = (owner, piece), []
                if not is_known:
                    keys.append(owner)
                    ids.append(asked_id)
                    for values, i in zip(found, picks):
                        values.append([r[i] for r in last])
                elif len(last) < length or row > last[0]:
                    insort(last, row)
                    del last[:-length]
            types = [batch.schema.field(c).type for c in (key, "id")] + [
                pa.list_(batch.schema.field(c).type) for c in returned]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip([keys, ids, *found], types)],
                                             names=[key, "id", *returned])

    return numbered.select(key, "_piece", "_place", "_known", "id", *order).repartition(key, "_piece").sortWithinPartitions(
        key, "_piece", "_place").mapInArrow(go_through, schema)
