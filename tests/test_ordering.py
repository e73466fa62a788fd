"""Positions and quantiles against plain windows and percentiles, with groups small enough to count as hot."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recspark.operators.ordering import group_quantiles, order_spec, sort_column, with_group_positions

ORDERS = {
    "constant first column": [order_spec("same"), order_spec("id", False)],
    "nulls last": [order_spec("x", True, True), order_spec("id")],
    "descending with ties and NaN": [order_spec("x", False), order_spec("id")],
    "descending text": [order_spec("word", False), order_spec("id")],
}


def rows(spark):
    """Made-up rows in two groups, with nulls, NaN, ties and a constant column."""
    x = F.when(F.col("id") % 11 == 0, None).when(F.col("id") % 13 == 0, float("nan")).otherwise(
        (F.col("id") * 7919 % 97).cast("double"))
    return spark.range(3000).select((F.col("id") % 3 > 0).alias("g"), "id", x.alias("x"), F.lit(1).alias("same"),
                                    F.concat(F.lit("w"), F.col("id") % 17).alias("word"))


@pytest.mark.parametrize("groups", [["g"], []], ids=["grouped", "global"])
@pytest.mark.parametrize("order", ORDERS.values(), ids=ORDERS)
def test_positions_equal_a_plain_window(spark, groups, order):
    df = rows(spark)
    whole = Window.partitionBy(*groups)
    want = df.withColumn("pos", F.row_number().over(whole.orderBy(*map(sort_column, order))) - 1).withColumn(
        "n", F.count(F.lit(1)).over(whole)).select("id", "pos", "n")
    got = with_group_positions(df, groups, order, size_col="n", hot_rows=100, splits=15).select("id", "pos", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("accuracy", [100, 20_000])
@pytest.mark.parametrize("value", ["x", "x * x + id", "cast(1 as double)"])
def test_quantiles_equal_the_exact_percentile(spark, accuracy, value):
    df = rows(spark).where("not isnan(x) or x is null").withColumn("g", F.col("g").cast("string")).withColumn("x", F.expr(value))
    fractions = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    got = {r.g: r.quantiles for r in group_quantiles(df, "g", "x", fractions, accuracy).collect()}
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("x", fractions).alias("q")).collect()}
    assert got.keys() == want.keys()
    assert all(got[g] == pytest.approx(want[g], rel=1e-12) for g in want)


def test_rows_of_a_hot_group_never_meet_in_one_task(spark):
    rows = spark.range(1000).select(F.lit("all").alias("g"), F.col("id").alias("v"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = with_group_positions(rows, ["g"], ["v"], hot_rows=100)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("_bucket" in line for line in joins)
