"""Ranks over ranges against a plain global ``row_number``, and exact seeded sampling."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketcast.operators import ranking, sampling


def test_positions_equal_row_number_on_many_ranges(spark):
    df = spark.range(0, 5000).select(
        F.concat(F.lit("k"), (F.col("id") * 7919 % 5000).cast("string")).alias("value"), F.col("id")
    )
    got = ranking.positions(df, ["value"], rows_per_range=300)
    want = df.withColumn("expected", F.row_number().over(Window.orderBy("value")) - 1)
    joined = got.join(want, ["value", "id"])
    assert joined.count() == 5000
    assert joined.where(F.col("position") != F.col("expected")).count() == 0


def test_positions_on_two_columns_and_groups(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") % 37).alias("a"), (F.col("id") * 13 % 3001).alias("b")
    )
    got = ranking.positions(df, ["a", "b"], group_cols=["g"], rows_per_range=200)
    want = df.withColumn("expected", F.row_number().over(Window.partitionBy("g").orderBy("a", "b")) - 1)
    assert got.join(want, ["g", "a", "b"]).where(F.col("position") != F.col("expected")).count() == 0


def test_running_totals_match_cumulative_sum(spark):
    df = spark.range(0, 2000).select((F.col("id") * 31 % 2003).alias("k"), (F.col("id") % 5).alias("v"))
    got = ranking.running_totals(df, ["k"], ["v"], rows_per_range=150)
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("expected", F.sum("v").over(w))
    assert got.join(want, ["k", "v"]).where(F.col("cum_v") != F.col("expected")).count() == 0


def _features(spark, n_pos=40, n_neg=260):
    rows = [(f"C{i % 17:02d}", i, (i % 12) + 1, 1 if i < n_pos else 0) for i in range(n_pos + n_neg)]
    return spark.createDataFrame(rows, "customer_id string, product_id bigint, order_month int, has_purchased int")


def test_undersample_exact_and_repeatable(spark):
    df = _features(spark)
    a = sampling.undersample(df, 42)
    counts = {r[0]: r[1] for r in a.groupBy("has_purchased").count().collect()}
    assert counts == {0: 40, 1: 40}
    b = sampling.undersample(df.repartition(7), 42)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.distinct().count() == 80


def test_split_and_folds(spark):
    balanced = sampling.undersample(_features(spark), 42)
    split = sampling.stratified_split(balanced, 156)
    per_class = {(r[0], r[1]): r[2] for r in split.groupBy("has_purchased", "is_test").count().collect()}
    assert per_class[(0, True)] == math.ceil(40 / 5) and per_class[(1, True)] == 8
    assert split.count() == 80
    again = sampling.stratified_split(balanced.repartition(3), 156)
    assert sorted(split.collect()) == sorted(again.collect())
    folds = sampling.cv_folds(split.where("NOT is_test"), 5)
    sizes = [r[2] for r in folds.groupBy("has_purchased", "fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    weight = sampling.class_weight(split).collect()[0]
    assert (weight.negatives, weight.positives, weight.pos_weight) == (32, 32, 1.0)


def test_first_rows_by_hash_equal_row_number(spark):
    """Also when the last row to take lies far from its expected place."""
    rows = spark.range(60_000).selectExpr("id % 7 = 0 AS rare", "id").selectExpr("int(rare) AS has_purchased", "id")
    sizes, take = sampling.class_sizes(rows), {0: 8_000, 1: 1_234}
    place = F.row_number().over(Window.partitionBy("has_purchased").orderBy(sampling.seeded_hash(5, ["id"]))) - 1
    ranked = rows.withColumn("place", place)
    want = {r.has_purchased: r.h for r in ranked.where("place = if(has_purchased = 0, 8000, 1234)").select("has_purchased", sampling.seeded_hash(5, ["id"]).alias("h")).collect()}
    for spread in (sampling.SPREAD, 1e-6):
        assert sampling._ends(rows, 5, take, sizes, "has_purchased", ["id"], spread) == want
    chosen = rows.where(sampling.first_by_hash(rows, 5, take, sizes, key=["id"]))
    assert sampling.class_sizes(chosen) == take


def test_folds_are_written_without_their_hashes(spark):
    folds = sampling.cv_folds(_features(spark), 5)
    read = spark.read.parquet(*[path for path in folds.inputFiles() if "/ranges/" in path])
    assert sampling.HASH not in read.columns and folds.count() == 300


def test_approx_undersample_keeps_minority(spark):
    df = _features(spark, 200, 2000)
    kept = sampling.approx_undersample(df, 42)
    counts = {r[0]: r[1] for r in kept.groupBy("has_purchased").count().collect()}
    assert counts[1] == 200
    assert abs(counts[0] - 200) <= 3 * math.sqrt(2000 * 0.1 * 0.9)
