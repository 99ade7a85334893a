"""Encoders, imputers, scaling, one-hot and the exact split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from screenlab.operators import features


def test_mode_ties_and_nulls(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "c string")
    assert features.fit_mode_fill(df).collect()[0]["fill_value"] == "a"


def test_median_fill_then_population_scale(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, None]], "x double")
    fills = features.collect_fitted(features.fit_median_fill(df, ["x"]), "column", "fill_value")
    assert fills == {"x": 2.5}
    filled = features.apply_fill(df, fills)
    scale = features.fit_standard_scale(filled, ["x"]).collect()[0]
    assert scale["mean"] == pytest.approx(2.5) and scale["scale"] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0,)] * 5, "x double")
    assert features.fit_standard_scale(const, ["x"]).collect()[0]["scale"] == 1.0


def test_all_missing_column_is_dropped_from_fits(spark):
    df = spark.createDataFrame([(None, None), (1.0, "a")], "x double, s string").filter("x is null")
    assert features.fit_median_fill(df, ["x"]).count() == 0
    assert features.fit_mode_fill(df, ["s"]).count() == 0


def test_codes_in_code_point_order_and_unseen_values(spark):
    train = spark.createDataFrame([("b",), ("a",), ("B",)], "c string")
    vocab = features.label_vocabulary(train, ["c"])
    assert {r["value"]: r["code"] for r in vocab.collect()} == {"B": 0, "a": 1, "b": 2}
    test = spark.createDataFrame([("z",), ("a",)], "c string")
    with pytest.raises(Exception, match="not seen"):
        features.apply_codes(test, vocab, ["c"], "_enc").collect()
    ordv = features.ordinal_vocabularies(train, ["c"])
    coded = {r["c"]: r["c_code"] for r in features.apply_ordinal(test, ordv).collect()}
    assert coded == {"z": -1, "a": 1}


def test_numbers_sort_numerically_for_ordinal_but_as_text_for_labels(spark):
    df = spark.createDataFrame([(2,), (10,)], "n bigint")
    ordv = features.ordinal_vocabularies(df, ["n"])
    assert {r["value"]: r["code"] for r in ordv["n"].collect()} == {2: 0, 10: 1}
    lab = features.label_vocabulary(df, ["n"])
    assert {r["value"]: r["code"] for r in lab.collect()} == {"10": 0, "2": 1}


def test_positions_are_dense_under_many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        vals = spark.range(0, 3000).select(F.lit("c").alias("column"), (F.col("id") * 7 % 3001).cast("string").alias("value"))
        pos = features.ordered_positions(vals, ["column"], ["value"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(pos, key=lambda r: r["value"])
    assert [r["position"] for r in ordered] == list(range(3000))


def test_one_hot_unseen_is_all_zeros(spark):
    train = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("B", None)], "c string, x double")
    model = features.fit_preprocess(train)
    assert model.output_width == 1 + 3
    names = [r["name"] for r in model.feature_names().orderBy("position").collect()]
    assert names == ["x", "c_B", "c_a", "c_b"]
    out = model.transform(spark.createDataFrame([("z", 1.0), ("a", None)], "c string, x double")).collect()
    vec = {r["c_index"]: r["features"].toArray().tolist() for r in out}
    assert vec[None][1:] == [0.0, 0.0, 0.0]
    assert vec[1][1:] == [0.0, 1.0, 0.0]
    assert vec[1][0] == pytest.approx((1.5 - 1.5) / 0.5)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_split_sizes_are_exact_and_stable(spark, parts):
    rows = [(i % 4, "x") for i in range(11)] + [(99, "dup")] * 6
    df = spark.createDataFrame(rows, "k int, s string").repartition(parts)
    out = features.train_test_split(df, 0.2, 42)
    n = len(rows)
    got = out.groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in got}
    assert counts["test"] == math.ceil(0.2 * n) and counts["train"] == n - math.ceil(0.2 * n)
    test_rows = sorted(tuple(r) for r in out.filter("split = 'test'").drop("split").collect())
    base = sorted(
        tuple(r)
        for r in features.train_test_split(spark.createDataFrame(rows, "k int, s string").coalesce(1), 0.2, 42)
        .filter("split = 'test'")
        .drop("split")
        .collect()
    )
    assert test_rows == base


def test_split_of_eleven_rows(spark):
    df = spark.range(11).repartition(4)
    out = features.train_test_split(df, 0.2, 42)
    assert out.filter("split = 'test'").count() == 3 and out.count() == 11


def test_positions_do_not_rely_on_exchange_reuse(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.exchange.reuse", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        vals = spark.range(0, 20000).select(
            (F.col("id") % 3).cast("string").alias("column"), (F.col("id") * 7919 % 20011).cast("string").alias("value")
        ).distinct()
        pos = features.ordered_positions(vals, ["column"], ["value"]).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    for c in "012":
        rows = sorted((r for r in pos if r["column"] == c), key=lambda r: r["value"])
        assert [r["position"] for r in rows] == list(range(len(rows)))
