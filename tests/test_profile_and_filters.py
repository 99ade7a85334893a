"""Profiles, filters, projections and joins on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenlab.functions.columns import round_half_even
from screenlab.operators import filters, joins, profile, projections


def test_shape_statistics_of_a_hand_computed_column(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10, -7.5]], "x double")
    r = profile.describe_target(df, "x", {"p25": 0.25, "p50": 0.5}).collect()[0]
    assert r["p50"] == pytest.approx(2.5) and r["p25"] == pytest.approx(1.25)
    assert r["std"] == pytest.approx(5.660536, rel=1e-6)
    s = profile.distribution_shape(df, "x").collect()[0]
    assert s["skewness"] == pytest.approx(-0.624289, rel=1e-5)
    assert s["kurtosis"] == pytest.approx(2.189666, rel=1e-5)


def test_constant_column_has_zero_shape_and_small_inputs_null(spark):
    const = spark.createDataFrame([(1.0,)] * 5, "x double")
    s = profile.distribution_shape(const, "x").collect()[0]
    assert (s["skewness"], s["kurtosis"]) == (0.0, 0.0)
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    s = profile.distribution_shape(two, "x").collect()[0]
    assert s["skewness"] is None and s["kurtosis"] is None


def test_half_even_rounding_on_the_scaled_value(spark):
    df = spark.createDataFrame([(1.015,), (0.545,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), F.lit(1.0), 1.0, 2)).collect()]
    assert got == [1.01, 0.55, 0.12]


def test_exclude_value_keeps_nulls(spark):
    df = spark.createDataFrame([("x",), ("UNCLASSIFIED",), (None,), ("unclassified",)], "t string")
    assert sorted(filters.exclude_value(df, "t", "UNCLASSIFIED").collect(), key=str) == sorted(
        [("x",), (None,), ("unclassified",)], key=str
    )


def test_all_sentinel_rows_only(spark):
    cols = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame(
        [tuple(["UNKNOWN"] * 5), tuple(["UNKNOWN"] * 4 + [None]), tuple([None] * 5), tuple(["UNKNOWN"] * 4 + ["UNKNOWN "])],
        ", ".join(f"{c} string" for c in cols),
    )
    assert filters.drop_all_sentinel(df, cols).count() == 3
    assert filters.drop_all_sentinel(df, cols, null_is_sentinel=True).count() == 1


def test_cleaning_audit_chains_its_steps(spark):
    df = spark.createDataFrame([(None,), ("UNCLASSIFIED",), ("A",), ("A",)], "t string")
    rules = [("null", F.col("t").isNull()), ("uncl", F.col("t") == "UNCLASSIFIED")]
    rows = filters.cleaning_audit(df, rules).orderBy("step").collect()
    assert [(r["rows_before"], r["rows_dropped"], r["rows_remaining"]) for r in rows] == [(4, 1, 3), (3, 1, 2)]
    assert rows[0]["pct_dropped"] == pytest.approx(25.0)
    empty = filters.cleaning_audit(df.filter("false"), rules).collect()
    assert all(r["pct_dropped"] is None for r in empty)


def test_missing_check_reports_and_enforces(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "y double")
    r = filters.check_not_missing(df, "y").collect()[0]
    assert (r["rows"], r["missing"]) == (3, 2)
    with pytest.raises(Exception, match="column y"):
        filters.check_not_missing(df, "y", "enforce").collect()
    with pytest.raises(Exception, match="column y"):
        filters.require_not_missing(df, "y").count()


def test_key_standardisation(spark):
    ok = spark.createDataFrame([(12.0,), (None,), (float("nan"),)], "k double")
    assert [r[0] for r in projections.standardize_key(ok, "k").collect()] == [12, None, None]
    for bad in (1.5, float("inf"), 1e30):
        with pytest.raises(Exception, match="column k"):
            projections.standardize_key(spark.createDataFrame([(bad,)], "k double"), "k").collect()
    text = spark.createDataFrame([("12.0",), (None,)], "k string")
    assert [r[0] for r in projections.standardize_key(text, "k").collect()] == [12, None]


def test_null_safe_merge_and_plain_indicator_join(spark):
    left = spark.createDataFrame([(None, 1.0, "l")], "k bigint, v double, s string")
    right = spark.createDataFrame([(None, 2.0, "r")], "k bigint, v double, t string")
    merged = joins.merge_tables(left, right, ["k"]).collect()
    assert len(merged) == 1 and merged[0]["v_df"] == 1.0 and merged[0]["v_df2"] == 2.0
    right_sheet = spark.createDataFrame([(None, "r")], "k double, t string")
    assert joins.join_missing_indicators(left, right_sheet, "k", "k").count() == 0
    with pytest.raises(ValueError):
        joins.merge_tables(left, right.drop("k"), ["k"])


def test_select_columns_policies(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.warns(UserWarning, match="zz"):
        assert projections.select_columns(df, ["b", "zz", ["nope", "a"]]).columns == ["b", "a"]
    with pytest.raises(ValueError, match="zz"):
        projections.select_columns(df, ["zz"], "raise")
    assert projections.select_columns(df, ["zz", "a"], "skip").columns == ["a"]


def test_value_counts_sum_to_rows_and_keep_variants(spark):
    df = spark.createDataFrame([("Adherent",), ("adherent",), ("Adherent ",), (None,), ("Adherent",)], "g string")
    rows = {r["category"]: r for r in profile.value_counts(df, "g").collect()}
    assert set(rows) == {"Adherent", "adherent", "Adherent ", "MISSING"}
    assert sum(r["count"] for r in rows.values()) == 5
    assert rows["Adherent"]["pct"] == pytest.approx(40.0)


def test_top_values_break_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in "bbaacd"], "v string")
    got = [(r["v"], r["rank"]) for r in joins.top_values(df, "v", 3).orderBy("rank").collect()]
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_preview_sorts_with_mixed_directions_and_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0), (2, 1.0), (None, 5.0), (2, 3.0)], "a int, b double")
    rows = profile.preview(df, 4, [("a", False), ("b", True)]).collect()
    assert [(r["a"], r["b"], r["rank"]) for r in rows] == [(2, 1.0, 1), (2, 3.0, 2), (1, 2.0, 3), (1, None, 4)]


def test_rank_groups_by_mean(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 9.0), ("a", 2.0), ("b", 3.0), ("b", 3.0)], "g string, y double")
    by_mean = [r["g"] for r in profile.rank_groups(df, "g", "y", 2, stat="mean").orderBy("rank").collect()]
    by_median = [r["g"] for r in profile.rank_groups(df, "g", "y", 2).orderBy("rank").collect()]
    assert by_mean == ["b", "a"] and by_median == ["a", "b"]


def test_keep_supported_with_top_k(spark):
    rows = [("T", c, 1.0) for c, n in (("x", 30), ("y", 20), ("z", 10)) for _ in range(n)]
    df = spark.createDataFrame(rows, "s string, f string, y double")
    kept = joins.keep_supported(df, "s", "f", "y", 1, 5, top_k=2)
    assert sorted({r["f"] for r in kept.collect()}) == ["x", "y"] and kept.count() == 50


def test_keep_latest_breaks_ties_by_values_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (1, 11, "b"), (1, 11, None), (2, 5, "x"), (2, 5, "x"), (None, 1, "n"), (None, 1, "n")],
        "curve int, fit int, v string",
    )
    got = sorted(filters.keep_latest(df, "curve", "fit").collect(), key=str)
    assert got == sorted([(1, 11, "b"), (2, 5, "x"), (None, 1, "n"), (None, 1, "n")], key=str)
