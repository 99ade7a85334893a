"""Stratified ANOVA: hand-computed cases and an independent p-value."""

from __future__ import annotations

import pytest

from screenlab.operators import screening


def _long(spark, rows):
    return spark.createDataFrame(rows, "s string, f string, y double")


def test_three_groups_hand_computed(spark):
    rows = [("T", c, float(v)) for c, vs in (("a", [1, 2, 3]), ("b", [4, 5, 6]), ("c", [7, 8, 9])) for v in vs]
    r = screening.stratified_anova(_long(spark, rows), "s", "f", "y", 1, 1).collect()[0]
    assert r["N_used"] == 9 and r["k_categories"] == 3
    assert r["eta2"] == pytest.approx(0.9)
    # with k = 3 the upper tail is x^a, x = SSW/SST = 0.1, a = (N - k) / 2 = 3
    assert r["p_value"] == pytest.approx(0.001, rel=1e-9)
    assert r["median_range"] == pytest.approx(6.0)
    assert (r["lowest_median_cat"], r["highest_median_cat"]) == ("a", "c")


def test_support_rules_and_sizes(spark):
    rows = [("T", "big", float(i % 7)) for i in range(1000)]
    rows += [("T", "mid", float(i % 5)) for i in range(960)]
    rows += [("T", "small", 1.0) for _ in range(40)]
    rows += [("U", "x", 1.0) for _ in range(60)] + [("U", "y", 2.0) for _ in range(60)]
    rows += [("T", None, 1.0), (None, "big", 1.0), ("T", "big", None), ("T", "big", float("nan"))]
    out = {r["s"]: r for r in screening.stratified_anova(_long(spark, rows), "s", "f", "y").collect()}
    assert set(out) == {"T"}
    assert out["T"]["N_used"] == 1960 and out["T"]["k_categories"] == 2


def test_degenerate_strata(spark):
    same = [("S", c, 5.0) for c in "ab" for _ in range(3)]
    apart = [("D", "a", 1.0)] * 3 + [("D", "b", 2.0)] * 3
    out = {r["s"]: r for r in screening.stratified_anova(_long(spark, same + apart), "s", "f", "y", 1, 1).collect()}
    assert out["S"]["eta2"] is None and out["S"]["p_value"] is None
    assert out["D"]["eta2"] == pytest.approx(1.0) and out["D"]["p_value"] == 0.0


def test_constant_response_explains_nothing(spark):
    rows = [("S", c, 0.1) for c, n in (("a", 60), ("b", 75), ("c", 91)) for _ in range(n)]
    r = screening.stratified_anova(_long(spark, rows).repartition(7), "s", "f", "y", 1, 1).collect()[0]
    assert (r["N_used"], r["eta2"], r["p_value"], r["median_range"]) == (226, None, None, 0.0)


def test_ties_go_to_the_first_category(spark):
    rows = [("T", c, v) for c in ("b", "a") for v in (1.0, 2.0, 3.0)] + [("T", "c", 9.0)] * 3
    r = screening.stratified_anova(_long(spark, rows), "s", "f", "y", 1, 1).collect()[0]
    assert r["lowest_median_cat"] == "a"


def test_screening_many_features_in_one_table_with_absent_feature(spark):
    df = spark.createDataFrame(
        [("T", "a" if i % 2 else "b", "x" if i % 3 else "z", float(i)) for i in range(60)], "s string, f1 string, f2 string, y double"
    )
    with pytest.warns(UserWarning):
        out = screening.screen_features(df, "s", ["f1", "nope", "f2"], "y", 10, 5).collect()
    assert sorted(r["feature"] for r in out) == ["f1", "f2"]
    single = screening.stratified_anova(df, "s", "f2", "y", 10, 5).collect()[0]
    multi = [r for r in out if r["feature"] == "f2"][0]
    assert single["eta2"] == pytest.approx(multi["eta2"])
