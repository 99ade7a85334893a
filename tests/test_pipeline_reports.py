"""Side reports of the pipelines, counted by hand on small tables."""

from __future__ import annotations

import json
import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlab.operators import screening
from screenlab.plans import pipelines

SCREEN = "COSMIC_ID long, DRUG_ID long, TCGA_DESC string, MSI string, TARGET string, LN_IC50 double"


def test_clean_and_encode_reports(spark, caplog):
    rows = [
        (1, 1, None, "a", "t", 1.0),
        (1, 1, "UNCLASSIFIED", "a", None, 1.0),
        (1, 1, "BRCA", "UNKNOWN", "t", 1.0),
        (1, 1, "BRCA", None, "t", 2.0),
        (2, 1, "LUAD", "b", None, 3.0),
    ]
    result = pipelines.clean_and_encode(spark.createDataFrame(rows, SCREEN), "TCGA_DESC", ["MSI"], ["TCGA_DESC", "MSI"], "LN_IC50", ["TARGET"])
    with caplog.at_level(logging.INFO, logger="screenlab"):
        data = result.log_reports("cleaning")
    assert sorted((r.TCGA_DESC, r.MSI, r.TCGA_DESC_enc, r.MSI_enc) for r in data.collect()) == [("BRCA", "UNKNOWN", 0, 0), ("LUAD", "b", 1, 1)]
    audit = sorted((r.asDict() for r in result.reports["audit"].collect()), key=lambda r: -r["rows_remaining"])
    assert [(r["rows_dropped"], r["rows_remaining"]) for r in audit] == [(1, 4), (1, 3), (1, 2)]
    logged = [r.getMessage() for r in caplog.records]
    assert [sum(f"cleaning, {name}:" in x for x in logged) for name in ("coverage", "audit", "encoding")] == [1, 3, 2]


def test_merge_and_encode_row_counts(spark):
    left = [(1, 1, "BRCA", "a", "t", 1.0), (1, 1, "BRCA", "a", "t", 2.0), (None, 1, "LUAD", "a", "t", 3.0), (3, 1, None, "a", "t", 4.0)]
    right = [(1, 1, "BRCA", "a", "t", 1.0)] * 3 + [(None, 1, "LUAD", "a", "t", 3.0), (3, 1, "LUAD", "a", "t", 4.0)]
    result = pipelines.merge_and_encode(spark.createDataFrame(left, SCREEN), spark.createDataFrame(right, SCREEN))
    counts = {name: json.loads(record)["rows"] for name, record in _named(result.reports["row_counts"])}
    assert counts == {"left": 4, "right": 5, "left_non_null": 3, "right_non_null": 5, "joined": 7}
    assert result.data.count() == 7


def _named(report):
    return [(r.report, r.record) for r in report.collect()]


def test_signal_summary_of_screening_results(spark):
    rows = [("f", "A", 0.5, 2.0, 1e-5), ("f", "B", 0.1, 1.0, 0.5), ("f", "C", None, None, None), ("g", "A", 0.3, 3.0, 1e-9)]
    results = spark.createDataFrame(rows, "feature string, s string, eta2 double, median_range double, p_value double")
    found = {r["feature"]: list(r)[1:] for r in screening.feature_signal_summary(results, "s").collect()}
    assert found["f"] == pytest.approx([3, 0.3, 0.3, 0.5, 1.5, 2.0, 1 / 3, 1])
    assert found["g"] == pytest.approx([1, 0.3, 0.3, 0.3, 3.0, 3.0, 1.0, 2])


def test_drilldown_of_the_strongest_pair(spark):
    results = spark.createDataFrame([("f", "A", 0.9, 2.0, 0.0), ("f", "B", 0.1, 1.0, 0.0)], "feature string, s string, eta2 double, median_range double, p_value double")
    rows = [("A", c, y) for c, ys in {"b": [4.0, 5.0], "a": [1.0, 2.0, 3.0], "c": [9.0]}.items() for y in ys] + [("B", c, 1.0) for c in "aabb"]
    found = screening.signal_drilldown(spark.createDataFrame(rows, "s string, f string, y double"), results, "s", "y", ["f"], 1, 2, 8)
    assert sorted(map(tuple, found.collect())) == [("f", "A", "a", 3, 1.5, 2.0, 2.5, 1.0, 3.0, 0, 1), ("f", "A", "b", 2, 4.25, 4.5, 4.75, 4.0, 5.0, 0, 2)]


def test_scaling_comparison_before_and_after(spark):
    found = pipelines.scaling_comparison(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double"), ["x"], 2).collect()
    counts = {(r["stage"], r["bin"]): r["count"] for r in found if r["kind"] == "histogram"}
    assert counts == {("raw", 0): 1, ("raw", 1): 2, ("scaled", 0): 1, ("scaled", 1): 3}
    boxes = {r["stage"]: (r["n"], r["median"]) for r in found if r["kind"] == "box"}
    assert boxes == {"raw": (3, 2.0), "scaled": (4, 0.0)}


def test_model_matrix_rows_hold_their_own_features(spark):
    rows = [(i, 1, "abc"[i % 3], "t", "u", float(i)) for i in range(30)]
    result = pipelines.model_matrix(spark.createDataFrame(rows, SCREEN).withColumn("x", F.col("LN_IC50") * 2))
    found = result.data.collect()
    assert sorted(r["LN_IC50"] for r in found) == [float(i) for i in range(30)]
    train = [r for r in found if r["split"] == "train"]
    values = [2 * r["LN_IC50"] for r in train]
    assert len(train) == 24
    for r in found:
        assert r["x"] == pytest.approx((2 * r["LN_IC50"] - np.mean(values)) / np.std(values))
        assert r["TCGA_DESC_index"] == int(r["LN_IC50"]) % 3
        names = ["x", "TCGA_DESC_a", "TCGA_DESC_b", "TCGA_DESC_c", "MSI_t", "TARGET_u"]
        expected = {"x": r["x"], f"TCGA_DESC_{'abc'[int(r['LN_IC50']) % 3]}": 1.0, "MSI_t": 1.0, "TARGET_u": 1.0}
        assert r["features"].toArray().tolist() == [expected.get(n, 0.0) for n in names]
    assert [r["name"] for r in result.reports["feature_names"].orderBy("position").collect()] == names


def test_missingness_report_of_two_tables(spark):
    wide = spark.createDataFrame([(1, None), (1, "a"), (2, None), (3, "a")], "COSMIC_ID long, a string")
    lines = spark.createDataFrame([(1.0, "b"), (2.0, None), (None, None)], "COSMIC_IDENTIFIER double, b string")
    report = pipelines.missingness_report(wide, lines)
    assert [list(r)[:2] for r in report["screen_missing"].collect()] == [["a", 2]]
    assert sorted(list(r)[:2] for r in report["cell_lines_missing"].collect()) == [["COSMIC_IDENTIFIER", 1], ["b", 2]]
    correlation = {(r["col_a"], r["col_b"]): r["corr"] for r in report["missingness_correlation"].collect()}
    assert correlation["a", "b"] == pytest.approx(0.5)


def test_eda_report_screens_features_once(spark, sf001):
    from screenlab.plans import jobs
    from screenlab.sources.tables import load_table

    raw, wide = (load_table(spark, sf001, name) for name in ("screen_raw", "screen_wide"))
    reports = pipelines.eda_report(raw, wide, jobs.decode_lookup(spark, sf001))
    assert reports["screen_features"].inputFiles() == reports["feature_signal_summary"].inputFiles() == []
    assert reports["missing_summary"].inputFiles()
