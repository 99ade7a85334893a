"""Plan checks: scans read only the columns a job needs, analytic jobs stay in
the JVM (no Python evaluation), and no job plans a cartesian product."""

from __future__ import annotations

import re

import pytest

from screenlab.plans import jobs


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("stratified_anova", {"TCGA_DESC", "GROWTH_PROPERTIES", "LN_IC50"}),
        ("group_summary", {"DRUG_NAME", "LN_IC50"}),
        ("target_shape", {"LN_IC50"}),
        ("box_stats_by_cancer_type", {"TCGA_DESC", "LN_IC50"}),
        ("category_signal", {"TARGET_PATHWAY", "LN_IC50"}),
    ],
)
def test_scans_read_only_needed_columns(spark, sf001, name, columns):
    plan = _formatted(getattr(jobs, name)(spark, sf001))
    schemas = _read_schemas(plan)
    assert schemas
    for schema in schemas:
        read = set(re.findall(r"(\w+):", schema[len("struct<") :]))
        assert read <= columns, (name, read)


@pytest.mark.parametrize(
    "name",
    [
        "stratified_anova",
        "screen_features",
        "group_summary",
        "cancer_type_profile",
        "merge_and_encode",
        "missingness_correlation",
        "train_test_split",
        "target_density_curve",
        "describe_numeric",
        "clean_and_encode",
    ],
)
def test_analytic_jobs_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = _formatted(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_filters_reach_the_scan(spark, sf001):
    plan = _formatted(jobs.drop_missing(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(TCGA_DESC\)", plan)
    plan = _formatted(jobs.slice_stratum(spark, sf001, "BRTA"))
    assert "EqualTo(TCGA_DESC,BRTA)" in plan
