"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from screenlab.__main__ import available_jobs, run


def test_jobs_are_listed():
    names = available_jobs()
    assert {"stratified_anova", "group_summary", "model_matrix", "latest_fits"} <= set(names)
    assert "cleaning_rules" not in names


def test_run_writes_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert run(spark, "top_categories", sf001, out) == 5
    assert sorted(spark.read.parquet(out).columns) == ["TCGA_DESC", "count", "rank"]
