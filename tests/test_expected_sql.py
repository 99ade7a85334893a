"""Each named job against the DuckDB statement of its expected result, on two table folders."""

from __future__ import annotations

import pytest
from frames import assert_same_rows, duckdb_views

from screenlab.plans import jobs
from screenlab.plans.expected_sql import expected_sql

SQL = expected_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    con = duckdb_views(sf001)
    ref = con.execute(SQL[name]).fetchall()
    names = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    assert_same_rows([tuple(r) for r in df.collect()], ref, 9, name)
