"""Results follow the data: no earlier table is answered from memory, and empty tables have defined results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenlab.operators import filters, profile, quantiles
from screenlab.sources.archives import read_zipped_csv
from screenlab.sources.csv import read_csv


def test_results_follow_new_files(spark, tmp_path):
    path = str(tmp_path / "t")
    read = lambda: spark.read.parquet(path)
    write = lambda n, g: spark.range(n).select(F.lit(g).alias("g"), F.col("id").cast("double").alias("y")).write.mode("append").parquet(path)
    counted = lambda: {r[0]: r["count"] for r in profile.value_counts(read(), "g").collect()}
    middle = lambda: {r.g: r["value"] for r in quantiles.quantiles(read(), "y", [0.5], ["g"], window_rows=4, bins=2).collect()}
    write(3, "a")
    assert counted() == {"a": 3} and middle() == {"a": 1.0}
    write(9, "b")
    assert counted() == {"a": 3, "b": 9} and middle() == {"a": 1.0, "b": 4.0}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_headers_decide_the_columns(spark, tmp_path):
    import zipfile

    (tmp_path / "t.csv").write_text("n,name,more\n1,x,p\n2,y,q\n")
    (tmp_path / "bad.csv").write_text("n,name\n1,x,EXTRA\n")
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "t.csv"), "name string, n int").orderBy("n").collect()] == [("x", 1), ("y", 2)]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "bad.csv"), "name string, n int").collect()
    for name in ("t", "bad"):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as file:
            file.write(tmp_path / f"{name}.csv", f"{name}.csv")
    assert [tuple(r) for r in read_zipped_csv(spark, str(tmp_path / "t.zip"), "name string, n int").orderBy("n").collect()] == [("x", 1), ("y", 2)]
    with pytest.raises(Exception, match="bad.zip"):
        read_zipped_csv(spark, str(tmp_path / "bad.zip"), "name string, n int").collect()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "g string, y double")
    audit = filters.cleaning_audit(empty, [("none", F.col("y") > 0)]).first()
    assert (audit.rows_before, audit.rows_dropped, audit.rows_remaining) == (0, 0, 0)
    assert profile.missing_summary(empty, only_missing=False).count() == 2
    assert [(r.n, r["value"]) for r in quantiles.approx_quantiles(empty, "y", [0.1, 0.9]).collect()] == [(0, None), (0, None)]
