"""Incremental CSV ingest: each delivered file is read exactly once."""

from __future__ import annotations

import os
import tempfile

from screenlab.streaming.ingest import ingest_csv_stream


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("name,n,x\n" + "\n".join(lines) + "\n")


def test_new_files_are_appended_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(root, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    schema = "name string, n bigint, x double"
    _write(landing, "a.csv", ["a,1,1.5", "b,NA,NaN"])
    ingest_csv_stream(spark, landing, schema, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    _write(landing, "b.csv", ["c,3,"])
    ingest_csv_stream(spark, landing, schema, out, ckpt).awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [("a", 1, 1.5), ("b", None, None), ("c", 3, None)]
