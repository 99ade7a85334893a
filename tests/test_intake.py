"""Intake of results over several arrivals, with copies, missing responses and a stop between two writes."""

from __future__ import annotations

import os
import random

from screenlab.streaming.intake import take_in_results

SCHEMA = "name string, y double, z double"
NAN = float("nan")
ROWS = [("a", 1.0, None), ("a", 1.0, NAN), ("a", 1.0, 2.0), ("b", None, 1.0), ("b", NAN, 1.0), (None, 3.0, None), ("", 3.0, None), ("A", 1.0, None)]


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _take_in(spark, root, only=None):
    arrivals = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    for query in take_in_results(arrivals, "y", f"{root}/accepted", f"{root}/quarantine", f"{root}/progress"):
        query.awaitTermination()


def _table(spark, path):
    return sorted(map(str, spark.read.schema(SCHEMA).parquet(path).collect()))


def test_any_order_and_split_of_arrivals_gives_the_same_tables(spark, tmp_path):
    expected = None
    for seed in range(2):
        root, rows = str(tmp_path / str(seed)), ROWS * 2
        random.Random(seed).shuffle(rows)
        for at in range(0, len(rows), 5 + seed * 3):
            _arrive(spark, f"{root}/landing", rows[at : at + 5 + seed * 3])
            if at % 2 == 0:
                _take_in(spark, root)
        _take_in(spark, root)
        tables = _table(spark, f"{root}/accepted"), _table(spark, f"{root}/quarantine")
        assert len(tables[0]) == 6 and len(tables[1]) == 4
        assert expected in (None, tables)
        expected = tables


def test_a_batch_whose_commit_was_lost_is_not_written_twice(spark, tmp_path):
    root = str(tmp_path)
    _arrive(spark, f"{root}/landing", ROWS)
    _take_in(spark, root)
    before = _table(spark, f"{root}/accepted"), _table(spark, f"{root}/quarantine")
    # As after a stop between the write of the rows and the commit of the batch.
    for name in ("0", ".0.crc"):
        os.remove(f"{root}/progress/accepted/commits/{name}")
    _arrive(spark, f"{root}/landing", [*ROWS, ("late", 1.0, 1.0)])
    _take_in(spark, root)
    after = _table(spark, f"{root}/accepted"), _table(spark, f"{root}/quarantine")
    assert len(after[0]) == len(before[0]) + 1 and len(after[1]) == 2 * len(before[1])
