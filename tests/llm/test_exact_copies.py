"""Exact copies against a plain grouping by text, and the merging of runs over several rounds."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from screenlab.llm import exact_copies


def _expected(pairs):
    groups = defaultdict(list)
    for i, text in pairs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)


def test_groups_of_equal_texts(documents):
    texts = ["a b", "a  b", "a\t\nb", " a b", None, "", "  ", "a b", "é", "é", "x" * 3_000_000, "a b ", "x" * 3_000_000, "A b"]
    pairs = [(100 - i, t) for i, t in enumerate(texts)] + [(7, "twice"), (7, "twice")]
    found = exact_copies.copy_report(documents(pairs)).collect()
    assert sorted(map(tuple, found)) == _expected(pairs)


def test_runs_merge_over_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "RUN_DOCS", 50)
    rng = random.Random(5)
    words = [str(rng.randrange(700)) if i % 3 else "everywhere" for i in range(3000)]
    digests = spark.createDataFrame(list(enumerate(words)), "doc_id long, word string").repartition(7)
    digests = digests.select("doc_id", F.unhex(F.sha2(F.col("word").cast("binary"), 256)).alias("digest"))
    groups = defaultdict(list)
    for i, w in enumerate(words):
        groups[hashlib.sha256(w.encode()).digest()].append(i)
    found = exact_copies.shared_digests(digests, 7).collect()
    assert sorted((bytes(r[0]), r[1], r[2]) for r in found) == sorted((d, min(i), len(i)) for d, i in groups.items() if len(i) > 1)


def test_first_copies_stay_with_all_columns(documents):
    docs = documents(["a", "b", "a ", "a"]).withColumn("digest", F.lit(1)).withColumn("keep_id", F.lit(2))
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


def test_no_documents_and_no_ids(documents):
    assert exact_copies.copy_report(documents([])).collect() == []
    assert exact_copies.copy_report(documents([(None, "a"), (3, "a")])).select("doc_id", "group_size").collect() == [(3, 1)]
