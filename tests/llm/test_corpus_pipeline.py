"""The stages together on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

RANDOM = random.Random(6)


def prose(n):
    return " ".join("".join(RANDOM.choices(["lo", "mi", "ra", "tes", "un", "el", "or"], k=RANDOM.randrange(1, 5))) for _ in range(n)) + "."


def test_each_stage_takes_effect(spark, documents, tmp_path):
    item, base, run = prose(30), prose(120), "\n".join(prose(12) for _ in range(4))
    texts = {
        1: base, 2: base + " more", 3: prose(80) + " " + item, 4: "too short", 5: f"{prose(60)}\n{run}", 6: f"{run}\n{prose(70)}", 7: None, 8: prose(90),
        9: "same words again " * 50,
        10: f"{run}\n",
        12: "\n".join(lines := [prose(12) for _ in range(24)]), 13: "\n".join([*lines[:12], prose(6), *lines[12:]]),
    }
    documents(list(texts.items())).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 5, 6, 8, 12}
    assert rows[6].text == texts[6].removeprefix(run + "\n") and rows[6].n_chars == len(rows[6].text)
    assert all(r.tokens for r in rows.values())


def test_stages_keep_columns_and_take_empty_tables(spark, documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents([]).limit(0)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns + ["tokens"] * (name == "tokens") and out.count() == 0


def test_texts_stay_in_place_when_copies_are_dropped(spark, documents, tmp_path):
    base = prose(80)
    documents([(1, base), (2, base), (3, prose(80))]).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "LeftAnti" in plan
    assert {r.doc_id for r in kept.collect()} == {1, 3}
