"""From raw documents to deduplicated, decontaminated and tokenized training text.

Each stage is a function of (spark, docs, folder) and returns the documents it keeps, so
stages can be run, inspected and repeated one at a time.  The last one adds the column
`tokens`; all others return the columns of `documents`.

A null text counts as empty and is rejected by the quality rules.  Rows that repeat a doc_id
stay or go together where whole documents are dropped.  Other columns are kept as they are.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.contamination import leaked_items
from screenlab.llm.near_duplicates import duplicate_groups
from screenlab.llm.pieces import encode_texts
from screenlab.llm.quality import keep_good_texts
from screenlab.llm.repeated_lines import remove_copied_runs
from screenlab.session import checkpoint_dir, id_set
from screenlab.sources.tables import load_table

MODEL = "piece_bpe_32k.model"
LEAK_WORDS = 8


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts that pass the quality rules of their language."""
    return keep_good_texts(docs)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated runs of lines out of the texts; documents left without a word go."""
    # Spark does not copy a filter below row numbers, with the cutting that its columns come from.
    cut = remove_copied_runs(docs, name="_removed").withColumn("_row", F.monotonically_increasing_id())
    cut = cut.filter(((F.col("_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")) & (F.col("_row") >= 0))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts are compared as they are and, where lines were cut out of them, also as they were
    before: what is left of a copy is no longer similar to its original.
    """
    sizes = docs.select("doc_id", F.length("text").alias("_now"))
    before = load_table(spark, folder, "documents").select("doc_id", "text")
    cut = before.select("doc_id", F.length("text").alias("_before")).join(sizes, "doc_id").filter("_now < _before").select("doc_id")
    texts = docs.select("doc_id", "text").unionByName(before.join(id_set(cut), "doc_id", "left_semi"))
    copies = duplicate_groups(texts).filter("doc_id != component_id").select("doc_id")
    return docs.join(id_set(copies), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark with `LEAK_WORDS` words or more; shorter ones occur by chance."""
    leaks = leaked_items(docs, load_table(spark, folder, "benchmark")).filter(F.col("item_words") >= LEAK_WORDS).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with the model in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line deduplication", drop_copied_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``, each written to the session's shared folder for the next."""
    docs = load_table(spark, folder, "documents")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
