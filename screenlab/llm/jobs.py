"""The text jobs by name: functions of (spark, folder) over ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from screenlab.llm import contamination, exact_copies, language_model, near_duplicates, pieces, quality, repeated_lines, repeated_text, secrets, vector_codes, warc, weak_labels
from screenlab.session import checkpoint_dir
from screenlab.sources.tables import load_table


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, weak ones only with their complementary parts."""
    return secrets.secret_report(load_table(spark, folder, "documents"))


def language_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of repetition and of distance from the language, with a verdict per document."""
    return quality.quality_report(load_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the corpus."""
    return language_model.language_scores(load_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the session's shared folder and list what the archives hold."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid4()}"
    warc.write_pages(load_table(spark, folder, "pages"), path)
    return warc.archive_report(warc.read_warc(spark, path, with_payload=False))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that each group keeps."""
    return near_duplicates.duplicate_report(load_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when long strings of earlier documents are removed."""
    return repeated_text.repetition_report(load_table(spark, folder, "documents"))


def copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return repeated_lines.line_report(load_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from disagreeing rules."""
    return weak_labels.quality_scores(load_table(spark, folder, "documents"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of the merge model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encoding_report(load_table(spark, folder, "documents"), model)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain items of the benchmark."""
    return contamination.leaked_items(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one that each group keeps."""
    return exact_copies.copy_report(load_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error."""
    return vector_codes.code_report(load_table(spark, folder, "embeddings"))
