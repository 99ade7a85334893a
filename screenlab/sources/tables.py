"""Loading the screen tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The five tables of a screen delivery.
SCREEN_TABLES = ("screen_raw", "screen_wide", "cell_lines", "tissue_decode", "compounds")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` lazily (scans prune columns and push filters)."""
    return spark.read.parquet(table_path(folder, name))


def with_file_order(df: DataFrame, name: str = "_order") -> DataFrame:
    """Add a struct column that orders rows as they appear in their files.

    Uses the Parquet scan's hidden ``_metadata`` (file path and row index), so
    "file order" survives any partitioning without a sort of the whole table.
    """
    return df.withColumn(
        name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )
