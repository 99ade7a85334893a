"""Deliveries of CSV files, plain and zipped, whose columns and types nobody declared."""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlab.sources.archives import zipped_texts
from screenlab.sources.csv import NULL_TOKENS, infer_schema, type_text_columns


def plain_texts(spark: SparkSession, paths: str | list[str], pattern: str = "*.csv") -> list[DataFrame]:
    """The CSV files as text columns, one table for each order of columns that occurs.

    A record with fewer fields than its header ends in nulls; one with more fails the job
    with an error naming the file.
    """
    lines = spark.read.option("pathGlobFilter", pattern).text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    tables = []
    for header, files in first.groupBy("header").agg(F.collect_list("file_path")).orderBy("header").collect():
        names = next(csv.reader([header]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_record"]])
        reader = spark.read.options(header=True, quote='"', escape='"', emptyValue="", columnPruning=False, columnNameOfCorruptRecord="_record")
        table = reader.schema(schema).csv([unquote(f) for f in files])
        # Spark keeps the text of records of another length; separators outside quotes give their fields.
        fields = 1 + F.length(F.regexp_replace(F.regexp_replace("_record", '"([^"]|"")*"', ""), "[^,]", ""))
        message = F.concat(F.lit("more fields than columns in "), F.col("_metadata.file_path"), F.lit(": "), F.col("_record"))
        fits = F.when(fields > len(names), F.raise_error(message).cast("boolean")).otherwise(True)
        tables.append(table.filter(fits).drop("_record"))
    return tables


def read_delivery(spark: SparkSession, paths: str | list[str], null_tokens=NULL_TOKENS) -> DataFrame:
    """All ``.csv`` files, and the first CSV member of each ``.zip`` archive, as one table.

    Columns are matched by header name, exactly, in any order; a file that lacks one gives
    nulls.  The fields of all files settle a column's type: bigint, double or string.
    """
    texts = plain_texts(spark, paths)
    zipped = zipped_texts(spark, paths)
    texts += [zipped] if zipped.columns else []
    if not texts:
        raise ValueError(f"no CSV header in {paths}")
    table = texts[0]
    for other in texts[1:]:
        table = table.unionByName(other, allowMissingColumns=True)
    return type_text_columns(table, infer_schema(table, null_tokens), null_tokens)
