"""Incremental ingest of CSV deliveries with Structured Streaming.

New screen files dropped into a landing folder are picked up exactly once:
the file source remembers what it has read in the query's checkpoint, so a
rerun after a failure or a new delivery appends only the new rows.  Rows go
through the same typing as :func:`screenlab.sources.csv.read_csv` (null tokens,
declared types, failure on a malformed number) and are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from screenlab.sources.csv import NULL_TOKENS, as_schema, text_schema, type_text_columns


def ingest_csv_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    output: str,
    checkpoint: str,
    null_tokens=NULL_TOKENS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream from ``landing`` (CSV files with a header) to Parquet at ``output``.

    With ``available_now`` the query processes every file present and stops
    (a scheduled batch run); otherwise it keeps watching the folder.
    ``checkpoint`` must be a reliable shared folder.
    """
    schema = as_schema(schema)
    reader = (
        spark.readStream.format("csv")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("emptyValue", "")
        .schema(text_schema(schema))
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed = type_text_columns(reader.load(landing), schema, null_tokens)
    writer = typed.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
