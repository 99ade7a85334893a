"""Taking in screen results as they arrive: each result once, and rows without a response set aside.

Two streams read the same source.  One keeps rows with a response and drops those that
equal an earlier one in all columns, however long ago it came; the other writes the rest to
the quarantine table.  Each has its own checkpoint and Spark's file sink commits a batch as
a whole, so after a stop at any point both go on without losing or repeating a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenlab.functions.columns import col, is_missing


def row_digest(columns: list[str]) -> Column:
    """A digest of the whole row, in which null equals null and NaN equals NaN."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(F.struct(*[col(c) for c in columns]), exact), 256))


def take_in_results(arrivals: DataFrame, target: str, accepted: str, quarantine: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start both streams from the streaming table ``arrivals`` to Parquet at ``accepted`` and ``quarantine``.

    The state holds one digest per accepted result for good, as a copy may arrive at any
    time; for more results than fit in the executors' memory, set Spark's RocksDB state store.  With
    ``available_now`` the streams take in all that is there and stop; otherwise they keep
    watching.  ``checkpoint`` must be a shared folder and stay the same over restarts.
    """
    missing = is_missing(arrivals, target)
    fresh = arrivals.filter(~missing).withColumn("_digest", row_digest(arrivals.columns)).dropDuplicates(["_digest"]).drop("_digest")
    started = []
    for name, rows, path in (("accepted", fresh, accepted), ("quarantine", arrivals.filter(missing), quarantine)):
        writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(writer.start())
    return started
