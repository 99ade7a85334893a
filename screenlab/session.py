"""Session-level helpers: computing an intermediate table once, and choosing join
strategies by measured size.

The library sets no session options and keeps nothing in Spark's table cache: a
cached table would answer later queries on the same path with old rows after new
files arrive.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest number of rows of a derived table that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
#: The same for a table of nothing but ids.
BROADCAST_MAX_IDS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    It is the one that ``spark.checkpoint.dir`` names, which all machines share.
    Only a session without that setting, as on a single machine, gets a new
    temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate table once and read it back from the checkpoint folder.

    The files outlive lost executors, and the result belongs to this call alone.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within bounds.

    Above the bound the table is left to Spark, which plans a shuffle join (and
    adaptive execution may still broadcast it at run time).
    """
    return F.broadcast(df) if rows <= max_rows else df


def id_set(df: DataFrame) -> DataFrame:
    """Compute a column of ids once, for semi and anti joins with much wider rows.

    Spark cannot tell the size of a derived table and would shuffle the wide rows as well;
    with the ids at every task they stay where they are.
    """
    ids = materialize(df)
    return broadcast_if_small(ids, ids.count(), BROADCAST_MAX_IDS)
