"""Responses as the sum of one number per cell line and one per compound.

The least-squares numbers of the compounds solve a system as large as the number of
compounds, whose matrix is a blocked product over the cell lines; a line's number then is
the mean of what its compounds leave.  Only that matrix is seen by the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import col
from screenlab.operators.similarity import pair_sums
from screenlab.session import materialize

#: Compounds up to which their matrix, 8 bytes for each pair, is solved in one piece.
MOST_COMPOUNDS = 5_000


def two_way_numbers(means: DataFrame, line: str, compound: str, value: str) -> tuple[DataFrame, DataFrame]:
    """(line, ``_line_number``) and (compound, ``_compound_number``), both whole-number keys.

    ``means`` has one row per line and compound.  The sum of squared differences between
    ``value`` and the two numbers' sum is least; of the numbers that reach it, the compounds' are the smallest.
    """
    spark = means.sparkSession
    rows = means.select(col(line).alias("unit"), col(compound).alias("subject"), col(value).alias("y"))
    per_line = rows.groupBy("unit").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"))
    rows = materialize(rows.join(per_line, "unit").select("unit", "subject", (1 / F.sqrt("n")).alias("value"), (F.col("y") - F.col("mean")).alias("rest"), F.lit(0).alias("mark")))
    per_compound = rows.groupBy("subject").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value") * F.col("value")).alias("own"), F.sum("rest").alias("rest"))
    if (size := per_compound.count()) > MOST_COMPOUNDS:
        raise ValueError(f"{size} compounds; their numbers are solved together for up to {MOST_COMPOUNDS}")
    per_compound = per_compound.orderBy("subject").toPandas()
    shared = pair_sums(rows.drop("rest"), size).select("subject_a", "subject_b", "xy").toPandas()
    ids = per_compound["subject"].to_numpy()
    a, b = (np.searchsorted(ids, shared[c].to_numpy()) for c in ("subject_a", "subject_b"))
    matrix = np.diag(per_compound["n"].to_numpy(float) - per_compound["own"].to_numpy(float))
    matrix[a, b] = matrix[b, a] = -shared["xy"].to_numpy(float)
    numbers = np.linalg.lstsq(matrix, per_compound["rest"].to_numpy(float), rcond=1e-12)[0] if size else np.empty(0)
    compounds = spark.createDataFrame(list(zip(ids.tolist(), numbers.tolist())), f"`{compound}` long, _compound_number double")
    left = means.join(F.broadcast(compounds), compound).groupBy(col(line)).agg(F.avg(col(value) - F.col("_compound_number")).alias("_line_number"))
    return left, compounds


def specific_responses(means: DataFrame, line: str, compound: str, value: str) -> DataFrame:
    """Add ``expected``, the sum of the line's and the compound's number, and ``specific``, what the value has beyond it."""
    means = materialize(means)
    lines, compounds = two_way_numbers(means, line, compound, value)
    rows = means.join(lines, line).join(F.broadcast(compounds), compound).withColumn("expected", F.col("_line_number") + F.col("_compound_number"))
    return rows.select(*[col(c) for c in means.columns], "expected", (col(value) - F.col("expected")).alias("specific"))


def untested_pairs(means: DataFrame, line: str, compound: str, value: str) -> DataFrame:
    """(line, compound, ``prediction``) of every line and compound that have no value together."""
    means = materialize(means)
    lines, compounds = two_way_numbers(means, line, compound, value)
    # At most MOST_COMPOUNDS entries.
    every = F.lit([r[0] for r in compounds.select(compound).collect()]).cast("array<long>")
    tested = means.groupBy(col(line)).agg(F.collect_set(col(compound)).alias("_tested"))
    pairs = tested.select(col(line), F.explode(F.array_except(every, "_tested")).alias(compound)) if compounds.count() else means.select(line, compound).limit(0)
    pairs = pairs.join(lines, line).join(F.broadcast(compounds), compound)
    return pairs.select(col(line), col(compound), (F.col("_line_number") + F.col("_compound_number")).alias("prediction"))
