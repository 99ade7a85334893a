"""Correlation of every two response profiles over the units both were measured on.

Pairs come from products of matrices, not from joining the rows of a unit: units and
subjects are dealt into blocks, a task multiplies the profiles of two blocks of subjects
over one block of units, and the sums of all blocks of units are added up per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import col
from screenlab.operators.comparisons import exact_mean, unit_means
from screenlab.session import broadcast_if_small, materialize

#: Subjects and units of a block.
SUBJECTS, UNITS = 256, 4096
SUMS = ("n", "x", "y", "xx", "yy", "xy", "u", "v", "uu", "vv")


def _pair_sums(table: pa.Table) -> pa.Table:
    """Sums over the shared units of all pairs of a subject of block ``i`` and one of block ``j``."""
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    block, subject, value, mark = (table.column(c).to_numpy() for c in ("block", "subject", "value", "mark"))
    units, unit = np.unique(table.column("unit").to_numpy(), return_inverse=True)
    sides = []
    for b in (i, j):
        own = block == b
        names, place = np.unique(subject[own], return_inverse=True)
        there, x, u = np.zeros((3, len(names), len(units)))
        there[place, unit[own]], x[place, unit[own]], u[place, unit[own]] = 1, value[own], mark[own]
        sides.append((names, there, x, u))
    (a, in_a, x, u), (b, in_b, y, v) = sides
    sums = [in_a @ in_b.T, x @ in_b.T, in_a @ y.T, x**2 @ in_b.T, in_a @ (y**2).T, x @ y.T, u @ in_b.T, in_a @ v.T, u**2 @ in_b.T, in_a @ (v**2).T]
    first, second = np.nonzero((sums[0] > 0) & ((a[:, None] < b) if i == j else True))
    return pa.table([a[first], b[second], *(s[first, second] for s in sums)], names=["a", "b", *SUMS])


def pair_sums(profiles: DataFrame, known: int, subjects: int = SUBJECTS, units: int = UNITS) -> DataFrame:
    """Sums over shared units for every two of the ``known`` subjects that have any.

    ``profiles`` has (subject, unit, value, mark) with one row per subject and unit.  Per pair
    ``subject_a`` < ``subject_b``: the number of units ``n``, sums of the values ``x`` and ``y``, of
    their squares and product, and of the marks ``u`` and ``v`` and their squares.
    """
    blocks = 1 + known // subjects
    unit_blocks = 1 + profiles.agg(F.approx_count_distinct("unit")).first()[0] // units
    dealt = profiles.select(
        "subject",
        "unit",
        "value",
        "mark",
        F.pmod(F.xxhash64("subject"), F.lit(blocks)).cast("int").alias("block"),
        F.pmod(F.xxhash64("unit"), F.lit(unit_blocks)).alias("k"),
        F.explode(F.sequence(F.lit(0), F.lit(int(blocks) - 1))).alias("with"),
    )
    dealt = dealt.withColumns({"i": F.least("block", "with"), "j": F.greatest("block", "with")}).drop("with")
    sums = dealt.groupBy("k", "i", "j").applyInArrow(_pair_sums, "a long, b long, " + ", ".join(f"{c} double" for c in SUMS))
    ordered = F.col("a") < F.col("b")
    turn = {"x": "y", "xx": "yy", "u": "v", "uu": "vv"}
    turn |= {b: a for a, b in turn.items()}
    sums = sums.select(F.least("a", "b").alias("subject_a"), F.greatest("a", "b").alias("subject_b"), *[F.when(ordered, F.col(c)).otherwise(F.col(turn.get(c, c))).alias(c) for c in SUMS])
    return sums.groupBy("subject_a", "subject_b").agg(*[F.sum(c).alias(c) for c in SUMS])


def profile_correlations(df: DataFrame, subject: str, unit: str, target: str, min_shared: int = 3, subjects: int = SUBJECTS, units: int = UNITS) -> DataFrame:
    """One row per pair of subjects (whole-number ids) that share at least ``min_shared`` units.

    A profile is the subject's mean target per unit.  ``subject_a`` is the smaller id,
    ``n_shared`` the number of shared units and ``correlation`` Pearson's over them, null if
    either profile is constant there.  Rows with a missing key or target take no part.

    Profiles are centred before they are multiplied, which keeps the sums exact enough and
    the result free of shifts.  Constant profiles are told by a small hash of each value,
    whose sums are exact, together with a variance of about 0.
    """
    rows = df.filter(col(subject).isNotNull() & col(unit).isNotNull())
    profiles = materialize(unit_means(rows, target, [subject, unit]).select(col(subject).cast("long").alias("subject"), col(unit).cast("long").alias("unit"), "value"))
    centres = materialize(profiles.groupBy("subject").agg(exact_mean(F.col("value")).alias("centre")))
    known = centres.count()
    centred = profiles.join(broadcast_if_small(centres, known), "subject").select(
        "subject", "unit", (F.col("value") - F.col("centre")).alias("value"), F.pmod(F.xxhash64("value"), F.lit(1024)).alias("mark")
    )
    pairs = pair_sums(centred, known, subjects, units).filter(F.col("n") >= min_shared)
    n = F.col("n")
    sxx, syy = (n * F.col(q) - F.col(s) * F.col(s) for s, q in (("x", "xx"), ("y", "yy")))
    flat = lambda spread, s, q, squares: (n * F.col(q) == F.col(s) * F.col(s)) & (spread <= 1e-9 * n * F.col(squares))
    r = F.try_divide(n * F.col("xy") - F.col("x") * F.col("y"), F.sqrt(F.greatest(F.lit(0.0), sxx)) * F.sqrt(F.greatest(F.lit(0.0), syy)))
    constant = flat(sxx, "u", "uu", "xx") | flat(syy, "v", "vv", "yy")
    correlation = F.when(~constant, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return pairs.select("subject_a", "subject_b", n.cast("long").alias("n_shared"), correlation.alias("correlation"))
