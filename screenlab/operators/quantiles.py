"""Exact and approximate quantiles that stay distributed when one group is huge.

Spark's exact ``percentile``/``median`` aggregates buffer every value of a group
inside one task, and an ungrouped call merges everything in a single task.  In a
drug screen one control compound can hold a tenth (or more) of all curves, so
the exact path here never does that.  Instead it selects order statistics:

1. One aggregate gives each group's count, minimum and maximum (partial
   aggregation; no value buffers).
2. For each wanted rank, a *window* ``[lo, hi]`` of candidate values is kept
   together with the number of group values below it.  While a window holds
   more than ``window_rows`` values it is refined: its values are counted into
   ``bins`` equal-width bins (again a partial aggregate), and the window shrinks
   to the minimum and maximum of the bin that holds the rank.  Bin membership is
   monotone in the value, so ``[bin min, bin max]`` holds exactly that bin's
   values and the counts stay exact.
3. The surviving windows are small, so their values are sorted per window and
   the ranks are read off with ``row_number``.

Linear interpolation follows the usual definition: for fraction ``q`` over
``n`` sorted values ``x0..x(n-1)``, take ``h = (n-1)q`` and return
``x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h])`` (evaluated as
``(1 - f) x[lo] + f x[hi]``, the form Spark's ``percentile`` uses, so both paths
agree to the last bit).

Groups whose size is measured to be at most ``window_rows`` skip all of this
and use Spark's own exact ``percentile`` aggregate: its per-group buffer is
then bounded by that measured size.

Rows whose value is null or NaN are ignored, and so are rows with a null group
key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlab.functions.columns import clean_double, col
from screenlab.session import broadcast_if_small, materialize

#: Largest number of candidate values sorted together in one task.
WINDOW_ROWS = 1_000_000
#: Bins per refinement round.
BINS = 4096

_V = "_v"
_G = "_g"
#: Row count assumed for target tables of unknown size (never broadcast).
BROADCAST_GUARD = 10**9


def _values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Group keys plus the value as a NaN-free double, missing values removed."""
    out = df.select(*[col(b) for b in by], clean_double(df, value).alias(_V))
    cond = F.col(_V).isNotNull()
    for b in by:
        cond = cond & col(b).isNotNull()
    return out.filter(cond)


def group_value_stats(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, minimum and maximum per group of a prepared value table."""
    return values.groupBy(*[col(b) for b in by]).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_V).alias("_min"), F.max(_V).alias("_max")
    )


def select_ranks(
    values: DataFrame,
    by: Sequence[str],
    targets: DataFrame,
    *,
    window_rows: int = WINDOW_ROWS,
    bins: int = BINS,
    target_rows: int | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Exact order statistics.

    ``values`` holds the group columns ``by`` and a non-null double ``_v``.
    ``targets`` holds ``by``, ``_rank`` (1-based, within ``1.._n``) and the
    group statistics ``_n``, ``_min`` and ``_max``.  Returns ``by``, ``_rank``
    and ``_value``, the ``_rank``-th smallest value of the group.
    ``target_rows`` is an upper bound on the number of target rows, used to
    decide whether the targets are broadcast.  ``largest_group``, when known,
    lets the selection skip refinement entirely if every group fits a window.
    """
    by = list(by)
    keys = [col(b) for b in by]
    if largest_group is not None and largest_group <= window_rows:
        pick = targets.select(*keys, F.col("_rank").cast("long").alias("_rank"), F.col("_rank").cast("long").alias("_pos"))
        ranked = values.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(_V)))
        bound = target_rows if target_rows is not None else BROADCAST_GUARD
        return ranked.join(broadcast_if_small(pick, bound), on=[*by, "_pos"]).select(*keys, "_rank", F.col(_V).alias("_value"))
    state = targets.select(
        *keys,
        F.col("_rank").cast("long").alias("_rank"),
        F.col("_min").alias("_lo"),
        F.col("_max").alias("_hi"),
        F.lit(0).cast("long").alias("_below"),
        F.col("_n").cast("long").alias("_cnt"),
    )
    state = materialize(state)
    if target_rows is None:
        target_rows = state.count()

    refined = False
    while True:  # each round cuts at least one bin off every open window
        is_open = (F.col("_cnt") > window_rows) & (F.col("_lo") < F.col("_hi"))
        open_t = state.filter(is_open)
        windows = open_t.select(*keys, "_lo", "_hi").distinct()
        n_windows = windows.count()
        if n_windows == 0:
            break
        refined = True
        rows = (
            values.join(broadcast_if_small(windows, n_windows), on=by)
            .filter(F.col(_V).between(F.col("_lo"), F.col("_hi")))
        )
        half_span = F.col("_hi") * 0.5 - F.col("_lo") * 0.5
        offset = F.col(_V) * 0.5 - F.col("_lo") * 0.5
        bin_idx = F.least(F.floor(offset / half_span * F.lit(float(bins))), F.lit(bins - 1)).cast("long")
        hist = rows.groupBy(*keys, "_lo", "_hi", bin_idx.alias("_bin")).agg(
            F.count(F.lit(1)).alias("_c"), F.min(_V).alias("_bmin"), F.max(_V).alias("_bmax")
        )
        w = Window.partitionBy(*keys, "_lo", "_hi").orderBy("_bin").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        hist = hist.withColumn("_prev", F.col("_cum") - F.col("_c"))
        t = open_t.alias("t")
        h = hist.alias("h")
        cond = [t[b] == h[b] for b in by] + [
            F.col("t._lo") == F.col("h._lo"),
            F.col("t._hi") == F.col("h._hi"),
            F.col("t._rank") > F.col("t._below") + F.col("h._prev"),
            F.col("t._rank") <= F.col("t._below") + F.col("h._cum"),
        ]
        moved = t.join(h, on=cond).select(
            *[t[b].alias(b) for b in by],
            F.col("t._rank"),
            F.col("h._bmin").alias("_lo"),
            F.col("h._bmax").alias("_hi"),
            (F.col("t._below") + F.col("h._prev")).alias("_below"),
            F.col("h._c").alias("_cnt"),
        )
        state = materialize(state.filter(~is_open).unionByName(moved))

    pick = state.select(*keys, "_rank", (F.col("_rank") - F.col("_below")).alias("_pos"), "_lo", "_hi")
    if refined:
        constant = pick.filter(F.col("_lo") == F.col("_hi")).select(
            *keys, "_rank", F.col("_lo").alias("_value")
        )
        pick = pick.filter(F.col("_lo") < F.col("_hi"))
        windows = pick.select(*keys, "_lo", "_hi").distinct()
        n_windows = windows.count()
        cand = values.join(broadcast_if_small(windows, n_windows), on=by).filter(
            F.col(_V).between(F.col("_lo"), F.col("_hi"))
        )
        part = [*keys, F.col("_lo"), F.col("_hi")]
        join_keys = [*by, "_lo", "_hi", "_pos"]
    else:
        constant = None
        cand = values
        part = keys
        join_keys = [*by, "_pos"]
        pick = pick.drop("_lo", "_hi")
    ranked = cand.withColumn("_pos", F.row_number().over(Window.partitionBy(*part).orderBy(_V)))
    picked = ranked.join(broadcast_if_small(pick, target_rows), on=join_keys).select(
        *keys, "_rank", F.col(_V).alias("_value")
    )
    if constant is not None:
        picked = picked.unionByName(constant)
    return picked


def quantiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float],
    by: Sequence[str] = (),
    *,
    window_rows: int = WINDOW_ROWS,
    bins: int = BINS,
    with_groups: bool = False,
):
    """Exact, linearly interpolated quantiles of ``value`` per group.

    Returns the group columns, ``quantile`` (the fraction) and ``value``.
    Groups without any non-missing value produce no rows.

    One small job measures every group (count, minimum, maximum).  Groups of at most ``window_rows`` values are answered
    by Spark's exact ``percentile`` aggregate in a single pass, whose buffer is
    then bounded by that measured size.  Larger groups go through the
    distributed selection of :func:`select_ranks`, so no task ever holds more
    than ``window_rows`` values of one group.  With ``with_groups`` the number
    of groups is returned alongside, so callers can size their own joins.
    """
    by = list(by)
    ungrouped = not by
    if ungrouped:
        df = df.withColumn(_G, F.lit(0))
        by = [_G]
    keys = [col(b) for b in by]
    fr = [float(f) for f in fractions]
    values = _values(df, value, by)
    stats = materialize(group_value_stats(values, by))
    summary = stats.agg(
        F.count(F.lit(1)),
        F.sum(F.when(F.col("_n") > window_rows, 1).otherwise(0)),
        F.sum(F.when(F.col("_n") > window_rows, F.col("_n")).otherwise(0)),
    ).first()
    n_groups, n_big = int(summary[0]), int(summary[1] or 0)
    out_keys = [] if ungrouped else keys

    def small_path(vals: DataFrame) -> DataFrame:
        agg = vals.groupBy(*keys).agg(F.percentile(_V, F.array(*[F.lit(f) for f in fr])).alias("_p"))
        return agg.select(*keys, F.posexplode("_p").alias("_i", "value")).select(
            *keys, F.element_at(F.array(*[F.lit(f) for f in fr]), F.col("_i") + 1).alias("quantile"), "value"
        )

    if n_big == 0:
        result = small_path(values).select(*out_keys, "quantile", "value")
        return (result, n_groups) if with_groups else result

    big = stats.filter(F.col("_n") > window_rows)
    big_keys = broadcast_if_small(big.select(*keys), n_big)
    small = small_path(values.join(big_keys, on=by, how="left_anti"))
    big_values = values.join(big_keys, on=by, how="left_semi")
    q = big.select(*keys, "_n", "_min", "_max", F.explode(F.array(*[F.lit(f) for f in fr])).alias("quantile"))
    h = (F.col("_n") - 1).cast("double") * F.col("quantile")
    q = q.withColumn("_i", F.floor(h).cast("long")).withColumn("_frac", h - F.floor(h))
    q = q.withColumn("_r1", F.col("_i") + 1).withColumn("_r2", F.least(F.col("_i") + 2, F.col("_n")))
    targets = q.select(*keys, "_n", "_min", "_max", F.explode(F.array("_r1", "_r2")).alias("_rank")).distinct()
    picks = select_ranks(big_values, by, targets, window_rows=window_rows, bins=bins, target_rows=n_big * 2 * max(1, len(fr)))
    p1 = picks.select(*keys, F.col("_rank").alias("_r1"), F.col("_value").alias("_x1"))
    p2 = picks.select(*keys, F.col("_rank").alias("_r2"), F.col("_value").alias("_x2"))
    joined = q.join(p1, on=[*by, "_r1"]).join(p2, on=[*by, "_r2"])
    val = F.when(F.col("_frac") == 0, F.col("_x1")).otherwise(
        (1.0 - F.col("_frac")) * F.col("_x1") + F.col("_frac") * F.col("_x2")
    )
    refined = joined.select(*keys, "quantile", val.alias("value"))
    result = small.unionByName(refined).select(*out_keys, "quantile", "value")
    return (result, n_groups) if with_groups else result


def quantile_columns(
    df: DataFrame,
    value: str,
    named: Mapping[str, float],
    by: Sequence[str] = (),
    **kwargs,
) -> DataFrame:
    """Exact quantiles as one column per name, one row per group with values."""
    by = list(by)
    with_groups = kwargs.pop("with_groups", False)
    long, n_groups = quantiles(df, value, list(named.values()), by, with_groups=True, **kwargs)
    aggs = [
        F.max(F.when(F.col("quantile") == F.lit(float(f)), F.col("value"))).alias(name)
        for name, f in named.items()
    ]
    wide = long.groupBy(*[col(b) for b in by]).agg(*aggs)
    return (wide, n_groups) if with_groups else wide


def median_column(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median", **kwargs) -> DataFrame:
    """Exact median per group (two middle values averaged)."""
    return quantile_columns(df, value, {name: 0.5}, by, **kwargs)


def approx_quantiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles from Spark's mergeable quantile sketch.

    Each returned value is an input value whose rank is within ``n / accuracy``
    of ``ceil(q * n)``.  The sketch is built map-side and merged, so memory per
    task stays bounded whatever the group sizes.
    """
    by = list(by)
    keys = [col(b) for b in by]
    values = _values(df, value, by)
    fr = [float(f) for f in fractions]
    agg = values.groupBy(*keys).agg(
        F.percentile_approx(_V, F.array(*[F.lit(f) for f in fr]), accuracy).alias("_a"),
        F.count(F.lit(1)).alias("n"),
    )
    asked = F.posexplode(F.array(*[F.lit(f) for f in fr])).alias("_p", "quantile")
    return agg.select(*keys, "n", "_a", asked).select(*keys, "n", "quantile", F.get("_a", F.col("_p")).alias("value"))
