"""Comparisons with corrected p-values: one group against the rest, carriers of a label
against the others, and two tables against each other.

Measurements are first averaged per unit (cell line), so replicates don't add weight.
Means and moments are aggregated map-side; everything after that runs on the small tables
of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlab.functions.columns import clean_double, col
from screenlab.functions.stats import normal_p_value, welch_p_value
from screenlab.operators.features import ordered_positions
from screenlab.session import materialize

#: Ranked p-values whose running minimum is taken in one task.
RANKS = 100_000


def exact_mean(c: Column) -> Column:
    """The mean, which for equal values is exactly that value and not a rounded sum's share."""
    return F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c))


def unit_means(df: DataFrame, target: str, by: Sequence[str], name: str = "value") -> DataFrame:
    """Mean of the target per group ``by``, repeated rows counted and missing targets left out."""
    rows = df.select(*[col(b) for b in by], clean_double(df, target).alias("_y")).filter(F.col("_y").isNotNull())
    return rows.groupBy(*[col(b) for b in by]).agg(exact_mean(F.col("_y")).alias(name))


def adjusted_p_values(df: DataFrame, keys: Sequence[str], p_value: str = "p_value", name: str = "q_value") -> DataFrame:
    """Add the Benjamini-Hochberg adjusted p-value over all rows that have a p-value.

    With m p-values, the one of rank i becomes the least of p * m / rank over the ranks
    from i on, at most 1.  ``keys`` tell the rows apart.  Ranks come from range
    partitioning, and running minima are taken in stretches of ranks, so no task sorts all.
    """
    df = materialize(df)
    tested = df.filter(col(p_value).isNotNull())
    total = tested.count()
    ranked = ordered_positions(tested, [], [p_value, *keys], "_rank").withColumn("_q", col(p_value) * total / (F.col("_rank") + 1))
    ranked = ranked.withColumn("_stretch", F.floor(F.col("_rank") / RANKS))
    later = Window.orderBy(F.col("_stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    stretches = ranked.groupBy("_stretch").agg(F.min("_q").alias("_least")).withColumn("_least", F.min("_least").over(later))
    onwards = Window.partitionBy("_stretch").orderBy(F.col("_rank").desc())
    # One row for every RANKS p-values.
    ranked = ranked.withColumn("_q", F.min("_q").over(onwards)).join(F.broadcast(stretches), "_stretch")
    done = ranked.select(*[col(c) for c in df.columns], F.least(F.lit(1.0), "_q", "_least").alias(name))
    return done.unionByName(df.filter(col(p_value).isNull()).withColumn(name, F.lit(None).cast("double")))


def group_against_rest(df: DataFrame, subject: str, group: str, unit: str, target: str, min_size: int = 2) -> DataFrame:
    """Within each subject, each group's unit means against those of all other groups.

    Per subject and group with at least ``min_size`` values on either side: ``n_group``,
    ``n_other``, ``difference`` (the group's mean minus the others'), the two-sided
    ``p_value`` of Welch's t-test, null if neither side varies, and its ``q_value`` adjusted
    for all comparisons.  Rows with a missing group, subject or target take no part.

    The others' moments are sums over the groups before and after, about the subject's own
    mean, so neither are rows compared with each other nor large sums subtracted.
    """
    rows = df.filter(col(subject).isNotNull() & col(group).isNotNull() & col(unit).isNotNull())
    values = unit_means(rows, target, [subject, group, unit])
    cells = values.groupBy(col(subject), col(group)).agg(
        F.count(F.lit(1)).alias("n"), exact_mean(F.col("value")).alias("mean"), F.var_pop("value").alias("var"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    whole = Window.partitionBy(col(subject))
    before = whole.orderBy(col(group)).rowsBetween(Window.unboundedPreceding, -1)
    after = whole.orderBy(col(group)).rowsBetween(1, Window.unboundedFollowing)
    cells = cells.withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole))
    off = F.col("mean") - F.col("centre")
    cells = cells.withColumn("s1", F.col("n") * off).withColumn("s2", F.col("n") * (F.col("var") + off * off))
    others = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0)) for c in ("n", "s1", "s2")}
    cells = cells.withColumns(
        {f"{c}_other": total for c, total in others.items()}
        | {"lo_other": F.least(F.min("lo").over(before), F.min("lo").over(after)), "hi_other": F.greatest(F.max("hi").over(before), F.max("hi").over(after))}
    )
    n, m = F.col("n"), F.col("n_other")
    cells = cells.filter((n >= min_size) & (m >= min_size))
    same, same_other = F.col("lo") == F.col("hi"), F.col("lo_other") == F.col("hi_other")
    var = F.when(same, 0.0).otherwise(F.col("var") * n / (n - 1))
    spread = F.greatest(F.lit(0.0), F.col("s2_other") - F.col("s1_other") * F.col("s1_other") / m)
    var_other = F.when(same_other, 0.0).otherwise(spread / (m - 1))
    mean_other = F.when(same_other, F.col("lo_other")).otherwise(F.col("centre") + F.col("s1_other") / m)
    compared = cells.select(col(subject), col(group), n.alias("n_group"), m.alias("n_other"), (F.col("mean") - mean_other).alias("difference"), var.alias("v1"), var_other.alias("v2"))
    p = welch_p_value(F.col("difference"), F.col("n_group"), F.col("v1"), F.col("n_other"), F.col("v2"))
    return adjusted_p_values(compared.withColumn("p_value", p).drop("v1", "v2"), [subject, group])


def carriers_against_others(df: DataFrame, stratum: str, label: str, value: str, min_size: int = 3) -> DataFrame:
    """Within each stratum, the values of rows that carry a label against those of all others.

    ``df`` has one row per stratum and subject, with the array ``label`` of its distinct
    labels.  Per stratum and label with at least ``min_size`` rows on either side:
    ``n_with``, ``n_without``, ``lower_share`` (of the pairs of one row with and one without
    the label, those in which the former is lower, ties counting half), the two-sided
    ``p_value`` of the Mann-Whitney test (normal approximation corrected for ties; null if
    all values are equal) and its ``q_value`` adjusted for all comparisons.

    Rows are counted per distinct value, so ranks need one window over the values of each stratum.
    """
    rows = materialize(df.select(col(stratum), col(label).alias("_labels"), col(value).alias("_v")).filter(F.size("_labels") > 0))
    ties = rows.groupBy(col(stratum), "_v").agg(F.count(F.lit(1)).alias("t"))
    up_to = Window.partitionBy(col(stratum)).orderBy("_v")
    ties = ties.withColumn("_rank", F.sum("t").over(up_to) - (F.col("t") - 1) / 2)  # mean rank of equal values
    strata = ties.groupBy(col(stratum)).agg(F.sum("t").alias("total"), F.sum(F.pow("t", F.lit(3)) - F.col("t")).alias("tied"))
    ranks = rows.join(ties.drop("t"), [stratum, "_v"]).select(col(stratum), F.explode("_labels").alias(label), "_rank")
    found = ranks.groupBy(col(stratum), col(label)).agg(F.count(F.lit(1)).alias("n_with"), F.sum("_rank").alias("ranks")).join(strata, stratum)
    n, m, total = F.col("n_with"), F.col("total") - F.col("n_with"), F.col("total")
    higher = F.col("ranks") - n * (n + 1) / 2  # pairs in which the row with the label is higher
    var = n * m / 12.0 * (total + 1 - F.col("tied") / (total * (total - 1)))
    p = F.when(F.col("tied") < total * total * total - total, normal_p_value((higher - n * m / 2) / F.sqrt(var)))
    found = found.filter((n >= min_size) & (m >= min_size))
    found = found.select(col(stratum), col(label), "n_with", m.alias("n_without"), (1 - higher / (n * m)).alias("lower_share"), p.alias("p_value"))
    return adjusted_p_values(found, [stratum, label])


def table_agreement(left: DataFrame, right: DataFrame, subject: str, unit: str, target: str) -> DataFrame:
    """Per subject, how well two tables agree on the units that both measured.

    Each table gives one mean per subject and unit, so replicates never multiply.
    ``n_units`` shared units; ``mean_difference`` (left minus right) and ``sd_difference``
    over them; ``correlation`` of the two means, null for one unit or if a side is constant.
    """
    a, b = (unit_means(df, target, [subject, unit], name) for df, name in ((left, "a"), (right, "b")))
    shared = a.join(b, [subject, unit]).withColumn("d", F.col("a") - F.col("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return shared.groupBy(col(subject)).agg(
        F.count(F.lit(1)).alias("n_units"), exact_mean(F.col("d")).alias("mean_difference"), F.stddev_samp("d").alias("sd_difference"), F.when(varies, correlation).alias("correlation")
    )
