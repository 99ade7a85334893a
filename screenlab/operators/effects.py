"""A model of a numeric response as a sum of one effect per category of each feature.

The effects are a ridge regression on one-hot features, fitted by Spark ML from one pass
of summed products; a category that training never saw adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import clean_double, col
from screenlab.operators.features import PreprocessModel, fit_preprocess


@dataclass
class EffectsModel:
    """The intercept and, per feature, the effect of each category by its position in the vocabulary."""

    features: list[str]
    categories: PreprocessModel | None
    intercept: float
    effects: dict[str, list[float]]

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep``, ``<feature>_effect`` per feature and their sum with the intercept, ``prediction``."""
        if self.categories is None:
            index = {f: F.lit(None).cast("int") for f in self.features}
        else:
            df = self.categories.transform(df, keep=keep, vector=False)
            index = {f: col(f"{f}_index") for f in self.features}
        found = {f: F.coalesce(F.get(F.lit(self.effects.get(f) or [0.0]), index[f]), F.lit(0.0)) for f in self.features}
        df = df.select(*[col(c) for c in keep], *[e.alias(f"{f}_effect") for f, e in found.items()])
        return df.withColumn("prediction", sum((col(f"{f}_effect") for f in self.features), F.lit(self.intercept)))

    def importance(self, predicted: DataFrame) -> DataFrame:
        """(feature, importance, rank): how far each feature moves the predictions, as a standard deviation."""
        spread = predicted.agg(*[F.stddev_pop(col(f"{f}_effect")).alias(f) for f in self.features]).first()
        ranked = sorted(self.features, key=lambda f: (-(spread[f] or 0.0), f))
        return predicted.sparkSession.createDataFrame([(f, spread[f], i + 1) for i, f in enumerate(ranked)], "feature string, importance double, rank int")


def fit_effects(train: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0) -> EffectsModel:
    """Minimise the squared errors plus ``penalty`` times the squared effects.

    Features are text without nulls; rows with a missing target are left out.  Without any
    row every prediction is 0.
    """
    from pyspark.ml.regression import LinearRegression

    features = list(features)
    train = train.select(*[col(f) for f in features], clean_double(train, target).alias("_y")).filter("_y is not null")
    n, mean, spread = train.agg(F.count(F.lit(1)), F.avg("_y"), F.stddev_pop("_y")).first()
    if not n or not spread:
        return EffectsModel(features, None, mean or 0.0, {})
    categories = fit_preprocess(train.drop("_y"), numeric=[], categorical=features)
    rows = categories.transform(train, keep=["_y"])
    # Spark divides the penalty by the target's standard deviation and the errors by n.
    linear = LinearRegression(labelCol="_y", regParam=penalty * spread / n, standardization=False).fit(rows)
    weights, effects, at = linear.coefficients.toArray().tolist(), {}, 0
    for f in categories.categorical:
        effects[f] = weights[at : at + categories.widths[f]]
        at += categories.widths[f]
    return EffectsModel(features, categories, linear.intercept, effects)


def error_metrics(predicted: DataFrame, target: str) -> DataFrame:
    """Rows, root mean squared error, mean absolute error and R2 of ``prediction``; R2 is null for a constant target."""
    y, error = col(target), col(target) - F.col("prediction")
    squares = F.var_pop(y) * F.count(y)
    return predicted.agg(
        F.count(y).alias("rows"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"), (1 - F.try_divide(F.sum(error * error), squares)).alias("r2")
    )


def feature_gains(df: DataFrame, group: Column, base: Sequence[str], added: Sequence[str], target: str, penalty: float = 1.0) -> DataFrame:
    """How well groups of rows are predicted from all others, by set of features.

    One row per ``feature_set``: 'base', base plus each of ``added``, named after it, and 'all'.
    ``n_rows``, ``rmse`` and ``r2`` are over all rows, each predicted by the effects that the rows
    of the other groups give.  Errors are null with fewer than two groups, R2 also for a constant target.

    Both the effects and the errors follow from how often two categories meet in a group and from
    the target's sums, so the rows are read once for all sets and groups.  Features are text without nulls.
    """
    features = [*base, *added]
    mean, low, high = df.agg(F.avg(col(target)), F.min(col(target)), F.max(col(target))).first()
    y = col(target) - F.lit(mean or 0.0)  # about the mean, sums of squares keep their digits
    value = [F.lit(""), *[col(f) for f in features]]  # the first is the intercept
    meets = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), value[i].alias("a"), value[j].alias("b")) for i in range(len(value)) for j in range(i, len(value))]
    rows = df.select(group.alias("g"), y.alias("y"), F.explode(F.array(*meets)).alias("m")).select("g", "y", "m.*")
    found = rows.groupBy("g", "i", "j", "a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") * F.col("y")).alias("yy")).toPandas()

    own = found[found["i"] == found["j"]]
    place = {key: at for at, key in enumerate(sorted(set(zip(own["i"], own["a"]))))}
    groups = {g: at for at, g in enumerate(sorted(set(found["g"])))}
    products, sums, squares = np.zeros((len(groups), len(place), len(place))), np.zeros((len(groups), len(place))), np.zeros(len(groups))
    for g, i, j, a, b, n, total, square in found.itertuples(index=False):
        at, p, q = groups[g], place[i, a], place[j, b]
        products[at, p, q] = products[at, q, p] = n
        if i == j:
            sums[at, p] = total
        if i == j == 0:
            squares[at] = square
    n, out = int(products[:, 0, 0].sum()) if place else 0, []
    for name, used in {"base": base, **{f: [*base, f] for f in added}, "all": features}.items():
        numbers = {0, *(features.index(f) + 1 for f in used)}
        kept = np.array([at for (i, _), at in place.items() if i in numbers], dtype=int)
        ridge, missed = np.diag([0.0, *[penalty] * (len(kept) - 1)]) if len(kept) else None, 0.0
        x, xy = products[:, kept][:, :, kept], sums[:, kept]
        for at in range(len(groups)) if len(groups) > 1 else ():
            effects = np.linalg.solve(x.sum(axis=0) - x[at] + ridge, xy.sum(axis=0) - xy[at])
            missed += squares[at] - 2 * effects @ xy[at] + effects @ x[at] @ effects
        known = len(groups) > 1
        total = squares.sum() - sums[:, 0].sum() ** 2 / n if n else 0.0
        out.append((name, n, float(np.sqrt(max(missed, 0.0) / n)) if known else None, float(1 - missed / total) if known and low < high else None))
    return df.sparkSession.createDataFrame(out, "feature_set string, n_rows long, rmse double, r2 double")
