"""Feature preparation: encoders, imputers, scaling, one-hot vocabularies, an
exact seeded train/test split and a fitted preprocessing model.

Fitted state is kept as small DataFrames (vocabularies) or as a handful of
scalars per column (fill values, means, scales), so fitting is a set of
aggregate jobs and applying is a projection plus vocabulary joins.  Positions
inside vocabularies are computed with range partitioning, so even a
vocabulary that grows with the data (such as cell-line names) is never sorted
in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlab.functions.columns import col, is_float_type, is_numeric_type, nan_to_null, string_columns
from screenlab.operators import quantiles as Q
from screenlab.operators.projections import unpivot_columns
from screenlab.session import broadcast_if_small, materialize


# ------------------------------------------------------------------ positions


def ordered_positions(df: DataFrame, part: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row inside its ``part`` group by ``order``.

    Rows are range-partitioned on ``part + order``; each task numbers its own
    rows, the numbered table is checkpointed, and a small table of per-task
    counts over that same table turns local numbers into global positions.
    Rows must be distinct on ``part + order``.
    """
    part, order = list(part), list(order)
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = df.repartitionByRange(n, *[col(c) for c in part + order]).withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", *[col(c) for c in part]).orderBy(*[col(c) for c in order])
    # Number the rows once and keep that numbering: the per-task counts below
    # must come from the same partitioning, which a second evaluation of the
    # range partitioning (new sample, new bounds) would not guarantee.
    ranged = materialize(ranged.withColumn("_local", F.row_number().over(local) - 1))
    counts = ranged.groupBy("_pid", *[col(c) for c in part]).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*[col(c) for c in part]).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    out = ranged.join(F.broadcast(offsets), on=["_pid", *part])
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")


def _fill_string(c: Column, fill: str) -> Column:
    return F.coalesce(c.cast("string"), F.lit(fill))


# --------------------------------------------------------------- label codes


def label_vocabulary(df: DataFrame, columns: Sequence[str], fill: str = "UNKNOWN") -> DataFrame:
    """``(column, value, code)``: each filled value's position among its
    column's distinct values in code-point order."""
    long = df.select(*[_fill_string(col(c), fill).alias(c) for c in columns])
    long = long.unpivot(ids=[], values=[col(c) for c in columns], variableColumnName="column", valueColumnName="value")
    vocab = long.distinct()
    return ordered_positions(vocab, ["column"], ["value"], name="code").select("column", "value", "code")


def apply_codes(
    df: DataFrame,
    vocab: DataFrame,
    columns: Sequence[str],
    suffix: str,
    fill: str | None = None,
    unseen: str = "error",
) -> DataFrame:
    """Add ``<column><suffix>`` codes from a ``(column, value, code)`` vocabulary.

    ``fill`` replaces nulls before lookup (then the column itself is also
    replaced by the filled text).  ``unseen='error'`` fails the job on a value
    missing from the vocabulary; ``unseen='minus_one'`` codes it -1.
    """
    vocab = materialize(vocab)
    sizes = collect_fitted(vocab.groupBy("column").agg(F.count(F.lit(1)).alias("n")), "column", "n")
    out = df
    for i, c in enumerate(columns):
        v = vocab.filter(F.col("column") == F.lit(c)).select(F.col("value").alias(f"_v{i}"), F.col("code").alias(f"_k{i}"))
        nv = sizes.get(c, 0)
        if fill is not None:
            out = out.withColumn(c, _fill_string(col(c), fill))
        out = out.join(broadcast_if_small(v, nv), on=col(c).cast(v.schema[f"_v{i}"].dataType) == F.col(f"_v{i}"), how="left")
        code = F.col(f"_k{i}")
        if unseen == "error":
            msg = F.concat(F.lit(f"column {c}: value not seen in fitting: "), col(c).cast("string"))
            code = F.when(code.isNull() & col(c).isNotNull(), F.raise_error(msg).cast("long")).otherwise(code)
        else:
            code = F.when(col(c).isNull(), F.lit(None).cast("long")).otherwise(F.coalesce(code, F.lit(-1).cast("long")))
        out = out.withColumn(c + suffix, code.cast("long")).drop(f"_v{i}", f"_k{i}")
    return out


def encoding_summary(vocab: DataFrame, head: int = 5, suffix: str = "_enc") -> DataFrame:
    """Per feature: category count, encoded column name, the first ``head``
    values in code order, and whether there are more."""
    firsts = vocab.filter(F.col("code") < head).groupBy("column").agg(
        F.sort_array(F.collect_list(F.struct("code", "value"))).alias("_f")
    )
    counts = vocab.groupBy("column").agg(F.count(F.lit(1)).alias("categories"))
    out = counts.join(firsts, on="column", how="left")
    return out.select(
        F.col("column").alias("feature"),
        F.col("categories").cast("long"),
        F.concat(F.col("column"), F.lit(suffix)).alias("encoded_column"),
        F.transform(F.coalesce(F.col("_f"), F.array()), lambda x: x["value"]).alias("first_values"),
        (F.col("categories") > head).alias("has_more"),
    )


# ------------------------------------------------------------- ordinal codes


def ordinal_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Per column, ``(value, code)`` over its distinct non-null values, sorted
    in the column's own type (numbers numerically, text by code point)."""
    out = {}
    for c in columns:
        distinct = df.select(col(c).alias("value")).filter(F.col("value").isNotNull()).distinct()
        distinct = distinct.withColumn("column", F.lit(c))
        out[c] = ordered_positions(distinct, ["column"], ["value"], name="code").select("value", "code")
    return out


def apply_ordinal(df: DataFrame, vocabularies: dict[str, DataFrame], suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>``: the fitted code, -1 for an unseen value, null for null."""
    out = df
    for i, (c, vocab) in enumerate(vocabularies.items()):
        v = materialize(vocab.select(F.col("value").alias(f"_v{i}"), F.col("code").alias(f"_k{i}")))
        out = out.join(broadcast_if_small(v, v.count()), on=col(c) == F.col(f"_v{i}"), how="left")
        code = F.when(col(c).isNull(), F.lit(None).cast("long")).otherwise(F.coalesce(F.col(f"_k{i}"), F.lit(-1)))
        out = out.withColumn(c + suffix, code.cast("long")).drop(f"_v{i}", f"_k{i}")
    return out


# ----------------------------------------------------------------- imputation


def fit_median_fill(df: DataFrame, columns: Sequence[str], **quantile_kwargs) -> DataFrame:
    """``(column, fill_value)``: the exact median of each column's non-missing
    values; all-missing columns give no row."""
    long = unpivot_columns(df, list(columns), "double")
    q = Q.quantiles(long, "value", [0.5], ["column"], **quantile_kwargs)
    return q.select("column", F.col("value").alias("fill_value"))


def fit_mode_fill(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, fill_value)``: the most frequent non-null value of each
    column, ties to the first in code-point order; all-null columns give no row."""
    columns = string_columns(df) if columns is None else list(columns)
    counts = category_counts(df, columns).withColumnRenamed("count", "_c")
    w = Window.partitionBy("column").orderBy(F.col("_c").desc(), F.col("value").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return top.select("column", F.col("value").alias("fill_value"))


def collect_fitted(fitted: DataFrame, key: str, *values: str) -> dict:
    """Collect a per-column fitted table (one row per column: bounded)."""
    rows = fitted.collect()
    if len(values) == 1:
        return {r[key]: r[values[0]] for r in rows}
    return {r[key]: tuple(r[v] for v in values) for r in rows}


def apply_fill(df: DataFrame, fills: dict, columns_type: str = "double") -> DataFrame:
    """Replace missing values (null, NaN for floats) by per-column fill values."""
    exprs = {}
    for c, v in fills.items():
        if c not in df.columns:
            continue
        x = col(c)
        if columns_type == "double":
            x = x.cast("double")
            if is_float_type(df.schema[c].dataType):
                x = nan_to_null(x)
        exprs[c] = F.coalesce(x, F.lit(v))
    return df.withColumns(exprs)


def fit_standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, mean, scale)`` of already imputed columns; scale is the
    population standard deviation, or 1 when that is 0."""
    long = unpivot_columns(df, list(columns), "double")
    agg = long.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("_sd"))
    return agg.select("column", "mean", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"))


def apply_scale(df: DataFrame, scales: dict) -> DataFrame:
    return df.withColumns(
        {c: (col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in scales.items() if c in df.columns}
    )


# -------------------------------------------------------------------- one-hot


def one_hot_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, position, category, output_name)`` over every distinct
    non-null value of each column, in code-point order; nothing dropped."""
    long = unpivot_columns(df, list(columns), "string").filter(F.col("value").isNotNull()).distinct()
    pos = ordered_positions(long, ["column"], ["value"], name="position")
    return pos.select(
        "column",
        F.col("position").cast("int"),
        F.col("value").alias("category"),
        F.concat(F.col("column"), F.lit("_"), F.col("value")).alias("output_name"),
    )


# ----------------------------------------------------------------- the split


def _hash53(columns: Sequence[str], seed: int) -> Column:
    # The hash skips nulls; the flags keep rows apart that differ only in where they are null.
    h = F.xxhash64(F.lit(seed), *[col(c) for c in columns], *[col(c).isNull() for c in columns])
    return F.pmod(h, F.lit(2**53)).cast("double")


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Label every row ``'test'`` or ``'train'`` with exactly ``ceil(test_size n)`` test rows.

    Rows are ordered by a seeded hash of all their values, and the cut is
    found by exact distributed rank selection (no global sort).  Rows tied on
    the hash are identical copies; the ones needed to fill the exact count are
    chosen by their position in the scan, so the labelled multiset does not
    depend on partitioning.  The input is evaluated several times and must
    give the same rows in the same task order each time, as a table scan does;
    put a checkpoint in front of a non-deterministic input.
    """
    cols = list(df.columns)
    base = df.withColumn("_h", _hash53(cols, seed)).withColumn("_mid", F.monotonically_increasing_id())
    n = base.count()
    n_test = math.ceil(test_size * n)
    if n_test <= 0:
        return df.withColumn(name, F.lit("train"))
    if n_test >= n:
        return df.withColumn(name, F.lit("test"))
    values = base.select(F.lit(0).alias("_g"), F.col("_h").alias("_v"))
    target = df.sparkSession.createDataFrame([(0, n_test, n, 0.0, float(2**53))], "_g int, _rank long, _n long, _min double, _max double")
    t = Q.select_ranks(values, ["_g"], target, target_rows=1, largest_group=n).first()["_value"]
    counts = base.agg(
        F.sum(F.when(F.col("_h") < F.lit(t), 1).otherwise(0)), F.sum(F.when(F.col("_h") == F.lit(t), 1).otherwise(0))
    ).first()
    below, n_ties = int(counts[0]), int(counts[1])
    need = n_test - below
    ties = base.filter(F.col("_h") == F.lit(t))
    if need >= n_ties:
        is_test = F.col("_h") <= F.lit(t)
    else:
        tv = ties.select(F.lit(0).alias("_g"), F.col("_mid").cast("double").alias("_v"))
        tt = df.sparkSession.createDataFrame([(0, need, n_ties, 0.0, float(2**62))], "_g int, _rank long, _n long, _min double, _max double")
        u = Q.select_ranks(tv, ["_g"], tt, target_rows=1, largest_group=n_ties).first()["_value"]
        is_test = (F.col("_h") < F.lit(t)) | ((F.col("_h") == F.lit(t)) & (F.col("_mid").cast("double") <= F.lit(u)))
    return base.withColumn(name, F.when(is_test, "test").otherwise("train")).drop("_h", "_mid")


# --------------------------------------------------------- preprocessing model


@dataclass
class PreprocessModel:
    """Fitted imputation, scaling and one-hot state for a feature table."""

    numeric: list[str]
    categorical: list[str]
    medians: dict = field(default_factory=dict)
    scales: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    vocabulary: DataFrame | None = None
    widths: dict = field(default_factory=dict)

    @property
    def output_width(self) -> int:
        return len(self.numeric) + sum(self.widths.values())

    def feature_names(self) -> DataFrame:
        """``(position, name)``: numeric names first, then ``<column>_<category>``."""
        spark = self.vocabulary.sparkSession
        offsets = {}
        start = len(self.numeric)
        for c in self.categorical:
            offsets[c] = start
            start += self.widths.get(c, 0)
        nums = spark.createDataFrame([(i, c) for i, c in enumerate(self.numeric)], "position int, name string")
        off = spark.createDataFrame(list(offsets.items()) or [("", 0)], "column string, _off int")
        cats = self.vocabulary.join(F.broadcast(off), on="column").select(
            (F.col("_off") + F.col("position")).cast("int").alias("position"), F.col("output_name").alias("name")
        )
        return nums.unionByName(cats)

    def transform(self, df: DataFrame, keep: Sequence[str] = (), vector: bool = True) -> DataFrame:
        """Feature rows: scaled numeric columns, one ``<column>_index`` per
        categorical column (null when unseen) and, with ``vector``, a sparse
        ``features`` vector of width :attr:`output_width` (unseen categories
        are all zeros)."""
        out = apply_fill(df, self.medians, "double")
        out = apply_scale(out, self.scales)
        out = out.withColumns({c: F.coalesce(col(c).cast("string"), F.lit(self.modes[c])) for c in self.categorical})
        vocab = materialize(self.vocabulary)
        for i, c in enumerate(self.categorical):
            v = vocab.filter(F.col("column") == F.lit(c)).select(F.col("category").alias(f"_c{i}"), F.col("position").alias(f"_p{i}"))
            out = out.join(broadcast_if_small(v, self.widths.get(c, 0)), on=col(c) == F.col(f"_c{i}"), how="left")
            out = out.withColumnRenamed(f"_p{i}", f"{c}_index").drop(f"_c{i}")
        cols = [*keep, *self.numeric, *[f"{c}_index" for c in self.categorical]]
        out = out.select(*[col(c) for c in cols])
        return self._assemble(out) if vector else out

    def _assemble(self, df: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector with Spark ML's JVM-side encoder
        and assembler.  Each index column carries nominal metadata with one
        extra slot for unseen values; dropping that last slot leaves unseen
        values as all zeros."""
        from pyspark.ml.feature import OneHotEncoder, VectorAssembler

        tmp_idx, tmp_vec = [], []
        out = df
        for i, c in enumerate(self.categorical):
            w = int(self.widths.get(c, 0))
            name = f"_oh_in{i}"
            meta = {"ml_attr": {"type": "nominal", "num_vals": w + 1, "name": name}}
            out = out.withColumn(name, F.coalesce(col(f"{c}_index"), F.lit(w)).cast("double").alias(name, metadata=meta))
            tmp_idx.append(name)
            tmp_vec.append(f"_oh_out{i}")
        if tmp_idx:
            enc = OneHotEncoder(inputCols=tmp_idx, outputCols=tmp_vec, dropLast=True, handleInvalid="error")
            out = enc.fit(out).transform(out)
        inputs = [*self.numeric, *tmp_vec]
        if not inputs:
            return out.withColumn("features", F.lit(None))
        out = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error").transform(out)
        return out.drop(*tmp_idx, *tmp_vec)


def fit_preprocess(
    train: DataFrame,
    numeric: Sequence[str] | None = None,
    categorical: Sequence[str] | None = None,
    **quantile_kwargs,
) -> PreprocessModel:
    """Fit median imputation and standard scaling on numeric columns and mode
    imputation and one-hot vocabularies on categorical ones (training rows only).

    Columns that are entirely missing in training are dropped, and so are
    columns that are neither numeric nor text.
    """
    if numeric is None:
        numeric = [f.name for f in train.schema.fields if is_numeric_type(f.dataType)]
    if categorical is None:
        categorical = [f.name for f in train.schema.fields if isinstance(f.dataType, T.StringType)]
    numeric, categorical = list(numeric), list(categorical)
    medians = collect_fitted(fit_median_fill(train, numeric, **quantile_kwargs), "column", "fill_value") if numeric else {}
    numeric = [c for c in numeric if c in medians]
    filled = apply_fill(train, medians, "double")
    scales = collect_fitted(fit_standard_scale(filled, numeric), "column", "mean", "scale") if numeric else {}
    if not categorical:
        return PreprocessModel(numeric, [], medians, scales, {}, None, {})
    # One scan counts every (column, value); modes, vocabularies and widths
    # all come from that small table.
    counts = materialize(category_counts(train, categorical))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    modes = collect_fitted(top.select("column", F.col("value").alias("fill_value")), "column", "fill_value")
    categorical = [c for c in categorical if c in modes]
    pos = ordered_positions(counts.select("column", "value"), ["column"], ["value"], name="position")
    vocab = materialize(pos.select(
        "column",
        F.col("position").cast("int"),
        F.col("value").alias("category"),
        F.concat(F.col("column"), F.lit("_"), F.col("value")).alias("output_name"),
    ))
    widths = collect_fitted(vocab.groupBy("column").agg(F.count(F.lit(1)).alias("w")), "column", "w")
    return PreprocessModel(numeric, categorical, medians, scales, modes, vocab, widths)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, count)`` over the non-null values of text columns, one scan."""
    long = unpivot_columns(df, list(columns), "string").filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
