"""End-to-end pipelines: exploratory report, clean-and-encode, merge-and-encode,
model matrix and missingness report.

A pipeline returns its main table plus named side reports (audits, coverage,
row counts).  Side reports are lazy DataFrames; nothing runs until a caller
asks for a result.  :func:`report_table` folds a set of named tables into one
long ``(report, record)`` table of JSON rows, so a whole report can be written
or compared as a single DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import clean_double, col, present_columns, require_columns
from screenlab.operators import distributions, effects, features, filters, joins, profile, projections, screening
from screenlab.operators.missingness import indicator_correlation
from screenlab.session import materialize

log = logging.getLogger(__name__)


def report_table(named: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(report, record)`` table: each named table's rows as JSON text."""
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct(*[col(c) for c in df.columns])).alias("record")) for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class PipelineResult:
    """The main table of a pipeline and its named side reports."""

    data: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def log_reports(self, job: str) -> DataFrame:
        """Compute the side reports, log each of their rows and return the main table.

        For reports bounded by the number of rules or columns, as all audits are.
        """
        for name, report in self.reports.items():
            for row in report.collect():
                log.info("%s, %s: %s", job, name, row.asDict())
        return self.data


# ------------------------------------------------------------ clean & encode


def cleaning_rules(wide: DataFrame, stratum: str, annotations: Sequence[str]) -> list[tuple[str, Column]]:
    """The ordered rules by which rows are dropped: no stratum, an unclassified one, no known annotation."""
    return [
        ("null " + stratum, col(stratum).isNull()),
        (stratum + " is UNCLASSIFIED", col(stratum).eqNullSafe(F.lit("UNCLASSIFIED"))),
        ("all annotations UNKNOWN", filters.all_sentinel([a for a in annotations if a in wide.columns], "UNKNOWN")),
    ]


def apply_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """The rows that no rule drops."""
    for _, drop in rules:
        df = df.filter(~F.coalesce(drop, F.lit(False)))
    return df


def clean_and_encode(
    wide: DataFrame,
    stratum: str,
    annotations: Sequence[str],
    encoded: Sequence[str],
    target: str,
    coverage_columns: Sequence[str] = ("TARGET", "TARGET_PATHWAY"),
    fill: str = "UNKNOWN",
) -> PipelineResult:
    """Three ordered cleaning rules, a target check and label encoding.

    Rules: drop a null stratum; drop the ``UNCLASSIFIED`` stratum; drop rows
    whose annotations are all ``UNKNOWN``.  The job fails if a remaining
    target is missing.  Each encoded feature (absent ones are skipped with a
    warning) has nulls replaced by ``fill`` and gets ``<feature>_enc``, its
    position among the remaining rows' distinct values in code-point order.
    Reports: ``coverage`` (before cleaning), ``audit`` and ``encoding``.
    """
    coverage = profile.column_coverage(wide, [c for c in coverage_columns if c in wide.columns])
    rules = cleaning_rules(wide, stratum, annotations)
    audit = filters.cleaning_audit(wide, rules)
    kept = filters.require_not_missing(apply_rules(wide, rules), target)
    feats = present_columns(kept, list(encoded), on_missing="warn", what="clean-and-encode input")
    vocab = features.label_vocabulary(kept, feats, fill)
    coded = features.apply_codes(kept.select(*[col(c) for c in feats], col(target)), vocab, feats, "_enc", fill=fill)
    data = coded.select(*[col(c) for c in feats], *[col(c + "_enc") for c in feats], col(target))
    return PipelineResult(data, {"coverage": coverage, "audit": audit, "encoding": features.encoding_summary(vocab)})


# ------------------------------------------------------------ merge & encode


def merge_and_encode(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = ("COSMIC_ID", "DRUG_ID"),
    stratum: str = "TCGA_DESC",
    target: str = "LN_IC50",
    suffixes: tuple[str, str] = ("_df", "_df2"),
) -> PipelineResult:
    """Join two screen tables on cell line and compound and ordinal-encode.

    Fails before any work if a key is absent on either side.  Rows with a null
    stratum are dropped on each side; every matching pair of rows is one row
    (null keys match null keys); rows missing the left stratum or left target
    are dropped.  Output: the left stratum, the compound id, the left target
    and ordinal codes of stratum and compound over the output's own distinct
    values.  Report ``row_counts``: rows of each input, after the null drop and
    after the join.
    """
    keys = list(keys)
    require_columns(left, keys, "left input")
    require_columns(right, keys, "right input")
    lclean = left.filter(col(stratum).isNotNull())
    rclean = right.filter(col(stratum).isNotNull())
    merged = joins.merge_tables(lclean, rclean, keys, suffixes, null_safe=True)
    ls, lt = stratum + suffixes[0], target + suffixes[0]
    drug = keys[1]
    out = filters.drop_missing(merged, [ls, lt]).select(col(ls), col(drug), col(lt))
    # The output's distinct values are those of the left rows that have at
    # least one partner: a semi join finds them without multiplying rows.
    rkeys = rclean.select(*[col(k).alias(f"_rk{i}") for i, k in enumerate(keys)])
    matched = filters.drop_missing(lclean, [stratum, target]).join(
        rkeys, on=[col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)], how="left_semi"
    )
    vocab = features.ordinal_vocabularies(matched.select(col(stratum).alias(ls), col(drug)), [ls, drug])
    coded = features.apply_ordinal(out, vocab)
    data = coded.select(col(ls), col(drug), col(lt), F.col(ls + "_code").alias(stratum + "_code"), F.col(drug + "_code"))
    counts = {"left": left, "right": right, "left_non_null": lclean, "right_non_null": rclean}
    counts = {k: v.agg(F.count(F.lit(1)).alias("rows")) for k, v in counts.items()} | {"joined": _joined_rows(lclean, rclean, keys)}
    return PipelineResult(data, {"row_counts": report_table(counts)})


def _joined_rows(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Size of the null-safe join on ``keys``, from the rows per key instead of the joined rows."""
    names = [f"_k{i}" for i in range(len(keys))]
    l, r = (df.groupBy(*[col(k).alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("_n")).alias(side) for df, side in ((left, "l"), (right, "r")))
    both = l.join(r, [F.col(f"l.{n}").eqNullSafe(F.col(f"r.{n}")) for n in names])
    return both.agg(F.coalesce(F.sum(F.col("l._n") * F.col("r._n")), F.lit(0)).alias("rows"))


# -------------------------------------------------------------- model matrix


def model_matrix(
    wide: DataFrame,
    target: str = "LN_IC50",
    identifiers: Sequence[str] = projections.IDENTIFIER_COLUMNS,
    test_size: float = 0.2,
    seed: int = 42,
) -> PipelineResult:
    """Split, drop identifiers, fit preprocessing on train, transform both parts.

    The split is taken before identifiers are dropped (so repeated feature
    rows of different curves stay distinct rows).  Output rows carry
    ``split``, the target, scaled numeric features, per-column category
    indices and a sparse ``features`` vector.  Reports: ``feature_names`` and
    ``summary``.
    """
    split = features.train_test_split(wide, test_size, seed)
    x = projections.drop_identifiers(split, identifiers)
    x = projections.features_and_label(x, target)
    train = x.filter(F.col("split") == "train").drop("split", target)
    model = features.fit_preprocess(train)
    data = model.transform(x, keep=["split", target])
    summary = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).select(
        "split", "rows", F.lit(len(x.columns) - 2).alias("input_features"), F.lit(model.output_width).alias("output_features")
    )
    return PipelineResult(data, {"feature_names": model.feature_names(), "summary": summary})


# ------------------------------------------------------------ response model


def response_model(
    wide: DataFrame, stratum: str, annotations: Sequence[str], predictors: Sequence[str], target: str, fill: str = "UNKNOWN", test_size: float = 0.2, seed: int = 42
) -> PipelineResult:
    """Learn the target from categorical features on the cleaned rows and predict held-out ones.

    Rows are cleaned as for encoding, null features read ``fill``, and exactly
    ``ceil(test_size n)`` rows are held out by a seeded hash.  One row per held-out row: the
    features, the target and ``prediction``.  Reports: ``metrics`` (root mean squared error,
    mean absolute error and R2 on the held-out rows) and ``importance`` of the features.
    """
    kept = filters.require_not_missing(apply_rules(wide, cleaning_rules(wide, stratum, annotations)), target)
    split = features.train_test_split(kept, test_size, seed)
    x = [F.coalesce(col(c).cast("string"), F.lit(fill)).alias(c) for c in predictors]
    train, test = (split.filter(F.col("split") == part).select(*x, clean_double(kept, target).alias(target)) for part in ("train", "test"))
    model = effects.fit_effects(train, predictors, target)
    predicted = materialize(model.predict(test, [*predictors, target]))
    return PipelineResult(predicted, {"metrics": effects.error_metrics(predicted, target), "importance": model.importance(predicted)})


def scaling_comparison(train: DataFrame, numeric: Sequence[str] | None = None, bins: int = 30) -> DataFrame:
    """Histogram and box statistics of each numeric feature, raw (missing
    values dropped) against imputed and standard-scaled, in long form:
    ``(feature, stage, kind, bin, lower, upper, count, n, q1, median, q3,
    whisker_low, whisker_high, outliers)``."""
    if numeric is None:
        numeric = [f.name for f in train.schema.fields if f.dataType.typeName() in ("double", "float", "long", "integer")]
    model = features.fit_preprocess(train.select(*[col(c) for c in numeric]), numeric=numeric, categorical=[])
    numeric = model.numeric
    raw = projections.unpivot_columns(train, numeric, "double", name="feature").withColumn("stage", F.lit("raw"))
    scaled_df = features.apply_scale(features.apply_fill(train.select(*[col(c) for c in numeric]), model.medians), model.scales)
    scaled = projections.unpivot_columns(scaled_df, numeric, "double", name="feature").withColumn("stage", F.lit("scaled"))
    long = raw.unionByName(scaled)
    hist = distributions.histogram(long, "value", bins, ["feature", "stage"])
    box = distributions.box_stats(long, "value", ["feature", "stage"])
    h = hist.select(
        "feature", "stage", F.lit("histogram").alias("kind"), "bin", "lower", "upper", "count",
        *[F.lit(None).cast(t).alias(n) for n, t in [("n", "long"), ("q1", "double"), ("median", "double"), ("q3", "double"), ("whisker_low", "double"), ("whisker_high", "double"), ("outliers", "long")]],
    )
    b = box.select(
        "feature", "stage", F.lit("box").alias("kind"), F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.lit(None).cast("long").alias("count"),
        F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("long"),
    )
    return h.unionByName(b)


# --------------------------------------------------------- missingness report


def missingness_report(
    wide: DataFrame, cell_lines: DataFrame, left_key: str = "COSMIC_ID", right_key: str = "COSMIC_IDENTIFIER"
) -> dict[str, DataFrame]:
    """Missing counts of both tables, complete-case shapes, and the
    cross-table correlation of missingness on the real key."""
    return {
        "screen_missing": profile.missing_summary(wide),
        "cell_lines_missing": profile.missing_summary(cell_lines),
        "screen_complete_cases": profile.complete_cases_shape(wide),
        "cell_lines_complete_cases": profile.complete_cases_shape(cell_lines),
        "missingness_correlation": indicator_correlation(
            joins.join_missing_indicators(wide, cell_lines, left_key, right_key)
        ),
    }


# ---------------------------------------------------------------- EDA report


def eda_report(
    raw: DataFrame,
    wide: DataFrame,
    decode: DataFrame,
    stratum: str = "TCGA_DESC",
    target: str = "LN_IC50",
    annotations: Sequence[str] = ("MSI_STATUS", "TISSUE_DESCRIPTOR_1", "TISSUE_DESCRIPTOR_2", "GROWTH_PROPERTIES", "SCREEN_MEDIUM"),
    categories: Sequence[str] = ("TCGA_DESC", "TISSUE_DESCRIPTOR_1", "TISSUE_DESCRIPTOR_2", "MSI_STATUS", "GROWTH_PROPERTIES", "SCREEN_MEDIUM", "TARGET", "TARGET_PATHWAY"),
) -> dict[str, DataFrame]:
    """Every exploratory table, by name.

    On the raw screen: target profile and histogram, decoded cancer types and
    their quartiles and box statistics, pathway medians, compound summaries and
    the cancer type x pathway median grid.  On the annotated screen: missing
    values, category profiles, the feature screening, its per-feature summary
    and the drill-down of the strongest pairs.  ``decode`` is an already
    cleaned ``(code, name)`` lookup with columns ``TCGA_DESC`` and ``TCGA_FULL_NAME``.
    """
    decoded = joins.decode_labels(raw, decode, stratum, "TCGA_FULL_NAME", "TCGA_FULL_NAME", lookup_key="TCGA_DESC")
    # Three of the tables read the screening, which has a row for each feature and stratum.
    screening_rows = materialize(screening.screen_features(wide, stratum, annotations, target))
    cats = [c for c in categories if c in wide.columns]
    return {
        "target_profile": profile.target_profile(raw, target),
        "target_histogram": distributions.histogram(raw, target, 60),
        "cancer_type_quartiles": profile.group_quartiles(decoded, "TCGA_FULL_NAME", target, 15),
        "cancer_type_profile": profile.group_shares_with_box(decoded, "TCGA_FULL_NAME", target),
        "pathway_medians": profile.group_quartiles(raw, "PATHWAY_NAME", target, 15, stats=("n", "median")),
        "group_summary": profile.group_summary(raw, "DRUG_NAME", target, 20),
        "rank_groups": profile.rank_groups(raw, "DRUG_NAME", target, 10),
        "cancer_pathway_median_pivot": profile.median_pivot(raw, stratum, "PATHWAY_NAME", target, 5, 8),
        "missing_summary": profile.missing_summary(wide),
        "categorical_overview": profile.categorical_overview(wide, cats),
        "rare_category_profile": profile.rare_category_profile(wide, "TARGET"),
        "rarest_categories": profile.rarest_categories(wide, "TARGET", 10),
        "category_signal": profile.category_signal(wide, "TARGET_PATHWAY", target),
        "extreme_categories": profile.extreme_categories(profile.category_signal(wide, "TARGET", target), 12),
        "top_categories_by_column": profile.top_categories_by_column(wide, None, 25, 20),
        "screen_features": screening_rows,
        "feature_signal_summary": screening.feature_signal_summary(screening_rows, stratum),
        "signal_drilldown": screening.signal_drilldown(wide, screening_rows, stratum, target, annotations),
    }


__all__ = [
    "PipelineResult",
    "report_table",
    "clean_and_encode",
    "merge_and_encode",
    "model_matrix",
    "scaling_comparison",
    "missingness_report",
    "eda_report",
]
