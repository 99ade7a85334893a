"""Named jobs over a folder holding the screen tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a lazy DataFrame.  The column names and
thresholds of the screen are the defaults here; the operators themselves take
them as arguments.

Tables: ``screen_raw`` (per-curve results of the main screen), ``screen_wide``
(curves joined with cell-line and compound annotations), ``cell_lines`` (the
cell-line sheet), ``tissue_decode`` (cancer-type code sheet) and ``compounds``.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.functions.columns import col
from screenlab.operators import additive, annotations, censored, comparisons, distributions, effects, features, filters, joins, profile, projections, quantiles, screening, similarity
from screenlab.session import checkpoint_dir, materialize
from screenlab.sources.tables import load_table, table_path, with_file_order
from screenlab.streaming.intake import take_in_results

log = logging.getLogger(__name__)

#: The response: natural log of the concentration that halves growth.
TARGET = "LN_IC50"
#: The stratum of within-type comparisons: the cancer-type code.
STRATUM = "TCGA_DESC"
#: The five cell-line annotations screened against the response.
ANNOTATION_FEATURES = (
    "MSI_STATUS",
    "TISSUE_DESCRIPTOR_1",
    "TISSUE_DESCRIPTOR_2",
    "GROWTH_PROPERTIES",
    "SCREEN_MEDIUM",
)
#: Categorical columns profiled on the annotated screen.
PROFILED_CATEGORIES = (
    "TCGA_DESC",
    "TISSUE_DESCRIPTOR_1",
    "TISSUE_DESCRIPTOR_2",
    "MSI_STATUS",
    "GROWTH_PROPERTIES",
    "SCREEN_MEDIUM",
    "TARGET",
    "TARGET_PATHWAY",
)
#: The eight label-encoded features of the cleaning pipeline.
ENCODED_FEATURES = (
    "TCGA_DESC",
    "MSI_STATUS",
    "TISSUE_DESCRIPTOR_1",
    "TISSUE_DESCRIPTOR_2",
    "GROWTH_PROPERTIES",
    "SCREEN_MEDIUM",
    "TARGET",
    "TARGET_PATHWAY",
)
#: Numeric features of the raw screen used by imputation and scaling.
RAW_NUMERIC_FEATURES = ("MIN_CONC", "MAX_CONC", "AUC", "RMSE", "Z_SCORE")
#: The cell-line key on the screen side and on the sheet side.
SCREEN_KEY, SHEET_KEY = "COSMIC_ID", "COSMIC_IDENTIFIER"
#: Decode sheet: code column, name column, and the embedded header's code.
DECODE_CODE, DECODE_NAME, DECODE_HEADER = "TCGA_TISSUE_CLASSIFICATION", "UNNAMED_1", "TCGA Label"


def _raw(spark, folder):
    return load_table(spark, folder, "screen_raw")


def _wide(spark, folder):
    return load_table(spark, folder, "screen_wide")


# ------------------------------------------------------------------ cleaning


def cleaning_rules():
    """The three ordered row rules of the cleaning pipeline, as drop conditions."""
    return [
        ("null TCGA_DESC", col(STRATUM).isNull()),
        ("TCGA_DESC is UNCLASSIFIED", col(STRATUM).eqNullSafe(F.lit("UNCLASSIFIED"))),
        ("all five annotations UNKNOWN", filters.all_sentinel(ANNOTATION_FEATURES, "UNKNOWN")),
    ]


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each cleaning rule sees, drops and leaves, in one scan."""
    return filters.cleaning_audit(_wide(spark, folder), cleaning_rules())


def target_null_check(spark: SparkSession, folder: str, mode: str = "report") -> DataFrame:
    """Rows and missing responses of the raw screen (fails in enforce mode)."""
    return filters.check_not_missing(_raw(spark, folder), TARGET, mode)


def drop_failed_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Screen rows without the all-UNKNOWN mark of a failed annotation join."""
    return filters.drop_all_sentinel(_wide(spark, folder), ANNOTATION_FEATURES, "UNKNOWN")


def complete_cases_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and non-missing counts before and after dropping incomplete rows."""
    return profile.complete_cases_shape(_wide(spark, folder))


def drop_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw screen without its identifier columns."""
    return projections.drop_identifiers(_raw(spark, folder))


def standardize_cell_line_key(spark: SparkSession, folder: str) -> DataFrame:
    """The cell-line sheet with its float key as a 64-bit integer."""
    return projections.standardize_key(load_table(spark, folder, "cell_lines"), SHEET_KEY)


def missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell of the annotated screen: is it missing?"""
    return projections.missing_indicators(_wide(spark, folder))


def exclude_unclassified(spark: SparkSession, folder: str) -> DataFrame:
    """The raw screen without UNCLASSIFIED cancer types (null types kept)."""
    return filters.exclude_value(_raw(spark, folder), STRATUM, "UNCLASSIFIED")


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Raw screen rows with both a cancer type and a response."""
    return filters.drop_missing(_raw(spark, folder), [STRATUM, TARGET])


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-line sheet rows without any missing value."""
    return filters.complete_cases(load_table(spark, folder, "cell_lines"))


def slice_stratum(spark: SparkSession, folder: str, value: str | None = None) -> DataFrame:
    """Annotated screen rows of one cancer type (default: the most frequent code)."""
    wide = _wide(spark, folder)
    if value is None:
        first = joins.top_values(wide, STRATUM, 1).first()
        value = first[STRATUM] if first is not None else ""
    return filters.slice_stratum(wide, STRATUM, value)


# ------------------------------------------------------------ decode lookup


def decode_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Cancer-type code -> full name, from the decode sheet in file order."""
    sheet = with_file_order(load_table(spark, folder, "tissue_decode"))
    lookup = filters.clean_lookup(sheet, DECODE_CODE, DECODE_NAME, "_order", DECODE_HEADER)
    return lookup.select(col(DECODE_CODE).alias("TCGA_DESC"), col(DECODE_NAME).alias("TCGA_FULL_NAME"))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The decode sheet with the column names the joins use."""
    sheet = load_table(spark, folder, "tissue_decode")
    return projections.rename_columns(sheet, {DECODE_CODE: "TCGA_DESC", DECODE_NAME: "TCGA_FULL_NAME"})


def decode_cancer_types(spark: SparkSession, folder: str) -> DataFrame:
    """The raw screen with the full cancer-type name (falling back to the code)."""
    lookup = decode_lookup(spark, folder)
    return joins.decode_labels(_raw(spark, folder), lookup, STRATUM, "TCGA_FULL_NAME", "TCGA_FULL_NAME")


def keep_top_cancer_types(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Decoded raw screen rows of the 15 most frequent cancer-type names."""
    return joins.keep_top_categories(decode_cancer_types(spark, folder), "TCGA_FULL_NAME", k)


def keep_top_cancer_pathway_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Raw screen rows in the 5 top cancer types and the 8 top pathways."""
    return joins.keep_top_cross(_raw(spark, folder), STRATUM, "PATHWAY_NAME", 5, 8)


def keep_supported_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated screen rows with enough support for a within-type comparison."""
    return joins.keep_supported(_wide(spark, folder), STRATUM, "GROWTH_PROPERTIES", TARGET, 2000, 50)


# ---------------------------------------------------------------- encoders


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-code vocabulary of the eight categorical features."""
    return features.label_vocabulary(_wide(spark, folder), ENCODED_FEATURES, "UNKNOWN")


def encoding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per encoded feature: category count, encoded column and first values."""
    return features.encoding_summary(label_encode(spark, folder))


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal codes fitted on the annotated screen, applied to the raw screen."""
    vocab = features.ordinal_vocabularies(_wide(spark, folder), [STRATUM, "DRUG_ID"])
    raw = _raw(spark, folder).select("NLME_CURVE_ID", "NLME_RESULT_ID", STRATUM, "DRUG_ID")
    return features.apply_ordinal(raw, vocab)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median fill values of the raw screen's numeric features."""
    return features.fit_median_fill(_raw(spark, folder), RAW_NUMERIC_FEATURES)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most-frequent fill values of the annotated screen's text columns."""
    return features.fit_mode_fill(_wide(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Centring and scaling constants of the raw numeric features after imputation."""
    raw = _raw(spark, folder)
    fills = features.collect_fitted(features.fit_median_fill(raw, RAW_NUMERIC_FEATURES), "column", "fill_value")
    filled = features.apply_fill(raw, fills)
    return features.fit_standard_scale(filled, [c for c in RAW_NUMERIC_FEATURES if c in fills])


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vocabularies of every text column of the annotated screen."""
    wide = _wide(spark, folder)
    modes = features.collect_fitted(features.fit_mode_fill(wide), "column", "fill_value")
    cols = [c for c in wide.columns if c in modes]
    return features.one_hot_vocabulary(wide, cols)


def _model_input(spark, folder) -> DataFrame:
    return _wide(spark, folder).drop(SCREEN_KEY, "DRUG_ID", TARGET)


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered output feature names of the model matrix fitted on the whole table."""
    model = features.fit_preprocess(_model_input(spark, folder))
    return model.feature_names()


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the annotated screen with exact part sizes."""
    return features.train_test_split(_wide(spark, folder), 0.2, 42)


def preprocessing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Input/output feature counts and part sizes of the model matrix."""
    wide = _wide(spark, folder)
    split = features.train_test_split(wide, 0.2, 42)
    x = split.drop(SCREEN_KEY, "DRUG_ID", TARGET)
    train = x.filter(F.col("split") == "train").drop("split")
    model = features.fit_preprocess(train)
    counts = split.groupBy().agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("test_rows"),
    )
    return counts.select(
        F.lit(len(x.columns) - 1).cast("int").alias("input_features"),
        F.lit(model.output_width).cast("int").alias("output_features"),
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
    )


def fit_transform_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit preprocessing on the training split and transform both parts."""
    wide = _wide(spark, folder)
    split = features.train_test_split(wide, 0.2, 42)
    x = split.drop(SCREEN_KEY, "DRUG_ID")
    model = features.fit_preprocess(x.filter(F.col("split") == "train").drop("split", TARGET))
    return model.transform(x, keep=["split", TARGET])


# ---------------------------------------------------------- group profiles


def pathway_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and median response of the 15 most frequent pathways, by median."""
    return profile.group_quartiles(_raw(spark, folder), "PATHWAY_NAME", TARGET, 15, stats=("n", "median"))


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median and std of the response for the 20 largest compounds."""
    return profile.group_summary(_raw(spark, folder), "DRUG_NAME", TARGET, 20)


def rank_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest compounds ordered by median response."""
    return profile.rank_groups(_raw(spark, folder), "DRUG_NAME", TARGET, 10)


def cancer_pathway_median_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Median response for each top cancer type x top pathway pair (long form)."""
    return profile.median_pivot(_raw(spark, folder), STRATUM, "PATHWAY_NAME", TARGET, 5, 8)


def cancer_type_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Response quartiles of the 15 most frequent decoded cancer types."""
    return profile.group_quartiles(decode_cancer_types(spark, folder), "TCGA_FULL_NAME", TARGET, 15)


def cancer_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per decoded cancer type: share of rows and box statistics of the response."""
    return profile.group_shares_with_box(decode_cancer_types(spark, folder), "TCGA_FULL_NAME", TARGET)


def box_stats_by_cancer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per cancer type of the raw screen."""
    raw = _raw(spark, folder)
    return distributions.box_stats(raw.filter(col(STRATUM).isNotNull()), TARGET, [STRATUM])


# ------------------------------------------------------- category profiles


def rare_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rare-category load of the compound target column."""
    return profile.rare_category_profile(_wide(spark, folder), "TARGET")


def category_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Median response, count and share per drug-pathway category."""
    return profile.category_signal(_wide(spark, folder), "TARGET_PATHWAY", TARGET)


def categorical_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Cardinality and rare-category load of eight categorical columns."""
    return profile.categorical_overview(_wide(spark, folder), PROFILED_CATEGORIES)


def rarest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 least frequent compound-target categories."""
    return profile.rarest_categories(_wide(spark, folder), "TARGET", 10)


def extreme_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 lowest- and 12 highest-median compound-target categories."""
    signal = profile.category_signal(_wide(spark, folder), "TARGET", TARGET)
    return profile.extreme_categories(signal, 12)


def top_categories_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Top 25 values of every text column with at least 20 distinct values."""
    return profile.top_categories_by_column(_wide(spark, folder), None, 25, 20)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 most frequent cancer-type codes of the raw screen."""
    return profile.top_categories(_raw(spark, folder), STRATUM, 5)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per growth-property category, missing as its own category."""
    return profile.value_counts(_wide(spark, folder), "GROWTH_PROPERTIES", "MISSING")


def cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of every text column of the annotated screen."""
    return profile.cardinality(_wide(spark, folder))


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Populated share of the compound target and pathway columns."""
    return profile.column_coverage(_wide(spark, folder), ["TARGET", "TARGET_PATHWAY"])


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and percent of each affected column, most missing first."""
    return profile.missing_summary(_wide(spark, folder))


def table_info(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, types and non-missing counts of the raw screen."""
    return profile.table_info(_raw(spark, folder))


# --------------------------------------------------------- target profiles


def describe_target(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the response with seven percent points."""
    return profile.describe_target(_raw(spark, folder), TARGET)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric column of the annotated screen."""
    return profile.describe_numeric(_wide(spark, folder))


def target_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of the response."""
    return profile.distribution_shape(_raw(spark, folder), TARGET)


def target_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing count, range, mean and std of the response."""
    return profile.target_range(_raw(spark, folder), TARGET)


def target_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, moments, percent points and shape of the response in one row."""
    return profile.target_profile(_raw(spark, folder), TARGET)


def approx_target_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based response percentiles within 1/10000 of the rank."""
    q = quantiles.approx_quantiles(_raw(spark, folder), TARGET, list(profile.TARGET_PERCENTILES.values()))
    return q.select("quantile", "value")


def approx_group_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median response per compound, control compound included."""
    q = quantiles.approx_quantiles(_raw(spark, folder), TARGET, [0.5], ["DRUG_ID"], accuracy=10_000)
    return q.select("DRUG_ID", F.col("n").cast("long"), F.col("value").alias("median"))


def target_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width 60-bin histogram of the response, empty bins kept."""
    return distributions.histogram(_wide(spark, folder), TARGET, 60)


def target_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of the response on 200 points, in count units."""
    return distributions.density_curve(_wide(spark, folder), TARGET, 200, 50)


# ---------------------------------------------------------------- screening


def stratified_anova(spark: SparkSession, folder: str, min_total: int = 2000, min_per_cat: int = 50) -> DataFrame:
    """Within each cancer type, how much response variation growth property explains."""
    return screening.stratified_anova(_wide(spark, folder), STRATUM, "GROWTH_PROPERTIES", TARGET, min_total, min_per_cat)


def screen_features(spark: SparkSession, folder: str, min_total: int = 2000, min_per_cat: int = 50) -> DataFrame:
    """Stratified ANOVA of the five cell-line annotations, one table."""
    return screening.screen_features(_wide(spark, folder), STRATUM, ANNOTATION_FEATURES, TARGET, min_total, min_per_cat)


def feature_signal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotation feature: how often and how strongly it separates responses."""
    return screening.feature_signal_summary(screen_features(spark, folder), STRATUM, 0.001)


def preview_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The five strongest screening rows with their rank."""
    return screening.preview_ranked(screen_features(spark, folder), STRATUM, 5)


def signal_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of the main categories of the six strongest pairs."""
    wide = _wide(spark, folder)
    results = screening.screen_features(wide, STRATUM, ANNOTATION_FEATURES, TARGET)
    return screening.signal_drilldown(wide, results, STRATUM, TARGET, ANNOTATION_FEATURES, 6, 50, 8)


# ------------------------------------------------------------- missingness


def join_missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value flags of the screen and the cell-line sheet, joined on the key."""
    return joins.join_missing_indicators(
        _wide(spark, folder), load_table(spark, folder, "cell_lines"), SCREEN_KEY, SHEET_KEY
    )


def missingness_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of missing-value patterns across the two tables."""
    from screenlab.operators.missingness import indicator_correlation

    return indicator_correlation(join_missing_indicators(spark, folder))


# ----------------------------------------------------------------- projections


def select_by_type(spark: SparkSession, folder: str, kind: str = "numeric") -> DataFrame:
    """The numeric (or text) columns of the annotated screen."""
    return projections.select_by_type(_wide(spark, folder), kind)


def fill_category(spark: SparkSession, folder: str) -> DataFrame:
    """The annotated screen with null targets and growth properties as MISSING."""
    return projections.fill_category(_wide(spark, folder), ["TARGET", "GROWTH_PROPERTIES"], "MISSING")


def features_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """All annotated-screen features followed by the response label."""
    return projections.features_and_label(_wide(spark, folder), TARGET)


def select_columns(spark: SparkSession, folder: str, on_missing: str = "warn") -> DataFrame:
    """Cancer type, pathway and response of the raw screen (an absent MSI column skipped)."""
    return projections.select_columns(_raw(spark, folder), [STRATUM, "PATHWAY_NAME", TARGET, "MSI Status"], on_missing)


# ---------------------------------------------------------------- pipelines


def clean_and_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, target-checked and label-encoded annotated screen; logs coverage, cleaning audit and encodings."""
    from screenlab.plans import pipelines

    result = pipelines.clean_and_encode(_wide(spark, folder), STRATUM, ANNOTATION_FEATURES, ENCODED_FEATURES, TARGET)
    return result.log_reports("clean_and_encode")


def merge_and_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated and raw screens joined on cell line and compound, ordinal-encoded; logs the row counts."""
    from screenlab.plans import pipelines

    return pipelines.merge_and_encode(_wide(spark, folder), _raw(spark, folder)).log_reports("merge_and_encode")


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready train and test feature rows of the annotated screen."""
    from screenlab.plans import pipelines

    return pipelines.model_matrix(_wide(spark, folder), TARGET).data


def scaling_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against imputed-and-scaled distributions of the numeric features on the training split."""
    from screenlab.plans import pipelines

    split = features.train_test_split(_wide(spark, folder), 0.2, 42)
    train = projections.drop_identifiers(split.filter(F.col("split") == "train").drop("split", TARGET))
    return pipelines.scaling_comparison(train)


def missingness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value report of the screen and the cell-line sheet, as one table."""
    from screenlab.plans import pipelines

    parts = pipelines.missingness_report(_wide(spark, folder), load_table(spark, folder, "cell_lines"))
    return pipelines.report_table(parts)


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full exploratory report as one ``(report, record)`` table."""
    from screenlab.plans import pipelines

    parts = pipelines.eda_report(_raw(spark, folder), _wide(spark, folder), decode_lookup(spark, folder))
    return pipelines.report_table(parts)


def response_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted response of held-out rows from eight annotations; logs errors and feature importance."""
    from screenlab.plans import pipelines

    result = pipelines.response_model(_wide(spark, folder), STRATUM, ANNOTATION_FEATURES, ENCODED_FEATURES, TARGET)
    return result.log_reports("response_model").select(*ENCODED_FEATURES, TARGET, "prediction")


def feature_gain(spark: SparkSession, folder: str) -> DataFrame:
    """How much each annotation improves predictions for cell lines that the model never saw."""
    from screenlab.plans import pipelines

    wide = _wide(spark, folder)
    kept = pipelines.apply_rules(wide, pipelines.cleaning_rules(wide, STRATUM, ANNOTATION_FEATURES))
    kept = projections.fill_category(filters.require_not_missing(kept, TARGET), ["DRUG_ID", STRATUM, *ANNOTATION_FEATURES], "UNKNOWN")
    return effects.feature_gains(kept, F.pmod(SCREEN_KEY, F.lit(5)), ["DRUG_ID", STRATUM], ANNOTATION_FEATURES, TARGET)


# ------------------------------------------------------------ curve hygiene


def latest_fits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per curve of the raw screen: its latest fit (highest result id)."""
    return filters.keep_latest(_raw(spark, folder), "NLME_CURVE_ID", "NLME_RESULT_ID")


def replicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate curves and response spread per cell line and compound of the raw screen."""
    return profile.replicate_summary(_raw(spark, folder), [SCREEN_KEY, "DRUG_ID"], TARGET)


def compound_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw curves with the compound sheet's target, pathway and screening site
    (prefixed ``COMPOUND_``), and whether the compound is on the sheet."""
    compounds = load_table(spark, folder, "compounds")
    return joins.annotate(
        _raw(spark, folder), compounds, "DRUG_ID", ["TARGET", "TARGET_PATHWAY", "SCREENING_SITE"], "COMPOUND_", "annotated"
    )


# -------------------------------------------------------------- comparisons


def selective_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compounds to which one cancer type responds unlike all others, with corrected p-values."""
    known = filters.exclude_value(_raw(spark, folder), STRATUM, "UNCLASSIFIED")
    found = comparisons.group_against_rest(known, "DRUG_ID", STRATUM, SCREEN_KEY, TARGET)
    return found.withColumnRenamed("n_group", "n_type")


def selective_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Molecular targets whose compounds act more selectively on a cancer type than others do."""
    parts = F.transform(F.split("TARGET", ","), F.trim)
    targets = load_table(spark, folder, "compounds").select("DRUG_ID", F.array_distinct(F.filter(parts, lambda x: x != "")).alias("target"))
    found = selective_compounds(spark, folder).select("DRUG_ID", STRATUM, "difference").join(targets, "DRUG_ID")
    return comparisons.carriers_against_others(found, STRATUM, "target", "difference")


def screen_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per compound, how well the annotated and the raw screen agree on shared cell lines."""
    found = comparisons.table_agreement(_wide(spark, folder), _raw(spark, folder), "DRUG_ID", SCREEN_KEY, TARGET)
    return found.withColumnRenamed("n_units", "n_lines")


def compound_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the response profiles of every two compounds over shared cell lines."""
    found = similarity.profile_correlations(_raw(spark, folder), "DRUG_ID", SCREEN_KEY, TARGET)
    return found.withColumnsRenamed({"subject_a": "DRUG_ID_A", "subject_b": "DRUG_ID_B", "n_shared": "n_lines"})


# ------------------------------------------------------------------- intake


def screen_intake(spark: SparkSession, folder: str) -> DataFrame:
    """The raw screen taken in as a stream: every result once, those without a response in a table of their own.

    Both tables are written to a new folder beside the session's checkpoints.
    """
    out = f"{checkpoint_dir(spark)}/intake-{uuid4()}"
    schema = _raw(spark, folder).schema
    # As a pattern, the path may also be that of a single file.
    arrivals = spark.readStream.schema(schema).parquet(table_path(folder, "screen_raw") + "*")
    for query in take_in_results(arrivals, TARGET, f"{out}/accepted", f"{out}/quarantine", f"{out}/progress"):
        query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{out}/accepted")


def specific_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Mean response per cell line and compound beyond the line's sensitivity and the compound's potency."""
    return additive.specific_responses(_mean_responses(_raw(spark, folder)), SCREEN_KEY, "DRUG_ID", "mean_response")


def untested_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted response of every cell line to the compounds it was never tested with.

    Where the annotated screen has measured such a pair, its mean stands beside the
    prediction, and the error over these rows is logged.
    """
    found = additive.untested_pairs(_mean_responses(_raw(spark, folder)), SCREEN_KEY, "DRUG_ID", "mean_response")
    measured = _mean_responses(_wide(spark, folder)).select(SCREEN_KEY, "DRUG_ID", F.col("mean_response").alias("measured"))
    found = materialize(found.join(measured, [SCREEN_KEY, "DRUG_ID"], "left"))
    log.info("untested_responses: %s", effects.error_metrics(found.filter("measured is not null"), "measured").first().asDict())
    return found


def _mean_responses(screen: DataFrame) -> DataFrame:
    rows = filters.drop_missing(screen, [SCREEN_KEY, "DRUG_ID", TARGET])
    return rows.groupBy(SCREEN_KEY, "DRUG_ID").agg(F.count(F.lit(1)).alias("n_rows"), comparisons.exact_mean(F.col(TARGET)).alias("mean_response"))


def censored_potency(spark: SparkSession, folder: str) -> DataFrame:
    """Typical response per compound that doesn't trust values beyond the tested concentrations."""
    return censored.censored_responses(_raw(spark, folder), "DRUG_ID", TARGET, "MIN_CONC", "MAX_CONC")


# -------------------------------------------------------------- annotations

#: Columns of the annotated screen that come from the cell-line sheet, and their names there.
LINE_COLUMNS = {c: c for c in ("TISSUE_DESCRIPTOR_1", "TISSUE_DESCRIPTOR_2", "CANCER_TYPE", "MSI_STATUS", "SCREEN_MEDIUM", "GROWTH_PROPERTIES")} | {
    "CNA": "COPY_NUMBER_ALTERATIONS_CNA",
    "GENE_EXPRESSION": "GENE_EXPRESSION",
    "METHYLATION": "METHYLATION",
}


def annotated_screen(spark: SparkSession, folder: str) -> DataFrame:
    """The annotated screen built anew from the raw screen and both sheets.

    Logs the rows that each rule drops and leaves, and how many cell lines and compounds their
    sheet lacks; `annotations.absent_keys` lists them.
    """
    kept, rules = annotations.latest_results(_raw(spark, folder), "NLME_CURVE_ID", "NLME_RESULT_ID", TARGET)
    kept = kept.select("COSMIC_ID", "CELL_LINE_NAME", "TCGA_DESC", "DRUG_ID", "DRUG_NAME", "LN_IC50", "AUC", "Z_SCORE")
    lines = projections.standardize_key(load_table(spark, folder, "cell_lines"), SHEET_KEY)
    unknown = {c: "UNKNOWN" for c in LINE_COLUMNS if c != "CANCER_TYPE"}
    wide = annotations.with_sheet(kept, lines, SCREEN_KEY, SHEET_KEY, LINE_COLUMNS, unknown)
    wide = annotations.with_sheet(wide, load_table(spark, folder, "compounds"), "DRUG_ID", "DRUG_ID", {c: c for c in ("TARGET", "TARGET_PATHWAY")})
    wide = materialize(wide)
    absent = annotations.absent_keys(wide, [SCREEN_KEY, "DRUG_ID"]).groupBy("key").agg(F.count(F.lit(1)).alias("absent"), F.sum("rows").alias("rows"))
    for row in [*rules.collect(), *absent.collect()]:
        log.info("annotated_screen: %s", row.asDict())
    return wide.drop(f"_{SCREEN_KEY}_known", "_DRUG_ID_known")


def repair_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """The annotated screen with unknown annotations filled from the same cell line and spellings unified."""
    return annotations.repair_annotations(_wide(spark, folder), load_table(spark, folder, "cell_lines"), SCREEN_KEY, SHEET_KEY, ANNOTATION_FEATURES)
