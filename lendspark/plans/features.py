"""Feature profiling, preprocessing and screening jobs for the loan portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import labels, preprocessing, profiling, sampling, screening
from lendspark.operators.forms import ApplicationForm
from lendspark.operators.underwriting import deduplicate_submissions
from lendspark.plans import inputs
from lendspark.schema import LOAN_FEATURES
from lendspark.sources.tables import read_optional_table


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's range and exact median, used as the application form's limits and default.

    Returns one row per numeric feature, with its display title and its non-missing and missing value counts.
    """
    ranges = profiling.compute_numeric_ranges(inputs.load_loans(spark, data_dir))
    titled_ranges = labels.with_title(
        ranges, read_optional_table(spark, data_dir, "feature_titles")
    )
    return titled_ranges.select(
        "feature",
        "title",
        "n_values",
        "n_missing",
        "min_value",
        "median_value",
        "max_value",
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the form options for each categorical feature, with sort order, display text, count and default.

    Returns one row per feature and observed code. `option_no` follows code point order, and `is_mode` flags the
    most frequent code, which the form preselects.
    """
    vocabulary = profiling.Vocabulary.learn(
        inputs.load_loans(spark, data_dir), LOAN_FEATURES.categorical
    )
    titled_options = labels.with_title(
        vocabulary.options(), read_optional_table(spark, data_dir, "feature_titles")
    )
    profile = labels.with_display_text(
        titled_options, read_optional_table(spark, data_dir, "code_labels")
    )
    return profile.select(
        "feature", "code", "title", "display_text", "n_loans", "option_no", "is_mode"
    )


def decode_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each loan's categorical codes into display labels.

    Returns one row per loan. Codes found in `code_labels` are formatted as '<meaning> - <code>'. Unmatched codes
    and nulls are unchanged.
    """
    codes = inputs.load_loans(spark, data_dir).select(
        "loan_id", *LOAN_FEATURES.categorical
    )
    code_labels = read_optional_table(spark, data_dir, "code_labels")
    return labels.decode_categories(codes, code_labels, LOAN_FEATURES.categorical)


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the design matrix columns, imputation values and scaling parameters on the portfolio.

    Returns one row per column, indexed from 0: numeric features first, then a one-hot indicator per code. A value x
    is encoded as (x - center) / spread, with missing values imputed as `fill_value`. Raises an error if a feature
    is entirely missing.
    """
    return preprocessing.build_design_table(inputs.load_loans(spark, data_dir)).drop(
        "code"
    )


def impute_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the median and missing categorical values with the mode.

    Returns one row per loan, for consumers that cannot handle nulls; `n_filled` counts the imputed values. Raises
    an error if a feature is entirely missing.
    """
    loans = inputs.load_loans(spark, data_dir)
    imputed_loans = ApplicationForm.from_portfolio(loans).complete(loans)
    return imputed_loans.select("loan_id", *LOAN_FEATURES.features, "n_filled")


def standardize_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric features to zero mean and unit variance after imputation.

    Returns one row per loan with the scaled features and the label. A constant feature becomes all zeros.
    """
    loans = inputs.load_loans(spark, data_dir)
    design = preprocessing.fit_design(loans, LOAN_FEATURES.only_numeric())
    return preprocessing.standardize(loans, design).select(
        "loan_id", *LOAN_FEATURES.numeric, "is_default"
    )


def encode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode applications as a sparse design matrix, using preprocessing fitted only on the portfolio.

    Returns one row per submission and numeric feature or active indicator, using the column indices from
    `fit_preprocessing`. Codes not seen in the portfolio produce no rows.
    """
    terms = preprocessing.build_design_table(inputs.load_loans(spark, data_dir))
    submissions = deduplicate_submissions(
        inputs.load_applications(spark, data_dir), LOAN_FEATURES.features
    )
    return preprocessing.build_sparse_design_matrix(
        submissions, terms, ["submission_id"]
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights so that defaults and non-defaults contribute equally to training.

    Returns one row per loan. Each class's weights sum to half the number of loans.
    """
    return preprocessing.with_balanced_weights(
        inputs.load_loans(spark, data_dir).select("loan_id", "is_default")
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = sampling.DEFAULT_SEED,
    holdout_share: float = sampling.HOLDOUT_SHARE,
) -> DataFrame:
    """Randomly split the loans into training and holdout sets, preserving class proportions exactly.

    Returns one row per loan with its `split_name`; `holdout_share` of each class is held out. Assignment uses a
    hash of the seed and loan ID, so it is deterministic regardless of partitioning or row order.
    """
    loan_labels = inputs.load_loans(spark, data_dir).select("loan_id", "is_default")
    return sampling.with_split(loan_labels, ["loan_id"], seed, holdout_share)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = sampling.N_FOLDS
) -> DataFrame:
    """Assign the loans to class-stratified cross-validation folds, in booking order.

    Returns one row per loan with its `fold`, from 1 to `n_folds`. Within a class, fold sizes differ by at most one.
    """
    return sampling.with_folds(
        inputs.load_loans(spark, data_dir).select("loan_id", "is_default"),
        ["loan_id"],
        n_folds,
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) per bin and information value (IV) per feature for feature screening.

    Returns one row per feature and bin, where a bin is a code, a decile range or the missing values. A positive `woe`
    indicates lower risk than the portfolio overall, and a high `feature_iv` indicates a predictive feature.
    """
    return screening.compute_weights_of_evidence(inputs.load_loans(spark, data_dir))


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise associations to detect collinearity, which makes individual coefficients hard to interpret.

    Returns one row per pair of same-type features. `strength` is Pearson's r for numeric pairs and Cramer's V for
    categorical pairs. Each pair uses only the loans where both values are present.
    """
    return screening.compute_associations(inputs.load_loans(spark, data_dir))
