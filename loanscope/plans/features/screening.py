"""Exploratory analysis of features against defaults before training, and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.attributes import NUMERIC_ATTRIBUTES
from loanscope.functions.baseline import BASELINE_LOG_ODDS
from loanscope.functions.dates import utc_month
from loanscope.functions.features import FEATURE_NAMES
from loanscope.functions.sql import sigmoid
from loanscope.operators import distributions
from loanscope.operators.drift import population_stability_index
from loanscope.operators.features import ID_AND_LABEL, add_features
from loanscope.sources.tables import read_valid_applications, valid_loans


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defaulted and repaid valid loans to measure class imbalance."""
    return distributions.class_shares(valid_loans(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the credit score and the debt ratio, for defaulted and repaid loans separately."""
    return distributions.histograms_by_class(valid_loans(spark, data_dir))


def segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each level of every category, band and risk flag."""
    return distributions.default_rates_by_segment(valid_loans(spark, data_dir))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC for separating defaults from non-defaults."""
    features = add_features(valid_loans(spark, data_dir))
    return distributions.separation_by_feature(features, FEATURE_NAMES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index of applicant attributes against the loans."""
    submissions = read_valid_applications(spark, data_dir).selectExpr(
        "submission_id",
        f"{utc_month('submitted_at')} AS month_start",
        *NUMERIC_ATTRIBUTES,
    )
    loans = valid_loans(spark, data_dir)
    return population_stability_index(
        loans, submissions.distinct(), NUMERIC_ATTRIBUTES, "month_start"
    )


def baseline_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid loans with the fixed formula, as a baseline that needs no training."""
    return (
        valid_loans(spark, data_dir)
        .selectExpr(*ID_AND_LABEL, f"{BASELINE_LOG_ODDS} AS log_odds")
        .selectExpr("*", f"{sigmoid('log_odds')} AS prob_default")
    )
