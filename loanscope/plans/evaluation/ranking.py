"""Threshold-independent metrics for how well each model ranks loans by risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.dates import utc_month
from loanscope.operators import curves, sketches
from loanscope.operators.calibration import (
    fit_isotonic_calibration,
    outcomes_by_risk_band,
)
from loanscope.operators.quality import score_report
from loanscope.operators.ranking import (
    compute_auc_intervals,
    select_best_model,
    is_model,
    compute_ranking_metrics,
    count_labels_by_score,
    build_score_curve,
)
from loanscope.runtime import materialize
from loanscope.sources.tables import read_table, usable_scores


def build_holdout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's score curve from its usable holdout scores."""
    return build_score_curve(count_labels_by_score(usable_scores(spark, data_dir)))


def score_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model produced exactly one valid probability per holdout loan."""
    return score_report(read_table(spark, data_dir, "holdout_scores"))


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and average precision, and flag the model with the best AUC."""
    metrics = materialize(
        compute_ranking_metrics(build_holdout_curve(spark, data_dir)).drop("mean_prob")
    )
    return metrics.withColumn("is_best", is_model(select_best_model(metrics)))


def approx_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and average precision without sorting its scores."""
    return sketches.approximate_ranking_metrics(usable_scores(spark, data_dir))


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's AUC, to show if a lead may be noise."""
    return compute_auc_intervals(build_holdout_curve(spark, data_dir))


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly mean score, AUC and average precision to monitor degradation."""
    keys = ("model_name", "month_start")
    month_expr = f"{utc_month('scored_at')} AS month_start"
    scores = usable_scores(spark, data_dir).selectExpr("*", month_expr)
    return compute_ranking_metrics(
        build_score_curve(count_labels_by_score(scores, keys), keys), keys
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, flagging the points needed to plot it."""
    return curves.roc_curve(build_holdout_curve(spark, data_dir))


def thinned_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to under 250 exact points, regardless of input size."""
    return sketches.downsample_roc_curve(usable_scores(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve."""
    return curves.precision_recall_curve(build_holdout_curve(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's gains table: defaults per score decile, highest risk first."""
    return curves.gains_table(usable_scores(spark, data_dir))


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and actual default rates in the four risk bands."""
    return outcomes_by_risk_band(usable_scores(spark, data_dir))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to observed default rates, putting all models on one scale."""
    return fit_isotonic_calibration(
        count_labels_by_score(usable_scores(spark, data_dir))
    )
