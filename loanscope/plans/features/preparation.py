"""Jobs that split, weight and scale the loans for training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.sql import named_columns
from loanscope.operators.encoding import features_for
from loanscope.operators.features import ID_AND_LABEL, add_features
from loanscope.operators.quality import SPLIT_BALANCE
from loanscope.operators.sampling import (
    count_classes,
    assign_stratified_folds,
    stratified_train_test_split,
)
from loanscope.operators.scaling import (
    MAX_SCALED_MEAN,
    Scaler,
    compute_scaling_statistics,
)
from loanscope.reporting import warn_unless, require
from loanscope.settings import DEFAULT_SETTINGS, Settings
from loanscope.sources.tables import valid_loans, valid_submissions
from loanscope.sources.workspace import Workspace

MAX_DEFAULT_RATE_GAP = 0.05


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split the valid loans into train and test, with class proportions exact to one row."""
    splits = stratified_train_test_split(
        valid_loans(spark, data_dir), settings.sampling
    )
    return splits.with_split().selectExpr(
        *ID_AND_LABEL, "split", f"{splits.test.of_own_class} AS class_test_rows"
    )


def split_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the size and default rate of the train set and the test set."""
    splits = stratified_train_test_split(
        valid_loans(spark, data_dir), settings.sampling
    )
    return splits.with_split().groupBy("split").agg(*named_columns(**SPLIT_BALANCE))


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign all valid loans to shuffled folds with equal class proportions."""
    folds = assign_stratified_folds(
        valid_loans(spark, data_dir), replace(settings.sampling, test_share=0)
    )
    return folds.rows.selectExpr(
        *ID_AND_LABEL, "fold", f"{folds.total.of_own_class} AS class_rows"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each valid loan so that defaults and non-defaults have equal total weight."""
    loans = valid_loans(spark, data_dir)
    return loans.selectExpr(
        *ID_AND_LABEL, f"{count_classes(loans).balanced_weight} AS weight"
    )


def scaler_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save each feature's mean and standard deviation over all valid loans."""
    statistics = compute_scaling_statistics(add_features(valid_loans(spark, data_dir)))
    return (
        Workspace(spark, out_dir).write_table("book_scaling", statistics).drop("slot")
    )


def scaled_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the features of valid submissions using statistics from the valid loans.

    The loans are read only if ``out_dir`` has no saved ``scaler_statistics`` output. If there are
    no valid loans, the scaler cannot be fitted and the result is empty.
    """
    workspace = Workspace(spark, out_dir)
    if workspace.folder("book_scaling").exists():
        scaler = Scaler.from_statistics(workspace.read_table("book_scaling"))
    else:
        scaler = Scaler.fit(add_features(valid_loans(spark, data_dir)))
    scaled = scaler.transform(
        add_features(valid_submissions(spark, data_dir)), ["submission_id"]
    )
    return scaled if scaler.means else scaled.filter("false")


def _check_training_set(
    df: DataFrame, feature_names: Sequence[str], expected_rows: int
) -> None:
    max_abs_mean = (
        f"greatest({', '.join(f'abs(avg({name}))' for name in feature_names)})"
    )
    summary = df.groupBy("split").agg(
        *named_columns(**SPLIT_BALANCE, worst_mean=max_abs_mean)
    )
    split_stats = {row.split: row for row in summary.collect()}
    require(
        sum(stats.loans for stats in split_stats.values()) == expected_rows,
        "no loan is lost",
    )
    if len(split_stats) == 2:
        gap = abs(split_stats["train"].default_rate - split_stats["test"].default_rate)
        warn_unless(
            gap < MAX_DEFAULT_RATE_GAP,
            f"default rates differ by under {MAX_DEFAULT_RATE_GAP}",
        )
        warn_unless(
            split_stats["train"].worst_mean < MAX_SCALED_MEAN,
            f"scaled train means are within {MAX_SCALED_MEAN} of 0",
        )


def training_set_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write model-ready train and test sets, fitting the scaler on the train split only."""
    workspace = Workspace(spark, out_dir)
    splits = stratified_train_test_split(
        valid_loans(spark, data_dir), settings.sampling
    )
    features = features_for(splits.rows, settings.features)
    loans = add_features(splits.with_split(), features)
    statistics = compute_scaling_statistics(
        loans.filter("split = 'train'"), features.names
    )
    saved_statistics = workspace.write_table("training_scaling", statistics)
    scaler = Scaler.from_statistics(saved_statistics, features.names)
    scaled = scaler.transform(loans, [*ID_AND_LABEL, "split"])
    prepared = workspace.write_table("training_set", scaled, partition_by=["split"])
    _check_training_set(prepared, features.names, splits.total.rows)
    return prepared
