"""Jobs that train and inspect a single model. Results are empty if there are too few loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.models.explain import (
    IMPORTANCE_SCHEMA,
    loss_by_stage,
    ranked_importances,
)
from loanscope.models.fitting import fit_model, fit_scorecard
from loanscope.models.selection import (
    can_train,
    materialize_split_vectors,
    build_training_set,
)
from loanscope.operators.encoding import features_for
from loanscope.operators.features import ID_AND_LABEL
from loanscope.operators.sampling import (
    SPLIT_EXPR,
    TEST_FOLD,
    count_classes,
    stratified_train_test_split,
)
from loanscope.runtime import create_empty_df, create_small_df
from loanscope.settings import DEFAULT_SETTINGS, Logistic, ModelSpec, Settings
from loanscope.sources.tables import valid_loans

_SCORES_SCHEMA = "application_id bigint, is_default int, split string, y_prob double"
_COEFFICIENTS_SCHEMA = (
    "feature string, center double, spread double, coefficient double"
)
_STAGES_SCHEMA = (
    "stage int, train_rows bigint, test_rows bigint, "
    "train_loss double, test_loss double, is_best boolean"
)


def _fit_and_score(
    spark: SparkSession, data_dir: str, spec: ModelSpec, settings: Settings
) -> DataFrame:
    splits = stratified_train_test_split(
        valid_loans(spark, data_dir), settings.sampling
    )
    if not can_train(splits.total, settings):
        return create_empty_df(spark, _SCORES_SCHEMA)
    features = features_for(splits.rows, settings.features)
    keep_cols = [*ID_AND_LABEL, "split"]
    if isinstance(spec, Logistic):
        return fit_model(spec, build_training_set(splits, features)).score(
            splits.with_split(), keep_cols
        )
    vectors = materialize_split_vectors(splits, features)
    model = fit_model(spec, build_training_set(splits, features, vectors))
    return model.score_vectors(vectors.selectExpr("*", SPLIT_EXPR), keep_cols)


def logistic_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the logistic model on the train split, and score every valid loan."""
    return _fit_and_score(spark, data_dir, settings.logistic, settings)


def forest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the balanced random forest on the train split, and score every valid loan."""
    return _fit_and_score(spark, data_dir, settings.forest, settings)


def boosting_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the gradient-boosted trees on the train split, and score every valid loan."""
    return _fit_and_score(spark, data_dir, settings.boosting, settings)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the logistic model on all valid loans; return its coefficients and scaling statistics."""
    loans = valid_loans(spark, data_dir)
    class_counts = count_classes(loans)
    if not can_train(class_counts, settings):
        return create_empty_df(spark, _COEFFICIENTS_SCHEMA)
    scorecard = fit_scorecard(settings.logistic, loans, class_counts)
    rows = [
        (term.feature, term.center, term.spread, term.weight)
        for term in scorecard.terms
    ]
    rows.append(("intercept", None, None, scorecard.intercept))
    return create_small_df(spark, rows, _COEFFICIENTS_SCHEMA)


def forest_importances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the fifteen features that the random forest relies on most."""
    splits = stratified_train_test_split(
        valid_loans(spark, data_dir), settings.sampling
    )
    if not can_train(splits.total, settings):
        return create_empty_df(spark, IMPORTANCE_SCHEMA)
    training_set = build_training_set(
        splits, features_for(splits.rows, settings.features)
    )
    model = fit_model(settings.forest, training_set)
    return create_small_df(spark, ranked_importances(model), IMPORTANCE_SCHEMA)


def boosting_stage_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return train and test loss per boosting stage, to show where more trees stop helping."""
    splits = stratified_train_test_split(
        valid_loans(spark, data_dir), settings.sampling
    )
    if not can_train(splits.total, settings):
        return create_empty_df(spark, _STAGES_SCHEMA)
    training_set = build_training_set(
        splits, features_for(splits.rows, settings.features)
    )
    model = fit_model(settings.boosting, training_set)
    train_losses = loss_by_stage(model, training_set.loans)
    test_losses = loss_by_stage(model, splits.rows.filter(f"fold = {TEST_FOLD}"))
    best_stage = test_losses.index(min(test_losses)) + 1
    rows = [
        (stage, splits.train.rows, splits.test.rows, *losses, stage == best_stage)
        for stage, losses in enumerate(
            zip(train_losses, test_losses, strict=True), start=1
        )
    ]
    return create_small_df(spark, rows, _STAGES_SCHEMA)
