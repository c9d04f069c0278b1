"""Cross-validation, model comparison on a test set, and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, product
from math import ceil
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.features import STANDARD_FEATURES, FeatureSet
from loanscope.functions.sql import named_columns, text
from loanscope.models.fitting import (
    MAX_ROWS_PER_TASK,
    FittedModel,
    TrainingSet,
    group_model_families,
    fit_boosted,
    fit_family,
    coalesce_vectors,
    uses_binned_boosting,
    lay_out,
)
from loanscope.operators.encoding import features_for
from loanscope.operators.features import ID_AND_LABEL
from loanscope.operators.ranking import (
    select_best_model,
    is_model,
    compute_ranking_metrics,
    roc_auc,
    count_labels_by_score,
    build_score_curve,
)
from loanscope.operators.sampling import TEST_FOLD, ClassSizes, FoldAssignment
from loanscope.reporting import log
from loanscope.runtime import materialize, run_concurrently
from loanscope.settings import MODEL_NAMES, Logistic, ModelSpec, Settings

Result = TypeVar("Result")

CV_SUMMARY = {"cv_mean": "avg(auc)", "cv_std": "stddev_pop(auc)"}


class Trial(NamedTuple):
    """Candidates by index, fitted in shared passes once per held-out fold (or ``TEST_FOLD``)."""

    candidates: Mapping[int, ModelSpec]
    held_out: Sequence[int]


class TrialResult(NamedTuple):
    """A candidate's fitted model, its held-out fold, and its scores on that fold."""

    model: FittedModel
    held_out: int
    scores: DataFrame


@dataclass(frozen=True)
class ModelComparison:
    """Models fitted on the same training set, their test scores and metrics, and the best model."""

    models: Mapping[str, FittedModel]
    test_scores: DataFrame
    test_curve: DataFrame
    metrics: DataFrame
    best: str


def can_train(sizes: ClassSizes, settings: Settings) -> bool:
    """Return whether both classes have enough rows to train on, logging a warning if not."""
    has_enough_rows = min(sizes) >= settings.min_class_rows
    if not has_enough_rows:
        log.warning(
            "not training: %s, but each needs %d", sizes, settings.min_class_rows
        )
    return has_enough_rows


def materialize_split_vectors(deal: FoldAssignment, features: FeatureSet) -> DataFrame:
    """Materialize every loan's feature vector and ``fold``, partitioned for the training set size."""
    return lay_out(TrainingSet(deal.rows, deal.train, features), keep=["fold"])


def build_training_set(
    deal: FoldAssignment,
    features: FeatureSet = STANDARD_FEATURES,
    vectors: DataFrame | None = None,
    held_out: int = TEST_FOLD,
) -> TrainingSet:
    """Build the training set, excluding the held-out fold.

    ``vectors`` is the output of ``materialize_split_vectors``.
    """
    sizes = (
        deal.train
        if held_out == TEST_FOLD
        else deal.train.without(deal.folds[held_out])
    )
    train_filter = f"fold NOT IN ({TEST_FOLD}, {held_out})"
    train_vectors = None if vectors is None else vectors.filter(train_filter)
    return TrainingSet(deal.rows.filter(train_filter), sizes, features, train_vectors)


def _trial_priority(trial: Trial) -> int:
    """Return a sort key that starts the slowest trials first: boosting first, logistic last."""
    return -max(MODEL_NAMES.index(spec.name) for spec in trial.candidates.values())


def _max_concurrent_fits(spark: SparkSession, rows: int, settings: Settings) -> int:
    capacity = (
        2
        * spark.sparkContext.defaultParallelism
        // max(1, ceil(rows / MAX_ROWS_PER_TASK))
    )
    return max(1, min(capacity, settings.concurrent_fits))


def run_fits(
    spark: SparkSession,
    fits: Sequence[Callable[[], Result]],
    rows: int,
    settings: Settings,
) -> list[Result]:
    """Run fits of about ``rows`` loans each. The core count affects only their concurrency.

    A small fit is mostly idle between its many short jobs, so several run concurrently. A fit that
    saturates the cluster runs alone, and only its own rows are cached.
    """
    return run_concurrently(spark, fits, _max_concurrent_fits(spark, rows, settings))


def _plan_trials(
    deal: FoldAssignment,
    specs: Sequence[ModelSpec],
    without: Mapping[int, TrainingSet],
    settings: Settings,
) -> list[Trial]:
    """Group fits into trials, batching boosting fits so they share their hundreds of short passes."""
    concurrency = _max_concurrent_fits(
        deal.rows.sparkSession, deal.train.rows, settings
    )
    min_rows = min(training_set.sizes.rows for training_set in without.values())
    trials = []
    for family in group_model_families(specs, deal.train.rows):
        batch_size = (
            concurrency if uses_binned_boosting(family[min(family)], min_rows) else 1
        )
        trials += [Trial(family, folds) for folds in batched(without, batch_size)]
    return sorted(trials, key=_trial_priority)


def _score_held_out(
    deal: FoldAssignment,
    vectors: DataFrame | None,
    held_out: int,
    candidate: int,
    spec: ModelSpec,
    model: FittedModel,
) -> TrialResult:
    fold_name = "the test set" if held_out == TEST_FOLD else f"fold {held_out}"
    log.info("fitted %s without %s", spec, fold_name)
    if isinstance(spec, Logistic):
        scored = model.score(deal.rows.filter(f"fold = {held_out}"), ID_AND_LABEL)
    else:
        scored = model.score_vectors(vectors.filter(f"fold = {held_out}"), ID_AND_LABEL)
    scores = scored.selectExpr(
        f"{candidate} AS candidate",
        f"{text(model.name)} AS model_name",
        f"{held_out} AS fold",
        "*",
    )
    return TrialResult(model, held_out, materialize(scores))


def _run_trial(
    deal: FoldAssignment,
    vectors: DataFrame | None,
    without: Mapping[int, TrainingSet],
    trial: Trial,
) -> list[TrialResult]:
    specs = list(trial.candidates.values())
    training_sets = [without[fold] for fold in trial.held_out]
    if len(training_sets) > 1:
        models = fit_boosted(specs[0], training_sets)
    else:
        models = fit_family(specs, training_sets[0])
    fits = zip(product(trial.held_out, trial.candidates.items()), models, strict=True)
    scoring_tasks = [
        partial(_score_held_out, deal, vectors, fold, *entry, model)
        for (fold, entry), model in fits
    ]
    return run_concurrently(
        deal.rows.sparkSession, scoring_tasks, at_once=len(training_sets)
    )


def run_trials(
    deal: FoldAssignment,
    specs: Sequence[ModelSpec],
    held_out: Sequence[int],
    settings: Settings,
) -> tuple[dict[str, FittedModel], DataFrame]:
    """Fit every model once per held-out fold.

    Returns the models fitted on the full training set, keyed by name, and all held-out scores with
    their ``candidate`` (the index in ``specs``), ``model_name`` and ``fold``.
    """
    run = partial(
        run_fits, deal.rows.sparkSession, rows=deal.train.rows, settings=settings
    )
    features = features_for(deal.rows, settings.features)
    is_linear = [isinstance(spec, Logistic) for spec in specs]
    min_rows = min(
        build_training_set(deal, held_out=fold).sizes.rows for fold in held_out
    )
    vectors = (
        None
        if all(is_linear)
        else coalesce_vectors(materialize_split_vectors(deal, features), min_rows)
    )
    training_sets = [
        build_training_set(deal, features, vectors, fold) for fold in held_out
    ]
    if any(is_linear):
        training_sets = run(
            [training_set.with_scaler for training_set in training_sets]
        )
    training_by_fold = dict(zip(held_out, training_sets, strict=True))
    trials = _plan_trials(deal, specs, training_by_fold, settings)
    results_by_trial = run(
        [
            partial(_run_trial, deal, vectors, training_by_fold, trial)
            for trial in trials
        ]
    )
    results = [result for trial_results in results_by_trial for result in trial_results]
    final_models = {
        result.model.name: result.model
        for result in results
        if result.held_out == TEST_FOLD
    }
    return final_models, reduce(DataFrame.union, (result.scores for result in results))


def _fold_indices(deal: FoldAssignment) -> range:
    if len(deal.folds) < 2:
        raise ValueError("cross-validation needs at least two folds")
    return range(len(deal.folds))


def _auc_per_trial(scores: DataFrame) -> DataFrame:
    keys = ("candidate", "model_name", "fold")
    return roc_auc(count_labels_by_score(scores, keys), keys)


def cross_validate(
    deal: FoldAssignment, specs: Sequence[ModelSpec], settings: Settings
) -> DataFrame:
    """Return each candidate's AUC on each fold when fitted on the remaining folds."""
    _, scores = run_trials(deal, specs, _fold_indices(deal), settings)
    return _auc_per_trial(scores)


def compare_models(deal: FoldAssignment, settings: Settings) -> ModelComparison:
    """Cross-validate the three models, fit them on the full training set, and test them."""
    models, scores = run_trials(
        deal, settings.models, [TEST_FOLD, *_fold_indices(deal)], settings
    )
    test_scores = scores.filter(f"fold = {TEST_FOLD}").drop("candidate", "fold")
    test_curve = build_score_curve(count_labels_by_score(test_scores))
    test_metrics = compute_ranking_metrics(test_curve).selectExpr(
        "model_name", "auc AS test_auc", "average_precision AS test_ap"
    )
    size_exprs = {
        "train_rows": f"{deal.train.rows}L",
        "test_rows": f"{deal.test.rows}L",
        "test_defaults": f"{deal.test.defaults}L",
    }
    cv_aucs = _auc_per_trial(scores.filter(f"fold != {TEST_FOLD}")).groupBy(
        "model_name"
    )
    metrics = materialize(
        cv_aucs.agg(*named_columns(**size_exprs, **CV_SUMMARY)).join(
            test_metrics, "model_name"
        )
    )
    best = select_best_model(metrics, by=settings.select_by)
    flagged_metrics = metrics.withColumn("is_best", is_model(best))
    return ModelComparison(models, test_scores, test_curve, flagged_metrics, best)


def tune(
    deal: FoldAssignment, candidates: Sequence[ModelSpec], settings: Settings
) -> DataFrame:
    """Cross-validate the candidates on the same folds; only the best is refitted and tested."""
    cv_aucs = cross_validate(deal, candidates, settings).groupBy(
        "candidate", "model_name"
    )
    summary = materialize(cv_aucs.agg(*named_columns(**CV_SUMMARY)))
    best = summary.orderBy(F.desc("cv_mean"), "candidate").first().candidate
    _, scores = run_trials(deal, [candidates[best]], [TEST_FOLD], settings)
    test_auc = _auc_per_trial(scores).first().auc
    flagged_summary = summary.selectExpr("*", f"candidate = {best} AS is_best")
    return flagged_summary.withColumn(
        "test_auc", F.when(F.col("is_best"), test_auc).cast("double")
    )
