"""Out-of-time validation of the logistic model, and scorecard retraining and promotion."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.attributes import IS_VALID_LOAN
from loanscope.functions.scorecard import Scorecard
from loanscope.models.fitting import TrainingSet, fit_scorecard
from loanscope.models.over_time import (
    compute_scorecard_aucs,
    split_by_time,
    validate_by_year,
)
from loanscope.models.selection import build_training_set
from loanscope.operators.sampling import TEST_FOLD
from loanscope.operators.scoring import add_scores
from loanscope.operators.thresholds import best_thresholds, sweep
from loanscope.plans.book.upkeep import merge_outcomes
from loanscope.reporting import log, log_table
from loanscope.runtime import create_empty_df, create_small_df
from loanscope.settings import DEFAULT_SETTINGS, Settings
from loanscope.sources.scorecards import (
    load_current_scorecard,
    promote_scorecard,
    save_scorecards,
)
from loanscope.sources.tables import TABLE_SCHEMAS, valid_loans
from loanscope.sources.workspace import Workspace

_CANDIDATES_SCHEMA = (
    "candidate string, train_rows bigint, test_rows bigint, test_defaults bigint, "
    "test_auc double, is_chosen boolean"
)


def out_of_time_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test the logistic model on each year of loans after training it on all earlier years."""
    return validate_by_year(valid_loans(spark, data_dir), settings)


def _train_challenger(
    current: Scorecard, training_set: TrainingSet, settings: Settings
) -> Scorecard:
    """Fit a scorecard with the next id and the threshold that maximises training-set profit."""
    fitted = fit_scorecard(settings.logistic, training_set.loans, training_set.sizes)
    scores = add_scores(training_set.loans, {"y_prob": fitted.probability()})
    threshold = (
        best_thresholds(sweep(scores, settings.policy, keys=()), keys=())
        .first()
        .t_intended
    )
    return replace(fitted, scorecard_id=current.scorecard_id + 1, threshold=threshold)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain the scorecard on updated labels, and promote it if AUC improves on the latest loans.

    The challenger is always saved, and earlier scorecards are retained. Promotion is atomic and
    runs last, so an interrupted run leaves the current scorecard in production.
    """
    workspace = Workspace(spark, out_dir)
    loans, _ = merge_outcomes(workspace, data_dir)
    splits = split_by_time(
        loans.filter(IS_VALID_LOAN).select(*TABLE_SCHEMAS["loans"]), settings.sampling
    )
    if not min(*splits.train, *splits.test):
        log.warning("not retraining: the train or the test loans lack a class")
        return create_empty_df(spark, _CANDIDATES_SCHEMA)

    current = load_current_scorecard(spark, data_dir, workspace.path)
    retrained = _train_challenger(current, build_training_set(splits), settings)
    workspace.folder("retrained_scorecard").publish(
        partial(save_scorecards, spark, [retrained])
    )

    candidates = {"current": current, "retrained": retrained}
    auc = compute_scorecard_aucs(splits.rows.filter(f"fold = {TEST_FOLD}"), candidates)
    best_name = "retrained" if auc["retrained"] > auc["current"] else "current"
    rows = [
        (
            name,
            splits.train.rows,
            splits.test.rows,
            splits.test.defaults,
            auc[name],
            name == best_name,
        )
        for name in candidates
    ]
    report = create_small_df(spark, rows, _CANDIDATES_SCHEMA)
    workspace.write_report("promotion_report", report, order_by="candidate")
    log_table("candidates", report)
    if best_name == "retrained":
        promote_scorecard(workspace, retrained)
    return report
