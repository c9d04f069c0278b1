"""Rejection reasons for applicants declined by a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.models.registry import ChampionRecord, load_champion_record
from loanscope.models.selection import can_train, run_trials
from loanscope.models.serving import explain_rejections
from loanscope.operators.ranking import is_model
from loanscope.operators.sampling import TEST_FOLD, stratified_train_test_split
from loanscope.operators.sketches import select_best_model_by_auc
from loanscope.operators.thresholds import cells_at_best, sweep
from loanscope.runtime import create_empty_df
from loanscope.settings import DEFAULT_SETTINGS, Settings
from loanscope.sources.tables import valid_loans, valid_submissions
from loanscope.sources.workspace import Workspace

_REASONS_SCHEMA = (
    "submission_id bigint, model_name string, default_probability double, threshold_used double, "
    "reason_no int, feature string, feature_value double, contribution double"
)


def _train_best_tree_model(
    workspace: Workspace, loans: DataFrame, settings: Settings
) -> ChampionRecord | None:
    """Fit both tree models and save the one with the higher test AUC; return None if too few loans."""
    splits = stratified_train_test_split(loans, settings.sampling)
    if not can_train(splits.total, settings):
        return None
    models, scores = run_trials(
        splits, [settings.forest, settings.boosting], [TEST_FOLD], settings
    )
    best_model = models[select_best_model_by_auc(scores)]
    sweep_df = sweep(scores.filter(is_model(best_model.name)), settings.policy)
    model_dir = workspace.folder("explained_model").publish(best_model.chain.save)
    threshold = (
        settings.threshold
        or cells_at_best(sweep_df, settings.decide_by).first().threshold
    )
    return ChampionRecord(best_model.name, model_dir.path, threshold)


def tree_rejection_reasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top three contributing features for each applicant rejected by the best model.

    Uses the champion in ``out_dir`` at its saved threshold, regardless of model type. If there is
    no champion, both tree models are trained and the better one is used at the threshold determined
    by ``settings``; with too few loans the result is empty. Decisions are written to
    ``explained_decisions``. ``contribution`` is what a feature added to the probability of default.
    """
    workspace = Workspace(spark, out_dir)
    submissions = valid_submissions(spark, data_dir)
    champion = load_champion_record(workspace)
    if champion is None:
        champion = _train_best_tree_model(
            workspace, valid_loans(spark, data_dir), settings
        )
    if champion is None:
        return create_empty_df(spark, _REASONS_SCHEMA)
    reasons = explain_rejections(submissions, workspace, champion)
    return workspace.write_table("tree_rejection_reasons", reasons)
