"""Train, save and apply a model with lender-specific features and decision threshold."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.decisions import decision, is_rejected
from loanscope.functions.sql import named_columns, text
from loanscope.models.fitting import fit_model
from loanscope.models.registry import load_model, save_model
from loanscope.models.selection import can_train, build_training_set
from loanscope.operators.encoding import features_for
from loanscope.operators.features import ID_AND_LABEL
from loanscope.operators.sampling import stratified_train_test_split
from loanscope.operators.thresholds import (
    cells_at,
    cells_at_best,
    classification_report,
    sweep,
)
from loanscope.reporting import log_table
from loanscope.runtime import create_empty_df, materialize
from loanscope.settings import FeatureSettings, Logistic, Settings
from loanscope.sources.tables import valid_loans, valid_submissions
from loanscope.sources.workspace import Workspace

# Three credit tiers and three age groups. Loan term is categorical, as each is a separate product.
THREE_TIER_SETTINGS = Settings(
    features=FeatureSettings(
        credit_edges=(299, 599, 719, 850),
        credit_labels=("Weak", "Near", "Prime"),
        age_edges=(17, 26, 55, 80),
        age_labels=("Young", "Middle", "Senior"),
        logs=("annual_income", "monthly_payment_est"),
        categories=(*FeatureSettings.categories, "loan_term"),
        levels="learned",
    ),
    threshold=0.62,
)

_RUN_SCHEMA = (
    "source string, row_id bigint, split string, credit_band string, age_group string, "
    "feature_count int, y_prob double, decision string"
)


def _write_classification_report(
    workspace: Workspace, loans: DataFrame, settings: Settings
) -> float:
    """Write ``class_report`` for the test split and return the threshold used."""
    scores = loans.filter("split = 'test'").select(
        "*", *named_columns(model_name=text(Logistic.name))
    )
    most_profitable = cells_at_best(sweep(scores, settings.policy), settings.decide_by)
    threshold = settings.threshold or most_profitable.first().threshold
    report = materialize(classification_report(cells_at(scores, threshold)))
    workspace.write_report("class_report", report, order_by="row_name")
    log_table("test loans per class", report)
    return threshold


def configured_model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = THREE_TIER_SETTINGS,
) -> DataFrame:
    """Train and save the logistic model with custom settings, then reload it to make decisions.

    Returns one row per valid loan and per valid submission, or no rows with too few loans. The
    saved model is self-contained: it includes its settings, bands, category levels and scaling.
    """
    workspace = Workspace(spark, out_dir)
    submissions = valid_submissions(spark, data_dir)
    splits = stratified_train_test_split(
        valid_loans(spark, data_dir), settings.sampling
    )
    if not can_train(splits.total, settings):
        return create_empty_df(spark, _RUN_SCHEMA)
    features = features_for(splits.rows, settings.features)
    metadata = json.dumps(
        {"settings": asdict(settings), "features": features.titles}, indent=2
    )
    save_model(
        workspace,
        fit_model(settings.logistic, build_training_set(splits, features)),
        metadata,
    )

    model = load_model(workspace, Logistic.name)
    loans = model.score(splits.with_split(), [*ID_AND_LABEL, "split", *features.bands])
    applicants = model.score(submissions, ["submission_id", *features.bands])
    decision_cols = named_columns(
        feature_count=str(len(model.feature_names)),
        y_prob="y_prob",
        decision=decision(
            is_rejected(
                "y_prob", _write_classification_report(workspace, loans, settings)
            )
        ),
    )
    loan_cols = named_columns(source="'loan'", row_id="application_id", split="split")
    submission_cols = named_columns(
        source="'submission'", row_id="submission_id", split="string(NULL)"
    )
    return loans.select(*loan_cols, *features.bands, *decision_cols).union(
        applicants.select(*submission_cols, *features.bands, *decision_cols)
    )
