"""Jobs that make credit decisions with the production model.

By default this is the current scorecard: the latest one in the input tables, unless a retraining
run with the same ``out_dir`` has promoted another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.decisions import DECISION_COLUMNS
from loanscope.models.registry import require_champion_record
from loanscope.models.serving import add_decisions, explain_rejections
from loanscope.operators import scoring
from loanscope.settings import DEFAULT_SETTINGS, Settings
from loanscope.sources.requests import parse_requests
from loanscope.sources.scorecards import load_current_scorecard, load_all_scorecards
from loanscope.sources.tables import (
    read_table,
    read_valid_applications,
    valid_submissions,
)
from loanscope.sources.workspace import Workspace


def applicant_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the probability of default, risk band and decision for each valid submission.

    Results are written to ``decisions``; invalid rows are quarantined in its ``is_valid=false`` partition.
    """
    id_cols = ("submission_id", "application_id")
    workspace = Workspace(spark, out_dir)
    applications = read_table(spark, data_dir, "applications")
    scored = add_decisions(applications, workspace, data_dir, settings)
    decisions = scoring.select_scoring_output(scored, id_cols)
    saved_df = workspace.write_table(
        "decisions", decisions.distinct(), partition_by=["is_valid"]
    )
    return saved_df.filter("is_valid").select(*id_cols, *DECISION_COLUMNS)


def request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one response per JSON request: a decision, or a malformed or invalid status.

    The ``answers`` table is partitioned by status and retains the payload of unscored requests.
    """
    workspace = Workspace(spark, out_dir)
    requests = parse_requests(read_table(spark, data_dir, "scoring_requests"))
    status_expr = """CASE WHEN is_valid THEN 'scored'
                     WHEN is_malformed THEN 'malformed'
                     ELSE 'invalid' END"""
    responses = add_decisions(requests, workspace, data_dir, settings).selectExpr(
        "request_id",
        f"{status_expr} AS status",
        *DECISION_COLUMNS,
        "IF(is_malformed, NULL, reasons) AS reasons",
        "IF(is_valid, NULL, payload) AS payload",
    )
    saved_df = workspace.write_table(
        "answers", responses.distinct(), partition_by=["status"]
    )
    return saved_df.drop("reasons", "payload")


def aligned_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align each valid submission's features with the current scorecard's feature list."""
    latest = load_all_scorecards(spark, data_dir, out_dir)[-1:]
    expected_features = [
        term.feature for scorecard in latest for term in scorecard.terms
    ]
    return scoring.melt_model_inputs(
        valid_submissions(spark, data_dir), expected_features
    )


def rejection_reasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the three features that increased each rejected applicant's risk the most.

    ``contribution`` is in log-odds for a scorecard and in probability for a champion model.
    """
    if settings.decide_with == "champion":
        workspace = Workspace(spark, out_dir)
        submissions = valid_submissions(spark, data_dir)
        reasons = explain_rejections(
            submissions, workspace, require_champion_record(workspace)
        )
        return reasons.select("submission_id", "reason_no", "feature", "contribution")
    scorecard = load_current_scorecard(spark, data_dir, out_dir)
    return scoring.get_rejection_reasons(
        read_valid_applications(spark, data_dir), scorecard
    )
