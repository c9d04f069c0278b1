"""Test that the champion model makes the same decisions in batch, stream and request scoring."""

import json

import pytest

from loanscope import jobs
from loanscope.functions.decisions import DECISION_COLUMNS
from loanscope.models.fitting import TrainingSet, fit_model
from loanscope.models.registry import Champion, save_champion, save_model
from loanscope.models.serving import add_decisions
from loanscope.operators.sampling import count_classes
from loanscope.settings import Boosting, Forest, Logistic, Settings
from loanscope.sources.requests import parse_requests
from loanscope.sources.tables import read_table, valid_loans
from loanscope.sources.workspace import Workspace
from tests.builders import make_submission, write_tables
from tests.comparing import assert_same_rows

CHAMPION_SETTINGS = Settings(decide_with="champion")


@pytest.fixture(
    scope="module",
    params=[(Logistic(), 0.55), (Forest(trees=5), 0.55), (Boosting(stages=4), 0.15)],
    ids=lambda champion: champion[0].name,
)
def workspace(request, spark, small_dir, tmp_path_factory):
    """Return a workspace with a small champion model, parametrized by model type."""
    spec, threshold = request.param
    workspace = Workspace(spark, tmp_path_factory.mktemp("serving"))
    loans = valid_loans(spark, small_dir)
    model = fit_model(spec, TrainingSet(loans, count_classes(loans)))
    save_model(workspace, model)
    save_champion(workspace, Champion(model, threshold))
    return workspace


def collect_verdicts(rows, key="submission_id"):
    return rows.select(key, *DECISION_COLUMNS).collect()


def test_requests_are_scanned_and_parsed_once(spark, awkward_dir, workspace, capsys):
    requests = parse_requests(read_table(spark, awkward_dir, "scoring_requests"))
    add_decisions(requests, workspace, awkward_dir, CHAMPION_SETTINGS).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


def test_decision_outcomes_use_champion_decisions(spark, workspace, tmp_path):
    applications = [
        make_submission(n, credit_score=300 + 11 * n, dti_ratio=n / 50)
        for n in range(50)
    ]
    data_dir = write_tables(tmp_path, applications=applications, scorecards=[])
    decisions = jobs.applicant_batch_scoring(
        spark, data_dir, workspace.path, CHAMPION_SETTINGS
    )
    outcomes = jobs.decision_outcomes(
        spark, data_dir, workspace.path, CHAMPION_SETTINGS
    )
    assert_same_rows(
        outcomes.select("risk_band", "decision", "applications").collect(),
        decisions.groupBy("risk_band", "decision").count().collect(),
    )


def test_scoring_without_champion_raises_file_not_found(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model has been chosen"):
        jobs.applicant_batch_scoring(spark, awkward_dir, tmp_path, CHAMPION_SETTINGS)
