"""Test the CLI, settings validation and shared directory resolution."""

import json
import logging
from types import SimpleNamespace

import pytest

from loanscope import cli, jobs
from loanscope.runtime import get_shared_dir
from loanscope.settings import DEFAULT_SETTINGS
from tests.builders import make_submission, write_tables


def test_cli_exits_with_one_line_error_on_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match=r"^loanscope loan_summary: .*loans\.parquet"):
        cli.main(["loan_summary", f"--data={tmp_path}"])


def test_loan_profile_logs_preview_and_statistics(spark, one_class_dir, caplog):
    with caplog.at_level(logging.INFO, "loanscope"):
        jobs.loan_profile(spark, one_class_dir)
    assert "first loans" in caplog.text and "employment_years" in caplog.text


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)


@pytest.mark.parametrize(
    "overrides",
    [
        {"forrest": {}},
        {"forest": {"leaves": 3}},
        {"sampling": {"test_share": 1}},
        {"select_by": "x"},
        {"forest": {"trees": "many"}},
        {"policy": {"loss": -2000}},
        {"logistic": {"c": 0}},
    ],
)
def test_invalid_settings_are_rejected(overrides):
    with pytest.raises((TypeError, ValueError)):
        DEFAULT_SETTINGS.with_overrides(overrides)


def test_scoring_without_scorecard_raises_lookup_error(spark, tmp_path):
    data_dir = write_tables(tmp_path, scorecards=[], applications=[make_submission(1)])
    assert jobs.aligned_features(spark, data_dir).isEmpty()
    with pytest.raises(LookupError, match="no scorecard"):
        jobs.applicant_batch_scoring(spark, data_dir)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    configured_session = SimpleNamespace(sparkContext=context, conf=conf)
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
