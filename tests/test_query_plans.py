"""Test the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from loanscope import jobs
from loanscope.models.over_time import split_by_time, filter_loans_until
from loanscope.operators.scoring import add_scores, score_applicants
from loanscope.settings import SamplingSettings
from loanscope.sources.deliveries import parse_lines
from loanscope.sources.scorecards import load_all_scorecards
from loanscope.sources.tables import read_table, valid_loans

# The JVM does not JIT-compile methods with more bytes of bytecode than this.
COMPILED_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_job(job):
        getattr(jobs, job)(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        "balanced_class_weights",
        "baseline_default_probability",
        "domain_clipping",
        "enriched_loans",
        "stratified_folds",
        "stratified_split",
    ],
)
def test_plan_has_no_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        "auc_confidence_intervals",
        "monthly_model_quality",
        "precision_recall_points",
        "roc_points",
        "scorecard_backtest",
        "single_feature_auc",
    ],
)
def test_windows_are_partitioned_by_slice_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_codegen_for_long_expressions_stays_under_jit_limit(spark, small_dir, capsys):
    applications = read_table(spark, small_dir, "applications")
    scorecards = load_all_scorecards(spark, small_dir)
    score_exprs = {
        f"p_{scorecard.scorecard_id}": scorecard.probability()
        for scorecard in scorecards
    }
    for df in (
        parse_lines(read_table(spark, small_dir, "loan_csv_lines")),
        score_applicants(applications, scorecards[-1]),
        add_scores(applications, score_exprs),
    ):
        df.explain("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
        assert sizes and all(0 < int(size) < COMPILED_METHOD_LIMIT for size in sizes)


def test_training_cutoff_filter_is_pushed_down(spark, small_dir, capsys):
    filter_loans_until(
        read_table(spark, small_dir, "loans"), 1_640_995_200_000_000
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(applied_at,2022-", capsys.readouterr().out
    )


def test_split_by_time_has_no_shuffle(spark, small_dir, capsys):
    split_by_time(valid_loans(spark, small_dir), SamplingSettings()).rows.explain()
    assert "Exchange" not in capsys.readouterr().out
