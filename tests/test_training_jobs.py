"""Integration tests for the training jobs on small ensembles; ``test_trees`` covers full ones."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope import jobs
from loanscope.models.selection import run_trials
from loanscope.operators.sampling import TEST_FOLD, assign_stratified_folds
from loanscope.settings import Boosting, Forest, SamplingSettings, Settings
from loanscope.sources.tables import valid_loans
from tests.builders import make_loan, make_submission, write_tables
from tests.comparing import (
    assert_same_rows,
    expected_table,
    table_to_rows,
    to_pandas,
)

SMALL_SETTINGS = Settings(forest=Forest(trees=20), boosting=Boosting(stages=8))
TWO_FOLD_SETTINGS = replace(SMALL_SETTINGS, sampling=SamplingSettings(folds=2))


@pytest.fixture
def run(spark, empty_dir):
    """Run a job and convert its result to pandas, checking that empty input has the same schema."""

    def run_with_schema_check(job, *args):
        result = job(spark, *args)
        assert result.dtypes == job(spark, empty_dir).dtypes
        return to_pandas(result)

    return run_with_schema_check


def assert_valid_dashboard(points, data_dir):
    counts_df = points.where("panel != 'importance'").select(
        "panel", "series", "x", "y"
    )
    assert_same_rows(
        counts_df.collect(), table_to_rows(expected_table("counted_panels", data_dir))
    )
    importance_df = points.where(
        "panel = 'importance' OR feature IS NOT NULL OR importance IS NOT NULL"
    )
    ranks = importance_df.select("panel", "series", "x", "y").collect()
    assert sorted(ranks) == [
        ("importance", Forest.name, rank, None) for rank in range(1, 16)
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir):
    assignment = assign_stratified_folds(
        valid_loans(spark, small_dir), SMALL_SETTINGS.sampling
    )
    flipped_label = F.expr(f"IF(fold IN ({TEST_FOLD}, 0), 1 - is_default, is_default)")
    baseline_scores, flipped_scores = (
        run_trials(
            replace(assignment, rows=df), SMALL_SETTINGS.models, [0], SMALL_SETTINGS
        )[1].drop("is_default")
        for df in (
            assignment.rows,
            assignment.rows.withColumn("is_default", flipped_label),
        )
    )
    assert_same_rows(baseline_scores.collect(), flipped_scores.collect())


def test_final_stage_loss_matches_log_loss_of_boosting_scores(run, small_dir):
    curve = run(jobs.boosting_stage_curve, small_dir, SMALL_SETTINGS)
    scored = run(jobs.boosting_scores, small_dir, SMALL_SETTINGS)
    losses = -np.log(scored.y_prob.where(scored.is_default == 1, 1 - scored.y_prob))
    assert (
        list(curve.stage) == list(range(1, 9))
        and curve.train_loss.is_monotonic_decreasing
    )
    assert list(curve.is_best) == list(curve.index == curve.test_loss.idxmin())
    for split, split_losses in losses.groupby(scored.split):
        assert curve[f"{split}_loss"].iloc[-1] == pytest.approx(split_losses.mean())
        assert set(curve[f"{split}_rows"]) == {len(split_losses)}


def test_tree_rejection_reasons_rank_predictive_feature_first(run, tmp_path):
    rng = random.Random(10)
    incomes = [rng.randint(1, 10**5) for _ in range(400)]
    loans = [
        make_loan(
            n, delinq_2yrs=1 + n % 4, annual_income=income, is_default=int(n % 4 == 3)
        )
        for n, income in enumerate(incomes)
    ]
    applications = [
        make_submission(1, delinq_2yrs=1),
        *[make_submission(2, delinq_2yrs=4)] * 2,
    ]
    data_dir = write_tables(tmp_path, loans=loans, applications=applications)
    settings = replace(SMALL_SETTINGS, decide_by="intended_profit")
    reasons = run(jobs.tree_rejection_reasons, data_dir, None, settings).sort_values(
        "reason_no"
    )
    assert set(reasons.submission_id) == {2} and reasons.reason_no.is_unique
    assert tuple(reasons.iloc[0][["feature", "feature_value"]]) == ("delinq_2yrs", 4)
    assert (
        reasons.contribution.is_monotonic_decreasing and reasons.contribution.min() > 0
    )


@pytest.mark.parametrize(
    "job",
    [
        "boosting_scores",
        "boosting_stage_curve",
        "configured_model_run",
        "forest_importances",
        "forest_scores",
        "logistic_coefficients",
        "logistic_scores",
        "out_of_time_validation",
        "retrain_and_promote",
        "tree_rejection_reasons",
    ],
)
def test_returns_no_rows_with_too_few_defaults(spark, empty_dir, tmp_path, job):
    loans = [make_loan(n, is_default=int(n < 9)) for n in range(50)]
    for data_dir in (
        empty_dir,
        write_tables(tmp_path, loans=loans, applications=[make_submission(1)]),
    ):
        assert getattr(jobs, job)(spark, data_dir).collect() == []
