"""Tests that check reports on small inputs against hand-calculated values."""

from datetime import date
from math import log, sqrt

import pytest

from loanscope import jobs
from tests.builders import CREDIT_TERM, make_loan, score, make_submission, write_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_feature_drift_with_applicants_only_in_outer_deciles(run):
    loans = [make_loan(age, age=age) for age in range(21, 31)]
    applications = [make_submission(1, age=21), *[make_submission(2, age=70)] * 2]
    drift_df = run(jobs.feature_drift, loans=loans, applications=applications)
    expected_psi = 2 * (0.5 - 0.1) * log(5) + 8 * (0.0001 - 0.1) * log(0.001)
    assert_same_rows(
        drift_df.filter("column_name IN ('age', 'loan_term')").collect(),
        [
            ("age", date(2024, 3, 1), 2, expected_psi),
            ("loan_term", date(2024, 3, 1), 2, 0.0),
        ],
    )


def test_auc_confidence_interval_matches_hand_calculation(run):
    # The two defaults outrank 50% and 100% of the non-defaults; the two non-defaults are
    # outranked by 100% and 50% of the defaults.
    scores = [score(1, 0.1, 0), score(2, 0.2, 1), score(3, 0.3, 0), score(4, 0.4, 1)]
    std_error = sqrt(0.125 / 2 + 0.125 / 2)
    assert_same_rows(
        run(jobs.auc_confidence_intervals, holdout_scores=scores).collect(),
        [("m", 2, 2, 0.75, std_error, 0.75 - 1.96 * std_error, 1.0)],
    )


def test_scorecard_backtest_rejects_credit_scores_at_or_below_600(run):
    outcomes = [(590, 1), (600, 0), (650, 0), (700, 1), (700, 0)]
    loans = [
        make_loan(i, credit_score=x, is_default=label)
        for i, (x, label) in enumerate(outcomes)
    ]
    assert_same_rows(
        run(jobs.scorecard_backtest, loans=loans).collect(),
        [
            (1, "Fair", 3, 1, 1, 0, 500, 1.0),
            (1, "Good", 2, 1, 2, 1, -1500, 0.5),
            (1, "all", 5, 2, 3, 1, -1000, 3.5 / 6),
        ],
    )


def test_rejection_reasons_are_top_positive_contributions(run):
    terms = [("age", 30, 0, 0.25), ("retired", -1, 1, 0.5), ("loan_term", 12, 6, -0.5)]
    columns = ("feature", "center", "spread", "weight")
    term_rows = [
        CREDIT_TERM | dict(zip(columns, term), term_id=i)
        for i, term in enumerate(terms, 2)
    ]
    applications = [
        *[make_submission(1, credit_score=500)] * 2,
        make_submission(2, credit_score=850),
    ]
    reasons_df = run(
        jobs.rejection_reasons,
        scorecard_terms=[CREDIT_TERM, *term_rows],
        applications=applications,
    )
    assert sorted(reasons_df.collect()) == [
        (1, 1, "credit_score", 2.0),
        (1, 2, "age", 2.0),
    ]
