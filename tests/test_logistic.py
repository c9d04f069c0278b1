"""Test the logistic regression jobs against an exact solver, and scorecard promotion."""

import random
from datetime import timedelta

import numpy as np
import pytest

from loanscope import jobs
from loanscope.functions.features import FEATURE_NAMES
from loanscope.sources.scorecards import (
    load_current_scorecard,
    load_all_scorecards,
    load_scorecards,
)
from loanscope.sources.workspace import Workspace
from tests.builders import (
    CREDIT_TERM,
    BASE_TIMESTAMP,
    make_loan,
    read_records,
    make_outcome,
    make_submission,
    write_tables,
)
from tests.comparing import expected_pandas_df, expected_table, pairwise_auc, to_pandas
from tests.newton import ExactLogistic
from tests.stopping import crash_before_commit


def load_features_with_dates(data_dir):
    dates = expected_pandas_df("valid_loans", data_dir)[
        ["application_id", "applied_at"]
    ]
    return expected_pandas_df("feature_table_build", data_dir).merge(dates)


def expected_auc(train, test):
    log_odds = ExactLogistic(train).log_odds(test)
    return pytest.approx(pairwise_auc(log_odds, test.is_default), abs=1e-3)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_coefficients_minimize_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = ExactLogistic(expected_pandas_df("feature_table_build", data_dir))
    fitted = to_pandas(jobs.logistic_coefficients(spark, data_dir))
    assert list(fitted.feature) == [*FEATURE_NAMES, "intercept"]
    np.testing.assert_allclose(fitted.center, [*exact.center, np.nan])
    np.testing.assert_allclose(fitted.spread, [*exact.spread, np.nan])
    min_objective = exact.objective(exact.coefficients)
    assert exact.objective(fitted.coefficient.to_numpy()) == pytest.approx(
        min_objective, rel=1e-6
    )


def test_scores_use_model_fitted_on_train_split_only(spark, medium_dir):
    features = expected_pandas_df("feature_table_build", medium_dir)
    scored = features.merge(
        to_pandas(jobs.logistic_scores(spark, medium_dir)), validate="1:1"
    )
    exact = ExactLogistic(scored[scored.split == "train"])
    assert len(scored) == len(features)
    np.testing.assert_allclose(
        scored.y_prob, 1 / (1 + np.exp(-exact.log_odds(scored))), atol=0.005
    )


def test_out_of_time_validation_trains_on_prior_years(spark, medium_dir):
    loans = load_features_with_dates(medium_dir).dropna()
    years = loans.applied_at.dt.tz_convert("UTC").dt.year
    result = sorted(jobs.out_of_time_validation(spark, medium_dir).collect())
    assert [row.test_year for row in result] == sorted(set(years))[1:]
    for row in result:
        train = loans[years < row.test_year]
        test = loans[years == row.test_year]
        assert row[1:4] == (len(train), len(test), test.is_default.sum())
        assert row[4:] == (expected_auc(train, train), expected_auc(train, test))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_retraining_is_evaluated_on_latest_relabelled_loans(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    labels = expected_table("outcome_label_merge", data_dir).to_pylist()
    labels_by_id = {row["application_id"]: row["is_default"] for row in labels}
    relabelled_loans = [
        row | {"is_default": labels_by_id[row["application_id"]]}
        for row in read_records(data_dir, "loans")
    ]
    loans = load_features_with_dates(write_tables(tmp_path, loans=relabelled_loans))
    loans = loans.sort_values(["applied_at", "application_id"], na_position="first")
    train = loans[: len(loans) * 4 // 5]
    test = loans[len(loans) * 4 // 5 :]
    log_odds = sum(
        term.weight * (test.get(term.feature, 0) - term.center) / (term.spread or 1)
        for term in load_current_scorecard(spark, data_dir).terms
    )

    current, retrained = sorted(jobs.retrain_and_promote(spark, data_dir).collect())
    assert (
        current[1:4] == retrained[1:4] == (len(train), len(test), test.is_default.sum())
    )
    assert current.test_auc == pytest.approx(pairwise_auc(log_odds, test.is_default))
    assert retrained.test_auc == expected_auc(train, test)
    assert (
        retrained.is_chosen
        == (retrained.test_auc > current.test_auc)
        != current.is_chosen
    )


def test_better_scorecard_is_promoted_atomically_and_only_once(spark, tmp_path):
    scores = random.Random(8).choices(range(400, 800), k=200)
    data_dir = write_tables(
        tmp_path / "data",
        loans=[
            make_loan(n, credit_score=score, applied_at=BASE_TIMESTAMP + timedelta(n))
            for n, score in enumerate(scores)
        ],
        loan_outcomes=[
            make_outcome(n, n) for n, score in enumerate(scores) if score < 500
        ],
        applications=[make_submission(1, credit_score=410)],
        scorecard_terms=[CREDIT_TERM | {"weight": 1.0}],
    )

    def get_decision():
        return jobs.applicant_batch_scoring(spark, data_dir, tmp_path).first().decision

    def run_promotion():
        return (
            jobs.retrain_and_promote(spark, data_dir, tmp_path)
            .where("is_chosen")
            .first()[0]
        )

    with crash_before_commit("promoted_scorecards"):
        run_promotion()
    assert get_decision() == "APPROVE"
    assert (run_promotion(), get_decision(), run_promotion()) == (
        "retrained",
        "REJECT",
        "current",
    )
    original, promoted = load_all_scorecards(spark, data_dir, tmp_path)
    assert original == load_current_scorecard(spark, data_dir)
    assert tuple(term.feature for term in promoted.terms) == FEATURE_NAMES
    challenger_path = (
        Workspace(spark, tmp_path).folder("retrained_scorecard").current().path
    )
    assert (
        load_scorecards(spark, challenger_path)[0].scorecard_id
        == promoted.scorecard_id + 1
    )
