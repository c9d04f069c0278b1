"""Tests for the full-size tree models: holdout performance, importances and explanations."""

import numpy as np
import pytest

from loanscope import jobs
from loanscope.functions.attributes import ATTRIBUTE_TYPES
from loanscope.models.fitting import TrainingSet, build_estimator, fit_model
from loanscope.operators.sampling import count_classes
from loanscope.settings import DEFAULT_SETTINGS, Forest
from loanscope.sources.tables import valid_loans
from tests.comparing import expected_pandas_df, pairwise_auc, to_pandas


def check_scores_and_get_train_rows(spark, scores_df, data_dir):
    split = to_pandas(jobs.stratified_split(spark, data_dir))
    scored = (
        expected_pandas_df("valid_loans", data_dir)
        .merge(split)
        .merge(to_pandas(scores_df))
    )
    test = scored[scored.split == "test"]
    assert len(scored) == len(split) and scored.y_prob.between(0, 1).all()
    assert scored.groupby(list(ATTRIBUTE_TYPES)).y_prob.nunique().max() == 1
    baseline_auc = pairwise_auc(-test.credit_score, test.is_default)
    assert pairwise_auc(test.y_prob, test.is_default) > baseline_auc
    return scored[scored.split == "train"]


def test_estimators_use_default_settings(spark):
    linear, forest, boosted = (
        build_estimator(spec, 4000) for spec in DEFAULT_SETTINGS.models
    )
    assert (linear.getRegParam(), linear.getMaxIter()) == (0.0005, 1000)
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        8,
        42,
    )
    assert (boosted.getMaxIter(), boosted.getStepSize(), boosted.getMaxDepth()) == (
        200,
        0.05,
        4,
    )
    has_weight_col = [
        estimator.isSet("weightCol") for estimator in (linear, forest, boosted)
    ]
    assert has_weight_col == [True, True, False]


def test_forest_outperforms_credit_score_and_is_class_balanced(spark, medium_dir):
    train = check_scores_and_get_train_rows(
        spark, jobs.forest_scores(spark, medium_dir), medium_dir
    )
    assert 0.35 < train.groupby("is_default").y_prob.mean().mean() < 0.65


def test_boosting_outperforms_credit_score_and_matches_default_rate(spark, medium_dir):
    train = check_scores_and_get_train_rows(
        spark, jobs.boosting_scores(spark, medium_dir), medium_dir
    )
    assert train.y_prob.mean() == pytest.approx(train.is_default.mean(), abs=0.03)


def test_boosting_loss_improves_on_first_stage_and_constant_baseline(spark, medium_dir):
    curve = to_pandas(jobs.boosting_stage_curve(spark, medium_dir)).set_index("stage")
    rates = (
        to_pandas(jobs.split_balance(spark, medium_dir)).set_index("split").default_rate
    )
    baseline_loss = -rates * np.log(rates["train"]) - (1 - rates) * np.log(
        1 - rates["train"]
    )
    assert list(curve.index) == list(range(1, 201))
    assert curve.train_loss[200] < min(curve.train_loss[1], baseline_loss["train"])
    assert curve.test_loss.min() < baseline_loss["test"]


def test_forest_importances_include_strongest_univariate_feature(spark, medium_dir):
    ranked = to_pandas(jobs.forest_importances(spark, medium_dir))
    strengths = (
        expected_pandas_df("single_feature_auc", medium_dir)
        .set_index("feature")
        .strength
    )
    assert (
        list(ranked.importance_rank) == list(range(1, 16)) and ranked.feature.is_unique
    )
    assert (
        ranked.importance.is_monotonic_decreasing
        and 15 / 33 <= ranked.importance.sum() <= 1
    )
    assert strengths.idxmax() in set(ranked.feature)


def test_forest_is_independent_of_row_order(spark, small_dir):
    loans_df = valid_loans(spark, small_dir)
    original_model, repartitioned_model = (
        fit_model(Forest(trees=5), TrainingSet(df, count_classes(loans_df)))
        for df in (loans_df, loans_df.repartition(5, "age"))
    )
    assert (
        original_model.score(loans_df, []).collect()
        == repartitioned_model.score(loans_df, []).collect()
    )
