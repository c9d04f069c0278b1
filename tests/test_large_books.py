"""Test the large-dataset code paths of the training jobs on synthetic loans."""

import numpy as np
import pytest

from loanscope import jobs
from loanscope.models.fitting import (
    TrainingSet,
    group_model_families,
    fit_family,
    fit_model,
)
from loanscope.operators.sampling import count_classes
from loanscope.settings import Boosting, Forest, Logistic, SamplingSettings, Settings
from loanscope.sources.tables import valid_loans
from loanscope.sources.workspace import Workspace
from tests.comparing import to_pandas
from tests.scaling_down import as_if_large

SMALL_SETTINGS = Settings(
    forest=Forest(trees=20, depth=4),
    boosting=Boosting(stages=3, depth=3),
    sampling=SamplingSettings(folds=2),
    decide_by="intended_profit",
)


def test_boosting_stage_losses_match_spark_ml(spark, risky_dir):
    expected = to_pandas(jobs.boosting_stage_curve(spark, risky_dir, SMALL_SETTINGS))
    with as_if_large(spark):
        curve = to_pandas(jobs.boosting_stage_curve(spark, risky_dir, SMALL_SETTINGS))
    np.testing.assert_allclose(
        curve.astype(float), expected.astype(float), rtol=0, atol=1e-8
    )


def test_only_non_constant_features_have_importance(spark, risky_dir, as_large_book):
    ranked = to_pandas(
        jobs.forest_importances(spark, risky_dir, SMALL_SETTINGS)
    ).set_index("feature")
    assert ranked.importance.is_monotonic_decreasing
    assert 15 / 33 <= ranked.importance.sum() <= 1 + 1e-12
    assert ranked.importance[["dti_ratio", "credit_score"]].min() > 0.05
    assert ranked.importance.get("age", 0) == 0


def test_rejection_reasons_identify_true_risk_factors(
    spark, risky_dir, tmp_path, as_large_book
):
    reasons = jobs.tree_rejection_reasons(spark, risky_dir, tmp_path, SMALL_SETTINGS)
    top_reasons = to_pandas(reasons.where("reason_no = 1"))
    decisions = to_pandas(Workspace(spark, tmp_path).read_table("explained_decisions"))
    rejected = decisions[decisions.decision == "REJECT"]
    assert sorted(top_reasons.submission_id) == sorted(rejected.submission_id)
    assert top_reasons.feature.str.contains("dti|credit").mean() > 0.9


@pytest.mark.parametrize(
    ("specs", "tolerance"),
    [
        ([Forest(trees=5, depth=2), Forest(trees=5, depth=4)], 1e-12),
        ([Logistic(c=0.005, tolerance=1e-11), Logistic(c=5, tolerance=1e-11)], 1e-4),
    ],
    ids=["depths", "penalties"],
)
def test_model_family_scores_match_individual_fits(
    spark, risky_dir, as_large_book, specs, tolerance
):
    other_seed_spec = Forest(trees=5, seed=1)
    assert group_model_families([*specs, other_seed_spec], 3000) == [
        dict(enumerate(specs)),
        {2: other_seed_spec},
    ]
    loans = valid_loans(spark, risky_dir)
    training_set = TrainingSet(loans, count_classes(loans))
    for spec, model in zip(specs, fit_family(specs, training_set), strict=True):
        expected = to_pandas(fit_model(spec, training_set).score(loans, []))
        np.testing.assert_allclose(
            to_pandas(model.score(loans, [])), expected, rtol=0, atol=tolerance
        )
