"""Test batched loan decisions against Spark ML on synthetic loans."""

import pytest

from loanscope.models.fitting import TrainingSet, fit_model
from loanscope.models.registry import Champion
from loanscope.models.serving import decide_in_batches
from loanscope.operators.sampling import count_classes
from loanscope.settings import Boosting, Forest
from loanscope.sources.tables import valid_loans, valid_submissions


@pytest.mark.parametrize(
    "spec", [Forest(trees=7, depth=3), Boosting(stages=2, depth=2)], ids=repr
)
def test_batch_decisions_match_spark_ml_at_threshold(
    spark, risky_dir, as_large_book, spec
):
    loans = valid_loans(spark, risky_dir)
    applicants = valid_submissions(spark, risky_dir)
    model = fit_model(spec, TrainingSet(loans, count_classes(loans)))
    champion = Champion(model, model.score(applicants, []).first().y_prob - 1e-14)
    perturbed_trees = model.trees._replace(output=model.trees.output - 1e-12)
    actual_df = decide_in_batches(
        champion, perturbed_trees, applicants, ["submission_id"]
    )
    expected_df = champion.decide(applicants, ["submission_id"])
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
