"""Test the threshold sweep and ranking metrics against known results."""

import numpy as np
import pytest
from loanscope.operators.ranking import (
    compute_ranking_metrics,
    roc_auc,
    count_labels_by_score,
    build_score_curve,
)
from loanscope.runtime import create_small_df
from loanscope.settings import DecisionPolicy
from loanscope.sources.tables import usable_scores
from tests.builders import make_df, score

# Maps each score to its (default, non-default) counts for a weak model on 1,000 loans.
WEAK_MODEL_COUNTS = {
    0.05: (37, 922),
    0.12: (1, 22),
    0.17: (0, 6),
    0.22: (0, 2),
    0.27: (0, 4),
    0.32: (1, 1),
    0.42: (0, 1),
    0.47: (0, 1),
    0.52: (0, 1),
    0.62: (0, 1),
}

# Expected report rows: threshold, precision, recall, F1, approval rate and simulated profit.
WEAK_MODEL_REPORT = [
    (0.10, 0.049, 0.051, 0.050, 0.959, 476500),
    (0.15, 0.056, 0.026, 0.035, 0.982, 478500),
    (0.20, 0.083, 0.026, 0.039, 0.988, 478500),
    (0.25, 0.100, 0.026, 0.041, 0.990, 478500),
    (0.30, 0.167, 0.026, 0.044, 0.994, 478500),
    (0.35, 0, 0, 0, 0.996, 480500),
    (0.40, 0, 0, 0, 0.996, 480500),
    (0.45, 0, 0, 0, 0.997, 480500),
    (0.50, 0, 0, 0, 0.998, 480500),
    (0.55, 0, 0, 0, 0.999, 480500),
    (0.60, 0, 0, 0, 0.999, 480500),
    (0.65, 0, 0, 0, 1, 480500),
    (0.70, 0, 0, 0, 1, 480500),
    (0.75, 0, 0, 0, 1, 480500),
    (0.80, 0, 0, 0, 1, 480500),
    (0.85, 0, 0, 0, 1, 480500),
]


def make_scores_df(spark, counts):
    outcomes = [
        (p, label)
        for p, (defaults, non_defaults) in counts.items()
        for label in [1] * defaults + [0] * non_defaults
    ]
    scores = [score(n, *outcome) for n, outcome in enumerate(outcomes)]
    return make_df(spark, "holdout_scores", scores)


def test_cutoffs_match_numpy_arange():
    assert DecisionPolicy().cutoffs == tuple(np.arange(0.10, 0.90, 0.05))


def test_average_precision_is_not_interpolated(spark):
    scores = make_scores_df(spark, {0.9: (1, 0), 0.8: (1, 1), 0.3: (0, 1), 0.2: (1, 0)})
    metrics = compute_ranking_metrics(
        build_score_curve(count_labels_by_score(scores))
    ).first()
    assert metrics.auc == pytest.approx(7 / 12)
    assert metrics.average_precision == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)


def test_negated_scores_give_complementary_auc(spark, small_dir):
    scores = usable_scores(spark, small_dir)
    original_aucs, negated_aucs = (
        dict(
            roc_auc(count_labels_by_score(scores, score=score_expr))
            .select("model_name", "auc")
            .collect()
        )
        for score_expr in ("y_prob", "-y_prob")
    )
    assert original_aucs == pytest.approx(
        {name: 1 - auc for name, auc in negated_aucs.items()}
    )


def test_auc_does_not_overflow_on_large_counts(spark):
    rows = [("m", 0.9, 10**12, 3 * 10**12), ("m", 0.1, 3 * 10**12, 10**12)]
    schema = "model_name string, score double, non_defaults bigint, defaults bigint"
    counts = create_small_df(spark, rows, schema)
    assert roc_auc(counts).first().auc == pytest.approx(0.75)
    assert compute_ranking_metrics(
        build_score_curve(counts)
    ).first().auc == pytest.approx(0.75)
