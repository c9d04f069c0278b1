"""Test gradient boosting for large datasets against Spark ML on synthetic loans."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from loanscope.models import boosting
from loanscope.models.binned import BINS
from loanscope.models.fitting import TrainingSet, fit_model
from loanscope.models.selection import run_trials
from loanscope.operators.sampling import count_classes, assign_stratified_folds
from loanscope.settings import Boosting, SamplingSettings, Settings
from loanscope.sources.tables import valid_loans
from tests.comparing import to_pandas
from tests.scaling_down import as_if_large


def test_binned_boosting_probabilities_match_spark_ml(spark, risky_dir, monkeypatch):
    monkeypatch.setattr(boosting, "_STAGES_PER_CHECKPOINT", 5)
    loans = valid_loans(spark, risky_dir)
    spec = Boosting(stages=12)
    training_set = TrainingSet(loans, count_classes(loans))
    expected = to_pandas(fit_model(spec, training_set).score(loans, [])).y_prob
    with as_if_large(spark):
        binned_model = fit_model(spec, training_set)
    for model in (binned_model, replace(binned_model, trees=None)):
        scores = to_pandas(model.score(loans, [])).y_prob
        np.testing.assert_allclose(scores, expected, rtol=0, atol=1e-8)


def test_deep_tree_splits_minimise_squared_error(spark):
    rng = np.random.default_rng(4)
    bin_counts = [BINS, 20, 2, 1, 5, BINS, 2]
    bins = np.array([rng.integers(0, count, 6000, np.uint8) for count in bin_counts])
    labels = (bins[[0, 1, 5]].sum(axis=0) > 84 * rng.random(6000)).astype(np.int8)
    bit_fields = boosting._assign_bit_fields(
        [np.arange(count - 1) for count in bin_counts]
    )
    blocks = [
        boosting._pack_block(bit_fields, (None, labels[n::3], bins[:, n::3]))
        for n in range(3)
    ]
    tree = boosting._next_tree(
        spark.sparkContext.parallelize(blocks, 4), bit_fields, [], 8, 6000
    )
    residuals = 4.0 * labels - 2
    rows_by_node = [np.arange(6000)]

    def split_rows(rows, feature, last_bin):
        return (
            rows[bins[feature, rows] <= last_bin],
            rows[bins[feature, rows] > last_bin],
        )

    def squared_error(children):
        return sum(len(rows) * residuals[rows].var() for rows in children if len(rows))

    for node_id, node in enumerate(tree):
        node_rows = rows_by_node[node_id]
        assert node["total"] / node["weight"] == pytest.approx(
            residuals[node_rows].mean()
        )
        chosen_split = split_rows(node_rows, node["feature"], node["last_bin"])
        if node["depth"] < 8:
            splits = (
                split_rows(node_rows, f, b)
                for f, n in enumerate(bin_counts)
                for b in range(n)
            )
            assert squared_error(chosen_split) == pytest.approx(
                min(map(squared_error, splits))
            )
        if node["left"] != node_id:
            rows_by_node += chosen_split
    assert len(rows_by_node) == len(tree) > 256


def test_concurrent_folds_share_passes_and_match_sequential_fits(
    spark, risky_dir, as_large_book
):
    fold_assignment = assign_stratified_folds(
        valid_loans(spark, risky_dir), SamplingSettings(folds=3)
    )
    spec, scores = Boosting(stages=6, depth=2), []
    for concurrency, expected_passes in ((3, 6), (1, 18)):
        with patch.object(
            boosting, "_next_tree", wraps=boosting._next_tree
        ) as next_tree_spy:
            _, scored_df = run_trials(
                fold_assignment,
                [spec],
                [0, 1, 2],
                Settings(concurrent_fits=concurrency),
            )
        assert next_tree_spy.call_count == expected_passes
        scores.append(sorted(scored_df.collect()))
    assert scores[0] == scores[1] and len(scores[0]) == fold_assignment.train.rows


@pytest.mark.parametrize("sign", [-1, 1])
def test_extreme_residuals_in_one_histogram_cell_sum_exactly(sign):
    num_loans = 100_000
    histograms = np.zeros((2, 1, 2), np.int64)
    signs = np.full(num_loans, sign, np.int8)
    boosting._accumulate_histograms(
        histograms,
        (np.ones((1, num_loans), np.uint16), signs, -50.0 * signs, 0),
        2.0**-28,
    )
    assert histograms[:, 0].tolist() == [[0, num_loans], [0, sign * num_loans * 2**30]]
