"""Test the random forest for large datasets against brute-force results on synthetic loans."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from loanscope import jobs
from loanscope.models import fitting, forest
from loanscope.models.binned import BINS
from loanscope.models.fitting import TrainingSet, fit_model
from loanscope.models.histograms import PackedBins, build_histogram_layout
from loanscope.operators.sampling import count_classes
from loanscope.settings import Forest, Settings
from loanscope.sources.tables import valid_loans
from tests.comparing import assert_same_rows, pairwise_auc, to_pandas

SMALL_SETTINGS = Settings(forest=Forest(trees=12, depth=5))


def weighted_gini(weights, labels):
    """Return half the Gini impurity multiplied by the total weight."""
    return weights @ labels * (weights @ (1 - labels)) / (weights.sum() or 1)


def test_splits_minimise_gini_impurity_on_bootstrap_sample(spark):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, BINS, (9, 300), np.uint8)
    labels = (bins[0] * rng.random(300) > 12).astype(np.int8)
    hashes = rng.integers(0, 2**64, 300, np.uint64)
    blocks = [(hashes[n::3], labels[n::3], bins[:, n::3].copy()) for n in range(3)]
    spec = Forest(trees=3, depth=5)
    class_weights = np.array([0.7, 1.9])
    trees = forest.grow_trees(
        spec, spark.sparkContext.parallelize(blocks, 2), 9, class_weights
    )
    for tree_no, tree in enumerate(trees):
        weights_by_node = [
            forest.bootstrap_counts(hashes, spec.seed, tree_no) * class_weights[labels]
        ]
        partial_trees = (
            tree[tree["depth"] <= depth] for depth in np.unique(tree["depth"])
        )
        candidates = np.vstack(
            [
                forest.sample_candidate_features(t, 9, spec.seed, tree_no)
                for t in partial_trees
            ]
        )
        for node_id, node in enumerate(tree):
            weights = weights_by_node[node_id]
            assert node["total"] / node["weight"] == pytest.approx(
                weights @ labels / weights.sum()
            )
            left_splits = (
                weights * (bins[f] <= b)
                for f in candidates[node_id]
                for b in range(BINS)
            )
            min_gini = min(
                weighted_gini(left, labels) + weighted_gini(weights - left, labels)
                for left in left_splits
            )
            left = weights * (bins[node["feature"]] <= node["last_bin"])
            if node["depth"] < spec.depth:
                assert weighted_gini(left, labels) + weighted_gini(
                    weights - left, labels
                ) == pytest.approx(min_gini)
                assert node["gain"] * weights.sum() == pytest.approx(
                    weighted_gini(weights, labels) - min_gini
                )
            if node["left"] != node_id:
                weights_by_node += [left, weights - left]
        assert len(weights_by_node) == len(tree) > 7


def test_bootstrap_counts_are_poisson_and_uncorrelated():
    hashes = np.random.default_rng(2).integers(0, 2**64, 200_000, np.uint64)
    draws = np.array(
        [forest.bootstrap_counts(hashes, 42, tree_no) for tree_no in range(20)]
    )
    np.testing.assert_allclose(draws.mean(axis=1), 1, atol=0.01)
    np.testing.assert_allclose((draws == 0).mean(axis=1), np.exp(-1), atol=0.01)
    np.testing.assert_allclose(np.cov(draws), np.eye(20), atol=0.02)


def test_large_forest_is_class_balanced_and_independent_of_parallelism(
    spark, risky_dir, as_large_book, monkeypatch
):
    scores = jobs.forest_scores(spark, risky_dir, SMALL_SETTINGS)
    train, test = (
        to_pandas(scores.where(f"split = '{split}'")) for split in ("train", "test")
    )
    assert len(train) + len(test) == 3000
    assert 0.35 < train.groupby("is_default").y_prob.mean().mean() < 0.65
    assert pairwise_auc(test.y_prob, test.is_default) > 0.7
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert_same_rows(
        jobs.forest_scores(spark, risky_dir, SMALL_SETTINGS).collect(), scores.collect()
    )


def test_batch_scores_match_spark_ml_row_scores(spark, risky_dir, as_large_book):
    loans = valid_loans(spark, risky_dir)
    model = fit_model(SMALL_SETTINGS.forest, TrainingSet(loans, count_classes(loans)))
    expected = to_pandas(replace(model, trees=None).score(loans, []))
    np.testing.assert_allclose(
        to_pandas(model.score(loans, [])), expected, rtol=0, atol=1e-14
    )


def test_bitwise_traversal_matches_naive_traversal(spark, monkeypatch):
    monkeypatch.setattr(forest, "_NODES_AT_ONCE", 8)
    rng = np.random.default_rng(3)
    bins = rng.integers(0, BINS, (4, 501), np.uint8)
    labels = rng.integers(0, 2, 501, np.int8)
    blocks = spark.sparkContext.parallelize(
        [(rng.bit_generator.random_raw(501), labels, bins)], 1
    )
    for tree in forest.grow_trees(Forest(trees=3, depth=10), blocks, 4, [1, 1]):
        rows, node = np.arange(501), np.zeros(501, int)
        for _ in range(10):
            node = tree["left"][node] + (
                bins[tree["feature"][node], rows] > tree["last_bin"][node]
            )
        assert (
            tree["depth"][node].min()
            < forest._BITWISE_LEVELS
            < tree["depth"][node].max()
        )
        np.testing.assert_array_equal(
            forest._assign_nodes(tree, bins, forest._build_split_bitmaps(bins), rows),
            node,
        )


@pytest.mark.parametrize(
    "sizes", [[1], [2, 32, 1, 5, 3, 17, 2, 2, 31, 8], [32] * 18 + [2] * 70]
)
def test_packed_bins_match_per_feature_histograms(sizes):
    rng = np.random.default_rng(4)
    layout = build_histogram_layout(np.array(sizes))
    bins = np.array([rng.integers(0, size, 900) for size in sizes], np.uint8)
    histogram_ids, rows, counts = (rng.integers(0, high, 500) for high in (3, 900, 6))
    histograms = np.zeros((3, sum(sizes) + 1), np.int32)
    PackedBins(layout, bins).add(histograms, histogram_ids, rows, counts)
    for feature_bins, cells in zip(bins, layout.cells, strict=True):
        expected = np.bincount(
            histogram_ids * BINS + feature_bins[rows], counts, 3 * BINS
        )
        np.testing.assert_array_equal(histograms[:, cells].ravel(), expected)


def test_each_level_aggregates_at_most_half_the_sample_and_preserves_weights(spark):
    rng = np.random.default_rng(5)
    class_weights = np.array([0.6, 3.0])
    bins = rng.integers(0, BINS, (4, 901), np.uint8)
    labels = rng.integers(0, 2, 901, np.int8)
    block = (rng.bit_generator.random_raw(901), labels, bins)
    spec = Forest(trees=1, depth=10)
    (tree,) = forest.grow_trees(
        spec, spark.sparkContext.parallelize([block], 2), 4, class_weights
    )
    bitmaps = forest._build_split_bitmaps(bins)
    draws = forest.bootstrap_counts(block[0], spec.seed, 0)
    for depth in range(1, spec.depth + 1):
        partial_tree = forest._truncate_tree(tree, depth)
        histogram_nodes = forest._select_histogram_nodes(partial_tree, class_weights)
        *_, counts = forest._sampled_rows_in_nodes(
            histogram_nodes, partial_tree, block, bitmaps, draws
        )
        assert 0 < counts.sum() <= draws.sum() / 2
        nodes = forest._assign_nodes(partial_tree, bins, bitmaps, np.arange(901))
        level_mask = partial_tree["depth"] == depth
        weights = np.bincount(nodes, draws * class_weights[labels], len(partial_tree))
        assert level_mask.any()
        np.testing.assert_allclose(
            partial_tree["weight"][level_mask], weights[level_mask]
        )


def test_large_forest_does_not_require_sorted_training_data(
    spark, risky_dir, as_large_book, monkeypatch
):
    loans = valid_loans(spark, risky_dir)
    spec = Forest(trees=3, depth=2)
    training_set = TrainingSet(loans, count_classes(loans))
    sorted_input_model = fit_model(
        spec, training_set._replace(vectors=fitting.lay_out(training_set))
    )
    monkeypatch.delattr(fitting, "lay_out")
    np.testing.assert_equal(
        fit_model(spec, training_set).trees, sorted_input_model.trees
    )
