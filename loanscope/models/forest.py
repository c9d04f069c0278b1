"""A balanced random forest for large books, with all trees grown together in one job per level.

How often a loan is in a tree's bootstrap sample follows from its hash, and its node from its bins.
So nothing is kept per loan and tree, which is what makes Spark ML's forest outgrow the memory.
Only the smaller child of a split is counted, since the other one has the rest of its parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from math import ceil, exp, factorial, sqrt
from operator import itemgetter

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from loanscope.models.binned import (
    BINS,
    CACHE_STORAGE_LEVEL,
    Block,
    compute_bin_edges,
    build_binned_blocks,
    build_hashed_examples,
    create_leaves,
    split_last_level,
)
from loanscope.models.ensembles import Ensemble, build_forest_model
from loanscope.models.flat_trees import take_unchecked
from loanscope.models.histograms import (
    HistogramLayout,
    PackedBins,
    build_histogram_layout,
)
from loanscope.operators.sampling import ClassSizes
from loanscope.runtime import register_pickle_by_value
from loanscope.settings import Forest

register_pickle_by_value(__name__)

# A few small blocks justify the overhead of a task. Tasks merge several blocks into one so that
# the rows counted per block outnumber the histogram cells.
_BLOCK_ROWS = 30_000
_BLOCKS_PER_READ = 10

_DRAW_BITS = 16

# Up to this depth, evaluating every split on bitmaps (8 loans per byte) beats row-wise traversal.
_BITWISE_LEVELS = 7

# Maximum nodes whose histograms a task holds at once, unless a single tree has more.
_NODES_AT_ONCE = 1 << 15

# Each loan's path (one bit set per right branch), the end node of each path, and a bitmap of the
# loans that follow each path.
Traversal = tuple[np.ndarray, np.ndarray, np.ndarray]

# A tree and the histograms of its most recently split nodes, if any.
GrowthState = tuple[np.ndarray, np.ndarray | None]


def _build_poisson_table() -> np.ndarray:
    """Build an inverse CDF lookup table from uniform integers to Poisson(1) counts."""
    cdf = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
    return np.searchsorted(
        cdf * 2**_DRAW_BITS, np.arange(2**_DRAW_BITS) + 0.5
    ).astype(np.uint8)


_POISSON_TABLE = _build_poisson_table()


def bootstrap_counts(hashes: np.ndarray, seed: int, tree_id: int) -> np.ndarray:
    """Return how many times each loan appears in the tree's bootstrap sample."""
    multiplier = (
        np.random.SeedSequence([seed % 2**64, tree_id]).generate_state(1, np.uint64) | 1
    )
    return take_unchecked(
        _POISSON_TABLE, ((hashes * multiplier) >> (64 - _DRAW_BITS)).view(np.int64)
    )


def sample_candidate_features(
    tree: np.ndarray, num_features: int, seed: int, tree_id: int
) -> np.ndarray:
    """Sample the candidate split features for each node in the tree's deepest level."""
    rng = np.random.default_rng([seed % 2**64, tree_id, len(tree)])
    num_nodes = np.count_nonzero(tree["depth"] == tree["depth"][-1])
    return rng.random((num_nodes, num_features)).argsort(axis=1)[
        :, : ceil(sqrt(num_features))
    ]


def _build_split_bitmaps(bins: np.ndarray) -> np.ndarray:
    """Build bitmaps of the loans that go right, indexed by a split's last bin and feature."""
    return np.array(
        [np.packbits(bins > last_bin, axis=1) for last_bin in range(BINS + 1)]
    )


def _traverse_top_levels(
    tree: np.ndarray, split_bitmaps: np.ndarray, loans: int
) -> Traversal:
    """Route all loans in a block through the top levels of a tree using bitmap operations."""
    feature = tree["feature"]
    last_bin = tree["last_bin"]
    left = tree["left"]
    num_levels = min(int(tree["depth"][-1]), _BITWISE_LEVELS)
    paths = np.zeros(loans, np.uint8)
    end_nodes = np.zeros(1, np.int64)
    path_bitmaps = np.empty((1 << num_levels, split_bitmaps.shape[2]), np.uint8)
    path_bitmaps[0] = 0xFF
    for _ in range(num_levels):
        goes_left = path_bitmaps[: len(end_nodes)]
        goes_right = path_bitmaps[len(end_nodes) : 2 * len(end_nodes)]
        goes_left ^= np.bitwise_and(
            goes_left,
            split_bitmaps[last_bin[end_nodes], feature[end_nodes]],
            out=goes_right,
        )
        paths += np.unpackbits(np.bitwise_or.reduce(goes_right), count=loans) * len(
            end_nodes
        )
        end_nodes = np.concatenate(
            [left[end_nodes], left[end_nodes] + (left[end_nodes] != end_nodes)]
        )
    return paths, end_nodes, path_bitmaps


def _assign_nodes(
    tree: np.ndarray,
    bins: np.ndarray,
    split_bitmaps: np.ndarray,
    rows: np.ndarray,
    traversal: Traversal | None = None,
) -> np.ndarray:
    """Return the leaf node for each of a block's ``rows``, resuming from ``traversal`` if given."""
    feature = tree["feature"]
    last_bin = tree["last_bin"]
    left = tree["left"]
    loans = bins.shape[1]
    paths, end_nodes, _ = traversal or _traverse_top_levels(tree, split_bitmaps, loans)
    node = take_unchecked(end_nodes, take_unchecked(paths, rows))
    for _ in range(tree["depth"][-1] - _BITWISE_LEVELS):
        node = left[node] + (
            take_unchecked(bins.ravel(), feature[node] * loans + rows) > last_bin[node]
        )
    return node


def _select_histogram_nodes(
    tree: np.ndarray, class_weights: Sequence[float]
) -> np.ndarray:
    """Return the child with fewer samples from each last-level split, or the root of a new tree."""
    deepest_nodes = np.flatnonzero(tree["depth"] == tree["depth"][-1])
    if len(tree) == 1:
        return deepest_nodes
    weight = tree["weight"][deepest_nodes]
    default_weight = tree["total"][deepest_nodes]
    sample_counts = (weight - default_weight) / class_weights[
        0
    ] + default_weight / class_weights[1]
    return deepest_nodes[::2] + (sample_counts[1::2] < sample_counts[::2])


def _sampled_rows_in_nodes(
    nodes: np.ndarray,
    tree: np.ndarray,
    block: Block,
    split_bitmaps: np.ndarray,
    sample_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (node, class) histogram id, row index and count of each sampled loan in ``nodes``."""
    _, labels, bins = block
    node_offsets = np.full(len(tree), -1)
    node_offsets[nodes] = 2 * np.arange(len(nodes))
    traversal = _, end_nodes, path_bitmaps = _traverse_top_levels(
        tree, split_bitmaps, len(labels)
    )
    candidates = np.bitwise_or.reduce(
        path_bitmaps[
            (node_offsets[end_nodes] >= 0) | (tree["left"][end_nodes] != end_nodes)
        ]
    )
    rows = np.flatnonzero(
        np.unpackbits(candidates, count=len(labels)).view(bool) & (sample_counts > 0)
    )
    offsets = take_unchecked(
        node_offsets, _assign_nodes(tree, bins, split_bitmaps, rows, traversal)
    )
    if offsets.min(initial=0) < 0:
        rows = rows[offsets >= 0]
        offsets = offsets[offsets >= 0]
    return (
        offsets + take_unchecked(labels, rows),
        rows,
        take_unchecked(sample_counts, rows),
    )


def _compute_level_histograms(
    blocks: RDD[Block],
    trees: dict[int, np.ndarray],
    layout: HistogramLayout,
    class_weights: Sequence[float],
    seed: int,
) -> RDD[tuple[int, np.ndarray]]:
    """Compute the selected nodes' histograms per partition and tree, indexed by node, class and cell."""
    trees_per_batch = max(
        1, _NODES_AT_ONCE >> max(int(tree["depth"][-1]) for tree in trees.values())
    )
    num_cells = layout.sizes.sum() + 1

    def aggregate_partition(
        partition: Iterable[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        partition_blocks = list(partition)
        for tree_ids in batched(trees, trees_per_batch):
            nodes = {
                tree_id: _select_histogram_nodes(trees[tree_id], class_weights)
                for tree_id in tree_ids
            }
            histograms = {
                tree_id: np.zeros((2 * len(nodes[tree_id]), num_cells), np.int32)
                for tree_id in tree_ids
            }
            for block in partition_blocks:
                split_bitmaps = _build_split_bitmaps(block[2])
                packed_bins = PackedBins(layout, block[2])
                for tree_id in tree_ids:
                    sample_counts = bootstrap_counts(block[0], seed, tree_id)
                    sampled = _sampled_rows_in_nodes(
                        nodes[tree_id],
                        trees[tree_id],
                        block,
                        split_bitmaps,
                        sample_counts,
                    )
                    packed_bins.add(histograms[tree_id], *sampled)
            for tree_id, counts in histograms.items():
                yield tree_id, counts.astype(np.min_scalar_type(counts.max())).reshape(
                    -1, 2, num_cells
                )

    return blocks.mapPartitions(aggregate_partition)


def _split_level(
    layout: HistogramLayout,
    class_weights: Sequence[float],
    seed: int,
    joined: Iterable[tuple[int, tuple[GrowthState, np.ndarray]]],
) -> Iterator[tuple[int, GrowthState]]:
    """Split each tree's deepest nodes, deriving sibling histograms by subtraction from the parent."""
    for tree_id, ((tree, parent_histograms), child_histograms) in joined:
        features = sample_candidate_features(tree, len(layout.sizes), seed, tree_id)
        level_start = len(tree) - len(features)
        selected_nodes = _select_histogram_nodes(tree, class_weights) - level_start
        histograms = np.empty((len(features), *child_histograms.shape[1:]), np.int64)
        histograms[selected_nodes] = child_histograms
        if parent_histograms is not None:
            histograms[selected_nodes ^ 1] = (
                parent_histograms - histograms[selected_nodes]
            )
        candidate_cells = (
            np.arange(len(features))[:, None, None],
            layout.cells[features],
        )
        repaid, defaulted = (
            histograms[:, label][candidate_cells] * class_weights[label]
            for label in (0, 1)
        )
        grown_tree = split_last_level(tree, features, repaid + defaulted, defaulted)
        split_histograms = histograms[
            grown_tree["left"][level_start : len(tree)] >= len(tree)
        ]
        yield tree_id, (
            grown_tree,
            split_histograms.astype(
                np.min_scalar_type(split_histograms.max(initial=0))
            ),
        )


def grow_trees(
    spec: Forest, blocks: RDD[Block], num_features: int, class_weights: Sequence[float]
) -> list[np.ndarray]:
    """Grow a forest's trees level by level using Gini impurity.

    Histograms are partitioned by tree id and stay cached on the executors for the next level.
    """
    trees = {tree_id: create_leaves() for tree_id in range(spec.trees)}
    num_partitions = min(spec.trees, blocks.getNumPartitions())
    cached_rdds = [blocks.persist(CACHE_STORAGE_LEVEL)]
    states = blocks.context.parallelize(
        [(tree_id, (tree, None)) for tree_id, tree in trees.items()], 1
    )
    try:
        max_bins = blocks.map(lambda block: block[2].max(axis=1, initial=0))
        layout = build_histogram_layout(
            max_bins.fold(np.zeros(num_features, np.int64), np.maximum) + 1
        )
        split_level = partial(_split_level, layout, class_weights, spec.seed)
        for depth in range(spec.depth):
            if active_trees := {
                tree_id: tree
                for tree_id, tree in trees.items()
                if tree["depth"][-1] == depth
            }:
                partial_histograms = _compute_level_histograms(
                    blocks, active_trees, layout, class_weights, spec.seed
                )
                histograms = partial_histograms.reduceByKey(
                    partial(np.add, dtype=np.int64), num_partitions
                )
                joined = states.partitionBy(num_partitions).join(
                    histograms, num_partitions
                )
                states = joined.mapPartitions(split_level, preservesPartitioning=True)
                cached_rdds.append(states.persist(CACHE_STORAGE_LEVEL))
                trees |= states.mapValues(itemgetter(0)).collectAsMap()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return list(trees.values())


def _truncate_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    truncated = tree[tree["depth"] <= depth]
    leaves = np.flatnonzero(truncated["depth"] == depth)
    truncated["left"][leaves], truncated["last_bin"][leaves] = leaves, BINS
    return truncated


def fit_forests(
    specs: Sequence[Forest], vectors: DataFrame, class_sizes: ClassSizes
) -> list[Ensemble]:
    """Fit forests that differ only in maximum depth on all of ``vectors``.

    Splits do not depend on deeper levels, so the deepest forest is grown once and then truncated.
    """
    deepest_spec = max(specs, key=lambda spec: spec.depth)
    class_weights = [class_sizes.rows / (2 * max(size, 1)) for size in class_sizes]
    spark = vectors.sparkSession
    examples = build_hashed_examples(vectors, deepest_spec.seed)
    bin_edges = compute_bin_edges(examples, class_sizes.rows, class_weights)
    blocks = build_binned_blocks(
        examples, bin_edges, class_sizes.rows, _BLOCK_ROWS, _BLOCKS_PER_READ
    )
    trees = grow_trees(deepest_spec, blocks, len(bin_edges), class_weights)
    return [
        build_forest_model(
            spark, spec, [_truncate_tree(tree, spec.depth) for tree in trees], bin_edges
        )
        for spec in specs
    ]
