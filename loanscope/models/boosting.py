"""Gradient boosting for large datasets, producing the same trees as Spark ML's ``GBTClassifier``.

Two optimizations keep each pass cheap. Bit packing stores the bins of several features in one
word, so a single update counts them all. Histogram subtraction aggregates only the smaller of two
sibling nodes and derives the other from their parent.

Fits on multiple datasets, such as cross-validation folds, share their passes. Each stage's trees
are then stored in one array with a root per dataset, and each block starts at its dataset's root.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from math import ceil, log

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from loanscope.models.binned import (
    BINS,
    CACHE_STORAGE_LEVEL,
    Block,
    compute_bin_edges,
    build_binned_blocks,
    num_block_tasks,
    build_hashed_examples,
    create_leaves,
    split_last_level,
)
from loanscope.models.ensembles import Ensemble, build_boosted_model
from loanscope.models.flat_trees import take_unchecked
from loanscope.runtime import Result, run_concurrently, register_pickle_by_value
from loanscope.settings import Boosting

register_pickle_by_value(__name__)

_BLOCK_ROWS = 150_000
_WORD_BITS = 12

# A chunk this size fits in the CPU cache, and one int64 can hold both its row count (high bits)
# and its residual sum (low bits). Each residual's magnitude is at most 2 ** 30 fixed-point units.
_CHUNK_ROWS = 1 << 15
_RESIDUAL_BITS = 47

# How often the updated margins are re-cached and checkpointed.
_STAGES_PER_CACHE = 5
_STAGES_PER_CHECKPOINT = 50

# Approximate limit on how many tasks' histograms the driver or any one task has to merge.
_FAN_IN = 256

# The location of a feature's packed bin index: word index, bit shift and bit width.
BitField = tuple[int, int, int]

# A bit-packed block of loans: the packed bins (one row per word), labels as -1 or 1, margins
# (half the log-odds), and the index of the dataset's root node.
PackedBlock = tuple[np.ndarray, np.ndarray, np.ndarray, int]

# A tree and its weight in the margin.
Stage = tuple[np.ndarray, float]


def _assign_bit_fields(edges: Sequence[np.ndarray]) -> list[BitField]:
    """Assign each feature a bit field, using first-fit decreasing packing by bit width."""
    widths = [len(feature_edges).bit_length() for feature_edges in edges]
    used_bits, fields = [0] * len(widths), {}
    for feature, bits in sorted(enumerate(widths), key=lambda entry: -entry[1]):
        word = next(
            word for word, used in enumerate(used_bits) if used + bits <= _WORD_BITS
        )
        fields[feature] = word, used_bits[word], bits
        used_bits[word] += bits
    return [fields[feature] for feature in range(len(widths))]


def _pack_block(fields: Sequence[BitField], block: Block, root: int = 0) -> PackedBlock:
    _, labels, bins = block
    words = np.zeros((max(fields)[0] + 1, len(labels)), np.uint16)
    for (word, shift, _), feature_bins in zip(fields, bins, strict=True):
        words[word] |= feature_bins.astype(np.uint16) << shift
    return words, 2 * labels - 1, np.zeros(len(labels)), root


def _predict_leaves(
    fields: Sequence[BitField], tree: np.ndarray, words: np.ndarray, root: int
) -> np.ndarray:
    """Return each loan's leaf. For shallow trees, evaluating every split is faster than traversal."""
    splits = tree[["feature", "left", "last_bin"]].tolist()
    index_dtype = np.min_scalar_type(len(tree))

    def predict_subtree(node: int) -> np.ndarray:
        feature, left, last_bin = splits[node]
        if left == node:
            return index_dtype.type(node)
        word, shift, bits = fields[feature]
        goes_right = (words[word] & ((1 << bits) - 1 << shift)) > (last_bin << shift)
        left_leaves = predict_subtree(left)
        return left_leaves ^ goes_right.view(np.uint8) * (
            predict_subtree(left + 1) ^ left_leaves
        )

    return np.broadcast_to(predict_subtree(root), words.shape[1])


def _find_roots(tree: np.ndarray) -> np.ndarray:
    """Return the index of each node's root."""
    roots = list(range(len(tree)))
    for node, left in enumerate(tree["left"].tolist()):
        if left != node:
            roots[left] = roots[left + 1] = roots[node]
    return np.array(roots)


def _extract_subtree(tree: np.ndarray, root: int) -> np.ndarray:
    """Return ``root`` and its descendants as a standalone, reindexed tree."""
    nodes = np.flatnonzero(_find_roots(tree) == root)
    subtree = tree[nodes]
    subtree["left"] = np.searchsorted(nodes, subtree["left"])
    return subtree


def _after(
    fields: Sequence[BitField], stages: Sequence[Stage], block: PackedBlock
) -> PackedBlock:
    """Return the block with the predictions of ``stages`` added to its margins."""
    words, signs, margins, root = block
    for tree, weight in stages:
        outputs = weight * tree["total"] / tree["weight"]
        margins = margins + take_unchecked(
            outputs, _predict_leaves(fields, tree, words, root)
        )
    return words, signs, margins, root


def _to_feature_histograms(
    fields: Sequence[BitField], word_histograms: np.ndarray
) -> np.ndarray:
    """Marginalize per-word histograms into per-feature histograms, highest bit field first."""
    histograms = np.zeros((2, len(fields), BINS), np.int64)
    remaining = list(word_histograms.swapaxes(0, 1))
    for feature in sorted(range(len(fields)), key=fields.__getitem__, reverse=True):
        word, shift, bits = fields[feature]
        cells = remaining[word][:, : 1 << bits + shift].reshape(2, 1 << bits, -1)
        histograms[:, feature, : 1 << bits], remaining[word] = cells.sum(
            axis=2
        ), cells.sum(axis=1)
    return histograms


def _accumulate_histograms(
    word_histograms: np.ndarray, block: PackedBlock, unit: float
) -> None:
    """Add the block's counts to ``word_histograms[0]`` and residuals to ``word_histograms[1]``."""
    words, signs, margins, _ = block
    for start in range(0, len(signs), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        doubled_signs = 2.0 * signs[chunk]
        residuals = np.rint(
            2 / unit * doubled_signs / (1 + np.exp(doubled_signs * margins[chunk]))
        )
        increments = residuals.astype(np.int64) + (1 << _RESIDUAL_BITS)
        packed_sums = np.zeros_like(word_histograms[0])
        for cells, word_values in zip(packed_sums, words[:, chunk], strict=True):
            np.add.at(cells, word_values.astype(np.intp), increments)
        counts = (packed_sums + (1 << _RESIDUAL_BITS - 1)) >> _RESIDUAL_BITS
        word_histograms[0] += counts
        word_histograms[1] += packed_sums - (counts << _RESIDUAL_BITS)


def _freeze_gc() -> None:
    """Once per worker, exclude loaded objects from the garbage collection run after every task.

    Scanning the numpy and Arrow objects each time takes about as long as a short pass itself.
    """
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.freeze()


def _compute_histograms(
    fields: Sequence[BitField],
    recent: Sequence[Stage],
    tree: np.ndarray,
    nodes: Sequence[int],
    unit: float,
    partition: Iterable[PackedBlock],
) -> Iterator[dict[int, np.ndarray]]:
    """Yield loan counts and residual sums (in multiples of ``unit``) by node, feature and bin."""
    _freeze_gc()
    blocks_by_root = {}
    histograms = {}
    roots = _find_roots(tree)
    for *arrays, root in partition:
        blocks_by_root.setdefault(root, []).append(
            (arrays, _predict_leaves(fields, tree, arrays[0], root))
        )
    for node, root in zip(nodes, roots[nodes].tolist(), strict=True):
        if root not in blocks_by_root:
            continue
        word_histograms = np.zeros((2, max(fields)[0] + 1, 1 << _WORD_BITS), np.int64)
        for arrays, leaves in blocks_by_root[root]:
            if node != root:
                row_indices = np.flatnonzero(leaves == node)
                arrays = [take_unchecked(array, row_indices) for array in arrays]
            _accumulate_histograms(
                word_histograms, _after(fields, recent, (*arrays, root)), unit
            )
        histograms[node] = _to_feature_histograms(fields, word_histograms)
    yield histograms


def _merged(
    some: dict[int, np.ndarray], more: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return some | {
        node: some.get(node, 0) + histogram for node, histogram in more.items()
    }


def _next_tree(
    blocks: RDD[PackedBlock],
    fields: Sequence[BitField],
    recent: Sequence[Stage],
    depth: int,
    rows: int,
    roots: int = 1,
) -> np.ndarray:
    """Fit a tree to the residuals after applying the ``recent`` stages to the blocks' margins."""
    # This fixed-point unit keeps the sums exact, both within a chunk and across all tasks.
    unit = 2.0 ** -min(28, 60 - rows.bit_length())
    reduce_depth = ceil(log(blocks.getNumPartitions() + 1, _FAN_IN))

    def aggregate_histograms(nodes: Sequence[int]) -> np.ndarray:
        aggregate_partition = partial(
            _compute_histograms, fields, recent, tree, nodes, unit
        )
        if reduce_depth > 1:
            by_node = blocks.mapPartitions(aggregate_partition).treeReduce(
                _merged, reduce_depth
            )
        else:
            # runJob has less startup overhead, which adds up over hundreds of short jobs.
            by_node = reduce(
                _merged, blocks.context.runJob(blocks, aggregate_partition)
            )
        return np.stack([by_node[node] for node in nodes], axis=1)

    tree, level = create_leaves(count=roots), np.arange(roots)
    histograms = aggregate_histograms(level.tolist())
    while True:
        features = np.tile(np.arange(len(fields)), (len(level), 1))
        tree = split_last_level(tree, features, histograms[0], histograms[1] * unit)
        parent_histograms = histograms[:, tree["left"][level] != level]
        level = np.arange(level[-1] + 1, len(tree))
        if not len(level) or tree["depth"][-1] == depth:
            return tree
        smaller_siblings = np.arange(0, len(level), 2) + tree["weight"][level].reshape(
            -1, 2
        ).argmin(axis=1)
        histograms = np.repeat(parent_histograms, 2, axis=1)
        histograms[:, smaller_siblings] = aggregate_histograms(
            level[smaller_siblings].tolist()
        )
        histograms[:, smaller_siblings ^ 1] -= histograms[:, smaller_siblings]


def _fit_stages(
    spec: Boosting,
    packed_blocks: RDD[PackedBlock],
    fields: Sequence[BitField],
    rows: int,
    roots: int,
) -> list[Stage]:
    cached_rdds = [packed_blocks.persist(CACHE_STORAGE_LEVEL)]
    stages = []
    num_applied = 0
    try:
        for stage_index in range(spec.stages):
            if stage_index == num_applied + _STAGES_PER_CACHE:
                updated = cached_rdds[-1].map(
                    partial(_after, fields, stages[num_applied:])
                )
                cached_rdds.append(updated.persist(CACHE_STORAGE_LEVEL))
                num_applied = stage_index
                if stage_index % _STAGES_PER_CHECKPOINT == 0:
                    updated.checkpoint()
            tree = _next_tree(
                cached_rdds[-1], fields, stages[num_applied:], spec.depth, rows, roots
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if stage_index == 0:
                # The first tree fits the labels (half the initial residuals) and has weight 1.
                tree["total"] /= 2
                tree["gain"] /= 4
            stages.append((tree, spec.learning_rate if stage_index else 1.0))
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return stages


def fit_boosting(
    spec: Boosting, datasets: Sequence[DataFrame], rows: Sequence[int]
) -> list[Ensemble]:
    """Fit gradient-boosted trees with log loss to each dataset, given their row counts in ``rows``.

    Each model has its own bin edges and is identical to one fitted on its dataset alone.
    """
    spark = datasets[0].sparkSession

    def map_datasets(func: Callable[[int], Result]) -> list[Result]:
        return run_concurrently(
            spark, [partial(func, i) for i in range(len(datasets))], len(datasets)
        )

    examples = [build_hashed_examples(vectors, spec.seed) for vectors in datasets]
    edges = map_datasets(lambda i: compute_bin_edges(examples[i], rows[i]))
    fields = _assign_bit_fields(
        [max(feature_edges, key=len) for feature_edges in zip(*edges, strict=True)]
    )
    binned = map_datasets(
        lambda i: build_binned_blocks(examples[i], edges[i], rows[i], _BLOCK_ROWS)
    )
    packed = [
        blocks.map(partial(_pack_block, fields, root=i))
        for i, blocks in enumerate(binned)
    ]
    num_tasks = num_block_tasks(spark, sum(rows), len(fields), _BLOCK_ROWS)
    all_blocks = spark.sparkContext.union(packed).coalesce(num_tasks)
    stages = _fit_stages(spec, all_blocks, fields, max(rows), len(datasets))
    dataset_stages = [
        [(_extract_subtree(tree, i), weight) for tree, weight in stages]
        for i in range(len(datasets))
    ]
    return map_datasets(
        lambda i: build_boosted_model(spark, spec, dataset_stages[i], edges[i])
    )
