"""Feature binning and tree growing shared by the histogram-based learners for large datasets.

Trees grow one level per Spark job. Tasks aggregate their loans by node, feature and bin, and the
splits are chosen from these histograms, whose size does not depend on the number of loans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from loanscope.functions.sql import named_columns
from loanscope.models.flat_trees import as_matrix
from loanscope.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum bins per feature, and the approximate sample size for their edges. Both follow Spark ML.
BINS = 32
_BIN_EDGE_SAMPLE_ROWS = 10_000

# A task holds all of its blocks in memory, at about one byte per loan per feature.
_MAX_BYTES_PER_TASK = 64 << 20

# Blocks are read hundreds of times, so they are cached without compression.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# A block of loans: hashes, labels, and a matrix of bin indices with one row per feature.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# A tree is an array of these nodes in level order. Loans with a bin up to ``last_bin`` go to node
# ``left`` and the rest to ``left + 1``; a leaf points to itself. A node predicts total / weight.
NODE_DTYPE = np.dtype(
    [
        *((name, np.int64) for name in ("depth", "feature", "left")),
        *((name, np.float64) for name in ("weight", "total", "gain")),
        ("last_bin", np.uint8),
    ],
    align=True,
)


def build_hashed_examples(vectors: DataFrame, seed: int) -> DataFrame:
    """Return each loan's ``label``, feature ``values``, and a ``hash`` for deterministic sampling."""
    hash_expr = f"xxhash64({seed}L, application_id, features)"
    columns = named_columns(hash=hash_expr, label="tinyint(is_default)")
    return vectors.select(*columns, vector_to_array("features").alias("values"))


def _weighted_quantile_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values that give each bin roughly equal weight."""
    distinct_values, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(midpoints) < BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    steps = np.arange(1, BINS)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        steps * cum_weights[-1] / BINS,
        "right",
    )
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def compute_bin_edges(
    examples: DataFrame, rows: int, class_weights: Sequence[float] = (1, 1)
) -> list[np.ndarray]:
    """Return the candidate split thresholds for each feature. A bin includes its upper edge."""
    sample = (
        examples.filter(f"pmod(hash, {rows}L) < {_BIN_EDGE_SAMPLE_ROWS}")
        .toArrow()
        .sort_by("hash")
    )
    weights = np.take(class_weights, sample["label"].to_numpy())
    return [
        _weighted_quantile_edges(column, weights)
        for column in as_matrix(sample["values"].combine_chunks()).T
    ]


def num_block_tasks(
    spark: SparkSession, rows: int, num_features: int, block_rows: int
) -> int:
    """Return the number of tasks to use for ``rows`` loans with ``num_features`` features."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(rows / (2 * block_rows))
    )
    return parallelism * ceil(rows * num_features / (parallelism * _MAX_BYTES_PER_TASK))


def build_binned_blocks(
    examples: DataFrame,
    edges: Sequence[np.ndarray],
    rows: int,
    block_rows: int,
    merge_factor: int = 1,
) -> RDD[Block]:
    """Bin and materialize the loans in evenly distributed blocks of up to about ``block_rows``.

    On read, a task concatenates up to ``merge_factor`` of its blocks into one.

    Histogram sums are exact, so partitioning does not affect the fitted model.
    """

    def to_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.array(
                [*map(np.searchsorted, edges, as_matrix(batch["values"]).T)], np.uint8
            )
            arrays = batch["hash"].to_numpy(), batch["label"].to_numpy(), bins
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["hash", "label", "bins"]
            )

    def to_blocks(partition: Iterable[Row]) -> Iterator[Block]:
        for group in batched(partition, merge_factor * batches_per_block):
            yield (
                np.hstack([np.frombuffer(row.hash, np.uint64) for row in group]),
                np.hstack([np.frombuffer(row.label, np.int8) for row in group]),
                np.hstack(
                    [
                        np.frombuffer(row.bins, np.uint8).reshape(num_features, -1)
                        for row in group
                    ]
                ),
            )

    spark = examples.sparkSession
    num_features = len(edges)
    batch_rows = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    batches_per_block = ceil(block_rows / batch_rows) if batch_rows > 0 else 1
    num_tasks = num_block_tasks(spark, rows, num_features, block_rows)
    binned = examples.mapInArrow(to_bins, "hash binary, label binary, bins binary")
    return materialize(binned.repartition(num_tasks)).rdd.mapPartitions(to_blocks)


def create_leaves(first_index: int = 0, count: int = 1, depth: int = 0) -> np.ndarray:
    """Create ``count`` leaves indexed from ``first_index``. The defaults give a root-only tree."""
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["depth"], leaves["left"], leaves["last_bin"] = (
        depth,
        first_index + np.arange(count),
        BINS,
    )
    return leaves


def split_last_level(
    tree: np.ndarray, features: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the tree with each deepest node split to maximize variance reduction, if positive.

    ``features`` holds the candidate features for each of these nodes. ``weights`` and ``totals``
    (the weighted target sums) are histograms indexed by node, candidate feature and bin.
    """
    left = np.array([weights.cumsum(axis=2), totals.cumsum(axis=2)])
    parent = left[..., -1:]
    right = parent - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / parent[0]) ** 2
        )
    gains = np.where((left[0] > 0) & (right[0] > 0), gains, 0).reshape(
        len(features), -1
    )
    nodes = np.flatnonzero(gains.max(axis=1) > 0)
    best_candidate, last_bin = np.divmod(gains[nodes].argmax(axis=1), BINS)

    children = create_leaves(len(tree), 2 * len(nodes), tree["depth"][-1] + 1)
    for child, side in ((children[::2], left), (children[1::2], right)):
        child["weight"], child["total"] = side[:, nodes, best_candidate, last_bin]
    new_tree = np.concatenate([tree, children])
    level = new_tree[len(tree) - len(features) : len(tree)]
    level["weight"], level["total"] = parent[:, :, 0, 0]
    level["gain"] = gains.max(axis=1)
    level["feature"][nodes], level["last_bin"][nodes] = (
        features[nodes, best_candidate],
        last_bin,
    )
    level["left"][nodes] = children["left"][::2]
    return new_tree
