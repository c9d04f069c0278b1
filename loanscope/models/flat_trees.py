"""Flat array representation of tree ensembles for vectorized batch scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class Trees(NamedTuple):
    """All nodes of an ensemble in flat arrays. A leaf's child indices point to itself.

    ``output`` is a node's contribution to the model output if it were a leaf. The model output is
    in log-odds if ``in_log_odds`` is set, and a probability otherwise.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    output: np.ndarray
    in_log_odds: bool


def flatten(learner: Model, nodes: pa.Table) -> Trees:
    """Flatten a Spark ML ensemble, given its nodes in the ``load_tree_nodes`` schema."""
    return flatten_nodes(
        nodes, learner.treeWeights, isinstance(learner, GBTClassificationModel)
    )


def flatten_nodes(
    nodes: pa.Table, tree_weights: Sequence[float], is_boosted: bool
) -> Trees:
    """Like ``flatten``, for trees that are not part of a Spark ML model."""
    sorted_nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    columns = {
        name: sorted_nodes[name].to_numpy() for name in sorted_nodes.column_names
    }
    node_index = np.arange(len(sorted_nodes))
    root_index = node_index - columns["node"]
    is_leaf = columns["left_child"] < 0
    weights = np.array(tree_weights)
    # A forest averages its trees. The log-odds of a boosted model are twice their weighted sum.
    weights = 2 * weights if is_boosted else weights / weights.sum()
    return Trees(
        roots=np.unique(root_index),
        feature=np.maximum(columns["feature"], 0),
        threshold=columns["threshold"],
        left=np.where(is_leaf, node_index, root_index + columns["left_child"]),
        right=np.where(is_leaf, node_index, root_index + columns["right_child"]),
        output=columns["prediction"] * weights[columns["tree"]],
        in_log_odds=is_boosted,
    )


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` without NumPy's slow bounds check. Indices must be in range."""
    return values.take(indices, axis=-1, mode="wrap")


def max_tree_depth(trees: Trees) -> int:
    """Return the number of splits on the longest root-to-leaf path in any tree."""
    nodes, depth = trees.roots, 0
    while len(nodes := nodes[trees.left[nodes] != nodes]):
        nodes = np.concatenate([trees.left[nodes], trees.right[nodes]])
        depth = depth + 1
    return depth


def outputs_by_tree(trees: Trees, features: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the model output for every row of ``features``."""
    column_major = features.T.ravel()
    rows = np.arange(len(features))
    depth = max_tree_depth(trees)
    offsets = trees.feature.astype(np.int64) * len(features)
    children = np.column_stack([trees.right, trees.left]).ravel()
    for node in trees.roots:
        for _ in range(max(depth, 1)):
            goes_left = take_unchecked(
                column_major, take_unchecked(offsets, node) + rows
            ) <= take_unchecked(trees.threshold, node)
            node = take_unchecked(children, 2 * node + goes_left)
        yield take_unchecked(trees.output, node)


def batch_probability(spark: SparkSession, trees: Trees) -> Column:
    """Return a column with the ensemble's probability of default for the ``features`` vector."""
    broadcast_trees = spark.sparkContext.broadcast(tuple(trees))

    @F.arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        ensemble = Trees(*broadcast_trees.value)
        output = sum(outputs_by_tree(ensemble, as_matrix(features)))
        return pa.array(
            1 / (1 + np.exp(-output)) if ensemble.in_log_odds else output.clip(0, 1)
        )

    return predict_probability(vector_to_array("features"))
