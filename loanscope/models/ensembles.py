"""Build Spark ML models from trees and coefficients so they can be saved and served as usual.

Spark ML has no Python API for this, so each model is written in its saved format and loaded back.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

from loanscope.models.binned import BINS
from loanscope.models.flat_trees import Trees, flatten_nodes
from loanscope.runtime import scratch_folder, create_small_df
from loanscope.settings import Boosting, Forest

# A lazy builder for the Spark ML model (building takes seconds) and the same trees as flat arrays.
Ensemble = tuple[Callable[[], Model], Trees]

# Node impurity is unknown, so it is NaN. Scoring and feature importances do not need it.
_NODE_DATA_EXPR = """struct(
    int(node) AS id,
    prediction,
    double('NaN') AS impurity,
    array(weight, weight * prediction, double('NaN')) AS impurityStats,
    bigint(round(weight)) AS rawCount,
    gain,
    int(left_child) AS leftChild,
    int(right_child) AS rightChild,
    struct(
        int(feature) AS featureIndex,
        IF(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def _build_metadata(
    spark: SparkSession, model_cls: type, params: Mapping[str, Any], **extra: int
) -> str:
    metadata = {
        "class": f"{model_cls.__module__.replace('pyspark', 'org.apache.spark')}.{model_cls.__name__}",
        "timestamp": round(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": f"{model_cls.__name__}_{uuid.uuid4().hex[:12]}",
        "paramMap": params,
        "defaultParamMap": {},
    }
    return json.dumps(metadata | extra)


def _write_metadata(spark: SparkSession, path: str, metadata: str) -> None:
    create_small_df(spark, [(metadata,)], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )


def _build_node_table(
    trees: Sequence[np.ndarray], bin_edges: Sequence[np.ndarray]
) -> pa.Table:
    """Return all nodes with their split thresholds. Leaves have -1 for feature, gain and children."""
    nodes = np.concatenate(trees)
    node_ids = np.concatenate([np.arange(len(tree)) for tree in trees])
    thresholds = np.array(
        [np.pad(edges, (0, BINS + 1 - len(edges))) for edges in bin_edges]
    )
    split_columns = {
        "feature": nodes["feature"],
        "gain": nodes["gain"],
        "left_child": nodes["left"],
        "right_child": nodes["left"] + 1,
    }
    return pa.table(
        {
            "tree": np.cumsum(node_ids == 0) - 1,
            "node": node_ids,
            "weight": nodes["weight"].copy(),
            "prediction": nodes["total"] / nodes["weight"],
            "threshold": thresholds[nodes["feature"], nodes["last_bin"]],
            **{
                name: np.where(nodes["left"] == node_ids, -1, x)
                for name, x in split_columns.items()
            },
        }
    )


def _build_ensemble(
    spark: SparkSession,
    model_cls: type[Model],
    params: Mapping[str, Any],
    weighted_trees: Sequence[tuple[np.ndarray, float]],
    bin_edges: Sequence[np.ndarray],
) -> Ensemble:
    trees, weights = zip(*weighted_trees, strict=True)
    common_params = {"impurity": "variance", "maxDepth": params["maxDepth"]}
    model_metadata = _build_metadata(
        spark,
        model_cls,
        common_params | params,
        numFeatures=len(bin_edges),
        numTrees=len(trees),
    )
    tree_metadata = _build_metadata(spark, DecisionTreeRegressionModel, common_params)
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    nodes = _build_node_table(trees, bin_edges)

    @cache
    def build_model() -> Model:
        tree_metadata_df = create_small_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        node_data_df = spark.createDataFrame(nodes).selectExpr(
            "int(tree) AS treeID", _NODE_DATA_EXPR
        )
        with scratch_folder(spark) as path:
            _write_metadata(spark, path, model_metadata)
            tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
            node_data_df.write.parquet(f"{path}/data")
            return model_cls.load(path)

    return build_model, flatten_nodes(
        nodes, weights, model_cls is GBTClassificationModel
    )


def build_forest_model(
    spark: SparkSession,
    spec: Forest,
    trees: Sequence[np.ndarray],
    bin_edges: Sequence[np.ndarray],
) -> Ensemble:
    """Build a random forest that averages ``trees``, with thresholds taken from ``bin_edges``."""
    params = {"numTrees": spec.trees, "maxDepth": spec.depth, "seed": spec.seed}
    params["featureSubsetStrategy"] = "sqrt"
    return _build_ensemble(
        spark, RandomForestRegressionModel, params, [(t, 1.0) for t in trees], bin_edges
    )


def build_boosted_model(
    spark: SparkSession,
    spec: Boosting,
    weighted_trees: Sequence[tuple[np.ndarray, float]],
    bin_edges: Sequence[np.ndarray],
) -> Ensemble:
    """Build a GBT model whose margin is the trees' weighted sum, with thresholds from ``bin_edges``."""
    params = {"maxIter": spec.stages, "maxDepth": spec.depth, "seed": spec.seed}
    params["stepSize"] = float(spec.learning_rate)
    return _build_ensemble(
        spark, GBTClassificationModel, params, weighted_trees, bin_edges
    )


def build_logistic_model(
    spark: SparkSession, reg_param: float, intercept: float, coefficients: np.ndarray
) -> LogisticRegressionModel:
    """Build a logistic regression model from coefficients fitted with L2 penalty ``reg_param``."""
    num_features = len(coefficients)
    params = {"regParam": reg_param, "standardization": False}
    model_data = {
        "numClasses": 2,
        "numFeatures": num_features,
        "interceptVector": DenseVector([intercept]),
        "coefficientMatrix": DenseMatrix(
            1, num_features, coefficients, isTransposed=True
        ),
        "isMultinomial": False,
    }
    model_df = spark.createDataFrame([tuple(model_data.values())], list(model_data))
    int_columns = {
        name: model_df[name].cast("int") for name in ("numClasses", "numFeatures")
    }
    with scratch_folder(spark) as path:
        _write_metadata(
            spark, path, _build_metadata(spark, LogisticRegressionModel, params)
        )
        model_df.withColumns(int_columns).write.parquet(f"{path}/data")
        return LogisticRegressionModel.load(path)
