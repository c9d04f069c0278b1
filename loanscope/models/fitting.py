"""Fit models as pipelines that include feature engineering and scaling, so they score raw attributes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil, sqrt
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.attributes import LABELLED_LOAN_TYPES
from loanscope.functions.features import FEATURE_NAMES, STANDARD_FEATURES, FeatureSet
from loanscope.functions.scorecard import Scorecard, Term
from loanscope.functions.sql import aliased_exprs, named_columns
from loanscope.models.boosting import fit_boosting
from loanscope.models.ensembles import Ensemble
from loanscope.models.flat_trees import Trees, batch_probability
from loanscope.models.forest import fit_forests
from loanscope.models.penalties import fit_penalties
from loanscope.operators.features import ID_AND_LABEL, add_features
from loanscope.operators.sampling import ClassSizes
from loanscope.operators.scaling import Scaler
from loanscope.runtime import materialize
from loanscope.settings import Boosting, Forest, Logistic, ModelSpec

# Below the minimum, task startup overhead outweighs the work; above the maximum, a partition is
# hard to cache.
_MIN_ROWS_PER_TASK = 1_250
MAX_ROWS_PER_TASK = 500_000

# Minimum row count for training trees on binned blocks. Spark ML has less startup overhead.
LEAST_BINNED_ROWS = 100_000

# Target rows per task for batch binning or scoring, enough to justify the task overhead.
_ROWS_PER_SCAN = 100_000

# Memory per task for the split statistics of the tree nodes that are grown in one pass.
_SPLIT_STATISTICS_MB = 64

_SCALED_PREFIX = "scaled_"


class TrainingSet(NamedTuple):
    """Valid loans with their raw attributes, class counts and feature set.

    Fits on the same loans can reuse the ``vectors`` from ``lay_out`` or the fitted ``scaler``.
    """

    loans: DataFrame
    sizes: ClassSizes
    features: FeatureSet = STANDARD_FEATURES
    vectors: DataFrame | None = None
    scaler: Scaler | None = None

    def with_scaler(self) -> TrainingSet:
        """Return this training set with a scaler, fitting one on its loans if needed."""
        if self.scaler:
            return self
        features_df = add_features(self.loans, self.features)
        return self._replace(scaler=Scaler.fit(features_df, self.features.names))


@dataclass(frozen=True)
class FittedModel:
    """A named Spark ML pipeline that maps raw attributes to a prediction.

    If ``trees`` is set, scoring is vectorized and many times faster than Spark ML's row-wise scoring.
    That does not need ``chain``, so ``source`` may be a callable that builds the pipeline lazily.
    """

    name: str
    source: PipelineModel | Callable[[], PipelineModel]
    trees: Trees | None = None

    @cached_property
    def chain(self) -> PipelineModel:
        """The full pipeline, which takes raw attributes as input."""
        return self.source() if callable(self.source) else self.source

    @property
    def learner(self) -> Model:
        """The last stage, which holds the coefficients or the trees."""
        return self.chain.stages[-1]

    @property
    def feature_names(self) -> list[str]:
        """The feature names in input vector order."""
        return [
            name.removeprefix(_SCALED_PREFIX)
            for name in self.chain.stages[-2].getInputCols()
        ]

    def prepare(self, applicants: DataFrame) -> DataFrame:
        """Add the band columns, the feature columns and the assembled ``features`` vector."""
        return PipelineModel(self.chain.stages[:-1]).transform(applicants)

    def score(self, applicants: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score valid applicants (batch or streaming), returning the ``keep`` columns and ``y_prob``."""
        return self.score_vectors(self.prepare(applicants), keep)

    def score_vectors(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like ``score``, for rows that already have the ``features`` vector."""
        if self.trees:
            probability = batch_probability(vectors.sparkSession, self.trees)
            return vectors.select(*keep, probability.alias("y_prob"))
        predictions_df = self.learner.transform(vectors)
        if "probability" in predictions_df.columns:
            probability = vector_to_array("probability")[1]
        else:
            probability = F.expr("least(greatest(prediction, 0), 1)")
        return predictions_df.select(*keep, probability.alias("y_prob"))


def build_estimator(spec: ModelSpec, training_rows: int) -> Estimator:
    """Build the Spark ML estimator for ``spec``. It reads ``features``, ``label`` and ``weight``."""
    match spec:
        case Logistic():
            # Spark divides the loss by the total weight, which is the row count for balanced weights.
            return LogisticRegression(
                regParam=1 / (spec.c * training_rows),
                maxIter=spec.max_iterations,
                tol=spec.tolerance,
                standardization=False,
                weightCol="weight",
            )
        case Forest():
            # The variance of 0/1 labels is half their Gini impurity, so these are Gini trees whose
            # leaves hold the default rate. Spark's classifier would merge sibling leaves that
            # predict the same class, which distorts both the probabilities and the importances.
            return RandomForestRegressor(
                numTrees=spec.trees,
                maxDepth=spec.depth,
                seed=spec.seed,
                featureSubsetStrategy="sqrt",
                weightCol="weight",
                cacheNodeIds=True,
                maxMemoryInMB=_SPLIT_STATISTICS_MB,
            )
        case Boosting():
            return GBTClassifier(
                maxIter=spec.stages,
                stepSize=spec.learning_rate,
                maxDepth=spec.depth,
                seed=spec.seed,
            )
    raise TypeError(f"not a model specification: {spec!r}")


def _add_columns_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(aliased_exprs(columns))} FROM __THIS__"
    )


def task_count(rows: int) -> int:
    """Return the task count for a fit. Count and size both grow as sqrt(rows), up to the size limit.

    Tree models sample per partition, so the count must not depend on the cluster size.
    """
    return max(1, ceil(sqrt(rows / _MIN_ROWS_PER_TASK)), ceil(rows / MAX_ROWS_PER_TASK))


def _build_feature_stages(
    features: FeatureSet, scaler: Scaler | None = None
) -> list[Transformer]:
    """Build the stages that compute, optionally scale, and assemble the features."""
    stages = [_add_columns_transformer({**features.bands, **features.derived})]
    input_cols = features.names
    if scaler:
        input_cols = {
            _SCALED_PREFIX + name: expression
            for name, expression in scaler.expressions.items()
        }
        stages.append(_add_columns_transformer(input_cols))
    return [*stages, VectorAssembler(inputCols=list(input_cols), outputCol="features")]


def _build_vectors(
    training_set: TrainingSet, scaler: Scaler | None, keep: Sequence[str]
) -> DataFrame:
    """Build feature vectors, deterministically partitioned and sorted by ``application_id``."""
    feature_stage, *vector_stages = _build_feature_stages(training_set.features, scaler)
    sorted_df = (
        feature_stage.transform(training_set.loans.select(*LABELLED_LOAN_TYPES, *keep))
        .select(*ID_AND_LABEL, *keep, *training_set.features.names)
        .repartition(task_count(training_set.sizes.rows), "application_id")
        .sortWithinPartitions("application_id")
    )
    return (
        PipelineModel(vector_stages)
        .transform(sorted_df)
        .select(*ID_AND_LABEL, *keep, "features")
    )


def lay_out(training_set: TrainingSet, keep: Sequence[str] = ()) -> DataFrame:
    """Materialize the tree model input: id, label, the ``features`` vector and the ``keep`` columns.

    Sampling depends on a row's position in its partition. A fixed, materialized order keeps it
    reproducible for any input order, and when rows are re-read after an executor is lost.
    """
    return materialize(_build_vectors(training_set, None, keep))


def coalesce_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    """Coalesce vectors if fits on at least ``rows`` rows are binned. Only Spark ML needs many partitions."""
    return (
        vectors
        if rows < LEAST_BINNED_ROWS
        else vectors.coalesce(ceil(rows / _ROWS_PER_SCAN))
    )


def _get_or_materialize_vectors(training_set: TrainingSet) -> DataFrame:
    return (
        lay_out(training_set) if training_set.vectors is None else training_set.vectors
    )


def _get_unordered_vectors(training_set: TrainingSet) -> DataFrame:
    """Return vectors for hash-based sampling, which needs no shuffle, sort or materialization."""
    if training_set.vectors is not None:
        return training_set.vectors
    loans = training_set.loans.select(*LABELLED_LOAN_TYPES)
    return PipelineModel(_build_feature_stages(training_set.features)).transform(loans)


def _fit_spark_ml(
    spec: ModelSpec,
    training_set: TrainingSet,
    vectors: DataFrame,
    scaler: Scaler | None,
) -> FittedModel:
    sizes = training_set.sizes
    train_df = vectors.select(
        "features", *named_columns(label="is_default", weight=sizes.balanced_weight)
    )
    learner = build_estimator(spec, sizes.rows).fit(train_df)
    return FittedModel(
        spec.name,
        PipelineModel([*_build_feature_stages(training_set.features, scaler), learner]),
    )


def _build_tree_model(
    name: str, features: FeatureSet, ensemble: Ensemble
) -> FittedModel:
    build_model, trees = ensemble
    return FittedModel(
        name,
        lambda: PipelineModel([*_build_feature_stages(features), build_model()]),
        trees,
    )


def fit_boosted(
    spec: Boosting, training_sets: Sequence[TrainingSet]
) -> list[FittedModel]:
    """Fit one boosted model per large training set, sharing the passes over the data."""
    vector_dfs = [
        _get_or_materialize_vectors(training_set) for training_set in training_sets
    ]
    ensembles = fit_boosting(
        spec, vector_dfs, [training_set.sizes.rows for training_set in training_sets]
    )
    return [
        _build_tree_model(spec.name, training_set.features, ensemble)
        for training_set, ensemble in zip(training_sets, ensembles, strict=True)
    ]


def fit_model(spec: ModelSpec, training_set: TrainingSet) -> FittedModel:
    """Fit a model, deriving scaling and class weights from ``training_set`` only."""
    if isinstance(spec, Logistic):
        scaler = training_set.with_scaler().scaler
        return _fit_spark_ml(
            spec, training_set, _build_vectors(training_set, scaler, ()), scaler
        )
    if training_set.sizes.rows < LEAST_BINNED_ROWS:
        return _fit_spark_ml(
            spec, training_set, _get_or_materialize_vectors(training_set), None
        )
    if isinstance(spec, Boosting):
        return fit_boosted(spec, [training_set])[0]
    (ensemble,) = fit_forests(
        [spec], _get_unordered_vectors(training_set), training_set.sizes
    )
    return _build_tree_model(spec.name, training_set.features, ensemble)


def uses_binned_boosting(spec: ModelSpec, rows: int) -> bool:
    """Return whether fitting ``spec`` on ``rows`` rows uses ``fit_boosted``."""
    return isinstance(spec, Boosting) and rows >= LEAST_BINNED_ROWS


def group_model_families(
    specs: Sequence[ModelSpec], rows: int
) -> list[dict[int, ModelSpec]]:
    """Group specs, keyed by index, into families that can share passes over ``rows`` rows."""
    groups = {}
    for index, spec in enumerate(specs):
        group_key = index
        if rows >= LEAST_BINNED_ROWS and not isinstance(spec, Boosting):
            group_key = (
                replace(spec, depth=1)
                if isinstance(spec, Forest)
                else replace(spec, c=1)
            )
        groups.setdefault(group_key, {})[index] = spec
    return list(groups.values())


def fit_family(
    specs: Sequence[ModelSpec], training_set: TrainingSet
) -> list[FittedModel]:
    """Like ``fit_model``, for every spec in one family from ``group_model_families``."""
    first_spec = specs[0]
    features = training_set.features
    sizes = training_set.sizes
    if isinstance(first_spec, Logistic) and (
        len(specs) > 1 or sizes.rows >= LEAST_BINNED_ROWS
    ):
        scaler = training_set.with_scaler().scaler
        vectors = (
            _build_vectors(training_set, None, ())
            if training_set.vectors is None
            else training_set.vectors
        )
        stages = _build_feature_stages(features, scaler)
        learners = fit_penalties(specs, vectors, sizes, scaler)
        return [
            FittedModel(first_spec.name, PipelineModel([*stages, learner]))
            for learner in learners
        ]
    if len(specs) == 1:
        return [fit_model(first_spec, training_set)]
    forests = fit_forests(specs, _get_unordered_vectors(training_set), sizes)
    return [_build_tree_model(first_spec.name, features, forest) for forest in forests]


def fit_scorecard(spec: Logistic, loans: DataFrame, sizes: ClassSizes) -> Scorecard:
    """Fit the logistic model as a scorecard with a placeholder id and a 0.5 rejection threshold."""
    training_set = TrainingSet(loans, sizes).with_scaler()
    model = fit_model(spec, training_set)
    scaler = training_set.scaler
    terms = tuple(
        Term(name, scaler.means[name], scaler.divisors[name], float(weight))
        for name, weight in zip(
            FEATURE_NAMES, model.learner.coefficients.toArray(), strict=True
        )
    )
    return Scorecard(0, spec.name, model.learner.intercept, threshold=0.5, terms=terms)
