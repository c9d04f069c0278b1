"""A toxicity classifier trained with weak supervision.

Lexicons and regex patterns act as labelling functions (voters) on every document. A label model
combines their votes into soft labels, which train a logistic regression on words and stems. This
lets the classifier generalize to terms that no voter covers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import inline, named_columns
from loanscope.llm.frames import num_partitions_for
from loanscope.llm.label_model import LabelModel, fit_label_model
from loanscope.llm.scratch import ScratchDir, releasing_shuffles
from loanscope.llm.terms import TermFinder, select_predictive_terms, find_known_terms
from loanscope.llm.voters import Voters, mine_lexicons

_EXAMPLES_PER_TASK = 200_000


@dataclass(frozen=True)
class WeakSupervisionConfig:
    """Training settings for the toxicity classifier.

    At most ``max_labelled`` known labels are sampled using ``seed``. They anchor the label model
    and are used to mine up to eleven voters, which leaves room for nine configured ``voters``. All
    other steps use the full corpus. The mined lexicons and the classifier are each limited to
    ``max_terms`` terms with a precision of at least ``min_precision``.
    """

    voters: Voters = Voters()
    max_labelled: int = 200_000
    max_terms: int = 50_000
    min_precision: float = 0.6
    l2_penalty: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on term presence, with the voters and label model used to train it."""

    intercept: float
    weights: Mapping[str, float]
    voters: Voters
    label_model: LabelModel

    def score(self, text: str | Column) -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the intercept."""
        finder = TermFinder(list(self.weights))
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            text_indices, term_indices = finder.find(texts)
            log_odds = intercept + np.bincount(
                text_indices, weights[term_indices], len(texts)
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return toxicity(F.make_valid_utf8(text))


def _with_known_labels(
    docs: DataFrame, labels: DataFrame, config: WeakSupervisionConfig
) -> DataFrame:
    """Return each document's ``text``, ``digest`` and ``label``, which is null unless sampled."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    hashed_labels = valid_labels.selectExpr(
        "doc_id",
        "toxic",
        f"shiftrightunsigned(xxhash64({config.seed}L, doc_id), 1) AS draw",
    )
    # Pre-filter to about twice the sample size, since a single task selects the lowest hashes.
    sample = (
        hashed_labels.filter(
            F.col("draw") / 2.0**63 * valid_labels.count() <= 2 * config.max_labelled
        )
        .groupBy("doc_id", "draw")
        .agg(*named_columns(label="round(avg(toxic))"))
        .orderBy("draw")
        .limit(config.max_labelled)
        .drop("draw")
    )
    texts = docs.selectExpr(
        "doc_id",
        "make_valid_utf8(text) AS text",
        "unhex(md5(coalesce(text, ''))) AS digest",
    )
    return texts.join(F.broadcast(sample), "doc_id", "left").drop("doc_id")


def _fit_label_model_from_votes(votes_df: DataFrame, voters: Voters) -> LabelModel:
    vote_counts = votes_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    return fit_label_model(votes, counts, labels, len(voters.names))


def _with_posterior_labels(votes_df: DataFrame, model: LabelModel) -> DataFrame:
    @F.arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(model.posterior(votes.to_numpy()))

    return votes_df.withColumn("label", F.coalesce("label", posterior("votes")))


def _compute_batch_posteriors(
    voters: Voters, model: LabelModel, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the same labels as ``_with_posterior_labels`` for a batch of texts.

    Recomputing the votes avoids shuffling the corpus to join the labels back to their texts.
    """
    known_labels = batch["label"].to_numpy(zero_copy_only=False)
    return np.where(
        np.isnan(known_labels),
        model.posterior(voters.poll(batch["text"])),
        known_labels,
    )


def _build_training_examples(
    texts: DataFrame, soft_labels: DataFrame, terms: list[str]
) -> DataFrame:
    """Sum the ``toxic`` and ``clean`` weights of the texts for each combination of ``terms``."""
    weights = soft_labels.groupBy("digest").agg(
        *named_columns(toxic="sum(label)", clean="sum(1 - label)")
    )
    text_terms = texts.select("digest", find_known_terms(terms, "text").alias("terms"))
    weighted = text_terms.dropDuplicates(["digest"]).join(weights, "digest")
    return weighted.groupBy("terms").agg(
        *named_columns(toxic="sum(toxic)", clean="sum(clean)")
    )


def _fit_classifier(
    examples: DataFrame, terms: list[str], l2_penalty: float
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression on soft labels, using one weighted row per example and class."""
    num_rows, total_weight = examples.selectExpr(
        "count(*)", "sum(toxic + clean)"
    ).first()
    per_class_rows = examples.coalesce(
        num_partitions_for(num_rows, _EXAMPLES_PER_TASK)
    ).selectExpr(
        "terms",
        inline([{"label": "1D", "texts": "toxic"}, {"label": "0D", "texts": "clean"}]),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(terms, "terms", "features")
    model = LogisticRegression(
        weightCol="texts",
        regParam=l2_penalty / total_weight,
        standardization=False,
        family="binomial",
    ).fit(vectorizer.transform(per_class_rows))
    return model.intercept, dict(
        zip(terms, model.coefficients.toArray().tolist(), strict=True)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: WeakSupervisionConfig = WeakSupervisionConfig(),
) -> ToxicityModel:
    """Train a classifier on all ``docs``, using any number of ``labels`` (``doc_id``, ``toxic``).

    Labels with a null id or a value other than 0 or 1 are ignored. Conflicting labels are resolved
    by majority vote, with ties counted as toxic. If no term predicts toxicity, as in an empty
    corpus, every text scores the toxic base rate, smoothed with a pseudo-count of ten clean texts.
    """
    texts = _with_known_labels(docs, labels, config)
    with ScratchDir(docs.sparkSession) as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        labelled_texts = (
            texts.filter("label IS NOT NULL")
            .groupBy("text")
            .agg(*named_columns(label="avg(label)"))
        )
        mined_lexicons = mine_lexicons(
            scratch.store(labelled_texts), config.min_precision, config.max_terms
        )
        voters = replace(
            config.voters, lexicons={**config.voters.lexicons, **mined_lexicons}
        )
        texts_with_votes = texts.withColumn("votes", voters.votes("text"))
        votes_df = scratch.store(texts_with_votes.drop("text"))
        label_model = _fit_label_model_from_votes(votes_df, voters)
        soft_labels = _with_posterior_labels(votes_df, label_model)
        relabel = partial(_compute_batch_posteriors, voters, label_model)
        if terms := select_predictive_terms(
            texts, config.min_precision, config.max_terms, relabel
        ):
            examples = scratch.store(
                _build_training_examples(texts, soft_labels, terms)
            )
            intercept, weights = _fit_classifier(examples, terms, config.l2_penalty)
        else:
            toxic_weight, num_rows = soft_labels.selectExpr(
                "coalesce(sum(label), 0D)", "count(*)"
            ).first()
            intercept, weights = (
                math.log(max(toxic_weight, 1e-9) / (num_rows - toxic_weight + 10)),
                {},
            )
    return ToxicityModel(intercept, weights, voters, label_model)
