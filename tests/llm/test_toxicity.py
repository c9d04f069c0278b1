"""Test the label model against known rates and the classifier on held-out and synthetic text."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanscope.llm import queries
from loanscope.llm.label_model import fit_label_model
from loanscope.llm.terms import TermFinder
from loanscope.llm.toxicity import train_toxicity
from loanscope.llm.voters import Voters
from loanscope.runtime import create_small_df
from tests.comparing import assert_same_rows, pairwise_auc, to_pandas
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, *texts):
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]


def test_label_model_recovers_rates_and_correlations_without_labels():
    rng = np.random.default_rng(5)
    rates = np.array([[0.02, 0.05, 0.01, 0.1, 0.03], [0.7, 0.6, 0.4, 0.5, 0.8]])
    fired = rng.random((100_000, 5)) < rates[(rng.random(100_000) < 0.2).astype(int)]
    correlated_votes = fired[:, 3] & (rng.random(100_000) < 0.95)
    bitmasks = np.column_stack([fired, correlated_votes]) @ 2 ** np.arange(6)
    votes, counts = np.unique(bitmasks, return_counts=True)
    model = fit_label_model(votes, counts, np.full(len(votes), np.nan), voters=6)
    assert model.shares[1] == pytest.approx(0.2, abs=0.02)
    np.testing.assert_allclose(model.rates[:, :5], rates, atol=0.04)
    assert model.accuracies[3] == pytest.approx(0.1 / 0.18, abs=0.04)
    assert (
        model.correlations[:, 3, 5].min() > 0.9
        and abs(model.correlations[1, 0, 1]) < 0.1
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b101000, 0b000011])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.7


def test_each_voter_sets_its_own_bit(spark):
    voters = Voters()
    docs = make_documents_df(
        spark, enumerate(["“IDIOTS”, shut up!", "f**k this,vile", "a vilest scumble"])
    )
    fired = [
        {name for bit, name in enumerate(voters.names) if votes >> bit & 1}
        for _, votes in sorted(docs.select("doc_id", voters.votes("text")).collect())
    ]
    assert fired == [
        {"name_calling", "hostile_order"},
        {"masked_swearing", "contempt"},
        set(),
    ]


def test_classifier_learns_term_unknown_to_voters_without_labels(spark):
    rng = random.Random(6)
    toxic_terms = ["idiot", "stupid", "scum", "bastard", "zorblat"]
    rows = [
        (n, " ".join([generate_text(n, 40), *rng.sample(toxic_terms, 3 * (n < 60))]))
        for n in range(400)
    ]
    model = train_toxicity(
        make_documents_df(spark, rows), create_small_df(spark, [], LABEL_SCHEMA)
    )
    unknown_term_score, clean_score = score_texts(
        spark, model, "What a Zorblat!", generate_text(999, 500)
    )
    # The unknown term always co-occurs with known toxic terms, so it only gets part of the weight.
    assert unknown_term_score > 10 * clean_score and clean_score < 0.03


def test_term_finder_matches_words_stems_and_frequent_terms():
    vocabulary = ["zorb", "zorb*", "zorb*+", "zorbé+"]
    texts = [
        "Zorb.",
        None,
        "ZORBÉ, zorbs",
        "zorbé zorbé",
        "zorbé zorbé" + " filler" * 499,
    ]
    text_indices, term_indices = TermFinder(vocabulary).find(pa.array(texts))
    assert list(zip(text_indices, term_indices)) == [
        (0, 0),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 3),
        (4, 1),
    ]


def test_held_out_f1_and_per_language_auc(spark, medium_dir):
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    for table in ("labels", "documents"):
        scored_df = scored_df.join(
            spark.read.parquet(f"{data_dir}/{table}.parquet"), "doc_id"
        )
    holdout = to_pandas(scored_df.drop("text"))
    assert (
        2
        * (holdout.predicted & holdout.toxic).sum()
        / (holdout.predicted + holdout.toxic).sum()
        > 0.88
    )
    assert (
        min(pairwise_auc(docs.score, docs.toxic) for _, docs in holdout.groupby("lang"))
        > 0.8
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    rows = queries.toxicity_scores(spark, small_dir).collect()
    assert_same_rows(queries.toxicity_scores(spark, tmp_path).collect(), rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


@pytest.mark.parametrize(
    "labels",
    [[], [(7, 1), (7, 0), (7, None), (None, 1), (4, 2), (1, 1), (2, 0), (99, 1)]],
)
def test_handles_edge_case_rows_and_labels(spark, odd_docs, labels):
    model = train_toxicity(odd_docs, create_small_df(spark, labels, LABEL_SCHEMA))
    scores = score_texts(spark, model, *(text for _, text in EDGE_CASE_ROWS))
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_trains_on_all_toxic_corpus(spark):
    docs = make_documents_df(spark, [(n, f"you idiot {n}") for n in range(5)])
    model = train_toxicity(
        docs, create_small_df(spark, [(n, 1) for n in range(5)], LABEL_SCHEMA)
    )
    assert 0.5 < score_texts(spark, model, "you idiot")[0] <= 1
