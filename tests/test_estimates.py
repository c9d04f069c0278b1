"""Test that sketch estimates stay within their error bounds, even for clustered or tied scores."""

import numpy as np
import pandas as pd
import pytest

from loanscope import jobs
from loanscope.operators import sketches
from loanscope.sources.tables import usable_scores
from tests.builders import make_df, score, write_tables
from tests.comparing import expected_pandas_df, to_pandas


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more distinct scores than any sketch retains, distributed to break fixed-width bins."""
    rng = np.random.default_rng(3)
    risk = rng.random(60_000)
    labels = (rng.random(len(risk)) < risk).astype(int)
    distributions = {
        "narrow": 0.5 + risk * 1e-9,
        "tied": np.where((risk > 0.4) & (risk < 0.9), 0.6, risk),
        "vanishing": risk**40,
        "reversed": 1 - risk,
    }
    scores = [
        score(idx, y_prob, label, model_name=name)
        for name, values in distributions.items()
        for idx, (y_prob, label) in enumerate(zip(values, labels, strict=True))
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), holdout_scores=scores)


@pytest.fixture(params=["medium_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, probability):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approximate_ranking_is_within_tolerance(spark, data_dir):
    estimated = to_pandas(jobs.approx_model_ranking(spark, data_dir)).sort_values(
        "model_name"
    )
    exact = expected_pandas_df("model_ranking", data_dir).sort_values("model_name")
    for column in ("model_name", "loans", "defaults"):
        assert list(estimated[column]) == list(exact[column])
    np.testing.assert_allclose(estimated.auc, exact.auc, rtol=0, atol=0.0003)
    np.testing.assert_allclose(
        estimated.average_precision, exact.average_precision, atol=0.004
    )


def test_auc_bounds_contain_exact_auc(spark, data_dir):
    bounds = to_pandas(sketches.compute_auc_bounds(usable_scores(spark, data_dir)))
    exact = expected_pandas_df("model_ranking", data_dir).dropna(subset="auc")
    assert sorted(bounds.model_name) == sorted(exact.model_name)
    merged = exact.merge(bounds)
    assert merged.auc.between(merged.auc_low, merged.auc_high).all()


def test_model_selection_skips_exact_auc_when_bounds_do_not_overlap(
    spark, medium_dir, monkeypatch
):
    monkeypatch.delattr(sketches, "roc_auc")
    exact = expected_pandas_df("model_ranking", medium_dir)
    best_model = sketches.select_best_model_by_auc(usable_scores(spark, medium_dir))
    assert [best_model] == list(exact[exact.is_best].model_name)


@pytest.mark.parametrize(("step", "winner"), [(1e-12, "crowded"), (-1e-12, "spread")])
def test_model_selection_uses_exact_auc_for_clustered_scores(spark, step, winner):
    labels = [0, 0, 1, 1]
    scores_by_model = {
        "crowded": [0.3 + step * n for n in range(4)],
        "spread": [0.1, 0.6, 0.4, 0.9],
    }
    scores = [
        score(idx, y_prob, labels[idx], model_name=name)
        for name, values in scores_by_model.items()
        for idx, y_prob in enumerate(values)
    ]
    assert (
        sketches.select_best_model_by_auc(make_df(spark, "holdout_scores", scores))
        == winner
    )


def test_downsampled_roc_points_are_exact_and_approximate_full_curve(spark, data_dir):
    downsampled_df = to_pandas(jobs.thinned_roc_points(spark, data_dir))
    full_df = expected_pandas_df("roc_points", data_dir).dropna(subset=["tpr", "fpr"])
    assert set(downsampled_df.model_name) == set(full_df.model_name)
    for name, curve in full_df.groupby("model_name"):
        sampled = downsampled_df[downsampled_df.model_name == name].sort_values(
            "point_no"
        )
        points = sampled[["fpr", "tpr"]].to_numpy()
        assert (
            list(sampled.point_no) == list(range(len(sampled))) and len(sampled) <= 250
        )
        assert points[[0, -1]].tolist() == [[0, 0], [1, 1]]
        assert sampled.score[1:].is_monotonic_decreasing
        assert len(
            sampled.merge(curve, on=["score", "fpr", "tpr"], validate="1:1")
        ) == len(sampled)
        distances = np.abs(
            curve[["fpr", "tpr"]].to_numpy()[:, np.newaxis] - points
        ).max(axis=2)
        assert distances.min(axis=1).max() < 0.01
