"""Test distributed isotonic regression against the max-min formula."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanscope import jobs
from loanscope.operators import calibration
from loanscope.runtime import create_small_df
from tests.comparing import expected_pandas_df, to_pandas


def brute_force_isotonic_fit(loan_counts, default_counts):
    """Fit each score i as the max over start <= i of the min over end >= i of the pooled rate."""
    fitted = np.zeros(len(loan_counts))
    for start in range(len(loan_counts)):
        rates = np.cumsum(default_counts[start:]) / np.cumsum(loan_counts[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


def assert_calibrates(spark, data_dir):
    result = to_pandas(jobs.score_recalibration(spark, data_dir))
    usable_scores = expected_pandas_df("usable_scores", data_dir)
    assert set(result.model_name) == set(usable_scores.model_name)
    for name, scores in usable_scores.groupby("model_name"):
        counts = scores.groupby("y_prob").is_default.agg(["size", "sum"]).reset_index()
        fitted = result[result.model_name == name].sort_values("score")
        np.testing.assert_array_equal(fitted[["score", "loans", "defaults"]], counts)
        expected = brute_force_isotonic_fit(
            counts["size"].to_numpy(), counts["sum"].to_numpy()
        )
        np.testing.assert_allclose(fitted.calibrated_prob, expected, atol=1e-12)


@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any), min_size=1)
)
def test_block_starts_match_brute_force_fit(counts):
    loans = np.sum(counts, axis=1)
    defaults = np.array(counts)[:, 1]
    starts = calibration.find_isotonic_block_starts(loans, defaults)
    assert list(starts) == list(
        np.unique(brute_force_isotonic_fit(loans, defaults), return_index=True)[1]
    )


def test_long_increasing_run_is_pooled_in_one_pass():
    steps = 300_000
    loans = np.r_[np.full(steps, steps), 10**17]
    defaults = np.r_[1 : steps + 1, 0]
    assert list(calibration.find_isotonic_block_starts(loans, defaults)) == [0]


def test_calibrates_typical_and_empty_tables(spark, medium_dir, empty_dir):
    assert_calibrates(spark, medium_dir)
    assert_calibrates(spark, empty_dir)


@pytest.mark.usefixtures("tiny_slices")
def test_merges_blocks_over_multiple_levels(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(calibration, "_FAN_IN", 2)
    assert_calibrates(spark, awkward_dir)


@pytest.mark.usefixtures("tiny_slices")
def test_heavily_weighted_score_pools_all_lower_slices(spark):
    increasing_rows = [("m", step / 100, 50 - step, step) for step in range(1, 50)]
    schema = "model_name string, score double, non_defaults bigint, defaults bigint"
    counts_df = create_small_df(
        spark, [*increasing_rows, ("m", 0.99, 10**6, 0)], schema
    )
    fitted = {
        row.calibrated_prob
        for row in calibration.fit_isotonic_calibration(counts_df).collect()
    }
    assert fitted == {sum(range(50)) / (49 * 50 + 10**6)}
