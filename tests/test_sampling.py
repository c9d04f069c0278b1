"""Test that splits and folds are exactly sized, pseudo-random and independent of row order."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanscope import jobs
from loanscope.functions.features import FEATURE_NAMES
from loanscope.operators import sampling
from loanscope.operators.sampling import (
    TEST_FOLD,
    ClassSizes,
    assign_stratified_folds,
    compute_fold_sizes,
)
from loanscope.settings import SamplingSettings
from loanscope.sources.tables import valid_loans
from loanscope.sources.workspace import Workspace
from tests.builders import make_df, make_loan
from tests.comparing import expected_pandas_df, to_pandas


def folds_by_id(assignment):
    return dict(assignment.rows.select("application_id", "fold").collect())


@given(st.integers(0, 10**13), st.integers(1, 10**13), st.integers(1, 7))
def test_fold_sizes_are_accurate_to_within_one_row(non_defaults, defaults, folds):
    total = ClassSizes(non_defaults, defaults)
    sizes = compute_fold_sizes(total, SamplingSettings(folds=folds))
    assert tuple(map(sum, zip(*sizes.values(), strict=True))) == total
    test_size = sizes.pop(TEST_FOLD)
    assert test_size.rows == -(-total.rows // 5)
    assert (
        -0.5
        <= test_size.defaults - Fraction(test_size.rows * defaults, total.rows)
        < 0.5
    )
    for counts in zip(*((*size, size.rows) for size in sizes.values()), strict=True):
        assert min(counts) >= 0 and max(counts) - min(counts) <= 1


@pytest.mark.parametrize(
    ("good", "bad"), [(0, 0), (1, 0), (0, 3), (3, 1), (6, 2), (150, 13)]
)
def test_assigned_folds_match_computed_sizes(spark, good, bad):
    ids = [-(2**63), 2**63 - 1, *range(good + bad)]
    loans = [make_loan(ids[n], is_default=int(n >= good)) for n in range(good + bad)]
    assigned = assign_stratified_folds(
        make_df(spark, "loans", loans), SamplingSettings()
    ).rows.collect()
    counts = Counter((row.fold, row.is_default) for row in assigned)
    for fold, size in compute_fold_sizes(
        ClassSizes(good, bad), SamplingSettings()
    ).items():
        assert (counts[fold, 0], counts[fold, 1]) == size


def test_multi_pass_search_assigns_same_folds(spark, small_dir, monkeypatch):
    loans = valid_loans(spark, small_dir)
    baseline = folds_by_id(assign_stratified_folds(loans, SamplingSettings()))
    monkeypatch.setattr(sampling, "_FIRST_BITS", 1)
    monkeypatch.setattr(sampling, "_CLOSER_BITS", 2)
    assert folds_by_id(assign_stratified_folds(loans, SamplingSettings())) == baseline


def test_fold_assignment_depends_on_seed_but_not_row_order(spark, small_dir):
    loans = valid_loans(spark, small_dir)
    baseline = folds_by_id(assign_stratified_folds(loans, SamplingSettings()))
    assert (
        folds_by_id(
            assign_stratified_folds(loans.repartition(7, "age"), SamplingSettings())
        )
        == baseline
    )
    assert (
        folds_by_id(assign_stratified_folds(loans, SamplingSettings(seed=1)))
        != baseline
    )


def test_split_and_folds_are_uncorrelated_with_loan_attributes(spark, medium_dir):
    loans = expected_pandas_df("valid_loans", medium_dir)
    split = to_pandas(jobs.stratified_split(spark, medium_dir))
    folds = to_pandas(jobs.stratified_folds(spark, medium_dir))
    assigned = loans.merge(split, validate="1:1").merge(folds, validate="1:1")
    assert len(assigned) == len(loans) == len(split) == len(folds)
    assert np.ptp(assigned.fold.value_counts()) <= 1
    assigned["is_test"] = assigned.split == "test"
    for _, class_df in assigned.groupby("is_default"):
        assert set(class_df.class_test_rows) == {class_df.is_test.sum()}
        assert set(class_df.class_rows) == {len(class_df)}
        assert np.ptp(np.bincount(class_df.fold, minlength=5)) <= 1
    for column in ("application_id", "applied_at", "branch_id", "credit_score"):
        for assignment_column in ("is_test", "fold"):
            assert (
                abs(assigned[column].rank().corr(assigned[assignment_column]))
                < 4 / len(assigned) ** 0.5
            )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_both_splits_are_scaled_with_train_statistics(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    prepared = to_pandas(jobs.training_set_prepare(spark, data_dir, tmp_path))
    prepared = prepared.set_index("application_id").sort_index()
    raw = (
        expected_pandas_df("feature_table_build", data_dir)
        .set_index("application_id")
        .sort_index()
    )
    raw = raw[list(FEATURE_NAMES)].astype(float)
    train = raw[prepared.split == "train"]
    divisor = train.std(ddof=0).where(train.nunique() > 1, 1)
    np.testing.assert_allclose(
        prepared[raw.columns], (raw - train.mean()) / divisor, atol=1e-9
    )
    saved_scaling = to_pandas(
        Workspace(spark, tmp_path).read_table("training_scaling")
    ).sort_values("slot")
    assert tuple(saved_scaling.feature) == FEATURE_NAMES
    np.testing.assert_allclose(saved_scaling.divisor, divisor)


def test_training_set_handles_single_loan_and_empty_input(
    spark, one_class_dir, empty_dir
):
    prepared = jobs.training_set_prepare(spark, one_class_dir)
    assert [row.split for row in prepared.collect()] == ["test"]
    assert jobs.training_set_prepare(spark, empty_dir).isEmpty()
