"""Test that tree models depend only on data and settings, not on core count or concurrent fits."""

from dataclasses import replace

import pytest

from loanscope import jobs
from loanscope.functions.features import STANDARD_FEATURES
from loanscope.models.fitting import MAX_ROWS_PER_TASK, task_count
from loanscope.models.selection import materialize_split_vectors
from loanscope.operators.sampling import stratified_train_test_split
from loanscope.settings import Boosting, Forest, SamplingSettings, Settings
from loanscope.sources.tables import valid_loans
from tests.builders import read_records, write_tables

SMALL_SETTINGS = Settings(
    forest=Forest(trees=6),
    boosting=Boosting(stages=3),
    sampling=SamplingSettings(folds=2),
)


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    """Write a dataset with over 10,000 training rows, so that Spark samples split candidates."""
    loans = read_records(medium_dir, "loans")
    extra_loans = [
        loan | {"application_id": -1 - n, "annual_income": 20_000 + 7 * n}
        for n, loan in enumerate(loans)
    ]
    return write_tables(tmp_path_factory.mktemp("doubled"), loans=loans + extra_loans)


@pytest.fixture(scope="module")
def alone(spark, data_dir):
    """Return the test-set scores of each tree model when fitted in isolation."""
    return {
        name: job(spark, data_dir, SMALL_SETTINGS)
        .filter("split = 'test'")
        .drop("split")
        .collect()
        for name, job in [
            (Forest.name, jobs.forest_scores),
            (Boosting.name, jobs.boosting_scores),
        ]
    }


def test_task_count_scales_with_row_count():
    assert [task_count(row_count) for row_count in (0, 1_000, 75_000, 3_000_000)] == [
        1,
        1,
        8,
        49,
    ]
    assert task_count(10**11) == 10**11 // MAX_ROWS_PER_TASK


def test_materialized_vectors_exclude_string_columns(spark, small_dir):
    split = stratified_train_test_split(
        valid_loans(spark, small_dir), SMALL_SETTINGS.sampling
    )
    vectors_df = materialize_split_vectors(split, STANDARD_FEATURES)
    assert vectors_df.columns == ["application_id", "is_default", "fold", "features"]
