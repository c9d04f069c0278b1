"""Out-of-time validation of the logistic model: train on earlier loans and test on later ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from math import floor
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanscope.functions.dates import utc_year
from loanscope.functions.scorecard import Scorecard
from loanscope.functions.sql import named_columns
from loanscope.models.fitting import fit_scorecard
from loanscope.models.selection import run_fits
from loanscope.operators.ordering import find_value_at_rank
from loanscope.operators.ranking import roc_auc, count_labels_by_score
from loanscope.operators.reshape import melt_numbers, slot_name_expr
from loanscope.operators.sampling import (
    CLASS_COUNT_EXPRS,
    TEST_FOLD,
    ClassSizes,
    FoldAssignment,
    count_classes,
)
from loanscope.operators.scoring import add_scores
from loanscope.runtime import materialize, create_small_df
from loanscope.settings import SamplingSettings, Settings

_YEARLY_SCHEMA = (
    "test_year int, train_rows bigint, test_rows bigint, test_defaults bigint, "
    "train_auc double, test_auc double"
)


def split_by_time(loans: DataFrame, sampling: SamplingSettings) -> FoldAssignment:
    """Assign the newest loans to the test set and the rest to one fold. Null dates sort as oldest."""
    micros_expr = f"coalesce(unix_micros(applied_at), {-(2**63)}L)"
    timeline_df = materialize(
        loans.selectExpr(f"{micros_expr} AS moment", "application_id", "is_default")
    )
    total_sizes = count_classes(timeline_df)
    train_rows = floor(total_sizes.rows * (1 - sampling.test_fraction))
    if not train_rows:
        return FoldAssignment(
            loans.selectExpr("*", f"{TEST_FOLD} AS fold"),
            total_sizes,
            total_sizes,
            (ClassSizes(0, 0),),
        )
    cutoff_micros, tie_rank = find_value_at_rank(timeline_df, "moment", train_rows)
    cutoff_id, _ = find_value_at_rank(
        timeline_df.filter(f"moment = {cutoff_micros}L"), "application_id", tie_rank
    )

    def is_after_cutoff(time_expr: str) -> str:
        return f"{time_expr} > {cutoff_micros}L OR {time_expr} = {cutoff_micros}L AND application_id > {cutoff_id}L"

    test_sizes = count_classes(timeline_df.filter(is_after_cutoff("moment")))
    folds_df = loans.selectExpr(
        "*", f"IF({is_after_cutoff(micros_expr)}, {TEST_FOLD}, 0) AS fold"
    )
    return FoldAssignment(
        folds_df, total_sizes, test_sizes, (total_sizes.without(test_sizes),)
    )


def compute_scorecard_aucs(
    loans: DataFrame, scorecards: Mapping[str, Scorecard]
) -> dict[str, float]:
    """Compute the ROC AUC of each scorecard's log-odds in a single scan of ``loans``."""
    names = list(scorecards)
    scored_df = add_scores(
        loans, {name: scorecard.log_odds() for name, scorecard in scorecards.items()}
    )
    counts_df = count_labels_by_score(
        melt_numbers(scored_df, names, keep=["is_default"]), ["slot"], "value"
    )
    return dict(
        roc_auc(counts_df, ["slot"]).selectExpr(slot_name_expr(names), "auc").collect()
    )


def filter_loans_until(loans: DataFrame, end_micros: int) -> DataFrame:
    """Filter to loans applied for at or before ``end_micros``. The predicate allows file skipping."""
    return loans.filter(f"applied_at <= timestamp_micros({end_micros}L)")


class _Period(NamedTuple):
    """A range of consecutive years: its class counts and last application time in epoch microseconds."""

    sizes: ClassSizes
    end: int


def _validate_year(
    loans: DataFrame, year: int, train: _Period, test: _Period, settings: Settings
) -> tuple[int, int, int, int, float, float]:
    scorecard = fit_scorecard(
        settings.logistic, filter_loans_until(loans, train.end), train.sizes
    )
    is_test_expr = f"unix_micros(applied_at) > {train.end}L AS is_test"
    eval_df = filter_loans_until(loans, test.end).selectExpr("*", is_test_expr)
    scored_df = add_scores(eval_df, {"log_odds": scorecard.log_odds()})
    counts_df = count_labels_by_score(scored_df, ["is_test"], "log_odds")
    auc = dict(roc_auc(counts_df, ["is_test"]).select("is_test", "auc").collect())
    return (
        year,
        train.sizes.rows,
        test.sizes.rows,
        test.sizes.defaults,
        auc[False],
        auc[True],
    )


def validate_by_year(loans: DataFrame, settings: Settings) -> DataFrame:
    """Run expanding-window validation: test on each year after training on all earlier years.

    A year is skipped if either class has fewer than ``min_class_rows`` training or test rows.
    """
    yearly_df = (
        loans.filter("applied_at IS NOT NULL")
        .groupBy(*named_columns(year=utc_year("applied_at")))
        .agg(*named_columns(end="max(unix_micros(applied_at))", **CLASS_COUNT_EXPRS))
    )
    fits, train = [], _Period(ClassSizes(0, 0), 0)
    for year, end_micros, *class_counts in sorted(yearly_df.collect()):
        test = _Period(ClassSizes(*class_counts), end_micros)
        if min(*train.sizes, *test.sizes) >= settings.min_class_rows:
            fits.append(partial(_validate_year, loans, year, train, test, settings))
        train = _Period(train.sizes.plus(test.sizes), end_micros)
    spark = loans.sparkSession
    return create_small_df(
        spark, run_fits(spark, fits, train.sizes.rows, settings), _YEARLY_SCHEMA
    )
