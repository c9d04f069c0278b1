"""Ranking metrics for default scores: exact AUC, average precision and confidence intervals.

All metrics build on ``count_labels_by_score``. It aggregates tied scores map-side, before the first
shuffle, so a very common score causes no skew and ties are handled exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import array, named_columns, text
from loanscope.operators.ordering import (
    CUMULATIVE_FRAME,
    across_slices_window,
    add_range_slices,
    add_running_totals,
    within_slice_window,
)
from loanscope.operators.sampling import CLASS_COUNT_EXPRS
from loanscope.settings import MODEL_NAMES

MODEL_KEYS = ("model_name",)

# Concordant (default, non-default) pairs for a row's non-defaults, given ``tp`` defaults at or above
# its score; ties count half. Pair counts are doubles, as a few billion loans would overflow a bigint.
_CONCORDANT_PAIRS_EXPR = "non_defaults * (tp - defaults / 2)"
TOTAL_PAIRS_EXPR = "double(sum(defaults)) * sum(non_defaults)"
AUC_EXPR = f"try_divide(sum({_CONCORDANT_PAIRS_EXPR}), {TOTAL_PAIRS_EXPR})"


def count_labels_by_score(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, score: str = "y_prob"
) -> DataFrame:
    """Count ``defaults`` and ``non_defaults`` per group and distinct ``score``."""
    return scores_df.groupBy(*keys, *named_columns(score=score)).agg(
        *named_columns(**CLASS_COUNT_EXPRS)
    )


def roc_auc(
    counts_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, **extra_sums: str
) -> DataFrame:
    """Compute each group's class counts and exact ``auc``, which is null if a class is missing.

    Each of ``extra_sums`` is an expression over ``counts_df`` to sum per group in the same pass.
    """
    return compute_auc_from_slices(
        add_range_slices(counts_df, keys, [F.desc("score")]), keys, **extra_sums
    )


def compute_auc_from_slices(
    sliced_df: DataFrame, keys: Sequence[str], **extra_sums: str
) -> DataFrame:
    """Compute ``roc_auc`` from counts already sliced by ``add_range_slices`` on descending score.

    The counts may be sliced by ``keys`` or by a coarser grouping. Pair counts within and across
    slices are additive, so unlike a full curve this needs no checkpoint.
    """
    sum_exprs = {name: f"sum({name})" for name in (*CLASS_COUNT_EXPRS, *extra_sums)}
    per_slice_df = (
        sliced_df.selectExpr(
            "*",
            f"sum(defaults) OVER ({within_slice_window(keys)} {CUMULATIVE_FRAME}) AS tp",
        )
        .select("*", *named_columns(**extra_sums))
        .groupBy("_slice", *keys)
        .agg(*named_columns(**sum_exprs, pairs_won=f"sum({_CONCORDANT_PAIRS_EXPR})"))
    )
    earlier_defaults = f"double(sum(defaults) OVER ({across_slices_window(keys)} {CUMULATIVE_FRAME}) - defaults)"
    auc_expr = f"try_divide(sum(pairs_won + non_defaults * earlier_defaults), {TOTAL_PAIRS_EXPR})"
    return (
        per_slice_df.selectExpr("*", f"{earlier_defaults} AS earlier_defaults")
        .groupBy(*keys)
        .agg(*named_columns(**sum_exprs, auc=auc_expr))
    )


def build_score_curve(
    counts_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute cumulative counts per group by descending score, numbering the rows in ``point_no``.

    ``tp`` and ``fp`` count the defaults and non-defaults at or above each score. The ``total_`` and
    ``next_`` columns come from ``add_running_totals``.
    """
    points_df = counts_df.selectExpr("*", "1L AS points")
    totals_df = add_running_totals(
        points_df, keys, [F.desc("score")], ["points", *CLASS_COUNT_EXPRS]
    )
    return totals_df.withColumnsRenamed(
        {
            "running_points": "point_no",
            "running_defaults": "tp",
            "running_non_defaults": "fp",
        }
    )


def compute_ranking_metrics(
    curve_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute each group's size, mean score, AUC and average precision from a score curve.

    Average precision is the step sum. Spark ML's ``areaUnderPR`` interpolates and comes out higher.
    """
    return curve_df.groupBy(*keys).agg(
        *named_columns(
            loans="sum(defaults + non_defaults)",
            defaults="sum(defaults)",
            mean_prob="sum(score * (defaults + non_defaults)) / sum(defaults + non_defaults)",
            auc=AUC_EXPR,
            average_precision="try_divide(sum(defaults * (tp / (tp + fp))), sum(defaults))",
        )
    )


def compute_auc_intervals(
    curve_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute the AUC and its 95% confidence interval for groups with two or more loans per class.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988), which needs no resampling:
    each loan's placement value (its share of concordant pairs) comes directly from the curve.
    """
    placements_df = curve_df.filter(
        "total_defaults >= 2 AND total_non_defaults >= 2"
    ).selectExpr(
        "*",
        "1 - (fp - non_defaults / 2) / total_non_defaults AS share_of_defaults",
        "(tp - defaults / 2) / total_defaults AS share_of_non_defaults",
    )
    variances = []
    for count_col in CLASS_COUNT_EXPRS:
        mean = f"sum({count_col} * share_of_{count_col}) / sum({count_col})"
        mean_square = (
            f"sum({count_col} * pow(share_of_{count_col}, 2)) / sum({count_col})"
        )
        variances.append(
            f"greatest({mean_square} - pow({mean}, 2), 0) / (sum({count_col}) - 1)"
        )
    estimates_df = placements_df.groupBy(*keys).agg(
        *named_columns(
            defaults="sum(defaults)",
            non_defaults="sum(non_defaults)",
            auc=AUC_EXPR,
            std_error=f"sqrt({' + '.join(variances)})",
        )
    )
    return estimates_df.selectExpr(
        "*",
        "greatest(auc - 1.96D * std_error, 0) AS auc_low",
        "least(auc + 1.96D * std_error, 1) AS auc_high",
    )


def select_best_model(metrics_df: DataFrame, by: str = "auc") -> str | None:
    """Return the name of the model with the highest metric, or None if no model has a value.

    Ties are broken by the order of ``MODEL_NAMES``; unlisted names follow in code point order.
    """
    priority = F.expr(
        f"array_position({array(map(text, reversed(MODEL_NAMES)))}, model_name)"
    )
    ranked_df = metrics_df.filter(f"{by} IS NOT NULL").orderBy(
        F.desc(by), priority.desc(), "model_name"
    )
    best_row = ranked_df.select("model_name").first()
    return best_row.model_name if best_row else None


def is_model(model_name: str | None) -> Column:
    """Return a null-safe predicate for the given model's rows; None matches no named model."""
    return F.col("model_name").eqNullSafe(model_name)
