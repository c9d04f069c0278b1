"""Evaluation without sorting the scores: one scan sketches the quantiles, another counts each bin.

Bins are quantile-based rather than fixed-width, so the error bounds hold even for skewed or tied
scores. The number of bins per model is bounded, so an ordinary window function can handle them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import array, double, named_columns
from loanscope.operators.binning import add_bin
from loanscope.operators.lookups import join_model_stats
from loanscope.operators.ordering import CUMULATIVE_FRAME
from loanscope.operators.ranking import (
    TOTAL_PAIRS_EXPR,
    AUC_EXPR,
    select_best_model,
    compute_ranking_metrics,
    roc_auc,
    count_labels_by_score,
)
from loanscope.operators.sampling import CLASS_COUNT_EXPRS

# An approximate quantile has a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 20_000

# With this many bins, at most 0.06% of the defaults lie strictly between two edges. That bounds the
# AUC error by 0.0003 and the average precision error by 0.004.
_RANKING_BINS = 2000

# Keeps under 1% of either class strictly between two points of a downsampled ROC curve.
_ROC_PLOT_BINS = 120

# Equal-width probability bins used to bound the AUC, typically to within 0.001.
_AUC_BOUND_BINS = 4096
_ROUNDING_TOLERANCE = 1e-9


def _class_quantiles_expr(label: int, num_bins: int) -> str:
    """Return an aggregate expression for one class's score quantiles, including its min and max."""
    probabilities = array(double(step / num_bins) for step in range(num_bins + 1))
    return f"percentile_approx(IF(is_default = {label}, y_prob, NULL), {probabilities}, {_PERCENTILE_ACCURACY})"


def _bin_scores(scores_df: DataFrame, edges: str, max_edges: int) -> DataFrame:
    """Add each model's bin ``edges``, given as an aggregate expression, and each score's ``bin_no``."""
    edges_df = scores_df.groupBy("model_name").agg(*named_columns(edges=edges))
    return add_bin(join_model_stats(scores_df, edges_df), "y_prob", max_edges)


def _build_binned_curve(counts: DataFrame) -> DataFrame:
    model_window = "PARTITION BY model_name"
    cumulative_window = f"{model_window} ORDER BY score DESC {CUMULATIVE_FRAME}"
    return counts.selectExpr(
        "*",
        f"sum(defaults) OVER ({cumulative_window}) AS tp",
        f"sum(non_defaults) OVER ({cumulative_window}) AS fp",
        f"sum(defaults) OVER ({model_window}) AS total_defaults",
        f"sum(non_defaults) OVER ({model_window}) AS total_non_defaults",
    )


def approximate_ranking_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute each model's exact counts and its approximate AUC and average precision.

    Both metrics change only at the scores of defaults, so the bin edges are quantiles of those.
    Scores equal to an edge get their own bin, which keeps heavily tied scores exact.
    """
    binned_df = _bin_scores(
        scores_df, _class_quantiles_expr(1, _RANKING_BINS), _RANKING_BINS + 1
    )
    counts = count_labels_by_score(
        binned_df, score="2 * bin_no - IF(y_prob = get(edges, bin_no - 1), 1, 0)"
    )
    return compute_ranking_metrics(_build_binned_curve(counts)).drop("mean_prob")


def compute_auc_bounds(scores_df: DataFrame) -> DataFrame:
    """Compute ``auc_low`` and ``auc_high`` bounds on the exact AUC of each model with both classes.

    A single scan counts the scores in equal-width bins. Only pairs of unequal scores in the same
    bin are unresolved, so the bounds always hold but widen when the scores are concentrated.
    """
    unresolved_pairs = (
        "IF(min(y_prob) = max(y_prob), 0D, double({defaults}) * {non_defaults})"
    )
    counts = scores_df.groupBy(
        "model_name", *named_columns(score=f"int(y_prob * {_AUC_BOUND_BINS})")
    ).agg(
        *named_columns(
            **CLASS_COUNT_EXPRS, open_pairs=unresolved_pairs.format(**CLASS_COUNT_EXPRS)
        )
    )
    margin_expr = f"try_divide(sum(open_pairs) / 2, {TOTAL_PAIRS_EXPR}) + {double(_ROUNDING_TOLERANCE)}"
    return (
        _build_binned_curve(counts)
        .groupBy("model_name")
        .agg(*named_columns(auc=AUC_EXPR, margin=margin_expr))
        .filter("auc IS NOT NULL")
        .selectExpr("model_name", "auc - margin AS auc_low", "auc + margin AS auc_high")
    )


def select_best_model_by_auc(scores_df: DataFrame) -> str | None:
    """Return the best model by exact AUC, sorting the scores only if the top AUC bounds overlap."""
    top_models = compute_auc_bounds(scores_df).orderBy(F.desc("auc_high")).take(2)
    if not top_models:
        return None
    if len(top_models) == 1 or top_models[0].auc_low > top_models[1].auc_high:
        return top_models[0].model_name
    return select_best_model(roc_auc(count_labels_by_score(scores_df)))


def downsample_roc_curve(scores_df: DataFrame) -> DataFrame:
    """Return up to 243 exact ROC points per model with both classes, within 0.01 of the full curve."""
    class_quantiles = ", ".join(
        _class_quantiles_expr(label, _ROC_PLOT_BINS) for label in (0, 1)
    )
    binned_df = _bin_scores(
        scores_df, f"sort_array(concat({class_quantiles}))", 2 * (_ROC_PLOT_BINS + 1)
    )
    point = "struct(score, fp / total_non_defaults AS fpr, tp / total_defaults AS tpr)"
    origin = "struct(double(NULL) AS score, 0D AS fpr, 0D AS tpr)"
    return (
        _build_binned_curve(
            count_labels_by_score(binned_df, score="get(edges, bin_no - 1)")
        )
        .filter("total_defaults > 0 AND total_non_defaults > 0")
        .groupBy("model_name")
        .agg(
            *named_columns(
                points=f"array_prepend(sort_array(collect_list({point}), false), {origin})"
            )
        )
        .selectExpr("model_name", "posexplode(points) AS (point_no, point)")
        .select("model_name", "point_no", "point.*")
    )


def estimate_approval_cutoffs(
    scores_df: DataFrame, target_percents: Sequence[int]
) -> DataFrame:
    """Estimate the score cutoff per model and target approval rate, with exact counts below it."""
    targets = sorted(target_percents)
    target_rates = array(double(percent / 100) for percent in targets)
    binned_df = _bin_scores(
        scores_df,
        f"percentile_approx(y_prob, {target_rates}, {_PERCENTILE_ACCURACY})",
        len(targets),
    )
    cutoffs_expr = array(f"min(edges[{index}])" for index in range(len(targets)))
    return (
        binned_df.groupBy("model_name", "bin_no")
        .agg(
            *named_columns(
                loans="count(*)", defaults="sum(is_default)", cutoffs=cutoffs_expr
            )
        )
        .selectExpr("*", "posexplode(cutoffs) AS (target_no, cutoff)")
        .groupBy(
            "model_name",
            *named_columns(target_percent=f"{array(map(str, targets))}[target_no]"),
        )
        .agg(
            *named_columns(
                loans="sum(loans)",
                cutoff="min(cutoff)",
                approved="sum(IF(bin_no <= target_no, loans, 0))",
                approved_defaults="sum(IF(bin_no <= target_no, defaults, 0))",
            )
        )
    )
