"""Comparisons of decisions between models, and of global versus per-branch thresholds."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.decisions import DECISIONS, decision
from loanscope.functions.sql import inline, named_columns, text
from loanscope.operators.lookups import join_model_stats
from loanscope.operators.ranking import roc_auc, count_labels_by_score
from loanscope.operators.thresholds import (
    at_best,
    best_thresholds,
    snapped_score,
    sweep,
    sweep_counts,
)
from loanscope.runtime import materialize
from loanscope.settings import DecisionPolicy


def pairwise_model_disagreement(scores: DataFrame, policy: DecisionPolicy) -> DataFrame:
    """Count loans and defaults for the four decision combinations of each pair of models.

    Each model uses the threshold that maximizes its intended profit. A loan has at most one score
    per model, and loans are aggregated by decision pattern before pairs are formed, so the scores
    are shuffled once and no self-join is needed.
    """
    thresholds = best_thresholds(sweep(scores, policy)).select(
        "model_name", "t_intended"
    )
    vote_expr = "struct(model_name, y_prob >= t_intended AS rejects, is_default)"
    pattern_counts = (
        join_model_stats(scores, thresholds)
        .selectExpr("application_id", f"{vote_expr} AS vote")
        .repartition("application_id")
        .groupBy("application_id")
        .agg(*named_columns(votes="sort_array(collect_list(vote))"))
        .groupBy("votes")
        .agg(*named_columns(n="count(*)"))
    )
    decision_pairs = inline(
        {"decision_a": text(a), "decision_b": text(b)}
        for a, b in product(DECISIONS, DECISIONS)
    )
    matches_pair = (
        f"decision_a = {decision('a.rejects')} AND decision_b = {decision('b.rejects')}"
    )
    return (
        pattern_counts.selectExpr("*", "posexplode(votes) AS (index, a)")
        .selectExpr("n", "a", "explode(slice(votes, index + 2, size(votes))) AS b")
        .selectExpr("*", decision_pairs)
        .groupBy(
            *named_columns(model_a="a.model_name", model_b="b.model_name"),
            "decision_a",
            "decision_b",
        )
        .agg(
            *named_columns(
                loans=f"sum(IF({matches_pair}, n, 0))",
                defaults=f"sum(IF({matches_pair}, n * a.is_default, 0))",
            )
        )
        .selectExpr("*", "try_divide(defaults, loans) AS default_rate")
    )


def thresholds_by_branch(scores: DataFrame, policy: DecisionPolicy) -> DataFrame:
    """Compute AUC and profit per model and branch, at the best branch and global thresholds.

    Scores with a null ``branch_id`` are grouped as a separate branch.
    """
    keys = ("model_name", "branch_id")
    class_sums = named_columns(
        non_defaults="sum(non_defaults)", defaults="sum(defaults)"
    )
    counts = materialize(count_labels_by_score(scores, keys))
    by_score = counts.withColumnRenamed("score", "y_prob")
    binned_counts = materialize(
        by_score.groupBy(*keys, *named_columns(score=snapped_score(policy))).agg(
            *class_sums
        )
    )
    global_counts = binned_counts.groupBy("model_name", "score").agg(*class_sums)
    global_thresholds = best_thresholds(sweep_counts(global_counts, policy)).select(
        "model_name", "t_intended"
    )
    profits = (
        sweep_counts(
            binned_counts.join(global_thresholds, "model_name"),
            policy,
            (*keys, "t_intended"),
        )
        .groupBy(*named_columns(model="model_name", branch="branch_id"), "t_intended")
        .agg(
            *named_columns(
                local_threshold=at_best("intended_profit"),
                local_profit="max(intended_profit)",
                global_profit="max(intended_profit) FILTER (WHERE threshold = t_intended)",
            )
        )
    )
    return (
        roc_auc(counts, keys)
        .join(profits, F.expr("model_name = model AND branch_id <=> branch"))
        .selectExpr(
            *keys,
            "defaults + non_defaults AS loans",
            "defaults",
            "auc",
            "local_threshold",
            "local_profit",
            "global_profit",
        )
    )
