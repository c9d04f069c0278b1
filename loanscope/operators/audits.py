"""Scorecard audits: backtesting, decision migration, serving skew and actual outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.decisions import is_rejected, profit, risk_band
from loanscope.functions.features import CREDIT_BANDS, FEATURE_NAMES, INDICATORS
from loanscope.functions.scorecard import Scorecard
from loanscope.functions.sql import array, double, inline, named_columns, sigmoid, text
from loanscope.operators.merging import (
    SUBMISSION_ORDER,
    get_latest_per_application,
    get_latest_reports,
)
from loanscope.operators.ordering import add_range_slices
from loanscope.operators.ranking import compute_auc_from_slices
from loanscope.operators.reshape import melt_numbers
from loanscope.operators.sampling import CLASS_COUNT_EXPRS
from loanscope.operators.scoring import add_channel, add_scores
from loanscope.runtime import create_empty_df
from loanscope.settings import DecisionPolicy

_MIGRATION_SCHEMA = (
    "scorecard_id bigint, old_band string, new_band string, "
    "submissions bigint, newly_rejected bigint, newly_approved bigint"
)


def _id_at_slot(scorecards: Sequence[Scorecard]) -> str:
    return f"bigint({array(f'{card.scorecard_id}L' for card in scorecards)}[slot])"


def _threshold_at_slot(scorecards: Sequence[Scorecard]) -> str:
    return f"double({array(double(card.threshold) for card in scorecards)}[slot])"


def _score_and_deduplicate(
    applicants: DataFrame, probability_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each submission's probabilities, deduplicating after scoring, when rows are narrow."""
    scored = add_scores(applicants, probability_exprs)
    return scored.select("submission_id", *probability_exprs).distinct()


def _counts_by_segment(scores: DataFrame) -> DataFrame:
    """Count labels by score for each credit band and for 'all', range-sliced with a single sort."""
    count_exprs, segments = {}, []
    for band_index, band in enumerate(CREDIT_BANDS.labels):
        count_columns = {
            class_name: f"{class_name}_{band_index}" for class_name in CLASS_COUNT_EXPRS
        }
        for label, name in enumerate(count_columns.values()):
            count_exprs[name] = (
                f"count_if(is_default = {label} AND {CREDIT_BANDS.contains(band)})"
            )
        segments.append({"segment": text(band), **count_columns})
    overall = {
        class_name: " + ".join(band[class_name] for band in segments)
        for class_name in CLASS_COUNT_EXPRS
    }
    per_score = scores.groupBy("slot", *named_columns(score="double(value)")).agg(
        *named_columns(**count_exprs)
    )
    return (
        add_range_slices(per_score, ["slot"], [F.desc("score")])
        .repartition("_slice")
        .selectExpr("*", inline([*segments, {"segment": text("all"), **overall}]))
        .filter("defaults + non_defaults > 0")
    )


def backtest(
    loans: DataFrame, scorecards: Sequence[Scorecard], policy: DecisionPolicy
) -> DataFrame:
    """Compute each scorecard's approvals, profit and AUC on valid loans, by credit band and 'all'."""
    log_odds = {
        f"log_odds_{slot}": card.log_odds() for slot, card in enumerate(scorecards)
    }
    scored = add_scores(loans, log_odds)
    scores = melt_numbers(scored, list(log_odds), keep=["is_default", "credit_score"])
    is_approved = f"{sigmoid('score')} < {_threshold_at_slot(scorecards)}"
    return compute_auc_from_slices(
        _counts_by_segment(scores),
        ("slot", "segment"),
        repaid=f"IF({is_approved}, non_defaults, 0)",
        defaulted=f"IF({is_approved}, defaults, 0)",
    ).selectExpr(
        f"{_id_at_slot(scorecards)} AS scorecard_id",
        "segment",
        "defaults + non_defaults AS loans",
        "defaults",
        "repaid + defaulted AS approved",
        "defaulted AS approved_defaults",
        f"{profit('repaid', 'defaulted', policy)} AS intended_profit",
        "auc",
    )


def decision_migration_matrix(
    applicants: DataFrame, scorecards: Sequence[Scorecard]
) -> DataFrame:
    """Count risk band and decision changes between each older scorecard and the last one."""
    if len(scorecards) < 2:
        return create_empty_df(applicants.sparkSession, _MIGRATION_SCHEMA)
    *older, current = scorecards
    old_probabilities = {
        f"before_{slot}": card.probability() for slot, card in enumerate(older)
    }
    scored = _score_and_deduplicate(
        applicants, {**old_probabilities, "y_prob": current.probability()}
    )
    was_rejected = f"(value >= {_threshold_at_slot(older)})"
    now_rejected = is_rejected("y_prob", current.threshold)
    group_keys = named_columns(
        scorecard_id=_id_at_slot(older),
        old_band=risk_band("value"),
        new_band=risk_band("y_prob"),
    )
    return (
        melt_numbers(scored, list(old_probabilities), keep=["y_prob"])
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                submissions="count(*)",
                newly_rejected=f"count_if({now_rejected} AND NOT {was_rejected})",
                newly_approved=f"count_if({was_rejected} AND NOT {now_rejected})",
            )
        )
    )


def measure_serving_skew(applicants: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Measure how decisions would change if scoring omitted the indicators, the scaling or both."""
    non_indicator_features = [name for name in FEATURE_NAMES if name not in INDICATORS]
    faults = {
        "no_indicators": scorecard.probability(non_indicator_features),
        "no_scaling": scorecard.without_scaling().probability(),
        "both": scorecard.without_scaling().probability(non_indicator_features),
    }
    scored = _score_and_deduplicate(
        applicants, {**faults, "y_prob": scorecard.probability()}
    )
    baseline_rejected = is_rejected("y_prob", scorecard.threshold)
    skew_metrics = []
    for fault in faults:
        skewed_prob = f"`{fault}`"
        skewed_rejected = is_rejected(skewed_prob, scorecard.threshold)
        skew_metrics.append(
            {
                "fault": text(fault),
                "submissions": "count(*)",
                "wrongly_rejected": f"count_if({skewed_rejected} AND NOT {baseline_rejected})",
                "wrongly_approved": f"count_if({baseline_rejected} AND NOT {skewed_rejected})",
                "band_changes": f"count_if({risk_band(skewed_prob)} != {risk_band('y_prob')})",
                "mean_abs_shift": f"avg(abs({skewed_prob} - y_prob))",
            }
        )
    return scored.selectExpr(inline(skew_metrics))


def compare_decisions_to_outcomes(
    decisions: DataFrame,
    outcomes: DataFrame,
    branches: DataFrame,
    policy: DecisionPolicy,
) -> DataFrame:
    """Aggregate outcomes by channel, risk band and decision.

    Uses each application's latest submission and latest repayment report.
    """
    keys = ["branch_id", "risk_band", "decision"]
    count_exprs = {
        "applications": "count(*)",
        "with_outcome": "count(is_default)",
        "defaults": "count_if(is_default = 1)",
    }
    by_branch = (
        get_latest_per_application(decisions, SUBMISSION_ORDER, keys)
        .join(get_latest_reports(outcomes), "application_id", "left")
        .groupBy(*keys)
        .agg(*named_columns(**count_exprs))
    )
    profit_expr = profit("with_outcome - defaults", "defaults", policy)
    return (
        add_channel(by_branch, branches)
        .groupBy("channel_type", "risk_band", "decision")
        .agg(*named_columns(**{name: f"sum({name})" for name in count_exprs}))
        .selectExpr(
            "*",
            "try_divide(defaults, with_outcome) AS default_rate",
            f"IF(decision = 'APPROVE', {profit_expr}, 0) AS profit",
        )
    )
