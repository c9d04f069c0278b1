"""Scorecard decisions and rejection reasons for applicants. Each row is scored independently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanscope.functions.attributes import APPLICANT_RULES, ATTRIBUTE_TYPES
from loanscope.functions.decisions import DECISION_COLUMNS, is_rejected, decision_exprs
from loanscope.functions.features import DERIVED_FEATURES, FEATURE_NAMES
from loanscope.functions.scorecard import Scorecard
from loanscope.functions.sql import (
    aliased_exprs,
    array,
    isolate_codegen,
    identifier,
    text,
)
from loanscope.operators.features import add_features
from loanscope.operators.quality import validate

MAX_REJECTION_REASONS = 3


def add_scores(applicants_df: DataFrame, score_exprs: Mapping[str, str]) -> DataFrame:
    """Add a column for each named expression over the features, such as a scorecard probability."""
    scored_df = add_features(applicants_df)
    for name, expression in score_exprs.items():
        scored_df = scored_df.selectExpr(
            "*", f"{isolate_codegen(expression)} AS {identifier(name)}"
        )
    return scored_df.drop(*DERIVED_FEATURES)


def decide(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Replace ``y_prob`` with the ``DECISION_COLUMNS``, regardless of which model produced it."""
    return scored_df.selectExpr(
        "* EXCEPT (y_prob)", *aliased_exprs(decision_exprs("y_prob", threshold))
    )


def score_applicants(applicants_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add ``reasons`` and ``is_valid``, and fill the ``DECISION_COLUMNS`` for valid applicants."""
    validated_df = validate(applicants_df, APPLICANT_RULES)
    scored_df = add_scores(
        validated_df, {"y_prob": f"IF(is_valid, {scorecard.probability()}, NULL)"}
    )
    return decide(scored_df, scorecard.threshold)


def select_scoring_output(scored_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the output: a decision if ``is_valid``, otherwise ``reasons`` and ``attributes``."""
    attributes_expr = (
        f"IF(is_valid, NULL, struct({', '.join(ATTRIBUTE_TYPES)})) AS attributes"
    )
    return scored_df.selectExpr(
        *keep, *DECISION_COLUMNS, "reasons", attributes_expr, "is_valid"
    )


def melt_model_inputs(
    submissions_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per submission and feature, numbered in ``slot``; missing values are 0."""
    values_expr = array(
        f"double({name if name in FEATURE_NAMES else 'NULL'})" for name in feature_names
    )
    return (
        add_features(submissions_df)
        .selectExpr(
            "submission_id", f"posexplode(CAST({values_expr} AS array<double>))"
        )
        .selectExpr(
            "submission_id",
            "pos + 1 AS slot",
            f"string({array(map(text, feature_names))}[pos]) AS feature",
            "coalesce(col, 0) AS value",
            "col IS NULL AS is_filled",
        )
    )


def get_rejection_reasons(applicants_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return the scorecard terms that most increased each rejected submission's log-odds.

    Terms for retired features are excluded because they say nothing about the applicant.
    """
    terms = [term for term in scorecard.terms if term.feature in FEATURE_NAMES]
    candidates_expr = array(
        f"struct(-({term.contribution()}) AS relief, {index} AS term_no)"
        for index, term in enumerate(terms)
    )
    sorted_expr = f"sort_array(CAST({candidates_expr} AS array<struct<relief: double, term_no: int>>))"
    return (
        add_features(applicants_df)
        .filter(is_rejected(scorecard.probability(), scorecard.threshold))
        .selectExpr(
            "submission_id",
            f"posexplode(slice({sorted_expr}, 1, {MAX_REJECTION_REASONS}))",
        )
        .select("submission_id", "pos", "col.*")
        .filter("relief < 0")
        .distinct()
        .selectExpr(
            "submission_id",
            "pos + 1 AS reason_no",
            f"string({array(text(term.feature) for term in terms)}[term_no]) AS feature",
            "-relief AS contribution",
        )
    )


def add_channel(rows: DataFrame, branches_df: DataFrame) -> DataFrame:
    """Add the ``channel_type`` of each row's branch, or 'unknown' for a null or unmatched branch.

    Intended for rows already aggregated by branch, so that a busy branch cannot skew the join.
    """
    channels_df = branches_df.select("branch_id", "channel_type")
    return rows.join(channels_df, "branch_id", "left").fillna("unknown", "channel_type")
