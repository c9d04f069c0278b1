"""Model serving for the decision jobs, using the current scorecard or the last run's champion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from loanscope.functions.attributes import APPLICANT_RULES, ATTRIBUTE_TYPES
from loanscope.functions.decisions import decision_exprs
from loanscope.functions.sql import aliased_exprs, double, text
from loanscope.models import explain
from loanscope.models.flat_trees import Trees
from loanscope.models.registry import (
    Champion,
    ChampionRecord,
    load_champion,
    load_tree_nodes,
)
from loanscope.operators.quality import validate
from loanscope.operators.scoring import decide, score_applicants
from loanscope.runtime import materialize
from loanscope.settings import Logistic, Settings
from loanscope.sources.scorecards import load_current_scorecard
from loanscope.sources.workspace import Workspace

# Well above any floating-point difference that summation order can cause in a probability.
_ROUNDING_TOLERANCE = double(1e-10)


def _score_with_champion(applicants: DataFrame, champion: Champion) -> DataFrame:
    """Score applicants, using placeholder inputs for invalid ones because Spark ML rejects nulls."""
    input_exprs = (
        f"IF(is_valid, {name}, CAST(1 AS {data_type})) AS {name}"
        for name, data_type in ATTRIBUTE_TYPES.items()
    )
    validated = validate(applicants, APPLICANT_RULES).selectExpr(
        "struct(*) AS given", *input_exprs
    )
    scored = champion.model.score(validated, keep=["given"]).selectExpr(
        "given.*", "IF(given.is_valid, y_prob, NULL) AS y_prob"
    )
    return decide(scored, champion.threshold)


def add_decisions(
    applicants: DataFrame, workspace: Workspace, data_dir: str, settings: Settings
) -> DataFrame:
    """Add ``reasons`` and ``is_valid``, plus the ``DECISION_COLUMNS`` for valid applicants.

    ``applicants`` may be a batch or streaming DataFrame. The model named by
    ``settings.decide_with`` is loaded once, when this function is called.
    """
    if settings.decide_with == "champion":
        return _score_with_champion(applicants, load_champion(workspace))
    scorecard = load_current_scorecard(workspace.spark, data_dir, workspace.path)
    return score_applicants(applicants, scorecard)


def decide_in_batches(
    champion: Champion, trees: Trees, applicants: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``champion.decide``, using ``trees`` to score in batches.

    Spark ML sums the trees differently, so rows where rounding could change the result fall back
    to it.
    """
    model, threshold = champion
    scored = materialize(
        replace(model, trees=trees).score(applicants, applicants.columns)
    )
    lower_decision, upper_decision = (
        f"struct({', '.join(aliased_exprs(decision_exprs(bound, threshold)))})"
        for bound in (
            f"(y_prob - {_ROUNDING_TOLERANCE})",
            f"(y_prob + {_ROUNDING_TOLERANCE})",
        )
    )
    unambiguous = scored.filter(f"{lower_decision} = {upper_decision}").selectExpr(
        *keep, "y_prob", f"{text(model.name)} AS model_name"
    )
    borderline = scored.filter(f"{lower_decision} != {upper_decision}").drop("y_prob")
    return decide(unambiguous, threshold).union(champion.decide(borderline, keep))


def explain_rejections(
    submissions: DataFrame, workspace: Workspace, record: ChampionRecord
) -> DataFrame:
    """Write a saved model's decisions to ``explained_decisions`` and return top rejection reasons."""
    champion = record.load()
    model = champion.model
    keep = ["submission_id", *ATTRIBUTE_TYPES]
    if model.name == Logistic.name:
        trees = None
        decisions = champion.decide(submissions, keep)
    else:
        trees = explain.flatten_trees(
            model, load_tree_nodes(workspace.spark, record.path)
        )
        decisions = decide_in_batches(champion, trees, submissions, keep)
    rejected = workspace.write_table("explained_decisions", decisions).filter(
        "decision = 'REJECT'"
    )
    return explain.top_reasons(
        explain.add_contributions(rejected, model, trees),
        model.feature_names,
        keep=["submission_id", "model_name", "default_probability", "threshold_used"],
    )
