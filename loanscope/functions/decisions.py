"""Expressions for risk bands, lending decisions and the resulting profit in dollars."""

from __future__ import annotations

import math

from loanscope.functions.sql import double, text
from loanscope.settings import DecisionPolicy

# Exclusive upper bound on the default probability for each risk band.
RISK_BANDS = {
    "LOW RISK": 0.20,
    "MEDIUM RISK": 0.40,
    "HIGH RISK": 0.60,
    "VERY HIGH RISK": math.inf,
}

DECISIONS = ("APPROVE", "REJECT")
DECISION_COLUMNS = {
    "default_probability": "double",
    "risk_band": "string",
    "decision": "string",
    "threshold_used": "double",
}


def risk_band(probability: str) -> str:
    """Return an expression for the risk band. Boundary values fall into the higher band."""
    *lower, highest = RISK_BANDS
    cases = (
        f"WHEN {probability} < {double(RISK_BANDS[band])} THEN {text(band)}"
        for band in lower
    )
    return f"CASE {' '.join(cases)} ELSE {text(highest)} END"


def is_rejected(probability: str, threshold: float) -> str:
    """Return a predicate that is true when the probability is at or above the threshold."""
    return f"({probability} >= {double(threshold)})"


def decision(rejected: str) -> str:
    """Return an expression that maps a rejection predicate to ``REJECT`` or ``APPROVE``."""
    return f"IF({rejected}, 'REJECT', 'APPROVE')"


def decision_exprs(probability: str, threshold: float) -> dict[str, str]:
    """Return expressions for the ``DECISION_COLUMNS``, all null when the probability is null.

    The reported probability is rounded to four decimals; band and decision use the unrounded value.
    """
    expressions = (
        f"rint({probability} * 10000) / 10000",
        risk_band(probability),
        decision(is_rejected(probability, threshold)),
        double(threshold),
    )
    return {
        name: f"IF({probability} IS NULL, NULL, {expression})"
        for name, expression in zip(DECISION_COLUMNS, expressions, strict=True)
    }


def profit(repaid_count: str, default_count: str, policy: DecisionPolicy) -> str:
    """Return an expression for the profit on approved loans, given repaid and defaulted counts."""
    return f"({policy.gain} * ({repaid_count}) - {policy.loss} * ({default_count}))"
