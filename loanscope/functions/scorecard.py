"""Scorecards: linear models stored as table rows and evaluated as a single SQL expression."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from loanscope.functions.features import FEATURE_NAMES
from loanscope.functions.sql import double, sigmoid

# Long sums are parenthesised in chunks of this size to keep the expression tree shallow.
_TERMS_PER_CHUNK = 64


@dataclass(frozen=True)
class Term:
    """A scorecard feature with its weight and the scaling parameters used in training."""

    feature: str
    center: float
    spread: float
    weight: float

    def contribution(self, available_features: Collection[str] = FEATURE_NAMES) -> str:
        """Return an expression for the log-odds contribution. A missing feature is treated as 0."""
        value = self.feature if self.feature in available_features else "0D"
        spread = double(self.spread or 1)
        return f"{double(self.weight)} * ({value} - {double(self.center)}) / {spread}"


@dataclass(frozen=True)
class Scorecard:
    """A linear model of the log-odds of default, with its rejection threshold."""

    scorecard_id: int
    name: str
    intercept: float
    threshold: float
    terms: tuple[Term, ...]

    def log_odds(self, available_features: Collection[str] = FEATURE_NAMES) -> str:
        """Return the log-odds of default as an expression over the feature columns."""
        parts = [
            double(self.intercept),
            *(term.contribution(available_features) for term in self.terms),
        ]
        chunks = (
            parts[start : start + _TERMS_PER_CHUNK]
            for start in range(0, len(parts), _TERMS_PER_CHUNK)
        )
        return " + ".join(f"({' + '.join(chunk)})" for chunk in chunks)

    def probability(self, available_features: Collection[str] = FEATURE_NAMES) -> str:
        """Return the probability of default as an expression over the feature columns."""
        return sigmoid(self.log_odds(available_features))

    def without_scaling(self) -> Scorecard:
        """Return a copy that applies the weights to raw features, simulating a missing scaler."""
        terms = tuple(replace(term, center=0.0, spread=1.0) for term in self.terms)
        return replace(self, terms=terms)
