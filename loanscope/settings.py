"""Run configuration: features, sampling, models and the lending policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import Any, ClassVar


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _require_positive_ints(section: object, *names: str) -> None:
    for name in names:
        value = getattr(section, name)
        _require(
            isinstance(value, int) and value >= 1,
            f"{name} must be a whole number from 1",
        )


def _require_choice(section: object, name: str, *choices: str) -> None:
    _require(
        getattr(section, name) in choices, f"{name} must be {' or '.join(choices)}"
    )


def _require_bands(
    name: str, edges: tuple[float, ...], labels: tuple[str, ...]
) -> None:
    _require(
        all(low < high for low, high in pairwise(edges)), f"{name}_edges must rise"
    )
    _require(
        0 < len(set(labels)) == len(labels) == len(edges) - 1,
        f"{name}_labels must give each band a name of its own",
    )


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings. Bands exclude their lower edge and include their upper edge.

    ``logs`` lists the numeric attributes or ratios to log-transform, and ``categories`` the
    attributes or bands to one-hot encode. A numeric column listed as a category is no longer used
    as a numeric feature. With ``levels`` set to "fixed" the predefined category levels are encoded,
    and with "learned" all levels found in the valid loans.
    """

    # Standard credit score tiers, and age bands by decade.
    credit_edges: tuple[float, ...] = (299, 579, 669, 739, 799, 850)
    credit_labels: tuple[str, ...] = ("Poor", "Fair", "Good", "VeryGood", "Exceptional")
    age_edges: tuple[float, ...] = (20, 30, 40, 50, 70)
    age_labels: tuple[str, ...] = ("20s", "30s", "40s", "50+")
    logs: tuple[str, ...] = ("annual_income", "loan_amount")
    categories: tuple[str, ...] = (
        "home_ownership",
        "loan_purpose",
        "credit_band",
        "age_group",
    )
    levels: str = "fixed"

    def __post_init__(self) -> None:
        _require_bands("credit", self.credit_edges, self.credit_labels)
        _require_bands("age", self.age_edges, self.age_labels)
        _require_choice(self, "levels", "fixed", "learned")
        _require(
            self.levels == "learned"
            or set(self.categories) <= set(FeatureSettings.categories),
            "further categories need learned levels",
        )


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for the train/test split and the cross-validation folds."""

    test_share: float = 0.2
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 <= self.test_share < 1, "test_share must be at least 0 and below 1")
        _require_positive_ints(self, "folds")

    @property
    def test_fraction(self) -> Fraction:
        """The test share as an exact fraction, to avoid floating-point error in split sizes."""
        return Fraction(str(self.test_share))


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression on standardised features, with balanced class weights.

    ``c`` is the inverse regularisation strength. It weights the summed log loss against half the
    sum of squared coefficients, so a smaller value means stronger regularisation.
    """

    name: ClassVar[str] = "Logistic Regression"
    c: float = 0.5
    max_iterations: int = 1000
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        _require(self.c > 0, "c must be above 0")
        _require_positive_ints(self, "max_iterations")


@dataclass(frozen=True)
class Forest:
    """Random forest on unscaled features, with balanced class weights."""

    name: ClassVar[str] = "Random Forest"
    trees: int = 200
    depth: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        _require_positive_ints(self, "trees", "depth")


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees on unscaled features.

    Classes are not weighted, so its probabilities are on a lower scale than the other models'.
    """

    name: ClassVar[str] = "Gradient Boosting"
    stages: int = 200
    learning_rate: float = 0.05
    depth: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            0 < self.learning_rate <= 1, "learning_rate must be above 0 and at most 1"
        )
        _require_positive_ints(self, "stages", "depth")


ModelSpec = Logistic | Forest | Boosting

# Tie-break order for model selection: the earlier model is preferred.
MODEL_NAMES = (Logistic.name, Forest.name, Boosting.name)


@dataclass(frozen=True)
class DecisionPolicy:
    """The cutoff search grid, and the dollar gain per repaid loan and loss per default."""

    cutoff_start: float = 0.10
    cutoff_stop: float = 0.90
    cutoff_step: float = 0.05
    gain: int = 500
    loss: int = 2000

    def __post_init__(self) -> None:
        _require(
            self.cutoff_start < self.cutoff_stop,
            "cutoff_start must be below cutoff_stop",
        )
        _require(self.cutoff_step >= 0.01, "cutoff_step must be at least 0.01")
        _require_positive_ints(self, "gain", "loss")

    @property
    def cutoffs(self) -> tuple[float, ...]:
        """The cutoffs for a threshold sweep, from the start (inclusive) to the stop (exclusive).

        They reproduce the floating-point drift of ``numpy.arange`` (0.15000000000000002), so that
        results match sweeps over a NumPy grid for scores that fall exactly on a threshold.
        """
        step = (self.cutoff_start + self.cutoff_step) - self.cutoff_start
        count = ceil((self.cutoff_stop - self.cutoff_start) / self.cutoff_step)
        return tuple(self.cutoff_start + index * step for index in range(count))

    @property
    def thresholds(self) -> tuple[float, ...]:
        """The cutoffs rounded to two decimal places, as used in reports and decisions."""
        return tuple(round(cutoff, 2) for cutoff in self.cutoffs)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run.

    ``select_by`` is the metric used to select the champion model, and ``decide_by`` the profit
    formula used to select its threshold, unless ``threshold`` is set. ``decide_with`` controls
    whether the jobs that make or explain decisions use the current scorecard or the champion.

    No model is fitted if a class has fewer than ``min_class_rows`` loans. Up to ``concurrent_fits``
    models are trained in parallel when a single fit cannot saturate the cluster.
    """

    features: FeatureSettings = FeatureSettings()
    sampling: SamplingSettings = SamplingSettings()
    logistic: Logistic = Logistic()
    forest: Forest = Forest()
    boosting: Boosting = Boosting()
    policy: DecisionPolicy = DecisionPolicy()
    select_by: str = "test_auc"
    decide_by: str = "simulated_profit"
    threshold: float | None = None
    decide_with: str = "scorecard"
    min_class_rows: int = 10
    concurrent_fits: int = 12

    def __post_init__(self) -> None:
        _require_choice(self, "select_by", "test_auc", "cv_mean")
        _require_choice(self, "decide_by", "simulated_profit", "intended_profit")
        _require_choice(self, "decide_with", "scorecard", "champion")
        _require(
            self.threshold is None or 0 < self.threshold < 1,
            "threshold must lie in (0, 1)",
        )
        _require_positive_ints(self, "min_class_rows", "concurrent_fits")

    @property
    def models(self) -> tuple[ModelSpec, ...]:
        """The three candidate models, in order of preference."""
        return (self.logistic, self.forest, self.boosting)

    def with_overrides(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied, such as ``{"forest": {"trees": 50}}``."""
        changes = {}
        for name, value in overrides.items():
            section = getattr(self, name, None)
            changes[name] = (
                replace(section, **value) if is_dataclass(section) else value
            )
        return replace(self, **changes)


DEFAULT_SETTINGS = Settings()
