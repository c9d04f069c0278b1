"""Model features (33 by default), defined as SQL expressions over application attributes."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from loanscope.functions.attributes import NUMERIC_ATTRIBUTES
from loanscope.functions.sql import finite_or_null, flag, text
from loanscope.settings import FeatureSettings

NO_BAND = "nan"


@dataclass(frozen=True)
class Bands:
    """Labelled bins of a column. Each bin excludes its lower edge and includes its upper edge."""

    column: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def contains(self, label: str) -> str:
        """Return a predicate that is true when the column falls in the given band."""
        index = self.labels.index(label)
        return f"{self.column} > {self.edges[index]} AND {self.column} <= {self.edges[index + 1]}"

    @property
    def label(self) -> str:
        """Expression for a row's band label, or ``NO_BAND`` for null and out-of-range values."""
        cases = " ".join(
            f"WHEN {self.contains(name)} THEN {text(name)}" for name in self.labels
        )
        return f"CASE {cases} ELSE {text(NO_BAND)} END"


_MONTHLY_PAYMENT = "try_divide(double(loan_amount), loan_term)"

# Ratio and log features are null when an input is not finite or the result is undefined.
RATIOS = {
    "loan_to_income_ratio": "try_divide(loan_amount, annual_income + 1D)",
    "monthly_payment_est": _MONTHLY_PAYMENT,
    "payment_to_income_ratio": f"try_divide({_MONTHLY_PAYMENT} * 12, annual_income + 1D)",
    "credit_util_proxy": f"{finite_or_null('dti_ratio')} * num_credit_lines",
}

# Threshold-based risk flags. Spark treats NaN as greater than any threshold.
FLAGS = {
    "has_delinquency": flag("delinq_2yrs > 0"),
    "high_dti": flag("dti_ratio > 0.43D AND NOT isnan(dti_ratio)"),
    "multiple_inquiries": flag("num_inquiries >= 3"),
    "short_employment": flag("employment_years < 2"),
}

# Default levels of the two categorical string attributes.
_DEFAULT_LEVELS = {
    "home_ownership": ("MORTGAGE", "OWN", "RENT"),
    "loan_purpose": (
        "debt_consolidation",
        "home_improvement",
        "major_purchase",
        "medical",
        "other",
    ),
}


def get_bands(settings: FeatureSettings) -> dict[str, Bands]:
    """Return the credit band and age group definitions."""
    return {
        "credit_band": Bands(
            "credit_score", settings.credit_edges, settings.credit_labels
        ),
        "age_group": Bands("age", settings.age_edges, settings.age_labels),
    }


def band_name_exprs(settings: FeatureSettings) -> dict[str, str]:
    """Return expressions for a row's credit band and age group labels."""
    return {name: bands.label for name, bands in get_bands(settings).items()}


def log_feature_exprs(settings: FeatureSettings) -> dict[str, str]:
    """Return ``ln(1 + x)`` expressions for the skewed features."""
    return {
        f"log_{name}": f"ln(1D + {RATIOS.get(name, name)})" for name in settings.logs
    }


def category_exprs(settings: FeatureSettings) -> dict[str, str]:
    """Return an expression for the level of each categorical feature, as a string."""
    return {
        name: band_name_exprs(settings).get(name, f"string({name})")
        for name in settings.categories
    }


@dataclass(frozen=True)
class FeatureSet:
    """The input features of a model.

    ``titles`` maps the feature columns, in order, to display names, and ``derived`` holds the
    expressions for the computed ones. An indicator's title contains its level verbatim, while its
    column name is sanitised and unique.
    """

    titles: Mapping[str, str]
    derived: Mapping[str, str]
    bands: Mapping[str, str]

    @property
    def names(self) -> tuple[str, ...]:
        """Feature column names, in order."""
        return tuple(self.titles)


def _unique_column_name(title: str, existing_names: Collection[str]) -> str:
    name = re.sub("[^a-z0-9]+", "_", title[:60].lower().replace("+", "_plus"))
    return f"{name}__{len(existing_names)}" if name in existing_names else name


def build_feature_set(
    settings: FeatureSettings, encoded_levels: Mapping[str, Sequence[str]] | None = None
) -> FeatureSet:
    """Build the feature set, with a one-hot indicator for each level in ``encoded_levels``.

    If omitted, all default levels are encoded except the first in code point order, which is the
    reference level. Other values set no indicator, so the encoding does not depend on the batch.
    """
    bands = get_bands(settings)
    if encoded_levels is None:
        default_levels = _DEFAULT_LEVELS | {
            name: bins.labels for name, bins in bands.items()
        }
        encoded_levels = {
            name: sorted(levels)[1:] for name, levels in default_levels.items()
        }
    derived = {**RATIOS, **FLAGS, **log_feature_exprs(settings)}
    numeric_columns = [
        name for name in NUMERIC_ATTRIBUTES if name not in settings.categories
    ]
    titles = {name: name for name in [*numeric_columns, *derived]}
    for category, expr in category_exprs(settings).items():
        for level in encoded_levels.get(category, ()):
            is_band = category in bands and level in bands[category].labels
            condition = (
                bands[category].contains(level)
                if is_band
                else f"{expr} = {text(level)}"
            )
            name = _unique_column_name(f"{category}_{level}", titles)
            titles[name], derived[name] = f"{category}_{level}", flag(condition)
    return FeatureSet(titles, derived, band_name_exprs(settings))


# Scorecards reference their inputs by name, so they always use the default feature set.
STANDARD_FEATURES = build_feature_set(FeatureSettings())
DERIVED_FEATURES = STANDARD_FEATURES.derived
FEATURE_NAMES = STANDARD_FEATURES.names
CREDIT_BANDS = get_bands(FeatureSettings())["credit_band"]
CATEGORIES = category_exprs(FeatureSettings())
LOGS = log_feature_exprs(FeatureSettings())
INDICATORS = tuple(
    name for name in DERIVED_FEATURES if name not in RATIOS | FLAGS | LOGS
)
