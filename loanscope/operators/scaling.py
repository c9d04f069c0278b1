"""Feature standardisation using the mean and population standard deviation of the training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanscope.functions.features import FEATURE_NAMES
from loanscope.functions.sql import aliased_exprs, double, named_columns
from loanscope.operators.reshape import melt_numbers, slot_name_expr

# A standardised feature counts as centred if its absolute mean is below this tolerance.
MAX_SCALED_MEAN = 0.1


def compute_scaling_statistics(
    features_df: DataFrame, names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Compute each feature's mean, standard deviation and divisor; ``slot`` is its list index.

    Constant features are detected by min = max, since rounding can leave a nonzero deviation.
    """
    is_constant = "min(value) = max(value)"
    stats_df = (
        melt_numbers(features_df, names)
        .groupBy("slot")
        .agg(
            *named_columns(
                feature=slot_name_expr(names),
                loans="count(*)",
                mean=f"IF({is_constant}, min(value), avg(value))",
                std=f"IF({is_constant}, 0D, stddev_pop(value))",
            )
        )
    )
    return stats_df.selectExpr("*", "IF(std = 0, 1D, std) AS divisor")


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and divisors. Both are empty if the scaler was fitted on no rows."""

    means: Mapping[str, float]
    divisors: Mapping[str, float]
    names: Sequence[str] = FEATURE_NAMES

    @classmethod
    def fit(
        cls, features_df: DataFrame, names: Sequence[str] = FEATURE_NAMES
    ) -> Scaler:
        """Fit a scaler on the training rows in a single pass."""
        return cls.from_statistics(
            compute_scaling_statistics(features_df, names), names
        )

    @classmethod
    def from_statistics(
        cls, stats_df: DataFrame, names: Sequence[str] = FEATURE_NAMES
    ) -> Scaler:
        """Build a scaler from new or persisted output of ``compute_scaling_statistics``."""
        rows = stats_df.select("feature", "mean", "divisor").collect()
        return cls(
            {r.feature: r.mean for r in rows},
            {r.feature: r.divisor for r in rows},
            names,
        )

    @property
    def expressions(self) -> dict[str, str]:
        """SQL expressions that standardise each feature; an empty scaler leaves values unchanged."""
        return {name: self._standardised(name) for name in self.names}

    def transform(self, features_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns and the standardised features."""
        return features_df.selectExpr(*keep, *aliased_exprs(self.expressions))

    def _standardised(self, name: str) -> str:
        mean = self.means.get(name, 0)
        divisor = self.divisors.get(name, 1)
        return f"({name} - {double(mean)}) / {double(divisor)}"
