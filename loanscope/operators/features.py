"""Feature engineering. Every step is a row-wise projection, so none requires a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.attributes import VALID_RANGES
from loanscope.functions.features import (
    FLAGS,
    RATIOS,
    STANDARD_FEATURES,
    FeatureSet,
    band_name_exprs,
    log_feature_exprs,
)
from loanscope.functions.sql import aliased_exprs, flag, identifier
from loanscope.settings import FeatureSettings

ID_AND_LABEL = ("application_id", "is_default")


def add_ratios(loans: DataFrame) -> DataFrame:
    """Add the four affordability ratios."""
    return loans.selectExpr("*", *aliased_exprs(RATIOS))


def add_flags(loans: DataFrame) -> DataFrame:
    """Add the four risk flags as 0 or 1."""
    return loans.selectExpr("*", *aliased_exprs(FLAGS))


def add_log_features(
    loans: DataFrame, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add log transforms of the skewed columns."""
    return loans.selectExpr("*", *aliased_exprs(log_feature_exprs(features)))


def add_bands(
    loans: DataFrame, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add the credit band and age group labels."""
    return loans.selectExpr("*", *aliased_exprs(band_name_exprs(features)))


def enrich_loans(
    loans: DataFrame, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add the ratios, flags, log features and bands for analysis, leaving categories unencoded."""
    return add_bands(add_log_features(add_flags(add_ratios(loans)), features), features)


def add_features(
    loans: DataFrame, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Add the derived columns, so that all model features are present."""
    return loans.selectExpr("*", *aliased_exprs(features.derived))


def build_feature_table(
    loans: DataFrame, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Return the ID, label and features of each loan."""
    return add_features(loans, features).selectExpr(*ID_AND_LABEL, *features.names)


def get_feature_columns(
    table: DataFrame, other: Collection[str] = ID_AND_LABEL
) -> list[str]:
    """Return a feature table's model input columns: all except those in ``other``."""
    return [name for name in table.columns if name not in other]


def align_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns`` in order, filling those missing from ``rows`` with 0."""
    existing_columns = set(rows.columns)
    exprs = {
        name: rows[identifier(name)] if name in existing_columns else F.lit(0)
        for name in columns
    }
    return rows.select([expr.alias(name) for name, expr in exprs.items()])


def clip_to_domains(loans: DataFrame) -> DataFrame:
    """Clip attributes to ``VALID_RANGES`` and count those clipped in ``clipped_values``.

    Null and NaN have no nearest bound, so both yield null.
    """
    column_exprs = {name: identifier(name) for name in loans.columns}
    clipped_flags = []
    for name, (low, high) in VALID_RANGES.items():
        is_number = f"{name} IS NOT NULL AND NOT isnan({name})"
        column_exprs[name] = (
            f"IF({is_number}, least(greatest({name}, {low}), {high}), NULL)"
        )
        clipped_flags.append(
            flag(f"{is_number} AND {name} NOT BETWEEN {low} AND {high}")
        )
    return loans.selectExpr(
        *aliased_exprs({**column_exprs, "clipped_values": " + ".join(clipped_flags)})
    )
