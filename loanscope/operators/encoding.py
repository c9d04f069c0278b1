"""One-hot encoding with levels learned from the training loans.

Free-text columns have unbounded cardinality, so levels are kept in a lookup table and joined, and
each encoded row lists only its active indicators. Indicators get their own columns only when the
cardinality is known to be low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanscope.functions.features import (
    CATEGORIES,
    FeatureSet,
    category_exprs,
    build_feature_set,
)
from loanscope.functions.sql import aliased_exprs, array, flag, named_columns, text
from loanscope.operators.lookups import SIZE_IN_BYTES_EXPR, join_lookup_table
from loanscope.operators.ordering import add_row_numbers
from loanscope.operators.reshape import melt_levels
from loanscope.settings import FeatureSettings

MAX_INDICATOR_COLUMNS = 1000


def fit_category_levels(
    loans: DataFrame, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return each category's levels in code point order.

    The first is the reference level and has no indicator.
    """
    counts = (
        melt_levels(loans, category_exprs(features))
        .filter("level IS NOT NULL")
        .groupBy("column_name", "level")
        .agg(*named_columns(loans="count(*)"))
    )
    return add_row_numbers(counts, ["column_name"], ["level"]).selectExpr(
        "column_name",
        "level",
        "int(row_no - 1) AS level_no",
        "loans",
        "IF(row_no = 1, NULL, concat(column_name, '_', level)) AS indicator",
    )


def encode_categories(applicants: DataFrame, levels: DataFrame, key: str) -> DataFrame:
    """Deduplicate applicants and encode them using the stored ``fit_category_levels`` output.

    ``indicators`` lists the active indicators, out of ``width`` in total. ``unseen_values`` counts
    the values not seen in training.
    """
    size_by_column = dict(
        levels.groupBy("column_name")
        .agg(*named_columns(size=SIZE_IN_BYTES_EXPR))
        .collect()
    )
    encoded = applicants.selectExpr(key, *aliased_exprs(CATEGORIES)).distinct()
    for name in CATEGORIES:
        lookup = levels.filter(f"column_name = {text(name)}").selectExpr(
            f"level AS {name}",
            f"indicator AS {name}_indicator",
            f"level_no AS {name}_no",
        )
        encoded = join_lookup_table(
            encoded, lookup, name, row_id=key, size=size_by_column.get(name, 0)
        )
    indicators = array(f"{name}_indicator" for name in CATEGORIES)
    unseen_flags = (
        flag(f"{name} IS NOT NULL AND {name}_no IS NULL") for name in CATEGORIES
    )
    return encoded.select(
        key,
        *named_columns(
            indicators=f"array_compact({indicators})",
            unseen_values=" + ".join(unseen_flags),
        ),
        levels.selectExpr("int(count(indicator))").scalar().alias("width"),
    )


def build_one_hot_features(features: FeatureSettings, levels: DataFrame) -> FeatureSet:
    """Build a feature set with a 0/1 column for each indicator from ``fit_category_levels``.

    Reference levels, nulls and unseen values are all encoded as 0 in their category's columns.
    """
    indicator_rows = levels.filter("indicator IS NOT NULL").take(
        MAX_INDICATOR_COLUMNS + 1
    )
    if len(indicator_rows) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"over {MAX_INDICATOR_COLUMNS} indicators; use encode_categories instead"
        )
    levels_by_category = {name: [] for name in features.categories}
    for row in sorted(indicator_rows, key=lambda row: row.level_no):
        levels_by_category[row.column_name].append(row.level)
    return build_feature_set(features, levels_by_category)


def features_for(loans: DataFrame, features: FeatureSettings) -> FeatureSet:
    """Build the configured feature set. ``loans`` is read only when levels must be learned."""
    if features.levels == "fixed":
        return build_feature_set(features)
    return build_one_hot_features(features, fit_category_levels(loans, features))
