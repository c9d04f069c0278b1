"""Feature tables for training and analysis, and categorical encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.sql import named_columns
from loanscope.operators.encoding import (
    encode_categories,
    features_for,
    build_one_hot_features,
    fit_category_levels,
)
from loanscope.operators.features import (
    enrich_loans,
    get_feature_columns,
    build_feature_table,
)
from loanscope.operators.quality import FEATURE_RULES, rule_report
from loanscope.operators.reshape import melt_numbers, slot_name_expr
from loanscope.reporting import log, log_table, require
from loanscope.runtime import create_small_df
from loanscope.settings import DEFAULT_SETTINGS, Settings
from loanscope.sources.tables import read_table, valid_loans
from loanscope.sources.workspace import Workspace


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the training feature table, with the label and features of every valid loan."""
    loans = valid_loans(spark, data_dir)
    features_df = build_feature_table(loans, features_for(loans, settings.features))
    table = Workspace(spark, out_dir).write_table("features", features_df)
    feature_cols = get_feature_columns(table)
    log.info("%d features: %s", len(feature_cols), ", ".join(feature_cols))
    log.info(
        "new columns: %s",
        ", ".join(name for name in feature_cols if name not in loans.columns),
    )
    log_table("first rows", table.limit(3))
    rules = [rule for rule in FEATURE_RULES if rule.column in feature_cols]
    failed_rules = (
        rule_report(table, rules).filter("NOT passed").select("column_name").collect()
    )
    require(not failed_rules, "flags are 0 or 1 and logs are not negative")
    return table


def learned_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a feature table that one-hot encodes every observed level; return its non-zero values.

    ``learned_levels`` and ``learned_feature_list`` record the meaning and order of its columns,
    so that applicants can be encoded consistently later.
    """
    workspace = Workspace(spark, out_dir)
    loans = valid_loans(spark, data_dir)
    levels = workspace.write_table(
        "learned_levels", fit_category_levels(loans, settings.features)
    )
    features = build_one_hot_features(settings.features, levels)
    feature_rows = [
        (slot, *names) for slot, names in enumerate(features.titles.items(), start=1)
    ]
    schema = "slot int, column_name string, feature string"
    workspace.write_table(
        "learned_feature_list", create_small_df(spark, feature_rows, schema)
    )
    table = workspace.write_table(
        "learned_features", build_feature_table(loans, features)
    )
    nonzero_df = melt_numbers(table, features.names, keep=["application_id"]).filter(
        "value != 0"
    )
    return nonzero_df.select(
        "application_id",
        *named_columns(
            slot="slot + 1",
            feature=slot_name_expr(list(features.titles.values())),
            value="value",
            feature_count=str(len(feature_rows)),
        ),
    )


def enriched_loans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive ratios, flags, log transforms and labelled bands for every loan, valid or not."""
    loans = read_table(spark, data_dir, "loans")
    enriched = enrich_loans(loans, settings.features)
    return enriched.select(
        "application_id", *get_feature_columns(enriched, other=loans.columns)
    )


def category_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the levels of each categorical column on the valid loans, and save them for scoring."""
    levels = fit_category_levels(valid_loans(spark, data_dir))
    return Workspace(spark, out_dir).write_table("category_levels", levels)


def fitted_one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode every submission's categorical columns with the levels fitted on the loans.

    The loans are read only if ``category_levels`` does not yet exist in ``out_dir``.
    """
    workspace = Workspace(spark, out_dir)
    submissions = read_table(spark, data_dir, "applications")
    if not workspace.folder("category_levels").exists():
        category_levels(spark, data_dir, workspace.path)
    return encode_categories(
        submissions, workspace.read_table("category_levels"), "submission_id"
    )
