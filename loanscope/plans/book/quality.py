"""Profiling and data quality jobs for the raw loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.attributes import VALID_RANGES, LOAN_RULES, NUMERIC_ATTRIBUTES
from loanscope.operators.features import clip_to_domains
from loanscope.operators.profile import (
    exact_profile,
    preview,
    sketched_profile,
    table_summary,
)
from loanscope.operators.quality import RAW_LOAN_RULES, rule_report, validate
from loanscope.reporting import log, log_table, require
from loanscope.runtime import materialize
from loanscope.sources.tables import (
    read_table,
    find_schema_mismatches,
    read_stored_table,
)
from loanscope.sources.workspace import Workspace

PREVIEW_ROWS = 5


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and default rate of the loan book as stored."""
    return table_summary(read_stored_table(spark, data_dir, "loans"))


def loan_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five loans with the lowest ids."""
    return preview(read_table(spark, data_dir, "loans"), PREVIEW_ROWS)


def loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the raw loans, with exact quartiles."""
    loans_df = read_table(spark, data_dir, "loans")
    profile_df = materialize(
        exact_profile(loans_df, [*NUMERIC_ATTRIBUTES, "is_default"])
    )
    log_table("first loans", loans_df.limit(PREVIEW_ROWS))
    log_table("profile", profile_df, places=2)
    return profile_df


def approx_loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles and distinct counts of every numeric attribute in a single scan."""
    return sketched_profile(read_table(spark, data_dir, "loans"), NUMERIC_ATTRIBUTES)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule in the raw loans, with an example of each."""
    schema_mismatches = find_schema_mismatches(spark, data_dir, "loans")
    require(
        not schema_mismatches,
        "; ".join(["loans has the expected columns and types", *schema_mismatches]),
    )
    report_df = materialize(
        rule_report(read_table(spark, data_dir, "loans"), RAW_LOAN_RULES)
    )
    log.info(
        "%d of %d rules passed", report_df.filter("passed").count(), len(RAW_LOAN_RULES)
    )
    return report_df


def loan_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the loans into valid and invalid for modelling, and list the rules each one violates.

    One pass writes both to ``validated_loans``, whose ``is_valid=false`` partition is the quarantine.
    """
    loans_df = read_table(spark, data_dir, "loans")
    validated_df = Workspace(spark, out_dir).write_table(
        "validated_loans", validate(loans_df, LOAN_RULES), partition_by=["is_valid"]
    )
    valid_count, quarantined_count = validated_df.selectExpr(
        "count_if(is_valid)", "count_if(NOT is_valid)"
    ).first()
    require(
        valid_count + quarantined_count == loans_df.count(),
        f"{valid_count} valid and {quarantined_count} quarantined loans add up to the input",
    )
    return validated_df.select("application_id", "is_valid", "reasons")


def domain_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip attributes to their valid ranges, as an alternative to dropping the loans."""
    return clip_to_domains(read_table(spark, data_dir, "loans")).selectExpr(
        "application_id",
        *VALID_RANGES,
        "int(employment_years) AS whole_years",
        "clipped_values",
    )
