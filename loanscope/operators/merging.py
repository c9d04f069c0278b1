"""Deduplication and upsert logic for feeds that contain duplicate and corrected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanscope.functions.attributes import ATTRIBUTE_TYPES, HAS_LABEL, IS_VALID_LOAN
from loanscope.functions.features import FEATURE_NAMES
from loanscope.functions.sql import named_columns
from loanscope.operators.features import add_features

# Ordering columns that determine the latest version of a record in each feed.
DELIVERY_ORDER = ("delivered_at", "line_id")
REPORT_ORDER = ("reported_at", "outcome_id")
SUBMISSION_ORDER = ("submitted_at", "submission_id")

_DELIVERY_VALUE_COLUMNS = (*ATTRIBUTE_TYPES, "is_default")


def get_latest_per_application(
    rows: DataFrame,
    order_columns: Sequence[str],
    value_columns: Sequence[str],
    **agg_exprs: str,
) -> DataFrame:
    """Return the order and value columns of each application's latest row.

    ``agg_exprs`` are computed over all of the application's rows. Nulls in ``order_columns`` sort
    first. Partial aggregation reduces even a heavily skewed application to one row per task before
    the shuffle.
    """
    latest_expr = f"max(struct({', '.join([*order_columns, *value_columns])}))"
    grouped = rows.groupBy("application_id").agg(
        *named_columns(latest=latest_expr, **agg_exprs)
    )
    return grouped.select("application_id", "latest.*", *agg_exprs)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest well-formed delivered record for each loan."""
    return get_latest_per_application(records, DELIVERY_ORDER, _DELIVERY_VALUE_COLUMNS)


def get_latest_reports(outcomes: DataFrame) -> DataFrame:
    """Return each application's latest repayment report with a valid label."""
    return get_latest_per_application(
        outcomes.filter(HAS_LABEL), REPORT_ORDER, ["is_default"]
    )


def get_latest_reports_with_counts(outcomes: DataFrame) -> DataFrame:
    """Return ``get_latest_reports`` plus each loan's count of distinct valid ``reports``."""
    valid_reports = outcomes.filter(HAS_LABEL).select(
        "application_id", *REPORT_ORDER, "is_default"
    )
    deduplicated = valid_reports.distinct()
    return get_latest_per_application(
        deduplicated, REPORT_ORDER, ["is_default"], reports="count(*)"
    )


def get_rejected_reports(outcomes: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the distinct reports with an invalid label or no matching loan, with a ``reason``."""
    invalid_label = outcomes.filter(f"NOT ({HAS_LABEL})").selectExpr(
        "*", "'label' AS reason"
    )
    unmatched = outcomes.filter(HAS_LABEL).join(loans, "application_id", "left_anti")
    return invalid_label.unionByName(
        unmatched.selectExpr("*", "'no_loan' AS reason")
    ).distinct()


def init_delivery_book(loans: DataFrame) -> DataFrame:
    """Return the initial loan book, before any deliveries are merged."""
    return loans.selectExpr(
        "*",
        "timestamp(NULL) AS delivered_at",
        "bigint(NULL) AS line_id",
        "true AS was_booked",
    )


def get_delivery_upserts(book_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows to upsert into the loan book, with values from their latest delivery.

    The book tracks which delivery each row came from, so merge order does not affect the result.
    """
    existing = book_rows.selectExpr("*", "line_id AS booked_line")
    merged = get_latest_per_application(
        existing.unionByName(records, allowMissingColumns=True),
        DELIVERY_ORDER,
        _DELIVERY_VALUE_COLUMNS,
        branch_id="max(branch_id)",
        applied_at="max(applied_at)",
        was_booked="any(was_booked IS TRUE)",
        booked_line="max(booked_line)",
    )
    return merged.filter("line_id IS DISTINCT FROM booked_line").drop("booked_line")


def init_outcome_book(loans: DataFrame) -> DataFrame:
    """Return the initial loan book, before any repayment reports are merged."""
    return loans.selectExpr(
        "*",
        "is_default AS old_label",
        "timestamp(NULL) AS reported_at",
        "bigint(NULL) AS outcome_id",
    )


def get_label_updates(book: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the loan book rows that have a newer report, updated with that report's label."""
    report_columns = (*REPORT_ORDER, "is_default")
    incoming = reports.selectExpr(
        "application_id", f"struct({', '.join(report_columns)}) AS report"
    )
    return (
        book.join(incoming, "application_id")
        .filter(f"report > struct({', '.join(report_columns)})")
        .drop(*report_columns)
        .selectExpr("* EXCEPT (report)", "report.*")
    )


def get_feature_changes(features: DataFrame, records: DataFrame) -> DataFrame:
    """Derive feature table changes from the latest records: ``action`` is insert, replace or delete.

    ``action`` is null for an invalid record whose loan is not in the table. Each record is a full
    snapshot of a loan, so only the IDs are read from ``features``.
    """
    existing_ids = features.selectExpr("application_id", "true AS is_known")
    action_expr = f"""CASE WHEN {IS_VALID_LOAN} THEN IF(is_known, 'replace', 'insert')
                      WHEN is_known THEN 'delete' END"""
    value_exprs = (
        f"IF(action = 'delete', NULL, {name}) AS {name}"
        for name in ("is_default", *FEATURE_NAMES)
    )
    return (
        add_features(records.join(existing_ids, "application_id", "left"))
        .selectExpr("*", f"{action_expr} AS action")
        .selectExpr("application_id", "action", *value_exprs)
    )
