"""Incremental updates to the loan book and its feature table from deliveries and repayment reports.

Each table is initialised from ``loans``. After that, jobs write only the rows of delivered or
reported loans. An interrupted job leaves the table unchanged and is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import merging
from loanscope.operators.features import build_feature_table
from loanscope.plans.book.loading import ingest_deliveries
from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.tables import TABLE_SCHEMAS, read_table, valid_loans
from loanscope.sources.workspace import Workspace


def _get_or_create_loan_table(
    workspace: Workspace, name: str, initial_df: DataFrame
) -> KeyedTable:
    table = workspace.keyed_table(name)
    table.create_if_absent(initial_df)
    return table


def loan_book_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered CSV loans into the loan book, inserting new loans and updating existing ones."""
    workspace = Workspace(spark, out_dir)
    loans_df = read_table(spark, data_dir, "loans")
    book_table = _get_or_create_loan_table(
        workspace, "loan_book", merging.init_delivery_book(loans_df)
    )
    records_df = ingest_deliveries(workspace, data_dir)
    book_table.upsert(
        merging.get_delivery_upserts(book_table.matching(records_df), records_df)
    )
    action = """CASE WHEN line_id IS NULL THEN 'kept'
                     WHEN was_booked THEN 'replaced'
                     ELSE 'inserted' END"""
    return book_table.read().selectExpr(*TABLE_SCHEMAS["loans"], f"{action} AS action")


def merge_outcomes(workspace: Workspace, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Update ``labelled_book`` from the reports; return it and each loan's latest valid report."""
    loans_df = read_table(workspace.spark, data_dir, "loans")
    outcomes_df = read_table(workspace.spark, data_dir, "loan_outcomes")
    book_table = _get_or_create_loan_table(
        workspace, "labelled_book", merging.init_outcome_book(loans_df)
    )
    reports_df = workspace.write_table(
        "standing_reports", merging.get_latest_reports_with_counts(outcomes_df)
    )
    reported_loans_df = book_table.matching(reports_df)
    workspace.write_table(
        "unused_reports", merging.get_rejected_reports(outcomes_df, reported_loans_df)
    )
    book_table.upsert(merging.get_label_updates(book_table.read(), reports_df))
    return book_table.read(), reports_df


def outcome_label_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the loan book's labels from each loan's latest valid repayment report."""
    book_df, reports_df = merge_outcomes(Workspace(spark, out_dir), data_dir)
    action = """CASE WHEN outcome_id IS NULL THEN 'kept'
                     WHEN is_default = old_label THEN 'confirmed'
                     ELSE 'updated' END"""
    report_counts_df = reports_df.select("application_id", "reports")
    return book_df.join(report_counts_df, "application_id", "left").selectExpr(
        "application_id",
        "old_label",
        "is_default",
        "outcome_id",
        "coalesce(reports, 0) AS reports",
        f"{action} AS action",
    )


def feature_table_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the stored features of delivered loans only, and return the changes.

    Changes are computed against the baseline features of ``loans``, so the job is idempotent: the
    result is the same however often it is interrupted or rerun.
    """
    workspace = Workspace(spark, out_dir)
    baseline_df = build_feature_table(valid_loans(spark, data_dir))
    feature_table = _get_or_create_loan_table(workspace, "live_features", baseline_df)
    records_df = merging.get_latest_records(ingest_deliveries(workspace, data_dir))
    changes_df = workspace.write_table(
        "feature_changes", merging.get_feature_changes(baseline_df, records_df)
    )
    # Treat a null action as a delete, since an earlier delivery may have inserted the row.
    feature_table.upsert(
        changes_df, delete_where="coalesce(action, 'delete') = 'delete'"
    )
    return changes_df.filter("action IS NOT NULL")
