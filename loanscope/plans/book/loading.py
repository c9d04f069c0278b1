"""Jobs that ingest raw loans into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.attributes import LABELLED_LOAN_TYPES
from loanscope.operators.profile import table_summary
from loanscope.reporting import log, log_table
from loanscope.sources.csv_files import read_csv_table
from loanscope.sources.deliveries import parse_deliveries
from loanscope.sources.exports import (
    split_export_files,
    parse_exports,
    assign_application_ids,
)
from loanscope.sources.loan_store import load_or_store
from loanscope.sources.tables import (
    create_table,
    read_table,
    read_stored_table,
    table_path,
)
from loanscope.sources.workspace import Workspace


def import_csv(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    table: str = "loans",
    multi_line: bool = False,
) -> DataFrame:
    """Create an input table from plain CSV files, generating row ids if they have none.

    An existing table is never overwritten.
    """
    create_table(read_csv_table(spark, csv_path, table, multi_line), data_dir, table)
    imported_df = read_table(spark, data_dir, table)
    log.info(
        "imported %d rows into %s", imported_df.count(), table_path(data_dir, table)
    )
    return imported_df


def import_loan_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse stored spreadsheet exports into typed loans with new ids, and quarantine the rest.

    Only the format is validated. Unreadable files go to ``unreadable_exports``, and malformed
    records to the ``is_malformed=true`` partition of ``exported_records``. The current version of
    ``imported`` is an input table directory from which the training jobs can read ``loans``.
    """
    workspace = Workspace(spark, out_dir)
    files_df = read_table(spark, data_dir, "loan_export_files")
    split_files_df = split_export_files(files_df)
    unreadable_df = split_files_df.filter("problem IS NOT NULL").select(
        *files_df.columns, "problem"
    )
    quarantined_df = workspace.write_table("unreadable_exports", unreadable_df)
    log.info("quarantined %d files", quarantined_df.count())
    records_df = workspace.write_table(
        "exported_records", parse_exports(split_files_df), ["is_malformed"]
    )
    log.info(
        "quarantined %d malformed records", records_df.filter("is_malformed").count()
    )

    columns = ["file_id", "record_no", *LABELLED_LOAN_TYPES]
    loans_df = assign_application_ids(records_df.filter("NOT is_malformed")).selectExpr(
        *columns, "bigint(NULL) AS branch_id", "timestamp(NULL) AS applied_at"
    )
    version = workspace.folder("imported").publish(
        lambda path: create_table(loans_df, path, "loans")
    )
    imported_df = read_stored_table(spark, version.path, "loans").select(*columns)
    log_table(f"loans imported into {version.path}", table_summary(imported_df))
    return imported_df


def ingest_deliveries(workspace: Workspace, data_dir: str) -> DataFrame:
    """Parse the delivered lines into ``delivered_records``, and return the well-formed records.

    Malformed records are quarantined in ``is_malformed=true``, with their file name and raw text.
    """
    records_df = parse_deliveries(
        read_table(workspace.spark, data_dir, "loan_csv_lines")
    )
    stored_df = workspace.write_table(
        "delivered_records", records_df, partition_by=["is_malformed"]
    )
    log.info(
        "quarantined %d malformed records", stored_df.filter("is_malformed").count()
    )
    return stored_df.filter("NOT is_malformed").drop("line_text", "is_malformed")


def loan_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV loans into a typed table, and quarantine the malformed records.

    Only the record format is validated: duplicates and implausible values are kept.
    """
    loans_df = ingest_deliveries(Workspace(spark, out_dir), data_dir).select(
        *LABELLED_LOAN_TYPES
    )
    log_table("delivered loans", table_summary(loans_df))
    return loans_df


def load_or_create_csv(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the CSV copy of the loans in ``out_dir``, writing it first if it does not exist."""
    loans_df = read_table(spark, data_dir, "loans").select(*LABELLED_LOAN_TYPES)
    stored = load_or_store(
        Workspace(spark, out_dir).folder("raw_loans_csv"), loans_df, "csv"
    )
    log_table(stored.description, table_summary(stored.rows))
    return stored.rows.selectExpr("*", f"{stored.was_reused} AS was_reused")


def loan_table_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ensure that a CSV copy of the loans exists, then load it as any later run would."""
    workspace_dir = Workspace(spark, out_dir).path
    load_or_create_csv(spark, data_dir, workspace_dir)
    return load_or_create_csv(spark, data_dir, workspace_dir)
