"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanscope.functions.attributes import LABELLED_LOAN_TYPES, LOAN_RULES, failed_rules
from loanscope.functions.sql import aliased_exprs, flag
from loanscope.sources.deliveries import parse_lines
from loanscope.sources.tables import stream_table
from loanscope.sources.workspace import Workspace
from loanscope.streaming.runner import (
    build_append_writer,
    read_log_stream,
    read_log,
    run_streams,
    stream_workspace,
    build_upsert_writer,
)
from loanscope.streaming.running_table import IncrementalAggregateTable

_INTAKE_JOB = "csv_intake"

_STATUS_EXPR = """CASE WHEN NOT is_record THEN 'skipped'
                  WHEN is_malformed THEN 'malformed'
                  WHEN reasons != '' THEN 'invalid'
                  ELSE 'loaded' END"""

_FILE_COUNT_EXPRS = {
    "records": flag("status != 'skipped'"),
    "malformed": flag("status = 'malformed'"),
    "invalid": flag("status = 'invalid'"),
    "loaded": flag("status = 'loaded'"),
    "defaults": flag("status = 'loaded' AND is_default = 1"),
}


def _file_stats_table(workspace: Workspace) -> IncrementalAggregateTable:
    return IncrementalAggregateTable(
        stream_workspace(workspace, _INTAKE_JOB).folder("files"),
        {
            "file_name": "string",
            "delivered_at": "timestamp",
            **dict.fromkeys(_FILE_COUNT_EXPRS, "bigint"),
        },
        merges={"delivered_at": "max", **dict.fromkeys(_FILE_COUNT_EXPRS, "sum")},
    )


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest CSV lines as they arrive, and return record counts per file.

    The ``lines`` log is partitioned by status: 'loaded' holds valid, typed loans, 'malformed' and
    'invalid' hold quarantined records, and 'skipped' holds headers and empty lines.
    """
    workspace = Workspace(spark, out_dir)
    job_workspace = stream_workspace(workspace, _INTAKE_JOB)
    lines = (
        parse_lines(stream_table(spark, data_dir, "loan_csv_lines"))
        .selectExpr(
            "*", f"IF(is_malformed, NULL, {failed_rules(LOAN_RULES)}) AS reasons"
        )
        .selectExpr("* EXCEPT (is_record, is_malformed)", f"{_STATUS_EXPR} AS status")
    )

    def build_stats_writer() -> DataStreamWriter:
        log_df = read_log_stream(job_workspace, "lines", lines)
        counts = log_df.selectExpr(
            "file_name", "delivered_at", *aliased_exprs(_FILE_COUNT_EXPRS)
        )
        return build_upsert_writer(counts, job_workspace, _file_stats_table(workspace))

    run_streams(
        spark,
        [
            lambda: build_append_writer(lines, job_workspace, "lines", ["status"]),
            build_stats_writer,
        ],
        poll_seconds,
    )
    return file_tallies(workspace)


def file_tallies(workspace: Workspace) -> DataFrame:
    """Return the per-file record counts written so far by ``stream_csv_intake``."""
    return _file_stats_table(workspace).read()


def read_ingested_loans(workspace: Workspace) -> DataFrame:
    """Return the valid loans ingested so far by ``stream_csv_intake``."""
    columns = {**LABELLED_LOAN_TYPES, "status": "string"}
    log_df = read_log(stream_workspace(workspace, _INTAKE_JOB), "lines", columns)
    return log_df.filter("status = 'loaded'").drop("status")
