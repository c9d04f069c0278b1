"""Streaming jobs that score applications and match the decisions to loan outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanscope.functions.attributes import HAS_LABEL, IS_VALID_APPLICANT
from loanscope.functions.dates import MICROS_PER_DAY
from loanscope.functions.decisions import DECISION_COLUMNS
from loanscope.functions.sql import schema_ddl, named_columns
from loanscope.models.serving import add_decisions
from loanscope.operators.lookups import blocked_inner_join
from loanscope.operators.scoring import select_scoring_output
from loanscope.settings import DEFAULT_SETTINGS, Settings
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

# Maximum time after a submission within which a report counts as its outcome.
FOLLOW_UP_MICROS = 365 * MICROS_PER_DAY

_SCORING = "scoring"
_UPSERTING = "current_decisions"
_MATCHING = "outcome_matching"

_SUBMISSION_COLUMNS = {
    "submission_id": "bigint",
    "application_id": "bigint",
    "submitted_at": "timestamp",
}

# An application's latest decision is the max of this struct, so the ordering fields come first.
_LATEST_DECISION_COLUMNS = {
    "submitted_at": "timestamp",
    "submission_id": "bigint",
    **DECISION_COLUMNS,
}

# An event is a decision or a report. Event times are epoch microseconds to allow Parquet skipping.
_EVENT_COLUMNS = {
    "application_id": "bigint",
    "submission_id": "bigint",
    "submitted": "bigint",
    "decision": "string",
    "outcome_id": "bigint",
    "reported": "bigint",
    "is_default": "int",
}
_MATCH_COLUMNS = {
    "application_id": "bigint",
    "decision": "string",
    "is_default": "int",
    "days_to_report": "int",
    "was_right": "boolean",
}


def _stream_valid_decisions(
    workspace: Workspace, data_dir: str, settings: Settings
) -> DataFrame:
    applicants = stream_table(workspace.spark, data_dir, "applications").filter(
        IS_VALID_APPLICANT
    )
    scored = add_decisions(applicants, workspace, data_dir, settings)
    return scored.select(*_SUBMISSION_COLUMNS, *DECISION_COLUMNS).dropDuplicates(
        ["submission_id"]
    )


def applicant_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score and deduplicate incoming submissions, and return the decision log.

    Invalid submissions are quarantined in the log's ``is_valid=false`` partition.
    """
    workspace = Workspace(spark, out_dir)
    job_workspace = stream_workspace(workspace, _SCORING)
    applicants = stream_table(spark, data_dir, "applications")
    scored = add_decisions(applicants, workspace, data_dir, settings)
    decisions = select_scoring_output(
        scored, keep=list(_SUBMISSION_COLUMNS)
    ).dropDuplicates(["submission_id"])
    run_streams(
        spark,
        [
            lambda: build_append_writer(
                decisions, job_workspace, "submissions", ["is_valid"]
            )
        ],
        poll_seconds,
    )
    return decision_log(workspace)


def decision_log(workspace: Workspace) -> DataFrame:
    """Return the decisions on valid submissions logged so far by ``applicant_stream_scoring``."""
    columns = {**_SUBMISSION_COLUMNS, **DECISION_COLUMNS, "is_valid": "boolean"}
    log_df = read_log(stream_workspace(workspace, _SCORING), "submissions", columns)
    return log_df.filter("is_valid").drop("is_valid")


def _decision_table(workspace: Workspace) -> IncrementalAggregateTable:
    return IncrementalAggregateTable(
        stream_workspace(workspace, _UPSERTING).folder("decisions"),
        {
            "application_id": "bigint",
            "standing": f"struct<{schema_ddl(_LATEST_DECISION_COLUMNS)}>",
            "versions": "bigint",
        },
        merges={"standing": "max", "versions": "sum"},
    )


def stream_decision_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the decision on each application's latest valid submission as amendments arrive."""
    workspace = Workspace(spark, out_dir)
    job_workspace = stream_workspace(workspace, _UPSERTING)
    updates = _stream_valid_decisions(workspace, data_dir, settings).selectExpr(
        "application_id",
        f"struct({', '.join(_LATEST_DECISION_COLUMNS)}) AS standing",
        "1L AS versions",
    )
    run_streams(
        spark,
        [
            lambda: build_upsert_writer(
                updates, job_workspace, _decision_table(workspace)
            )
        ],
        poll_seconds,
    )
    return read_current_decisions(workspace)


def read_current_decisions(workspace: Workspace) -> DataFrame:
    """Return each application's latest decision written so far by ``stream_decision_upsert``."""
    decisions = _decision_table(workspace).read().select("*", "standing.*")
    return decisions.select(
        "application_id", "submission_id", "submitted_at", "versions", *DECISION_COLUMNS
    )


def _match_table(workspace: Workspace) -> IncrementalAggregateTable:
    """Return the match table, which deduplicates decision-report pairs.

    A pair is emitted twice if both of its events are logged before the first is matched.
    """
    return IncrementalAggregateTable(
        stream_workspace(workspace, _MATCHING).folder("matches"),
        {"submission_id": "bigint", "outcome_id": "bigint", **_MATCH_COLUMNS},
        merges=dict.fromkeys(_MATCH_COLUMNS, "max"),
    )


def _split_decisions_and_reports(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    decisions = events.select(
        "application_id", "submission_id", "submitted", "decision"
    )
    reports = events.select("application_id", "outcome_id", "reported", "is_default")
    return decisions.filter("submitted IS NOT NULL"), reports.filter(
        "reported IS NOT NULL"
    )


def _find_new_matches(batch_df: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the decision-report pairs with at least one event in the micro-batch.

    Only events within a year of the batch's time range are read from the log.
    """
    bounds = batch_df.agg(
        *named_columns(
            reports_from="min(submitted)",
            reports_to=f"max(submitted) + {FOLLOW_UP_MICROS}",
            decisions_from=f"min(reported) - {FOLLOW_UP_MICROS}",
            decisions_to="max(reported)",
        )
    ).first()
    new_decisions, new_reports = _split_decisions_and_reports(batch_df)
    related_events = event_log.join(
        batch_df.select("application_id").distinct(), "application_id", "left_semi"
    )
    decisions, reports = _split_decisions_and_reports(related_events)
    candidate_reports = reports.filter(
        reports.reported.between(bounds.reports_from, bounds.reports_to)
    )
    candidate_decisions = decisions.filter(
        decisions.submitted.between(bounds.decisions_from, bounds.decisions_to)
    )
    existing_decisions = candidate_decisions.join(
        new_decisions.select("submission_id"), "submission_id", "left_anti"
    )
    return (
        blocked_inner_join(new_decisions, candidate_reports, "application_id")
        .unionByName(
            blocked_inner_join(existing_decisions, new_reports, "application_id")
        )
        .filter(f"reported - submitted BETWEEN 0 AND {FOLLOW_UP_MICROS}")
        .selectExpr(
            "*",
            f"int((reported - submitted) div {MICROS_PER_DAY}) AS days_to_report",
            "(decision = 'REJECT') = (is_default = 1) AS was_right",
        )
    )


def stream_outcome_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join decisions to repayment reports from the following year, regardless of arrival order.

    One stream appends deduplicated decisions and reports to an event log. A second joins each new
    event to the logged events of the same application. Unlike a stateful stream-stream join, this
    can split a hot ``application_id`` key across tasks.
    """
    workspace = Workspace(spark, out_dir)
    job_workspace = stream_workspace(workspace, _MATCHING)
    decisions = _stream_valid_decisions(workspace, data_dir, settings).selectExpr(
        "*", "unix_micros(submitted_at) AS submitted"
    )
    outcomes = (
        stream_table(spark, data_dir, "loan_outcomes").filter(HAS_LABEL).drop("remark")
    )
    reports = outcomes.dropDuplicates(["outcome_id"]).selectExpr(
        "*", "unix_micros(reported_at) AS reported"
    )
    events = decisions.unionByName(reports, allowMissingColumns=True).select(
        *_EVENT_COLUMNS
    )

    def build_match_writer() -> DataStreamWriter:
        return build_upsert_writer(
            read_log_stream(job_workspace, "events", events),
            job_workspace,
            _match_table(workspace),
            lambda batch_df: _find_new_matches(
                batch_df, read_log(job_workspace, "events", _EVENT_COLUMNS)
            ),
        )

    run_streams(
        spark,
        [
            lambda: build_append_writer(events, job_workspace, "events"),
            build_match_writer,
        ],
        poll_seconds,
    )
    return read_matched_outcomes(workspace)


def read_matched_outcomes(workspace: Workspace) -> DataFrame:
    """Return the decision-report pairs matched so far by ``stream_outcome_matching``."""
    return _match_table(workspace).read()
