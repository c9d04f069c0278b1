"""Streaming monitors for approvals, thresholds and feature shift.

Late-arriving rows update the period of their event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.attributes import (
    ATTRIBUTE_TYPES,
    IS_USABLE_SCORE,
    IS_VALID_APPLICANT,
)
from loanscope.functions.dates import MICROS_PER_DAY, micros_between, utc_day, utc_month
from loanscope.functions.features import FEATURE_NAMES
from loanscope.functions.sql import aliased_exprs, double, flag, named_columns
from loanscope.models.serving import add_decisions
from loanscope.operators.features import add_features
from loanscope.operators.ranking import count_labels_by_score
from loanscope.operators.reshape import melt_numbers
from loanscope.operators.sampling import CLASS_COUNT_EXPRS
from loanscope.operators.scaling import MAX_SCALED_MEAN, compute_scaling_statistics
from loanscope.operators.scoring import add_channel
from loanscope.operators.thresholds import CELLS, snapped_score, sweep_counts
from loanscope.settings import DEFAULT_SETTINGS, DecisionPolicy, Settings
from loanscope.sources.tables import read_table, stream_table, valid_loans
from loanscope.sources.workspace import Workspace
from loanscope.streaming.runner import (
    run_streams,
    stream_workspace,
    build_upsert_writer,
)
from loanscope.streaming.running_table import IncrementalAggregateTable

WINDOW_WEEKS = 4

_APPROVALS = "daily_approvals"
_THRESHOLDS = "threshold_monitor"
_SHIFT = "feature_shift"

_DAILY_COUNT_EXPRS = {
    "submissions": "1",
    "late": flag(f"{micros_between('submitted_at', 'received_at')} > {MICROS_PER_DAY}"),
    "invalid": flag("NOT is_valid"),
    "approved": flag("decision = 'APPROVE'"),
    "rejected": flag("decision = 'REJECT'"),
}


def _daily_counts_table(workspace: Workspace) -> IncrementalAggregateTable:
    return IncrementalAggregateTable(
        stream_workspace(workspace, _APPROVALS).folder("days"),
        {
            "day": "date",
            "channel_type": "string",
            **dict.fromkeys(_DAILY_COUNT_EXPRS, "bigint"),
        },
        merges=dict.fromkeys(_DAILY_COUNT_EXPRS, "sum"),
    )


def stream_daily_approvals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update submission volume, late arrivals and approval rate by day and channel."""
    workspace = Workspace(spark, out_dir)
    job_workspace = stream_workspace(workspace, _APPROVALS)
    applicants = stream_table(spark, data_dir, "applications")
    flagged = add_decisions(applicants, workspace, data_dir, settings).selectExpr(
        "submission_id", "submitted_at", "branch_id", *aliased_exprs(_DAILY_COUNT_EXPRS)
    )
    deduplicated = flagged.dropDuplicates(["submission_id"])
    daily_table = _daily_counts_table(workspace)

    def aggregate_with_channel(batch_df: DataFrame) -> DataFrame:
        branch_counts = batch_df.groupBy(
            "branch_id", *named_columns(day=utc_day("submitted_at"))
        ).agg(*(F.sum(name).alias(name) for name in _DAILY_COUNT_EXPRS))
        return add_channel(branch_counts, read_table(spark, data_dir, "branches"))

    run_streams(
        spark,
        [
            lambda: build_upsert_writer(
                deduplicated, job_workspace, daily_table, aggregate_with_channel
            )
        ],
        poll_seconds,
    )
    return read_daily_approvals(workspace)


def read_daily_approvals(workspace: Workspace) -> DataFrame:
    """Return the current metrics per day and channel from ``stream_daily_approvals``."""
    daily_counts = _daily_counts_table(workspace).read()
    return daily_counts.selectExpr(
        "*", "try_divide(approved, approved + rejected) AS approval_rate"
    )


def _weekly_counts_table(workspace: Workspace) -> IncrementalAggregateTable:
    """Return the table of weekly label counts.

    The stream emits cumulative counts that never decrease, so ``max`` selects the latest value.
    """
    key_columns = {"model_name": "string", "week_start": "timestamp", "score": "double"}
    return IncrementalAggregateTable(
        stream_workspace(workspace, _THRESHOLDS).folder("weeks"),
        {**key_columns, **dict.fromkeys(CLASS_COUNT_EXPRS, "bigint")},
        merges=dict.fromkeys(CLASS_COUNT_EXPRS, "max"),
    )


def stream_threshold_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the threshold sweep over four-week windows that slide by one week.

    The state is a few dozen counts per model and week. The counts are bucketed by the cutoffs in
    effect when the stream first starts, so changing the cutoffs requires a new ``out_dir``.
    """
    workspace = Workspace(spark, out_dir)
    scores = stream_table(spark, data_dir, "holdout_scores").filter(IS_USABLE_SCORE)
    weekly_scores = scores.withColumn(
        "week_start", F.window("scored_at", "7 days").start
    )
    counts = count_labels_by_score(
        weekly_scores, ["model_name", "week_start"], snapped_score(settings.policy)
    )
    job_workspace = stream_workspace(workspace, _THRESHOLDS)
    weekly_table = _weekly_counts_table(workspace)
    run_streams(
        spark,
        [
            lambda: build_upsert_writer(counts, job_workspace, weekly_table).outputMode(
                "update"
            )
        ],
        poll_seconds,
    )
    return read_threshold_windows(workspace, settings.policy)


def read_threshold_windows(
    workspace: Workspace, policy: DecisionPolicy = DEFAULT_SETTINGS.policy
) -> DataFrame:
    """Return the current threshold sweep per model and window from ``stream_threshold_monitor``.

    Windows are summed from weekly counts on read, so the stream counts each score once rather
    than four times.
    """
    window_start_expr = (
        f"timestamp_micros(unix_micros(week_start) - weeks_back * {7 * MICROS_PER_DAY})"
    )
    windowed_counts = (
        _weekly_counts_table(workspace)
        .read()
        .selectExpr("*", f"explode(sequence(0, {WINDOW_WEEKS - 1})) AS weeks_back")
        .selectExpr("*", f"{window_start_expr} AS window_start")
    )
    group_keys = ("model_name", "window_start")
    return sweep_counts(windowed_counts, policy, group_keys).select(
        *group_keys, "threshold", *CELLS, "intended_profit"
    )


def _monthly_sums_table(workspace: Workspace) -> IncrementalAggregateTable:
    sum_columns = {"submissions": "bigint", **dict.fromkeys(FEATURE_NAMES, "double")}
    return IncrementalAggregateTable(
        stream_workspace(workspace, _SHIFT).folder("months"),
        {"month_start": "date", **sum_columns},
        merges=dict.fromkeys(sum_columns, "sum"),
    )


def stream_feature_shift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Flag features whose scaled mean over a month of submissions has drifted away from 0.

    Baseline scaling statistics are computed from the loans when the stream first starts, then
    stored and reused on later runs.
    """
    workspace = Workspace(spark, out_dir)
    job_workspace = stream_workspace(workspace, _SHIFT)
    if not job_workspace.folder("scaling").exists():
        job_workspace.write_table(
            "scaling",
            compute_scaling_statistics(add_features(valid_loans(spark, data_dir))),
        )
    applicants = stream_table(spark, data_dir, "applications").filter(
        IS_VALID_APPLICANT
    )
    submissions = applicants.select("submission_id", "submitted_at", *ATTRIBUTE_TYPES)
    feature_values = add_features(
        submissions.dropDuplicates(["submission_id"])
    ).selectExpr(
        f"{utc_month('submitted_at')} AS month_start",
        "1L AS submissions",
        *(f"double({name}) AS {name}" for name in FEATURE_NAMES),
    )
    run_streams(
        spark,
        [
            lambda: build_upsert_writer(
                feature_values, job_workspace, _monthly_sums_table(workspace)
            )
        ],
        poll_seconds,
    )
    return read_feature_shifts(workspace)


def read_feature_shifts(workspace: Workspace) -> DataFrame:
    """Return the current scaled mean per feature and month from ``stream_feature_shift``."""
    monthly_sums = _monthly_sums_table(workspace).read()
    scaled_mean_expr = "(value / submissions - mean) / divisor"
    return (
        melt_numbers(monthly_sums, FEATURE_NAMES, keep=["month_start", "submissions"])
        .join(stream_workspace(workspace, _SHIFT).read_table("scaling"), "slot")
        .selectExpr(
            "month_start",
            "feature",
            "submissions",
            "value / submissions AS mean_value",
            f"{scaled_mean_expr} AS scaled_mean",
            f"abs({scaled_mean_expr}) >= {double(MAX_SCALED_MEAN)} AS is_shifted",
        )
    )
