"""Audits of the saved scorecards, including any promoted in ``out_dir`` by a retraining run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.models.serving import add_decisions
from loanscope.operators import audits
from loanscope.settings import DEFAULT_SETTINGS, Settings
from loanscope.sources.scorecards import load_current_scorecard, load_all_scorecards
from loanscope.sources.tables import read_table, read_valid_applications, valid_loans
from loanscope.sources.workspace import Workspace


def scorecard_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest every scorecard on the valid loans: AUC and profit, overall and by credit band."""
    scorecards = load_all_scorecards(spark, data_dir, out_dir)
    return audits.backtest(valid_loans(spark, data_dir), scorecards, settings.policy)


def scorecard_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the band and decision migration matrix from each older scorecard to the current one."""
    scorecards = load_all_scorecards(spark, data_dir, out_dir)
    return audits.decision_migration_matrix(
        read_valid_applications(spark, data_dir), scorecards
    )


def serving_skew_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the decisions that would change if serving omitted one-hot indicators or scaling."""
    scorecard = load_current_scorecard(spark, data_dir, out_dir)
    return audits.measure_serving_skew(
        read_valid_applications(spark, data_dir), scorecard
    )


def decision_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the production model's decisions with reported outcomes, by channel and risk band."""
    applicants = read_valid_applications(spark, data_dir)
    return audits.compare_decisions_to_outcomes(
        add_decisions(applicants, Workspace(spark, out_dir), data_dir, settings),
        read_table(spark, data_dir, "loan_outcomes"),
        read_table(spark, data_dir, "branches"),
        settings.policy,
    )
