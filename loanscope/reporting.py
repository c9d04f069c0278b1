"""Logging helpers and data quality checks for jobs."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame

log = logging.getLogger("loanscope")


class DataQualityError(RuntimeError):
    """Raised when a job's input or output fails a data quality check."""


def log_table(title: str, df: DataFrame, places: int = 4) -> None:
    """Collect and log a small DataFrame. Its row count must not grow with the input data."""
    pandas_df = pd.DataFrame(df.collect(), columns=df.columns)
    log.info("%s\n%s", title, pandas_df.round(places).to_string(index=False))


def require(passed: bool, expectation: str) -> None:
    """Raise ``DataQualityError`` if a mandatory check failed."""
    if not passed:
        raise DataQualityError(f"check failed: {expectation}")
    log.info("check passed: %s", expectation)


def warn_unless(passed: bool, expectation: str) -> None:
    """Log a warning if a check failed. Use for checks that small or imbalanced data may fail."""
    if passed:
        log.info("check passed: %s", expectation)
    else:
        log.warning("check failed: %s", expectation)
