"""Helpers for comparing Spark results against DuckDB and brute-force reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from loanscope.expected_sql import load_expected_sql
from loanscope.sources.tables import TABLE_SCHEMAS, table_path


def expected_table(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = table_path(data_dir, table_name)
            if Path(path).exists():
                connection.sql(
                    f"CREATE TABLE {table_name} AS FROM read_parquet('{path}')"
                )
        return connection.sql(load_expected_sql(query_name)).to_arrow_table()


def expected_pandas_df(query_name: str, data_dir: str) -> pd.DataFrame:
    return expected_table(query_name, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: Sequence[Any]) -> tuple[list[str], list[str]]:
    """Return a sort key with non-float values first, so rounding error cannot reorder rows."""
    normalized = [
        value.timestamp().hex() if isinstance(value, datetime) else value
        for value in row
    ]
    exact_key = [
        "" if isinstance(value, float) else repr(value) for value in normalized
    ]
    return exact_key, [
        f"{value + 0.0:.8e}" for value in normalized if isinstance(value, float)
    ]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), expected_table(query_name, data_dir))


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute the AUC by brute force over all pairs of a defaulted and a non-defaulted loan."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2)
