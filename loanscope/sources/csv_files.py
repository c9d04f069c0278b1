"""Read CSV files with a header row, such as spreadsheet or pandas exports, as an input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.sql import aliased_exprs, text
from loanscope.reporting import DataQualityError
from loanscope.sources.tables import TABLE_SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Maps alternative headers to their canonical column names.
_COLUMN_ALIASES = {"default": "is_default"}

# Default expressions for the id and metadata columns that a simple export may omit.
_MISSING_COLUMN_DEFAULTS = {
    "application_id": "monotonically_increasing_id()",
    "submission_id": "monotonically_increasing_id()",
    "branch_id": "NULL",
    "applied_at": "NULL",
    "submitted_at": "current_timestamp()",
    "received_at": "current_timestamp()",
    "scored_at": "current_timestamp()",
}

# pandas writes integer columns that contain nulls as floats, e.g. 54.0.
_ZERO_FRACTION_PATTERN = text(r"\.0*$")


def _strict_cast_expr(name: str, dtype: str) -> str:
    """Build SQL that casts a string column to ``dtype`` or raises an error with the bad value."""
    is_integer = dtype in ("int", "bigint")
    value_expr = (
        f"regexp_replace({name}, {_ZERO_FRACTION_PATTERN}, '')" if is_integer else name
    )
    error_expr = (
        f"raise_error({text(f'{name} must be of type {dtype}, but is ')} || {name})"
    )
    return f"IF({name} IS NULL, NULL, coalesce(try_cast({value_expr} AS {dtype}), {error_expr}))"


def read_csv_table(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read the CSV files at ``path`` into the schema of ``table``, matching columns by header.

    Extra columns are dropped. The read fails if a value cannot be cast to its column's type.
    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    df = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path)
    df = df.withColumnsRenamed(_COLUMN_ALIASES)
    csv_columns = set(df.columns)
    missing = [
        name
        for name in TABLE_SCHEMAS[table]
        if name not in csv_columns and name not in _MISSING_COLUMN_DEFAULTS
    ]
    if missing:
        raise DataQualityError(
            f"{path} lacks these columns of {table}: {', '.join(missing)}"
        )
    column_exprs = {
        name: (
            _strict_cast_expr(name, dtype)
            if name in csv_columns
            else f"CAST({_MISSING_COLUMN_DEFAULTS[name]} AS {dtype})"
        )
        for name, dtype in TABLE_SCHEMAS[table].items()
    }
    return df.selectExpr(*aliased_exprs(column_exprs))
