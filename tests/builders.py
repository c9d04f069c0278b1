"""Builders for test records and tables. All applicants, loans and deliveries are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanscope.sources.tables import TABLE_SCHEMAS, table_path

Record = dict[str, Any]

BASE_TIMESTAMP = datetime(2024, 3, 15, 12, tzinfo=UTC)

APPLICANT = {
    "age": 38,
    "annual_income": 59_999,
    "loan_amount": 12_000,
    "loan_term": 24,
    "credit_score": 700,
    "num_credit_lines": 4,
    "delinq_2yrs": 0,
    "dti_ratio": 0.3,
    "employment_years": 6.5,
    "home_ownership": "OWN",
    "loan_purpose": "medical",
    "num_inquiries": 1,
}

# Rejects applicants with a credit score of 600 or below.
SCORECARD = {
    "scorecard_id": 1,
    "scorecard_name": "Plain",
    "intercept": 0.0,
    "threshold": 0.5,
}
CREDIT_TERM = {
    "term_id": 1,
    "scorecard_id": 1,
    "feature": "credit_score",
    "center": 600.0,
    "spread": 50.0,
    "weight": -1.0,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_loan(application_id: int, **overrides: Any) -> Record:
    defaults = {
        "branch_id": 1,
        "applied_at": BASE_TIMESTAMP,
        **APPLICANT,
        "is_default": 0,
    }
    return {"application_id": application_id, **defaults, **overrides}


def make_submission(submission_id: int, **overrides: Any) -> Record:
    defaults = {
        "branch_id": 1,
        "submitted_at": BASE_TIMESTAMP,
        "received_at": BASE_TIMESTAMP,
        **APPLICANT,
    }
    return {
        "submission_id": submission_id,
        "application_id": submission_id,
        **defaults,
        **overrides,
    }


def make_outcome(outcome_id: int, application_id: int, **overrides: Any) -> Record:
    defaults = {
        "reported_at": BASE_TIMESTAMP,
        "received_at": BASE_TIMESTAMP,
        "is_default": 1,
    }
    return {
        "outcome_id": outcome_id,
        "application_id": application_id,
        **defaults,
        **overrides,
    }


def score(
    application_id: int, y_prob: float | None, is_default: int | None, **overrides
) -> Record:
    fields = {
        "application_id": application_id,
        "y_prob": y_prob,
        "is_default": is_default,
    }
    return {
        **fields,
        "model_name": "m",
        "branch_id": 1,
        "scored_at": BASE_TIMESTAMP,
        **overrides,
    }


def make_csv_text(application_id: Any, **overrides: Any) -> str:
    fields = {
        "application_id": application_id,
        **APPLICANT,
        "is_default": 0,
        **overrides,
    }
    return ",".join(map(str, fields.values()))


def make_csv_line(line_id: int, line_text: str, **overrides: Any) -> Record:
    defaults = {"file_name": "a.csv", "delivered_at": BASE_TIMESTAMP, "line_no": 2}
    return {"line_id": line_id, "line_text": line_text, **defaults, **overrides}


def make_arrow_table(table_name: str, records: Sequence[Mapping[str, Any]]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist(list(records), schema)


def make_df(
    spark: SparkSession, table_name: str, records: Sequence[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, records))


def append_records(
    data_dir: str | Path, table_name: str, records: Sequence[Record]
) -> None:
    """Append the records to a table as one new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **records_by_table: Sequence[Record]) -> str:
    """Write all input tables. Omitted tables are empty, except for the default scorecard and term."""
    tables = {
        "scorecards": [SCORECARD],
        "scorecard_terms": [CREDIT_TERM],
        **records_by_table,
    }
    for table_name in TABLE_SCHEMAS:
        append_records(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()
