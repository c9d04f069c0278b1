"""The lender's input tables: ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.attributes import (
    ATTRIBUTE_TYPES,
    IS_USABLE_SCORE,
    IS_VALID_APPLICANT,
    IS_VALID_LOAN,
)
from loanscope.functions.sql import schema_ddl
from loanscope.reporting import DataQualityError

TABLE_SCHEMAS = {
    "loans": {
        "application_id": "bigint",
        "branch_id": "bigint",
        "applied_at": "timestamp",
        **ATTRIBUTE_TYPES,
        "is_default": "int",
    },
    "applications": {
        "submission_id": "bigint",
        "application_id": "bigint",
        "branch_id": "bigint",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
        **ATTRIBUTE_TYPES,
    },
    "loan_outcomes": {
        "outcome_id": "bigint",
        "application_id": "bigint",
        "reported_at": "timestamp",
        "received_at": "timestamp",
        "is_default": "int",
        "remark": "string",
    },
    "holdout_scores": {
        "application_id": "bigint",
        "model_name": "string",
        "branch_id": "bigint",
        "scored_at": "timestamp",
        "y_prob": "double",
        "is_default": "int",
    },
    "loan_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp",
        "line_no": "int",
        "line_text": "string",
    },
    "loan_export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp",
        "content": "string",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "scorecards": {
        "scorecard_id": "bigint",
        "scorecard_name": "string",
        "intercept": "double",
        "threshold": "double",
    },
    "scorecard_terms": {
        "term_id": "bigint",
        "scorecard_id": "bigint",
        "feature": "string",
        "center": "double",
        "spread": "double",
        "weight": "double",
    },
    "branches": {
        "branch_id": "bigint",
        "branch_name": "string",
        "channel_type": "string",
        "territory": "string",
    },
}

# A backlog is processed in micro-batches of this size, so a failure reprocesses only one batch.
# The session config ``spark.loanscope.maxBytesPerBatch`` takes precedence.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, or with the declared schema if it has no files."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema_ddl(TABLE_SCHEMAS[name])).parquet(
            table_path(data_dir, name)
        )


def _require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise on missing columns. Spark reads them as nulls, silently invalidating every row."""
    stored_columns = {
        column.lower() for column in read_stored_table(spark, data_dir, name).columns
    }
    if missing := [
        column for column in TABLE_SCHEMAS[name] if column not in stored_columns
    ]:
        raise DataQualityError(
            f"{table_path(data_dir, name)} lacks {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. All declared columns must be present."""
    _require_columns(spark, data_dir, name)
    return spark.read.schema(schema_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def create_table(rows: DataFrame, data_dir: str, name: str) -> None:
    """Write a new input table, raising if it already has files. A failed write leaves no files."""
    path = table_path(data_dir, name)
    try:
        is_new = not read_stored_table(rows.sparkSession, data_dir, name).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        is_new = True
    if not is_new:
        raise FileExistsError(f"{path} already exists")
    rows.write.mode("append").parquet(path)


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that land at ``path``."""
    max_batch_bytes = spark.conf.get(
        "spark.loanscope.maxBytesPerBatch", str(MAX_BYTES_PER_BATCH)
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default Spark skips files modified more than a week before the newest file seen.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    _require_columns(spark, data_dir, name)
    # The file source rejects the path of a single file, but accepts a glob that matches one.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return stream_files(
        spark, table_path(escaped_dir, f"{{{name}}}"), schema_ddl(TABLE_SCHEMAS[name])
    )


def find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a message for each declared column that is missing or stored with another type."""
    stored_types = dict(read_stored_table(spark, data_dir, name).dtypes)
    return [
        f"{column} is {stored_types.get(column, 'absent')}, expected {dtype}"
        for column, dtype in TABLE_SCHEMAS[name].items()
        if stored_types.get(column) != dtype
    ]


def valid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans that are valid for modelling."""
    return read_table(spark, data_dir, "loans").filter(IS_VALID_LOAN)


def read_valid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the application feed that can be scored.

    Duplicates are retained, as it is cheaper to deduplicate after column pruning.
    """
    return read_table(spark, data_dir, "applications").filter(IS_VALID_APPLICANT)


def valid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated ids and attributes of the submissions that can be scored."""
    applications_df = read_valid_applications(spark, data_dir)
    return applications_df.select(
        "submission_id", "application_id", *ATTRIBUTE_TYPES
    ).distinct()


def usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout scores that have both a probability and a known outcome."""
    return read_table(spark, data_dir, "holdout_scores").filter(IS_USABLE_SCORE)
