"""Test importing plain CSV exports as input tables that every job can read."""

from math import inf

import pandas as pd
import pytest

from loanscope import jobs
from loanscope.functions.attributes import ATTRIBUTE_TYPES
from loanscope.reporting import DataQualityError
from loanscope.sources.csv_files import read_csv_table
from loanscope.sources.tables import find_schema_mismatches
from tests.builders import APPLICANT
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_rows


def write_csv_export(path, records):
    pd.DataFrame(records).to_csv(path, index=False)
    return str(path)


def test_import_preserves_values_and_generates_unique_ids(spark, tmp_path):
    overrides = [
        {},
        {},
        {"age": None},
        {"loan_purpose": 'a "b", c\\'},
        {"dti_ratio": 0.1 + 0.2},
    ]
    overrides += [
        {"dti_ratio": inf},
        {"annual_income": None},
        {"home_ownership": " 1.0"},
    ]
    records = [
        APPLICANT | override | {"default": n % 2}
        for n, override in enumerate(overrides)
    ]
    for name in ("a.csv", "b.csv"):
        write_csv_export(tmp_path / name, records)
    loans = jobs.import_csv(spark, tmp_path, f"{tmp_path}/*.csv")
    actual_rows = table_to_rows(loans.select(*ATTRIBUTE_TYPES, "is_default").toArrow())
    assert_same_rows(actual_rows, [tuple(record.values()) for record in records] * 2)
    assert loans.select("application_id").distinct().count() == 2 * len(records)
    assert find_schema_mismatches(spark, tmp_path, "loans") == []
    assert_matches_sql(
        jobs.feature_table_build(spark, tmp_path), "feature_table_build", tmp_path
    )


def test_resolves_columns_by_name_and_preserves_existing_ids(spark, tmp_path):
    record = {"note": "x", **dict(reversed(APPLICANT.items())), "application_id": 77}
    row = read_csv_table(
        spark, write_csv_export(tmp_path / "new.csv", [record]), "applications"
    ).first()
    assert {name: row[name] for name in APPLICANT} == APPLICANT
    assert row.application_id == 77 and row.submitted_at and "note" not in row


def test_failed_import_can_be_retried_but_existing_table_is_not_overwritten(
    spark, tmp_path
):
    path = write_csv_export(
        tmp_path / "a.csv", [APPLICANT | {"loan_purpose": "two\nlines", "default": 0}]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        jobs.import_csv(spark, tmp_path, path)
    loans = jobs.import_csv(spark, tmp_path, path, multi_line=True)
    assert [row.loan_purpose for row in loans.collect()] == ["two\nlines"]
    with pytest.raises(FileExistsError, match="already exists"):
        jobs.import_csv(spark, tmp_path, path, multi_line=True)


def test_missing_column_raises_data_quality_error(spark, tmp_path):
    with pytest.raises(
        DataQualityError, match="lacks these columns of loans: is_default"
    ):
        read_csv_table(
            spark, write_csv_export(tmp_path / "a.csv", [APPLICANT]), "loans"
        )


@pytest.mark.parametrize("age", ["forty", 40.5, 2**31])
def test_cast_error_reports_column_and_value(spark, tmp_path, age):
    path = write_csv_export(tmp_path / "a.csv", [APPLICANT | {"age": age}])
    with pytest.raises(Exception, match=f"age must be of type int, but is {age}"):
        read_csv_table(spark, path, "applications").collect()
