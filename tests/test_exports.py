"""Test parsing stored spreadsheet exports into loans. The malformed files are synthetic."""

import csv
import io
import re

import pytest

from loanscope import jobs
from loanscope.sources.exports import EXPORTED_COLUMNS
from loanscope.sources.workspace import Workspace
from tests.builders import APPLICANT, BASE_TIMESTAMP, read_records, write_tables
from tests.comparing import assert_same_rows

HEADER = ",".join([*APPLICANT, "default"])


def make_csv_record(**overrides):
    return ",".join(map(str, (APPLICANT | {"default": 1} | overrides).values()))


def make_export_files(contents):
    return [
        {
            "file_id": n,
            "file_name": "a.csv",
            "exported_at": BASE_TIMESTAMP,
            "content": content,
        }
        for n, content in enumerate(contents)
    ]


@pytest.fixture
def imported(spark, tmp_path):
    def run_import(contents):
        data_dir = write_tables(
            tmp_path / "data", loan_export_files=make_export_files(contents)
        )
        return jobs.import_loan_exports(spark, data_dir, tmp_path), Workspace(
            spark, tmp_path
        )

    return run_import


def test_record_numbers_skip_empty_lines_and_count_malformed_records(imported):
    valid = [make_csv_record(loan_purpose='"a\r\n""b"", c"'), "," * 12]
    valid += [make_csv_record(age='"+7"', loan_purpose="x\ry")]
    malformed = [make_csv_record(age=x) for x in (" 7", "7.0", 2**31)]
    malformed += [make_csv_record(dti_ratio="1e999"), make_csv_record() + ","]
    loans, workspace = imported(
        ["\ufeff\r\n" + "\r\n\n".join([HEADER, valid[0], *malformed, *valid[1:]])]
    )
    assert sorted(
        loans.select("record_no", "age", "loan_purpose", "is_default").collect()
    ) == [
        (1, 38, 'a\r\n"b", c', 1),
        (7, None, None, None),
        (8, 7, "x\ry", 1),
    ]
    quarantined = workspace.read_table("exported_records").filter("is_malformed")
    assert sorted(quarantined.select("record_no", "record_text").collect()) == [
        *enumerate(malformed, 2)
    ]


def test_unreadable_files_are_quarantined(imported):
    invalid_files = [
        ("no_content", None),
        *(
            ("quoting", f"{HEADER}\n{make_csv_record()}\n{suffix}")
            for suffix in ('"open', 'a"b', '"a"b')
        ),
        *(
            ("header", f"{x}\n{make_csv_record()}")
            for x in (HEADER.title(), f"{HEADER},age", f" {HEADER}")
        ),
        ("header", ""),
        ("header", HEADER.replace(",", ";")),
    ]
    loans, workspace = imported([content for _, content in invalid_files] + [HEADER])
    assert loans.isEmpty()
    quarantined = workspace.read_table("unreadable_exports").select(
        "problem", "content"
    )
    assert_same_rows(quarantined.collect(), invalid_files)


def test_reordered_columns_import_as_valid_training_table(spark, imported):
    names, values = (
        [*reversed(line.split(","))] for line in (HEADER, make_csv_record())
    )
    rows = (["note", *row] for row in (names, values, values))
    content = "\n".join(",".join(f'"{x}"' for x in row) for row in rows)
    loans, workspace = imported([content, content])
    assert [row[2:] for row in sorted(loans.collect())] == [
        (n, *APPLICANT.values(), 1) for n in range(1, 5)
    ]
    assert (
        jobs.feature_table_build(
            spark, workspace.folder("imported").current().path
        ).count()
        == 4
    )


def typed(field, kind):
    if not field or kind == "string":
        return field or None
    if (
        kind == "double"
        and re.fullmatch(r"[-+0-9.eE]+", field)
        and abs(float(field)) < 1e309
    ):
        return float(field)
    limit = 2**31 if kind == "int" else 2**63
    if re.fullmatch(r"[-+]?[0-9]+", field) and -limit <= int(field) < limit:
        return int(field)
    raise ValueError(field)


def reference_parse_export(file):
    buffer = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
    try:
        header, *rows = filter(None, csv.reader(buffer, strict=True))
    except (csv.Error, ValueError):
        return
    if any(header.count(name) != 1 for name in HEADER.split(",")):
        return
    for record_no, row in enumerate(rows, start=1):
        try:
            record = dict(zip(header, row, strict=True))
            fields = [record[name] for name in HEADER.split(",")]
            yield file["file_id"], record_no, *map(
                typed, fields, EXPORTED_COLUMNS.values()
            )
        except ValueError:
            continue


def test_import_matches_python_csv_reader_regardless_of_file_order(
    spark, medium_dir, tmp_path
):
    files = read_records(medium_dir, "loan_export_files")
    loans = jobs.import_loan_exports(spark, medium_dir, tmp_path)
    expected = [row for file in files for row in reference_parse_export(file)]
    assert_same_rows(loans.drop("application_id").collect(), expected)
    assert loans.select("application_id").distinct().count() == len(expected) > 1000
    reversed_dir = write_tables(tmp_path / "data", loan_export_files=files[::-1])
    reimported_loans = jobs.import_loan_exports(spark, reversed_dir, tmp_path)
    assert_same_rows(reimported_loans.collect(), loans.collect())
