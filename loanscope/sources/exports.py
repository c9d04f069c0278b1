"""Strict parsing of spreadsheet exports of labelled loans, stored as one whole CSV file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanscope.functions.attributes import ATTRIBUTE_TYPES
from loanscope.functions.sql import all_of, array, isolate_codegen, named_columns, text
from loanscope.operators.lookups import SIZE_IN_BYTES_EXPR, join_lookup_table
from loanscope.operators.ordering import add_running_totals
from loanscope.sources.deliveries import (
    field_pattern,
    split_fields,
    cast_fields,
    unquote_field,
)

EXPORTED_COLUMNS = {**ATTRIBUTE_TYPES, "is_default": "int"}
_EXPECTED_HEADERS = array(map(text, [*ATTRIBUTE_TYPES, "default"]))

_BYTE_ORDER_MARK = text("\\A\ufeff")
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_VALID_QUOTING_PATTERN = text(rf"\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*+{_FIELD_PATTERN}\z")
_RECORD_PATTERN = text(r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++')


def split_export_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``records``, and add its field count and column positions.

    ``records`` excludes the header, ``width`` is the header's field count, and ``places`` holds the
    index of each expected column. ``problem`` is set if the file is unreadable: it has no content,
    a stray or unclosed quote anywhere, or a header that does not list each of the twelve attributes
    and ``default`` exactly once.
    """
    header_expr = f"transform({split_fields('get(lines, 0)')}, field -> {unquote_field('field', 'string')})"
    parse_steps = {
        "body": f"regexp_replace(content, {_BYTE_ORDER_MARK}, '')",
        "lines": f"IF(body RLIKE {_VALID_QUOTING_PATTERN}, regexp_extract_all(body, {_RECORD_PATTERN}, 0), NULL)",
        "header": header_expr,
    }
    split_df = files_df
    for name, expression in parse_steps.items():
        split_df = split_df.selectExpr("*", f"{isolate_codegen(expression)} AS {name}")
    has_valid_header = (
        f"forall({_EXPECTED_HEADERS}, name -> size(filter(header, h -> h = name)) = 1)"
    )
    return split_df.selectExpr(
        *files_df.columns,
        f"""CASE WHEN content IS NULL THEN 'no_content'
                 WHEN lines IS NULL THEN 'quoting'
                 WHEN ({has_valid_header}) IS NOT TRUE THEN 'header' END AS problem""",
        "slice(lines, 2, array_size(lines)) AS records",
        "array_size(header) AS width",
        f"transform({_EXPECTED_HEADERS}, name -> int(array_position(header, name)) - 1) AS places",
    )


def parse_exports(split_df: DataFrame) -> DataFrame:
    """Return one typed row per record of the readable files, numbered from 1 within each file.

    A record with an invalid number or a different field count than its header is flagged
    ``is_malformed`` and retains its raw ``record_text`` in place of the parsed values. Records are
    repartitioned before parsing to avoid skew, as a single file may be very large.
    """
    records_df = (
        split_df.filter("problem IS NULL")
        .selectExpr(
            "file_id",
            "width",
            "places",
            "posexplode(records) AS (position, record_text)",
        )
        .repartition("file_id", "position")
        .selectExpr("*", f"{isolate_codegen(split_fields('record_text'))} AS cells")
    )
    cells = [f"get(cells, places[{index}])" for index in range(len(EXPORTED_COLUMNS))]
    has_valid_format = all_of(
        f"{cell} RLIKE {text(rf'\A{field_pattern(dtype)}\z')}"
        for cell, dtype in zip(cells, EXPORTED_COLUMNS.values(), strict=True)
    )
    fields_expr = (
        f"IF(size(cells) = width AND {has_valid_format}, {array(cells)}, NULL)"
    )
    return cast_fields(records_df, fields_expr, EXPORTED_COLUMNS).selectExpr(
        "file_id",
        "position + 1L AS record_no",
        *EXPORTED_COLUMNS,
        "IF(is_malformed, record_text, NULL) AS record_text",
        "is_malformed",
    )


def assign_application_ids(records_df: DataFrame) -> DataFrame:
    """Add a sequential ``application_id`` from 1, ordered by ``file_id`` and ``record_no``."""
    record_counts_df = records_df.groupBy("file_id").agg(
        *named_columns(size="max(record_no)")
    )
    offsets_df = add_running_totals(
        record_counts_df, [], ["file_id"], ["size"]
    ).selectExpr("file_id", "running_size - size AS before")
    size_bytes = offsets_df.selectExpr(SIZE_IN_BYTES_EXPR).first()[0]
    joined_df = join_lookup_table(
        records_df, offsets_df, "file_id", "record_no", size_bytes
    )
    return joined_df.selectExpr(
        *records_df.columns, "before + record_no AS application_id"
    )
