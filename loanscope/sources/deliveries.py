"""Strict parsing of delivered CSV lines of labelled loans.

Spark's CSV reader is lenient: it accepts stray quotes, padded numbers and ``Inf``. Silently
coercing such values would corrupt loan data, so each line must match a regex built from the
declared schema before its fields are cast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanscope.functions.attributes import LABELLED_LOAN_TYPES
from loanscope.functions.sql import (
    aliased_exprs,
    all_of,
    isolate_codegen,
    is_finite,
    text,
)

# Possessive quantifiers keep matching in linear time and constant stack depth for any input length.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}

LINE_METADATA_COLUMNS = ("line_id", "file_name", "delivered_at", "line_no")


def field_pattern(kind: str) -> str:
    if kind == "string":
        return f"(?:{ANY_FIELD_PATTERN})"
    return f'(?:{_NUMERIC_PATTERNS[kind]}|"(?:{_NUMERIC_PATTERNS[kind]})?")?'


def unquote_field(field: str, kind: str) -> str:
    if kind != "string":
        return f"""btrim({field}, '"')"""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def split_fields(record: str) -> str:
    """Build SQL that splits a correctly quoted CSV record into fields, preserving their quotes."""
    quote_aware_split = (
        f"""regexp_extract_all({record} || ',', {text(f"({ANY_FIELD_PATTERN}),")})"""
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def cast_fields(
    rows: DataFrame,
    fields_expr: str,
    column_types: Mapping[str, str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Cast an array of regex-validated fields to typed columns, and add ``is_malformed``.

    A row is malformed if the array is null, a number overflows its type, or a ``required`` column
    is empty. The typed columns of a malformed row are null.
    """
    text_exprs = {
        f"{name}_text": unquote_field(f"fields[{index}]", kind)
        for index, (name, kind) in enumerate(column_types.items())
    }
    cast_exprs = {
        f"{name}_value": f"try_cast(IF({name}_text = '', NULL, {name}_text) AS {kind})"
        for name, kind in column_types.items()
    }
    integer_columns = [
        name for name, kind in column_types.items() if kind in ("int", "bigint")
    ]
    double_columns = [
        f"{name}_value" for name, kind in column_types.items() if kind == "double"
    ]
    is_well_formed = all_of(
        [
            "fields IS NOT NULL",
            *(f"{name}_value IS NOT NULL" for name in required),
            *(
                f"{name}_text = '' OR {name}_value IS NOT NULL"
                for name in integer_columns
            ),
            *(f"{column} IS NULL OR {is_finite(column)}" for column in double_columns),
        ]
    )
    return (
        rows.selectExpr("*", f"{isolate_codegen(fields_expr)} AS fields")
        .selectExpr("*", *aliased_exprs(text_exprs))
        .selectExpr("*", *aliased_exprs(cast_exprs))
        .selectExpr(
            "*", f"{isolate_codegen(f'NOT ({is_well_formed})')} AS is_malformed"
        )
        .selectExpr(
            *rows.columns,
            *(
                f"IF(is_malformed, NULL, {name}_value) AS {name}"
                for name in column_types
            ),
            "is_malformed",
        )
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line as a labelled loan. ``is_record`` is false for header and empty lines.

    The result has the ``LINE_METADATA_COLUMNS`` and the loan columns. Where ``is_malformed`` is
    true, the loan columns are null and the raw ``line_text`` is retained.
    """
    record_pattern = (
        r"\A" + ",".join(map(field_pattern, LABELLED_LOAN_TYPES.values())) + r"\z"
    )
    fields_expr = (
        f"IF(line_text RLIKE {text(record_pattern)}, {split_fields('line_text')}, NULL)"
    )
    return cast_fields(
        lines_df, fields_expr, LABELLED_LOAN_TYPES, required=["application_id"]
    ).selectExpr(
        *LINE_METADATA_COLUMNS,
        *LABELLED_LOAN_TYPES,
        "IF(is_malformed, line_text, NULL) AS line_text",
        "line_no != 1 AND line_text != '' AS is_record",
        "is_malformed",
    )


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Parse delivered lines, dropping header and empty lines but keeping malformed records."""
    return parse_lines(lines_df).filter("is_record").drop("is_record")
