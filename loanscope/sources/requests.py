"""Parse individual applicant records from JSON payloads or Python dictionaries.

``from_json`` is too lenient for lending decisions: it ignores trailing content after the first
value and accepts a number where a string is expected. It is therefore only used as a fast path for
payloads that a strict regex confirms are flat and correctly typed, which is nearly all of them.
The rest fall back to an Arrow UDF.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.attributes import ATTRIBUTE_TYPES
from loanscope.functions.sql import isolate_codegen, schema_ddl, text
from loanscope.runtime import register_pickle_by_value, create_small_df

register_pickle_by_value(__name__)

_MAX_BIGINT_CHARS = len(str(-(2**63)))

# For each type, the values that Spark parses exactly as the JSON standard specifies.
_FAST_PATH_VALUE_PATTERNS = {
    "int": "-?(?:0|[1-9][0-9]{0,8}+)",
    "bigint": "-?(?:0|[1-9][0-9]{0,17}+)",
    "double": r"-?(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,30}+)?+(?:[eE][+-]?[0-9]{1,2}+)?+",
    "string": r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt])*+"',
}
_MAX_FAST_PATH_LENGTH = 1_000_000

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[\[\]{}]', re.DOTALL)


def _flat_object_pattern() -> str:
    """Build a regex for a flat JSON object whose attributes are all null or fast-path values."""
    ws = r"[ \t\r\n]*+"
    scalars = (
        f"{_FAST_PATH_VALUE_PATTERNS['double']}|{_FAST_PATH_VALUE_PATTERNS['string']}"
    )
    members = {
        f'"{name}"': _FAST_PATH_VALUE_PATTERNS[kind]
        for name, kind in ATTRIBUTE_TYPES.items()
    }
    members[rf'"(?!(?:{"|".join(ATTRIBUTE_TYPES)})")\w{{1,99}}+"'] = (
        f"{scalars}|true|false"
    )
    member = "|".join(
        f"{key}{ws}:{ws}(?:{value}|null)" for key, value in members.items()
    )
    return rf'\A{ws}\{{{ws}(?:(?:{member}){ws}(?:,{ws}(?=")|(?=\}})))*+\}}{ws}\z'


IS_PLAIN = (
    f"octet_length(payload) <= {_MAX_FAST_PATH_LENGTH} AND is_valid_utf8(payload) "
    f"AND payload RLIKE {text(_flat_object_pattern())}"
)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")


def _parse_json_int(digits: str) -> int | float:
    """Parse a JSON integer, as a float if too long for a bigint, since ``int`` may reject it."""
    return int(digits) if len(digits) <= _MAX_BIGINT_CHARS else float(digits)


def _strip_nested_values(payload: str, decoder: json.JSONDecoder) -> str:
    """Validate nested values iteratively, innermost first, and replace each with ``[]``."""
    stack: list[list[str]] = [[]]
    offset = 0
    for token in _STRING_OR_BRACKET.finditer(payload):
        if token[0] in ("[", "{"):
            stack[-1].append(payload[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 2:
            decoder.decode("".join(stack.pop()) + payload[offset : token.end()])
            stack[-1].append("[]")
            offset = token.end()
    if len(stack) > 2:
        raise ValueError("a bracket is not closed")
    return "".join(part for level in stack for part in level) + payload[offset:]


def _decode_object(payload: bytes, decoder: json.JSONDecoder) -> dict[str, Any] | None:
    try:
        try:
            value = decoder.decode(payload.decode())
        except RecursionError:
            value = decoder.decode(_strip_nested_values(payload.decode(), decoder))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _to_typed_array(values: Iterable[Any], kind: str) -> pa.Array:
    """Convert JSON values to an Arrow array of type ``kind``, with nulls for type mismatches."""
    if kind == "string":
        strings = [
            v.encode(errors="replace") if type(v) is str else None for v in values
        ]
        return pa.array(strings, pa.string())
    if kind == "double":
        return pa.array(
            [float(v) if type(v) in (int, float) else None for v in values], "double"
        )
    int_type = pa.int32() if kind == "int" else pa.int64()
    limit = 2 ** (int_type.bit_width - 1)
    integers = [v if type(v) is int and -limit <= v < limit else None for v in values]
    return pa.array(integers, int_type)


def _decode_payloads(payloads: pa.Array) -> pa.Array:
    """Decode each payload into its attributes and ``is_malformed``. Nulls pass through unparsed."""
    decoder = json.JSONDecoder(
        parse_constant=_reject_json_constant, parse_int=_parse_json_int
    )
    decoded = [
        _decode_object(payload, decoder) for payload in payloads.drop_null().to_pylist()
    ]
    records = [record or {} for record in decoded]
    attributes = [
        _to_typed_array((record.get(name) for record in records), kind)
        for name, kind in ATTRIBUTE_TYPES.items()
    ]
    is_malformed = pa.array([record is None for record in decoded], pa.bool_())
    structs = pa.StructArray.from_arrays(
        [*attributes, is_malformed], [*ATTRIBUTE_TYPES, "is_malformed"]
    )
    indices = pc.cumulative_sum(
        pc.if_else(payloads.is_valid(), 1, None), -1, skip_nulls=True
    )
    return structs.take(indices)


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse ``payload`` into the twelve attribute columns, and add ``is_malformed``.

    A payload is malformed unless it is exactly one standard JSON object. An attribute is null if it
    is missing or has the wrong type, such as a quoted number or a decimal in an integer field.
    """
    decode_udf = F.arrow_udf(
        _decode_payloads, schema_ddl({**ATTRIBUTE_TYPES, "is_malformed": "boolean"})
    )
    fast_path_expr = (
        f"IF({IS_PLAIN}, from_json(payload, {text(schema_ddl(ATTRIBUTE_TYPES))}), NULL)"
    )
    return (
        requests_df.selectExpr("*", f"{isolate_codegen(fast_path_expr)} AS plain")
        .withColumn(
            "other", decode_udf(F.expr("IF(plain IS NULL, binary(payload), NULL)"))
        )
        .selectExpr(
            *requests_df.columns,
            *(
                f"coalesce(plain.{name}, other.{name}) AS {name}"
                for name in ATTRIBUTE_TYPES
            ),
            "coalesce(other.is_malformed, plain IS NULL) AS is_malformed",
        )
    )


def applicants_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from applicant dictionaries, numbering ``submission_id`` from 1."""
    rows = [
        (submission_id, *(record.get(name) for name in ATTRIBUTE_TYPES))
        for submission_id, record in enumerate(records, start=1)
    ]
    return create_small_df(
        spark, rows, schema_ddl({"submission_id": "bigint", **ATTRIBUTE_TYPES})
    )
