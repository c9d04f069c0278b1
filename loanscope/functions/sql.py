"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Return a full-precision double literal. Spark would parse a bare ``0.1`` as a decimal."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return a string literal, escaping ``$`` so that Spark does not substitute ``${env:NAME}``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name. For names that come from the data, use ``named_columns`` instead."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def array(items: Iterable[str]) -> str:
    """Return an array expression with the given elements."""
    return f"array({', '.join(items)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``."""
    return " AND ".join(f"({condition})" for condition in conditions)


def flag(condition: str) -> str:
    """Return an expression that is 1 when the condition is true, and 0 when it is false or null."""
    return f"IF({condition}, 1, 0)"


def is_finite(number: str) -> str:
    """Return a predicate that is false for NaN and infinities. Spark orders NaN above infinity."""
    return f"abs({number}) < {double(math.inf)}"


def finite_or_null(number: str) -> str:
    """Return an expression that casts to double and replaces NaN and infinities with null."""
    return f"IF({is_finite(f'double({number})')}, double({number}), NULL)"


def sigmoid(log_odds: str) -> str:
    """Return an expression converting log-odds to a probability. Extremes give exactly 0 or 1."""
    return f"1D / (1D + exp(-({log_odds})))"


def aliased_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Return an ``expression AS name`` select-list entry for each expression."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def named_columns(**expressions: str) -> list[Column]:
    """Return columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [F.expr(expression).alias(name) for name, expression in expressions.items()]


def inline(records: Iterable[Mapping[str, str]]) -> str:
    """Return a generator that explodes each row into one row per record of named expressions."""
    structs = (f"struct({', '.join(aliased_exprs(record))})" for record in records)
    return f"inline({array(structs)})"


def isolate_codegen(expression: str) -> str:
    """Wrap an expression in a single-row generator, which Spark compiles into a separate method.

    This stops a long expression from being inlined into downstream filters or pushing the stage's
    generated code past the JVM's JIT size limit. Use at most one per ``select``.
    """
    return f"explode(array({expression}))"


def schema_ddl(column_types: Mapping[str, str]) -> str:
    """Return a DDL schema string for a mapping of column names to types."""
    return ", ".join(
        f"{identifier(name)} {dtype}" for name, dtype in column_types.items()
    )
