"""Unpivot to long format, so that one narrow aggregation covers any number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanscope.functions.sql import array, inline, text


def melt_numbers(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``slot`` (the column index) and ``value`` (a double).

    Grouping by index is cheaper than by name; use ``slot_name_expr`` to look up the name afterwards.
    """
    values_expr = array(f"double({column})" for column in columns)
    return rows.selectExpr(*keep, f"posexplode({values_expr}) AS (slot, value)")


def slot_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps ``slot`` to its column name."""
    return f"{array(map(text, columns))}[slot]"


def fill_missing_slots(per_slot_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per slot, with nulls for slots that are missing because the input was empty."""
    slots_df = per_slot_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return slots_df.join(per_slot_df, "slot", "left")


def melt_levels(
    rows: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into rows of ``column_name`` and ``level`` (the value as a string)."""
    structs = (
        {"column_name": text(name), "level": f"string({expression})"}
        for name, expression in columns.items()
    )
    return rows.selectExpr(*keep, inline(structs))
