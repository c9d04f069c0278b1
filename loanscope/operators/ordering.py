"""Exact running totals and row numbers for groups of any size.

A window function sends each group to a single task, and here one group is often a third of the
table. To avoid that skew, rows are range-partitioned, sorted and split into slices of bounded size.
One window runs within each slice, and a second over the per-slice aggregates supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from loanscope.functions.sql import aliased_exprs, named_columns
from loanscope.runtime import materialize

SLICE_ROWS = 1 << 17

# Each histogram pass returns about 2 ** _RANGE_BITS buckets.
_RANGE_BITS = 14

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def add_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``_position``, increasing in each group's sort order, and a bounded-size ``_slice`` id.

    ``order`` must be unique within a group. Range boundaries are resampled on every execution, so a
    plan that reads the result more than once must materialize it first.
    """
    return (
        rows.repartitionByRange(*keys, *order)
        # Spark sorts much faster on a selective first column, and the keys barely vary per partition.
        .sortWithinPartitions(*order, *keys)
        .selectExpr("*", "monotonically_increasing_id() AS _position")
        .selectExpr("*", f"_position div {SLICE_ROWS} AS _slice")
    )


def within_slice_window(keys: Sequence[str]) -> str:
    """Return the window spec over a group's rows within one slice."""
    return f"PARTITION BY {', '.join(['_slice', *keys])} ORDER BY _position NULLS FIRST"


def across_slices_window(keys: Sequence[str]) -> str:
    """Return the window spec over a group's slices."""
    return (
        f"PARTITION BY {', '.join(keys)} ORDER BY _slice" if keys else "ORDER BY _slice"
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add three columns for each value column ``x``, computed per group in the given order.

    ``running_x`` is the cumulative sum including the current row, ``total_x`` is the group total,
    and ``next_x`` is the next row's value. Spark prunes any that the caller does not use.
    """
    sliced_df = materialize(add_range_slices(rows, keys, order))
    row_window = within_slice_window(keys)
    slice_window = across_slices_window(keys)
    slice_aggs = {}
    header_exprs = {}
    output_exprs = {}
    for col in value_cols:
        slice_aggs[col] = f"sum({col})"
        slice_aggs[f"first_{col}"] = f"min_by({col}, _position)"
        header_exprs[col] = f"sum({col}) OVER ({slice_window} {_PRECEDING_FRAME})"
        header_exprs[f"total_{col}"] = (
            f"sum({col}) OVER ({slice_window} {_UNBOUNDED_FRAME})"
        )
        header_exprs[f"next_{col}"] = f"lead(first_{col}) OVER ({slice_window})"
        output_exprs[f"running_{col}"] = (
            f"sum({col}) OVER ({row_window} {CUMULATIVE_FRAME})"
        )
        output_exprs[f"total_{col}"] = (
            f"first(total_{col}) OVER ({row_window} {CUMULATIVE_FRAME})"
        )
        output_exprs[f"next_{col}"] = (
            f"coalesce(lead({col}) OVER ({row_window}), first(next_{col}) OVER ({row_window} {CUMULATIVE_FRAME}))"
        )
    # Prepend a header row (null position) to each slice to carry the values from the other slices.
    # Unlike a join, the union needs no broadcast and no special handling of null keys.
    headers_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*named_columns(**slice_aggs))
        .selectExpr(*keys, "_slice", *aliased_exprs(header_exprs))
    )
    return (
        sliced_df.unionByName(headers_df, allowMissingColumns=True)
        .selectExpr(*rows.columns, "_position", *aliased_exprs(output_exprs))
        .filter("_position IS NOT NULL")
        .drop("_position")
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and its size as ``group_rows``."""
    totals_df = add_running_totals(
        rows.selectExpr("*", "1L AS one"), keys, order, ["one"]
    )
    return totals_df.selectExpr(
        *rows.columns, "running_one AS row_no", "total_one AS group_rows"
    )


def find_value_at_rank(rows: DataFrame, column: str, rank: int) -> tuple[int, int]:
    """Return the ``rank``-th smallest value of a bigint column, and that row's rank among ties.

    Avoids sorting the data: each pass builds a histogram, and the next narrows to one bucket.
    """
    bound_exprs = {"low": f"min({column})", "high": f"max({column})"}
    low, high = rows.agg(*named_columns(**bound_exprs)).first()
    while low < high:
        shift_bits = max(0, (high - low).bit_length() - _RANGE_BITS)
        histogram_df = (
            rows.filter(rows[column].between(low, high))
            .groupBy(*named_columns(leading=f"shiftright({column}, {shift_bits})"))
            .agg(*named_columns(**bound_exprs, size="count(*)"))
        )
        for _, low, high, size in sorted(histogram_df.collect()):
            if rank <= size:
                break
            rank -= size
    return low, rank
