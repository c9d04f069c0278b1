"""Joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import named_columns
from loanscope.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Aggregate expression that estimates the total size of the rows in bytes.
SIZE_IN_BYTES_EXPR = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"

# Number of salt buckets that each key's rows are spread across in a shuffle join.
_SALT_BUCKETS = 4096

BLOCK_ROWS = 2048


def join_lookup_table(
    rows: DataFrame, table: DataFrame, key: str, row_id: str, size: int
) -> DataFrame:
    """Left-join ``table``, which has one row per ``key`` and a ``size`` from ``SIZE_IN_BYTES_EXPR``.

    A small table is broadcast. Otherwise the rows are salted by ``row_id``, and each lookup row is
    replicated only to the salt buckets in which its key occurs.
    """
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")
    salted_rows = rows.selectExpr(
        "*", f"pmod(xxhash64({row_id}), {_SALT_BUCKETS}) AS _salt"
    )
    salted_lookup = (
        salted_rows.select(key, "_salt").distinct().join(table.hint("merge"), key)
    )
    return salted_rows.join(salted_lookup.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def join_model_stats(scores: DataFrame, model_stats: DataFrame) -> DataFrame:
    """Join each score to its model's row in ``model_stats``, which is materialized once."""
    materialized_stats = materialize(model_stats)
    size = materialized_stats.selectExpr(SIZE_IN_BYTES_EXPR).first()[0]
    return join_lookup_table(
        scores, materialized_stats, "model_name", "application_id", size
    )


def blocked_inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join on ``key``, splitting each key into blocks of about ``BLOCK_ROWS`` rows per side.

    Adaptive query execution detects skew by bytes, so it misses a key that is small in bytes but
    produces very many pairs. Here each key's rows are counted and hashed into blocks, and each row
    is replicated once per block on the other side. Only hot keys need more than one copy.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    block_counts = materialize(
        tagged_keys.groupBy(key)
        .agg(
            *named_columns(
                _lefts=f"ceil(count_if(is_left) / {BLOCK_ROWS})",
                _rights=f"ceil(count_if(NOT is_left) / {BLOCK_ROWS})",
            )
        )
        .filter("_lefts > 0 AND _rights > 0")
    )
    join_keys = [key, "_left", "_right"]
    # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_blocks(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        return (
            rows.join(block_counts, key)
            .selectExpr(
                *rows.columns,
                f"pmod(xxhash64({', '.join(rows.columns)}), {this_side}s) AS {this_side}",
                f"explode(sequence(0, {other_side}s - 1)) AS {other_side}",
            )
            .repartition(num_partitions, *join_keys)
        )

    joined = assign_blocks(left, "_left", "_right").join(
        assign_blocks(right, "_right", "_left").hint("merge"), join_keys
    )
    return joined.drop("_left", "_right")
