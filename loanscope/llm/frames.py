"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.sql import isolate_codegen, named_columns

# Composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last.
DOCUMENT_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)"

MAX_BROADCAST_ROWS = 1_000_000


def pack_row(rows: DataFrame, **extra_columns: str | Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``extra_columns``."""
    columns = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in extra_columns.items()
    ]
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_row(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``pack_row`` and append ``result_columns``, replacing same-named packed columns."""
    replaced = {name.lower() for name in result_columns}
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def with_chained_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that may reference earlier ones, evaluating each once per row.

    Spark would otherwise inline an expression into the lambdas and filters that reference it.
    """
    for name, expression in expressions.items():
        rows = rows.selectExpr("*", f"{isolate_codegen(expression)} AS {name}")
    return rows


def aggregate_by_key(rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Return one row of aggregates per key, intended to be joined back to ``rows``.

    The key is also emitted as an aggregate, which forces the join to reshuffle this side. Adaptive
    query execution needs that shuffle to split a skewed key on the other side across tasks.
    """
    grouped = rows.groupBy(F.col(key).alias("_key"))
    return grouped.agg(F.max(key).alias(key), *named_columns(**aggregates)).drop("_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a materialised table with a few fixed-width columns as the build side of a hash join.

    Counts the rows, and uses a broadcast join up to ``MAX_BROADCAST_ROWS`` and a shuffle hash join
    above that.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash")


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class, so executors need not install the package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
