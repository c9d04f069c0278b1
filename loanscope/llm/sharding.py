"""Deterministically shuffle rows into shards, with a computable position for every row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.frames import pack_row, unpack_row
from loanscope.llm.hashing import mix64, generate_hash_keys
from loanscope.operators.ordering import add_row_numbers

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)`` that needs no lookup table.

    The Feistel network permutes integers of an even bit width, a domain less than four times
    ``size``. Out-of-range outputs are permuted again until they are in range (cycle walking).
    """

    size: int
    seed: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map row indices to shuffled positions."""
        return self._walk(indices, generate_hash_keys(self.seed, _ROUNDS))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row indices."""
        return self._walk(positions, generate_hash_keys(self.seed, _ROUNDS)[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return (right << half_bits) | left


def assign_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 42,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns.

    Slots are contiguous, and shard sizes differ by at most one row. Rows are numbered by the first
    ``identity`` column, nulls first, and then by a hash of all ``identity`` columns, so the result
    is independent of input partitioning. The row at shuffled position ``p`` goes to slot
    ``p // shards`` of shard ``p % shards``. Rows with the same identity get distinct positions in
    arbitrary order. All columns are shuffled, so select only the required ones first.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("long")
    def permute_indices(indices: pa.Array, row_counts: pa.Array) -> pa.Array:
        return pa.array(
            FeistelPermutation(row_counts[0].as_py(), seed).forward(indices.to_numpy())
        )

    # Use the input partition id as the last sort key so heavily duplicated rows can span ranges.
    keyed_df = pack_row(
        rows,
        lead=F.col(identity[0]),
        digest=F.xxhash64(*identity),
        origin=F.spark_partition_id(),
    )
    assigned_df = (
        add_row_numbers(keyed_df, [], ["lead", "digest", "origin"])
        .withColumn("position", permute_indices(F.col("row_no") - 1, "group_rows"))
        .selectExpr(
            "row",
            f"int(position % {shards}) AS shard",
            f"position div {shards} AS slot",
        )
    )
    return unpack_row(assigned_df, "shard", "slot")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new ``shard=N`` partition per shard. Reading its files by name gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
