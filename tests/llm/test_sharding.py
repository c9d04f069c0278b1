"""Test that the permutation is bijective and that shards are balanced, contiguous and reproducible."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscope.llm import queries
from loanscope.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import CLASHING_NAMES, make_documents_df, get_preserved_columns


@settings(deadline=None)
@given(size=st.integers(1, 5000), seed=st.integers())
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.backward(positions), indices)


def test_permutation_is_uncorrelated_and_needs_no_lookup_table():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(10**15, seed).forward(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, 1).forward(np.array([5]))


def test_edge_case_rows_are_sharded_round_robin(
    spark, mixed_dir, mixed_rows, tiny_slices
):
    rows = queries.shard_assignment(spark, mixed_dir).collect()
    assert sorted(16 * row.slot + row.shard for row in rows) == list(
        range(len(mixed_rows))
    )
    assert {(row.law, row.grown_shard, row.shard < 16) for row in rows} == {
        ("rows", None, True)
    }
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in mixed_rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows([row[:3] for row in rows], expected)


def test_written_row_order_matches_inverse_permutation(spark, tmp_path):
    docs_df = make_documents_df(spark, [(n, "same") for n in range(100)])
    write_shards(
        assign_shards(docs_df.repartition(5), shards=3, seed=9), f"{tmp_path}/shards"
    )
    for shard in range(3):
        shard_table = pq.read_table(
            sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        )
        expected = FeistelPermutation(100, 9).backward(np.arange(shard, 100, 3))
        assert shard_table["doc_id"].to_pylist() == list(expected)


def test_preserves_other_columns(odd_docs):
    assert get_preserved_columns(assign_shards(odd_docs, 4)) == set(CLASHING_NAMES) - {
        "shard",
        "slot",
    }
