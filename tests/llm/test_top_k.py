"""Test k-d tree top-k search against brute-force scoring of all pairs."""

import random
from math import inf, nan

import duckdb
import numpy as np
import pytest

from loanscope.expected_sql import load_expected_sql
from loanscope.llm import kd_tree, queries
from loanscope.llm.top_k import TilingConfig, quantize_embeddings, top_k_search
from loanscope.runtime import create_small_df
from tests.comparing import assert_same_table
from tests.llm.corpus import add_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -score


def test_sample_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(load_expected_sql("nearest_vectors")).to_arrow_table()
    assert_same_table(queries.nearest_vectors(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(40, 4, 3), TilingConfig(3, 100, 1)]
)
def test_handles_ties_duplicates_and_ragged_vectors_with_any_tiling(spark, tiling):
    rng = random.Random(3)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))])
        for n in range(-100, 100)
    ]
    vectors_df = add_clashing_columns(
        create_small_df(spark, rows + rows[::3], VECTOR_SCHEMA)
    )
    result_df = top_k_search(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, tiling
    )
    assert sorted(result_df.collect()) == list(brute_force_top_k(rows, rows[::10], 5))


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2])]
    vectors_df = create_small_df(spark, rows, VECTOR_SCHEMA)
    assert sorted(top_k_search(vectors_df, vectors_df, 5).collect()) == list(
        brute_force_top_k(rows, rows, 5)
    )


def test_drops_invalid_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, []), (None, [1.0]), (3, None)]
    rows += [(4, [1.0, x]) for x in (None, nan, inf, -inf)]
    embeddings_df = create_small_df(spark, rows, "vec_id long, embedding array<float>")
    assert quantize_embeddings(embeddings_df, 256).collect() == [
        (1, [128, -1]),
        (2, []),
    ]


def test_bounding_boxes_and_score_thresholds_prune_most_leaves(monkeypatch):
    points = np.random.default_rng(4).integers(-1000, 1000, (4096, 3))
    tree = kd_tree.KdTree(np.arange(4096), points, 16)
    original_inner_products = kd_tree.inner_products
    leaf_scans = []

    def counting_inner_products(left, right):
        leaf_scans.extend([1] * (right.ndim - 1))
        return original_inner_products(left, right)

    monkeypatch.setattr(kd_tree, "inner_products", counting_inner_products)
    tree.search(np.array([-1]), points[:1], np.array([10**9]), 5)
    assert not leaf_scans
    _, scores = tree.search(np.array([-1]), points[:1], np.array([kd_tree.LOWEST]), 5)
    assert (
        list(scores[0]) == sorted(points @ points[0])[:-6:-1] and len(leaf_scans) < 16
    )
