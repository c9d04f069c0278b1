"""Exact top-k maximum inner product search, using one KD-tree per vector shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanscope.functions.sql import double, is_finite, named_columns
from loanscope.llm.frames import num_partitions_for
from loanscope.llm.kd_tree import LOWEST, KdTree
from loanscope.llm.scratch import checkpoint_result


@dataclass(frozen=True)
class TilingConfig:
    """Tile sizes. Each tile pairs about ``shard_rows`` vectors with about ``block_rows`` queries."""

    shard_rows: int = 16_384
    block_rows: int = 4_096
    leaf_size: int = 256


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each ``embedding`` value to ``floor(scale * x)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    all_finite = f"forall(embedding, x -> {is_finite('double(x)')})"
    return embeddings.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({double(scale)} * double(x))) AS vector",
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padded to the longest vector in any column."""
    column_lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(lengths.max(initial=1) for lengths in column_lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, lengths in zip(matrices, columns, column_lengths, strict=True):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


def _search_tiles(
    vectors: DataFrame, queries: DataFrame, tile_keys: list[str], k: int, leaf_size: int
) -> DataFrame:
    """Return the top ``k`` vectors for each query within each tile."""

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = vec_ids = scores = np.empty(0, np.int64)
        if len(shard) and len(block):
            points, query_vectors = _to_padded_matrices(
                shard["vector"], block["wanted"]
            )
            tree = KdTree(shard["vec_id"].to_numpy(), points, leaf_size)
            query_ids = block["query_id"].to_numpy()
            vec_ids, scores = tree.search(
                query_ids, query_vectors, block["floor"].to_numpy(), k
            )
        hits = {
            "query_id": np.repeat(query_ids, k),
            "vec_id": vec_ids.ravel(),
            "score": scores.ravel(),
        }
        return pa.table(hits).filter(pa.array(hits["score"] > LOWEST))

    tiles = vectors.groupBy(*tile_keys).cogroup(queries.groupBy(*tile_keys))
    return tiles.applyInArrow(search, "query_id long, vec_id long, score long")


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have the output schema of ``quantize_embeddings``. Each query first searches its
    home shard. Its ``k``-th score there is the lower bound used to prune KD-tree nodes in all the
    other shards.

    A query never matches its own id, and ties go to the smaller id. Both inputs are deduplicated.
    Distinct vectors with the same id are separate candidates, while distinct queries with the same
    id share one ranking. Shorter vectors are zero-padded. The result does not depend on ``tiling``.
    """
    vectors = checkpoint_result(vectors.select("vec_id", "vector").distinct())
    queries = checkpoint_result(
        queries.selectExpr("vec_id AS query_id", "vector AS wanted").distinct()
    )
    num_shards = num_partitions_for(vectors.count(), tiling.shard_rows)
    num_blocks = num_partitions_for(queries.count(), tiling.block_rows)
    sharded_vectors = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id, vector), {num_shards})) AS shard"
    )
    sharded_queries = queries.selectExpr(
        "*", f"int(pmod(xxhash64(query_id, wanted), {num_shards})) AS home"
    )

    def search(routed_queries: DataFrame, num_blocks: int) -> DataFrame:
        return _search_tiles(
            sharded_vectors.selectExpr(
                "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
            ),
            routed_queries.selectExpr(
                "*", f"pmod(hash(query_id, wanted), {num_blocks}) AS block"
            ),
            ["shard", "block"],
            k,
            tiling.leaf_size,
        )

    home_shard_queries = sharded_queries.selectExpr(
        "*", "home AS shard", f"{LOWEST}L AS floor"
    )
    home_hits = checkpoint_result(
        search(home_shard_queries, num_partitions_for(num_blocks, num_shards))
    )
    lower_bounds = home_hits.groupBy("query_id").agg(
        *named_columns(kth=f"IF(count(*) < {k}, NULL, min(score))")
    )
    other_shard_queries = (
        sharded_queries.join(lower_bounds.hint("shuffle_hash"), "query_id", "left")
        .selectExpr("*", f"coalesce(kth, {LOWEST}L) AS floor")
        .selectExpr("*", f"explode(sequence(0, {num_shards - 1})) AS shard")
        .filter("shard != home")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    hits = home_hits.unionByName(search(other_shard_queries, num_blocks))
    return hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )
