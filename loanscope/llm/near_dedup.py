"""Near-duplicate document detection using an LSH forest (Bawa, Condie and Ganesan, 2005)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import inline, named_columns
from loanscope.llm.components import with_component
from loanscope.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    pack_row,
    aggregate_by_key,
    unpack_row,
)
from loanscope.llm.linking import ShingleSets, find_similar_components
from loanscope.llm.minhash import PATH_LABELS, LshForest
from loanscope.llm.scratch import ScratchDir, checkpoint_result
from loanscope.operators.ordering import add_range_slices, within_slice_window

# Number of nearest neighbours verified first per document. Affects performance, not results.
NEIGHBOURS = 3


def _compute_sketches(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Compute each row's shingle count, LSH regions and paths, and shingle set digest (``node``)."""

    @F.arrow_udf("node binary, n_shingles long, regions array<long>, paths array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        digests, sizes, signatures = [], [], []
        for shingles in forest.shingle_sets(texts):
            digests.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            signatures.append(forest.signature(shingles))
        regions, paths = forest.places(np.stack(signatures))
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), sizes, list(regions), list(paths)],
            ["node", "n_shingles", "regions", "paths"],
        )

    sketches = docs.select(
        F.expr(DOCUMENT_KEY).alias("document"), sketch_texts("text").alias("sketch")
    )
    return sketches.select("document", "sketch.*")


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, forest: LshForest
) -> DataFrame:
    """Compute the full shingle set of each candidate ``node`` from its representative ``document``."""

    @F.arrow_udf("array<long>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = [hashes.view(np.int64) for hashes in forest.shingle_sets(texts)]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
    candidate_docs = keyed_docs.join(broadcast_if_small(candidates), "document")
    return candidate_docs.dropDuplicates(["node"]).select(
        "node", shingle_texts("text").alias("content")
    )


def _find_shared_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return each set's ``path`` in every region (``bucket``) that has more than one member."""
    entries = distinct_sketches.selectExpr(
        "node", "inline(arrays_zip(regions, paths)) AS (bucket, path)"
    )
    shared_buckets = aggregate_by_key(entries, "bucket", size="count(*)").filter(
        "size > 1"
    )
    return entries.join(shared_buckets, "bucket", "left_semi")


def _nearest_neighbour_pairs(members: DataFrame) -> DataFrame:
    """Pair each set with the neighbours that share its longest path prefix in any tree.

    In sorted order, the longest common prefix is with an adjacent entry. Searching all trees
    bottom-up until enough neighbours are found adapts the depth to each region: the search stops
    near the leaves in dense regions and reaches the root only in sparse ones.
    """
    # Break ties differently in each tree, so that equal paths form a mesh rather than a chain.
    with_tiebreaker = members.selectExpr("*", "xxhash64(bucket, node) AS tie")
    slice_window = within_slice_window([])
    prefix_depth = " + ".join(
        f"int((path ^ before.path) < {256**level}L)" for level in range(PATH_LABELS)
    )
    rank_window = (
        "PARTITION BY a ORDER BY max(depth) DESC, count(*) DESC, xxhash64(a, b)"
    )
    return (
        add_range_slices(with_tiebreaker, [], ["bucket", "path", "tie"])
        .selectExpr(
            "*", f"lag(struct(bucket, path, node)) OVER ({slice_window}) AS before"
        )
        .filter("bucket = before.bucket")
        .selectExpr(
            f"{prefix_depth} AS depth",
            inline(
                [{"a": "node", "b": "before.node"}, {"a": "before.node", "b": "node"}]
            ),
        )
        .groupBy("a", "b")
        .agg(*named_columns(rank=f"row_number() OVER ({rank_window})"))
        .filter(f"rank <= {NEIGHBOURS}")
    )


def _assign_group_leaders(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and ``leader``, its group's smallest key."""
    with ScratchDir(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(docs, forest))
        non_empty = sketches.filter("node IS NOT NULL")
        distinct_sketches = scratch.store(non_empty.dropDuplicates(["node"]))
        members = scratch.store(_find_shared_buckets(distinct_sketches))
        candidates = distinct_sketches.join(
            members.select("node").distinct(), "node"
        ).select("node", "document")
        shingle_sets = ShingleSets(
            scratch.store(_build_shingle_sets(docs, scratch.store(candidates), forest))
        )
        components = find_similar_components(
            _nearest_neighbour_pairs(members),
            members.drop("path"),
            shingle_sets,
            forest.percent,
            scratch,
        )
        labelled = with_component(
            non_empty.select("document", "n_shingles", "node"), components
        )
        with_leaders = labelled.join(
            aggregate_by_key(labelled, "component", leader="min(document)"), "component"
        )
        empty_docs = sketches.filter("node IS NULL").withColumn(
            "leader", F.col("document")
        )
        output_cols = ["document", "n_shingles", "leader"]
        return checkpoint_result(
            with_leaders.select(output_cols).union(empty_docs.select(output_cols))
        )


def find_near_duplicate_groups(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Every match is verified on the full shingle sets. Null texts and texts
    with no words match nothing. Null ids sort last. Duplicate input rows all get the same result.
    """
    return _assign_group_leaders(docs, forest).selectExpr(
        "document.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "document.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep exactly one unmodified row per group, even if the group's smallest id is duplicated."""
    leaders = (
        _assign_group_leaders(docs, forest)
        .filter("document = leader")
        .select("document")
        .distinct()
    )
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    deduplicated = pack_row(docs, document=DOCUMENT_KEY).groupBy("document")
    deduplicated = deduplicated.agg(F.min_by("row", tiebreaker).alias("row"))
    return unpack_row(
        deduplicated.join(leaders.hint("shuffle_hash"), "document", "left_semi")
    )
