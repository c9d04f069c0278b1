"""Test each corpus pipeline stage end to end on sample, edge-case and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from loanscope.llm import queries
from loanscope.sources.workspace import Workspace
from tests.comparing import assert_same_rows
from tests.llm import test_line_dedup, test_near_dedup
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    get_preserved_columns,
)
from tests.llm.test_packing import expected_pieces, sequence_lengths


def read_stage_tables(spark, data_dir, out_dir):
    corpus_pipeline.run(spark, data_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    return [
        workspace.read_table(f"corpus/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    sample_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    rewrapped_df = make_documents_df(
        spark, [(1000, f"{first}\n{second}"), (1001, f"{first} {second}")]
    )
    docs_df = sample_df.unionByName(rewrapped_df, allowMissingColumns=True)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    *tables, pieces_df = read_stage_tables(spark, tmp_path, tmp_path)
    assert all(table.dtypes == docs_df.dtypes for table in tables)
    filtered, line_deduped, near_deduped, mixed = (
        table.select("doc_id", "text").collect() for table in tables
    )

    passed_df = (
        queries.quality_verdicts(spark, tmp_path).filter("kept").join(docs_df, "doc_id")
    )
    assert_same_rows(filtered, passed_df.select("doc_id", "text").collect())
    expected_line_deduped = test_line_dedup.brute_force_line_dedup(filtered)
    assert_same_rows(
        line_deduped,
        [(doc_id, text) for doc_id, text, _ in expected_line_deduped if text.strip()],
    )
    assert tables[1].filter("NOT n_chars <=> length(text)").isEmpty()
    canonical_ids = {
        canonical_id
        for _, _, canonical_id, _ in test_near_dedup.brute_force_near_dedup(
            line_deduped, 5
        )
    }
    assert_same_rows(
        near_deduped, [row for row in line_deduped if row.doc_id in canonical_ids]
    )
    assert docs_df.count() > len(filtered) > len(line_deduped) > len(near_deduped)
    assert set(mixed) <= set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert_same_rows(
        [row[:5] for row in pieces_df.collect()], expected_pieces(mixed, 4096)
    )
    assert max(sequence_lengths(pieces_df.collect())) <= 4096


def test_handles_edge_case_rows_and_preserves_clashing_columns(
    spark, mixed_dir, tmp_path
):
    *tables, pieces_df = read_stage_tables(spark, mixed_dir, tmp_path)
    assert all(get_preserved_columns(table) == set(CLASHING_NAMES) for table in tables)
    assert pieces_df.filter("piece = 0").count() == tables[-1].count()


@pytest.fixture(scope="module")
def no_rows_dir(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for table in ("documents", "embeddings", "labels"):
        empty_df = spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0)
        empty_df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.line_dedup,
        queries.near_duplicates,
        queries.nearest_vectors,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.shard_assignment,
        queries.source_mix,
        queries.token_counts,
        queries.toxicity_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
