"""Test connected components on path and star graphs, and links missed by the candidate pairs."""

import random
from unittest.mock import Mock

import pytest

from loanscope.llm import linking
from loanscope.llm.components import connected_components
from loanscope.llm.scratch import ScratchDir
from loanscope.runtime import create_small_df
from tests.llm.corpus import brute_force_components


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


def test_components_handle_paths_stars_duplicate_edges_and_self_loops(spark, scratch):
    path = random.Random(1).sample(range(600), 600)
    star = [(5000, leaf) for leaf in range(1000, 1500)]
    edges_df = create_small_df(
        spark, [*zip(path, path[1:]), *star, *star, (-7, -7)], "a long, b long"
    )
    expected = dict.fromkeys(range(1, 600), 0) | dict.fromkeys(
        [*range(1001, 1500), 5000], 1000
    )
    assert sorted(connected_components(edges_df, scratch).collect()) == sorted(
        expected.items()
    )


def test_resolves_large_bucket_without_candidate_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_POSTINGS", 4)
    monkeypatch.setattr(linking, "PROBE_GROWTH", 6)
    rng = random.Random(2)
    sets = {node: set(rng.sample(range(19), rng.randint(4, 14))) for node in range(250)}
    expected = {
        node: component
        for node, component in brute_force_components(sets).items()
        if node != component
    }
    assert len(set(expected.values())) > 5
    contents_df = create_small_df(spark, sets.items(), "node long, content array<long>")
    empty_pairs_df = create_small_df(spark, [], "a long, b long")
    members_df = contents_df.selectExpr("0 AS bucket", "node")
    components_df = linking.find_similar_components(
        empty_pairs_df, members_df, linking.ShingleSets(contents_df), 80, scratch
    )
    assert dict(components_df.collect()) == expected


def test_exhausted_posting_list_is_not_probed_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(linking, "PROBE_GROWTH", 3)
    monkeypatch.setattr(
        linking, "_probing_pairs", probe_spy := Mock(wraps=linking._probing_pairs)
    )
    contents_df = create_small_df(
        spark, [(n, [n]) for n in range(7)], "node long, content array<long>"
    )
    postings_df = contents_df.selectExpr(
        "IF(node < 3, 3, 4) AS shingle",
        "node",
        "1 AS size",
        "1 AS reach",
        "false AS is_hub",
    )
    empty_components_df = create_small_df(spark, [], "node long, component long")
    assert linking._merge_remaining_components(
        postings_df, empty_components_df, linking.ShingleSets(contents_df), 80, scratch
    ).isEmpty()
    assert [call.args[0].count() for call in probe_spy.call_args_list] == [7, 7, 4]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchDir(spark) as scratch:
        file, *_ = scratch.store(spark.range(3)).inputFiles()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(file)


def test_collapses_each_shared_passage_to_one_shingle(spark):
    rows = [
        (1, 1, [1, 2, 3, 4, 5, 6, 7]),
        (2, 1, [1, 2, 3, 6]),
        (3, 3, [1, 2, 3, 4, 5, 8]),
    ]
    sets_df = create_small_df(
        spark, rows, "node long, component long, shingles array<long>"
    )
    rarest_first_df = (
        linking._collapse_shared_shingles(sets_df)
        .orderBy("name")
        .select("shingle", "length")
    )
    assert rarest_first_df.collect() == [(4, 2), (1, 3)]


def test_finds_link_with_very_long_shared_passage(spark, scratch):
    sets = [(1, [*range(10_000)]), (2, [*range(8000)]), (3, [*range(2001, 10_000)])]
    contents_df = create_small_df(spark, sets, "node long, content array<long>")
    empty_pairs_df = create_small_df(spark, [], "a long, b long")
    members_df = contents_df.selectExpr("0 AS bucket", "node")
    components_df = linking.find_similar_components(
        empty_pairs_df, members_df, linking.ShingleSets(contents_df), 80, scratch
    )
    assert components_df.collect() == [(2, 1)]
