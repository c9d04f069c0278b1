"""Test source targets against reference water-filling, and sampled sizes against the targets."""

from collections import Counter

import pytest

from loanscope.llm import queries
from loanscope.llm.mixing import MixConfig, mix_sources, plan_mix, weights_by_name
from loanscope.operators import lookups
from tests.comparing import assert_same_rows, to_pandas
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_documents_df,
    get_preserved_columns,
    split_words,
)


def expected_source_targets(sizes, weights, budget):
    targets, uncapped = {}, list(sizes)
    while True:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            s: 2 * sizes[s] for s in uncapped if weights[s] * level > 2 * sizes[s]
        }
        if not capped:
            return targets | {source: weights[source] * level for source in uncapped}
        targets |= capped
        uncapped = [source for source in uncapped if source not in capped]


def make_sources_df(spark, **doc_counts):
    names = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "ten words " * 5, None if name == "null" else name)
        for n, name in enumerate(names)
    ]
    return make_documents_df(spark, rows, ", source string")


def test_sample_meets_source_targets(spark, medium_dir):
    plan = to_pandas(queries.source_mix(spark, medium_dir))
    sizes = plan.groupby("source")["size"].sum().to_dict()
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = expected_source_targets(sizes, weights, 1.5 * sum(sizes.values()))
    for source, docs in plan.groupby("source"):
        assert set(docs.source_size) == {sizes[source]}
        assert list(set(docs.target)) == [pytest.approx(targets[source])]
        assert abs(docs.taken.sum() - targets[source]) <= docs["size"].max() / 2
        assert docs.repeats.max() <= min(2, docs.repeats.min() + 1)


def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, monkeypatch, tiny_slices
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    plan_df = plan_mix(
        make_sources_df(spark, Z=5, a=40, é=20, null=35), queries.MIX_CONFIG
    )
    assert_same_rows(
        plan_df.groupBy("source", "target").sum("taken").collect(),
        [("Z", 100.0, 100), ("a", 300.0, 300), ("é", 400.0, 400), (None, 700.0, 700)],
    )


def test_handles_unreachable_budget_and_unweighted_source(spark):
    plan_df = plan_mix(
        make_sources_df(spark, a=4, b=6),
        MixConfig(weights_by_name({"a": 1}), 5, max_epochs=2.5),
    )
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == {"a": 100, "b": 0}


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_sources_df(spark, a=60)
    weight_fn = weights_by_name({"a": 1})
    baseline, repartitioned, reseeded = (
        sorted(mix_sources(df, MixConfig(weight_fn, scale=0.5, seed=seed)).collect())
        for df, seed in [(docs_df, 1), (docs_df.repartition(7), 1), (docs_df, 2)]
    )
    assert len(baseline) == 30 and baseline == repartitioned != reseeded


def test_edge_case_rows(spark, mixed_dir, mixed_rows):
    docs_df = spark.read.parquet(f"{mixed_dir}/documents.parquet")
    plan = plan_mix(docs_df, queries.MIX_CONFIG).collect()
    assert_same_rows([(row.doc_id, row.text) for row in plan], mixed_rows)
    assert all(
        row.size == len(split_words(row.text)) and row.taken <= 2 * row.size
        for row in plan
    )
    mix_df = mix_sources(docs_df, queries.MIX_CONFIG)
    expected = Counter(
        (row.doc_id, row.text) for row in plan for _ in range(row.repeats)
    )
    assert Counter((row.doc_id, row.text) for row in mix_df.collect()) == expected
    assert mix_df.columns == docs_df.columns and get_preserved_columns(mix_df) == set(
        CLASHING_NAMES
    )
