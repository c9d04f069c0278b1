"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from loanscope.llm import queries
from loanscope.llm.line_dedup import (
    LineDedupConfig,
    _compute_bin_minima,
    _cluster_line_occurrences,
    _build_line_shingle_sets,
    _explode_lines,
    _find_shared_buckets,
    compute_lsh_buckets,
    dedup_lines,
    drop_duplicate_lines,
)
from loanscope.llm.linking import _verify_pairs
from loanscope.llm.scratch import ScratchDir
from loanscope.runtime import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    brute_force_components,
    generate_text,
    get_preserved_columns,
    split_words,
)


def brute_force_line_dedup(rows):
    lines = {
        (doc_id, n): line
        for doc_id, text in rows
        for n, line in enumerate(text.split("\n"))
    }
    first_occurrence = brute_force_components(
        {
            line_key: {line.lower()[i : i + 9] for i in range(max(1, len(line) - 8))}
            for line_key, line in lines.items()
            if split_words(line)
        }
    )
    for doc_id, text in rows:
        doc_lines = text.split("\n")
        kept_lines = [
            line
            for n, line in enumerate(doc_lines)
            if first_occurrence.get((doc_id, n), (doc_id, n)) == (doc_id, n)
        ]
        yield doc_id, "\n".join(kept_lines), len(doc_lines) - len(kept_lines)


def test_sample_matches_brute_force(spark, small_dir, sample_rows):
    assert_same_rows(
        queries.line_dedup(spark, small_dir).collect(),
        brute_force_line_dedup(sample_rows),
    )


def test_variants_edit_chains_and_shared_prefixes_match_brute_force(spark):
    edit_chain = [generate_text(1, 40)]
    for n in range(30):
        edit_chain.append(replace_words(edit_chain[-1], n, 1))
    variants = [replace_words(generate_text(2, 70), n, 1 + n % 4) for n in range(120)]
    shared_prefix_lines = [
        f"{generate_text(3, 50)} {generate_text(100 + n, 1 + n % 25)}"
        for n in range(100)
    ]
    lines = edit_chain[::-1] + variants + shared_prefix_lines
    rows = [(n, "\n".join(lines[n::90])) for n in range(90)]
    expected = list(brute_force_line_dedup(rows))
    assert 60 < sum(removed for *_, removed in expected) < len(lines) - 60
    assert_same_rows(dedup_lines(make_documents_df(spark, rows)).collect(), expected)


def test_threshold_is_inclusive_and_uses_character_shingles(spark):
    emoji_line, cjk_line = (
        "".join(chr(start + n) for n in range(108)) for start in (0x1F300, 0x4E00)
    )
    rows = [
        (1, f"{emoji_line}\n{cjk_line}"),
        (2, f"{emoji_line[:88]}\n{cjk_line[:87]}"),
    ]
    assert sorted(dedup_lines(make_documents_df(spark, rows)).collect())[1] == (
        2,
        cjk_line[:87],
        1,
    )


@pytest.mark.parametrize("shingles", [10, 50, 400])
def test_lsh_recall_is_high_at_similarity_threshold(spark, shingles):
    rng = random.Random(shingles)
    full_lines = [rng.randbytes(shingles // 2 + 4).hex() for _ in range(3000)]
    lines = enumerate(
        line
        for full_line in full_lines
        for line in (full_line, full_line[shingles // 5 :])
    )
    buckets_df = compute_lsh_buckets(
        create_small_df(spark, lines, "node long, line string"), LineDedupConfig()
    )
    buckets = {node: set(node_buckets) for node, node_buckets in buckets_df.collect()}
    assert sum(buckets[n].isdisjoint(buckets[n + 1]) for n in range(0, 6000, 2)) <= 15


def test_buckets_depend_on_shingle_set_not_order(spark):
    cycles = [
        "".join(chr(0x4E00 + n) for n in range(length)) for length in range(1, 40)
    ]
    rotations = [
        (100 * len(cycle) + start, (cycle * 10)[start : start + len(cycle) + 8])
        for cycle in cycles
        for start in range(len(cycle))
    ]
    buckets_df = compute_lsh_buckets(
        create_small_df(spark, rotations, "node long, line string"), LineDedupConfig()
    )
    by_cycle = {(node // 100, tuple(buckets)) for node, buckets in buckets_df.collect()}
    assert len(by_cycle) == len({buckets for _, buckets in by_cycle}) == len(cycles)


def test_repeated_shingles_count_once_and_only_ascii_whitespace_is_blank(spark):
    phrase = generate_text(4, 30)
    lines = [" ".join([phrase] * repeats) for repeats in (2, 9, 40)]
    lines += [
        f"{lines[-1]} {generate_text(5, 30)}",
        " \t\v\f\r",
        " \t\v\f\r",
        "\u00a0",
        "\u00a0",
    ]
    rows = list(enumerate(lines))
    expected = list(brute_force_line_dedup(rows))
    assert [removed for *_, removed in expected] == [0, 1, 1, 0, 0, 0, 0, 1]
    assert_same_rows(dedup_lines(make_documents_df(spark, rows)).collect(), expected)


def test_edge_case_rows(odd_docs):
    deduped_texts = {
        (5, "ONE"): "",
        (None, generate_text(7, 80)): "",
        EDGE_CASE_ROWS[-2]: "a b c a b c\n\n \n \n#*$%&|<>",
    }
    result_df = dedup_lines(odd_docs)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines").collect(),
        [
            (row[0], deduped_texts.get(row, row[1]), int(row in deduped_texts))
            for row in EDGE_CASE_ROWS
        ],
    )
    assert get_preserved_columns(result_df) == set(CLASHING_NAMES)
    deduped_df = drop_duplicate_lines(odd_docs)
    assert (
        deduped_df.columns == odd_docs.columns
        and deduped_df.count() == len(EDGE_CASE_ROWS) - 2
    )


@pytest.mark.parametrize("bands", [12, 20])
def test_computes_min_hash_per_bin_with_filtered_aggregates(spark, capsys, bands):
    config = LineDedupConfig(bands=bands)
    lines_df = create_small_df(
        spark,
        [(n, generate_text(n, n)) for n in range(1, 40)],
        "node long, line string",
    )
    minima_df = _compute_bin_minima(lines_df, config)
    minima_df.explain()
    assert "FILTER (WHERE" in capsys.readouterr().out
    actual = dict(minima_df.collect())
    for node, shingles in lines_df.selectExpr(
        "node", config.shingles("line")
    ).collect():
        keys = sorted((shingle % 2**64 >> 16) * config.bins for shingle in shingles)
        min_by_bin = dict(divmod(key, 2**48) for key in reversed(keys))
        assert actual[node] == [
            min_by_bin.get(bin_index) for bin_index in range(config.bins)
        ]


def test_only_candidate_lines_are_clustered(spark):
    # Synthetic texts: a unique line followed by an exact or near-duplicate line.
    last_lines = [
        generate_text(1, 20),
        generate_text(1, 20),
        generate_text(2, 90),
        f"{generate_text(2, 90)}!",
    ]
    rows = [
        (n, f"{generate_text(10 + n, 30)}\n{last_line}")
        for n, last_line in enumerate(last_lines)
    ]
    with ScratchDir(spark) as scratch:
        occurrences_df = _cluster_line_occurrences(
            _explode_lines(make_documents_df(spark, rows)), LineDedupConfig(), scratch
        )
        actual = sorted(
            occurrences_df.select("document.doc_id", "position", "component").collect()
        )
    assert [row[:2] for row in actual] == [(n, 1) for n in range(4)]
    assert (
        actual[0].component
        == actual[1].component
        != actual[2].component
        == actual[3].component
    )


def test_finds_shared_buckets_including_skewed_ones(spark):
    rng = random.Random(5)
    rows = [(node, rng.randrange(-3000, 3000)) for node in range(-1500, 1500)]
    rows += [(node, 2**62) for node in range(-1500, 1500)]
    expected = [
        bucket for bucket, n in Counter(bucket for _, bucket in rows).items() if n > 1
    ]
    with ScratchDir(spark) as scratch:
        shared_df = _find_shared_buckets(
            create_small_df(spark, rows, "node long, bucket long"), 7, scratch
        )
        assert sorted(row.bucket for row in shared_df.collect()) == sorted(expected)


def test_prunes_dissimilar_pairs_and_shingles_common_affixes_once(spark):
    # Synthetic lines: edits and truncations of one line, repetitive lines, and short lines.
    base = f"\u0130\U0001f300 {generate_text(6, 60)}"
    lines = [
        base,
        base.upper(),
        base[30:],
        base[:-30],
        base + base,
        f"{base[:150]}#{base[150:]}",
    ]
    lines += [replace_words(base, n, n) for n in range(1, 20)]
    lines += ["ab" * 5, "ab" * 40, "ab" * 3000, "one", "ONE", "two"]
    config = LineDedupConfig()
    lines_df = create_small_df(spark, enumerate(lines), "node long, line string")
    full_shingles = dict(lines_df.selectExpr("node", config.shingles("line")).collect())
    with ScratchDir(spark) as scratch:
        shingle_sets = _build_line_shingle_sets(lines_df, config, scratch)
        pairs_df = shingle_sets.contents.toDF("a", "in_a").crossJoin(
            shingle_sets.contents.toDF("b", "in_b")
        )
        actual = {
            (row.a, row.b): row
            for row in shingle_sets.shingled_pairs(pairs_df).collect()
        }
    for (a, b), row in actual.items():
        assert sorted(row.of_both + row.of_a) == sorted(full_shingles[a])
        assert sorted(row.of_both + row.of_b) == sorted(full_shingles[b])
    for a, b in combinations(full_shingles, 2):
        jaccard = len({*full_shingles[a]} & {*full_shingles[b]}) / len(
            {*full_shingles[a], *full_shingles[b]}
        )
        if jaccard >= 0.8:
            assert (a, b) in actual
        elif jaccard < 0.6 and 6 <= min(a, b) and max(a, b) < 25:
            assert (a, b) not in actual
    assert len(actual[0, 5].of_a) < 30


class FailingShingler(LineDedupConfig):
    def shingles_between(self, wide, first, last):
        return f"array(bigint(raise_error(string(length({wide})))))"


def test_skips_shingling_when_common_affixes_prove_a_match(spark):
    # Synthetic lines: one line with a single edit at its start, middle or end.
    base = generate_text(6, 90)
    lines = [base, base.upper(), f"#{base}", f"{base[:150]}#{base[150:]}", base[:-5]]
    lines_df = create_small_df(spark, enumerate(lines), "node long, line string")
    pairs_df = create_small_df(spark, [(n, 0) for n in range(1, 5)], "a long, b long")
    with ScratchDir(spark) as scratch:
        verified_df = _verify_pairs(
            pairs_df, _build_line_shingle_sets(lines_df, FailingShingler(), scratch), 80
        )
        assert sorted(verified_df.collect()) == [(n, 0, True) for n in range(1, 5)]


def test_common_affix_shortcut_has_no_false_positives(spark):
    # Synthetic lines: truncations near the threshold, and affixes with few distinct shingles.
    unique_chars = "".join(chr(0x4E00 + n) for n in range(108))
    lines = [unique_chars[:length] for length in range(80, 109)]
    lines += [
        "ab" * 900,
        "ab" * 900 + "c",
        "ab" * 450 + "#" + "ab" * 450,
        "one",
        "ONE",
        "two",
    ]
    shingles = [
        {line.lower()[i : i + 9] for i in range(max(1, len(line) - 8))}
        for line in lines
    ]
    all_pairs = list(combinations(range(len(lines)), 2))
    expected = [
        (a, b)
        for a, b in all_pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    lines_df = create_small_df(spark, enumerate(lines), "node long, line string")
    pairs_df = create_small_df(spark, all_pairs, "a long, b long")
    with ScratchDir(spark) as scratch:
        verified_df = _verify_pairs(
            pairs_df, _build_line_shingle_sets(lines_df, LineDedupConfig(), scratch), 80
        )
        assert (
            sorted((a, b) for a, b, is_link in verified_df.collect() if is_link)
            == expected
        )
