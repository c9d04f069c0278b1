"""Test near-duplicate groups against a brute-force comparison of all document pairs."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from loanscope.llm import queries
from loanscope.llm.hashing import generate_hash_keys
from loanscope.llm.minhash import LshForest
from loanscope.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.builders import read_records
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


def shingles(text, width):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_near_dedup(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = brute_force_components(shingle_sets)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingle_sets
    ]


def test_sample_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, medium_dir).collect(),
        brute_force_near_dedup(rows, 4),
    )


def test_variants_edit_chains_shared_prefixes_and_threshold_match_brute_force(
    spark, tiny_slices
):
    edit_chain = [generate_text(1, 100)]
    for n in range(40):
        edit_chain.append(replace_words(edit_chain[-1], n, 2))
    variants = [replace_words(generate_text(2, 200), n, n % 7) for n in range(250)]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(100 + n, 1 + n % 40)}"
        for n in range(200)
    ]
    threshold_texts = [
        " ".join(split_words(generate_text(seed, 104))[:n])
        for seed in (83, 84)
        for n in (104, seed)
    ]
    rows = list(
        enumerate(threshold_texts + edit_chain[::-1] + variants + shared_prefix_texts)
    )
    expected = brute_force_near_dedup(rows, 5)
    assert [is_kept for *_, is_kept in expected[:4]] == [True, True, True, False]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)).collect(), expected
    )


def test_lsh_collision_rate_follows_jaccard_similarity():
    forest, collision_rates = LshForest(), []
    for seed in range(300):
        items = generate_hash_keys(seed, 100)
        signatures = np.stack(
            [forest.signature(items[:90]), forest.signature(items[10:])]
        )
        collision_rates.append(np.equal(*forest.places(signatures)[0]).mean())
    assert min(collision_rates) > 0 and np.mean(collision_rates) == pytest.approx(
        0.8**5, abs=0.02
    )


def test_edge_case_rows(odd_docs):
    canonical_ids = {(5, "ONE"): 4, (None, generate_text(7, 80)): 7}
    assert_same_rows(
        find_near_duplicate_groups(odd_docs).collect(),
        [
            (
                row[0],
                len(shingles(row[1], 5)),
                canonical_ids.get(row, row[0]),
                row not in canonical_ids,
            )
            for row in EDGE_CASE_ROWS
        ],
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        set(EDGE_CASE_ROWS) - set(canonical_ids),
    )
    assert get_preserved_columns(deduped_df) == set(CLASHING_NAMES)
