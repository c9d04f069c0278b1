"""Test quality counts against plain Python, and verdicts against labels and synthetic low-quality text."""

import re
from collections import Counter
from math import log, log2, sqrt

import pytest

from loanscope.llm import queries
from loanscope.llm.languages import LANGUAGE_REFERENCES, LanguageReference
from loanscope.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.comparing import assert_same_rows, to_pandas
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    get_preserved_columns,
    split_words,
)


def expected_quality_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_edge_case_and_sample_counts_match_python_reference(
    spark, mixed_dir, mixed_rows
):
    rows = queries.quality_verdicts(spark, mixed_dir).collect()
    expected = [
        (doc_id, *expected_quality_counts(text or "")) for doc_id, text in mixed_rows
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert {(row.base_failed, row.kept) for row in rows} == {(1, 0), (0, 0), (0, 1)}


def test_verdicts_match_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).where("n_words >= 50")
    keep_rate = (
        to_pandas(verdicts_df.join(labels_df, "doc_id")).groupby("quality").kept.mean()
    )
    assert keep_rate[0] < 0.05 and keep_rate[1] > 0.99


def test_keeps_prose_and_drops_low_quality_text_unless_language_is_unsupported(spark):
    text = generate_text(1, 200)
    russian = " ".join(f"слово{chr(0x430 + n % 31)}{n}" for n in range(90))
    long_words_only = " ".join(word for word in text.split() if len(word) > 4)
    cases = [
        (generate_text(2, 200, language), language, True)
        for language in LANGUAGE_REFERENCES
    ]
    cases += [
        (bad_text, "en", False)
        for bad_text in (text.upper(), text.replace(" ", "### "), long_words_only)
    ]
    cases += [(generate_text(3, 50), None, True), (generate_text(3, 49), None, False)]
    cases += [(russian, None, False), (russian, "ru", True)]
    docs_df = make_documents_df(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], ", lang string"
    )
    rows = sorted(evaluate_quality(docs_df).collect())
    assert [row.kept for row in rows] == [is_kept for *_, is_kept in cases]
    assert [row.nearest_language for row in rows[:4]] == list(LANGUAGE_REFERENCES)


def test_distance_matches_manual_calculation_and_is_null_for_short_text(spark):
    references = {"x": LanguageReference({"plain": 0.75, "space": 0.25}, {"the": 0.5})}
    docs_df = make_documents_df(spark, [(1, "The, " * 100), (2, "The, " * 10)])
    long_doc, short_doc = sorted(
        evaluate_quality(docs_df, QualityRules(references=references)).collect()
    )
    divergence = (log2(1 / 0.75) + 0.5 * log2(0.5 / 0.75) + 0.5 * log2(0.5 / 0.25)) / 2
    assert long_doc.word_distance == pytest.approx(
        sqrt(divergence - 1 / (800 * log(2)))
    )
    assert (
        short_doc.char_distance,
        short_doc.word_distance,
        short_doc.nearest_language,
    ) == (None, None, None)


def test_filter_preserves_columns_and_avoids_shuffles_and_python_udfs(
    spark, mixed_dir, capsys
):
    filtered_df = drop_low_quality(spark.read.parquet(f"{mixed_dir}/documents.parquet"))
    assert get_preserved_columns(filtered_df) == set(CLASHING_NAMES)
    assert (
        filtered_df.count()
        == queries.quality_verdicts(spark, mixed_dir).where("kept").count()
    )
    filtered_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
