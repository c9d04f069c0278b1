"""Test that token counts match the tokenizer library and that only cache misses are encoded."""

from pyspark.sql import functions as F

from loanscope.llm import queries
from loanscope.llm.token_counts import CountCache, count_tokens
from loanscope.llm.tokenizing import Tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.llm.test_tokenizing import TOKENIZER_FILES, library_encoder


def test_cold_and_warm_cache_counts_match_library(
    spark, mixed_dir, mixed_rows, tmp_path
):
    texts = [(doc_id, text or "") for doc_id, text in mixed_rows]
    counts = [
        (n, len(text.encode()), len(library_encoder(TOKENIZER_FILES[0])(text)))
        for n, text in texts
    ]
    cache_files = []
    for _ in range(2):
        result = queries.token_counts(spark, mixed_dir, tmp_path).collect()
        assert_same_rows(result, [(*row, row[2] > 512) for row in counts])
        cache_files.append(sorted(tmp_path.rglob("*.parquet")))
    assert cache_files[0] == cache_files[1]


def test_each_distinct_cache_miss_is_added_once_per_tokenizer(
    spark, odd_docs, tmp_path
):
    num_distinct = len({text or "" for _, text in EDGE_CASE_ROWS})
    for name in TOKENIZER_FILES[1:]:
        cache = CountCache(spark, tmp_path, Tokenizer.from_file(name))
        assert count_tokens(odd_docs, cache).count() == len(EDGE_CASE_ROWS)
        assert cache.entries().count() == num_distinct
        new_docs_df = make_documents_df(
            spark, [(1, " one "), (2, "new words"), (3, "new words ")]
        )
        counts = sorted(count_tokens(new_docs_df, cache, normalize=F.trim).collect())
        assert cache.entries().count() == num_distinct + 1
        assert counts[2] == (3, 10, len(library_encoder(name)("new words")))


def test_uses_cached_counts_even_with_duplicate_entries(spark, tmp_path):
    cache = CountCache(spark, tmp_path, Tokenizer.from_file(TOKENIZER_FILES[0]))
    docs_df = make_documents_df(spark, [(1, "a")])
    for _ in range(2):
        cache.add(
            docs_df.selectExpr("unhex(sha2(text, 256)) AS digest", "'a b c' AS content")
        )
    assert count_tokens(docs_df, cache).collect() == [(1, 1, 3)]
