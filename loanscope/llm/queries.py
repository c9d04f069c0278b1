"""Queries that run each corpus operator with production settings on the tables in a directory.

Each returns a compact per-row report. For texts, spans, token ids and output files, call the
operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.functions.sql import text
from loanscope.llm.line_dedup import dedup_lines
from loanscope.llm.minhash import LshForest
from loanscope.llm.mixing import MixConfig, plan_mix, round_robin_weights
from loanscope.llm.near_dedup import find_near_duplicate_groups
from loanscope.llm.packing import pack_documents
from loanscope.llm.quality import evaluate_quality
from loanscope.llm.sharding import assign_shards
from loanscope.llm.token_counts import CountCache, count_tokens
from loanscope.llm.tokenizing import Tokenizer
from loanscope.llm.top_k import quantize_embeddings, top_k_search
from loanscope.llm.toxicity import train_toxicity
from loanscope.sources.tables import table_path
from loanscope.sources.workspace import Workspace

MIX_CONFIG = MixConfig(round_robin_weights([3, 1, 2]), scale=1.5, max_epochs=2)
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return _read(spark, data_dir, "documents", "doc_id", "text", *extra_columns)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return dedup_lines(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a mix of 150% of the corpus, capped at two epochs."""
    plan_df = plan_mix(_read_documents(spark, data_dir, "source"), MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, excluding the embedding itself."""
    vectors = quantize_embeddings(
        _read(spark, data_dir, "embeddings", "vec_id", "embedding"), scale=256
    )
    return top_k_search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), LshForest(words=4)
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of 16 shuffled shards with each document's position, size and checksum."""
    manifest = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(manifest, shards=16, identity=manifest.columns).selectExpr(
        *manifest.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, distances from the nearest language, and ``kept`` flag."""
    return evaluate_quality(_read_documents(spark, data_dir, "lang")).drop(
        "text", "lang"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece in 4,096-token sequences."""
    tokenizer = Tokenizer.from_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(_read_documents(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag counts over 512. Runs in one ``out_dir`` share a cache."""
    tokenizer = Tokenizer.from_file(COUNTING_TOKENIZER, tokenizer_dir)
    cache = CountCache(
        spark, f"{Workspace(spark, out_dir).path}/token_counts", tokenizer
    )
    counts_df = count_tokens(_read_documents(spark, data_dir), cache)
    return counts_df.selectExpr("*", "n_tokens > 512 AS over_limit")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 25% of the ids for evaluation."""
    is_held_out = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
    docs = _read_documents(spark, data_dir)
    train_labels = _read(spark, data_dir, "labels", "doc_id", "toxic").filter(
        f"NOT {is_held_out}"
    )
    scored_df = docs.withColumn(
        "score", train_toxicity(docs, train_labels).score("text")
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
    )
