"""Token counts, computed once per distinct text and tokenizer and then served from a cache."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.batches import iter_slices
from loanscope.llm.frames import broadcast_object, aggregate_by_key
from loanscope.llm.scratch import ScratchDir, checkpoint_result, releasing_shuffles
from loanscope.llm.tokenizing import Tokenizer
from loanscope.runtime import create_empty_df

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


class CountCache:
    """Token counts keyed by content digest, in one Parquet directory per tokenizer version.

    The cache under ``path`` is append-only and each entry is valid on its own, so an interrupted
    run cannot corrupt it.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer) -> None:
        self.spark = spark
        self.tokenizer = tokenizer
        self._folder = f"{path}/tokenizer={tokenizer.digest()}"

    def entries(self) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` rows for this tokenizer."""
        try:
            return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self._folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_empty_df(self.spark, _CACHE_ENTRY_SCHEMA)

    def add(self, texts: DataFrame) -> None:
        """Tokenize each row's ``content`` and cache the token count under its ``digest``."""
        broadcast_tokenizer = broadcast_object(self.spark, self.tokenizer)

        @F.arrow_udf("long")
        def count_tokens_udf(contents: pa.Array) -> pa.Array:
            counts = np.zeros(len(contents), np.int64)
            for row_slice in iter_slices(contents):
                counts[row_slice] = np.diff(
                    broadcast_tokenizer.value.encode(contents[row_slice])[1]
                )
            return pa.array(counts)

        counts_df = texts.select(
            "digest", count_tokens_udf("content").alias("n_tokens")
        )
        with releasing_shuffles(self.spark):
            counts_df.write.mode("append").parquet(self._folder)


def count_tokens(
    docs: DataFrame,
    cache: CountCache,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` of the original text, and ``n_tokens`` for every row.

    Before hashing and tokenization, nulls become empty strings, the text is coerced to valid UTF-8,
    and ``normalize`` is applied. It defaults to a no-op, because even whitespace is significant to
    a byte-level tokenizer. Only one row per uncached text is tokenized. With few cache misses no
    text is shuffled, and with none the texts are scanned only once.
    """
    content = normalize(F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    texts = (
        docs.select(
            "doc_id", F.octet_length("text").alias("n_bytes"), content.alias("content")
        )
        .selectExpr("*", "unhex(sha2(content, 256)) AS digest")
        .selectExpr("*", "xxhash64(doc_id) AS reader")
    )
    digests = checkpoint_result(texts.drop("content"))
    with ScratchDir(docs.sparkSession) as scratch:
        representatives = digests.groupBy("digest").agg(F.min("reader").alias("reader"))
        cache_misses = scratch.store(
            representatives.join(cache.entries(), "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            # Include the doc_id hash in the join key so duplicate texts do not skew a single task.
            uncached_texts = texts.join(cache_misses, ["digest", "reader"], "left_semi")
            cache.add(uncached_texts.dropDuplicates(["digest", "reader"]))
    counts_df = aggregate_by_key(cache.entries(), "digest", n_tokens="min(n_tokens)")
    return digests.join(counts_df, "digest", "left").selectExpr(
        "doc_id", "bigint(coalesce(n_bytes, 0)) AS n_bytes", "n_tokens"
    )
