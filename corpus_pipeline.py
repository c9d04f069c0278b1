"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory.
Every stage except the last preserves its input columns, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.line_dedup import drop_duplicate_lines
from loanscope.llm.mixing import mix_sources
from loanscope.llm.near_dedup import drop_near_duplicates
from loanscope.llm.packing import pack_documents
from loanscope.llm.quality import drop_low_quality
from loanscope.llm.queries import MIX_CONFIG, PACKING_TOKENIZER
from loanscope.llm.tokenizing import Tokenizer
from loanscope.sources.tables import table_path
from loanscope.sources.workspace import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short, repetitive and non-prose documents."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-identical lines, keeping the first occurrence.

    Documents left without words are dropped, and ``n_chars`` is recomputed if present.
    """
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each zero to two times."""
    return mix_sources(docs, MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 4,096-token sequences."""
    return pack_documents(docs, Tokenizer.from_file(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the table ``corpus/STAGE``."""
    workspace = Workspace(spark, out_dir)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = workspace.write_table(f"corpus/{name}", stage(spark, docs, sf_dir))
    return docs
