"""Resample sources to target mixture weights, with a cap on epochs per source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import array, double, named_columns
from loanscope.llm.batches import word_count
from loanscope.llm.frames import pack_row, unpack_row
from loanscope.llm.scratch import ScratchDir, checkpoint_result
from loanscope.operators.lookups import SIZE_IN_BYTES_EXPR, join_lookup_table
from loanscope.operators.ordering import add_row_numbers, add_running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
SourceWeightFn = Callable[[DataFrame], DataFrame]

# Joins drop null keys, so encode the source as a non-null join key.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> SourceWeightFn:
    """Weight sources by name, using ``default`` for unlisted and null sources."""
    weight_map = F.create_map(
        *(F.lit(item) for pair in weights.items() for item in pair)
    )
    weight_col = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight_col.cast("double"))


def round_robin_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    weight_expr = (
        f"{array(map(double, weights))}[int((row_no - 1) % {len(weights)})] AS weight"
    )

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [], [F.asc_nulls_last("source")])
        return numbered.selectExpr(*sources.columns, weight_expr)

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, up to ``max_epochs`` per source."""

    weigh: SourceWeightFn
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit ``weight`` that fill ``budget``, limiting each source to its ``cap``.

    Each iteration clamps the sources that exceed their caps and redistributes the remaining budget
    among the rest. If the budget exceeds the total capacity, the returned level exceeds every cap.
    """
    level, prev_n_capped = 0.0, None
    while True:
        exceeds_cap = f"weight * {double(level)} > cap"
        n_capped, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({exceeds_cap})",
            f"sum(IF({exceeds_cap}, cap, 0))",
            f"sum(IF({exceeds_cap}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig, scratch: ScratchDir
) -> DataFrame:
    """Compute each source's ``target`` word count and its number of full epochs, ``whole``."""
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        *named_columns(source_size="sum(size)")
    )
    cap_expr = f"source_size * {double(config.max_epochs)} AS cap"
    sources = scratch.store(config.weigh(source_sizes).selectExpr("*", cap_expr))
    corpus_size = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
    level = solve_water_filling(sources, config.scale * corpus_size)
    return sources.selectExpr(
        "source_key", "source_size", f"least(cap, weight * {double(level)}) AS target"
    ).selectExpr("*", "coalesce(floor(try_divide(target, source_size)), 0) AS whole")


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, targets_bytes: int
) -> DataFrame:
    """Find the ``draw`` cutoff for the partial epoch that brings each source closest to its target."""
    sizes_by_draw = doc_sizes.groupBy("source_key", "draw").agg(
        *named_columns(size="sum(size)")
    )
    running_totals = add_running_totals(
        sizes_by_draw, ["source_key"], ["draw"], ["size"]
    )
    return (
        join_lookup_table(running_totals, targets, "source_key", "draw", targets_bytes)
        .filter("running_size - size / 2 < target - whole * source_size")
        .groupBy("source_key")
        .agg(*named_columns(last_draw="max(draw)"))
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``repeats`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    Every document appears once per full epoch of its source. The remaining partial epoch is filled
    with whole documents in a seeded random order, so each source is within half a document of its
    target. Rows with the same id and text are sampled together. Null counts as its own source, and
    a source with no words or zero weight gets a target of 0. The text column is never shuffled.
    """
    sized_docs = pack_row(
        docs,
        source_key=_SOURCE_KEY,
        size=word_count("text"),
        draw=f"xxhash64({config.seed}L, doc_id, text)",
    )
    with ScratchDir(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(
            sized_docs.select("source_key", "row.source", "size", "draw")
        )
        targets = _compute_source_targets(doc_sizes, config, scratch)
        targets_bytes = targets.selectExpr(SIZE_IN_BYTES_EXPR).first()[0]
        cutoffs = _compute_sampling_cutoffs(doc_sizes, targets, targets_bytes)
        source_plans = checkpoint_result(targets.join(cutoffs, "source_key", "left"))
    planned_docs = (
        join_lookup_table(sized_docs, source_plans, "source_key", "draw", targets_bytes)
        .selectExpr("*", "whole + IF(draw <= last_draw, 1, 0) AS repeats")
        .selectExpr("*", "repeats * size AS taken")
    )
    return unpack_row(planned_docs, "size", "source_size", "target", "taken", "repeats")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, repeated the number of times given by ``plan_mix``."""
    planned_docs = plan_mix(
        pack_row(docs, doc_id="doc_id", text="text", source="source"), config
    )
    return unpack_row(
        planned_docs.selectExpr("row", "explode(array_repeat(0, int(repeats)))")
    )
