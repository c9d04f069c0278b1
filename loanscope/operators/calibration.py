"""Probability calibration checks and exact isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanscope.functions.decisions import RISK_BANDS, risk_band
from loanscope.functions.sql import array, named_columns, text
from loanscope.operators.ordering import CUMULATIVE_FRAME, add_range_slices
from loanscope.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Number of adjacent runs of pooled blocks that one task merges.
_FAN_IN = 64

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33


class _Block(NamedTuple):
    start: int
    loans: int
    defaults: int


def outcomes_by_risk_band(scores: DataFrame) -> DataFrame:
    """Compute predicted and actual default rates per model and risk band, including empty bands."""
    band_totals = scores.groupBy(
        "model_name", *named_columns(band=risk_band("y_prob"))
    ).agg(*named_columns(n="count(*)", bad="sum(is_default)", predicted="sum(y_prob)"))
    loans, defaults, predicted = (
        f"sum(IF(band = risk_band, {column}, 0))"
        for column in ("n", "bad", "predicted")
    )
    return (
        band_totals.selectExpr(
            "*", f"explode({array(map(text, RISK_BANDS))}) AS risk_band"
        )
        .groupBy("model_name", "risk_band")
        .agg(
            *named_columns(
                loans=loans,
                defaults=defaults,
                loan_share=f"{loans} / sum(n)",
                default_rate=f"try_divide({defaults}, {loans})",
                mean_prob=f"try_divide({predicted}, {loans})",
            )
        )
    )


def find_isotonic_block_starts(loans: np.ndarray, defaults: np.ndarray) -> np.ndarray:
    """Pool adjacent rows until default rates strictly increase, and return the block start indices."""
    # Pool non-increasing runs in one vectorized step, so the loop handles only a fraction of the rows.
    run_starts = np.flatnonzero(np.diff(defaults / loans, prepend=-1) > 0)
    run_totals = (
        np.add.reduceat(counts, run_starts).tolist() for counts in (loans, defaults)
    )
    blocks: list[_Block] = []
    for block in map(_Block, run_starts, *run_totals):
        while (
            blocks
            and blocks[-1].defaults * block.loans >= block.defaults * blocks[-1].loans
        ):
            previous = blocks.pop()
            block = _Block(
                previous.start,
                previous.loans + block.loans,
                previous.defaults + block.defaults,
            )
        blocks.append(block)
    return np.array([block.start for block in blocks])


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Return each model's isotonic blocks, each as its lowest-score row with the summed counts."""
    blocks = blocks.sort_by([("model_name", "ascending"), ("_position", "ascending")])
    loans = blocks["loans"].to_numpy()
    defaults = blocks["defaults"].to_numpy()
    model_ends = pc.run_end_encode(
        blocks["model_name"].combine_chunks()
    ).run_ends.to_pylist()
    starts = np.concatenate(
        [
            lo + find_isotonic_block_starts(loans[lo:hi], defaults[lo:hi])
            for lo, hi in pairwise([0, *model_ends])
        ]
    )
    return (
        blocks.take(starts)
        .drop_columns(["loans", "defaults"])
        .append_column("loans", [np.add.reduceat(loans, starts)])
        .append_column("defaults", [np.add.reduceat(defaults, starts)])
    )


def _pool_violators_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _pool_adjacent_violators(pa.Table.from_batches([batch])).to_batches()


def _fit_isotonic_blocks(sliced: DataFrame) -> DataFrame:
    """Return the blocks of equal calibrated probability, keyed by their lowest score's position.

    Pooling adjacent violators gives the same fit in any order. The sorted rows are therefore pooled
    batch by batch within their partitions, and only the few remaining blocks are shuffled, in a
    tree reduction over adjacent partitions. A run of n loans usually leaves about n ** (1/3)
    blocks, and never many more than n ** (2/3).
    """
    points = sliced.select("model_name", "_slice", "_position", "loans", "defaults")
    blocks = points.mapInArrow(_pool_violators_per_batch, points.schema)
    tree_depth = max(1, ceil(log(max(sliced.rdd.getNumPartitions(), 1), _FAN_IN)))
    for level in range(1, tree_depth + 1):
        run_key = f"shiftright(_position, {_ROW_BITS}) div {_FAN_IN**level}"
        keyed = blocks.selectExpr(f"{run_key} AS run", "*")
        pooled = keyed.groupBy("model_name", "run").applyInArrow(
            _pool_adjacent_violators, keyed.schema
        )
        blocks = pooled.drop("run")
    return blocks


def fit_isotonic_calibration(counts: DataFrame) -> DataFrame:
    """Map each model's distinct scores to the best-fitting non-decreasing default rates."""
    points = counts.selectExpr(
        "model_name", "score", "defaults + non_defaults AS loans", "defaults"
    )
    sliced = materialize(add_range_slices(points, ["model_name"], ["score"]))
    block_rates = _fit_isotonic_blocks(sliced).selectExpr(
        "model_name", "_slice", "_position", "defaults / loans AS rate"
    )
    # Rates are non-decreasing, so a running maximum forward-fills them. Seed each slice with the
    # rate at its first position so that slices can be filled independently.
    slice_starts = sliced.groupBy("model_name", "_slice").agg(
        *named_columns(_position="min(_position)")
    )
    boundary_rates = block_rates.unionByName(
        slice_starts, allowMissingColumns=True
    ).selectExpr(
        "* EXCEPT (rate)",
        "max(rate) OVER (PARTITION BY model_name ORDER BY _position) AS rate",
    )
    slice_window = f"PARTITION BY _slice, model_name ORDER BY _position, rate NULLS LAST {CUMULATIVE_FRAME}"
    return (
        sliced.unionByName(boundary_rates, allowMissingColumns=True)
        .selectExpr(
            *points.columns, f"max(rate) OVER ({slice_window}) AS calibrated_prob"
        )
        .filter("loans IS NOT NULL")
    )
