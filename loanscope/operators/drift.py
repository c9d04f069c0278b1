"""Population stability index (PSI) for measuring applicant drift from the training loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import array, double, named_columns
from loanscope.operators.binning import add_bin
from loanscope.operators.ordering import add_running_totals
from loanscope.operators.reshape import melt_numbers, slot_name_expr
from loanscope.runtime import materialize

PSI_BINS = 10

# Lower bound on a bin's fraction, so that the PSI stays finite when a bin is empty.
_MIN_BIN_FRACTION = double(0.0001)


def _compute_baseline_bins(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact deciles (``edges``) and loan counts before each bin (``up_to``).

    The counts come from the same running totals that locate the edges, so the loans are read once.
    """
    counts = (
        melt_numbers(loans, columns)
        .groupBy("slot", "value")
        .agg(*named_columns(n="count(*)"))
    )
    decile_filters = [
        f"FILTER (WHERE running_n * {PSI_BINS} >= {j} * total_n)"
        for j in range(1, PSI_BINS + 1)
    ]
    edges = array(f"min(value) {clause}" for clause in decile_filters[:-1])
    cumulative_counts = array(
        ["0L", *(f"min(running_n) {clause}" for clause in decile_filters)]
    )
    running_totals = add_running_totals(counts, ["slot"], ["value"], ["n"])
    return running_totals.groupBy("slot").agg(
        *named_columns(edges=edges, up_to=cumulative_counts)
    )


def population_stability_index(
    loans: DataFrame, applicants: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Compute ``psi`` for each column and each value of the applicants' ``period`` column."""
    # Safe to broadcast: one row per column.
    bins = F.broadcast(materialize(_compute_baseline_bins(loans, columns)))
    values = melt_numbers(applicants, columns, keep=[period]).join(bins, "slot")
    bin_counts = array(f"count_if(bin_no = {bin_no})" for bin_no in range(PSI_BINS))
    expected = (
        f"greatest((up_to[j + 1] - up_to[j]) / up_to[{PSI_BINS}], {_MIN_BIN_FRACTION})"
    )
    actual = f"greatest(counts[j] / submissions, {_MIN_BIN_FRACTION})"
    psi_term = f"({actual} - {expected}) * ln({actual} / {expected})"
    return (
        add_bin(values, "value", PSI_BINS - 1, on_edge_goes_up=False)
        .groupBy("slot", period)
        .agg(*named_columns(submissions="count(*)", counts=bin_counts))
        .join(bins, "slot")
        .selectExpr(
            f"{slot_name_expr(columns)} AS column_name",
            period,
            "submissions",
            f"aggregate(sequence(0, {PSI_BINS - 1}), 0D, (total, j) -> total + {psi_term}) AS psi",
        )
    )
