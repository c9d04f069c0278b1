"""Exact stratified splits and folds, and balanced class weights, without shuffling the loan rows.

Each loan gets a seeded hash. Within a class, the lowest hashes form the test set and the following
ones each fold in turn. Only the boundary hash of each fold has to be found, after which assigning a
loan to its fold is a simple comparison.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanscope.functions.draws import sampling_hash
from loanscope.functions.sql import named_columns
from loanscope.settings import SamplingSettings

# The ``fold`` value of test rows.
TEST_FOLD = -1
SPLIT_EXPR = f"IF(fold = {TEST_FOLD}, 'test', 'train') AS split"

# The search for a boundary hash first counts loans by hash prefix, then refines only the matching
# range. No pass returns more than 2 ** _CLOSER_BITS rows per boundary.
_FIRST_BITS = 10
_CLOSER_BITS = 16


class ClassSizes(NamedTuple):
    """The number of loans in each class, indexed by label."""

    non_defaults: int
    defaults: int

    @property
    def rows(self) -> int:
        """The total number of loans across both classes."""
        return self.non_defaults + self.defaults

    def plus(self, other: ClassSizes) -> ClassSizes:
        """Return the per-class sum of these sizes and ``other``."""
        return ClassSizes(
            self.non_defaults + other.non_defaults, self.defaults + other.defaults
        )

    def without(self, other: ClassSizes) -> ClassSizes:
        """Return these sizes minus ``other``, per class."""
        return ClassSizes(
            self.non_defaults - other.non_defaults, self.defaults - other.defaults
        )

    @property
    def of_own_class(self) -> str:
        """A SQL expression for the size of each loan's class."""
        return f"IF(is_default = 0, {self.non_defaults}L, {self.defaults}L)"

    @property
    def balanced_weight(self) -> str:
        """A SQL expression for sample weights with mean 1 and an equal total per non-empty class."""
        num_classes = sum(size > 0 for size in self)
        return f"try_divide({self.rows}L, {num_classes} * {self.of_own_class})"


CLASS_COUNT_EXPRS = {
    "non_defaults": "count_if(is_default = 0)",
    "defaults": "count_if(is_default = 1)",
}


def count_classes(loans: DataFrame) -> ClassSizes:
    """Count the loans in each class."""
    return ClassSizes(*loans.agg(*named_columns(**CLASS_COUNT_EXPRS)).first())


@dataclass(frozen=True)
class FoldAssignment:
    """Loans assigned to folds: ``rows`` has a ``fold`` column, set to ``TEST_FOLD`` for test rows."""

    rows: DataFrame
    total: ClassSizes
    test: ClassSizes
    folds: tuple[ClassSizes, ...]

    @property
    def train(self) -> ClassSizes:
        """The class sizes of all training folds combined."""
        return self.total.without(self.test)

    def with_split(self) -> DataFrame:
        """Return the rows with a ``split`` column of 'train' or 'test'."""
        return self.rows.selectExpr("*", SPLIT_EXPR)


def compute_fold_sizes(
    total: ClassSizes, sampling: SamplingSettings
) -> dict[int, ClassSizes]:
    """Compute the class sizes of ``TEST_FOLD`` and of each training fold."""
    test_rows = ceil(total.rows * sampling.test_fraction)
    test_defaults = ceil(
        Fraction(test_rows * total.defaults, total.rows or 1) - Fraction(1, 2)
    )
    sizes = {TEST_FOLD: ClassSizes(test_rows - test_defaults, test_defaults)}
    train = total.without(sizes[TEST_FOLD])
    # Allocate round-robin, with the defaults continuing from where the non-defaults ended.
    for fold in range(sampling.folds):
        fold_rows = len(range(fold, train.rows, sampling.folds))
        non_defaults = len(range(fold, train.non_defaults, sampling.folds))
        sizes[fold] = ClassSizes(non_defaults, fold_rows - non_defaults)
    return sizes


class _HashRange(NamedTuple):
    """The number of loans in one class with hashes from ``low`` to ``high``, inclusive."""

    label: int
    low: int
    high: int
    loans: int


def _count_hash_ranges(hashes_df: DataFrame, shift_bits: int) -> list[_HashRange]:
    ranges_df = hashes_df.groupBy(
        "label", *named_columns(leading=f"shiftright(number, {shift_bits})")
    ).agg(*named_columns(low="min(number)", high="max(number)", loans="count(*)"))
    return sorted(_HashRange(*row) for row in ranges_df.drop("leading").collect())


def _locate_rank(
    ranges: Sequence[_HashRange], parent: _HashRange, rank: int
) -> tuple[_HashRange, int]:
    """Return the subrange containing the ``rank``-th hash of ``parent``, and the rank within it."""
    subranges = [
        r
        for r in ranges
        if r.label == parent.label and parent.low <= r.low <= parent.high
    ]
    cumulative_counts = list(accumulate(r.loans for r in subranges))
    index = bisect_left(cumulative_counts, rank)
    return subranges[index], rank - (cumulative_counts[index] - subranges[index].loans)


def _find_hashes_at_ranks(
    hashes_df: DataFrame,
    ranges: Sequence[_HashRange],
    ranks: Mapping[tuple[int, int], int],
) -> dict[tuple[int, int], int]:
    """For each ``(label, fold)``, find the hash at the given rank within that class."""
    pending = {
        key: (_HashRange(key[0], -(2**63), 2**63, 0), rank)
        for key, rank in ranks.items()
    }
    resolved = {}
    shift_bits = 64 - _FIRST_BITS
    while True:
        pending = {
            key: _locate_rank(ranges, hash_range, rank)
            for key, (hash_range, rank) in pending.items()
        }
        for key, (hash_range, rank) in pending.items():
            if rank == hash_range.loans or hash_range.low == hash_range.high:
                resolved[key] = hash_range.high
        pending = {
            key: location for key, location in pending.items() if key not in resolved
        }
        if not pending:
            return {key: resolved[key] for key in ranks}
        prefixes = ", ".join(f"{r.low >> shift_bits}L" for r, _ in pending.values())
        candidates_df = hashes_df.filter(
            f"shiftright(number, {shift_bits}) IN ({prefixes})"
        )
        can_collect = all(r.loans <= 2**_CLOSER_BITS for r, _ in pending.values())
        shift_bits = 0 if can_collect else max(shift_bits - _CLOSER_BITS, 0)
        ranges = _count_hash_ranges(candidates_df, shift_bits)


def _compute_boundary_ranks(
    sizes: Mapping[int, ClassSizes],
) -> dict[tuple[int, int], int]:
    """For each non-empty ``(label, fold)``, return the rank of its last loan within the class."""
    ranks = {}
    for label in (0, 1):
        fold_counts = {fold: size[label] for fold, size in sizes.items() if size[label]}
        for fold, rank in zip(
            fold_counts, accumulate(fold_counts.values()), strict=True
        ):
            ranks[label, fold] = rank
    return ranks


def assign_stratified_folds(
    loans: DataFrame, sampling: SamplingSettings
) -> FoldAssignment:
    """Split labelled loans into a test set and folds, with class proportions exact to one row.

    Takes two scans of the ids for up to about 60 million loans, and three for up to four trillion.
    """
    hash_expr = sampling_hash(sampling.seed)
    hashes_df = loans.selectExpr("is_default AS label", f"{hash_expr} AS number")
    ranges = _count_hash_ranges(hashes_df, 64 - _FIRST_BITS)
    total = ClassSizes(
        *(sum(r.loans for r in ranges if r.label == label) for label in (0, 1))
    )
    sizes = compute_fold_sizes(total, sampling)
    when_clauses = " ".join(
        f"WHEN is_default = {label} AND _number <= {max_hash}L THEN {fold}"
        for (label, fold), max_hash in _find_hashes_at_ranks(
            hashes_df, ranges, _compute_boundary_ranks(sizes)
        ).items()
    )
    fold_expr = f"CASE {when_clauses} END" if when_clauses else "0"
    hashed_loans_df = loans.selectExpr("*", f"{hash_expr} AS _number")
    assigned_df = hashed_loans_df.selectExpr(
        "* EXCEPT (_number)", f"{fold_expr} AS fold"
    )
    return FoldAssignment(
        assigned_df,
        total,
        sizes[TEST_FOLD],
        tuple(sizes[fold] for fold in range(sampling.folds)),
    )


def stratified_train_test_split(
    loans: DataFrame, sampling: SamplingSettings
) -> FoldAssignment:
    """Return the same test set as ``assign_stratified_folds``, with a single training fold."""
    return assign_stratified_folds(loans, replace(sampling, folds=1))
