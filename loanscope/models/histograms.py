"""Build bin histograms for all features at once by packing several features into each byte."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loanscope.models.binned import BINS
from loanscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_CODES = 256

# Rows are padded to a multiple of this many bytes, the size NumPy copies fastest.
_ROW_BYTES = 16


class HistogramLayout(NamedTuple):
    """Layout of a histogram with one cell per (feature, bin), plus an always-empty sentinel cell.

    ``sizes`` is the bin count per feature, and ``groups`` lists the features packed into each byte.
    ``cells`` maps (feature, bin) to a cell index; nonexistent bins map to the sentinel.
    """

    sizes: np.ndarray
    groups: list[list[int]]
    cells: np.ndarray


def build_histogram_layout(bin_counts: np.ndarray) -> HistogramLayout:
    """Pack features into bytes using first-fit decreasing by bin count."""
    groups = []
    for feature in np.argsort(-bin_counts, kind="stable").tolist():
        target_group = next(
            (
                group
                for group in groups
                if bin_counts[[*group, feature]].prod() <= _CODES
            ),
            [],
        )
        if not target_group:
            groups.append(target_group)
        target_group.append(feature)
    cells = np.full((len(bin_counts), BINS), bin_counts.sum())
    offset = 0
    for feature in np.concatenate(groups):
        cells[feature, : bin_counts[feature]] = offset + np.arange(bin_counts[feature])
        offset += bin_counts[feature]
    return HistogramLayout(bin_counts, groups, cells)


class PackedBins:
    """A block's bin indices, packed into a short row of bytes per loan."""

    def __init__(self, layout: HistogramLayout, bins: np.ndarray) -> None:
        num_bytes = len(layout.groups)
        self._codes = np.zeros(
            (bins.shape[1], num_bytes + -num_bytes % _ROW_BYTES), np.uint8
        )
        self._cells_of_codes = []
        for byte_index, group in enumerate(layout.groups):
            bin_counts = layout.sizes[group]
            strides = (bin_counts.cumprod() // bin_counts)[:, None]
            self._codes[:, byte_index] = (bins[group] * strides.astype(np.uint8)).sum(
                0, np.uint8
            )
            decoded_bins = np.arange(_CODES) // strides % bin_counts[:, None]
            one_hot = [
                np.eye(size)[bin_ids]
                for size, bin_ids in zip(bin_counts, decoded_bins, strict=True)
            ]
            self._cells_of_codes.append(np.hstack(one_hot))

    def add(
        self,
        histograms: np.ndarray,
        histogram_ids: np.ndarray,
        rows: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add ``rows``, weighted by ``counts``, in place to the histograms at ``histogram_ids``."""
        codes = self._codes.take(rows, axis=0, mode="wrap")
        cell_offset = 0
        code_offsets = histogram_ids * _CODES
        counts = counts.astype(float)
        for byte_index, code_to_cells in enumerate(self._cells_of_codes):
            code_counts = np.bincount(
                code_offsets + codes[:, byte_index], counts, len(histograms) * _CODES
            )
            group_cells = histograms[
                :, cell_offset : cell_offset + code_to_cells.shape[1]
            ]
            group_cells += (code_counts.reshape(-1, _CODES) @ code_to_cells).astype(
                group_cells.dtype
            )
            cell_offset += code_to_cells.shape[1]
