"""Term extraction: the lowercased words of a text and their prefix stems, such as ``stup*``.

A word or stem with a high frequency in a text also yields a dense term, such as ``stup*+``. Long
texts contain many stems by chance, but few at such a high frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import named_columns
from loanscope.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    iter_slices,
    split_words,
)

# Returns the probability that each row of a batch is toxic.
Labeller = Callable[[pa.RecordBatch], np.ndarray]

STEM_LENGTHS = range(3, 9)

# A term is dense if it occurs more than once, and at least once per _DENSE_SPACING words.
DENSE_MARKER = "+"
_DENSE_SPACING = 250

# Each ranking task's top terms are collected to the driver, so keep the number of tasks small.
_RANKING_TASKS = 32

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
_UNICODE_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—"


class _WordCounts(NamedTuple):
    """Sparse per-text counts of each ``vocabulary`` code, and each text's length in words."""

    vocabulary: pa.Array
    numbers: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def kinds(self) -> Iterator[tuple[str, pa.Array]]:
        """For each term type, yield its marker and each code's unmarked term (null if none)."""
        yield "", self.vocabulary
        word_lengths = pc.utf8_length(self.vocabulary)
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self.vocabulary, 0, stem_length)
            yield "*", pc.if_else(pc.greater(word_lengths, stem_length), stems, None)

    def holding(
        self, term_id_by_code: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs and a mask of the dense ones."""
        term_ids = term_id_by_code.fill_null(-1).to_numpy()[self.codes]
        has_term = term_ids >= 0
        occurrences = np.repeat(
            (self.numbers[has_term] << 32) | term_ids[has_term], self.counts[has_term]
        )
        pairs, counts = np.unique(occurrences, return_counts=True)
        is_dense = (counts > 1) & (counts * _DENSE_SPACING >= self.lengths[pairs >> 32])
        return pairs >> 32, pairs & 0xFFFFFFFF, is_dense


def _count_words(texts: pa.Array) -> _WordCounts:
    data, offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    encoded, word_offsets = split_words(
        from_byte_buffer(normalized, offsets, pa.string())
    )
    vocabulary = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _UNICODE_PUNCTUATION)
    lengths = np.diff(word_offsets)
    occurrences = (
        np.repeat(np.arange(len(texts)), lengths) << 32
    ) | encoded.indices.to_numpy()
    pairs, counts = np.unique(occurrences, return_counts=True)
    return _WordCounts(vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts, lengths)


class TermFinder:
    """Matches texts against a fixed list of terms."""

    def __init__(self, known_terms: Sequence[str]) -> None:
        index_by_term = {term: index for index, term in enumerate(known_terms)}
        base_terms = sorted({term.removesuffix(DENSE_MARKER) for term in known_terms})
        self._by_mark = {}
        for marker in ("", "*"):
            terms = [term for term in base_terms if term.endswith("*") == bool(marker)]
            self._by_mark[marker] = (
                pa.array([term.removesuffix("*") for term in terms], pa.string()),
                np.array([index_by_term.get(term, -1) for term in terms], int),
                np.array(
                    [index_by_term.get(term + DENSE_MARKER, -1) for term in terms], int
                ),
            )

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, known term index) matches, sorted by text and then term."""
        matches = [(np.empty(0, int), np.empty(0, int))]
        for row_slice in iter_slices(texts):
            word_counts = _count_words(texts[row_slice])
            for marker, terms in word_counts.kinds():
                vocabulary, base_indices, dense_indices = self._by_mark[marker]
                text_indices, term_ids, is_dense = word_counts.holding(
                    pc.index_in(terms, vocabulary)
                )
                matches.append((row_slice.start + text_indices, base_indices[term_ids]))
                matches.append(
                    (
                        row_slice.start + text_indices[is_dense],
                        dense_indices[term_ids[is_dense]],
                    )
                )
        text_indices, term_indices = map(np.concatenate, zip(*matches, strict=True))
        pairs = np.sort(
            (text_indices[term_indices >= 0] << 32) | term_indices[term_indices >= 0]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def find_known_terms(known_terms: Sequence[str], text: str | Column) -> Column:
    """Return an array column of the known terms found in ``text``, in ``known_terms`` order."""
    finder = TermFinder(known_terms)
    term_array = pa.array(known_terms, pa.string())

    @F.arrow_udf("array<string>")
    def match_terms(texts: pa.Array) -> pa.Array:
        text_indices, term_indices = finder.find(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, term_array.take(term_indices))

    return match_terms(text)


def _build_term_count_batch(
    vocabulary: pa.Array, marker: str, term_ids: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    doc_freqs = np.bincount(term_ids)
    seen_ids = np.flatnonzero(doc_freqs)
    return pa.record_batch(
        {
            "term": pc.binary_join_element_wise(vocabulary.take(seen_ids), marker, ""),
            "texts": doc_freqs[seen_ids],
            "positive": np.bincount(term_ids, labels)[seen_ids].astype(np.float64),
        }
    )


def _count_terms(
    label: Labeller, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            word_counts = _count_words(batch["text"][row_slice])
            labels = label(batch[row_slice])
            for marker, terms in word_counts.kinds():
                encoded = terms.dictionary_encode()
                text_indices, term_ids, is_dense = word_counts.holding(encoded.indices)
                yield _build_term_count_batch(
                    encoded.dictionary, marker, term_ids, labels[text_indices]
                )
                yield _build_term_count_batch(
                    encoded.dictionary,
                    marker + DENSE_MARKER,
                    term_ids[is_dense],
                    labels[text_indices[is_dense]],
                )


def select_predictive_terms(
    labelled_df: DataFrame,
    min_precision: float,
    max_terms: int,
    label: Labeller = lambda batch: batch["label"].to_numpy(),
) -> list[str]:
    """Return the terms in ``text`` that best predict a ``label`` near 1, highest precision first.

    Every term of every text is counted. A term's precision is the mean label of the texts that
    contain it, smoothed with one negative pseudo-count so that rare terms cannot score near 1.
    """
    term_counts = labelled_df.select("text", "label").mapInArrow(
        partial(_count_terms, label), "term string, texts long, positive double"
    )
    ranked_terms = (
        term_counts.groupBy("term")
        .agg(*named_columns(precision="round(sum(positive) / (sum(texts) + 1), 9)"))
        .filter(F.col("precision") >= min_precision)
        .repartition(_RANKING_TASKS)
        .orderBy(F.desc("precision"), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]
