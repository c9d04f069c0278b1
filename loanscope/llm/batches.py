"""Vectorised operations on the Arrow text batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the text, so process it in slices of this size.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls count as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes``. Texts are never split, so a slice may be larger."""
    byte_starts = to_byte_buffer(texts)[1][:-1]
    slice_starts = np.flatnonzero(np.diff(byte_starts // max_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order as a dictionary-encoded array, and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return (
        parts.values.filter(is_word).dictionary_encode(),
        word_offsets[parts.offsets.to_numpy()],
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in iter_slices(texts):
        data, offsets = to_byte_buffer(texts[row_slice])
        is_space = is_whitespace(data)
        follows_boundary = np.concatenate([[True], is_space])
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        counts[row_slice] = np.diff(np.searchsorted(word_starts, offsets))
    return pa.array(counts)


def word_count(text: str | Column) -> Column:
    """Count words directly on the bytes, without allocating a string per word."""
    return F.arrow_udf(_count_words, "long")(text)
