"""Pack documents into fixed-length training sequences, splitting only those that do not fit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.sql import named_columns
from loanscope.llm.batches import from_byte_buffer, lengths_to_offsets, iter_slices
from loanscope.llm.frames import broadcast_object, num_partitions_for
from loanscope.llm.tokenizing import Encoded, Tokenizer

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length in tokens (``capacity``), EOS token (``end_id``) and bin packing settings.

    The corpus is hash-partitioned into streams of about ``stream_bytes`` of text. Each stream is
    packed independently with up to ``open_bins`` open sequences, and leaves about one sequence's
    worth of capacity unused.
    """

    capacity: int = 4096
    end_id: int = 1
    open_bins: int = 256
    stream_bytes: int = 8 << 20
    seed: int = 42


class BestFitPacker:
    """Online best-fit bin packing with at most ``open_bins`` open bins.

    At the limit, the fullest bin is closed before a new one is opened. ``_spaces`` is a bitmask in
    which bit ``n`` is set while some open bin has a remaining capacity of exactly ``n``.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._may_open = open_bins
        self._spaces = self._bins_made = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if not self._may_open and length < self._capacity:
                self._take_tightest(0)
            bin_id = self._bins_made
            free_space = self._capacity
            self._bins_made += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._may_open -= 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._may_open += 1
        return bin_id, free_space


def _build_piece_batch(
    doc_ids: pa.Array, encoded: Encoded, config: PackingConfig
) -> pa.RecordBatch:
    token_ids, offsets = encoded
    ids_with_eos = np.insert(token_ids, offsets[1:], config.end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // config.capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    starts = piece_indices * config.capacity
    lengths = np.minimum(config.capacity, doc_lengths[doc_indices] - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": from_byte_buffer(
                ids_with_eos,
                ids_with_eos.itemsize * lengths_to_offsets(lengths),
                pa.binary(),
            ),
        }
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it every ``capacity`` tokens."""
    broadcast_tokenizer = broadcast_object(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                encoded = broadcast_tokenizer.value.encode(batch["text"][row_slice])
                yield _build_piece_batch(batch["doc_id"][row_slice], encoded, config)

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each piece has a ``doc_id``, a ``piece`` index, its ``start`` and ``length`` in the document,
    and its token ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only
    the EOS token, and duplicate rows are not removed. Pieces are ordered by a seeded hash of their
    content, so packing is deterministic across reruns and task retries.
    """
    corpus_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_streams = num_partitions_for(corpus_bytes, config.stream_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch["stream"].tolist(), batch["length"].tolist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(config.capacity, config.open_bins)
                bin_id, offset = packer.place(length)
                sequence_ids.append(bin_id * num_streams + stream)
                offsets.append(offset)
            yield (
                batch.drop_columns("stream")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    return (
        split_into_pieces(docs, tokenizer, config)
        .selectExpr("*", f"xxhash64({config.seed}L, doc_id, piece, ids) AS draw")
        .selectExpr("*", f"pmod(draw, {num_streams}) AS stream")
        .repartition("stream")
        .sortWithinPartitions("stream", "draw")
        .drop("draw")
        .mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            *named_columns(
                ids="aggregate(pieces.ids, binary(''), (joined, more) -> concat(joined, more))",
                doc_ids="pieces.doc_id",
                lengths="pieces.length",
            ),
        )
    )
