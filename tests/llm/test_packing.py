"""Test that sequence packing preserves every document's token IDs and leaves little unused capacity."""

import struct
import zlib
from collections import defaultdict
from itertools import accumulate, batched

from hypothesis import given
from hypothesis import strategies as st

from loanscope.llm import queries
from loanscope.llm.packing import (
    BestFitPacker,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from loanscope.llm.tokenizing import Tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.llm.test_tokenizing import library_encoder


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*library_encoder(queries.PACKING_TOKENIZER)(text or ""), 1]
        for index, piece in enumerate(batched(token_ids, capacity)):
            data = struct.pack(f"<{len(piece)}I", *piece)
            yield doc_id, index, index * capacity, len(piece), data


def sequence_lengths(pieces):
    """Yield the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        yield end


@given(lengths=st.lists(st.integers(1, 20)), open_bins=st.integers(1, 5))
def test_bitset_packer_matches_naive_best_fit(lengths, open_bins):
    packer = BestFitPacker(20, open_bins)
    fills = []
    used_by_bin = defaultdict(int)
    for length in lengths:
        best_fill = max((fill for fill in fills if fill + length <= 20), default=0)
        if best_fill:
            fills.remove(best_fill)
        elif len(fills) == open_bins and length < 20:
            fills.remove(max(fills))
        if best_fill + length < 20:
            fills.append(best_fill + length)
        bin_id, offset = packer.place(length)
        assert offset == best_fill == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_edge_case_and_sample_rows_are_packed_efficiently(spark, mixed_dir, mixed_rows):
    pieces = queries.packed_pieces(spark, mixed_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(mixed_rows, 4096)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = list(sequence_lengths(pieces))
    assert max(lengths) == 4096 and sum(lengths) > 0.96 * 4096 * len(lengths)


def test_multiple_streams_round_trip_regardless_of_partitioning(spark, odd_docs):
    tokenizer = Tokenizer.from_file(queries.PACKING_TOKENIZER)
    config = PackingConfig(capacity=100, open_bins=2, stream_bytes=10_000)
    pieces_df = pack_documents(odd_docs, tokenizer, config)
    rows = pieces_df.collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(EDGE_CASE_ROWS, 100))
    assert max(sequence_lengths(rows)) == 100
    assert_same_rows(
        pack_documents(odd_docs.repartition(5), tokenizer, config).collect(), rows
    )
    ids_by_sequence = dict(
        assemble_sequences(pieces_df).select("sequence_id", "ids").collect()
    )
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in rows
    )


def test_splits_only_documents_exceeding_capacity(spark):
    docs_df = make_documents_df(spark, [(1, "a " * 4095), (2, "a " * 4096)])
    pieces_df = pack_documents(docs_df, Tokenizer.from_file(queries.PACKING_TOKENIZER))
    assert sorted(row[:4] for row in pieces_df.collect()) == [
        (1, 0, 0, 4096),
        (2, 0, 0, 4096),
        (2, 1, 4096, 1),
    ]
