import struct
import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packing, queries
from tallyhouse.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, read_texts


def optimal_packing(sizes, capacity):
    """Return the minimum bin count via bitmask DP, tracking (bins used, last bin load)."""
    dp = [(0, capacity)]
    for mask in range(1, 1 << len(sizes)):
        transitions = (
            (dp[mask ^ 1 << i], size) for i, size in enumerate(sizes) if mask >> i & 1
        )
        dp.append(
            min(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
                for (n_bins, load), size in transitions
            )
        )
    return dp[-1][0]


def expected_pieces(rows, library_ids, capacity):
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 40), max_size=10)
    | st.lists(st.integers(8, 21), max_size=11)
)
def test_bin_completion_is_optimal_given_enough_steps(sizes):
    bins = complete_bins(sizes, 40, max_steps=10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 40 for bin_items in bins)
    assert bin_count_lower_bound(sizes, 40) <= len(bins) == optimal_packing(sizes, 40)


def test_bin_completion_outperforms_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 6
    assert len(best_fit_decreasing(sizes, 100)) == 11
    assert len(complete_bins(sizes, 100, max_steps=10**4)) == 9
    assert complete_bins(sizes, 100, max_steps=3) == best_fit_decreasing(sizes, 100)


def test_handles_edge_cases_long_text_and_duplicates_across_shards(
    spark, vocabulary, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 5000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), *[(None, "the same row")] * 30]
    pieces_df = packing.tokenize_and_split(
        create_test_df(spark, rows), vocabulary, capacity=64
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64, shard_pieces=100)
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], expected_pieces(rows, library_ids, 64)
    )
    assert max(sequence_lengths(packed_rows)) == 64

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces_df = create_test_df(
        spark,
        [(None, "old"), (0, "old"), (9, "old"), (8, "old")],
        "length int, offset string",
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=8).select(
        "length", "offset", "shard"
    )
    unassigned_rows = [(length, None, "extra") for length in (None, 0, 9)]
    assert_same_rows(packed_df, [*unassigned_rows, (8, 0, "extra")])


def test_handles_empty_input(spark, vocabulary):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(create_test_df(spark, []), vocabulary)
        ).collect()
        == []
    )


def test_packs_corpus_into_minimum_number_of_sequences(spark, corpus_dir, library_ids):
    packed_rows = queries.packed_pieces(spark, corpus_dir).collect()
    expected = expected_pieces(read_texts(corpus_dir).items(), library_ids, 4096)
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) == 4096
    assert len(lengths) == bin_count_lower_bound(
        [row.length for row in packed_rows], 4096
    )
