import heapq
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from remitwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
    shortest_pack_first,
)
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_histogram_packing_matches_per_piece_greedy_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        heapq.heappush(
            pack_sizes,
            length
            + (
                heapq.heappop(pack_sizes)
                if pack_sizes and pack_sizes[0] + length <= 20
                else 0
            ),
        )
    patterns = shortest_pack_first(histogram, 20)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)
    packed_lengths = (
        length
        for pattern in patterns
        for length, num_pieces in pattern.runs
        for _ in range(num_pieces * pattern.count)
    )
    assert Counter(packed_lengths) == histogram


def test_pattern_count_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(shortest_pack_first(histogram, 1024)) <= 3 * 1024


def test_tokens_round_trip_through_packing_with_edge_cases(spark, encoder, tokenizer):
    rng = random.Random(8)
    rows = (
        [(n, generate_text(rng, rng.randrange(700))) for n in range(150)]
        + [(500, "same")] * 300
        + make_edge_case_rows(400_000)
    )
    pieces = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)), encoder
    )
    assignments = assign_to_sequences(
        pieces.withColumns({"rank": pieces.length, "offset": pieces.length})
    )
    assembled = assemble_sequences(assignments).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert sorted(sequences) == list(range(len(sequences)))

    sequence_lengths, actual = Counter(), Counter()
    for piece in assignments.orderBy("offset").collect():
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.rank == piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        actual[piece.doc_id, piece.doc_tokens, piece.start, *ids] += 1
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids + [0]) for doc_id, text in rows
    ]
    expected = (
        (doc_id, len(ids), start, *ids[start : start + 1024])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 1024)
    )
    assert actual == Counter(expected)
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequences)


def test_sequence_is_padded_unless_length_is_power_of_two(spark, encoder):
    assignments = assign_to_sequences(
        tokenize_and_split(
            documents(spark, [(1, " a" * 511), (2, " a" * 599)]), encoder
        )
    )
    assembled = assemble_sequences(assignments, pad_id=7).sort("doc_ids").collect()
    unpadded, padded = (np.frombuffer(row.ids, "<u4") for row in assembled)
    assert len(unpadded) == 512 and padded[599:].tolist() == [0] + [7] * 424


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        assemble_sequences(
            assign_to_sequences(tokenize_and_split(documents(spark, []), encoder))
        ).collect()
        == []
    )
