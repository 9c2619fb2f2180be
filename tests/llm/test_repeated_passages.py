import os
import random

import numpy as np
import pytest

from remitwatch.frames import create_local_df
from remitwatch.llm import phrases, repeated_passages, single_windows, suffix_array
from remitwatch.llm.repeated_passages import remove_repeated_passages
from remitwatch.llm.suffix_array import find_longest_repeats, rank_suffixes
from remitwatch.operators import skew
from remitwatch.storage import Scratch
from tests.llm.brute_force import find_repeated_spans
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SEQUENCES = [
    [],
    [5],
    [5] * 20,
    *(random.Random(size // 2).choices([-3, 0, 5], k=size) for size in range(2, 26)),
]


def _table(spark):
    return create_local_df(
        spark, enumerate(SEQUENCES), "sequence bigint, symbols array<bigint>"
    )


def _assert_matches_brute_force(cleaned, expected_count: int, width: int) -> None:
    rows = cleaned.collect()
    assert len(rows) == expected_count
    for row, spans in zip(rows, find_repeated_spans([row.text for row in rows], width)):
        removed_positions = {pos for span in spans for pos in range(*span)}
        assert row.removed == spans
        assert row.kept_bytes == bytes(
            byte
            for pos, byte in enumerate((row.text or "").encode())
            if pos not in removed_positions
        )


@pytest.mark.usefixtures("split_keys")
def test_suffixes_are_ranked_in_lexicographic_order(spark):
    ranked = rank_suffixes(_table(spark), 25, Scratch(spark, "test")).collect()
    suffixes = [
        SEQUENCES[row.sequence][row.position :]
        for row in sorted(ranked, key=lambda row: row.rank)
    ]
    assert suffixes == sorted(
        symbols[pos:] for symbols in SEQUENCES for pos in range(len(symbols))
    )
    assert len({row.rank for row in ranked}) == len(ranked)


@pytest.mark.usefixtures("split_keys")
def test_longest_repeats_match_brute_force_up_to_max_depth(spark):
    prefixes = {
        (n, pos): symbols[pos : pos + 7]
        for n, symbols in enumerate(SEQUENCES)
        for pos in range(len(symbols))
    }
    actual = find_longest_repeats(_table(spark), 7, Scratch(spark, "test")).collect()
    assert {
        (row.sequence, pos): length
        for row in actual
        for pos, length in enumerate(row.matched)
    } == {
        key: max(
            len(os.path.commonprefix([prefix, prefixes[other_key]]))
            for other_key in prefixes
            if other_key != key
        )
        for key, prefix in prefixes.items()
    }


def test_merge_buckets_stay_balanced_and_scale_out_with_skewed_symbols(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_BUCKET", 500)
    rng = random.Random(3)
    sequences = [
        [rng.randrange(5000) if n % 3 else 7 for _ in range(100)] for n in range(300)
    ]
    df = create_local_df(
        spark, enumerate(sequences), "sequence bigint, symbols array<bigint>"
    )
    ranked = rank_suffixes(df, 3, Scratch(spark, "test")).toPandas().sort_values("rank")
    prefixes = [
        sequences[sequence_id][pos : pos + 3]
        for sequence_id, pos in zip(ranked["sequence"], ranked["position"])
    ]
    assert len(prefixes) == 30_000 and prefixes == sorted(prefixes)
    assert (
        np.bincount(ranked["rank"].to_numpy() >> suffix_array._BUCKET_SHIFT).max()
        < 1000
    )


def test_phrase_parsing_is_independent_of_chunk_size(monkeypatch):
    data = generate_text(random.Random(1), 2000).encode()
    expected = phrases.PhraseParser(400).parse(data)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 777)
    assert all(map(np.array_equal, phrases.PhraseParser(400).parse(data), expected))


def test_removes_only_repeats_of_at_least_400_bytes_with_edge_cases(spark):
    rng = random.Random(4)

    def make_passage(size: int) -> str:
        return generate_text(rng, size)[:size]

    near_threshold = [make_passage(size) for size in range(396, 405)]
    texts = [
        f"{make_passage(300)}{delimiter}{shared}{delimiter}{make_passage(50)}"
        for shared in near_threshold
        for delimiter in "<>"
    ]
    long = make_passage(3000)
    at_threshold = make_passage(400)
    short = make_passage(399)
    texts += [
        long,
        long,
        f"é{long[700:1100]}é",
        long[:1500] + "è" + long[1501:],
        at_threshold,
        at_threshold,
        short,
        short,
    ]
    texts += ["x" * 400, "y" * 401, "ab " * 140, make_passage(450) * 2]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "removed", "kept_bytes"]
    _assert_matches_brute_force(cleaned, len(rows), 400)


@pytest.mark.usefixtures("split_keys")
@pytest.mark.parametrize(("width", "depth"), [(16, 9), (41, 3)])
def test_overlapping_repeats_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch, width, depth
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", -1)
    monkeypatch.setattr(single_windows, "SNIPPETS_PER_GROUP", 20)
    monkeypatch.setattr(repeated_passages, "WINDOWS_PER_BLOCK", 70)
    rng = random.Random(width)
    fragments = [
        "".join(rng.choices("abé", k=rng.randrange(1, width))) for _ in range(8)
    ] + ["a" * 30, "ab" * 12]
    texts = [
        "".join(rng.choice(fragments)[rng.randrange(2) :] for _ in range(n % 9))
        for n in range(300)
    ]
    _assert_matches_brute_force(
        remove_repeated_passages(documents(spark, enumerate(texts)), width, depth),
        len(texts),
        width,
    )


def test_long_repetitive_text_keeps_only_unique_bytes(spark):
    docs = documents(
        spark, [(1, "<" + "a" * 1_000_000 + "|" + "word " * 200_000 + ">")]
    )
    (row,) = remove_repeated_passages(docs).collect()
    assert (row.removed, row.kept_bytes) == (
        [(1, 1_000_001), (1_000_002, 2_000_002)],
        b"<|>",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
