import math
import random
from collections import Counter, defaultdict

import pytest

from remitwatch.frames import create_local_df
from remitwatch.llm.mixing import Corpus, MixSettings
from remitwatch.llm.queries import assign_round_robin_weights
from remitwatch.operators import skew
from tests.llm.brute_force import words_of
from tests.llm.made_up import make_edge_case_rows, with_conflicting_columns

SMALL_BLOCKS = MixSettings(block_words=16)


def _docs(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, text string, source string")


def _rows() -> list[tuple]:
    rng = random.Random(9)
    sources = ["a"] * 6 + ["B"] * 3 + ["é", "￮", "🎁", None, None]
    return [(n, "w " * rng.randrange(60), rng.choice(sources)) for n in range(300)] + [
        (300, None, "blank")
    ]


def _compute_expected_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            [3, 1, 2] * len(sizes),
        )
    )
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if scale * weights[source] > 2 * size
        }
        if over_cap == capped:
            return {
                source: scale * weight for source, weight in weights.items()
            } | capped
        capped = over_cap


@pytest.fixture(scope="module")
def mix(spark) -> list:
    corpus = Corpus(_docs(spark, _rows()))
    return sorted(
        corpus.schedule(
            corpus.targets(assign_round_robin_weights(corpus.sources)), SMALL_BLOCKS
        )
        .drop("row")
        .collect()
    )


def test_each_slot_holds_one_contiguous_single_source_block(mix):
    slot_sizes, slot_sources = Counter(), {}
    for row in mix:
        assert (
            row.slot_offset == slot_sizes[row.slot]
            and slot_sources.setdefault(row.slot, row.source) == row.source
        )
        slot_sizes[row.slot] += row.words
    assert max(slot_sizes.values()) == 16
    assert (
        max(
            Counter(
                slot_sources[slot] for slot, size in slot_sizes.items() if size < 16
            ).values()
        )
        == 1
    )


def test_every_prefix_of_mix_approximates_target_weights(mix):
    targets = _compute_expected_targets(_rows())
    word_counts = Counter()
    for row in mix:
        word_counts[row.source] += row.words
        progress = word_counts.total() / sum(targets.values())
        deviations = (
            progress * target - word_counts[source]
            for source, target in targets.items()
        )
        assert max(map(abs, deviations)) < 4 * 16


def test_epoch_samples_each_word_once_before_next_epoch_starts(mix):
    sampled_positions = defaultdict(list)
    for row in mix:
        assert row.epoch == 0 or sampled_positions[row.doc_id, 0] == list(
            range(row.size)
        )
        sampled_positions[row.doc_id, row.epoch] += range(
            row.first_word, row.first_word + row.words
        )
    assert all(
        positions == list(range(len(positions)))
        for positions in sampled_positions.values()
    )


@pytest.mark.usefixtures("split_keys")
def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, monkeypatch):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", -1)
    corpus = Corpus(_docs(spark, _rows()[::-1]).repartition(3))
    schedule = corpus.schedule(
        corpus.targets(assign_round_robin_weights(corpus.sources)), SMALL_BLOCKS
    )
    assert sorted(schedule.drop("row").collect()) == mix


def test_reaches_targets_within_two_epochs_with_edge_cases(spark):
    rows = _rows() + [(*row, "a") for row in make_edge_case_rows(3000)]
    docs = with_conflicting_columns(_docs(spark, rows))
    corpus = Corpus(docs)
    expected = _compute_expected_targets(rows)
    targets = corpus.targets(assign_round_robin_weights(corpus.sources))
    schedule = corpus.schedule(targets)
    usage = corpus.usage(targets, schedule).collect()
    word_counts = Counter()
    assert Counter(row[:2] for row in usage) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )
    for row in usage:
        assert row.taken <= 2 * row.size and row.target == pytest.approx(
            expected[row.source]
        )
        word_counts[row.source] += row.taken
    assert word_counts == {
        source: math.floor(target) for source, target in expected.items()
    }

    mixed = corpus.documents(schedule)
    expected_ids = (
        row.doc_id
        for row in usage
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    )
    assert mixed.dtypes == docs.dtypes and Counter(
        row.doc_id for row in mixed.collect()
    ) == Counter(expected_ids)


def test_unweighted_sources_get_zero_target_even_when_others_are_exhausted(spark):
    corpus = Corpus(
        _docs(spark, [(1, "one two", "small"), (2, "w " * 1_500_000, "unweighted")])
    )
    targets = corpus.targets(
        create_local_df(
            spark, [("small", 1), ("absent", 5)], "source string, weight int"
        )
    )
    assert sorted(targets.collect()) == [
        ("small", 2, 4.0),
        ("unweighted", 1_500_000, 0.0),
    ]


def test_empty_input_returns_empty_mix(spark):
    corpus = Corpus(_docs(spark, []))
    targets = corpus.targets(assign_round_robin_weights(corpus.sources))
    assert corpus.usage(targets, corpus.schedule(targets)).collect() == []
