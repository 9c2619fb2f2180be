import random
from collections import Counter

import numpy as np
import pytest

from remitwatch.llm import near_dedup
from remitwatch.llm.bag_minhash import Bags
from remitwatch.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from remitwatch.llm.texts import sizes_to_bounds, splitmix64_mix
from remitwatch.operators import skew
from tests.llm.brute_force import near_classes, weighted_jaccard
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def _compute_signatures(bags: list[Counter], num_slots: int) -> np.ndarray:
    items = np.array([item for bag in bags for item in bag.elements()], np.uint64)
    return Bags.of(
        splitmix64_mix(items), sizes_to_bounds([bag.total() for bag in bags])
    ).signatures(num_slots)


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _make_edge_case_texts() -> list[str]:
    """Generate near-threshold variants, chained edits, and texts that share a prefix or differ only in repeat count."""
    rng = random.Random(10)
    base = generate_text(rng, 120)
    prefix = generate_text(rng, 100)
    line = generate_text(rng, 8) + "\n"
    suffix = generate_text(rng, 40)
    texts = [_apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(60)]
    texts += [_apply_random_edits(rng, text, 1) for text in texts[:30]] + [
        generate_text(rng, 100)
    ]
    for _ in range(25):
        texts.append(_apply_random_edits(rng, texts[-1], 2))
    texts += [f"{prefix} {generate_text(rng, rng.randint(8, 40))}" for _ in range(60)]
    texts += [line * repeats + suffix for repeats in (2, 3, 12)] + [base.upper(), base]
    exact_threshold_words = generate_text(rng, 104).split()
    return texts + [" ".join(exact_threshold_words[:size]) for size in (104, 84, 67)]


@pytest.mark.parametrize(
    ("bag", "other"),
    [
        ({1: 1, 2: 1}, {2: 1, 3: 1}),
        ({1: 3}, {1: 4}),
        ({1: 700, 2: 5, 3: 1}, {1: 300, 2: 90}),
        ({1: 5}, {2: 5}),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(bag, other):
    signature, other_signature = _compute_signatures(
        [Counter(bag), Counter(other)], 4096
    )
    assert (signature == other_signature).mean() == pytest.approx(
        weighted_jaccard(Counter(bag), Counter(other)), abs=0.025
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = Counter({1: 1, 2: 19})
    batch_signatures = _compute_signatures(
        [Counter(range(30_000)), Counter(), bag], 192
    )
    assert (
        np.array_equal(batch_signatures[2], _compute_signatures([bag], 192)[0])
        and np.isinf(batch_signatures[1]).all()
    )


@pytest.mark.parametrize(
    "one_bucket", [False, True], ids=["banded", "all in one bucket, nothing broadcast"]
)
def test_clusters_match_connected_components_of_similar_pairs(
    spark, monkeypatch, one_bucket
):
    if one_bucket:
        monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", -1)
        monkeypatch.setattr(
            near_dedup,
            "band_keys",
            lambda signatures, bands: np.tile(np.arange(bands), (len(signatures), 1)),
        )
    texts = _make_edge_case_texts()
    cluster_ids = near_classes(texts)
    actual = cluster_near_duplicates(documents(spark, enumerate(texts))).drop("row_key")
    expected = [
        (n, cluster_id, cluster_ids.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]
    assert sorted(actual.collect()) == expected


@pytest.mark.usefixtures("split_keys")
def test_keeps_one_full_row_per_cluster_with_edge_cases_and_skew(spark):
    edge_rows = make_edge_case_rows(400_000)
    short_rows = [
        (1, "two words"),
        (2, "Two  words"),
        (3, "two words more"),
        *[(4, "hot")] * 300,
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*edge_rows, *short_rows, (9900, edge_rows[4][1] + " and more")]
        )
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [
        edge_rows[0],
        *edge_rows[3:6],
        edge_rows[7],
        edge_rows[9],
        edge_rows[10],
        short_rows[0],
        *short_rows[2:4],
    ]
    assert Counter(row[:2] for row in deduped.collect()) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
