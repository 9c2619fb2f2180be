"""Toxicity scoring tests. All "toxic" words are synthetic and start with "zorg"."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitwatch.frames import create_local_df
from remitwatch.llm.segments import ExtremeValues, find_score_segments
from remitwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.made_up import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def _make_text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_text(rng, rng.randint(40, 200)).split()
    words += ["Zorg" + suffix for suffix in rng.choices(SYLLABLES, k=4 * is_toxic)]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    docs = documents(
        spark,
        [(n, _make_text(rng, n % 5 == 0)) for n in range(400)] + make_edge_case_rows(),
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(None, 1), (9001, 1), (9005, None), (9006, 0), (9006, 1), (1, 0)]
    return fit_toxicity_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(create_local_df(spark, labels, LABEL_SCHEMA)),
    )


def _find_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    spans = [
        (sum(scores[low:high]), low - high, low, high)
        for low, high in combinations(range(start, end + 1), 2)
    ]
    max_score, _, low, high = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *_find_maximal_segments(scores, start, low),
            (low, high, max_score),
            *_find_maximal_segments(scores, high, end),
        ]
        if max_score > 0
        else []
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_score_segments(np.array(scores, float)) == _find_maximal_segments(
        scores, 0, len(scores)
    )


def test_p_values_are_calibrated_on_random_sequences():
    sequences = np.random.default_rng(0).normal(-2, 2, (2000, 300))
    segment_scores = [
        np.array([score for _, _, score in find_score_segments(scores)])
        for scores in sequences
    ]
    distribution = ExtremeValues.fit(
        np.concatenate(segment_scores[:1000]), 1000 * 300, single_score=4
    )
    p_values = np.exp(
        -distribution.surprise(
            np.array([scores.max() for scores in segment_scores[1000:]]), 300
        )
    )
    assert 0.02 < (p_values < 0.05).mean() < 0.08


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(6)
    scored = score_toxicity(
        documents(spark, [(n, _make_text(rng, n % 2)) for n in range(200)]), model
    ).collect()
    assert sum((row.toxicity >= 0.7) == row.doc_id % 2 for row in scored) >= 198


def test_locates_each_toxic_passage_in_long_text(spark, model):
    rng = random.Random(7)
    toxic_passages = [
        "ZORGba, “zorgku” la zorgunseen zorgmi",
        "zorgta—zorgti zorgsa zorgse",
    ]
    text = f"🎁é {generate_text(rng, 5000)} {toxic_passages[0]}! {generate_text(rng, 400_000)} {toxic_passages[1]}"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert (
        row.toxicity >= 0.7
        and [text[passage.start : passage.end] for passage in row.toxic_passages]
        == toxic_passages
    )


def test_edge_cases_are_non_toxic_and_empty_texts_score_lowest(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored = score_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "toxicity", "toxic_passages"]
    rows = scored.collect()
    assert len(rows) == len(make_edge_case_rows()) and not any(
        row.toxic_passages for row in rows
    )
    assert max(row.toxicity for row in rows) < 0.7
    assert {row.toxicity for row in rows if not row.text} == {
        min(row.toxicity for row in rows)
    }


def test_untrained_model_returns_neutral_score(spark):
    empty_docs = documents(spark, [])
    untrained = fit_toxicity_model(empty_docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert (
        score_toxicity(documents(spark, [(1, "zorg")]), untrained).first().toxicity
        == 0.5
    )
    assert score_toxicity(empty_docs, untrained).collect() == []
