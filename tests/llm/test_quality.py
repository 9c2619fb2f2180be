import random

import numpy as np
import pytest

from remitwatch.frames import create_local_df
from remitwatch.llm.monotone_trees import fit_forest
from remitwatch.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.brute_force import compute_quality_counts
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _make_corpus(seed: int, num_docs: int) -> list[tuple[int, str]]:
    """Generate documents where even IDs are clean and odd IDs are corrupted with symbols or uppercasing."""
    rng = random.Random(seed)
    transforms = [str, lambda text: text.replace(" ", "### "), str, str.upper]
    return [
        (n, transforms[n % 4](generate_text(rng, rng.randint(60, 300))))
        for n in range(num_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (None, 0),
        (9001, 0),
        (9005, None),
        (9006, 0),
        (9006, 1),
        (0, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, _make_corpus(1, 200) + make_edge_case_rows())
    )
    return fit_quality_model(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), most_examples=150
    )


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    forest = fit_forest(features[:2000], labels[:2000], [0, 0, 0])
    assert ((forest.probability(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    rng = np.random.default_rng(1)
    features = rng.random((2000, 2))
    labels = (
        direction * (features[:, 0] - 0.5) + np.sin(20 * features[:, 0]) / 4
        > features[:, 1] - 0.5
    ).astype(int)
    grid = np.stack(
        np.meshgrid(np.linspace(-1, 2, 300), np.linspace(0, 1, 40)), axis=2
    ).reshape(-1, 2)
    forests = (
        fit_forest(features, labels, [constraint, 0]) for constraint in (0, direction)
    )
    unconstrained, constrained = (
        forest.probability(grid).reshape(40, -1) for forest in forests
    )
    assert (direction * np.diff(unconstrained)).min() < -0.1
    assert (direction * np.diff(constrained)).min() > -1e-12 and np.ptp(
        constrained[20]
    ) > 0.5


def test_counts_match_brute_force_with_edge_cases(spark, model):
    rng, alphabet = random.Random(2), ["a", "b", "é", "#", " ", " ", "\n", "\r", " "]
    rows = [
        (n, "".join(rng.choices(alphabet, k=n))) for n in range(300)
    ] + make_edge_case_rows(400_000)
    rows += [
        (1, " ".join([*map(str, range(num_unique)), *"x" * 25]))
        for num_unique in (24, 25)
    ] + [(2, "a b c\n" * 17)]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_quality(docs, model).select("text", "kept", *COUNT_COLUMNS).collect()
    assert len(scored) == len(rows)
    assert all(
        row[2:] == compute_quality_counts(row.text)
        and not (row.kept and row.base_failed)
        for row in scored
    )


def test_drops_held_out_low_quality_rows_and_preserves_clean_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, _make_corpus(2, 100) * 2))
    assert (
        drop_low_quality(docs, model).collect()
        == docs.where("doc_id % 2 = 0").collect()
    )


def test_untrained_model_applies_only_heuristic_filters(spark):
    empty_docs = documents(spark, [])
    untrained = fit_quality_model(empty_docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert (
        drop_low_quality(
            documents(spark, [*_make_corpus(3, 4), (5, "short")]), untrained
        ).count()
        == 4
    )
    assert score_quality(empty_docs, untrained).collect() == []
