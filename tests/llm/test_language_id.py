"""Language identification tests using three synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from remitwatch.frames import create_local_df
from remitwatch.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.llm.made_up import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = {"aa": SYLLABLES[:13], "bb": SYLLABLES[7:], "cc": list("ぬねのはひふへほ")}


def _make_corpus(seed: int, num_docs: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(LANGUAGES), weights=[8, 3, 1], k=num_docs)
    return [
        (n, generate_text(rng, rng.randint(1, max_words), LANGUAGES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        _make_corpus(1, 600, 100)
        + [(*row, None) for row in make_edge_case_rows()]
        + [(None, None, "aa"), (7, "12 34", "digits")]
    )
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    return fit_language_model(docs, LanguageSettings(most_passages=6000))


def test_identifies_language_of_held_out_documents(spark, model):
    predictions = identify_languages(
        create_local_df(spark, _make_corpus(2, 500, 200), SCHEMA), model
    )
    assert (
        model.languages == ("aa", "bb", "cc")
        and predictions.where("lang != lang_pred").count() <= 2
    )


def test_short_text_scores_are_calibrated_and_errors_are_rejected(spark, model):
    predictions = identify_languages(
        create_local_df(spark, _make_corpus(3, 2000, 3), SCHEMA), model
    ).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert predictions.lang_score.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[~predictions.lang_rejected].mean() > 0.96
        and is_correct[predictions.lang_rejected].mean() < 0.8
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 5_000, LANGUAGES['aa'])} {generate_text(rng, 400_000, LANGUAGES['bb'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_averaging_embeddings_matches_averaging_logits(model):
    texts = pa.array([text for _, text, _ in _make_corpus(5, 20, 30)])
    wide_model = replace(
        model, languages=model.languages * 6, output=np.tile(model.output, 6)
    )
    assert wide_model.logits(texts)[0][:, :3] == pytest.approx(
        model.logits(texts)[0], abs=1e-3
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, "12 € 🎁 ٣"), (2, "Ж")])
    )
    predictions = identify_languages(docs, model)
    assert predictions.columns == [
        *docs.columns,
        "lang_pred",
        "lang_score",
        "lang_rejected",
    ]
    for row in predictions.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.lang_score <= 1
        else:
            assert row[-3:] == ("und", 0.0, True)


def test_untrained_model_predicts_undetermined(spark):
    empty_docs = create_local_df(spark, [], SCHEMA)
    untrained = fit_language_model(empty_docs)
    assert identify_languages(documents(spark, [(1, "word")]), untrained).first()[
        2:
    ] == ("und", 0.0, True)
    assert identify_languages(empty_docs, untrained).collect() == []
