import os
import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from remitwatch.frames import create_local_df
from remitwatch.llm.token_counts import (
    BoundaryRule,
    count_field_tokens,
    count_section_tokens,
)
from remitwatch.llm.tokens import Encoder
from tests.llm.made_up import documents, make_edge_case_rows, with_conflicting_columns


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("the's \n\t1é🎁 \x1c\x85"))
@example("a<|endoftext|>b")
@example(" " * 1_100_000 + "a")
def test_ids_and_spans_match_tokenizers_library(encoder, tokenizer, text):
    expected = tokenizer.encode(text, add_special_tokens=False)
    assert encoder.ids(text).tolist() == expected.ids
    assert list(zip(*encoder.spans(text))) == expected.offsets


@pytest.mark.parametrize("rule", BoundaryRule)
@pytest.mark.parametrize("separator", ["", " \n "])
def test_assigns_tokens_to_fields_by_boundary_rule(
    spark, encoder, tokenizer, rule, separator
):
    rng, fields = random.Random(3), ["a", "b", "c"]
    fragments = ["inter", "nation", "al", " ", "th", "e", "🎁", "é"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) or None for _ in fields]
        for _ in range(200)
    ]
    df = create_local_df(spark, rows, "a string, b string, c string")
    actual = count_field_tokens(df, fields, encoder, separator, rule).collect()
    for row in actual:
        text, expected = separator.join(row[name] or "" for name in fields), Counter()
        assert [text[section.start : section.end] for section in row.sections] == [
            row[name] or "" for name in fields
        ]
        for start, end in tokenizer.encode(text).offsets:
            overlaps = [
                min(end, section.end) - max(start, section.start)
                for section in row.sections
            ]
            candidates = [i for i, overlap in enumerate(overlaps) if overlap > 0] or [
                -1
            ]
            expected[
                {
                    "first": candidates[0],
                    "last": candidates[-1],
                    "largest_overlap": max(candidates, key=overlaps.__getitem__),
                }[rule]
            ] += 1
        assert [section.n_tokens for section in row.sections] == [
            expected[0],
            expected[1],
            expected[2],
        ]
        assert (row.n_between, row.n_tokens) == (expected[-1], expected.total())
    assert any(row.n_crossing for row in actual)


def test_section_counts_sum_to_document_total_with_edge_cases(
    spark, encoder, tokenizer
):
    rows = [(1, "🎁 one\n\n\ntwo\n"), *make_edge_case_rows(400_000)]
    docs = with_conflicting_columns(documents(spark, rows))
    token_counts = count_section_tokens(docs.withColumn("n_tokens", docs.text), encoder)
    assert token_counts.columns == [*docs.columns, "n_tokens", "n_crossing", "sections"]
    actual = token_counts.collect()
    assert len(actual) == len(rows) and [
        section[:2] for section in actual[0].sections
    ] == [(0, 8), (8, 12)]
    for row in actual:
        assert (
            row.n_tokens
            == sum(section.n_tokens for section in row.sections)
            == len(tokenizer.encode(row.text or ""))
        )
        assert (row.sections[0].start, row.sections[-1].end) == (0, len(row.text or ""))


def test_uses_native_offsets_when_tokenizer_drops_whitespace(spark):
    word_encoder = Encoder.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    (row,) = count_section_tokens(
        documents(spark, [(1, "The   cat\nsat")]), word_encoder
    ).collect()
    assert [section.n_tokens for section in row.sections] == [2, 1]


def test_empty_input_returns_no_counts(spark, encoder):
    assert count_section_tokens(documents(spark, []), encoder).collect() == []
