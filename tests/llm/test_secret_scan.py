"""Secret scanning tests. All credentials used here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from remitwatch.llm.trigram_queries import AllOf, Query, build_trigram_query
from tests.llm.made_up import documents

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "ab", "Abc", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:B)"]
    ),
    lambda subpatterns: st.lists(subpatterns, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, subpatterns, subpatterns)
    | st.builds(
        "({}){}".format,
        subpatterns,
        st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}", "+?"]),
    ),
    max_leaves=7,
)


def _matches_query(text: str, query: Query) -> bool:
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        _matches_query(text, subquery) for subquery in query.parts
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    query = build_trigram_query(pattern)
    rng = random.Random(0)
    texts = (
        "".join(rng.choices(["a", "b", "ab", "Abc", "é", "B", " "], k=6))
        for _ in range(100)
    )
    assert all(
        _matches_query(match[0], query)
        for text in texts
        for match in re.finditer(pattern, text, re.ASCII)
    )
