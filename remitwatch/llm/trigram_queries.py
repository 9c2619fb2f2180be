"""Convert a regular expression to a Boolean query over the trigrams that every match must contain.

The analysis follows Cox, "Regular expression matching with a trigram index", 2012, using the syntax tree from
Python's regex parser. Trigrams are three UTF-8 bytes with ASCII letters lowercased, so queries ignore ASCII case.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Any

# Larger string sets are simplified to the constraints they imply. This can add false positives but never drops a match.
_MAX_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, query_type) else [query])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


def trigrams_in(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


def _contains_one_of(strings: Iterable[bytes]) -> Query:
    return _combine_queries(
        AnyOf,
        (
            _combine_queries(AllOf, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in strings
        ),
    )


@dataclass(frozen=True)
class _Matches:
    """Summary of a pattern's matches: their possible prefixes and suffixes, and a query they all satisfy.

    If ``exact`` is true, ``starts`` and ``ends`` both hold the complete set of matching strings.
    """

    starts: frozenset[bytes] = frozenset([b""])
    ends: frozenset[bytes] = frozenset([b""])
    query: Query = MATCH_ALL
    exact: bool = False

    @classmethod
    def exactly(cls, strings: Iterable[bytes]) -> "_Matches":
        strings = frozenset(strings)
        matches = cls(strings, strings, exact=True)
        return matches if len(strings) <= _MAX_STRINGS else matches.loosened()

    def loosened(self) -> "_Matches":
        """Move all trigrams into the query, keeping only two-byte prefixes and suffixes for later concatenation."""
        query = _combine_queries(
            AllOf,
            [self.query, _contains_one_of(self.starts), _contains_one_of(self.ends)],
        )
        affix_sets = frozenset(text[:2] for text in self.starts), frozenset(
            text[-2:] for text in self.ends
        )
        return _Matches(
            *(
                affixes if len(affixes) <= _MAX_STRINGS else frozenset([b""])
                for affixes in affix_sets
            ),
            query,
        )

    def then(self, other: "_Matches") -> "_Matches":
        concatenated = frozenset(
            suffix + prefix for suffix in self.ends for prefix in other.starts
        )
        if self.exact and other.exact:
            return _Matches.exactly(concatenated)
        query = _combine_queries(
            AllOf, [self.query, other.query, _contains_one_of(concatenated)]
        )
        return _Matches(
            concatenated if self.exact else self.starts,
            concatenated if other.exact else other.ends,
            query,
        ).loosened()

    def otherwise(self, other: "_Matches") -> "_Matches":
        if self.exact and other.exact:
            return _Matches.exactly(self.starts | other.starts)
        left, right = self.loosened(), other.loosened()
        return _Matches(
            left.starts | right.starts,
            left.ends | right.ends,
            _combine_queries(AnyOf, [left.query, right.query]),
        )


def _analyze_char_class(members: list[tuple[Any, Any]]) -> _Matches:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return _Matches()
    ranges = [
        (
            range(value, value + 1)
            if opcode is syntax.LITERAL
            else range(value[0], value[1] + 1)
        )
        for opcode, value in members
    ]
    if sum(map(len, ranges)) > _MAX_STRINGS // 2:
        return _Matches()
    return _Matches.exactly(
        chr(code).encode(errors="surrogatepass").lower()
        for codes in ranges
        for code in codes
    )


def _analyze_repeat(min_count: int, max_count: int, body: _Matches) -> _Matches:
    if min_count == 0:
        return body.otherwise(_analyze_sequence([])) if max_count == 1 else _Matches()
    unrolled = reduce(_Matches.then, [body] * min(min_count, 3))
    if min_count == max_count <= 3:
        return unrolled
    return unrolled.loosened()


def _analyze_node(opcode: Any, value: Any) -> _Matches:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.BRANCH:
            return reduce(_Matches.otherwise, map(_analyze_sequence, value[1]))
        case syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return _analyze_sequence(value[3])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(value[0], value[1], _analyze_sequence(value[2]))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _analyze_sequence([])
    return _Matches()


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _Matches:
    return reduce(
        _Matches.then, (_analyze_node(*node) for node in nodes), _Matches.exactly([b""])
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text in which ``pattern`` matches under `re.ASCII`.

    Falls back to `MATCH_ALL` when no required trigrams can be derived.
    """
    return _analyze_sequence(syntax.parse(pattern, re.ASCII)).loosened().query
