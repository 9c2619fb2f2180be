"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "|".join(["password", "passwd", "secret", "token", "api_?key"])
    case_insensitive_keywords = "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in keywords
    )
    rules = [
        (
            "assign",
            rf"""({case_insensitive_keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    is_low_quality = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        is_low_quality,
    )


def find_repeated_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by ``window_size``-byte substrings that repeat in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[offset : offset + window_size])
        for data in encoded_texts
        for offset in range(len(data) - window_size + 1)
    )
    result = []
    for data in encoded_texts:
        spans = []
        for offset in range(len(data) - window_size + 1):
            if hash_counts[hash(data[offset : offset + window_size])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + window_size))
        result.append(spans)
    return result


def shingle_bag(text: str | None) -> Counter:
    words = [word.lower() for word in words_of(text)]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def near_classes(texts: list[str | None], threshold: float = 0.8) -> list[int]:
    """Label each text with the lowest index in its connected component of near-duplicates.

    Every pair of texts that shares a shingle is compared.
    """
    bags = list(map(shingle_bag, texts))
    inverted_index = defaultdict(list)
    for doc_index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_index)
    labels = list(range(len(texts)))
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if (
            labels[left] != labels[right]
            and weighted_jaccard(bags[left], bags[right]) >= threshold
        ):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels
