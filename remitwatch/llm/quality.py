"""Quality filtering: two heuristic rules, then monotonic boosted trees over document-level statistics.

Words are delimited by ASCII whitespace.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.monotone_trees import BoostingSettings, Forest, fit_forest
from remitwatch.llm.rows import sample_labelled_docs, sanitized_text, with_struct_fields
from remitwatch.llm.texts import (
    DIGIT,
    LETTER_OR_NOT_ASCII,
    NOT_SPACE,
    STARTS_CHARACTER,
    Words,
    byte_lookup_table,
    to_list_array,
    factorize,
    apply_text_kernel,
    bounds_to_segment_ids,
    to_struct_array,
    segment_sums,
    utf8_bytes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Constraint on the quality score as each feature grows: 1 non-decreasing, -1 non-increasing, 0 unconstrained.
MONOTONE_CONSTRAINTS = {
    "words": 1,
    "word_length": 0,
    "words_per_line": 0,
    "distinct_word_share": 0,
    "digit_share": 0,
    "punctuation_share": -1,
    "capital_share": -1,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
}

_CHARACTER_CLASSES = {
    "word_chars": STARTS_CHARACTER,
    "n_symbols": byte_lookup_table(b"#*$%&|<>"),
    "n_capitals": byte_lookup_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": DIGIT,
    "n_punctuation": NOT_SPACE & ~DIGIT & ~LETTER_OR_NOT_ASCII,
}
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_QUALITY_SCHEMA = (
    "".join(f"{name} bigint, " for name in _REPORTED_COUNTS)
    + "base_failed boolean, kept boolean, quality_score double"
)


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    counts = {"n_words": np.diff(words.bounds)}
    vocab_bytes, word_bounds = utf8_bytes(words.vocabulary)
    for name, lookup_table in _CHARACTER_CLASSES.items():
        counts[name] = segment_sums(
            segment_sums(lookup_table.take(vocab_bytes), word_bounds)[words.ids],
            words.bounds,
        )
    line_counts = map(_count_lines, texts.cast(pa.large_binary()).to_pylist())
    counts["n_lines"], counts["n_dup_lines"] = map(np.array, zip(*line_counts))

    text_ids = bounds_to_segment_ids(words.bounds)
    vocab_size = len(words.vocabulary)
    unigram_ids = factorize(text_ids * vocab_size + words.ids)
    counts["n_distinct"] = np.rint(
        segment_sums(1 / np.bincount(unigram_ids)[unigram_ids], words.bounds)
    )
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_ids = factorize(
        factorize(unigram_ids[starts] * vocab_size + words.ids[starts + 1]) * vocab_size
        + words.ids[starts + 2]
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    counts["n_repeat_words"] = segment_sums(is_repeated, words.bounds)
    return counts


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    columns = {
        "words": counts["n_words"],
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "distinct_word_share": ratio("n_distinct", "n_words"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }
    return np.column_stack([columns[name] for name in MONOTONE_CONSTRAINTS])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a model of ``labels.quality`` (1 is good) on at most ``most_examples`` distinct labelled texts.

    Features are collected to the driver, not the texts. With no labels, the model keeps every document that passes
    the heuristic rules.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _features(_count(texts)).ravel(),
            np.arange(len(texts) + 1) * len(MONOTONE_CONSTRAINTS),
        )

    features = apply_text_kernel(
        extract_features, "array<double>", F.col("text")
    ).alias("features")
    examples = (
        sample_labelled_docs(docs, labels, "quality", most_examples)
        .select(features, "label")
        .distinct()
    )
    table = (
        examples.orderBy(F.xxhash64("features", "label")).limit(most_examples).toArrow()
    )
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(MONOTONE_CONSTRAINTS))
    )
    return fit_forest(
        matrix, table["label"].to_numpy(), list(MONOTONE_CONSTRAINTS.values()), settings
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``kept``, the model's ``quality_score`` and the following text statistics.

    - ``n_words`` and ``word_chars``: words and the code points in them
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty texts) or more than
    `MAX_REPEAT_PERCENT` percent repeated words. Otherwise it is kept if it scores at least ``min_score``. Rows are
    scored independently, so duplicates get the same result. Input columns pass through unless they share a name
    with an output column.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = _count(texts)
        score = model.probability(_features(counts))
        n_words = counts["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        reported_counts = {name: counts[name] for name in _REPORTED_COUNTS}
        return to_struct_array(
            **reported_counts,
            base_failed=failed,
            kept=~failed & (score >= min_score),
            quality_score=score,
        )

    return with_struct_fields(
        docs, apply_text_kernel(score_batch, _QUALITY_SCHEMA, sanitized_text())
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as ``kept``, with their original columns."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return score_quality(packed, model, min_score).where("kept").select("row.*")
