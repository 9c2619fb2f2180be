"""Passage-based toxicity scoring, so that a short toxic passage is not diluted by a long, clean document.

1. Score each word by its log-odds of coming from a toxic text. A Dirichlet prior centred on the word's stem
   smooths the estimates for rare inflections. All neutral words share a slightly negative background score.
2. Find every maximal-scoring segment with a linear scan.
3. Fit an extreme-value distribution to the segments of clean texts to test passage significance given text length.
4. Convert the total surprisal of a text's passages to a probability with logistic regression.

The last two steps are fitted on out-of-fold scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.monotone_trees import logistic
from remitwatch.llm.rows import sample_labelled_docs, sanitized_text, with_struct_fields
from remitwatch.llm.segments import ExtremeValues, find_score_segments
from remitwatch.llm.texts import (
    DIGIT,
    LETTER_OR_NOT_ASCII,
    STARTS_CHARACTER,
    Words,
    sizes_to_bounds,
    iter_chunks,
    to_list_array,
    only_letters_and_digits,
    apply_text_kernel,
    bounds_to_segment_ids,
    to_struct_array,
    segment_sums,
    utf8_bytes,
    word_starts,
)
from remitwatch.storage import Scratch

# Word prefix lengths in characters, from least to most specific. None means the whole word.
_PREFIX_LENGTHS = (4, 5, 6, 7, None)
_WORD_BYTES = LETTER_OR_NOT_ASCII | DIGIT


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity model.

    Training is limited to ``most_examples`` labelled ids and the ``most_forms`` most frequent word prefixes.
    ``prior_texts`` is the weight of a prefix's prior, as a pseudo-count of texts. A prefix gets its own score if
    its likelihood-ratio statistic against that prior reaches ``least_evidence``. ``significance`` is the maximum
    p-value of a significant passage.
    """

    most_examples: int = 100_000
    most_forms: int = 300_000
    folds: int = 5
    prior_texts: float = 1.0
    least_evidence: float = 16.0
    significance: float = 0.05


def _split_words(texts: pa.Array) -> Words:
    return Words.of(only_letters_and_digits(texts), _WORD_BYTES)


def _word_prefixes(words: pa.Array, length: int | None) -> pa.Array:
    return words if length is None else pc.utf8_slice_codeunits(words, 0, length)


@dataclass(frozen=True)
class Lexicon:
    """Significant word prefixes and their toxic shares, by prefix length. Other prefixes back off to their stem."""

    forms: tuple[pa.Array, ...]
    shares: tuple[np.ndarray, ...]
    overall_share: float
    background: float = 0.0

    def toxic_shares(self, words: pa.Array) -> np.ndarray:
        result = np.full(len(words), self.overall_share)
        for length, prefixes, shares in zip(_PREFIX_LENGTHS, self.forms, self.shares):
            prefix_idx = (
                pc.index_in(_word_prefixes(words, length), prefixes)
                .fill_null(-1)
                .to_numpy()
            )
            result[prefix_idx >= 0] = shares[prefix_idx[prefix_idx >= 0]]
        return result

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of lowercase words, replacing values below 1 with the background score."""
        shares = self.toxic_shares(words)
        log_odds = np.log(
            shares / (1 - shares) * (1 - self.overall_share) / self.overall_share
        )
        return np.where(log_odds >= 1, log_odds, self.background)

    def segments(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the maximal-scoring segments as (per-text bounds, start word indices, end word indices, scores)."""
        word_scores = self.scores(pc.utf8_lower(words.vocabulary))[words.ids]
        segment_counts = np.zeros(len(words.bounds) - 1, np.int64)
        all_segments = []
        for text_idx in np.flatnonzero(segment_sums(word_scores > 0, words.bounds)):
            segments = find_score_segments(
                word_scores[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            )
            segment_counts[text_idx] = len(segments)
            all_segments += segments
        starts, ends, segment_scores = np.array(all_segments).reshape(-1, 3).T
        return (
            sizes_to_bounds(segment_counts),
            starts.astype(np.int64),
            ends.astype(np.int64),
            segment_scores.copy(),
        )


def _compute_evidence(
    surprisal: np.ndarray, bounds: np.ndarray, significance: float
) -> np.ndarray:
    """Return log1p of each text's total surprisal over significant passages, falling back to its top passage."""
    max_surprisal = np.zeros(len(bounds) - 1)
    np.maximum.at(max_surprisal, bounds_to_segment_ids(bounds), surprisal)
    return np.log1p(
        np.maximum(
            max_surprisal,
            segment_sums(surprisal * (surprisal >= -np.log(significance)), bounds),
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    clean_law: ExtremeValues
    significance: float
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.Array:
        texts = only_letters_and_digits(texts)
        words = Words.of(texts, _WORD_BYTES)
        bounds, first_word, end_word, scores = self.lexicon.segments(words)
        text_idx = bounds_to_segment_ids(bounds)
        surprisal = self.clean_law.surprise(scores, np.diff(words.bounds)[text_idx])
        probabilities = logistic(
            self.intercept
            + self.slope * _compute_evidence(surprisal, bounds, self.significance)
        )

        data, byte_bounds = utf8_bytes(texts)
        is_char_start = STARTS_CHARACTER.take(data)
        word_offsets = np.flatnonzero(
            word_starts(_WORD_BYTES.take(data), byte_bounds)[is_char_start]
        )
        text_offsets = sizes_to_bounds(pc.utf8_length(texts).to_numpy())[text_idx]
        first_word = words.bounds[text_idx] + first_word
        last_word = words.bounds[text_idx] + end_word - 1
        end_offsets = (
            word_offsets[last_word]
            + pc.utf8_length(words.vocabulary.take(words.ids[last_word])).to_numpy()
        )
        passages = to_struct_array(
            start=word_offsets[first_word] - text_offsets,
            end=end_offsets - text_offsets,
            log_odds=scores,
            p_value=np.exp(-surprisal),
        )
        is_significant = surprisal >= -np.log(self.significance)
        passage_lists = to_list_array(
            passages.filter(is_significant),
            sizes_to_bounds(segment_sums(is_significant, bounds)),
        )
        return to_struct_array(toxicity=probabilities, toxic_passages=passage_lists)


def _near_duplicate_key(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), shared by exact duplicates and most near-duplicates."""
    shingles, bounds = Words.of(texts).shingles(5)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, bounds_to_segment_ids(bounds), shingles.view(np.int64))
    return pa.array(min_hashes)


def _count_batch_prefixes(
    batch: pa.RecordBatch, count_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    words = _split_words(batch["text"])
    lowercase_vocab = pc.utf8_lower(words.vocabulary).cast(pa.string())
    text_idx = bounds_to_segment_ids(words.bounds)
    col_idx = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
    for level, length in enumerate(_PREFIX_LENGTHS):
        prefixes = _word_prefixes(lowercase_vocab, length).dictionary_encode()
        num_prefixes = len(prefixes.dictionary)
        row_idx, prefix_idx = np.divmod(
            pc.unique(
                text_idx * num_prefixes + prefixes.indices.to_numpy()[words.ids]
            ).to_numpy(),
            num_prefixes,
        )
        counts = np.bincount(
            col_idx[row_idx] * num_prefixes + prefix_idx,
            minlength=len(count_cols) * num_prefixes,
        ).reshape(len(count_cols), num_prefixes)
        yield pa.record_batch(
            [np.full(num_prefixes, level), prefixes.dictionary, *counts],
            ["level", "form", *count_cols],
        )


def _count_prefixes(examples: DataFrame, settings: ToxicitySettings) -> pa.Table:
    """Return document frequencies for the most frequent prefixes, with one column per ``2 * fold + label``."""
    count_cols = [f"texts_{col_idx}" for col_idx in range(2 * settings.folds)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield from _count_batch_prefixes(batch[chunk], count_cols)

    partial_counts = examples.mapInArrow(
        count_partition,
        ", ".join(
            ["level bigint", "form string", *(f"{c} bigint" for c in count_cols)]
        ),
    )
    totals = partial_counts.groupBy("level", "form").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    doc_freq = sum(map(F.col, count_cols))
    return (
        totals.where(doc_freq > 1)
        .orderBy(doc_freq.desc(), "level", "form")
        .limit(settings.most_forms)
        .toArrow()
    )


def _fit_lexicon(
    counts: pa.Table, folds: list[int], settings: ToxicitySettings
) -> Lexicon:
    clean_counts, toxic_counts = (
        sum(counts[f"texts_{2 * fold + label}"].to_numpy() for fold in folds)
        for label in (0, 1)
    )
    levels = counts["level"].to_numpy()
    all_prefixes = counts["form"].combine_chunks()
    is_word = levels == len(_PREFIX_LENGTHS) - 1
    lexicon = Lexicon(
        (),
        (),
        (toxic_counts[is_word].sum() + 1)
        / ((toxic_counts + clean_counts)[is_word].sum() + 2),
    )
    for level in range(len(_PREFIX_LENGTHS)):
        level_mask = (levels == level) & (toxic_counts + clean_counts > 0)
        prefixes = all_prefixes.filter(level_mask)
        observed = np.array([clean_counts[level_mask], toxic_counts[level_mask]])
        backoff_shares = lexicon.toxic_shares(prefixes)
        doc_freq = observed.sum(axis=0)
        expected = np.array([1 - backoff_shares, backoff_shares]) * doc_freq
        is_significant = (
            2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
            >= settings.least_evidence
        )
        # Keep half the prior weight on the overall share to avoid recounting the same texts at every level.
        prior = settings.prior_texts * (backoff_shares + lexicon.overall_share) / 2
        shares = ((observed[1] + prior) / (doc_freq + settings.prior_texts))[
            is_significant
        ]
        lexicon = Lexicon(
            (*lexicon.forms, prefixes.filter(is_significant)),
            (*lexicon.shares, shares),
            lexicon.overall_share,
        )

    is_background = lexicon.scores(all_prefixes.filter(is_word)) <= 0
    rate_in_toxic, rate_in_clean = (
        (freq[is_word][is_background].sum() + 1) / (freq[is_word].sum() + 1)
        for freq in (toxic_counts, clean_counts)
    )
    return Lexicon(
        lexicon.forms,
        lexicon.shares,
        lexicon.overall_share,
        float(np.log(rate_in_toxic / rate_in_clean)),
    )


def _held_out_segments(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Return each example's label, word count and out-of-fold segment scores."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for rows in (
                    fold_batch[chunk] for chunk in iter_chunks(fold_batch["text"])
                ):
                    words = _split_words(rows["text"])
                    bounds, _, _, scores = lexicon.segments(words)
                    columns = [
                        rows["family"],
                        rows["label"],
                        np.diff(words.bounds),
                        to_list_array(scores, bounds),
                    ]
                    yield pa.record_batch(
                        columns, ["family", "label", "words", "scores"]
                    )

    return examples.mapInArrow(
        score_partition, "family bigint, label int, words bigint, scores array<double>"
    )


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a weakly L2-regularised logistic regression with damped Newton steps and return (intercept, slope)."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(100):
        probabilities = logistic(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` from the labelled ``docs``. With no labels, every text scores 0.5.

    Examples are deduplicated by near-duplicate key and label, since a heavily duplicated toxic text would inflate
    the scores of all its words.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = sample_labelled_docs(docs, labels, "toxic", settings.most_examples)
    duplicate_groups = sample.withColumn(
        "family", apply_text_kernel(_near_duplicate_key, "bigint", F.col("text"))
    ).groupBy("family", "label")
    fold = F.pmod(F.xxhash64("family"), F.lit(settings.folds))
    examples = scratch.keep(
        duplicate_groups.agg(F.min("text").alias("text")).withColumn("fold", fold)
    )

    counts = _count_prefixes(examples, settings)
    folds = list(range(settings.folds))
    fold_lexicons = [
        _fit_lexicon(counts, folds[:fold] + folds[fold + 1 :], settings)
        for fold in folds
    ]
    scored_examples = _held_out_segments(examples, fold_lexicons).orderBy(
        F.xxhash64("family"), "label"
    )
    held_out = scored_examples.limit(settings.most_examples).toArrow()
    scratch.release(examples)

    score_lists, targets, word_counts = held_out["scores"].combine_chunks(), *(
        held_out[c].to_numpy() for c in ("label", "words")
    )
    bounds = sizes_to_bounds(pc.list_value_length(score_lists).to_numpy())
    scores = score_lists.flatten().to_numpy()
    lexicon = _fit_lexicon(counts, folds, settings)
    max_word_score = lexicon.scores(pa.concat_arrays(lexicon.forms)).max(initial=0)
    null_distribution = ExtremeValues.fit(
        scores[targets[bounds_to_segment_ids(bounds)] == 0],
        word_counts[targets == 0].sum(),
        max_word_score,
    )
    evidence = _compute_evidence(
        null_distribution.surprise(scores, word_counts[bounds_to_segment_ids(bounds)]),
        bounds,
        settings.significance,
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        settings.significance,
        *_fit_logistic_regression(evidence, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 and a ``toxic_passages`` array of all significant passages.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. Words are
    case-insensitive runs of letters and digits. Texts with no toxic words, including null or empty texts, get the
    minimum score. Scores depend only on the text, so identical texts score the same. Existing columns are
    preserved unless they share a name with an output column.
    """
    passage_schema = "start bigint, end bigint, log_odds double, p_value double"
    prediction = apply_text_kernel(
        model.judge,
        f"toxicity double, toxic_passages array<struct<{passage_schema}>>",
        sanitized_text(),
    )
    return with_struct_fields(docs, prediction)
