"""Language identification using a linear softmax classifier over mean-pooled hashed subword embeddings.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017. It is trained with
stochastic gradient descent on a bounded sample of passages, and inference runs on full texts inside Spark tasks.
Mean pooling discards text length, so the softmax temperature is calibrated as a function of length.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.rows import (
    deterministic_uniform,
    sanitized_text,
    with_struct_fields,
)
from remitwatch.llm.texts import (
    LETTER_OR_NOT_ASCII,
    Words,
    sizes_to_bounds,
    only_letters_and_digits,
    apply_text_kernel,
    bounds_to_segment_ids,
    to_struct_array,
    segment_sums,
)
from remitwatch.operators.skew import broadcast_if_small

UNDETERMINED = "und"

_SUBWORD_LENGTHS = (2, 3, 4)
_SHORTEST_PASSAGE, _LONGEST_PASSAGE = 4, 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Sampling, training and calibration settings.

    At most ``most_passages`` passages of up to 256 characters are collected, roughly balanced across languages.
    10% of documents are held out for calibration, where accepted predictions must reach ``precision``.
    """

    most_passages: int = 40_000
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 0


def _hash_subwords(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each space-padded word, returning bucket ids and per-word offsets into them."""
    lowercased = pc.utf8_lower(words)
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(words)], lowercased),
        pa.scalar(" ", lowercased.type),
    )
    code_points = np.frombuffer(
        f" {joined[0].as_py()}{' ' * max(_SUBWORD_LENGTHS)}".encode("utf-32-le"),
        np.uint32,
    )
    bounds = sizes_to_bounds(pc.utf8_length(lowercased).to_numpy() + 1)
    num_chars = bounds[-1]
    hashes = code_points[:num_chars] * _HASH_MULTIPLIER
    in_word = np.ones(num_chars, bool)
    buckets = []
    for length in range(2, max(_SUBWORD_LENGTHS) + 1):
        next_chars = code_points[length - 1 : length - 1 + num_chars]
        hashes = ((hashes ^ (hashes >> 15)) + next_chars * in_word) * _HASH_MULTIPLIER
        in_word &= next_chars != ord(" ")
        if length in _SUBWORD_LENGTHS:
            buckets.append(hashes >> (32 - bucket_bits))
    return np.column_stack(buckets).ravel().astype(np.int64), bounds * len(
        _SUBWORD_LENGTHS
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.of(only_letters_and_digits(texts), LETTER_OR_NOT_ASCII)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with length-dependent temperature scaling.

    Logits are scaled by ``sharpness * subwords ** growth``. Predictions scoring below ``least_score`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.0

    @property
    def bucket_bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count for each text, embedding each distinct word only once."""
        words = _split_words(texts)
        buckets, bounds = _hash_subwords(words.vocabulary, self.bucket_bits)
        subword_counts = segment_sums(np.diff(bounds)[words.ids], words.bounds)
        # The output layer is linear, so with few languages it is cheaper to apply it before averaging.
        project_first = len(self.languages) < self.embeddings.shape[1]
        table = np.ascontiguousarray(
            (self.embeddings @ self.output if project_first else self.embeddings).T
        )
        totals = np.column_stack(
            [
                segment_sums(
                    segment_sums(row.take(buckets), bounds)[words.ids], words.bounds
                )
                for row in table
            ]
        )
        means = totals / np.maximum(subword_counts, 1)[:, None]
        return means if project_first else means @ self.output, subword_counts

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated probabilities, capping length scaling at the maximum calibration passage length."""
        clipped_counts = np.clip(
            subword_counts, 1, _LONGEST_PASSAGE * len(_SUBWORD_LENGTHS)
        )
        return _softmax(
            logits * (self.sharpness * clipped_counts**self.growth)[:, None]
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        probs = self.probabilities(*self.logits(texts))
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        is_known = pc.and_(
            pc.match_substring_regex(texts, r"\pL"),
            pc.not_equal(predictions, UNDETERMINED),
        )
        score = np.where(is_known, probs.max(axis=1), 0.0)
        is_rejected = (score == 0) | (score < self.least_score)
        return to_struct_array(
            lang_pred=pc.if_else(is_known, predictions, UNDETERMINED),
            lang_score=score,
            lang_rejected=is_rejected,
        )


def _extract_random_passages(
    texts: pa.Array, counts: pa.Array, seeds: pa.Array
) -> pa.Array:
    """Sample ``counts[i]`` random passages from each text, favoring short ones as they are harder to classify."""

    def sample_from_text(text: str, count: int, seed: int) -> list[str]:
        rng = np.random.default_rng(abs(seed))
        padded = f" {text} "
        lengths = (
            _SHORTEST_PASSAGE
            * (_LONGEST_PASSAGE / _SHORTEST_PASSAGE) ** rng.random(count)
        ).astype(int)
        starts = rng.integers(np.maximum(len(text) - lengths, 0), endpoint=True)
        spans = (
            padded[start : start + length + 2] for start, length in zip(starts, lengths)
        )
        return [span.partition(" ")[2].rpartition(" ")[0] or span for span in spans]

    return pa.array(
        map(sample_from_text, texts.to_pylist(), counts.to_pylist(), seeds.to_pylist()),
        pa.list_(pa.string()),
    )


def _sample_passages(docs: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Collect a shuffled sample of passages. Duplicate texts always share a split (training or calibration)."""
    labelled_docs = docs.where(F.col("lang") != UNDETERMINED).select(
        "doc_id", "text", "lang"
    )
    lang_counts = labelled_docs.groupBy("lang").agg(F.count("*").alias("documents"))
    passages_per_doc = (
        settings.most_passages / max(lang_counts.count(), 1) / F.col("documents")
    )
    seed = F.xxhash64("doc_id", "text", F.lit(settings.seed))
    num_passages = F.floor(
        F.least(passages_per_doc, F.octet_length("text") / _SHORTEST_PASSAGE + 1)
        + deterministic_uniform(seed)
    )
    sampled_docs = labelled_docs.join(broadcast_if_small(lang_counts), "lang").where(
        num_passages > 0
    )
    passage_array = apply_text_kernel(
        _extract_random_passages, "array<string>", sanitized_text(), num_passages, seed
    ).alias("cut")
    doc_passages = sampled_docs.select(
        "lang",
        (deterministic_uniform("text") < 0.1).alias("calibrates"),
        seed.alias("seed"),
        passage_array,
    )
    passages = doc_passages.select(
        "lang", "calibrates", "seed", F.posexplode("cut").alias("turn", "passage")
    )
    valid_passages = passages.where(F.col("passage").rlike(r"\p{L}"))
    return (
        valid_passages.orderBy(F.xxhash64("seed", "turn", "lang"))
        .limit(settings.most_passages)
        .toArrow()
    )


def _build_mini_batch(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-bucket matrix of relative frequencies as (bucket ids, flat indices, values)."""
    words = _split_words(texts)
    buckets, bounds = _hash_subwords(words.vocabulary.take(words.ids), bucket_bits)
    bucket_ids, col_indices = np.unique(buckets, return_inverse=True)
    flat_indices, counts = np.unique(
        bounds_to_segment_ids(bounds[words.bounds]) * len(bucket_ids) + col_indices,
        return_counts=True,
    )
    frequencies = (
        counts / np.diff(bounds[words.bounds])[flat_indices // len(bucket_ids)]
    )
    return (
        bucket_ids.astype(np.int32),
        flat_indices.astype(np.int32),
        frequencies.astype(np.float32),
    )


def _train_sgd(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    settings: LanguageSettings,
) -> None:
    """Train the embedding and output matrices in place with mini-batch SGD, decaying the learning rate to zero."""
    batch_slices = [
        slice(start, start + settings.batch_size)
        for start in range(0, len(labels), settings.batch_size)
    ]
    batches = [
        (
            labels[batch_slice],
            *_build_mini_batch(texts[batch_slice], settings.bucket_bits),
        )
        for batch_slice in batch_slices
    ]
    rng = np.random.default_rng(settings.seed)
    batch_order = np.concatenate(
        [rng.permutation(len(batches)) for _ in range(settings.epochs)]
    )
    for step, batch_idx in enumerate(batch_order):
        batch_labels, bucket_ids, flat_indices, frequencies = batches[batch_idx]
        features = np.zeros((len(batch_labels), len(bucket_ids)), np.float32)
        features.ravel()[flat_indices] = frequencies
        hidden = features @ model.embeddings[bucket_ids]
        error = _softmax(hidden @ model.output)
        error[np.arange(len(batch_labels)), batch_labels] -= 1
        error *= settings.learning_rate * (1 - step / len(batch_order))
        model.embeddings[bucket_ids] -= features.T @ (error @ model.output.T)
        model.output[:] -= hidden.T @ error / len(batch_labels)


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Grid-search the temperature to minimize log loss, then pick the lowest threshold that meets ``precision``."""
    logits, subword_counts = model.logits(texts)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-4
        ).sum()

    grid = product(np.geomspace(0.01, 4, 27).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0))
    model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in grid
        ),
        key=log_loss,
    )
    probs = model.probabilities(logits, subword_counts)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[confidence_order])
    valid_cutoffs = confidence_order[
        cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    ]
    return replace(
        model,
        least_score=(
            float(probs[valid_cutoffs[-1]].max()) if len(valid_cutoffs) else 1.0
        ),
    )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on texts that contain letters and have a non-null ``lang``.

    If there are no such texts, the model always predicts `UNDETERMINED`.
    """
    passages = _sample_passages(docs, settings)
    languages = tuple(sorted(pc.unique(passages["lang"]).to_pylist())) or (
        UNDETERMINED,
    )
    labels = pc.index_in(passages["lang"], pa.array(languages)).to_numpy()
    texts = passages["passage"].combine_chunks()
    is_holdout = passages["calibrates"].to_numpy()
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])

    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = np.random.default_rng(settings.seed).standard_normal(
        (settings.dimensions, len(languages)), np.float32
    )
    model = LanguageModel(languages, embeddings, output_weights)
    _train_sgd(model, texts.filter(~is_holdout), labels[~is_holdout], settings)
    return (
        _calibrate_model(
            model, texts.filter(is_holdout), labels[is_holdout], settings.precision
        )
        if is_holdout.any()
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated ``lang_score`` and a ``lang_rejected`` flag.

    Rejected predictions still report the most likely language. Null texts and texts without letters are
    `UNDETERMINED`, score 0 and are rejected. Ties between languages are broken by code point order. Predictions
    depend only on the text, so duplicate rows get the same result. Other columns pass through unless their names
    collide with the output columns.
    """
    prediction = apply_text_kernel(
        model.identify,
        "lang_pred string, lang_score double, lang_rejected boolean",
        sanitized_text(),
    )
    return with_struct_fields(docs, prediction)
