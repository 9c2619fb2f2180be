"""Jobs that run each corpus operator on a data directory containing the ``documents`` and ``labels`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.llm.exact_dedup import DigestIndex
from remitwatch.llm.language_id import fit_language_model, identify_languages
from remitwatch.llm.mixing import Corpus, running_total_by_name
from remitwatch.llm.near_dedup import cluster_near_duplicates
from remitwatch.llm.packing import (
    tokenize_and_split,
    padded_length,
    assign_to_sequences,
)
from remitwatch.llm.quality import fit_quality_model, score_quality
from remitwatch.llm.repeated_passages import remove_repeated_passages
from remitwatch.llm.rows import ROW_KEY
from remitwatch.llm.token_counts import count_section_tokens
from remitwatch.llm.tokens import Encoder
from remitwatch.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out(n_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is in the holdout set. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(holdout_fold)


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    numbered = running_total_by_name(sources, "number", F.lit(1))
    return numbered.select(
        "source", F.lit(list(weights))[F.col("number") % len(weights)].alias("weight")
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per document and per paragraph."""
    return count_section_tokens(
        _read_texts(spark, data_dir), Encoder.load(tokenizer_path)
    ).drop("text")


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 400
) -> DataFrame:
    """Report the repeated passages removed from each document, with a digest of the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_passages(_read_texts(spark, data_dir), min_bytes).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and locate toxic passages. A third of the documents are held out for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(3, 1)
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_passages",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = tokenize_and_split(
        _read_texts(spark, data_dir), Encoder.load(tokenizer_path)
    )
    packed = assign_to_sequences(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )
    return packed.withColumn("padded_tokens", padded_length(F.col("sequence_tokens")))


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Identify the document to keep in each group of exact duplicates, ignoring whitespace.

    With an ``index_dir``, also deduplicate against earlier batches. The batch name defaults to ``data_dir``.
    """
    return (
        DigestIndex(spark, index_dir)
        .add(_read_texts(spark, data_dir), batch or data_dir)
        .drop(ROW_KEY)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter, with the underlying text statistics."""
    docs = _read_texts(spark, data_dir)
    return score_quality(
        docs, fit_quality_model(docs, read_labels(spark, data_dir))
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in a mix sized at 150% of the corpus, using `assign_round_robin_weights`."""
    corpus = Corpus(read_documents(spark, data_dir).select("doc_id", "text", "source"))
    targets = corpus.targets(assign_round_robin_weights(corpus.sources))
    return corpus.usage(targets, corpus.schedule(targets))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the representative to keep."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).drop(ROW_KEY)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out for evaluation."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = _is_held_out(4, 2)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("uncertain"),
    )
