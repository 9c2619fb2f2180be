"""Five-stage pipeline from raw documents to packed training sequences, built on `remitwatch.llm`.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return rows of ``docs`` with the schema unchanged, including extra columns. A null ``doc_id`` sorts last in
tie-breaks, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from remitwatch.llm.mixing import Corpus
from remitwatch.llm.near_dedup import drop_near_duplicates
from remitwatch.llm.packing import tokenize_and_split, assign_to_sequences
from remitwatch.llm.quality import drop_low_quality, fit_quality_model
from remitwatch.llm.queries import (
    read_documents,
    read_labels,
    assign_round_robin_weights,
)
from remitwatch.llm.tokens import Encoder
from remitwatch.storage import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a tree model fit on the labelled documents in ``sf_dir``.

    Null and empty texts are dropped. Each row is evaluated independently on its full text, so duplicate rows
    get the same result.
    """
    return drop_low_quality(
        docs,
        fit_quality_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical ignoring whitespace.

    Keeps the longest text, breaking ties by smallest ``doc_id``. Duplicate rows collapse to one, and all null and
    blank texts are treated as equal.
    """
    return drop_exact_duplicates(docs, DigestIndex(spark), batch=sf_dir)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster.

    Keeps the smallest ``doc_id``. Duplicate rows collapse to one, and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their weights. Each document appears zero, one or two times.

    Null counts as a separate source, texts with no words are never sampled, and duplicate rows are sampled separately.
    """
    corpus = Corpus(docs)
    return corpus.documents(
        corpus.schedule(corpus.targets(assign_round_robin_weights(corpus.sources)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a sequence.

    A null or empty text becomes a single end token, long texts are split, and duplicate rows are each packed.
    """
    return assign_to_sequences(tokenize_and_split(docs, Encoder.load())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.keep_only(stage(spark, docs, sf_dir))
    return docs
