"""Exact deduplication against a persistent digest index, in pure Spark SQL.

The index is a Parquet table bucketed and sorted by digest. Each batch is repartitioned to match and sort-merge
joined with it, so the index is never shuffled, and new digests are appended without rewriting existing files. Each
batch adds a file to every bucket, so compact a long-lived index periodically with `DigestIndex.compacted`.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.llm.rows import ROW_KEY, filter_kept_rows, tiebreak_order, row_key
from remitwatch.operators.skew import salted_left_join, get_shuffle_parallelism
from remitwatch.storage import (
    Scratch,
    new_scratch_path,
    qualify_path,
    read_json,
    session_settings,
    write_json,
)

# Lets a sort-merge join skip re-sorting buckets that consist of a single sorted file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` with ASCII whitespace removed."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256
        )
    )


class DigestIndex:
    """Index with one row per distinct text: its ``digest``, ``keep_id`` and the ``batch`` it first appeared in.

    If ``path`` is omitted, a new index is created in a private scratch location. ``buckets`` applies only at
    creation and defaults to the session's shuffle parallelism. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self.path = qualify_path(spark, path or new_scratch_path(spark, "digest-index"))
        layout = read_json(spark, f"{self.path}/_layout.json")
        if layout is None:
            layout = {"buckets": buckets or get_shuffle_parallelism(spark)}
            write_json(spark, f"{self.path}/_layout.json", layout)
        self.buckets = int(layout["buckets"])
        self._table = f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}_{self.buckets}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._merge(df, "left_anti")

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def _append(self, entries: DataFrame) -> None:
        with session_settings(self._spark, _SORTED_BUCKET_SCAN_CONF):
            self.unseen(entries).write.insertInto(self._table)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``path`` with one sorted file per bucket, optionally changing the bucket count.

        The original is not modified. The call is idempotent: a retry after a crash copies only the missing entries.
        """
        compacted_index = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted_index._append(self.entries())
        return compacted_index

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Deduplicate a batch against itself and all earlier batches, and append its new digests.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the canonical document for this text),
        ``group_size`` (the number of rows in this batch with that text), ``kept``, ``text_sha256`` and ``row_key``.

        A document indexed by an earlier batch takes precedence. Otherwise the row with the most code points is kept,
        with ties broken by smallest ``doc_id``; identical rows collapse to exactly one. Null, empty and blank texts
        are treated as equal. ``batch`` is the idempotency key: re-adding the same rows under the same name, e.g.
        after a crash, returns the same result and appends no duplicates. Extra columns are only used in ``row_key``.
        """
        scratch = Scratch(self._spark, "exact-dedup")
        hashed_docs, row_count = scratch.counted(
            docs.select(
                row_key(docs),
                F.monotonically_increasing_id().alias("row"),
                text_digest(F.col("text")).alias("digest"),
                F.coalesce(F.length("text"), F.lit(0)).alias("length"),
            )
        )
        best = F.min(F.struct(-F.col("length"), *tiebreak_order(), "row"))
        digest_groups = scratch.keep(
            hashed_docs.groupBy("digest").agg(
                F.count("*").alias("group_size"),
                best[ROW_KEY]["doc_id"].alias("best_id"),
                best["row"].alias("best"),
            )
        )
        self._append(digest_groups.select("digest", "best_id", F.lit(batch)))

        joined = salted_left_join(
            hashed_docs,
            (self._merge(digest_groups, "inner"), ["digest"]),
            row_count=row_count,
        )
        return scratch.keep_only(
            joined.select(
                f"{ROW_KEY}.doc_id",
                "keep_id",
                "group_size",
                ((F.col("row") == F.col("best")) & (F.col("batch") == batch)).alias(
                    "kept"
                ),
                F.lower(F.hex("digest")).alias("text_sha256"),
                ROW_KEY,
            )
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Return the rows kept by `DigestIndex.add`, with all their original columns."""
    return filter_kept_rows(docs, index.add(docs, batch))
