"""Skew handling: distribute the rows of hot keys across multiple tasks.

A single collection account, file or model can make up a third of a table. Aggregations tolerate this
because Spark aggregates partially before the shuffle, but a join or window would send all those rows
to one task. This module detects hot keys by row count and divides them into *splits*: by salting for
joins, by range for windows. Detection only affects where rows are processed, never the result.
"""

import math
import zlib
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DatetimeType,
    FractionalType,
    NumericType,
)

from remitwatch.frames import create_local_df, union_all
from remitwatch.storage import Scratch, quoted, session_settings

# Session config for the hot key threshold: keys with at most this many rows are never split.
BUSY_ROWS_SETTING = "spark.remitwatch.busyKeyRows"
DEFAULT_BUSY_ROWS = 50_000
# This sample size estimates the row count of a key at the threshold to within about 7%.
_WITNESSES_PER_BUSY_KEY = 200

# Splits are assigned to tasks by hash. With only one per task, collisions would often put three in one task.
PIECES_PER_TASK = 8
MOST_PIECES_PER_KEY = 50_000

# Session config for the target number of rows per sort or aggregation task.
TASK_ROWS_SETTING = "spark.remitwatch.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Compressed numeric data expands to about 20 times its on-disk size in task memory.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

MOST_BROADCAST_BYTES = 32 << 20
# Per-row overhead in a broadcast table, excluding the values.
_BYTES_PER_ENTRY = 24

KEY_SET = "_key_set"
KEY_HASH = "_key_hash"
ROW_HASH = "_row_hash"
PIECE = "_piece"
PIECES = "_pieces"

KeyedFrame = tuple[DataFrame, Sequence[str]]


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BUSY_ROWS_SETTING, str(DEFAULT_BUSY_ROWS)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def num_tasks_for_memory(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to sort or aggregate ``rows`` rows in memory."""
    return math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def scaled_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions with ``rows`` and cleans up shuffle files per query."""
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(get_shuffle_parallelism(spark), num_tasks_for_memory(spark, rows))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings | SMALL_SPLITS)


def num_tasks_for_scan(spark: SparkSession, rows: int, least_rows: int) -> int:
    """Return the task count for a repeatedly scanned table: full parallelism, unless tasks would be too small."""
    return max(1, min(get_shuffle_parallelism(spark), math.ceil(rows / least_rows)))


def num_splits_for(spark: SparkSession, rows: int) -> int:
    """Return the number of splits to spread ``rows`` rows across all tasks, or fewer if they would be too small."""
    return min(
        PIECES_PER_TASK * num_tasks_for_scan(spark, rows, get_hot_key_threshold(spark)),
        MOST_PIECES_PER_KEY,
    )


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to the shuffle parallelism, since a single task merges the sketches of all partitions."""
    return rows.coalesce(get_shuffle_parallelism(rows.sparkSession))


class SizeEstimate(NamedTuple):
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= MOST_BROADCAST_BYTES


def _size_aggregates(rows: DataFrame) -> list[Column]:
    row_bytes = F.lit(_BYTES_PER_ENTRY + 8 * len(rows.columns))
    for column in rows.schema:
        if not isinstance(column.dataType, NumericType | BooleanType | DatetimeType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(quoted(column.name)).cast("string")), F.lit(0)
            )
    return [F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))]


def estimate_size(rows: DataFrame) -> SizeEstimate:
    """Return the row count and the estimated broadcast size in bytes."""
    return SizeEstimate(*rows.agg(*_size_aggregates(rows)).first())


def materialize_for_joins(rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Materialize and count ``rows``, adding a broadcast hint if the size measured during the write allows it."""
    count, size = _size_aggregates(rows)
    materialized_df, metrics = scratch.measured(rows, count=count, size=size)
    estimate = SizeEstimate(metrics["count"], metrics["size"])
    return (
        F.broadcast(materialized_df) if estimate.fits_broadcast else materialized_df
    ), estimate.rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. Scans the input once to estimate its size."""
    return F.broadcast(rows) if estimate_size(rows).fits_broadcast else rows


def broadcast_semi_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``small_df``, which must be small enough to broadcast."""
    return df.join(F.broadcast(small_df.select(*keys).distinct()), list(keys), "semi")


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the values of ``keys``, including the column names to distinguish key sets."""
    return F.xxhash64(F.lit(zlib.crc32(",".join(keys).encode())), *keys)


def explode_key_hashes(
    inputs: Sequence[KeyedFrame], *passthrough_columns: str
) -> DataFrame:
    """Return one row per input row and key set. A DataFrame with several key sets is scanned only once."""
    key_sets = _distinct_key_sets(inputs)

    def select_key_hashes(df: DataFrame) -> DataFrame:
        hash_structs = [
            F.struct(
                F.lit(key_sets.index(keys)).alias(KEY_SET),
                key_hash(keys).alias(KEY_HASH),
            )
            for keys in _distinct_key_sets(
                [keyed_frame for keyed_frame in inputs if keyed_frame[0] is df]
            )
        ]
        return df.select(F.inline(F.array(*hash_structs)), *passthrough_columns)

    return union_all(map(select_key_hashes, dict.fromkeys(df for df, _ in inputs)))


def _distinct_key_sets(inputs: Sequence[KeyedFrame]) -> list[tuple[str, ...]]:
    return list(dict.fromkeys(tuple(keys) for _, keys in inputs))


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add a deterministic row hash, so that rows get the same salt when a task is retried.

    Floats other than the logged amount are excluded, since a recomputed sum can differ in its last bit.
    """
    stable_columns = [
        quoted(column.name)
        for column in rows.schema
        if isinstance(column.dataType, AtomicType)
        and (column.name == "amount" or not isinstance(column.dataType, FractionalType))
    ]
    return rows.withColumn(ROW_HASH, F.xxhash64(*stable_columns))


@dataclass(frozen=True)
class HotKeys:
    """Hot values of a set of key columns, with the estimated row count and number of splits per key hash.

    ``rows`` is the estimated row count across all values. It is 0 if there are too few rows for any key to be hot.
    """

    keys: tuple[str, ...]
    sizes: dict[int, int] = field(default_factory=dict)
    pieces: dict[int, int] = field(default_factory=dict)
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def piece_keys(self) -> list[str]:
        """The key columns, plus the salt column if there are hot keys."""
        return [*self.keys, PIECE] if self else list(self.keys)

    def holds_row(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return key_hash(self.keys).isin(list(self.pieces))

    def with_piece_count(self, rows: DataFrame) -> DataFrame:
        """Add the number of splits for each row's key, which is 1 unless the key is hot."""
        counts_df = create_local_df(
            rows.sparkSession, self.pieces.items(), f"{KEY_HASH} bigint, {PIECES} int"
        )
        joined_df = rows.join(
            F.broadcast(counts_df), key_hash(self.keys) == F.col(KEY_HASH), "left"
        )
        return joined_df.drop(KEY_HASH).withColumn(PIECES, F.coalesce(PIECES, F.lit(1)))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt that assigns each row to a split of its key. Requires the row hash column."""
        if not self:
            return rows
        salt = F.pmod(ROW_HASH, PIECES).cast("int")
        return self.with_piece_count(rows).withColumn(PIECE, salt).drop(PIECES)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every salt value of its key."""
        if not self:
            return df
        salt = F.explode(F.sequence(F.lit(0), F.col(PIECES) - 1))
        return self.with_piece_count(df).withColumn(PIECE, salt).drop(PIECES)


def find_hot_keys(*inputs: KeyedFrame) -> list[HotKeys]:
    """Find the hot keys of each distinct key set in one job, counting across all ``(df, keys)`` inputs that use it.

    The number of keys larger than an average task cannot exceed the number of tasks. Only that many of
    the largest keys therefore need splitting, which bounds the data collected and broadcast. Counts are
    estimated from a sample of a few rows per thousand to avoid shuffling every distinct key.
    """
    spark = inputs[0][0].sparkSession
    key_sets = _distinct_key_sets(inputs)
    num_tasks = get_shuffle_parallelism(spark) * len(key_sets)
    sample_weight = max(1, get_hot_key_threshold(spark) // _WITNESSES_PER_BUSY_KEY)
    sample_df = explode_key_hashes(inputs).sample(1 / sample_weight, seed=0)
    grouped = sample_df.groupingSets(
        [[KEY_SET, KEY_HASH], [KEY_SET]], KEY_SET, KEY_HASH
    )
    sizes_df = grouped.agg((sample_weight * F.count("*")).alias("size"))
    top_rows = (
        sizes_df.where(F.col("size") > get_hot_key_threshold(spark))
        .orderBy(F.desc("size"))
        .take(num_tasks + len(key_sets))
    )
    totals = {
        key_set: size for key_set, hash_value, size in top_rows if hash_value is None
    }
    top_keys = [key for key in top_rows if key[KEY_HASH] is not None][:num_tasks]
    hot_keys_by_set = [
        HotKeys(keys, rows=totals.get(index, 0)) for index, keys in enumerate(key_sets)
    ]
    rows_per_split = (
        max(get_hot_key_threshold(spark), sum(key.size for key in top_keys) / num_tasks)
        / PIECES_PER_TASK
    )
    for key_set, hash_value, size in top_keys:
        if size > rows_per_split:
            hot_keys_by_set[key_set].sizes[hash_value] = size
            hot_keys_by_set[key_set].pieces[hash_value] = min(
                math.ceil(size / rows_per_split), num_splits_for(spark, size)
            )
    return hot_keys_by_set


def repartition_with_salt(rows: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Repartition by ``key``, salting hot keys (`PIECE`) so that each ``(key, salt_by)`` pair stays in one partition."""
    (hot_keys,) = find_hot_keys((rows, [key]))
    return (
        hot_keys.scatter(rows.withColumn(ROW_HASH, F.xxhash64(salt_by)))
        .drop(ROW_HASH)
        .repartition(*hot_keys.piece_keys)
    )


def get_salt_columns(rows: DataFrame) -> list[str]:
    """Return the extra grouping columns needed to avoid another shuffle after `repartition_with_salt`."""
    return [PIECE] if PIECE in rows.columns else []


def salted_left_join(
    rows: DataFrame, *tables: KeyedFrame, row_count: int | None = None
) -> DataFrame:
    """Left-join each ``(table, keys)``, salting hot keys. Each table must have one row per join key.

    No broadcast is forced; Spark chooses one where the measured size allows it. Tables with the same
    join keys share one shuffle of ``rows``. A small upper bound in ``row_count`` skips hot key detection.
    """
    if row_count is not None and row_count <= get_hot_key_threshold(rows.sparkSession):
        hot_keys_by_set = [HotKeys(keys) for keys in _distinct_key_sets(tables)]
    else:
        hot_keys_by_set = find_hot_keys(*((rows, keys) for _, keys in tables))
    joined_df = with_row_hash(rows)
    for hot_keys in hot_keys_by_set:
        joined_df = hot_keys.scatter(joined_df)
        for table, keys in tables:
            if tuple(keys) == hot_keys.keys:
                joined_df = joined_df.join(
                    hot_keys.replicate(table), hot_keys.piece_keys, "left"
                )
        joined_df = joined_df.drop(PIECE)
    return joined_df.drop(ROW_HASH)


def join_stored_tables(rows: DataFrame, *tables: KeyedFrame) -> DataFrame:
    """Apply `salted_left_join` to stored tables that may be much larger than ``rows``.

    If small enough, the join keys of ``rows`` are broadcast to filter the scans, so only matching rows are shuffled.
    """
    estimate = estimate_size(
        rows.select(*dict.fromkeys(key for _, keys in tables for key in keys))
    )
    if estimate.fits_broadcast:
        tables = [
            (broadcast_semi_join(table, rows, keys), keys) for table, keys in tables
        ]
    return salted_left_join(rows, *tables, row_count=estimate.rows)
