"""An inverted index from byte trigrams to documents, with Boolean query support.

The index is partitioned into shards of a few hundred documents. This keeps posting lists short, even for trigrams
that occur in every document, and lets each shard be queried independently.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.rows import sanitized_text
from remitwatch.llm.texts import iter_chunks, to_list_array, utf8_bytes
from remitwatch.llm.trigram_queries import AllOf, Query, trigrams_in


def posting_key() -> Column:
    """Return the hash key identifying a document in the index. Collisions only add false-positive candidates."""
    return F.xxhash64("doc_id", "text")


def _build_postings(shard: pa.RecordBatch, trigram_mask: np.ndarray) -> pa.RecordBatch:
    data, bounds = utf8_bytes(pc.ascii_lower(shard["text"]))
    data = data.astype(np.int32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = np.flatnonzero(trigram_mask.take(trigrams))
    row_idx = np.searchsorted(bounds, positions, "right") - 1
    entries = np.sort(
        (trigrams[positions].astype(np.int64) << 32 | row_idx)[
            positions + 3 <= bounds[row_idx + 1]
        ]
    )
    entries = entries[np.diff(entries, prepend=-1) != 0]
    unique_trigrams, starts = np.unique(entries >> 32, return_index=True)
    keys = shard["key"].to_numpy()
    shard_ids = pa.repeat(xxhash.xxh3_128_digest(keys), len(unique_trigrams))
    posting_lists = to_list_array(
        keys[entries & 0xFFFFFFFF], np.append(starts, len(entries))
    )
    return pa.record_batch(
        [shard_ids, unique_trigrams.astype(np.int32), posting_lists],
        ["shard", "trigram", "postings"],
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build an index with a row per ``shard`` and ``trigram``, whose ``postings`` hold each match's `posting_key`.

    The full index supports any query. For a one-off search, pass ``trigrams`` to index only those it needs.
    Texts shorter than three bytes have no postings.
    """
    codes = (
        slice(None)
        if trigrams is None
        else [int.from_bytes(trigram) for trigram in trigrams]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(1 << 24, bool)
        trigram_mask[codes] = True
        return (
            _build_postings(batch[chunk], trigram_mask)
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        )

    texts = docs.select(posting_key().alias("key"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        index_partition, "shard binary, trigram int, postings array<bigint>"
    )


def _evaluate_query(query: Query) -> Column:
    if isinstance(query, bytes):
        return F.coalesce(F.col("lists")[int.from_bytes(query)], F.array())
    operands = [_evaluate_query(part) for part in query.parts]
    return (
        reduce(F.array_intersect, operands)
        if isinstance(query, AllOf)
        else F.concat(*operands)
    )


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each matching document ``key``, with the ids of the queries it satisfies in ``numbers``.

    Every query must contain at least one trigram.
    """
    codes = sorted(
        {
            int.from_bytes(trigram)
            for query in queries.values()
            for trigram in trigrams_in(query)
        }
    )
    entries = F.collect_set(F.struct("trigram", "postings"))
    shards = (
        index.where(F.col("trigram").isin(codes))
        .groupBy("shard")
        .agg(F.map_from_entries(entries).alias("lists"))
    )
    results = F.create_map(
        *(
            col
            for query_id, query in queries.items()
            for col in (F.lit(query_id), _evaluate_query(query))
        )
    )
    keys_by_query = shards.select(
        F.explode(results.cast("map<int, array<bigint>>")).alias("number", "keys")
    )
    hits = keys_by_query.select("number", F.explode("keys").alias("key"))
    return hits.groupBy("key").agg(F.collect_set("number").alias("numbers"))
