from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitwatch.llm.rows import filter_kept_rows, replicate_rows, row_key, with_offset
from remitwatch.llm.texts import CHUNK_BYTES, Words, iter_chunks
from remitwatch.storage import materialize, session_settings
from tests.comparison import get_executed_plan
from tests.llm.brute_force import words_of
from tests.llm.made_up import documents


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aB é🎁\n\t \x1c"), min_size=1))
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    decoded = words.vocabulary.take(words.ids).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


def test_oversized_text_gets_its_own_chunk():
    texts = pa.array(["a", "", "b" * (CHUNK_BYTES + 1), "c"])
    assert list(iter_chunks(texts)) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_offsets_are_running_totals_regardless_of_partition_count(spark):
    df = spark.range(300).selectExpr("id", "id % 3 = 0 AS group")
    expected = {
        n: sum(m for m in range(n) if (m % 3 == 0) == (n % 3 == 0)) for n in range(300)
    }
    for num_partitions in ("1", "50"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            offsets = with_offset(
                df, "before", F.col("id"), ["group"], F.expr("id DIV 2 / 150"), ["id"]
            )
            assert dict(offsets.select("id", "before").collect()) == expected


def test_replicate_rows_shuffles_texts_only_once(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    keys = materialize(docs.select(row_key(docs)), "keys")
    replicated = replicate_rows(docs, keys, keys)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_executed_plan(replicated).count(") Exchange") == 2
    assert replicated.sort("doc_id").collect() == docs.sort("doc_id").collect()


def test_filter_kept_rows_avoids_sort_when_rows_are_unique(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (2, "a"), (None, None)])
    decisions = docs.select(row_key(docs), F.expr("text IS DISTINCT FROM 'a' AS kept"))
    filtered = filter_kept_rows(docs, materialize(decisions, "decisions"))
    assert "Sort" not in get_executed_plan(filtered)
    assert filtered.sort("doc_id").collect() == [(None, None), (1, "b")]


@pytest.mark.usefixtures("split_keys")
def test_replicate_rows_spreads_hot_key_across_partitions(spark):
    docs = documents(spark, [(1, "hot")] * 1001 + [(2, "rare")])
    keys = materialize(docs.select(row_key(docs)), "keys")
    replicated = (
        replicate_rows(docs, keys, keys.union(keys))
        .select("text", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert Counter(row.text for row in replicated) == {"hot": 2002, "rare": 2}
    assert max(Counter(row.task for row in replicated).values()) < 700
