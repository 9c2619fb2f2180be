from collections import Counter

import pyarrow.parquet as pq
import pytest

from remitwatch.llm.exact_dedup import DigestIndex, drop_exact_duplicates, text_digest
from tests.comparison import get_executed_plan
from tests.llm.made_up import documents, make_edge_case_rows, with_conflicting_columns


def _add_batch_and_collect(index: DigestIndex, docs, batch: str) -> list[tuple]:
    return sorted(
        index.add(docs, batch)
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(
        spark,
        [
            (1, "ab"),
            (3, "a\vb"),
            (2, "a b"),
            (4, "a b"),
            (5, None),
            (6, " "),
            (7, "AB"),
        ],
    )
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert _add_batch_and_collect(DigestIndex(spark), docs, "only") == [
        *expected,
        (7, 7, 1, True),
    ]


def test_new_batch_is_deduplicated_against_persisted_index_and_appended(
    spark, tmp_path
):
    path = f"{tmp_path}/the corpus's index"
    DigestIndex(spark, path, buckets=4).add(documents(spark, [(5, "old")]), "first")
    initial_files = set(tmp_path.rglob("*.parquet"))

    reopened = DigestIndex(spark, path, buckets=99)
    new_docs = documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    expected = [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert _add_batch_and_collect(reopened, new_docs, "second") == expected
    assert _add_batch_and_collect(reopened, new_docs, "second") == expected
    assert reopened.buckets == 4 and initial_files < set(tmp_path.rglob("*.parquet"))
    assert sorted(spark.read.parquet(path).select("keep_id", "batch").collect()) == [
        (2, "second"),
        (5, "first"),
    ]


def test_anti_join_avoids_index_shuffle_and_python_udfs(spark):
    index = DigestIndex(spark)
    docs = documents(spark, [(1, "a"), (2, "b")])
    index.add(docs, "first")
    plan = get_executed_plan(
        index.unseen(docs.select(text_digest(docs.text).alias("digest")))
    )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count(") Exchange") == 1 and "Python" not in plan


@pytest.mark.usefixtures("split_keys")
def test_keeps_one_full_row_per_text_with_edge_cases_and_skew(spark):
    edge_rows = make_edge_case_rows(400_000)
    docs = with_conflicting_columns(
        documents(spark, edge_rows + [(n // 2, "hot") for n in range(600)])
    )
    deduped = drop_exact_duplicates(docs, DigestIndex(spark), "only")
    assert deduped.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduped.collect()) == Counter(
        [(0, "hot"), *edge_rows[2:6], edge_rows[7], edge_rows[9], edge_rows[10]]
    )


def test_empty_batch_is_a_no_op(spark):
    index = DigestIndex(spark)
    assert (
        index.add(documents(spark, []), "empty").collect()
        == index.entries().collect()
        == []
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_results(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, f"{tmp_path}/grown", buckets=2)
    for day in range(3):
        index.add(
            documents(
                spark, [(100 * day + n, f"text {30 * day + n}") for n in range(40)]
            ),
            f"day {day}",
        )
    index.compacted(f"{tmp_path}/compact", buckets)
    compacted = index.compacted(f"{tmp_path}/compact", buckets)

    file_digests = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "compact").glob("*.parquet")
    ]
    assert len(file_digests) == (buckets or 2) and all(
        digests == sorted(digests) for digests in file_digests
    )
    assert sorted(compacted.entries().collect()) == sorted(index.entries().collect())
    new_docs = documents(spark, [(1000 + n, f"text {n}") for n in range(120)])
    decisions = _add_batch_and_collect(compacted, new_docs, "later")
    assert (
        decisions == _add_batch_and_collect(index, new_docs, "later")
        and sum(row.kept for row in decisions) == 20
    )
