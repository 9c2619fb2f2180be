import random
from collections import Counter

import pytest

import corpus_pipeline
from remitwatch.frames import create_local_df
from remitwatch.storage import store
from tests.llm.made_up import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def _write_test_data(spark, data_dir, rows, labels):
    store(
        create_local_df(spark, labels, "doc_id bigint, quality int"),
        f"{data_dir}/labels.parquet",
    )
    return store(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMA)),
        f"{data_dir}/documents.parquet",
    )


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(12)
    clean_rows = [
        (n, generate_text(rng, rng.randint(100, 300)), "ab"[n % 2]) for n in range(40)
    ]
    # Synthetic low-quality rows, followed by one exact duplicate and one near duplicate.
    low_quality_rows = [
        (100 + n, text.replace(" ", "$$$ "), source) for n, text, source in clean_rows
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "a"),
        (201, clean_rows[1][1] + " more", None),
    ]
    edge_rows = [(*row, None) for row in make_edge_case_rows(3000)]
    labels = [(n, 1) for n in range(30)] + [(100 + n, 0) for n in range(30)]
    docs = _write_test_data(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + duplicate_rows + edge_rows,
        labels,
    )

    input_dtypes, stage_id_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        stage_id_counts.append(
            Counter(
                row.doc_id
                for row in docs.collect()
                if name != "packing" or row.start == 0
            )
        )
    filtered, exact_deduped, near_deduped, mixed, packed = stage_id_counts
    assert filtered == Counter(
        [*range(40), 200, 201, 9005, 9006, 9006, 9006, 9007, None, None]
    )
    assert exact_deduped == filtered - Counter([200, 9006, None])
    assert near_deduped == exact_deduped - Counter([201])
    assert mixed <= near_deduped + near_deduped and {
        mixed[n] for n in range(0, 40, 2)
    } == {2}
    assert {mixed[n] for n in range(1, 40, 2)} == {0, 1}
    assert packed == mixed


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no text"])
def test_empty_or_null_input_returns_no_sequences(spark, tmp_path, rows):
    _write_test_data(spark, tmp_path, rows, [])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"sequence_id", "offset", "ids"} <= set(
        packed.columns
    ) and packed.collect() == []
