"""Tests for reading and writing CSV. All file contents, including corrupted records, are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitwatch.errors import DataError, MissingInputError
from remitwatch.frames import create_local_df
from remitwatch.functions.csv_cells import join_cells, split_cells
from remitwatch.plans import ingestion, ingestion_sql
from remitwatch.settings import ReadSettings
from remitwatch.sources import csv_records
from remitwatch.sources.csv_lines import read_lines
from remitwatch.sources.logs import LogSource, load_delivery
from remitwatch.sources.schemas import NEW_TRANSFERS, PAYMENTS, TRANSFERS
from remitwatch.storage import Scratch, session_settings
from tests.comparison import assert_matches_sql, collect_rows
from tests.made_up import make_table_df, write_csv_files, write_table

HEADER = "EventTime,UserID,RecipientID,Amount,Currency"
VALID_LINE = "2024-01-05 10:00:00,1,2,3.5,USD"


def _make_batch_source(spark, folder, text: str, **read_options) -> LogSource:
    (folder / "batch.csv").write_text(text, encoding="utf-8", newline="")
    return LogSource(
        spark, f"{folder}/batch.csv", NEW_TRANSFERS, ReadSettings(**read_options)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a," \\é🎁\u2028'), min_size=2, max_size=5),
        min_size=10,
        max_size=30,
    )
)
@example([['"' * 50_000, "x," * 50_000], ['"'] * 20_000])
def test_split_and_join_cells_match_stdlib_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_local_df(
        spark, [(line,) for line in buffer.getvalue().split("\r\n")[:-1]], "line string"
    )
    cells = split_cells(F.col("line"))
    assert collect_rows(lines_df.select(cells, join_cells(cells) == F.col("line"))) == [
        (record, True) for record in records
    ]


def test_invalid_records_are_quarantined_with_first_matching_reason(spark, tmp_path):
    reasons = {
        VALID_LINE + ",": "bad_shape",
        'NA,1,2,3.5,U"SD': "bad_shape",
        "never,NA,2,3.5,USD": "missing_value",
        '2024-01-05,1,2,3.5,""': "missing_value",
        "2023-02-29,x,2,3.5,USD": "bad_time",
        "2024-01-05 10:00:60,1,2,3.5,USD": "bad_time",
        HEADER: "bad_time",
        '2024-01-05,1,2,"12,50",USD': "bad_number",
        "2024-01-05,1,2,1e400,USD": "bad_number",
        "2024-01-05,1.0,2,3.5,USD": "bad_number",
    }
    valid_df = _make_batch_source(
        spark, tmp_path, "\n".join([HEADER, VALID_LINE, "", *reasons])
    ).load(f"{tmp_path}/work")
    quarantine_df = spark.read.parquet(f"{tmp_path}/work/quarantine/new_transfers")
    assert dict(quarantine_df.select("line_text", "reason").collect()) == reasons
    assert collect_rows(valid_df.drop("file_name")) == [
        (2, datetime(2024, 1, 5, 10), 1, 2, 3.5, "USD", [])
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "plain.csv").write_text(
        "\ufeff" + "\r\n".join(lines), encoding="utf-8", newline=""
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = collect_rows(read_lines(spark, str(tmp_path), Scratch(spark, "lines")))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row[1:] for row in sorted(rows)] == list(enumerate(lines, start=1)) * 2


def test_read_settings_support_other_dialects(spark, tmp_path):
    text = f'{HEADER},Memo\n10/03/2024 02:30,u-1,u-2,3,NA,"one\n\n""two"", three"\n2024-01-05,u-1,u-2,3,NA,x\n'
    read_options = {
        "text_ids": True,
        "missing_words": (),
        "time_pattern": "dd/MM/yyyy HH:mm",
        "multi_line": True,
    }
    (row,) = (
        _make_batch_source(spark, tmp_path, text, **read_options)
        .load(f"{tmp_path}/work")
        .collect()
    )
    assert (row.event_time, row.user_id, row.currency) == (
        datetime(2024, 3, 10, 2, 30),
        "u-1",
        "NA",
    )
    assert row.extras == [("Memo", 'one\n\n"two", three')]


@pytest.mark.parametrize(
    ("text", "strict", "error", "message"),
    [
        ("", False, MissingInputError, "missing or empty"),
        (HEADER, False, DataError, "no clean row"),
        (
            "EventTime,UserID,Amount,Currency\n2024-01-05,1,3,USD",
            False,
            DataError,
            "RecipientID",
        ),
        (f"{HEADER}\nnot-a-date,1,2,3,USD", False, DataError, "line 2"),
        (f"{HEADER}\n{VALID_LINE}\nnot-a-date,1,2,3,USD", True, DataError, "line 3"),
    ],
    ids=["empty file", "header only", "absent column", "no readable time", "strict"],
)
def test_validation_raises_descriptive_errors(
    spark, tmp_path, text, strict, error, message
):
    with pytest.raises(error, match=message):
        _make_batch_source(spark, tmp_path, text, strict=strict).validate()


def test_rejects_table_missing_required_columns(spark, small_dir):
    with pytest.raises(DataError, match="is_fraud"):
        LogSource(spark, NEW_TRANSFERS.path(small_dir), TRANSFERS).validate()


def test_loads_table_with_csv_column_names_and_string_values(spark, tmp_path):
    rows = [("0", *VALID_LINE.split(",")), ("1", "never", "1", "2", "3.5", "USD")]
    schema = ", ".join(
        f"`{name}` string" for name in ["Unnamed: 0", *HEADER.split(",")]
    )
    create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/batch")
    loaded_df = LogSource(spark, f"{tmp_path}/batch", NEW_TRANSFERS).load(
        f"{tmp_path}/work"
    )
    assert loaded_df.columns == list(NEW_TRANSFERS.headers)
    assert collect_rows(loaded_df) == [(datetime(2024, 1, 5, 10), 1, 2, 3.5, "USD")]


def test_scoring_validation_checks_only_first_1000_records(spark, tmp_path):
    files = {
        f"bad after {count}": [HEADER, "", "", *[VALID_LINE] * count, "cut short"]
        for count in (999, 1000)
    }
    write_table(tmp_path, TRANSFERS, [(1, None, None, None, None, None, None)])
    write_table(tmp_path, PAYMENTS, [])
    data_dir = write_csv_files(tmp_path, NEW_TRANSFERS, files)
    assert {
        row.status
        for row in ingestion.validate_scoring_inputs(spark, data_dir).collect()
    } == {"no_history"}

    write_table(tmp_path, PAYMENTS, [(None,) * 6], "later")
    assert sorted(ingestion.validate_scoring_inputs(spark, data_dir).collect()) == [
        ("bad after 1000", 1000, 0, None, "ok"),
        ("bad after 999", 1000, 1, 1003, "bad_records"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_payment_files,
        ingestion.validate_training_inputs,
        ingestion.validate_scoring_inputs,
    ],
)
def test_strict_jobs_fail_on_invalid_data(spark, odd_dir, job):
    with pytest.raises(DataError):
        job(spark, odd_dir, strict=True)


def test_scoring_validation_fails_when_specified_model_is_missing(
    spark, odd_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="No model"):
        ingestion.validate_scoring_inputs(spark, odd_dir, model_dir=str(tmp_path))


@pytest.mark.usefixtures("split_keys")
def test_rerun_is_idempotent_when_headers_exceed_broadcast_limit(
    spark, odd_dir, tmp_path, monkeypatch
):
    ingestion.ingest_batch_files(spark, odd_dir, work_dir=str(tmp_path))
    monkeypatch.setattr(csv_records, "MOST_BROADCAST_HEADER_BYTES", 0)
    rerun_df = ingestion.ingest_batch_files(spark, odd_dir, work_dir=str(tmp_path))
    assert_matches_sql(rerun_df, odd_dir, ingestion_sql.INGEST_BATCH_FILES)


def _read_quarantine(spark, folder, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(spark.read.parquet(f"{folder}/work/quarantine/*").select(*columns))
    )


@pytest.mark.parametrize("stray", ['US"D', '"USD'])
def test_unbalanced_quote_quarantines_only_affected_record(spark, tmp_path, stray):
    malformed_line = f"{VALID_LINE.replace('USD', stray)},x"
    lines = [
        f"{HEADER},Memo",
        malformed_line,
        *[f"{VALID_LINE},x"] * 12_004,
        f'{VALID_LINE},"one\r\n' + "\n" * 20_000 + 'two\r"',
    ]
    valid_df = _make_batch_source(spark, tmp_path, "\r\n".join(lines)).load(
        f"{tmp_path}/work"
    )
    assert valid_df.count() == 12_005
    assert valid_df.where("line_no = 12007").first().extras == [
        ("Memo", "one\r\n" + "\n" * 20_000 + "two\r")
    ]
    assert _read_quarantine(spark, tmp_path, "line_no", "line_text", "reason") == [
        (2, malformed_line, "bad_shape")
    ]


@pytest.mark.usefixtures("split_keys")
def test_multiline_records_across_file_splits_match_stdlib_csv(spark, tmp_path):
    rng, expected, text = random.Random(3), [], ""
    for index in range(400):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            ["".join(rng.choices('a,"\n\n\r', k=rng.randrange(4))) for _ in range(2)]
        )
        record = '1"5,' * (index % 9 == 0) + buffer.getvalue()
        expected.append((1 + text.count("\n"), record.removesuffix("\r\n")))
        text += record
    (tmp_path / "file").write_text(text, newline="")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_lines(spark, str(tmp_path), Scratch(spark, "lines"))
    assert sorted(collect_rows(lines_df.drop("file_name"))) == expected


def test_strict_validation_checks_1000_records_excluding_blank_lines(spark, tmp_path):
    def make_source(valid_count: int) -> LogSource:
        return _make_batch_source(
            spark,
            tmp_path,
            "\n\n\n".join([HEADER, *[VALID_LINE] * valid_count, "cut short"]),
            strict=True,
        )

    make_source(valid_count=1000).validate()
    with pytest.raises(DataError, match="line 3001"):
        make_source(valid_count=999).validate()


def test_leading_invalid_records_do_not_block_later_valid_records(spark, tmp_path):
    source = _make_batch_source(
        spark,
        tmp_path,
        "\n".join([HEADER, *["NA,1,2,3.5,USD"] * 1200, *[VALID_LINE] * 50]),
    )
    source.validate()
    assert source.load(f"{tmp_path}/work").count() == 50


@pytest.mark.parametrize("stated", [None, "csv"])
def test_loads_csv_without_file_extension(spark, tmp_path, stated):
    (tmp_path / "part-00000").write_text(f"{HEADER}\n{VALID_LINE}")
    source = LogSource(
        spark, f"{tmp_path}/part-00000", NEW_TRANSFERS, ReadSettings(format=stated)
    )
    assert source.load(f"{tmp_path}/work").count() == 1


def test_fractional_labels_and_ids_are_rejected_not_truncated(spark, tmp_path):
    cases = [(1.0, 1.0), (1.0, -0.5), (1.0, 0.9), (1.0, 1.5), (1.7, 0.0)]
    schema = "EventTime timestamp_ntz, UserID double, RecipientID long, Amount double, Currency string, IsFraud double"
    rows = [
        (datetime(2024, 1, 5), user_id, 2, 3.5, "USD", label)
        for user_id, label in cases
    ]
    create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/log")
    loaded_df = LogSource(spark, f"{tmp_path}/log", TRANSFERS).load(f"{tmp_path}/work")
    assert loaded_df.select("user_id", "is_fraud").collect() == [(1, 1)]
    assert _read_quarantine(spark, tmp_path, "user_id", "is_fraud", "reason") == [
        (*case, "bad_number") for case in cases[1:]
    ]
    with pytest.raises(DataError, match="4 unclean rows"):
        LogSource(spark, f"{tmp_path}/log", TRANSFERS, ReadSettings(strict=True)).load(
            f"{tmp_path}/work"
        )


def test_each_line_is_parsed_once_for_table_and_quarantine(spark, tmp_path):
    parse_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_parses(text):
        parse_count.add(text != HEADER)
        return text

    lines_df = make_table_df(
        spark,
        NEW_TRANSFERS.delivery,
        [("a", 1, HEADER), ("a", 2, VALID_LINE), ("a", 3, "cut short")],
    )
    delivery = csv_records.CsvDelivery(
        lines_df.withColumn("line_text", count_parses("line_text")), NEW_TRANSFERS
    )
    load_delivery(delivery, str(tmp_path))
    count_after_load = parse_count.value
    delivery.records().collect()
    assert parse_count.value == 2 * count_after_load
