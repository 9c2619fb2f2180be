"""Small test tables. All accounts, memos and corrupted lines in them are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from remitwatch.frames import create_local_df
from remitwatch.sources.schemas import (
    NEW_TRANSFERS,
    PAST_SCORES,
    PAYMENTS,
    TRANSFERS,
    Log,
    Table,
)

NAN, INFINITY = float("nan"), float("inf")

# A timestamp in New York's daylight saving time gap, shared by a third of the transfers.
PAYROLL_RUN_TIME = datetime(2024, 3, 10, 2, 30)

_CODE_VALUES = ["USD"] * 8 + ["EUR", "EUR", "usd", " USD", "", "NA", "€"]
_MEMOS = [
    "rent",
    "",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    " ぬ 🎁 ",
    "long " * 2000,
]
_INVALID_CELLS = [
    *(
        "",
        "NA",
        "n/a",
        "#N/A N/A",
        "-nan",
        " 7",
        "7 ",
        "1.0",
        "2",
        "yes",
        "true",
        "1e999",
        "inf",
        "0x1p3",
        "1d",
    ),
    *(
        "9223372036854775808",
        "٣",
        '"12,50"',
        'a"b',
        '"open',
        '"a"b',
        "2024-02-30",
        "0000-01-01",
        "2024-1-5",
    ),
    *(
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05T10:00:00+02:00",
        "2024-01-05 10:00:00.1234567",
    ),
]


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, table.schema.toDDL())


def write_table(
    data_dir: Path, table: Table, rows: Iterable[Sequence], part_name: str = "part"
) -> str:
    """Write one Parquet part file to the table under ``data_dir`` and return ``data_dir``."""
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
        path / f"{part_name}.parquet",
    )
    return str(data_dir)


def write_csv_files(data_dir: Path, log: Log, files: dict[str, Sequence[str]]) -> str:
    """Write the lines of each CSV file to the log's delivery table."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return write_table(data_dir, log.delivery, rows)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all seven tables with hot keys, ties, duplicates, late-arriving rows and all kinds of invalid data."""
    rng = random.Random(7)
    transfers = [
        (*_make_transaction(rng, datetime(2024, 1, 1), 150), int(rng.random() < 0.15))
        for _ in range(400)
    ]
    transfers = [
        (PAYROLL_RUN_TIME, *row[1:]) if rng.random() < 1 / 3 else row
        for row in transfers
    ]
    transfers += [
        (
            PAYROLL_RUN_TIME + timedelta(days=30, microseconds=offset),
            1,
            2,
            5.0,
            "USD",
            0,
        )
        for offset in (-1, 0, 1)
    ]
    payments = [
        (*_make_transaction(rng, datetime(2023, 12, 1), 210), int(rng.random() < 0.8))
        for _ in range(250)
    ]
    new_transfers = [
        _make_transaction(rng, datetime(2024, 5, 27), 10) for _ in range(100)
    ]
    new_transfers += new_transfers[:30] + [row[:5] for row in sorted(transfers)[-3:]]
    batch = [
        (date(2024, 6, rng.randint(1, 5)), *row, rng.choice(_MEMOS))
        for row in new_transfers
    ]
    return {
        "transfers": _add_row_ids(
            _inject_invalid_values(rng, transfers + transfers[:20], amount=3, flag=5)
        ),
        "payments": _inject_invalid_values(
            rng, payments + [payments[0]] * 120, amount=3, flag=5
        ),
        "new_transfers": _add_row_ids(
            _inject_invalid_values(rng, batch, amount=4, first=1)
        ),
        "past_scores": _make_scores(rng),
        "transfer_csv": _delivery(rng, TRANSFERS, transfers),
        "payment_csv": _delivery(rng, PAYMENTS, payments),
        "batch_csv": _delivery(
            rng, NEW_TRANSFERS, sorted(row[:5] for row in transfers)
        ),
    }


def write_edge_case_tables(data_dir: Path) -> str:
    rows_by_table = make_edge_case_tables()
    for table in (TRANSFERS, PAYMENTS, NEW_TRANSFERS):
        write_table(data_dir, table, rows_by_table[table.name])
        write_table(data_dir, table.delivery, rows_by_table[table.delivery.name])
    return write_table(data_dir, PAST_SCORES, rows_by_table[PAST_SCORES.name])


def _make_transaction(rng: random.Random, start: datetime, days: int) -> tuple:
    """Return (time, user, counterparty, amount, code). User 1 and counterparty 2 are hot keys; user 3 has a fixed amount."""
    event_time = start + timedelta(
        hours=rng.randrange(days * 24), microseconds=rng.choice([0, 0, 1, 999_999])
    )
    user_id = rng.choice(
        [1, 1, 3, rng.randint(-5, 40), rng.randint(-5, 40), rng.randint(-5, 400)]
    )
    counterparty_id = rng.choice(
        [2, 2, user_id, rng.randint(-5, 40), rng.randint(-5, 40), rng.randint(-5, 400)]
    )
    amount = rng.choice(
        [0.0, -12.5, 9_000_000.01, *(rng.randrange(1, 50_000) / 100 for _ in range(20))]
    )
    return (
        event_time,
        user_id,
        counterparty_id,
        19.99 if user_id == 3 else amount,
        rng.choice(_CODE_VALUES),
    )


def _inject_invalid_values(
    rng: random.Random,
    rows: Sequence[tuple],
    amount: int,
    flag: int | None = None,
    first: int = 0,
) -> list[tuple]:
    invalid_values = [(col_index, None) for col_index in range(first, len(rows[0]))]
    invalid_values += [(amount, NAN), (amount, INFINITY), (amount, -INFINITY)] + (
        [(flag, -1)] if flag else []
    )
    mutable_rows = [list(row) for row in rows]
    for col_index, value in invalid_values * 2:
        rng.choice(mutable_rows)[col_index] = value
    return [tuple(row) for row in mutable_rows]


def _add_row_ids(rows: Sequence[tuple]) -> list[tuple]:
    return [(3 * index - 50, *row) for index, row in enumerate(rows)]


def _make_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for transfer_id in range(240):
        event_time, _, _, amount, currency = _make_transaction(
            rng, datetime(2024, 3, 1), 20
        )
        event_time, is_fraud = (
            PAYROLL_RUN_TIME if transfer_id % 3 == 0 else event_time
        ), int(rng.random() < 0.4)
        holdout = rng.choice(["validation", "validation", "test", "test", "Test"])
        score = (rng.random() + 1.5 * is_fraud * rng.random()) / 2.5
        scores = {
            "fine": score**0.3,
            "Coarse": rng.choice([0.0, 0.25, 0.66, 1.0]),
            "flat é": 0.5,
        }
        scores |= {"only_fraud": score} if is_fraud else {"no_fraud": score}
        scores |= {f"only_{holdout}": score}
        rows += [
            (transfer_id, name, holdout, event_time, amount, currency, is_fraud, value)
            for name, value in scores.items()
        ]
    rows = _inject_invalid_values(rng, rows, amount=4, flag=6, first=3)
    for index, score in enumerate([NAN, -1.0, 1.5, INFINITY] * 3):
        rows[index * 7] = (*rows[index * 7][:-1], score)
    return rows + rows[:40] + [rows[50]] * 100


def _delivery(rng: random.Random, log: Log, rows: Sequence[tuple]) -> list[tuple]:
    columns = list(log.headers.values())
    records = [
        [str(value) for value in row] for row in rows if row[4] not in ("", "NA")
    ]
    valid_row = records[-1]

    def to_csv_lines(
        header: Sequence[str], data_rows: Iterable[Sequence[str]]
    ) -> list[str]:
        return [",".join(cells) for cells in (header, *data_rows)]

    corrupted = [
        [*valid_row[:i], cell, *valid_row[i + 1 :]]
        for i in range(len(columns))
        for cell in _INVALID_CELLS
    ]
    edge_cases = [
        ["2024-02-29", "+7", "-0", "1.5E3", '"a ""b"", c"', "True"],
        ["2024-03-10T02:30:00.5", "007", "8", ".5", " ", "False"],
    ]
    with_extras = (['"x, ""y"""', *cells, "z" * 9000, "1"] for cells in records[190:])
    files = {
        "early.csv": to_csv_lines(columns, records[:20]),
        "indexed.csv": to_csv_lines(
            ["", "Unnamed: 0", *columns],
            (["", "NA", *cells] for cells in records[20:140]),
        ),
        "reversed é/=%.csv": to_csv_lines(
            columns[::-1], (cells[::-1] for cells in records[140:170])
        ),
        "": to_csv_lines(
            [f'"{name}"' for name in columns],
            ([f'"{cell}"' for cell in cells] for cells in records[170:190]),
        ),
        "extras.csv": to_csv_lines(["Memo", *columns, "Memo", "hour"], with_extras),
        "unusual.csv": to_csv_lines(
            columns, (cells[: len(columns)] for cells in edge_cases)
        ),
        "corrupted.csv": to_csv_lines(
            columns,
            [
                *corrupted,
                [],
                columns,
                valid_row[:-1],
                [*valid_row, ""],
                valid_row,
                valid_row,
            ],
        ),
        "missing extra.csv": to_csv_lines(
            [*columns, "Note"], [[*valid_row, "None"], [*valid_row, "none"]]
        ),
        "header only.csv": to_csv_lines(columns, []),
        "wrong case.csv": to_csv_lines(
            [name.lower() for name in columns[:2]] + columns[2:], [valid_row]
        ),
        "twice.csv": to_csv_lines([*columns, "Amount"], [[*valid_row, "NA"]]),
        "open quote.csv": to_csv_lines(['"' + columns[0], *columns[1:]], [valid_row]),
        "blank header.csv": to_csv_lines([], [valid_row]),
    }
    line_rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    line_rows.append(("no header.csv", 2, ",".join(valid_row)))
    rng.shuffle(line_rows)
    return line_rows
