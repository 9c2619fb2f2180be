"""Load a log from Parquet or CSV files with headers, quarantining invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.errors import DataError, MissingInputError
from remitwatch.frames import parallel_map
from remitwatch.operators.quality import ColumnTypes, get_valid_rows, get_invalid_rows
from remitwatch.operators.snapshots import History
from remitwatch.settings import ReadSettings
from remitwatch.sources.csv_lines import read_first_lines, read_lines
from remitwatch.sources.csv_records import (
    CHECKED_RECORDS,
    CsvDelivery,
    get_accepted_records,
    get_rejected_records,
)
from remitwatch.sources.schemas import NEW_TRANSFERS, PAYMENTS, TRANSFERS, Log
from remitwatch.storage import (
    Scratch,
    read_first_bytes,
    find_first_data_file,
    store,
    store_with_count,
)

_PARQUET_MAGIC = b"PAR1"


def _write_quarantine(
    rejected_df: DataFrame, path: str, source_name: str, strict: bool
) -> None:
    """Overwrite the quarantine table at ``path``. If ``strict``, raise when it is not empty."""
    _, rejected_count = store_with_count(rejected_df, path)
    if strict and rejected_count:
        raise DataError(
            f"{source_name} has {rejected_count} unclean rows; {path} lists them with their reasons"
        )


def load_delivery(delivery: CsvDelivery, work_dir: str) -> DataFrame:
    """Overwrite a typed table in ``work_dir`` with the accepted records and quarantine the rejected ones.

    Each line is parsed once. Only new-transfer batches retain the ``extras`` column, which the export needs.
    """
    log_name = delivery.log.name
    records_df = delivery.records().withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )
    with Scratch(records_df.sparkSession, "csv-records") as scratch:
        records_df = scratch.keep(
            records_df if log_name == NEW_TRANSFERS.name else records_df.drop("extras")
        )
        _write_quarantine(
            get_rejected_records(records_df),
            f"{work_dir}/quarantine/{log_name}",
            log_name,
            delivery.reading.strict,
        )
        return store(
            get_accepted_records(records_df), f"{work_dir}/ingested/{log_name}"
        )


@dataclass(frozen=True)
class LogSource:
    """A Parquet or (optionally compressed) CSV log, located by a file path, directory or glob pattern."""

    spark: SparkSession
    path: str
    declared: Log
    reading: ReadSettings = ReadSettings()

    @property
    def log(self) -> Log:
        return self.declared.with_text_ids() if self.reading.text_ids else self.declared

    def is_csv(self) -> bool:
        first_file = find_first_data_file(self.spark, self.path)
        if first_file is None:
            raise MissingInputError(
                f"The {self.log.name} input is missing or empty: {self.path}"
            )
        if self.reading.format:
            return self.reading.format == "csv"
        return (
            read_first_bytes(self.spark, first_file, len(_PARQUET_MAGIC))
            != _PARQUET_MAGIC
        )

    def validate(self) -> None:
        """Fail fast if the log is missing, lacks required columns or has no valid rows.

        In strict mode, an invalid record among a CSV file's first records also fails; `load` checks every record.
        """
        if self.is_csv():
            with Scratch(self.spark, "csv-check") as scratch:
                has_valid_rows = self._check_csv(scratch)
        else:
            has_valid_rows = not get_valid_rows(
                self._table(), self.log.flag, self._types
            ).isEmpty()
        if not has_valid_rows:
            raise DataError(f"The {self.log.name} input has no clean row: {self.path}")

    def load(self, work_dir: str) -> DataFrame:
        """Return the valid rows and write the invalid ones to the quarantine table in ``work_dir``."""
        if self.is_csv():
            with Scratch(self.spark, "csv-lines") as scratch:
                return load_delivery(self._delivery(scratch), work_dir)
        df = self._table()
        log_name = self.log.name
        flag_column = self.log.flag
        _write_quarantine(
            get_invalid_rows(df, flag_column, self._types),
            f"{work_dir}/quarantine/{log_name}",
            log_name,
            self.reading.strict,
        )
        return get_valid_rows(df, flag_column, self._types)

    def _check_csv(self, scratch: Scratch) -> bool:
        """Return whether any record is valid. Raise for an invalid file in strict mode or if no record is valid."""
        first_lines_df = read_first_lines(
            self.spark, self.path, CHECKED_RECORDS, scratch, self.reading.multi_line
        )
        has_failed = (F.array_size("missing_columns") > 0) | (F.col("bad_records") > 0)
        first_failure = F.min(
            F.when(
                has_failed, F.struct("file_name", "missing_columns", "first_bad_line")
            )
        )
        any_valid = F.bool_or(F.col("checked_records") > F.col("bad_records"))
        failure, has_valid_rows = (
            CsvDelivery(first_lines_df, self.log, self.reading)
            .check_files()
            .agg(first_failure, any_valid)
            .first()
        )
        if failure and not (self.reading.strict or has_valid_rows):
            has_valid_rows = not get_accepted_records(
                self._delivery(scratch).records()
            ).isEmpty()
        if failure and (self.reading.strict or not has_valid_rows):
            if failure.missing_columns:
                raise DataError(
                    f"{failure.file_name} lacks the columns {failure.missing_columns}"
                )
            raise DataError(
                f"{failure.file_name} has a defect in line {failure.first_bad_line}"
            )
        return bool(has_valid_rows)

    def _delivery(self, scratch: Scratch) -> CsvDelivery:
        return CsvDelivery(
            read_lines(self.spark, self.path, scratch, self.reading.multi_line),
            self.log,
            self.reading,
        )

    @property
    def _types(self) -> ColumnTypes:
        return [
            (column, self.log.schema[column].dataType) for column in self.log.headers
        ]

    def _table(self) -> DataFrame:
        """Read the Parquet table and rename its required columns to match the declared schema."""
        header_to_column = {
            header: column for column, header in self.log.headers.items()
        }
        df = self.spark.read.parquet(self.path).withColumnsRenamed(header_to_column)
        missing_columns = [
            column for column in self.log.headers if column not in df.columns
        ]
        if missing_columns:
            raise DataError(f"{self.path} lacks the columns {missing_columns}")
        return df.drop(*(name for name in df.columns if name.startswith("Unnamed:")))


@dataclass(frozen=True)
class LogPaths:
    """Input paths and read settings for the transfer and payment logs."""

    transfers: str
    payments: str
    reading: ReadSettings = ReadSettings()

    @classmethod
    def in_folder(cls, data_dir: str, strict: bool = False) -> "LogPaths":
        return cls(
            TRANSFERS.path(data_dir), PAYMENTS.path(data_dir), ReadSettings(strict)
        )

    def sources(
        self, spark: SparkSession, extra_inputs: Sequence[str] = ()
    ) -> list[LogSource]:
        return [
            LogSource(
                spark,
                self.transfers,
                TRANSFERS.with_numbers(extra_inputs),
                self.reading,
            ),
            LogSource(spark, self.payments, PAYMENTS, self.reading),
        ]

    def load(
        self, spark: SparkSession, work_dir: str, extra_inputs: Sequence[str] = ()
    ) -> History:
        """Load the valid rows of both logs. Transfers must also have a finite number in each ``extra_inputs`` column."""
        return History(
            *parallel_map(
                spark,
                lambda source: source.load(work_dir),
                self.sources(spark, extra_inputs),
            )
        )
