"""Ingestion and validation jobs for transfer, payment and scoring batch CSV files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.errors import DataError
from remitwatch.frames import parallel_map, union_all
from remitwatch.models.registry import DEFAULT_MODEL_NAME, SavedModel
from remitwatch.settings import NULL_MARKERS, ReadSettings
from remitwatch.sources.csv_records import BAD_HEADER, CsvDelivery, get_rejected_records
from remitwatch.sources.logs import LogSource, load_delivery
from remitwatch.sources.schemas import LOGS, NEW_TRANSFERS, PAYMENTS, TRANSFERS, Log
from remitwatch.sources.tables import read_csv_delivery, read_table
from remitwatch.storage import new_scratch_path, store
from remitwatch.workflows.batch_files import EMPTY, NO_HISTORY


def _ingest(
    spark: SparkSession, data_dir: str, log: Log, work_dir: str | None, strict: bool
) -> DataFrame:
    delivery = read_csv_delivery(spark, data_dir, log, ReadSettings(strict=strict))
    return load_delivery(delivery, work_dir or new_scratch_path(spark, "ingest"))


def ingest_transfer_files(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a typed, labelled transfer table with the valid records from the input files."""
    return _ingest(spark, data_dir, TRANSFERS, work_dir, strict)


def ingest_payment_files(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a typed payment table with the valid records from the input files."""
    return _ingest(spark, data_dir, PAYMENTS, work_dir, strict)


def ingest_batch_files(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a typed table of unlabelled transfers, keeping their extra columns for the export."""
    return _ingest(spark, data_dir, NEW_TRANSFERS, work_dir, strict)


def ingest_batch_delivery(
    spark: SparkSession,
    path: str,
    work_dir: str,
    read_settings: ReadSettings = ReadSettings(),
) -> DataFrame:
    """Load the files at ``path`` into the batch and quarantine tables, and return each record with its status."""
    accepted = (
        LogSource(spark, path, NEW_TRANSFERS, read_settings)
        .load(work_dir)
        .withColumn("status", F.lit("accepted"))
    )
    rejected = spark.read.parquet(f"{work_dir}/quarantine/{NEW_TRANSFERS.name}")
    return union_all([accepted, rejected.withColumnRenamed("reason", "status")])


def _union_delivery_reports(
    spark: SparkSession,
    data_dir: str,
    logs: Sequence[Log],
    report_fn: Callable[[CsvDelivery], DataFrame],
    read_settings: ReadSettings = ReadSettings(),
) -> DataFrame:
    def build_source_report(log: Log) -> DataFrame:
        report = report_fn(read_csv_delivery(spark, data_dir, log, read_settings))
        return report.select(F.lit(log.delivery.name).alias("source_table"), "*")

    return union_all(parallel_map(spark, build_source_report, logs))


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected CSV records with their raw text, and return their locations and rejection reasons."""
    work_dir = work_dir or new_scratch_path(spark, "rejected-lines")
    rejected = _union_delivery_reports(
        spark, data_dir, LOGS, lambda delivery: get_rejected_records(delivery.records())
    )
    return store(rejected, f"{work_dir}/quarantine/csv_lines").drop("line_text")


def missing_cell_report(
    spark: SparkSession, data_dir: str, *, missing_words: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Count total and missing cells per file and column, including unused columns, to guide upstream fixes."""
    read_settings = ReadSettings(missing_words=tuple(missing_words))
    return _union_delivery_reports(
        spark, data_dir, LOGS, CsvDelivery.missing_cells, read_settings
    )


def validate_training_inputs(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the header and first 1,000 records of each training file before running the expensive stages."""
    logs = (TRANSFERS, PAYMENTS)
    checks = _union_delivery_reports(
        spark, data_dir, logs, CsvDelivery.check_files
    ).select(
        "source_table",
        "file_name",
        F.array_join("missing_columns", ",").alias("missing_columns"),
        "checked_records",
        "bad_records",
        ((F.array_size("missing_columns") == 0) & (F.col("bad_records") == 0)).alias(
            "passed"
        ),
    )
    if strict:
        for log in logs:
            if read_table(spark, data_dir, log.delivery).isEmpty():
                raise DataError(f"No file of {log.name} was delivered")
        if failed_check := checks.where(~F.col("passed")).first():
            raise DataError(
                f"A training file failed its check: {failed_check.asDict()}"
            )
    return checks


def validate_scoring_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    strict: bool = False,
) -> DataFrame:
    """Validate each batch file's header and first 1,000 records, and check that history is available for scoring.

    If ``model_dir`` is given, raise unless it contains a saved model and threshold.
    """
    if model_dir:
        SavedModel(spark, model_dir, model_name).require_tuned()
    no_history = any(
        read_table(spark, data_dir, log).isEmpty() for log in (TRANSFERS, PAYMENTS)
    )
    status = (
        F.when(F.lit(no_history), NO_HISTORY)
        .when(F.array_size("missing_columns") > 0, BAD_HEADER)
        .when(F.col("checked_records") == 0, EMPTY)
        .when(F.col("bad_records") > 0, "bad_records")
        .otherwise("ok")
    )
    file_stats = read_csv_delivery(spark, data_dir, NEW_TRANSFERS).check_files()
    checks = file_stats.withColumn("status", status).drop("missing_columns")
    if strict and (failed_check := checks.where(F.col("status") != "ok").first()):
        raise DataError(f"A batch file failed its check: {failed_check.asDict()}")
    return checks
