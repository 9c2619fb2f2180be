"""Read the Parquet tables in a data directory using their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.decisions import is_probability
from remitwatch.operators.quality import get_valid_rows
from remitwatch.operators.snapshots import History
from remitwatch.settings import TriggerSettings, ReadSettings
from remitwatch.sources.csv_records import CsvDelivery
from remitwatch.sources.schemas import PAST_SCORES, PAYMENTS, TRANSFERS, Log, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table.path(data_dir))


def read_clean(spark: SparkSession, data_dir: str, log: Log) -> DataFrame:
    return get_valid_rows(read_table(spark, data_dir, log), log.flag)


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read the valid rows of the transfer and payment logs."""
    return History(
        read_clean(spark, data_dir, TRANSFERS), read_clean(spark, data_dir, PAYMENTS)
    )


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical scores, keeping only valid probabilities."""
    return read_table(spark, data_dir, PAST_SCORES).where(
        is_probability(F.col("score"))
    )


def read_labelled_scores(
    spark: SparkSession, data_dir: str, holdout: str | None = None
) -> DataFrame:
    """Read valid historical scores labelled 0 or 1, optionally filtered to one holdout set."""
    labelled_df = read_scores(spark, data_dir).where(F.col("is_fraud").isin(0, 1))
    return labelled_df.where(F.col("holdout") == holdout) if holdout else labelled_df


def read_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    log: Log,
    read_settings: ReadSettings = ReadSettings(),
) -> CsvDelivery:
    """Read a log's raw CSV lines as a `CsvDelivery`."""
    return CsvDelivery(read_table(spark, data_dir, log.delivery), log, read_settings)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Read the table's files as a streaming DataFrame."""
    reader = spark.readStream.schema(table.schema)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Spark can stream a directory or glob but not a single file, so use a glob that matches either layout.
    parent_dir, _, name = table.path(data_dir).rpartition("/")
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent_dir)
    return reader.parquet(f"{escaped_dir}/{{{name}}}")
