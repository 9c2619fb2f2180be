"""Schema definitions for the service's tables and CSV deliveries."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCOUNT_COLUMNS = ("user_id", "recipient_id", "merchant_id")

# Maps each column name to its header in the source CSV files.
CSV_HEADERS = {
    "event_time": "EventTime",
    "user_id": "UserID",
    "recipient_id": "RecipientID",
    "merchant_id": "MerchantID",
    "amount": "Amount",
    "currency": "Currency",
    "country": "Country",
    "is_fraud": "IsFraud",
    "transaction_successful": "TransactionSuccessful",
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table in the data directory, stored as a file or directory named ``<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"


@dataclass(frozen=True)
class Log(Table):
    """A transaction table, with its table of raw CSV lines and an optional 0/1 flag column."""

    delivery: Table
    flag: str | None = None
    numbers: tuple[str, ...] = ()

    @property
    def headers(self) -> dict[str, str]:
        """A mapping from this log's required columns to their CSV headers."""
        declared_headers = {
            name: CSV_HEADERS[name] for name in self.schema.names if name in CSV_HEADERS
        }
        return declared_headers | {name: name for name in self.numbers}

    def with_numbers(self, column_names: Sequence[str]) -> "Log":
        """Return a copy with additional required columns that must contain finite numbers."""
        column_types = {
            field.name: field.dataType for field in self.schema
        } | dict.fromkeys(column_names, DoubleType())
        return replace(
            self, schema=_build_schema(**column_types), numbers=tuple(column_names)
        )

    def with_text_ids(self) -> "Log":
        """Return a copy with string account and merchant IDs, for services whose IDs are not numeric."""
        column_types = {field.name: field.dataType for field in self.schema}
        string_id_types = {
            name: StringType() for name in ACCOUNT_COLUMNS if name in column_types
        }
        return replace(self, schema=_build_schema(**(column_types | string_id_types)))


CSV_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

TRANSFERS = Log(
    "transfers",
    _build_schema(
        row_id=LongType(),
        event_time=TimestampNTZType(),
        user_id=LongType(),
        recipient_id=LongType(),
        amount=DoubleType(),
        currency=StringType(),
        is_fraud=IntegerType(),
    ),
    delivery=Table("transfer_csv", CSV_LINES),
    flag="is_fraud",
)

PAYMENTS = Log(
    "payments",
    _build_schema(
        event_time=TimestampNTZType(),
        user_id=LongType(),
        merchant_id=LongType(),
        amount=DoubleType(),
        country=StringType(),
        transaction_successful=IntegerType(),
    ),
    delivery=Table("payment_csv", CSV_LINES),
    flag="transaction_successful",
)

NEW_TRANSFERS = Log(
    "new_transfers",
    _build_schema(
        row_id=LongType(),
        batch_date=DateType(),
        event_time=TimestampNTZType(),
        user_id=LongType(),
        recipient_id=LongType(),
        amount=DoubleType(),
        currency=StringType(),
        memo=StringType(),
    ),
    delivery=Table("batch_csv", CSV_LINES),
)

PAST_SCORES = Table(
    "past_scores",
    _build_schema(
        transfer_id=LongType(),
        model_name=StringType(),
        holdout=StringType(),
        event_time=TimestampNTZType(),
        amount=DoubleType(),
        currency=StringType(),
        is_fraud=IntegerType(),
        score=DoubleType(),
    ),
)

LOGS = (TRANSFERS, PAYMENTS, NEW_TRANSFERS)
