"""Parse incoming CSV files into typed records, mapping columns by header name.

Files differ in column order, index columns and extra columns, so each line is joined to its own file's
header. This lets multiple tasks parse a file of any size in parallel.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from remitwatch.functions.csv_cells import (
    split_cells,
    parse_amount,
    parse_flag,
    parse_integer,
    parse_timestamp,
)
from remitwatch.functions.summaries import total
from remitwatch.operators.quality import BAD_NUMBER, BAD_TIME, MISSING_VALUE
from remitwatch.operators.skew import salted_left_join
from remitwatch.settings import ReadSettings
from remitwatch.sources.schemas import Log

BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"

# Number of records per file to validate in the preflight check before an expensive job.
CHECKED_RECORDS = 1000

# Headers are broadcast if the total size of their lines and file names is within this limit.
MOST_BROADCAST_HEADER_BYTES = 8 << 20


def _is_data_column(name: Column) -> Column:
    """Return false for the index columns written by DataFrame libraries."""
    return (name != "") & ~name.startswith("Unnamed:")


@dataclass(frozen=True)
class CsvDelivery:
    """Parser for the lines of one log's CSV files. Line 1 is a file's header; later non-empty lines are records."""

    lines: DataFrame
    log: Log
    reading: ReadSettings = ReadSettings()

    def records(self) -> DataFrame:
        """Return every record with its typed columns, ``extras`` and rejection ``reason`` (null if valid)."""
        records = _with_cells(self._record_lines())
        headers = self._headers()
        (header_bytes,) = (
            self._header_lines()
            .agg(total(F.octet_length(F.concat("file_name", "line_text"))))
            .first()
        )
        if header_bytes <= MOST_BROADCAST_HEADER_BYTES:
            return self._classify(
                records.join(F.broadcast(headers), "file_name", "left")
            )
        return self._classify(salted_left_join(records, (headers, ["file_name"])))

    def check_files(self, count: int = CHECKED_RECORDS) -> DataFrame:
        """Return one row per file with its missing columns and validation results for its first ``count`` records."""
        row_num = F.row_number().over(
            Window.partitionBy("file_name").orderBy("line_no")
        )
        head_df = (
            self._record_lines()
            .withColumn("_number", row_num)
            .where(F.col("_number") <= count)
        )
        headers = self._headers()
        validated = self._classify(
            _with_cells(head_df).join(headers, "file_name", "left")
        )
        file_stats = validated.groupBy("file_name").agg(
            F.count("*").alias("checked_records"),
            F.count("reason").alias("bad_records"),
            F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
        files = self.lines.select("file_name").distinct()
        return (
            files.join(
                headers.select("file_name", "missing_columns"), "file_name", "left"
            )
            .join(file_stats, "file_name", "left")
            .withColumn(
                "missing_columns", F.coalesce("missing_columns", F.lit(self._required))
            )
            .fillna(0, ["checked_records", "bad_records"])
        )

    def missing_cells(self) -> DataFrame:
        """Count total and missing cells per file and column, over records that match the header's column count."""
        join_keys = ["file_name", "width", "position"]

        def explode_cells(lines: DataFrame) -> DataFrame:
            return _with_cells(lines).select(
                "file_name",
                F.array_size("cells").alias("width"),
                F.posexplode("cells").alias("position", "cell"),
            )

        counts = (
            explode_cells(self._record_lines())
            .groupBy(*join_keys)
            .agg(
                F.count("*").alias("cells"),
                F.count_if(self._is_missing(F.col("cell"))).alias("missing"),
            )
        )
        columns = explode_cells(self._header_lines()).where(
            _is_data_column(F.col("cell"))
        )
        return (
            columns.join(counts, join_keys, "left")
            .groupBy("file_name", F.col("cell").alias("column_name"))
            .agg(
                F.sum("cells").alias("cell_count"),
                F.sum("missing").alias("missing_count"),
            )
            .fillna(0)
        )

    @property
    def _required(self) -> list[str]:
        return sorted(self.log.headers.values())

    def _is_missing(self, cell: Column) -> Column:
        return cell.isin("", *self.reading.missing_words)

    def _convert(self, column: str, cell: Column) -> Column:
        match self.log.schema[column].dataType:
            case TimestampNTZType():
                return parse_timestamp(cell, self.reading.time_pattern)
            case LongType():
                return parse_integer(cell)
            case DoubleType():
                return parse_amount(cell)
            case IntegerType():
                return parse_flag(cell)
            case _:
                return cell

    def _header_lines(self) -> DataFrame:
        return self.lines.where(F.col("line_no") == 1)

    def _record_lines(self) -> DataFrame:
        return self.lines.where((F.col("line_no") > 1) & (F.col("line_text") != ""))

    def _headers(self) -> DataFrame:
        """Return each file's column positions and any required columns that are missing or duplicated."""
        names = F.col("cells")

        def is_missing_or_duplicated(required_name: Column) -> Column:
            return ~F.array_size(
                F.filter(names, lambda name: name == required_name)
            ).eqNullSafe(1)

        def is_extra(column: Column) -> Column:
            return _is_data_column(column["name"]) & ~column["name"].isin(
                self._required
            )

        indexed_columns = F.transform(
            names, lambda name, index: F.struct(name.alias("name"), index.alias("at"))
        )
        return _with_cells(self._header_lines()).select(
            "file_name",
            F.filter(F.lit(self._required), is_missing_or_duplicated).alias(
                "missing_columns"
            ),
            F.array_size(names).alias("width"),
            F.filter(indexed_columns, is_extra).alias("extra_columns"),
            *(
                (F.array_position(names, header) - 1).cast("int").alias(f"{column}_at")
                for column, header in self.log.headers.items()
            ),
        )

    def _classify(self, records: DataFrame) -> DataFrame:
        """Parse the cells of records already joined to their header, and set ``reason`` to the first failed check."""
        extras = F.transform(
            "extra_columns",
            lambda extra: F.struct(
                extra["name"].alias("name"), F.get("cells", extra["at"]).alias("value")
            ),
        )
        cells = {column: F.get("cells", f"{column}_at") for column in self.log.headers}
        values = {column: self._convert(column, cell) for column, cell in cells.items()}
        has_missing = reduce(or_, map(self._is_missing, cells.values()))
        validation_error = (
            F.when(~F.array_size("missing_columns").eqNullSafe(0), BAD_HEADER)
            .when(~F.array_size("cells").eqNullSafe(F.col("width")), BAD_SHAPE)
            .when(
                has_missing
                | F.exists(extras, lambda extra: self._is_missing(extra["value"])),
                MISSING_VALUE,
            )
        )
        parse_error = F.when(F.isnull("event_time"), BAD_TIME).when(
            reduce(or_, map(F.isnull, values)), BAD_NUMBER
        )
        return records.withColumns(
            {**values, "extras": extras, "reason": validation_error}
        ).select(
            "file_name",
            "line_no",
            "line_text",
            *values,
            "extras",
            F.coalesce("reason", parse_error).alias("reason"),
        )


def _with_cells(lines: DataFrame) -> DataFrame:
    return lines.withColumn("cells", split_cells(F.col("line_text")))


def get_accepted_records(records: DataFrame) -> DataFrame:
    return records.where(F.isnull("reason")).drop("line_text", "reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw line and rejection reason of each rejected record."""
    return records.where(F.isnotnull("reason")).select(
        "file_name", "line_no", "line_text", "reason"
    )
