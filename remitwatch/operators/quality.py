"""Row-level data quality checks for the input logs.

A row is *valid* if no column is null, its amount is finite and its flag, if the log has one, is 0 or 1.
Every column is checked, whether or not a model uses it.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StructField,
)

from remitwatch.functions.arithmetic import is_finite
from remitwatch.storage import quoted

MISSING_VALUE = "missing_value"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"

ColumnTypes = Sequence[tuple[str, DataType]]


def _is_present(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def _safe_cast(field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, returning null if the cast fails or would truncate a fraction to an integer."""
    value = F.col(quoted(field.name))
    cast_value = value.try_cast(target_type)
    if isinstance(field.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(cast_value.try_cast(field.dataType) == value, cast_value)
    return cast_value


def _build_casts(df: DataFrame, types: ColumnTypes) -> dict[str, Column]:
    return {
        name: _safe_cast(df.schema[name], dtype)
        for name, dtype in types
        if df.schema[name].dataType != dtype
    }


def _build_validation_rules(
    df: DataFrame, flag_col: str | None, types: ColumnTypes
) -> list[tuple[str, str, Column]]:
    """Return a (reason, column, condition) tuple per rule, in the order in which failures are reported."""
    casts = _build_casts(df, types)
    numeric_cols = dict.fromkeys(
        ["amount", *(name for name, dtype in types if dtype == DoubleType())]
    )
    rules = [(MISSING_VALUE, field.name, _is_present(field)) for field in df.schema]
    for name, value in casts.items():
        rules.append(
            (BAD_TIME if name == "event_time" else BAD_NUMBER, name, value.isNotNull())
        )
    rules += [
        (BAD_NUMBER, name, is_finite(casts.get(name, F.col(name))))
        for name in numeric_cols
    ]
    if flag_col:
        rules.append(
            (BAD_NUMBER, flag_col, casts.get(flag_col, F.col(flag_col)).isin(0, 1))
        )
    return rules


def _all_rules_pass(rules: list[tuple[str, str, Column]]) -> Column:
    return reduce(and_, (condition for _, _, condition in rules))


def get_valid_rows(
    df: DataFrame, flag_col: str | None = None, types: ColumnTypes = ()
) -> DataFrame:
    """Return the valid rows, casting the columns listed in ``types``. A failed cast makes a row invalid."""
    return df.where(
        _all_rules_pass(_build_validation_rules(df, flag_col, types))
    ).withColumns(_build_casts(df, types))


def get_invalid_rows(
    df: DataFrame, flag_col: str | None = None, types: ColumnTypes = ()
) -> DataFrame:
    """Return the invalid rows, uncast, with the ``reason`` and ``bad_column`` of their first failed rule."""
    rules = _build_validation_rules(df, flag_col, types)
    return df.where(~_all_rules_pass(rules)).withColumns(
        {
            "reason": F.coalesce(
                *(F.when(~condition, reason) for reason, _, condition in rules)
            ),
            "bad_column": F.coalesce(
                *(F.when(~condition, column) for _, column, condition in rules)
            ),
        }
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its null/NaN count and whether the whole table has no missing values."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(~_is_present(field)).alias("missing_count"),
        )
        for field in df.schema
    ]
    counts = df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    table_passes = F.forall("columns", lambda column: column["missing_count"] == 0)
    return counts.select(
        F.inline("columns"), "row_count", table_passes.alias("table_passes")
    )
