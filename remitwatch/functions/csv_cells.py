"""Expressions that split RFC 4180 CSV lines into cells and strictly parse them into typed values.

Spark's CSV reader repairs bad quoting and pads short records. These expressions return null instead,
so that a malformed record can be quarantined with a rejection reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import is_finite

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long lines.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"

# When detecting record boundaries, only a leading quote opens a quoted cell. Other quotes outside one are literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_LENIENT_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_LENIENT_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def opens_quote(line: Column) -> Column:
    """Check whether ``line``, read as the start of a record, ends inside a quoted cell."""
    return line.contains('"') & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def stays_in_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted cell also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})'
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted cell closes it properly and ends the record."""
    return line.contains('"') & line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_LENIENT_CELL_PATTERN})*+\r?\z'
    )


def split_cells(line: Column) -> Column:
    """Split a line into unquoted, untrimmed cells, or return null if its quoting is malformed."""
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def join_cells(cells: Column) -> Column:
    """Serialize ``cells`` as a CSV line. This is the inverse of `split_cells`."""
    return F.array_join(F.transform(cells, _quote), ",", "")


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)


def parse_timestamp(cell: Column, pattern: str | None = None) -> Column:
    """Parse ``YYYY-MM-DD`` with optional ``HH:MM:SS`` and up to six fractional digits, or return null if invalid.

    If ``pattern`` is given, the cell must match that Spark datetime pattern instead.
    """
    if pattern is None:
        return F.when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))
    # from_csv is the only parser that accepts a pattern, returns null on failure and applies no time zone.
    return F.from_csv(
        _quote(cell),
        "time timestamp_ntz",
        {"timestampNTZFormat": pattern, "escape": '"'},
    )["time"]


def parse_integer(cell: Column) -> Column:
    """Parse a 64-bit decimal integer, or return null if invalid."""
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))


def parse_amount(cell: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, or return null if invalid."""
    amount = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_PATTERN) & is_finite(amount), amount)


def parse_flag(cell: Column) -> Column:
    """Return 1 for ``1`` or ``True``, 0 for ``0`` or ``False``, and null otherwise."""
    return F.when(cell.isin("1", "True"), 1).when(cell.isin("0", "False"), 0)
