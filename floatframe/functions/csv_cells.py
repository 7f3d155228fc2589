"""Parse typed values from CSV lines whose column order is defined by each file's header.

Spark's CSV reader applies one schema by position, but a delivery mixes thousands of column orders, so lines are
split with column expressions and cells are selected by name. Unparseable values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    rpad,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType

from floatframe.schemas import DOUBLE, INT, TEXT, TIME

# Cell values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_CELL_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_LINE = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'
_NUMBER = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_MONTH_FIRST_DATE = rf"(\d\d)/(\d\d)/({_YEAR})"
_ISO_TIME = (
    rf"{_YEAR}-\d\d-\d\d(?:[ T]{_HOUR_MINUTE}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE})?)?"
)
_PLAIN_UTC_TIME = rf"\A{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:[0-5]\d(?:\.\d+)?Z?)?\z"
_LENIENT_TIME = rf"""(?x) \A \s*
    (?: (?<year>{_YEAR}) [-/] (?<month>\d\d?) [-/] (?<day>\d\d?)
      | (?<monthFirst>\d\d?) / (?<daySecond>\d\d?) / (?<yearLast>{_YEAR}) )
    (?: [\sT] (?<clock>\d\d?:\d\d (?: :[0-5]\d (?:\.\d+)? )? )
        \s? (?: Z | UTC | (?<hours>[+-][01]\d) (?: :? (?<minutes>\d\d) )? )? )?
    \s* \z"""
_TIMESTAMP_LENGTH = len("2023-01-31 23:59:59")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving their quotes."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends in an unterminated quoted cell. Only a leading quote starts a quoted cell."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_LINE)


def unquote(cell: Column) -> Column:
    inner = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), inner).otherwise(cell)


def read_text(cell: Column) -> Column:
    null_values = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return when(~cell.isin(null_values), unquote(cell))


def read_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def read_int(text: Column) -> Column:
    """Parse a 32-bit integer in integer, decimal or scientific notation: 3, 3.0 or 3e0."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (number == rint(number)), number.try_cast("int"))


def read_time(text: Column) -> Column:
    """Parse ``MM/dd/yyyy``, or an ISO date with an optional time and offset, into a UTC timestamp."""
    iso = when(
        text.contains("/"), regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    ).otherwise(text)
    local_time = substring(iso, 1, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    zone = substring(text, _TIMESTAMP_LENGTH + 1, len("+00:00")).try_cast(
        "interval hour to minute"
    )
    offset = when(length(text) > _TIMESTAMP_LENGTH + len("Z"), zone).otherwise(
        expr("INTERVAL 0 MINUTES")
    )
    return when(
        text.rlike(rf"\A(?:{_ISO_TIME}|{_MONTH_FIRST_DATE})\z"), local_time - offset
    )


def read_loose_time(text: Column) -> Column:
    """Parse a timestamp like ``read_time``, but also accept formats exported by spreadsheets and other tools.

    These include slashes in a year-first date, single-digit months, days and hours, a time after any date format,
    omitted or fractional seconds, a ``UTC`` suffix, and offsets without a colon or minutes.
    """
    local_time = regexp_replace(
        text,
        _LENIENT_TIME,
        "${year}${yearLast}-${month}${monthFirst}-${day}${daySecond} ${clock}",
    )
    zone = regexp_replace(text, _LENIENT_TIME, "${hours}:${minutes}")
    offset = when(zone == ":", "00:00").otherwise(rpad(zone, len("+00:00"), "0"))
    normalized = local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )
    # Fast path: most cells can be cast directly, skipping the slow regex normalization.
    return when(text.rlike(_PLAIN_UTC_TIME), text.try_cast("timestamp_ntz")).when(
        text.rlike(_LENIENT_TIME), normalized
    )


def parse_as(text: Column, data_type: DataType, lenient_times: bool = False) -> Column:
    parsers = {
        DOUBLE: read_double,
        INT: read_int,
        TIME: read_loose_time if lenient_times else read_time,
    }
    return text if data_type == TEXT else parsers[data_type](text)
