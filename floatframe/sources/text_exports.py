"""Write and read tables with a flat schema as CSV or fixed-width text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    rpad,
    rtrim,
    substring,
    substring_index,
)
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from floatframe.functions.text import format_fixed_point
from floatframe.sources import editions

# Multiline CSV files are not splittable on read, so limit their size.
MAX_ROWS_PER_FILE = 1_000_000
DECIMALS = 3

_CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def _require_flat(rows: DataFrame) -> None:
    nested_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    if nested_columns:
        raise ValueError(
            f"only flat columns can be exported as text, not {', '.join(nested_columns)}"
        )


def _quote_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def write_csv(rows: DataFrame, folder: str) -> str:
    """Publish UTF-8 CSV files with headers and return their folder.

    Nulls are written as empty fields and empty strings as ``""``. In a single-column table an empty field would be a
    blank line, which readers skip, so nulls are instead written as the ``null_marker`` recorded in ``_edition.json``.
    """
    _require_flat(rows)
    null_marker = f"null-{uuid.uuid4().hex}"
    null_value = null_marker if len(rows.columns) == 1 else ""
    writer = rows.write.options(
        **_CSV_FORMAT,
        nullValue=null_value,
        emptyValue='""',
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )
    metadata = {"null_marker": null_marker, "schema": rows.schema.jsonValue()}
    return editions.publish(rows.sparkSession, folder, writer.csv, **metadata).path


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current ``write_csv`` export. The round trip is lossless."""
    edition = editions.get_current_edition(spark, folder)
    # Spark reads an empty field as nullValue, then treats any equal value as null, so it must not occur in the data.
    reader = spark.read.options(
        **_CSV_FORMAT, multiLine="true", nullValue=edition.details["null_marker"]
    )
    return reader.csv(edition.path, edition.schema, mode="FAILFAST")


def _format_as_ascii(field: StructField) -> Column:
    value = _quote_column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        text = format_fixed_point(value.cast("double"), DECIMALS)
    elif isinstance(field.dataType, TimestampNTZType | TimestampType):
        text = substring_index(value.cast("string"), ".", 1)
    elif isinstance(field.dataType, StringType):
        text = regexp_replace(value, "[^ -~]", "?")
    else:
        text = value.cast("string")
    return coalesce(text, lit(""))


def write_fixed_width(rows: DataFrame, folder: str) -> str:
    """Publish fixed-width ASCII files and return their folder.

    Each column is as wide as its widest value, with one space between columns. Names, zero-based offsets and widths
    are recorded as ``layout`` in the ``_edition.json`` sidecar. Doubles are formatted to three decimals, timestamps
    are truncated to seconds, and characters outside printable ASCII become ``?``.
    """
    _require_flat(rows)
    text_columns = [_format_as_ascii(field) for field in rows.schema]
    widths = [
        width or 1
        for width in rows.agg(*[F.max(length(text)) for text in text_columns]).first()
    ]
    padded_columns, layout = [], []
    for index, (field, text, width) in enumerate(
        zip(rows.schema, text_columns, widths)
    ):
        pad = lpad if isinstance(field.dataType, NumericType) else rpad
        padded_columns.append(pad(text, width, " "))
        layout.append(
            {"name": field.name, "offset": sum(widths[:index]) + index, "width": width}
        )
    write = rows.select(concat_ws(" ", *padded_columns)).write.text
    return editions.publish(
        rows.sparkSession, folder, write, layout=layout, schema=rows.schema.jsonValue()
    ).path


def read_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current ``write_fixed_width`` export. Strings are right-trimmed; blank non-string fields become null."""
    edition = editions.get_current_edition(spark, folder)
    columns = []
    for field, field_layout in zip(edition.schema, edition.details["layout"]):
        text = rtrim(
            substring("value", field_layout["offset"] + 1, field_layout["width"])
        )
        is_string = isinstance(field.dataType, StringType)
        columns.append(
            (text if is_string else nullif(text, lit("")).cast(field.dataType)).alias(
                field.name
            )
        )
    return spark.read.text(edition.path).select(*columns)
