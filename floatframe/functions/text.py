"""String formatting and normalization."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    floor,
    format_string,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    upper,
    when,
)


def format_template(template: str, **fields: Column) -> Column:
    """Render a ``str.format``-style template from columns. The result is null if any referenced field is null."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(fields[field].cast("string"))
    return concat(*parts)


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a double as fixed-point, using integer arithmetic where possible as ``format_string`` is much slower."""
    scaled = floor(F.abs(number) * 10**decimals + 0.5)
    int_part = floor(scaled / 10**decimals)
    fraction = lpad((scaled % 10**decimals).cast("string"), decimals, "0")
    fast_path = concat(
        when((number < 0) & (scaled > 0), "-").otherwise(""),
        int_part.cast("string"),
        lit("."),
        fraction,
    )
    return when(F.abs(number) < 1e9, fast_path).when(
        number.isNotNull(), format_string(f"%.{decimals}f", number)
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation or extra trailing zeros."""
    return call_function("format_number", number, lit("0.0" + "#" * 29))


def fold_case(text: Column) -> Column:
    """Case-fold text, upper-casing first so that letters with two lower-case forms compare equal."""
    return lower(upper(text))


def tokenize_words(text: Column) -> Column:
    """Split text into case-folded tokens of Unicode letters and digits."""
    return regexp_extract_all(fold_case(text), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
