"""Extract the period, depth range, coordinates, float id and intent from a free-text ``question`` column.

Phrases match on word boundaries in any order, ignoring case and spacing. Fields that are not mentioned are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    col,
    concat_ws,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring,
    upper,
    when,
)

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# Regex of accepted synonyms for each parameter.
PARAMETER_PATTERNS = {
    "temperature": "temperature|temp|how warm",
    "salinity": "salinity|how salty",
    "oxygen": "oxygen|O2",
}
# Depth of the surface layer, also used as the +/- tolerance around a single requested depth.
DEPTH_MARGIN = 10.0
DEFAULT_FLOAT_LIMIT = 5

_MONTH = (
    "jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t|tember)?|oct(?:ober)?"
    "|nov(?:ember)?|dec(?:ember)?"
)
_UNIT = r"\s*+(?:m|metres|meters)\b"
_SPAN = rf"((?:{_MONTH})\.? \d{{4}}|\d{{4}}(?:-\d\d)?+)\b(?!{_UNIT})"
_DEGREES = r"([+-]?\d++(?:\.\d++)?+)\s*+"
_POINT = rf"{_DEGREES}(?:°?\s*+([NS])|°)[\s,]*+{_DEGREES}(?:°?\s*+([EW])\b|°)"
_ID = r"((?-i:[A-Za-z0-9])++)\b"


def found(pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match starting at a word boundary. Spaces in ``pattern`` match any whitespace."""
    return nullif(
        regexp_extract("question", r"(?iU)\b" + pattern.replace(" ", r"\s++"), group),
        lit(""),
    )


def _number(pattern: str, group: int = 1) -> Column:
    return found(pattern, group).try_cast("double")


def extract_parameter() -> Column:
    matches = [
        when(found(rf"({pattern})\b").isNotNull(), name)
        for name, pattern in PARAMETER_PATTERNS.items()
    ]
    return coalesce(*matches)


def extract_float_id() -> Column:
    """Extract the upper-cased id after "float". It must contain a digit unless "from" or "for" precedes "float"."""
    return upper(
        coalesce(found(f"(?:from|for) float {_ID}"), found(rf"float (?=\w*\d){_ID}"))
    )


def extract_period_bounds() -> dict[str, Column]:
    """Extract the raw year or month bounds that ``period`` resolves to dates."""
    range_pattern = rf"(?:from|between) {_SPAN} (?:to|and|until) {_SPAN}"
    during = found(f"(?:in|during) {_SPAN}")
    return {
        "first_span": coalesce(found(range_pattern), found(f"since {_SPAN}"), during),
        "last_span": coalesce(
            found(range_pattern, 2), found(f"(?:until|up to) {_SPAN}"), during
        ),
        "span_before": found(f"after {_SPAN}"),
        "span_after": found(f"before {_SPAN}"),
        "last_months": found(r"in the last (\d{1,4}) months?\b").try_cast("int"),
    }


def period() -> dict[str, Column]:
    """Derive ``start_date`` and an exclusive ``end_date`` from ``extract_period_bounds`` columns and ``asked_at``."""

    def parse_start(span: str) -> Column:
        month = array_position(lit(list(MONTHS)), lower(substring(span, 1, 3)))
        iso = when(month > 0, concat_ws("-", substring(span, -4, 4), month)).otherwise(
            col(span)
        )
        return iso.try_cast("date")

    def parse_end(span: str) -> Column:
        return add_months(
            parse_start(span), when(length(span) == len("2023"), 12).otherwise(1)
        )

    today = when(col("last_months").isNotNull(), col("asked_at").cast("date"))
    start = coalesce(
        parse_start("first_span"),
        parse_end("span_before"),
        add_months(today, -col("last_months")),
    )
    end = coalesce(parse_end("last_span"), parse_start("span_after"), today)
    return {
        "start_date": start.cast("timestamp_ntz"),
        "end_date": end.cast("timestamp_ntz"),
    }


def extract_depth_range() -> dict[str, Column]:
    metres = rf"(\d++){_UNIT}"
    range_pattern = rf"between (\d++)(?:{_UNIT})? and {metres}"
    at = _number(f"at {metres}")
    top = _number(f"(?:top|upper) {metres}")
    below = _number(f"(?:below|deeper than) {metres}")
    above = _number(f"(?:above|shallower than) {metres}")
    surface = when(found(r"(surface)\b").isNotNull(), DEPTH_MARGIN)
    return {
        "depth_min": coalesce(
            _number(range_pattern), below, at - DEPTH_MARGIN, when(top.isNotNull(), 0.0)
        ),
        "depth_max": coalesce(
            _number(range_pattern, 2), above, at + DEPTH_MARGIN, top, surface
        ),
    }


def extract_coordinates(prefix: str) -> tuple[Column, Column]:
    """Extract the latitude and longitude that follow the regex ``prefix``."""
    pattern = f"(?:{prefix}) {_POINT}"
    is_south, is_west = (
        upper(found(pattern, group)).isin("S", "W") for group in (2, 4)
    )
    latitude = _number(pattern, 1)
    longitude = _number(pattern, 3)
    return (
        latitude * when(is_south, -1).otherwise(1) + 0.0,
        longitude * when(is_west, -1).otherwise(1) + 0.0,
    )


def extract_intent() -> dict[str, Column]:
    """Extract a float search's ``intent``, its target point or float (``subject``) and result limit (``wanted``)."""
    prefix = "nearest to|closest to"
    latitude, longitude = extract_coordinates(prefix)
    reference_id = found(f"similar to float {_ID}")
    target_id = found(f"where is float {_ID}")
    is_nearest = found(f"(?:{prefix}) {_POINT}").isNotNull()
    count = coalesce(_number(r"(\d++) floats\b"), lit(DEFAULT_FLOAT_LIMIT))
    return {
        "intent": when(is_nearest, "nearest")
        .when(reference_id.isNotNull(), "similar")
        .when(target_id.isNotNull(), "where"),
        "point_lat": latitude,
        "point_lon": longitude,
        "subject": upper(when(~is_nearest, coalesce(reference_id, target_id))),
        "wanted": least(count, lit(2**30)).cast("int"),
    }
