"""Look up, build and deserialize prediction cache entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    sha2,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from floatframe.functions.columns import with_optimizer_barrier
from floatframe.functions.times import timestamp_literal
from floatframe.operators.forecasts import with_fitted_series
from floatframe.operators.predictions import result_struct
from floatframe.operators.requests import REQUEST_FIELDS, get_valid_requests
from floatframe.operators.sequences import with_sequential_ids
from floatframe.operators.skew import LookupTable, greatest_per_key, join_null_safe
from floatframe.schemas import PREDICTION_RECORD

CACHE_TTL = dt.timedelta(hours=24)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
}


def _filter_unexpired(cache: DataFrame, now: dt.datetime) -> DataFrame:
    return cache.filter(
        col("expires_at").isNull() | (col("expires_at") > timestamp_literal(now))
    )


def get_latest_unexpired_entries(cache: DataFrame, now: dt.datetime) -> DataFrame:
    """Return the latest unexpired entry per cache key. A lookup at ``now`` can only return these entries."""
    return greatest_per_key(
        _filter_unexpired(cache, now), REQUEST_FIELDS, ["created_at", "id"]
    )


def look_up_requests(
    requests: DataFrame, cache: DataFrame, now: dt.datetime
) -> DataFrame:
    """Left-join each valid request to its latest unexpired entry. Cache misses have nulls and ``hit`` set to false."""
    request_keys = get_valid_requests(requests).select("request_id", *REQUEST_FIELDS)
    joined = LookupTable(get_latest_unexpired_entries(cache, now), REQUEST_FIELDS).join(
        request_keys, "left", ["request_id"]
    )
    entry_columns = [
        name
        for name in cache.columns
        if name not in ("id", *REQUEST_FIELDS, "created_at")
    ]
    return joined.select(
        "request_id",
        col("id").isNotNull().alias("hit"),
        col("id").alias("cache_id"),
        *entry_columns,
    )


def build_missing_entries(
    requests: DataFrame,
    cache: DataFrame,
    surface_totals: DataFrame,
    now: dt.datetime,
    last_id: int,
) -> DataFrame:
    """Build a cache row for each distinct valid request key that has no unexpired entry.

    ``surface_totals`` is the result of ``aggregate_recent_surface_readings``.
    """
    request_keys, cached_keys = (
        df.select(*REQUEST_FIELDS).distinct()
        for df in (get_valid_requests(requests), _filter_unexpired(cache, now))
    )
    misses = with_sequential_ids(
        join_null_safe(request_keys, cached_keys, REQUEST_FIELDS, "left_anti"),
        REQUEST_FIELDS,
        after=last_id,
    )
    fitted = with_fitted_series(
        get_valid_requests(misses.withColumn("request_id", col("id"))),
        surface_totals,
        now.date(),
    )
    return fitted.select(
        "id",
        *REQUEST_FIELDS,
        to_json(result_struct(now.date()), {"ignoreNullFields": "false"}).alias(
            "prediction_data"
        ),
        col("confidence").alias("confidence_percentage"),
        col("accuracy").alias("model_accuracy"),
        timestamp_literal(now).alias("created_at"),
        timestamp_literal(now + CACHE_TTL).alias("expires_at"),
    )


def with_payload(cache: DataFrame) -> DataFrame:
    """Parse ``prediction_data`` into a ``payload`` struct, which is null unless the text is exactly one complete JSON object.

    By default, ``from_json`` ignores trailing text and may return partial results for malformed input. To detect this,
    the text is wrapped in an array with a trailing sentinel, which is parsed only if everything before it is well formed.
    The sentinel holds the text's own hash, so the input cannot forge it.
    """
    checksum = sha2("prediction_data", 256)
    wrapped_json = concat(
        lit("["), "prediction_data", lit(',{"type":"'), checksum, lit('"}]')
    )
    schema = ArrayType(PREDICTION_RECORD)
    parsed = cache.withColumn(
        "opened",
        with_optimizer_barrier(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
    )
    payload = when(
        (size("opened") == 2) & (get("opened", 1)["type"] == checksum), get("opened", 0)
    )
    return parsed.select(*cache.columns, payload.alias("payload"))


def deserialize_entries(cache: DataFrame) -> DataFrame:
    """Return each entry's nine result fields. If parsing fails, they are all null and ``readable`` is false."""
    return with_payload(cache).select(
        "id", col("payload").isNotNull().alias("readable"), "payload.*"
    )
