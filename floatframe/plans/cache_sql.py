"""DuckDB reference queries for the cache jobs. The ids and serialized JSON of new entries are excluded."""

from floatframe.plans.common_sql import (
    DAY,
    LOCATED,
    in_area_condition,
    request_validation_ctes,
)
from floatframe.plans.predictions_sql import SCORED

_REQUEST_FIELDS = (
    "prediction_type",
    "ocean_region",
    "time_range",
    "latitude",
    "longitude",
)
CACHE_JOIN_CONDITION = " AND ".join(
    f"q.{field} IS NOT DISTINCT FROM live.{field}" for field in _REQUEST_FIELDS
)

_PAYLOAD = """CASE WHEN json_valid(prediction_data) AND regexp_matches(prediction_data, '^\\s*[{]')
    THEN json_transform(prediction_data, '{
        "type": "VARCHAR", "region": "VARCHAR", "timeRange": "VARCHAR", "confidence": "INTEGER", "accuracy": "INTEGER",
        "historicalData": [{"date": "DATE", "value": "DOUBLE"}], "forecastData": [{"date": "DATE", "value": "DOUBLE"}],
        "coordinates": {"lat": "DOUBLE", "lon": "DOUBLE"}, "predictionType": "VARCHAR"}') END"""

PURGE_PREDICTIONS = f"""SELECT * FROM prediction_cache
WHERE coalesce(expires_at > TIMESTAMP '2023-04-30 12:00:00', true)
QUALIFY row_number() OVER (PARTITION BY {", ".join(_REQUEST_FIELDS)} ORDER BY created_at DESC NULLS LAST, id DESC) = 1"""

LOOKUP_PREDICTIONS = f"""WITH {request_validation_ctes()}
SELECT request_id, id IS NOT NULL AS hit, id AS cache_id, prediction_data, confidence_percentage, model_accuracy,
    expires_at
FROM accepted q LEFT JOIN ({PURGE_PREDICTIONS}) live ON {CACHE_JOIN_CONDITION}"""

STORE_PREDICTIONS = f"""WITH {SCORED}
SELECT DISTINCT {", ".join(_REQUEST_FIELDS)}, confidence AS confidence_percentage, accuracy AS model_accuracy,
    TIMESTAMP '2023-04-30 12:00:00' AS created_at, TIMESTAMP '2023-05-01 12:00:00' AS expires_at
FROM scored q ANTI JOIN ({PURGE_PREDICTIONS}) live ON {CACHE_JOIN_CONDITION}"""

RESTORE_PREDICTIONS = f"""SELECT id, payload IS NOT NULL AS readable, payload.*
FROM (SELECT id, {_PAYLOAD} AS payload FROM prediction_cache)"""

VERIFY_CACHED_FORECASTS = f"""WITH {LOCATED}, {request_validation_ctes("prediction_cache")}, points AS (
    SELECT id, prediction_type, unnest(({_PAYLOAD}).forecastData, recursive := true) FROM accepted
), observed AS (
    SELECT q.id, {DAY} AS date, avg(value) AS mean
    FROM accepted q JOIN located r ON r.parameter = q.prediction_type AND {in_area_condition("q", "r")}
    WHERE depth_meters <= 10 GROUP BY ALL
)
SELECT id, prediction_type, count(*) AS points, avg(value - mean) AS bias, avg(abs(value - mean)) AS mae
FROM points JOIN observed USING (id, date) WHERE value IS NOT NULL GROUP BY ALL"""
