"""DuckDB reference queries for the prediction jobs. Summaries are omitted because they are free text."""

from floatframe.plans.common_sql import (
    DAY,
    LOCATED,
    in_area_condition,
    request_validation_ctes,
)

_FORECAST_CTES = f"""{LOCATED}, {request_validation_ctes()}, history AS MATERIALIZED (
    SELECT request_id, {DAY} AS date, {DAY} - DATE '2023-04-30' AS day_no, count(*) AS readings,
        avg(r.value) AS mean, floor(100 * avg(r.value) + 0.5) / 100 AS value
    FROM accepted q JOIN located r ON r.parameter = q.prediction_type AND {in_area_condition("q", "r")}
    WHERE depth_meters <= 10 AND {DAY} BETWEEN DATE '2023-03-31' AND DATE '2023-04-30' GROUP BY 1, 2, 3
), trends AS (
    SELECT request_id, max(day_no) AS last_day, arg_max(mean, day_no) AS last_mean,
        CASE WHEN count(*) > 1 THEN regr_slope(mean, day_no) ELSE 0 END AS slope
    FROM history GROUP BY ALL
), forecasts AS (
    SELECT request_id, DATE '2023-04-30' + day_no AS date, day_no,
        floor(100 * (last_mean + slope * (day_no - last_day)) + 0.5) / 100 AS value
    FROM (
        SELECT *, CAST(unnest(generate_series(1, range_days)) AS INTEGER) AS day_no
        FROM trends JOIN accepted USING (request_id)
    )
)"""

SCORED = f"""{_FORECAST_CTES}, training AS (
    SELECT request_id, count(*) AS training_days, max(day_no) AS last_day, arg_max(mean, day_no) AS last_mean,
        regr_slope(mean, day_no) AS slope, stddev_samp(change) AS noise
    FROM (
        SELECT *, mean - lag(mean) OVER (PARTITION BY request_id ORDER BY date) AS change
        FROM history WHERE date <= DATE '2023-04-23'
    ) GROUP BY ALL
), trials AS (
    SELECT request_id, count(*) AS test_days, sum(miss) / nullif(sum(abs(mean)), 0) AS relative_miss,
        count(*) FILTER (miss <= 1.96 * noise * sqrt(day_no - last_day)) AS hits
    FROM (
        SELECT *, abs(last_mean + (day_no - last_day) * slope - mean) AS miss
        FROM history LEFT JOIN training USING (request_id) WHERE date > DATE '2023-04-23'
    ) GROUP BY ALL
), scored AS (
    SELECT accepted.*, CAST(coalesce(training_days, 0) AS INTEGER) AS training_days,
        CAST(coalesce(test_days, 0) AS INTEGER) AS test_days,
        CASE WHEN training_days >= 3 AND relative_miss IS NOT NULL
            THEN CAST(floor(100 * greatest(0, 1 - relative_miss)) AS INTEGER) END AS accuracy,
        CASE WHEN training_days >= 3 THEN CAST(100 * hits // test_days AS INTEGER) END AS confidence
    FROM accepted LEFT JOIN training USING (request_id) LEFT JOIN trials USING (request_id)
)"""


def _points_subquery(series: str) -> str:
    return f"""coalesce((SELECT list({{'date': date, 'value': value}} ORDER BY date)
        FROM {series} s WHERE s.request_id = scored.request_id), [])"""


VALIDATE_REQUESTS = f"""WITH {request_validation_ctes()}
SELECT request_id, checked.reject_reason, type_label, range_label,
    CASE WHEN accepted.prediction_type = 'trajectory' THEN 0 ELSE range_days END AS horizon_days,
    region_label, has_point
FROM checked LEFT JOIN accepted USING (request_id)"""

DAILY_HISTORY = (
    f"WITH {_FORECAST_CTES} SELECT request_id, date, readings, value FROM history"
)

FORECAST = f"WITH {_FORECAST_CTES} SELECT * FROM forecasts"

FORECAST_SCORES = f"""WITH {SCORED}
SELECT request_id, training_days, test_days, accuracy, confidence FROM scored
WHERE prediction_type IN ('temperature', 'salinity', 'oxygen')"""

COMBINE_SERIES = f"""WITH {_FORECAST_CTES}
SELECT request_id, date, CAST(row_number() OVER (PARTITION BY request_id ORDER BY date) AS INTEGER) AS point_no,
    historical_value, forecast_value
FROM (
    SELECT request_id, date, value AS historical_value FROM history
    UNION ALL BY NAME
    SELECT request_id, date, value AS forecast_value FROM forecasts
)"""

EXPORT_FORECAST_CSV = f"""WITH {_FORECAST_CTES}
SELECT request_id, date AS "Date", value AS "Value", 'Historical' AS "Type" FROM history
UNION ALL
SELECT request_id, date, value, 'Forecast' FROM forecasts"""

RUN_PREDICTIONS = f"""WITH {SCORED}
SELECT request_id, type_label AS type, region_label AS region, range_label AS timeRange, confidence, accuracy,
    {_points_subquery("history")} AS historicalData, {_points_subquery("forecasts")} AS forecastData,
    CASE WHEN has_point THEN {{'lat': latitude, 'lon': longitude}} END AS coordinates, prediction_type AS predictionType
FROM scored"""

PREDICTION_SUMMARIES = f"""SELECT request_id, predictionType AS prediction_type,
    historicalData[-1].value AS last_history, forecastData[-1].value AS last_forecast,
    CASE WHEN len(forecastData) = 0 THEN 'stable' WHEN last_forecast > last_history THEN 'increase'
        ELSE 'decrease' END AS trend
FROM ({RUN_PREDICTIONS})"""

ROLLING_BACKTEST = f"""WITH {LOCATED}, means AS MATERIALIZED (
    SELECT parameter, ocean_region, {DAY} - DATE '2023-01-01' AS day_no, avg(value) AS mean FROM located
    WHERE depth_meters <= 10
        AND ocean_region IN ('Pacific Ocean', 'Atlantic Ocean', 'Indian Ocean', 'Arctic Ocean', 'Southern Ocean')
    GROUP BY ALL
), origins AS (
    SELECT o.*, CASE WHEN count(*) > 1 THEN regr_slope(past.mean, past.day_no) ELSE 0 END AS slope
    FROM means o JOIN means past USING (parameter, ocean_region)
    WHERE past.day_no BETWEEN o.day_no - 30 AND o.day_no GROUP BY 1, 2, 3, 4
)
SELECT parameter, ocean_region, CAST(t.day_no - o.day_no AS INTEGER) AS lead_days, count(*) AS cases,
    avg(abs(o.mean + (t.day_no - o.day_no) * slope - t.mean)) AS trend_mae, avg(abs(o.mean - t.mean)) AS persistence_mae
FROM origins o JOIN means t USING (parameter, ocean_region) WHERE t.day_no - o.day_no BETWEEN 1 AND 30 GROUP BY ALL"""
