"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from floatframe.plans.anomalies_sql import (
    ANOMALY_LABELS,
    IS_ANOMALY,
    BASELINE_PARTITION,
)
from floatframe.plans.cache_sql import PURGE_PREDICTIONS, CACHE_JOIN_CONDITION
from floatframe.plans.common_sql import DAY, LOCATED
from floatframe.plans.fleet_sql import LATEST_MEASUREMENTS
from floatframe.plans.imports_sql import EXISTING_FLOATS_LOAD_CTES
from floatframe.plans.predictions_sql import SCORED

STREAM_LATEST_MEASUREMENTS = f"""SELECT * FROM (
    SELECT float_id, max(measurement_date) AS report_date FROM argo_floats GROUP BY ALL
) JOIN ({LATEST_MEASUREMENTS}) USING (float_id)"""

STREAM_REGIONAL_ACTIVITY = f"""SELECT window_start, ocean_region, count(*) AS reports,
    count(*) FILTER (status = 'active') AS active_reports, count(*) FILTER (status = 'inactive') AS inactive_reports,
    count(DISTINCT float_id) AS floats
FROM (SELECT *, {DAY} - CAST(unnest(range(10)) AS INTEGER) AS window_start FROM argo_floats) GROUP BY ALL"""

STREAM_REPORTING_SESSIONS = """WITH gaps AS (
    SELECT *, measurement_date > lag(measurement_date) OVER (PARTITION BY float_id ORDER BY measurement_date)
        + INTERVAL 360 HOUR AS after_gap
    FROM argo_floats
)
SELECT float_id, min(measurement_date) AS first_date, max(measurement_date) AS last_date, count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY float_id ORDER BY measurement_date) AS session_no FROM gaps
) GROUP BY float_id, session_no"""

STREAM_DAILY_SURFACE = f"""WITH {LOCATED}
SELECT parameter, ocean_region, {DAY} AS date, count(*) AS readings, avg(value) AS mean_value
FROM (SELECT DISTINCT parameter, float_id, measurement_date, depth_meters, value, ocean_region FROM located)
WHERE depth_meters <= 10 AND ocean_region IS NOT NULL GROUP BY ALL"""

STREAM_ANOMALY_ALERTS = f"""WITH {LOCATED}, scored AS (
    SELECT parameter, id, float_id, measurement_date, depth_meters, value, count(*) OVER past AS baseline_readings,
        (value - avg(value) OVER past) / nullif(stddev_samp(value) OVER past, 0) AS z
    FROM readings WINDOW past AS ({BASELINE_PARTITION} ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, {ANOMALY_LABELS} FROM scored WHERE baseline_readings >= 10 AND {IS_ANOMALY}"""

STREAM_IMPORT_FILES = f"""WITH {EXISTING_FLOATS_LOAD_CTES}
SELECT file_id, data_type, count(*) AS rows_imported, count(DISTINCT float_id) AS floats,
    min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM appended GROUP BY ALL"""

STREAM_PREDICTIONS = f"""WITH {SCORED}
SELECT request_id, if(id IS NULL, 'computed', 'cache') AS source, id AS cache_id,
    if(id IS NULL, confidence, confidence_percentage) AS confidence,
    if(id IS NULL, accuracy, model_accuracy) AS accuracy
FROM scored q LEFT JOIN ({PURGE_PREDICTIONS}) live ON {CACHE_JOIN_CONDITION}"""
