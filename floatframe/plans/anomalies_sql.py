"""DuckDB reference queries for the anomaly jobs. Descriptions are free text, so they are excluded."""

from floatframe.plans.common_sql import (
    DAY,
    DEPTH_BIN,
    LOCATED,
    READINGS,
    in_area_condition,
    request_validation_ctes,
)

BASELINE_PARTITION = f"PARTITION BY parameter, float_id, {DEPTH_BIN}"
IS_ANOMALY = "CASE parameter WHEN 'temperature' THEN z >= 3 ELSE z <= -3 END"
ANOMALY_LABELS = """CASE parameter WHEN 'temperature' THEN 'Temperature Spike' WHEN 'salinity' THEN 'Salinity Drop'
        ELSE 'Oxygen Depletion' END AS type,
    CASE WHEN abs(z) >= 5 THEN 'High' ELSE 'Medium' END AS severity"""

_ANOMALY_CTES = f"""{LOCATED}, findings AS MATERIALIZED (
    SELECT *, {DAY} AS date, {ANOMALY_LABELS} FROM (
        SELECT *, (value - avg(value) OVER ({BASELINE_PARTITION})) / nullif(stddev_samp(value) OVER ({BASELINE_PARTITION}), 0) AS z FROM located
    ) WHERE {IS_ANOMALY}
)"""

DETECT_ANOMALIES = f"""WITH {_ANOMALY_CTES}
SELECT parameter, id, float_id, date, depth_meters, value, z, type, severity FROM findings"""

ANSWER_ANOMALY_REQUESTS = f"""WITH {_ANOMALY_CTES}, {request_validation_ctes()}, asked AS (
    FROM accepted WHERE prediction_type = 'anomaly'
    QUALIFY request_id = min(request_id) OVER (PARTITION BY ocean_region, latitude, longitude)
)
SELECT request_id, parameter, id, float_id, date, type, severity
FROM asked JOIN findings ON {in_area_condition("asked", "findings")} WHERE date BETWEEN DATE '2023-03-31' AND DATE '2023-04-30'"""

ANOMALY_EVENTS = f"""WITH RECURSIVE {_ANOMALY_CTES}, placed AS MATERIALIZED (
    SELECT *, floor(latitude / 2) AS north, (floor(longitude / 2) + 180) % 180 AS east,
        CAST(date_trunc('week', date) AS DATE) AS monday,
        dense_rank() OVER (ORDER BY parameter, north, east, monday) AS cell
    FROM findings WHERE report_id IS NOT NULL
), cells AS (
    SELECT DISTINCT cell, parameter, north, east, monday FROM placed
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM cells a JOIN cells b ON a.parameter = b.parameter
        AND abs(a.north - b.north) <= 1 AND abs(a.east - b.east) IN (0, 1, 179) AND abs(a.monday - b.monday) <= 7
), reached(origin, cell) AS (
    SELECT cell, cell FROM cells UNION SELECT origin, other FROM reached JOIN touching USING (cell)
)
SELECT parameter, min(id) AS event_id, count(*) AS findings, count(*) FILTER (severity = 'High') AS high_findings,
    count(DISTINCT float_id) AS floats, count(DISTINCT cell) AS cells, min(date) AS first_date, max(date) AS last_date
FROM placed JOIN (SELECT cell, min(origin) AS root FROM reached GROUP BY cell) USING (cell) GROUP BY parameter, root"""

_CLIPPING_CTES = ", ".join(f"""left_{iteration} AS MATERIALIZED (
    FROM left_{iteration - 1} WINDOW own AS (PARTITION BY parameter, float_id, depth_bin)
    QUALIFY min(value) OVER own = max(value) OVER own
        OR abs(value - avg(value) OVER own) <= 3 * stddev_samp(value) OVER own
)""" for iteration in range(1, 11))
_ITERATION_COUNTS = " UNION ALL ".join(
    f"SELECT parameter, float_id, depth_bin, count(*) AS size FROM left_{iteration} GROUP BY ALL"
    for iteration in range(11)
)
CLIPPED_BASELINES = f"""WITH {READINGS}, left_0 AS (
    SELECT parameter, float_id, {DEPTH_BIN} AS depth_bin, value FROM readings
), {_CLIPPING_CTES}
SELECT parameter, float_id, depth_bin, max(size) AS readings, min(size) AS kept,
    CAST(count(DISTINCT size) - 1 AS INTEGER) AS rounds, mean_value, stddev_value
FROM ({_ITERATION_COUNTS}) JOIN (
    SELECT parameter, float_id, depth_bin, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM left_10 GROUP BY ALL
) USING (parameter, float_id, depth_bin) GROUP BY ALL"""
