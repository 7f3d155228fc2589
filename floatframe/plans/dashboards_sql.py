"""DuckDB reference queries for the dashboard jobs."""

from floatframe.plans.common_sql import (
    DAY,
    DEPTH_BIN,
    LOCATED,
    MAP_CELL,
    MONTH,
    READINGS,
)

_VALUE_AGGREGATES = (
    "avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value"
)

MEASUREMENT_STATISTICS = f"""WITH {LOCATED}
SELECT parameter, scope, CASE scope WHEN 'region' THEN ocean_region END AS ocean_region,
    count(*) AS readings, count(DISTINCT float_id) AS floats, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM (SELECT *, unnest(['all', 'region']) AS scope FROM located) GROUP BY 1, 2, 3"""

COMPARE_PROFILES = f"""WITH {LOCATED}, means AS MATERIALIZED (
    SELECT parameter, ocean_region, {MONTH} AS month, {DEPTH_BIN} AS depth_bin, count(*) AS readings, {_VALUE_AGGREGATES}
    FROM located WHERE ocean_region IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.mean_value - indian.mean_value AS region_diff, m.mean_value - earlier.mean_value AS month_diff
FROM means m
LEFT JOIN means indian ON (indian.parameter, indian.ocean_region, indian.month, indian.depth_bin)
    = (m.parameter, 'Indian Ocean', m.month, m.depth_bin)
LEFT JOIN means earlier ON (earlier.parameter, earlier.ocean_region, earlier.month, earlier.depth_bin)
    = (m.parameter, m.ocean_region, CAST(m.month - INTERVAL 1 MONTH AS DATE), m.depth_bin)"""

_OCEAN_MEANS = ", ".join(
    f"avg(value) FILTER (ocean_region = '{ocean} Ocean') AS {ocean.lower()}"
    for ocean in ("Pacific", "Atlantic", "Indian", "Arctic", "Southern")
)
COMPARE_REGIONS = f"""WITH {LOCATED}
SELECT parameter, {MONTH} AS month, {DEPTH_BIN} AS depth_bin, {_OCEAN_MEANS} FROM located GROUP BY ALL
HAVING coalesce(pacific, atlantic, indian, arctic, southern) IS NOT NULL"""

GRID_SUMMARY = f"""WITH {LOCATED}
SELECT parameter, {MONTH} AS month, CAST(floor(latitude / 5) * 5 AS INTEGER) AS cell_lat,
    CAST(floor(longitude / 5) * 5 AS INTEGER) AS cell_lon, {DEPTH_BIN} AS depth_bin,
    count(*) AS readings, count(DISTINCT float_id) AS floats, {_VALUE_AGGREGATES}
FROM located WHERE report_id IS NOT NULL GROUP BY ALL"""

DASHBOARD_ROLLUP = f"""WITH {LOCATED}
SELECT parameter, level, CASE WHEN level LIKE 'region%' THEN ocean_region END AS ocean_region,
    CASE WHEN level LIKE '%month' THEN {MONTH} END AS month,
    count(*) AS readings, count(*) FILTER (quality_flag = 1) AS good_readings, count(DISTINCT float_id) AS floats,
    count(DISTINCT (float_id, measurement_date)) AS profiles,
    avg(value) FILTER (quality_flag = 1 AND depth_meters <= 10) AS surface_mean
FROM (SELECT *, unnest(['region_month', 'region', 'month', 'total']) AS level FROM located) GROUP BY 1, 2, 3, 4"""

_RING_CTES = ", ".join(f"""ring_{ring} AS MATERIALIZED (
    FROM ring_{ring - 1}
    UNION ALL
    SELECT month, cell_lat, cell_lon, avg(value), {ring} FROM (
        SELECT month, value, cell_lat + unnest([2, -2, 0, 0]) AS cell_lat,
            (cell_lon + unnest([0, 0, 2, -2]) + 540) % 360 - 180 AS cell_lon
        FROM ring_{ring - 1}
    ) ANTI JOIN ring_{ring - 1} USING (month, cell_lat, cell_lon)
    WHERE cell_lat BETWEEN -90 AND 88 GROUP BY month, cell_lat, cell_lon
)""" for ring in range(1, 6))
FILL_GRID_GAPS = f"""WITH {LOCATED}, ring_0 AS MATERIALIZED (
    SELECT {MONTH} AS month, {MAP_CELL}, avg(value) AS value, 0 AS fill_round FROM located
    WHERE parameter = 'temperature' AND quality_flag = 1 AND depth_meters <= 10 AND report_id IS NOT NULL GROUP BY ALL
), {_RING_CTES}
SELECT * FROM ring_5"""

# Exact reference results for the two approximate jobs.
EXACT_FLOAT_COUNTS = f"""WITH {READINGS}
SELECT parameter, level, CASE level WHEN 'day' THEN {DAY} WHEN 'month' THEN {MONTH} END AS period_start,
    count(*) AS readings, count(DISTINCT float_id) AS floats, count(DISTINCT (float_id, measurement_date)) AS profiles
FROM (SELECT *, unnest(['day', 'month', 'all']) AS level FROM readings) GROUP BY ALL"""

SORTED_VALUES_BY_DEPTH = f"""WITH {LOCATED}
SELECT parameter, ocean_region, {DEPTH_BIN} AS depth_bin, list(value ORDER BY value) AS sorted_values
FROM located WHERE ocean_region IS NOT NULL GROUP BY ALL"""
