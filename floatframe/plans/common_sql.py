"""DuckDB SQL fragments shared by the jobs' reference queries.

The reference queries define each job's expected output, favouring simplicity over scalability. They share no
logic or constants with the Spark code.
"""

READINGS = """readings AS (
    SELECT 'temperature' AS parameter, id, float_id, measurement_date, depth_meters, temperature_celsius AS value,
           '°C' AS unit, quality_flag, pressure_dbar AS extra
    FROM temperature_data
    UNION ALL
    SELECT 'salinity', id, float_id, measurement_date, depth_meters, salinity_psu, 'PSU', quality_flag, conductivity
    FROM salinity_data
    UNION ALL
    SELECT 'oxygen', id, float_id, measurement_date, depth_meters, oxygen_mg_per_l, 'mg/L', quality_flag,
           oxygen_saturation
    FROM oxygen_data
)"""

REPORTS = """reports AS (
    SELECT * FROM argo_floats QUALIFY id = max(id) OVER (PARTITION BY float_id, measurement_date)
)"""

LOCATED = f"""{READINGS}, {REPORTS}, located AS MATERIALIZED (
    SELECT r.*, p.id AS report_id, p.measurement_date AS report_date, p.latitude, p.longitude, p.ocean_region
    FROM readings r ASOF LEFT JOIN reports p ON r.float_id = p.float_id AND r.measurement_date >= p.measurement_date
)"""

MONTH = "CAST(date_trunc('month', measurement_date) AS DATE)"
DAY = "CAST(measurement_date AS DATE)"
DEPTH_BIN = "CAST(floor(depth_meters / 100) * 100 AS BIGINT)"
NEWEST_FIRST = "ORDER BY measurement_date DESC, id DESC"
MAP_CELL = """CAST(least(floor(latitude / 2) * 2, 88) AS INTEGER) AS cell_lat,
    CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude / 2) * 2 END AS INTEGER) AS cell_lon"""


def latest_reports_cte(condition: str = "true") -> str:
    return f"""latest AS (
    SELECT * FROM argo_floats WHERE {condition} QUALIFY row_number() OVER (PARTITION BY float_id {NEWEST_FIRST}) = 1
)"""


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between the ``latitude`` and ``longitude`` of two relations."""
    haversine = (
        f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
        f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    )
    return f"(2 * 6371.0088 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def wrap_longitude_sql(degrees: str) -> str:
    return f"(({degrees}) - 360 * floor((({degrees}) + 180) / 360))"


def request_validation_ctes(table: str = "prediction_requests") -> str:
    """Return the ``checked`` (all rows, with any reject reason) and ``accepted`` (valid rows, with labels) CTEs."""
    return f"""checked AS (
    SELECT *, CASE
        WHEN coalesce(prediction_type, '') NOT IN ('temperature', 'salinity', 'oxygen', 'trajectory', 'anomaly')
            THEN 'type'
        WHEN coalesce(time_range, '') NOT IN ('7days', '30days', '3months', '1year') THEN 'range'
        WHEN coalesce(ocean_region, '') NOT IN ('pacific', 'atlantic', 'indian', 'arctic', 'southern') THEN 'region'
        WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'coordinates'
    END AS reject_reason
    FROM {table}
), accepted AS MATERIALIZED (
    SELECT *,
        CASE prediction_type WHEN 'temperature' THEN 'Temperature (°C)' WHEN 'salinity' THEN 'Salinity (PSU)'
            WHEN 'oxygen' THEN 'Dissolved Oxygen (mg/L)' WHEN 'trajectory' THEN 'Float Trajectory'
            ELSE 'Anomaly Detection' END AS type_label,
        CASE time_range WHEN '7days' THEN '7 Days Forecast' WHEN '30days' THEN '30 Days Forecast'
            WHEN '3months' THEN '3 Months Forecast' ELSE '1 Year Projection' END AS range_label,
        CASE time_range WHEN '7days' THEN 7 WHEN '30days' THEN 30 WHEN '3months' THEN 90 ELSE 365 END AS range_days,
        upper(ocean_region[1]) || ocean_region[2:] || ' Ocean' AS region_label,
        latitude IS NOT NULL AND longitude IS NOT NULL AS has_point
    FROM checked WHERE reject_reason IS NULL
)"""


def in_area_condition(request_alias: str, position_alias: str) -> str:
    return (
        f"{position_alias}.ocean_region = {request_alias}.region_label"
        f" AND (NOT {request_alias}.has_point OR {distance_km(request_alias, position_alias)} <= 500)"
    )
