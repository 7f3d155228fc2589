"""DuckDB reference queries for the fleet jobs."""

from floatframe.plans.common_sql import READINGS, latest_reports_cte

REGION_FROM_POSITION = """coalesce((
    SELECT arg_min(name, precedence) FROM (VALUES
        (1, 'Atlantic Ocean', -30, 60, -180, -30), (2, 'Pacific Ocean', -30, 60, 30, 180),
        (3, 'Indian Ocean', -30, 30, 20, 120), (4, 'Arctic Ocean', 60, 90, -180, 180),
        (5, 'Southern Ocean', -90, -30, -180, 180)
    ) oceans(precedence, name, south, north, west, east)
    WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east
), 'Unknown')"""

STATUS_COUNTS = """count(*) FILTER (status = 'active') AS active_floats,
    count(*) FILTER (status = 'inactive') AS inactive_floats"""

LATEST_READINGS = f"""{READINGS}, newest AS (
    SELECT * FROM readings QUALIFY rank() OVER (PARTITION BY parameter, float_id ORDER BY measurement_date DESC) = 1
)"""


def _join_parameter_values(reports_table: str, readings_table: str) -> str:
    return f"""SELECT float_id, latitude, longitude, ocean_region, status,
    t.value AS temperature_celsius, s.value AS salinity_psu, o.value AS oxygen_mg_per_l, t.measurement_date
FROM {reports_table}
LEFT JOIN (FROM {readings_table} WHERE parameter = 'temperature') t USING (float_id)
LEFT JOIN (FROM {readings_table} WHERE parameter = 'salinity') s USING (float_id)
LEFT JOIN (FROM {readings_table} WHERE parameter = 'oxygen') o USING (float_id)"""


def _float_aggregate_subquery(
    agg_expr: str, parameter: str, condition: str = "true"
) -> str:
    return f"""(SELECT {agg_expr} FROM readings r
        WHERE r.float_id = latest.float_id AND parameter = '{parameter}' AND {condition})"""


_PARAMETERS = ("temperature", "salinity", "oxygen")
_REPORT_STATS = """(
    SELECT float_id, count(*) AS reports, min(measurement_date) AS first_date FROM argo_floats GROUP BY ALL
)"""

CLASSIFY_REGION = f"SELECT id, float_id, latitude, longitude, {REGION_FROM_POSITION} AS region FROM argo_floats"

RETAG_REGIONS = """SELECT id, float_id, ocean_region AS old_region,
    coalesce(arg_min(region_name, box_id), 'Unknown') AS new_region, min(box_id) AS box_id
FROM argo_floats LEFT JOIN region_boxes ON latitude BETWEEN lat_min AND lat_max AND CASE
    WHEN lon_min > lon_max THEN longitude >= lon_min OR longitude <= lon_max
    ELSE longitude BETWEEN lon_min AND lon_max END
GROUP BY id, float_id, ocean_region"""

FLOAT_STATISTICS = f"""SELECT ocean_region AS region, count(*) AS total_floats, {STATUS_COUNTS}
FROM argo_floats GROUP BY ALL"""

REGION_FLOAT_STATISTICS = f"""SELECT region, count(id) AS total_floats, {STATUS_COUNTS}
FROM unnest(['Pacific Ocean', 'Atlantic Ocean', 'Indian Ocean', 'Arctic Ocean', 'Southern Ocean', 'Inland Sea'])
    AS asked(region)
LEFT JOIN argo_floats ON ocean_region = asked.region GROUP BY ALL"""

REGIONAL_SUMMARY = f"""SELECT ocean_region, count(DISTINCT float_id) AS total_floats, {STATUS_COUNTS},
    avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM argo_floats GROUP BY ALL"""

LATEST_MEASUREMENTS = f"""WITH {READINGS}, {latest_reports_cte()}
SELECT float_id, latitude, longitude, ocean_region, status,
    {_float_aggregate_subquery("max(r.measurement_date)", "temperature")} AS latest_temp_date,
    {_float_aggregate_subquery("max(r.measurement_date)", "salinity")} AS latest_salinity_date,
    {_float_aggregate_subquery("max(r.measurement_date)", "oxygen")} AS latest_oxygen_date
FROM latest"""

RECENT_DATA = (
    f"WITH {LATEST_READINGS} {_join_parameter_values('argo_floats', 'newest')}"
)

RECENT_DATA_PER_FLOAT = f"""WITH {LATEST_READINGS}, {latest_reports_cte()}, shallowest AS (
    FROM newest QUALIFY row_number() OVER (PARTITION BY parameter, float_id ORDER BY depth_meters, id DESC) = 1
) {_join_parameter_values("latest", "shallowest")}"""

SCAN_TABLES = "\nUNION ALL\n".join(
    [
        *(
            f"SELECT '{name}' AS name, 'table' AS kind, count(*) AS row_count FROM {name}"
            for name in (
                "argo_floats",
                "temperature_data",
                "salinity_data",
                "oxygen_data",
                "prediction_cache",
            )
        ),
        f"SELECT 'latest_measurements', 'view', count(*) FROM ({LATEST_MEASUREMENTS})",
        f"SELECT 'regional_summary', 'view', count(*) FROM ({REGIONAL_SUMMARY})",
        f"SELECT 'recent_data', 'view', count(*) FROM ({RECENT_DATA})",
    ]
)

_COVERAGE = ", ".join(
    f"{_float_aggregate_subquery('count(*)', name)} AS {name}_readings,"
    f" {_float_aggregate_subquery('count(DISTINCT r.measurement_date)', name)} AS {name}_profiles"
    for name in _PARAMETERS
)
FLOAT_COVERAGE = f"""WITH {READINGS}, {latest_reports_cte()}
SELECT float_id, reports, {_COVERAGE} FROM latest JOIN {_REPORT_STATS} USING (float_id)"""

_LAYER_MEANS = ", ".join(
    _float_aggregate_subquery(
        "avg(value)",
        name,
        f"depth_meters >= {min_depth} AND depth_meters < {min_depth + 100}",
    )
    for name in _PARAMETERS
    for min_depth in (0, 100, 500, 1500)
)
FLOAT_SUMMARIES = f"""WITH {READINGS}, {latest_reports_cte()}
SELECT float_id, reports, first_date, measurement_date AS last_date, latitude, longitude, ocean_region, status,
    [{_LAYER_MEANS}] AS profile_vector
FROM latest JOIN {_REPORT_STATS} USING (float_id)"""
