"""DuckDB reference queries for the maintenance jobs."""

from floatframe.plans.common_sql import MONTH, READINGS, REPORTS
from floatframe.plans.profiles_sql import valid_levels_sql

_LATEST_RECORD_FILTER = "QUALIFY row_number() OVER (PARTITION BY float_id, measurement_date ORDER BY received_at DESC, record_id DESC) = 1"

UPSERT_FLOAT_REPORTS = f"""WITH {REPORTS}, updates AS (
    FROM profile_records WHERE float_id IS NOT NULL AND measurement_date IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 {_LATEST_RECORD_FILTER}
)
SELECT float_id, measurement_date, platform_number, cycle_number, latitude, longitude, ocean_region, status,
    'kept' AS action
FROM reports ANTI JOIN updates USING (float_id, measurement_date)
UNION ALL
SELECT float_id, measurement_date, platform_number, u.cycle_number, u.latitude, u.longitude, ocean_region, status,
    'updated'
FROM reports JOIN updates u USING (float_id, measurement_date)
UNION ALL
SELECT float_id, measurement_date, NULL, cycle_number, latitude, longitude, 'Unknown', 'active', 'inserted'
FROM updates ANTI JOIN reports USING (float_id, measurement_date)"""

MERGE_PROFILE_RECORDS = f"""WITH {READINGS}, incoming AS (
    {valid_levels_sql(f"(FROM profile_records {_LATEST_RECORD_FILTER})")}
), merged AS (
    SELECT *, 'kept' AS action FROM readings ANTI JOIN incoming USING (parameter, float_id, measurement_date)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS action FROM incoming SEMI JOIN readings USING (parameter, float_id, measurement_date)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM incoming ANTI JOIN readings USING (parameter, float_id, measurement_date)
)
SELECT parameter, float_id, measurement_date, action, count(*) AS readings, max(depth_meters) AS max_depth,
    avg(value) AS mean_value
FROM merged GROUP BY ALL"""

DEDUPLICATE_READINGS = f"""WITH {READINGS}
SELECT parameter, float_id, measurement_date, depth_meters, id, value, quality_flag,
    count(*) OVER same AS copies, count(DISTINCT value) OVER same > 1 AS conflicting
FROM readings WINDOW same AS (PARTITION BY parameter, float_id, measurement_date, depth_meters)
QUALIFY id = max(id) OVER same"""

WRITE_CLUSTERED = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, {MONTH} AS month, count(*) AS row_count, count(DISTINCT float_id) AS floats,
    min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM {table} GROUP BY 2"""
    for table in ("argo_floats", "temperature_data", "salinity_data", "oxygen_data")
)
