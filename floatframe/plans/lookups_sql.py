"""DuckDB reference queries for the lookup and search jobs."""

from floatframe.plans.common_sql import LOCATED, NEWEST_FIRST, READINGS
from floatframe.plans.fleet_sql import LATEST_READINGS

_READING_COLUMNS = "parameter, id, float_id, measurement_date, depth_meters, value"

FLOAT_PAGE = f"""SELECT row_number() OVER ({NEWEST_FIRST}) AS row_no, * FROM argo_floats
WHERE ocean_region = 'Pacific Ocean' AND status = 'active' QUALIFY row_no BETWEEN 21 AND 1020"""

FILTER_FLOATS = "SELECT * FROM argo_floats WHERE ocean_region = 'Indian Ocean' AND status = 'active'"

FILTER_MEASUREMENTS = f"""SELECT row_number() OVER ({NEWEST_FIRST}) AS row_no, * FROM temperature_data
WHERE measurement_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-03-31'"""

RECENT_MEASUREMENTS = f"""WITH {READINGS}
SELECT parameter, row_number() OVER (PARTITION BY parameter {NEWEST_FIRST}) AS row_no, * EXCLUDE (parameter, unit)
FROM readings WHERE measurement_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-03-31'
QUALIFY row_no <= 1000"""

RECENT_MEASUREMENTS_IN_REGION = f"""SELECT row_number() OVER ({NEWEST_FIRST}) AS row_no, * FROM (
    FROM temperature_data
    JOIN (SELECT float_id, ocean_region FROM argo_floats WHERE ocean_region = 'Pacific Ocean') USING (float_id)
    {NEWEST_FIRST} LIMIT 1000
)"""

MEASUREMENT_LOOKUPS = f"""WITH {READINGS}
SELECT search_id, row_number() OVER (PARTITION BY search_id {NEWEST_FIRST}) AS row_no, {_READING_COLUMNS}, quality_flag
FROM search_requests JOIN readings USING (float_id)
WHERE float_id <> '' AND parameter = data_type
    AND coalesce(measurement_date >= start_date, true) AND coalesce(measurement_date <= end_date, true)
QUALIFY row_limit < 0 OR row_no <= coalesce(row_limit, 1000)"""

ALL_MEASUREMENTS = f"WITH {READINGS} SELECT * FROM readings"

FILTER_QUALITY = f"WITH {READINGS} SELECT {_READING_COLUMNS}, quality_flag FROM readings WHERE quality_flag = 1"

MEASUREMENTS_IN_REGION = f"""WITH {READINGS}
SELECT {_READING_COLUMNS}, quality_flag, ocean_region, matching_reports FROM readings JOIN (
    SELECT float_id, ocean_region, count(*) AS matching_reports FROM argo_floats
    WHERE ocean_region = 'Indian Ocean' GROUP BY ALL
) USING (float_id)"""

ORPHAN_MEASUREMENTS = f"WITH {READINGS} SELECT {_READING_COLUMNS} FROM readings ANTI JOIN argo_floats USING (float_id)"

LATEST_PROFILE = (
    f"WITH {LATEST_READINGS} SELECT {_READING_COLUMNS}, quality_flag FROM newest"
)

LOCATE_MEASUREMENTS = f"""WITH {LOCATED}
SELECT {_READING_COLUMNS}, report_id, report_date, latitude, longitude, ocean_region FROM located"""

SEARCH_PROFILES = f"""WITH {LOCATED}
SELECT id, float_id, measurement_date, depth_meters, value AS salinity_psu, quality_flag, latitude, longitude,
    ocean_region
FROM located WHERE parameter = 'salinity' AND latitude BETWEEN -5 AND 5
    AND measurement_date >= TIMESTAMP '2023-03-01' AND measurement_date < TIMESTAMP '2023-04-01'"""

SEARCH_BATCH = f"""WITH {LOCATED}, matches AS (
    SELECT search_id, r.float_id, value FROM search_requests s JOIN located r ON r.parameter = s.data_type
    WHERE coalesce(s.float_id, '') IN ('', r.float_id)
        AND NOT list_contains([lat_min, lat_max, lon_min, lon_max, depth_min, depth_max], 'NaN'::DOUBLE)
        AND (start_date IS NULL OR measurement_date >= start_date)
        AND (end_date IS NULL OR measurement_date <= end_date)
        AND (depth_min IS NULL OR depth_meters >= depth_min) AND (depth_max IS NULL OR depth_meters <= depth_max)
        AND (lat_min IS NULL OR latitude >= lat_min) AND (lat_max IS NULL OR latitude <= lat_max)
        AND CASE WHEN lon_min > lon_max THEN longitude >= lon_min OR longitude <= lon_max
            ELSE (lon_min IS NULL OR longitude >= lon_min) AND (lon_max IS NULL OR longitude <= lon_max) END
)
SELECT search_id, count(value) AS readings, count(DISTINCT matches.float_id) AS floats,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM search_requests LEFT JOIN matches USING (search_id)
WHERE data_type IN ('temperature', 'salinity', 'oxygen') GROUP BY search_id"""
