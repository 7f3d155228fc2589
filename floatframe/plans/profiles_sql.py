"""DuckDB reference queries for the profile jobs."""

from floatframe.plans.common_sql import READINGS, REPORTS

_QUALIFY_LATEST_READING = "QUALIFY id = max(id) OVER (PARTITION BY parameter, float_id, measurement_date, depth_meters)"


def valid_levels_sql(records: str) -> str:
    return f"""SELECT * FROM (
    SELECT record_id, parameter, CAST(place - 1 AS INTEGER) AS level, float_id, measurement_date,
        depths[place] AS depth_meters, series[place] AS value
    FROM (
        SELECT *, unnest(generate_series(1, len(depths))) AS place FROM (
            SELECT *, unnest(['temperature', 'salinity', 'oxygen']) AS parameter,
                unnest([temperatures, salinities, oxygens]) AS series
            FROM {records} WHERE float_id IS NOT NULL AND measurement_date IS NOT NULL
        )
    )
) WHERE depth_meters <> 99999 AND value <> 99999 AND NOT isnan(depth_meters) AND NOT isnan(value)"""


def aligned_levels_sql(condition: str = "true") -> str:
    return f"""WITH {READINGS}, last_loaded AS (FROM readings WHERE {condition} {_QUALIFY_LATEST_READING})
SELECT float_id, measurement_date, depth_meters, t.value AS temperature_celsius, t.quality_flag AS temperature_flag,
    s.value AS salinity_psu, s.quality_flag AS salinity_flag, o.value AS oxygen_mg_per_l, o.quality_flag AS oxygen_flag
FROM (FROM last_loaded WHERE parameter = 'temperature') t
FULL JOIN (FROM last_loaded WHERE parameter = 'salinity') s USING (float_id, measurement_date, depth_meters)
FULL JOIN (FROM last_loaded WHERE parameter = 'oxygen') o USING (float_id, measurement_date, depth_meters)"""


FLATTEN_PROFILES = valid_levels_sql(
    "(SELECT DISTINCT ON (record_id) * FROM profile_records)"
)

ALIGNED_LEVELS = aligned_levels_sql()

PACK_PROFILES = f"""WITH {REPORTS}, dives AS (
    SELECT float_id, measurement_date, list(depth_meters ORDER BY depth_meters) AS depths,
        list(coalesce(temperature_celsius, 99999) ORDER BY depth_meters) AS temperatures,
        list(coalesce(salinity_psu, 99999) ORDER BY depth_meters) AS salinities,
        list(coalesce(oxygen_mg_per_l, 99999) ORDER BY depth_meters) AS oxygens
    FROM ({ALIGNED_LEVELS}) GROUP BY ALL
)
SELECT d.float_id, d.measurement_date, cycle_number, latitude, longitude, depths, temperatures, salinities, oxygens
FROM dives d ASOF LEFT JOIN reports p ON d.float_id = p.float_id AND d.measurement_date >= p.measurement_date"""

STANDARD_DEPTH_PROFILES = f"""WITH {READINGS}, good AS (FROM readings WHERE quality_flag = 1 {_QUALIFY_LATEST_READING}), steps AS (
    SELECT *, lead(depth_meters) OVER down AS next_depth, lead(value) OVER down AS next_value
    FROM good WINDOW down AS (PARTITION BY parameter, float_id, measurement_date ORDER BY depth_meters)
)
SELECT parameter, float_id, measurement_date, standard_depth,
    CASE WHEN depth_meters = standard_depth THEN value
        ELSE value + (next_value - value) * (standard_depth - depth_meters) / (next_depth - depth_meters) END AS value,
    CASE WHEN depth_meters = standard_depth THEN 0 ELSE next_depth - depth_meters END AS gap_meters
FROM (SELECT *, unnest([10, 50, 100, 200, 500, 1000, 1500]) AS standard_depth FROM steps)
WHERE depth_meters = standard_depth OR (depth_meters < standard_depth AND standard_depth < next_depth)"""
