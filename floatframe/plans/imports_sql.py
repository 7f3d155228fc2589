"""DuckDB reference queries for the import jobs. IDs of new rows are non-deterministic, so they are omitted."""

from floatframe.plans.common_sql import MONTH
from floatframe.plans.fleet_sql import REGION_FROM_POSITION, STATUS_COUNTS


def _split_csv_line(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""


def _parse_text(name: str) -> str:
    field_expr = f"cells[list_position(header, '{name}')]"
    return f"(CASE WHEN {field_expr} NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN {field_expr} END)"


def _parse_double(name: str) -> str:
    double_expr = f"TRY_CAST(trim({_parse_text(name)}) AS DOUBLE)"
    is_numeric = rf"regexp_full_match({_parse_text(name)}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    return (
        f"(CASE WHEN {is_numeric} AND isfinite({double_expr}) THEN {double_expr} END)"
    )


def _parse_integer(name: str) -> str:
    return f"(CASE WHEN {_parse_double(name)} % 1 = 0 THEN TRY_CAST({_parse_double(name)} AS INTEGER) END)"


def _column_or_default(name: str, field_expr: str, default: str) -> str:
    return f"CASE WHEN list_contains(header, '{name}') THEN {field_expr} ELSE {default} END AS {name}"


_PARSE_CTES = rf"""headers AS (
    SELECT *, {_split_csv_line("header_line")} AS header,
        CASE data_type WHEN 'floats' THEN ['latitude', 'longitude'] WHEN 'temperature' THEN ['temperature_celsius']
            WHEN 'salinity' THEN ['salinity_psu'] WHEN 'oxygen' THEN ['oxygen_mg_per_l'] END AS own_columns
    FROM import_files
), split AS (
    SELECT *, {_split_csv_line("line_text")} AS cells, {_parse_text("measurement_date")} AS written
    FROM import_lines JOIN headers USING (file_id) WHERE line_text <> ''
), typed AS (
    SELECT file_id, line_no, line_text, data_type, tag_regions, header, len(cells) > len(header) AS too_wide,
        {_parse_text("float_id")} AS float_id, {_parse_text("platform_number")} AS platform_number,
        {_parse_integer("cycle_number")} AS cycle_number,
        {_parse_double("latitude")} AS latitude, {_parse_double("longitude")} AS longitude,
        CASE
            WHEN regexp_matches(written, '^0000|/0000') THEN NULL
            WHEN regexp_full_match(written, '\d\d/\d\d/\d{{4}}') THEN try_strptime(written, '%m/%d/%Y')
            WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
            WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN try_strptime(written[1:10] || written[12:19], '%Y-%m-%d%H:%M:%S')
                    - to_minutes(coalesce(
                        TRY_CAST(written[20:22] AS INTEGER) * 60 + TRY_CAST(written[20] || written[24:] AS INTEGER), 0))
        END AS measurement_date,
        {_column_or_default("ocean_region", _parse_text("ocean_region"), "'Unknown'")},
        {_column_or_default("status", _parse_text("status"), "'active'")},
        {_column_or_default("depth_meters", _parse_double("depth_meters"), "0")},
        {_column_or_default("quality_flag", _parse_integer("quality_flag"), "1")},
        CASE data_type WHEN 'temperature' THEN {_parse_double("temperature_celsius")}
            WHEN 'salinity' THEN {_parse_double("salinity_psu")} ELSE {_parse_double("oxygen_mg_per_l")} END AS value,
        CASE data_type WHEN 'temperature' THEN {_parse_double("pressure_dbar")}
            WHEN 'salinity' THEN {_parse_double("conductivity")} ELSE {_parse_double("oxygen_saturation")} END AS extra
    FROM split
), parsed AS MATERIALIZED (
    SELECT *, CASE
        WHEN float_id IS NULL THEN 'no_float_id'
        WHEN data_type = 'floats' AND (latitude IS NULL OR longitude IS NULL) THEN 'no_coordinates'
        WHEN data_type = 'floats' AND (abs(latitude) > 90 OR abs(longitude) > 180) THEN 'bad_coordinates'
        WHEN measurement_date IS NULL THEN 'no_date'
    END AS reason
    FROM typed
)"""


def _load_ctes(new_floats_count: str = "true") -> str:
    return f"""{_PARSE_CTES}, checked AS (
    SELECT file_id, data_type, CASE
        WHEN own_columns IS NULL THEN 'unknown_type'
        WHEN header IS NULL THEN 'missing'
        WHEN NOT list_has_all(header, own_columns || ['float_id', 'measurement_date']) THEN 'missing_column'
        WHEN file_id IN (SELECT file_id FROM parsed WHERE too_wide) THEN 'malformed'
        WHEN data_type <> 'floats' AND file_id IN (
            SELECT file_id FROM parsed WHERE reason IS NULL AND (value IS NULL OR depth_meters IS NULL)
        ) THEN 'null_required'
    END AS fault
    FROM headers
), known AS (
    SELECT float_id FROM argo_floats
    UNION
    SELECT float_id FROM parsed JOIN checked USING (file_id, data_type)
    WHERE {new_floats_count} AND data_type = 'floats' AND fault IS NULL AND reason IS NULL
), verdicts AS (
    SELECT file_id, data_type, coalesce(fault, CASE
        WHEN data_type <> 'floats' AND file_id IN (
            SELECT file_id FROM parsed ANTI JOIN known USING (float_id) WHERE reason IS NULL
        ) THEN 'unknown_float' ELSE 'imported' END) AS outcome
    FROM checked
), appended AS (
    SELECT parsed.* FROM parsed JOIN verdicts USING (file_id) WHERE outcome = 'imported' AND reason IS NULL
)"""


def _appended_readings_query(data_type: str, columns: str) -> str:
    return f"""WITH {_load_ctes()}
SELECT float_id, measurement_date, depth_meters, {columns} FROM appended WHERE data_type = '{data_type}'"""


SCAN_CSV = f"""WITH {_PARSE_CTES}
SELECT file_id, line_no, float_id, platform_number, cycle_number, latitude, longitude, measurement_date,
    ocean_region, status, reason AS drop_reason
FROM parsed WHERE data_type = 'floats'"""

IMPORT_FLOATS_CSV = f"""WITH {_load_ctes()}
SELECT float_id, platform_number, cycle_number, latitude, longitude, measurement_date,
    CASE WHEN tag_regions THEN {REGION_FROM_POSITION} ELSE ocean_region END AS ocean_region, status
FROM appended WHERE data_type = 'floats'"""

IMPORT_TEMPERATURE_CSV = _appended_readings_query(
    "temperature", "value AS temperature_celsius, quality_flag, extra AS pressure_dbar"
)
IMPORT_SALINITY_CSV = _appended_readings_query(
    "salinity", "value AS salinity_psu, quality_flag, extra AS conductivity"
)
IMPORT_OXYGEN_CSV = _appended_readings_query(
    "oxygen", "value AS oxygen_mg_per_l, extra AS oxygen_saturation, quality_flag"
)

IMPORT_DATASET = f"""WITH {_load_ctes()}
SELECT *, (SELECT count(*) FROM parsed p WHERE p.file_id = v.file_id) AS lines_read,
    (SELECT count(*) FROM appended a WHERE a.file_id = v.file_id) AS rows_imported
FROM verdicts v"""

IMPORT_AND_REPORT = f"""WITH {_load_ctes()}
SELECT ocean_region AS region, count(*) AS total_floats, {STATUS_COUNTS}
FROM (
    SELECT ocean_region, status FROM argo_floats
    UNION ALL
    SELECT ocean_region, status FROM appended WHERE data_type = 'floats'
) GROUP BY ALL"""

IMPORT_RESTART = f"""WITH {_load_ctes()}
SELECT data_type, {MONTH} AS month, count(*) AS row_count, count(*) AS distinct_ids, count(DISTINCT float_id) AS floats
FROM (
    SELECT data_type, float_id, measurement_date FROM appended
    UNION ALL SELECT 'floats', float_id, measurement_date FROM argo_floats
    UNION ALL SELECT 'temperature', float_id, measurement_date FROM temperature_data
    UNION ALL SELECT 'salinity', float_id, measurement_date FROM salinity_data
    UNION ALL SELECT 'oxygen', float_id, measurement_date FROM oxygen_data
) GROUP BY ALL"""

IMPORT_DROPPED_LINES = f"""WITH {_PARSE_CTES}
SELECT file_id, line_no, data_type, reason, line_text FROM parsed
WHERE reason IS NOT NULL AND list_has_all(header, ['float_id', 'measurement_date'])
    AND (data_type IN ('temperature', 'salinity', 'oxygen')
        OR data_type = 'floats' AND list_has_all(header, ['latitude', 'longitude']))"""

EXISTING_FLOATS_LOAD_CTES = _load_ctes(new_floats_count="false")
