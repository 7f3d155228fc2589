"""DuckDB reference queries for the data read back from the text exports."""

EXPORT_TABLE_CSV = "SELECT * FROM argo_floats"

EXPORT_TABLE_ASCII = """SELECT id, rtrim(regexp_replace(float_id, '[^ -~]', '?', 'g'), ' ') AS float_id,
    date_trunc('second', measurement_date) AS measurement_date, round(depth_meters, 3) AS depth_meters,
    round(temperature_celsius, 3) AS temperature_celsius, quality_flag, round(pressure_dbar, 3) AS pressure_dbar
FROM temperature_data"""
