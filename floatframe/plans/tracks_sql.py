"""Reference DuckDB SQL for the expected output of the track jobs."""

from floatframe.plans.common_sql import (
    DAY,
    MAP_CELL,
    NEWEST_FIRST,
    distance_km,
    in_area_condition,
    latest_reports_cte,
    request_validation_ctes,
    wrap_longitude_sql,
)

_TRACK_WINDOW = "track AS (PARTITION BY float_id ORDER BY measurement_date, id)"
_RUN_DATE_FILTER = "measurement_date < TIMESTAMP '2023-05-01'"

_DRIFT_CTES = f"""{latest_reports_cte(_RUN_DATE_FILTER)}, last_six AS (
    FROM argo_floats WHERE {_RUN_DATE_FILTER} QUALIFY row_number() OVER (PARTITION BY float_id {NEWEST_FIRST}) <= 6
), steps AS (
    SELECT *, latitude - lag(latitude) OVER track AS north, longitude - lag(longitude) OVER track AS east
    FROM last_six WINDOW {_TRACK_WINDOW}
), drift AS (
    FROM latest JOIN (
        SELECT float_id, nullif(epoch(max(measurement_date) - min(measurement_date)), 0) AS elapsed,
            coalesce(sum(north) / elapsed, 0) AS north_per_second,
            coalesce(sum({wrap_longitude_sql("east")}) / elapsed, 0) AS east_per_second
        FROM steps GROUP BY float_id
    ) USING (float_id)
)"""


def _extrapolated_position_sql(date: str, prefix: str = "") -> str:
    seconds = f"epoch(CAST({date} AS TIMESTAMP) - drift.measurement_date)"
    return f"""greatest(-90, least(90, drift.latitude + north_per_second * {seconds})) AS {prefix}latitude,
    {wrap_longitude_sql(f"drift.longitude + east_per_second * {seconds}")} AS {prefix}longitude"""


FLOAT_TRAJECTORIES = f"""WITH numbered AS (
    SELECT *, row_number() OVER track AS seq FROM argo_floats WINDOW {_TRACK_WINDOW}
), legs AS (
    SELECT b.id, b.float_id, b.seq, b.measurement_date, b.latitude, b.longitude, {distance_km("a", "b")} AS leg_km,
        leg_km / nullif(epoch(b.measurement_date - a.measurement_date) / 3600, 0) AS speed_kmh
    FROM numbered b LEFT JOIN numbered a ON a.float_id = b.float_id AND a.seq = b.seq - 1
)
SELECT *, coalesce(sum(leg_km) OVER track, 0) AS cumulative_km FROM legs WINDOW {_TRACK_WINDOW}"""

REGION_VISITS = f"""WITH numbered AS (
    SELECT *, row_number() OVER track AS seq,
        row_number() OVER (PARTITION BY float_id, ocean_region ORDER BY measurement_date, id) AS seq_in_region
    FROM argo_floats WHERE ocean_region IS NOT NULL WINDOW {_TRACK_WINDOW}
), stays AS (
    SELECT float_id, ocean_region, min(seq) AS arrival, min(measurement_date) AS first_date,
        max(measurement_date) AS last_date, count(*) AS reports
    FROM numbered GROUP BY float_id, ocean_region, seq - seq_in_region
)
SELECT float_id, row_number() OVER onward AS visit_no, ocean_region, first_date, last_date, reports,
    lead(ocean_region) OVER onward AS next_region
FROM stays WINDOW onward AS (PARTITION BY float_id ORDER BY arrival)"""

FORECAST_TRAJECTORY = f"""WITH {_DRIFT_CTES}
SELECT float_id, date, {_extrapolated_position_sql("date")}
FROM (SELECT *, DATE '2023-04-30' + CAST(unnest(generate_series(1, 30)) AS INTEGER) AS date FROM drift) drift"""

ANSWER_TRAJECTORY_REQUESTS = f"""WITH {request_validation_ctes()}, {_DRIFT_CTES}, asked AS (
    SELECT *, DATE '2023-04-30' + range_days AS end_date FROM accepted WHERE prediction_type = 'trajectory'
    QUALIFY request_id = min(request_id) OVER (PARTITION BY ocean_region, time_range, latitude, longitude)
)
SELECT request_id, float_id, drift.latitude AS start_latitude, drift.longitude AS start_longitude, end_date,
    {_extrapolated_position_sql("end_date", "end_")}
FROM asked JOIN drift ON {in_area_condition("asked", "drift")}"""

_PROPAGATION_CTES = ", ".join(f"""weights_{step} AS MATERIALIZED (
    SELECT coalesce(to_lat, cell_lat) AS cell_lat, coalesce(to_lon, cell_lon) AS cell_lon,
        sum(expected_floats * coalesce(chance, 1)) AS expected_floats
    FROM weights_{step - 1} LEFT JOIN chances USING (cell_lat, cell_lon) GROUP BY 1, 2
)""" for step in range(1, 10))
DRIFT_SPREAD = f"""WITH {latest_reports_cte(_RUN_DATE_FILTER)}, stops AS (
    SELECT float_id, floor(({DAY} - DATE '2023-05-01') / 10) AS span, {MAP_CELL} FROM argo_floats WHERE {_RUN_DATE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY float_id, span {NEWEST_FIRST}) = 1
), chances AS MATERIALIZED (
    SELECT a.cell_lat, a.cell_lon, b.cell_lat AS to_lat, b.cell_lon AS to_lon,
        count(*) / sum(count(*)) OVER (PARTITION BY a.cell_lat, a.cell_lon) AS chance
    FROM stops a JOIN stops b ON a.float_id = b.float_id AND b.span = a.span + 1 GROUP BY 1, 2, 3, 4
), weights_0 AS (
    SELECT {MAP_CELL}, CAST(count(*) AS DOUBLE) AS expected_floats FROM latest GROUP BY ALL
), {_PROPAGATION_CTES}
SELECT * FROM weights_9"""

NEAREST_FLOATS = f"""WITH {latest_reports_cte(_RUN_DATE_FILTER)}, points AS MATERIALIZED (
    FROM prediction_requests WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), distances AS (
    SELECT request_id, float_id, {distance_km("points", "latest")} AS distance_km,
        latest.latitude, latest.longitude, measurement_date
    FROM points, latest
)
SELECT request_id,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), float_id) AS INTEGER) AS rank,
    * EXCLUDE (request_id)
FROM distances QUALIFY rank <= 5"""

FLOAT_MATCHUPS = f"""FROM (
    SELECT a.id, a.float_id, b.id AS match_id, b.float_id AS match_float_id, {distance_km("a", "b")} AS distance_km,
        epoch(b.measurement_date - a.measurement_date) / 3600 AS hours_apart
    FROM argo_floats a JOIN argo_floats b ON a.float_id <> b.float_id
        AND b.measurement_date BETWEEN a.measurement_date - INTERVAL 120 HOUR AND a.measurement_date + INTERVAL 120 HOUR
) WHERE distance_km <= 200 QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 6), match_id) = 1"""
