"""Generators for a small test dataset consisting mostly of edge cases.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from pathlib import Path

import numpy as np

from tests.building import Row, day, reading, report, write_tables

NAN, INF = math.nan, math.inf
MOORING = "MOORED"
# Initial float positions: on the date line, at the poles, on bounding box edges, and close together.
HOME_POSITIONS = {
    MOORING: (1.5, 80.5, "Indian Ocean"),
    "A": (2.0, 81.0, "Indian Ocean"),
    "a": (1.0, 79.9, "Indian Ocean"),
    "A ": (5.0, 84.0, "Indian Ocean"),
    "007": (10.0, 179.6, "Pacific Ocean"),
    "7": (10.2, -179.8, "Pacific Ocean"),
    "07": (9.5, 179.9, "Pacific Ocean"),
    "far": (-20.0, 150.0, "Pacific Ocean"),
    "浮標": (89.6, 10.0, "Arctic Ocean"),
    "\U0001f30a": (89.7, -170.0, "Arctic Ocean"),
    "～": (-89.5, 0.0, "Southern Ocean"),
    "": (-30.0, -30.0, "Atlantic Ocean"),
    'q"uo,te': (0.5, -0.5, "Atlantic Ocean"),
}
EDGE_POSITIONS = [
    (0.0, 0.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (90.0, 0.0),
    (90.0, 77.0),
    (-90.0, 180.0),
    (60.0, 180.0),
    (60.0, -180.0),
]
EDGE_REGION_LABELS = [
    None,
    "",
    "Unknown",
    "indian ocean",
    "Pacific Ocean ",
    "Pacific Ocean",
    'two\nlines, "quoted"\r\n',
]
# The first timestamp falls in New York's DST gap; the others are on the boundaries of the jobs' date ranges.
EDGE_TIMES = [
    dt.datetime.fromisoformat(text)
    for text in (
        "2023-03-12 02:30:00.250001",
        "2023-01-01",
        "2023-03-01",
        "2023-03-30 23:59:59.999999",
        "2023-03-31",
        "2023-04-01",
        "2023-04-30 23:59:59.999999",
        "2023-05-01",
    )
]
DEPTHS = [-0.3, 0.0, 4.5, 10.0, 10.5, 50.0, 99.9, 100.0, 200.0, 550.0, 1000.0, 1500.0]
POINTS = [(None, None)] * 4 + [
    (1.5, 85.0),
    (0.0, 80.0),
    (10.0, 180.0),
    (90.0, 0.0),
    (0.0, 0.0),
    (0.0, None),
    (None, -5.0),
]
INVALID_POINTS = [(NAN, 1.0), (91.0, None), (0.0, -180.5), (None, INF)]
CHAT_QUESTIONS = [
    None,
    "",
    "salinity near 10°N 80°E",
    "Which are the floats closest to 10°N, 179.9°W?",
    "  LIST  100  FLOATS  NEAREST  TO  -12.5°,  80°",
    "0 floats nearest to 1N 80E",
    "the 3 floats similar to float moored",
    "floats similar to float nobody",
    "Where is float 007 now?",
    "where is float X1",
]
TYPES = ["temperature", "salinity", "oxygen"]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    reports = _reports(rng)
    requests = [_make_prediction_request(rng) for _ in range(160)]
    files, lines = _make_delivery(rng)
    return write_tables(
        folder,
        argo_floats=reports,
        **{
            f"{name}_data": _readings(rng, reports, base_value)
            for name, base_value in zip(TYPES, (20.0, 35.0, 7.0))
        },
        import_files=files,
        import_lines=lines,
        chat_questions=[
            {"question": text, "asked_at": day(130)} for text in CHAT_QUESTIONS * 2
        ],
        profile_records=_make_profile_records(rng, reports),
        prediction_requests=requests,
        prediction_cache=[
            _make_cache_entry(rng, rng.choice(requests[:50])) for _ in range(90)
        ],
        search_requests=[_search(rng) for _ in range(200)],
        region_boxes=_make_region_boxes(),
        embeddings=_make_embeddings(rng),
    )


def _reports(rng: random.Random) -> list[Row]:
    rows = []
    for float_id, (latitude, longitude, region) in HOME_POSITIONS.items():
        is_moored = float_id == MOORING
        timestamps = [
            day(rng.randrange(-40, 130) + rng.choice([0, 0, 0.5, 1e-6]))
            for _ in range(14)
        ]
        if is_moored:
            timestamps += [
                day(rng.randrange(85, 122) + rng.randrange(4) / 100) for _ in range(70)
            ]
        for timestamp in sorted(timestamps + rng.sample(EDGE_TIMES, 3)):
            drift = 0.002 if is_moored else 0.2
            latitude = max(
                -90.0, min(90.0, round(latitude + rng.uniform(-drift, drift), 4))
            )
            longitude = round(
                (longitude + rng.uniform(-drift, 1.5 * drift) + 180) % 360 - 180, 4
            )
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                position = (
                    rng.choice(EDGE_POSITIONS)
                    if rng.random() < 0.15
                    else (latitude, longitude)
                )
                extra_fields = {
                    "ocean_region": (
                        rng.choice(EDGE_REGION_LABELS) if rng.random() < 0.2 else region
                    ),
                    "status": rng.choice(
                        ["active"] * 5
                        + ["inactive", "Active", " active ", "", "NA", None]
                    ),
                    "cycle_number": rng.choice([None, 1, 99999]),
                    "created_at": rng.choice([None, EDGE_TIMES[0]]),
                }
                rows.append(report(float_id, timestamp, *position, **extra_fields))
    rows += [
        report(f"idle {i}", day(100), 0.0, 0.0, ocean_region="Atlantic Ocean")
        for i in range(8)
    ]
    rows += [
        report("sparse", day(15 * step + (step > 2) * 1e-9), 40.0, 0.0)
        for step in range(5)
    ]
    rows += [
        report("late", day(125), 3.0, 80.0),
        report("old", dt.datetime(1969, 12, 31, 23, 30), 3.0, 80.0),
    ]
    rng.shuffle(rows)
    return rows


def _readings(rng: random.Random, reports: list[Row], base_value: float) -> list[Row]:
    rows = []
    for dive in reports:
        if dive["float_id"].startswith("idle") or (
            dive["float_id"] == "7" and base_value > 30
        ):
            continue
        float_id = dive["float_id"] if rng.random() < 0.97 else "stranger"
        timestamp = dive["measurement_date"] + dt.timedelta(
            microseconds=rng.choice([0] * 6 + [-1, 1, 7.2e9, -8e12])
        )
        for depth in rng.sample(DEPTHS, 3) + rng.choices(DEPTHS[:4], k=2):
            value = (
                base_value
                - depth / 400
                + rng.gauss(0, 0.1)
                + rng.choice([0] * 70 + [-6, -1, 1, 6])
            )
            stuck = float_id == "007"
            flag = rng.choice([1] * 8 + [2, 3, 4, 0, None])
            extras = dict.fromkeys(
                ["pressure_dbar", "conductivity", "oxygen_saturation"],
                rng.choice([None, depth]),
            )
            rows.append(
                reading(
                    float_id,
                    timestamp,
                    float(np.float32(99.999 if stuck else value)),
                    depth,
                    quality_flag=flag,
                    **extras,
                ),
            )
    rng.shuffle(rows)
    return rows


def _make_delivery(rng: random.Random) -> tuple[list[Row], list[Row]]:
    numbers = ["1", "-2.50", "+.5", "3.", " 4e1 ", '"7"']
    invalid_numbers = [
        "",
        "NA",
        '"null"',
        "x",
        "1d",
        "0x10",
        "1e999",
        "Infinity",
        '"1,5"',
        "\t1",
        "١",
    ]
    dates = [
        "2023-03-12 02:30:00",
        "2023-03-01",
        "03/15/2023",
        "2023-01-01T00:30:00+05:30",
        "2022-12-31 23:59:59Z",
    ]
    dates += ["2023-06-01T23:00:00-00:45", "2024-02-29"] * 2
    dates += [
        "2023-02-29",
        "15/03/2023",
        "2023-3-1",
        "2023-03-01 24:00:00",
        "2023-03-01 10:00",
        " 2023-03-01",
        "nan",
    ]
    texts = [
        "plain",
        " padded ",
        '"with, comma"',
        '"say ""hi"""',
        "",
        '""',
        "N/A",
        "Océan",
    ]
    integers = ["1", "3.0", "2.5", "4e0", "2147483648", "-2147483648", ""]
    common_values = {
        "measurement_date": dates,
        "float_id": ["A", "007", '"A "', '"q""uo,te"', "", "NULL"],
        "remark": texts,
    }
    values_by_kind = {
        "floats": {
            "float_id": ["A", "NEW", ""],
            "latitude": [*numbers, "90", "90.0001", "NaN"],
            "longitude": [*numbers, "-180", "25", "200", ""],
            **{
                "platform_number": texts,
                "ocean_region": texts,
                "status": [*texts, "active"],
                "cycle_number": integers,
            },
        },
        "temperature": {
            "temperature_celsius": numbers,
            "pressure_dbar": numbers + invalid_numbers,
        },
        "salinity": {
            "salinity_psu": numbers,
            "conductivity": numbers + invalid_numbers,
            "latitude": ["999"],
        },
        "oxygen": {
            "oxygen_mg_per_l": numbers,
            "oxygen_saturation": numbers + invalid_numbers,
            "salinity_psu": ["1"],
        },
    }
    faults = [None] * 5 + [
        "no header",
        "wide",
        "short",
        "gap",
        "stranger",
        "new",
        "lost",
        "upper case",
        "no lines",
        "type",
    ]
    files, lines = [], []
    for kind, fault in ((kind, fault) for kind in values_by_kind for fault in faults):
        choices = (
            common_values
            | {"depth_meters": numbers, "quality_flag": integers}
            | values_by_kind[kind]
        )
        required = {
            "float_id",
            "measurement_date",
            "longitude",
            *list(values_by_kind[kind])[: 1 + (kind == "floats")],
        }
        columns = [name for name in choices if name in required or rng.random() < 0.7]
        rng.shuffle(columns)
        records = [
            {name: rng.choice(choices[name]) for name in columns}
            for _ in range(0 if fault == "no lines" else 30)
        ]
        if records:
            float_id_by_fault = {
                "stranger": f"nobody {kind}",
                "new": "NEW",
                "wide": "LOST",
                "lost": f"LOST{'!' * (kind == 'floats')}",
            }
            records[3] |= {
                "measurement_date": dates[0],
                "float_id": float_id_by_fault.get(fault, "A"),
            }
            records[3] |= {
                name: ""
                for name in values_by_kind[kind]
                if fault == "gap" and name in required
            }
        rows = [",".join(record.values()) for record in records]
        rows += {
            "wide": [",".join(["A"] * (len(columns) + 1))],
            "short": ["A", " "],
        }.get(fault, [])
        rows += ["", ",".join(columns)] if records else []
        header = ",".join(rng.choice([name, f'"{name}"']) for name in columns)
        files.append(
            {
                "file_id": 100 - 3 * len(files),
                "file_name": f"{kind}.csv",
                "data_type": kind.title() if fault == "type" else kind,
                "tag_regions": rng.choice([True, False, None]),
                "header_line": {
                    "no header": None,
                    "upper case": header.replace("float_id", "FLOAT_ID"),
                }.get(fault, header),
                "received_at": day(rng.randrange(5)),
            }
        )
        lines += [
            {"file_id": files[-1]["file_id"], "line_no": 2 * n + 1, "line_text": row}
            for n, row in enumerate(rows)
        ]
    return files, lines


def _make_profile_records(rng: random.Random, reports: list[Row]) -> list[Row]:
    def corrupt_array(values: list[float]) -> list[float | None] | None:
        elements = [rng.choice([value] * 6 + [None, NAN, 99999.0]) for value in values]
        return rng.choice([elements] * 5 + [None, [], elements[:2], elements[::-1]])

    rows = []
    for record_id in range(70):
        dive = rng.choice(reports[:25])
        latitude, longitude = rng.choice(
            [
                (1.0, 2.0),
                (-90.0, 180.0),
                (3.0, 4.0),
                (99999.0, 99999.0),
                *INVALID_POINTS[:2],
            ]
        )
        record = {
            "record_id": record_id,
            "float_id": rng.choice([dive["float_id"]] * 6 + ["newcomer", None]),
            "measurement_date": rng.choice(
                [dive["measurement_date"]] * 6 + [day(7.25), None]
            ),
            **{
                "cycle_number": rng.choice([None, 5]),
                "latitude": latitude,
                "longitude": longitude,
            },
            "depths": corrupt_array([0.0, 5.0, 5.0, 80.0]),
            **{
                name: corrupt_array([rng.random() for _ in range(4)])
                for name in ("temperatures", "salinities", "oxygens")
            },
            "received_at": day(rng.randrange(2)),
        }
        rows += [record] * rng.choice([1, 1, 3])
    return rows


def _make_prediction_request(rng: random.Random) -> Row:
    latitude, longitude = rng.choice(POINTS * 4 + INVALID_POINTS)
    return {
        "prediction_type": rng.choice(
            [*TYPES, "trajectory", "anomaly"] * 6 + [None, "Oxygen"]
        ),
        "time_range": rng.choice(
            ["7days"] * 12 + ["30days"] * 6 + ["3months", "1year", "", None]
        ),
        "ocean_region": rng.choice(
            ["indian", "indian", "pacific", "arctic", "atlantic", "southern"] * 5
            + [None, "x"]
        ),
        "latitude": latitude,
        "longitude": longitude,
    }


def _make_cache_entry(rng: random.Random, request: Row) -> Row:
    points = [
        {"date": f"{day(offset):%Y-%m-%d}", "value": rng.choice([20, 7.5, None])}
        for offset in range(80, 125, 2)
    ]
    payload = {
        "type": "Temperature (°C)",
        "Region": "not the region",
        "confidence": rng.choice([None, 88]),
        "historicalData": rng.choice([[], None, points[:2]]),
        "forecastData": [*points, points[0], {"date": None, "value": 1.0}],
        "coordinates": rng.choice([None, {"lon": -1.5, "lat": 0}]),
        "extra": {"nested": [1, "]}"]},
    }
    text = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    noon = dt.datetime(2023, 4, 30, 12)
    return {
        **{
            name: value if value is not None or name.endswith("itude") else ""
            for name, value in request.items()
        },
        "prediction_data": rng.choice(
            [text] * 9
            + [text[:-1], text[:99], text + "}", f"[{text}]", " {} ", "null", "", None]
        ),
        "confidence_percentage": rng.choice([None, 80]),
        "model_accuracy": rng.randrange(100),
        "created_at": rng.choice([None, day(118), day(119)]),
        "expires_at": rng.choice(
            [None, day(100), noon, noon + dt.timedelta(microseconds=1)]
        ),
    }


def _search(rng: random.Random) -> Row:
    def choose_bounds(columns: str, *choices: tuple) -> Row:
        return dict(
            zip(columns.split(), rng.choice([*choices, *[(None, None)] * len(choices)]))
        )

    return {
        "question": rng.choice(
            [
                None,
                "",
                "salt near the equator in March 2023",
                "O2 from float 007",
                "?" * 5000,
            ]
        ),
        "data_type": rng.choice(TYPES * 5 + [None, "nitrate"]),
        "float_id": rng.choice(
            [None] * 8
            + [MOORING] * 4
            + ["stranger", "nobody", "idle 3", *HOME_POSITIONS]
        ),
        **choose_bounds(
            "lat_min lat_max",
            (0.0, 1.5),
            (1.49, None),
            (None, 10.1),
            (5.0, -5.0),
            (-INF, INF),
            (0.0, NAN),
        ),
        **choose_bounds(
            "lon_min lon_max",
            (179.9, -179.0),
            (80.51, 80.5),
            (0.0, 80.51),
            (-180.0, None),
            (None, 0.0),
            (200.0, 81.0),
        ),
        **choose_bounds(
            "depth_min depth_max",
            (None, 10.0),
            (4.5, 100.0),
            (1000.0, None),
            (10.0, 0.0),
            (NAN, None),
            (0.0, 0.0),
        ),
        **choose_bounds(
            "start_date end_date",
            EDGE_TIMES[2:5:2],
            (None, day(100)),
            (day(90), None),
            (day(9), day(2)),
            [EDGE_TIMES[0]] * 2,
        ),
        "row_limit": rng.choice([None, -1, 0, 1, 7, 2**31 - 1]),
        "asked_at": rng.choice([None, day(130), day(145)]),
    }


def _make_region_boxes() -> list[Row]:
    columns = ("box_id", "region_name", "lat_min", "lat_max", "lon_min", "lon_max")
    boxes = [
        (9, "Tropics", -20.0, 20.0, -179.0, 179.0),
        (2, "Date Line", 0.0, 60.0, 179.9, -179.5),
        (-1, "Origin", 0.0, 0.0, 0.0, 0.0),
        (5, "Tropics", 89.0, 90.0, 11.0, 10.5),
        (4, "Nowhere", 50.0, -50.0, -180.0, 180.0),
    ]
    return [dict(zip(columns, box)) for box in boxes]


def _make_embeddings(rng: random.Random) -> list[Row]:
    vectors = [[rng.gauss(0, 1) for _ in range(3)] for _ in range(300)]
    vectors += [[1.0, 2.0, 3.0]] * 20 + [
        [2.0, 4.0, 6.0],
        [1.0, 0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [5.0],
    ]
    vectors += [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, NAN, 1.0],
        [INF, 1.0, 1.0],
    ]
    rng.shuffle(vectors)
    return [{"embedding": vector} for vector in vectors]
