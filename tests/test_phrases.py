"""Test filter extraction from synthetic questions against hand-written expected values."""

import datetime as dt

from floatframe.functions import phrases
from floatframe.functions.columns import alias_columns


def month(year, month_number):
    return dt.datetime(year, month_number, 1)


EXPECTED_FILTERS = {
    "from January 2023 to March 2023": {
        "start_date": month(2023, 1),
        "end_date": month(2023, 4),
    },
    "between 2021 and 2022-06": {
        "start_date": month(2021, 1),
        "end_date": month(2022, 7),
    },
    "before March 2023": {"end_date": month(2023, 3)},
    "AFTER   Mar  2023?": {"start_date": month(2023, 4)},
    "since 2023-02": {"start_date": month(2023, 2)},
    "in 2022": {"start_date": month(2022, 1), "end_date": month(2023, 1)},
    "in the last 6 months": {
        "start_date": dt.datetime(2022, 11, 30),
        "end_date": dt.datetime(2023, 5, 31),
    },
    "at 500 m": {"depth_min": 490, "depth_max": 510},
    "between 100 m and 200 m": {"depth_min": 100, "depth_max": 200},
    "between 1000 and 2000 metres": {"depth_min": 1000, "depth_max": 2000},
    "in the top 2000m": {"depth_min": 0, "depth_max": 2000},
    "deeper than 50 meters": {"depth_min": 50},
    "above 50 m": {"depth_max": 50},
    "near 10°N 80°E": {"latitude": 10, "longitude": 80},
    "around 12.5°S, 150°W": {"latitude": -12.5, "longitude": -150},
    "near -2°, 83° with care": {"latitude": -2, "longitude": 83},
    "how salty for float f01, please": {"parameter": "salinity", "float_id": "F01"},
    "an attempt within 2022 at 5 miles": {},
}


def test_each_phrase_extracts_only_expected_filters(spark):
    rows = [(question, dt.datetime(2023, 5, 31, 15)) for question in EXPECTED_FILTERS]
    questions_df = spark.createDataFrame(
        rows, "question string, asked_at timestamp_ntz"
    ).withColumns(phrases.extract_period_bounds())
    fields = phrases.period() | phrases.extract_depth_range()
    fields |= dict(
        zip(("latitude", "longitude"), phrases.extract_coordinates("near|around"))
    )
    fields |= {
        "parameter": phrases.extract_parameter(),
        "float_id": phrases.extract_float_id(),
    }
    parsed_rows = (
        questions_df.select("question", *alias_columns(fields)).toArrow().to_pylist()
    )
    assert {
        row["question"]: {name: row[name] for name in fields if row[name] is not None}
        for row in parsed_rows
    } == EXPECTED_FILTERS
