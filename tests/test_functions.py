import datetime as dt
import math
import statistics

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, transform

from floatframe.functions import csv_cells, geo, times
from floatframe.functions.numbers import pooled_stddev, round_half_up
from floatframe.functions.regions import region_of


def evaluate(spark, func, schema, cases):
    """Apply a column function to each case's arguments and return a dict of results keyed by case."""
    df = spark.createDataFrame(
        [case if isinstance(case, tuple) else (case,) for case in cases], schema
    )
    results = df.select(func(*map(col, df.columns))).collect()
    return {case: result for case, (result,) in zip(cases, results)}


def test_region_of_uses_first_matching_bounding_box(spark):
    points = {
        "Atlantic Ocean": [(0, -30), (0, -150), (0, -180), (60, -40), (-30, -40)],
        "Pacific Ocean": [(0, 30), (0, 80), (0, 180), (60, 100), (-30, 100)],
        "Indian Ocean": [(0, 20), (0, 29.99), (30, 25), (-30, 25)],
        "Arctic Ocean": [(60, 0), (60.01, 100), (90, 0)],
        "Southern Ocean": [(-30, 0), (-30.01, 100), (-90, 0)],
        "Unknown": [(0, 0), (0, -29.99), (0, 19.99), (30.01, 25)],
    }
    expected = {
        (float(lat), float(lon)): region
        for region, coords in points.items()
        for lat, lon in coords
    }
    assert evaluate(spark, region_of, "lat double, lon double", expected) == expected


def test_distance_handles_the_antimeridian_and_poles(spark):
    arc_degrees = {
        (0, 179.5, 0, -179.5): 1,
        (89, 0, 89, 180): 2,
        (10, 20, -10, -160): 180,
        (5, 5, 5, 5): 0,
    }
    expected = {
        tuple(map(float, case)): math.radians(arc) * 6371.0088
        for case, arc in arc_degrees.items()
    }
    actual = evaluate(
        spark, geo.distance_km, "a double, b double, c double, d double", expected
    )
    assert actual == pytest.approx(expected)


def test_longitudes_wrap_into_a_half_open_range(spark):
    expected = {180.0: -180.0, -180.0: -180.0, 0.1: 0.1, 541.0: -179.0, -181.0: 179.0}
    assert evaluate(spark, geo.wrap_longitude, "x double", expected) == expected


def test_ties_round_toward_positive_infinity(spark):
    expected = {
        0.125: 0.13,
        -0.125: -0.12,
        20.004: 20.0,
        1e300: 1e300,
        math.inf: math.inf,
    }
    assert (
        evaluate(spark, lambda value: round_half_up(value, 2), "x double", expected)
        == expected
    )


def test_pooled_stddev_is_numerically_stable_for_large_values(spark):
    groups = [[1e6 + 0.001], [1e6 + 0.002, 1e6 + 0.004], [1e6] * 5]
    df = spark.createDataFrame(
        [(len(group), sum(group), statistics.pvariance(group)) for group in groups],
        "n long, t double, v double",
    )
    (actual,) = df.agg(pooled_stddev(*map(col, df.columns))).first()
    assert actual == pytest.approx(
        statistics.stdev(value for group in groups for value in group), rel=1e-6
    )


def test_time_arithmetic_is_independent_of_session_time_zone(spark):
    dst_gap_time = dt.datetime(2023, 3, 12, 2, 30, 0, 7)
    df = spark.range(1).select(
        times.timestamp_literal(dst_gap_time).alias("measurement_date")
    )
    micros = (dst_gap_time - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    actual_df = df.select(
        times.epoch_micros(),
        times.truncate_to_month(),
        times.to_utc_ntz(timestamp_micros(lit(micros))),
    )
    assert tuple(actual_df.first()) == (micros, dt.date(2023, 3, 1), dst_gap_time)


def test_csv_lines_split_into_fields(spark):
    expected = {
        "a, b ,": ["a", " b ", None],
        '"a,b","say ""hi""","",NA,"null",na': [
            "a,b",
            'say "hi"',
            None,
            None,
            None,
            "na",
        ],
        '"' + 'x""' * 20_000 + '",end': ['x"' * 20_000, "end"],
    }
    actual = evaluate(
        spark,
        lambda line: transform(csv_cells.split_cells(line), csv_cells.read_text),
        "x string",
        expected,
    )
    assert actual == expected


def test_numeric_parsing_accepts_only_decimal_numbers(spark):
    doubles = {" -1.5e2 ": -150.0, "+.5": 0.5, "3.": 3.0} | dict.fromkeys(
        ["1d", "0x1p3", "inf", "1e999", "1 2", "1\n", "."]
    )
    assert evaluate(spark, csv_cells.read_double, "x string", doubles) == doubles
    ints = {
        "3": 3,
        "3.0": 3,
        "1e2": 100,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.5": None,
    }
    assert evaluate(spark, csv_cells.read_int, "x string", ints) == ints


def test_strict_timestamp_parsing_accepts_only_supported_formats(spark):
    expected = {
        "2024-02-29": dt.datetime(2024, 2, 29),
        "03/15/2023": dt.datetime(2023, 3, 15),
        "2023-03-12T02:30:00Z": dt.datetime(2023, 3, 12, 2, 30),
        "2023-01-01 00:30:00+05:30": dt.datetime(2022, 12, 31, 19),
        "2023-01-01 00:30:00-00:45": dt.datetime(2023, 1, 1, 1, 15),
    } | dict.fromkeys(
        [
            "2023-02-29",
            "15/03/2023",
            "2023",
            "2023-3-1",
            "2023-03-01 10:00",
            "2023-03-01 23:59:60",
            "now",
        ]
    )
    assert evaluate(spark, csv_cells.read_time, "x string", expected) == expected


def test_lenient_timestamp_parsing_accepts_common_formats(spark):
    expected = {
        "2023-03-12T02:30:00.5Z": dt.datetime(2023, 3, 12, 2, 30, 0, 500_000),
        " 2023/3/1 ": dt.datetime(2023, 3, 1),
        "3/15/2023 9:05": dt.datetime(2023, 3, 15, 9, 5),
        "2023-03-12 02:30:00.250001 UTC": dt.datetime(2023, 3, 12, 2, 30, 0, 250001),
        "2023-01-01T00:30+0530": dt.datetime(2022, 12, 31, 19),
        "2023-01-01T00:30:00-02": dt.datetime(2023, 1, 1, 2, 30),
        "2023-01-01 00:30:00-00:45": dt.datetime(2023, 1, 1, 1, 15),
    } | dict.fromkeys(
        [
            "2023-02-29",
            "15/03/2023",
            "2023",
            "2023-03-01 25:00",
            "2023-03-01 10:00+99",
            "now",
        ]
    )
    assert evaluate(spark, csv_cells.read_loose_time, "x string", expected) == expected
