import csv
import datetime as dt
import decimal
import json
import math
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from floatframe.operators.profiles import build_profile_records
from floatframe.plans import exports, predictions
from floatframe.plans.maintenance_sql import DEDUPLICATE_READINGS
from floatframe.schemas import DIVE_KEY, LEVEL_KEY
from floatframe.sources import netcdf, text_exports
from floatframe.sources.downloads import get_download_path
from floatframe.sources.netcdf_classic import Variable, decode, encode
from floatframe.sources.netcdf_loading import load_netcdf
from floatframe.sources.store import Store
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\n",
    "\r",
    "a\r\nb",
    "#x",
    "NULL",
    "007",
    "\0",
    "\ufeff",
    "\t浮 ",
]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(), st.none() | st.floats(), st.none() | st.datetimes()
        ),
        min_size=100,
    )
)
@example(
    [(text, -0.0, dt.datetime(2023, 3, 12, 2, 30, 0, 1)) for text in EDGE_CASE_TEXTS]
    + [(None, None, None)]
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(
        [(*row, row[0]) for row in rows],
        "a string, x double, t timestamp_ntz, `b.c` string",
    )
    text_exports.write_csv(df, output_dir)
    assert sorted(
        map(repr, text_exports.read_csv(spark, output_dir).collect())
    ) == sorted(map(repr, df.collect()))


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    df = spark.createDataFrame(
        [(None,), ("",), ("x",), (None,)], "only string"
    ).coalesce(1)
    text_exports.write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        text_exports.read_csv(spark, str(tmp_path))
    ) == collect_sorted_rows(df)


def test_csv_rerun_replaces_export_and_every_file_has_a_header(spark, tmp_path):
    text_exports.write_csv(spark.range(100), str(tmp_path))
    row = (True, dt.date(2023, 1, 2), decimal.Decimal("1.50"))
    version_dir = text_exports.write_csv(
        spark.createDataFrame([row] * 8, "b boolean, d date, m decimal(5,2)"),
        str(tmp_path),
    )
    assert collect_sorted_rows(text_exports.read_csv(spark, str(tmp_path))) == [row] * 8
    assert {
        path.read_text().splitlines()[0] for path in Path(version_dir).glob("*.csv")
    } == {"b,d,m"}


@pytest.mark.parametrize(
    "write", [text_exports.write_csv, text_exports.write_fixed_width]
)
def test_nested_columns_are_rejected(spark, tmp_path, write):
    with pytest.raises(ValueError, match="depths"):
        write(spark.sql("SELECT array(1) AS depths"), str(tmp_path))


def test_fixed_width_lines_are_ascii_aligned_and_not_truncated(spark, tmp_path):
    dst_gap_time = dt.datetime(2023, 3, 12, 2, 30, 0, 999999)
    rows = [
        (" é\U0001f30a\n", -12.3456, dst_gap_time, 7),
        ("long name", 1e22, None, None),
        (None, -1e-7, dst_gap_time, -100),
        ("", None, dst_gap_time, 0),
    ]
    df = spark.createDataFrame(rows, "name string, x double, t timestamp_ntz, n int")
    version_dir = Path(text_exports.write_fixed_width(df, str(tmp_path)))
    assert sorted(
        line
        for path in version_dir.glob("*.txt")
        for line in path.read_text("ascii").splitlines()
    ) == [
        "                                      2023-03-12 02:30:00    0",
        "                                0.000 2023-03-12 02:30:00 -100",
        " ???                          -12.346 2023-03-12 02:30:00    7",
        "long name 10000000000000000000000.000                         ",
    ]
    layout = json.loads((version_dir / "_edition.json").read_text())["layout"]
    assert [tuple(column.values()) for column in layout] == [
        ("name", 0, 9),
        ("x", 10, 27),
        ("t", 38, 19),
        ("n", 58, 4),
    ]
    round_trip_df = text_exports.read_fixed_width(spark, str(tmp_path))
    assert collect_sorted_rows(round_trip_df, "x", "n") == [
        (None, 0),
        (-12.346, 7),
        (0.0, -100),
        (1e22, None),
    ]


def test_download_is_a_complete_csv_sorted_by_date(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "with space")
    exported = predictions.export_forecast_csv(
        spark, awkward_dir, output_dir
    ).toPandas()
    request_id = int(exported.request_id.max())
    header, *lines = csv.reader(
        Path(get_download_path(spark, output_dir, request_id)).read_text().splitlines()
    )
    request_rows = exported[exported.request_id == request_id].sort_values("Date")
    assert header == ["Date", "Value", "Type"]
    assert lines == [
        [str(row.Date), f"{row.Value:.2f}", row.Type]
        for row in request_rows.itertuples()
    ]
    assert get_download_path(spark, output_dir, -1) is None


def test_netcdf_codec_matches_specification_example():
    spec_bytes = bytes.fromhex(
        "43444601 00000000 0000000a 00000001 00000003 64696d00 00000005 00000000 00000000 0000000b 00000001"
        "00000002 76780000 00000001 00000000 00000000 00000000 00000003 0000000c 00000050 00030001 00040001 0005"
    )
    assert encode(
        {"vx": Variable(("dim",), np.array([3, 1, 4, 1, 5], np.int16), {})}, {}
    ).startswith(spec_bytes)
    assert decode(spec_bytes)["vx"].values.tolist() == [3, 1, 4, 1, 5]


def test_decode_deinterleaves_variables_along_the_unlimited_dimension():
    def pack_variable_header(name: bytes, offset: int) -> bytes:
        return struct.pack(">i4s6iq", 1, name, 1, 0, 0, 0, 4, 4, offset)

    header = (
        b"CDF\x02"
        + struct.pack(">4i4s5i", 3, 10, 1, 1, b"t", 0, 0, 0, 11, 2)
        + pack_variable_header(b"a", 124)
        + pack_variable_header(b"b", 128)
    )
    variables = decode(header + struct.pack(">6i", 1, -1, 2, -2, 3, -3))
    assert {name: var.values.tolist() for name, var in variables.items()} == {
        "a": [1, 2, 3],
        "b": [-1, -2, -3],
    }


def test_netcdf_round_trip_preserves_profiles(spark, awkward_dir, tmp_path):
    store = Store(spark, awkward_dir)
    profiles_df = build_profile_records(
        store.readings(), store.positions(), annotated=True
    )
    version_dir = netcdf.write_netcdf(profiles_df, str(tmp_path), max_file_cells=500)
    assert len(list(Path(version_dir, "2023-04").glob("*.nc"))) > 1
    round_trip_df = netcdf.read_netcdf(spark, version_dir)
    assert_same_rows(
        round_trip_df,
        profiles_df.select(
            *DIVE_KEY, "cycle_number", "latitude", "longitude"
        ).toArrow(),
    )
    flag_expr = (
        "CASE WHEN quality_flag BETWEEN 0 AND 9 THEN quality_flag END AS quality_flag"
    )
    readings_sql = f"SELECT parameter, {', '.join(LEVEL_KEY)}, value, {flag_expr} FROM ({DEDUPLICATE_READINGS})"
    assert_matches_sql(
        netcdf.extract_readings(round_trip_df), readings_sql, awkward_dir
    )


def test_netcdf_export_count_matches_deduplicated_readings(spark, sample_dir):
    report = exports.export_netcdf(spark, sample_dir).toPandas()
    assert report.error.isna().all()
    assert report.readings.sum() == run_sql(DEDUPLICATE_READINGS, sample_dir).num_rows


def test_load_netcdf_converts_valid_files_and_reports_corrupt_files(spark, tmp_path):
    def make_level_variable(values, **attributes):
        return Variable(
            ("N_PROF", "N_LEVELS"),
            np.array([values], np.float32),
            {"_FillValue": np.float32(99999), **attributes},
        )

    content = encode(
        {
            "PLATFORM_NUMBER": Variable(
                ("N_PROF", "STRING8"),
                np.frombuffer(b"0012345 ", "S1")[None],
                {"_FillValue": " "},
            ),
            "JULD": Variable(
                ("N_PROF",),
                np.array([26663.5]),
                {"units": "days since 1950-01-01 00:00:00 UTC"},
            ),
            "LATITUDE": Variable(("N_PROF",), np.array([30.0]), {}),
            "LONGITUDE": Variable(("N_PROF",), np.array([-40.0]), {}),
            "PRES": make_level_variable([0, 10_000, 99999]),
            "TEMP": make_level_variable([20, 2, 1]),
            "DOXY": make_level_variable([250, 900, 99999], units="micromole/kg"),
            "DOXY_QC": Variable(
                ("N_PROF", "N_LEVELS"), np.frombuffer(b"14 ", "S1")[None], {}
            ),
        },
        {},
    )
    # Synthetic test data: one valid file and three deliberately corrupt ones.
    for name, data in {
        "good": content,
        "cut": content[:-20],
        "stub": content[:50],
        "text": b"hello",
    }.items():
        (tmp_path / f"{name}.nc").write_bytes(data)
    store = Store.create(spark, str(tmp_path / "store"))
    report = load_netcdf(store, f"{tmp_path}/*.nc").toPandas()
    assert [Path(name).stem for name in report.file_name[report.error.isna()]] == [
        "good"
    ]
    assert len(report) == 4

    load_netcdf(store, f"{tmp_path}/*.nc")
    assert collect_sorted_rows(store.positions(), "id", *DIVE_KEY, "latitude") == [
        (1, "0012345", dt.datetime(2023, 1, 1, 12), 30.0)
    ]
    stored_rows = collect_sorted_rows(
        store.readings(),
        "parameter",
        "id",
        "depth_meters",
        "value",
        "quality_flag",
        "extra",
    )
    oxygen, flagged_oxygen, surface_temp, deep_temp = stored_rows
    assert oxygen == ("oxygen", 1, 0.0, pytest.approx(8.2, abs=0.001), 1, None)
    assert surface_temp == ("temperature", 1, 0.0, 20.0, None, 0.0)
    assert (flagged_oxygen[4], deep_temp[5]) == (4, 10_000)
    # Reference value published with the pressure-to-depth formula.
    assert math.isclose(deep_temp[2], 9712.653, abs_tol=0.001)
