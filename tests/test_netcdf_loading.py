"""Test that NetCDF ingestion is lossless and independent of file arrival order."""

import numpy as np
from pyspark.sql.functions import count

from floatframe.operators.fleet import build_float_summaries
from floatframe.plans import exports, imports, streams
from floatframe.schemas import LEVEL_KEY
from floatframe.sources.netcdf_classic import Variable, encode
from floatframe.sources.netcdf_loading import NETCDF_LOG, load_netcdf
from floatframe.sources.store import Store
from tests.building import day, reading, report, collect_sorted_rows, write_tables
from tests.comparing import assert_same_rows


def make_netcdf_file(received_day, latitude, **grids):
    """Build a synthetic NetCDF file record for float A's dive on day 0, with one profile per grid row.

    The timestamp is offset by a few milliseconds per `received_day`, so it differs slightly between file versions.
    """
    num_profiles = len(grids["DEPTH"])
    variables = {
        name: Variable(("N_PROF", "N_LEVELS"), np.array(grid, float), {})
        for name, grid in grids.items()
    }
    variables["PLATFORM_NUMBER"] = Variable(
        ("N_PROF", "STRING"), np.full((num_profiles, 1), b"A"), {}
    )
    for name, value in {
        "JULD": 26663 - received_day * 1e-7,
        "LATITUDE": latitude,
        "LONGITUDE": 0.0,
    }.items():
        variables[name] = Variable(("N_PROF",), np.full(num_profiles, value), {})
    return {
        "path": "a.nc",
        "content": encode(variables, {}),
        "received_at": day(received_day),
    }


def test_round_trip_preserves_flags_and_pressure(spark, tmp_path):
    flags = enumerate([1, 2, 3, 4, None])
    rows = [
        reading(
            "A", day(0), 99.999, depth, quality_flag=flag, pressure_dbar=depth + 0.5
        )
        for depth, flag in flags
    ]
    source_dir = write_tables(
        tmp_path / "in",
        argo_floats=[report("A", day(0))],
        temperature_data=rows,
        oxygen_data=rows,
    )
    exports.export_netcdf(spark, source_dir, f"{tmp_path}/files")
    store = Store.create(spark, f"{tmp_path}/store")
    assert collect_sorted_rows(
        load_netcdf(store, f"{tmp_path}/files"), "positions", "readings"
    ) == [(1, 10)]
    columns = ("parameter", *LEVEL_KEY, "value", "quality_flag", "extra")
    assert collect_sorted_rows(store.readings(), *columns) == collect_sorted_rows(
        Store(spark, source_dir).readings(), *columns
    )


def test_keeps_all_profiles_of_latest_file_when_files_arrive_out_of_order(
    spark, tmp_path
):
    files = [
        make_netcdf_file(9, 2.0, DEPTH=[[50, 500], [1, 2]], TEMP=[[12, 4], [21, 18]]),
        {"path": "lost.nc", "received_at": day(10)},
        make_netcdf_file(5, 1.0, DEPTH=[[10]], TEMP=[[99]], DOXY=[[7]]),
    ]
    existing_readings = [reading("A", day(0), 55.0)]
    reports = [report("A", day(0)), report("B", day(0)), report("B", day(0))]
    tables = {
        "argo_floats": reports,
        "temperature_data": existing_readings,
        "salinity_data": existing_readings,
        "netcdf_files": files,
    }
    index_df = streams.ingest_and_index(
        spark, write_tables(tmp_path / "tables", **tables), f"{tmp_path}/store"
    )
    expected_vector = [
        17.0,
        None,
        4.0,
        None,
        55.0,
        None,
        None,
        None,
        7.0,
        None,
        None,
        None,
    ]
    assert collect_sorted_rows(
        index_df, "float_id", "reports", "latitude", "profile_vector", "loaded_readings"
    ) == [
        ("A", 1, 2.0, expected_vector, 5),
        ("B", 1, 0.0, [None] * 12, 0),
    ]
    log_df = Store(spark, f"{tmp_path}/store").table(NETCDF_LOG)
    assert collect_sorted_rows(log_df, "file_id", "error", "readings") == [
        (1, None, 4),
        (2, "missing", 0),
        (3, None, 1),
    ]


def test_streaming_matches_batch_load_and_log_matches_row_count(
    spark, sample_dir, tmp_path
):
    loaded_df = imports.import_netcdf(spark, sample_dir, str(tmp_path))
    counts_df = loaded_df.groupBy("float_id").agg(count("*").alias("loaded_readings"))
    store = Store(spark, str(tmp_path))
    assert store.table(NETCDF_LOG).toPandas().readings.sum() == loaded_df.count() > 0
    expected_df = (
        build_float_summaries(store.positions(), store.readings())
        .join(counts_df, "float_id", "left")
        .fillna(0)
    )
    assert_same_rows(streams.ingest_and_index(spark, sample_dir), expected_df.toArrow())
