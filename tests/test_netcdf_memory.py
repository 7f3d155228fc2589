"""Test that tasks encode and decode NetCDF in small chunks regardless of file size or count, using synthetic files."""

import tracemalloc

import numpy as np
import pyarrow as pa

from floatframe.sources import netcdf
from floatframe.sources.netcdf_classic import Variable, decode, encode
from tests.building import day


def profiles(num_profiles, num_levels=100):
    offsets = np.arange(num_profiles + 1, dtype=np.int32) * num_levels
    values = pa.ListArray.from_arrays(
        offsets, np.arange(num_profiles * num_levels, dtype=float) + 0.5
    )
    flags = pa.ListArray.from_arrays(
        offsets, np.ones(num_profiles * num_levels, np.int32)
    )
    dive_columns = {
        "float_id": ["A"] * num_profiles,
        "measurement_date": list(map(day, range(num_profiles))),
        "cycle_number": range(num_profiles),
    }
    position_columns = dict.fromkeys(netcdf.POSITION_VARIABLES, np.zeros(num_profiles))
    level_columns = dict.fromkeys(netcdf.LEVEL_VARIABLES, values) | dict.fromkeys(
        netcdf.FLAG_VARIABLES, flags
    )
    return pa.table(dive_columns | position_columns | level_columns)


def decoded(*contents):
    metadata = {"file_name": "a.nc", "received_at": day(0)}
    files = [
        {"file_id": file_id, **metadata, "content": content}
        for file_id, content in enumerate(contents)
    ]
    return list(netcdf._decode_batches([pa.RecordBatch.from_pylist(files)]))


def test_encoding_peak_memory_is_a_fraction_of_file_size():
    records = profiles(5000)
    tracemalloc.start()
    try:
        file_bytes = sum(map(len, netcdf._encode_file(records)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert file_bytes > 20_000_000 and peak_bytes < file_bytes / 5


def test_large_files_are_fully_decoded_in_small_batches():
    records = profiles(3000)
    content = b"".join(netcdf._encode_file(records))
    batches = decoded(content, content)
    assert max(batch.nbytes for batch in batches) < len(content) / 3
    decoded_table = pa.Table.from_batches(batches)
    assert decoded_table["profile_no"].to_pylist() == 2 * list(range(3000))
    assert (
        decoded_table["temperatures"].to_pylist()
        == 2 * records["temperatures"].to_pylist()
    )


def test_invalid_value_at_end_of_large_file_rejects_entire_file():
    variables = decode(b"".join(netcdf._encode_file(profiles(1000))))
    variables["CYCLE_NUMBER"] = Variable(("N_PROF",), np.append(np.ones(999), 0.5), {})
    (row,) = pa.Table.from_batches(decoded(encode(variables, {}))).to_pylist()
    assert row["error"] and row["profile_no"] is None
