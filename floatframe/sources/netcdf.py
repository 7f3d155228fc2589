"""Read and write profile records as NetCDF files in the float archive layout (profiles x levels).

Spark lists, groups and sizes the files; each task encodes or decodes one bounded-size file at a time.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    greatest,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from floatframe.functions.columns import alias_columns
from floatframe.functions.times import MICROS_PER_DAY, truncate_to_month, to_utc_ntz
from floatframe.operators.profiles import (
    ANNOTATION_COLUMNS,
    ARRAY_COLUMNS,
    DIVE_LOCATION_COLUMNS,
    FILL_VALUE,
    FLAG_COLUMNS,
)
from floatframe.operators.skew import repartition_across_cores
from floatframe.schemas import (
    BIGINT,
    DIVE_KEY,
    DOUBLE,
    DOUBLES,
    INT,
    PARAMETERS,
    TEXT,
    TIME,
    record,
)
from floatframe.sources import editions
from floatframe.sources.blobs import resolve_arrow_file_system, write_atomically
from floatframe.sources.files import make_folder, qualify_path
from floatframe.sources.netcdf_classic import (
    Attributes,
    ChunkedVariable,
    Variable,
    decode,
    encode_chunks,
)
from floatframe.workspace import materialize

# Maximum cells (profiles x levels) per file: about 32 MB.
MAX_FILE_CELLS = 1_000_000
# Number of cells a task converts at once. A profile longer than this is not split.
CHUNK_CELLS = 2**15

# NetCDF variable name and units for each record column.
POSITION_VARIABLES = {
    "latitude": ("LATITUDE", "degree_north"),
    "longitude": ("LONGITUDE", "degree_east"),
}
LEVEL_VARIABLES = {
    "depths": ("DEPTH", "m"),
    "pressures": ("PRES", "decibar"),
    "temperatures": ("TEMP", "degree_Celsius"),
    "salinities": ("PSAL", "psu"),
    "oxygens": ("DOXY", "mg/L"),
}
TIME_UNITS = "days since 1950-01-01 00:00:00 UTC"
FLAG_VARIABLES = {
    "temperature_flags": "TEMP_QC",
    "salinity_flags": "PSAL_QC",
    "oxygen_flags": "DOXY_QC",
}
# Based on an oxygen molar mass of 31.9988 g/mol and a seawater density of 1.025 kg/L.
MG_PER_LITRE_PER_MICROMOLE_PER_KG = 31.9988e-3 * 1.025

# Decoded profile columns, with NaN, NaT or None for null. Per-level columns are two-dimensional.
Chunk = dict[str, np.ndarray]

_INT_FILL = np.int32(-2147483647)
_FLAG_BY_BYTE = np.array(
    [byte - ord("0") if byte in b"0123456789" else np.nan for byte in range(256)]
)
_DATE_BOUNDS = np.array(["0001-01-01", "9999-12-31"], "datetime64[us]")
_DECODED_SCHEMA = record(
    file_id=BIGINT,
    file_name=TEXT,
    received_at=TIME,
    error=TEXT,
    profile_no=INT,
    float_id=TEXT,
    measurement_date=TIME,
    cycle_number=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    **dict.fromkeys(LEVEL_VARIABLES, DOUBLES),
    **dict.fromkeys(FLAG_VARIABLES, ArrayType(INT)),
)


def write_netcdf(
    records: DataFrame, folder: str, max_file_cells: int = MAX_FILE_CELLS
) -> str:
    """Publish annotated profile records as bounded-size NetCDF files partitioned by month, and return their folder.

    Profiles are padded to the longest one in the file, so they are bucketed by the order of magnitude of their length.
    The format only supports single-digit flags, so any other flag is written as blank.
    """
    max_length = greatest(*[size(name) for name in ARRAY_COLUMNS], lit(1))
    group_columns = {
        "month": truncate_to_month(),
        "length_class": F.pow(16, ceil(log(16.0, max_length + 0.5))).cast("int"),
    }
    bucketed = materialize(
        records.select(
            *DIVE_KEY, *DIVE_LOCATION_COLUMNS, *ARRAY_COLUMNS, *ANNOTATION_COLUMNS
        ).withColumns(group_columns)
    )
    # One row per month and length class.
    file_counts = broadcast(
        bucketed.groupBy(*group_columns).agg(
            ceil(F.sum("length_class") / max_file_cells).alias("files")
        )
    )
    file_index = pmod(xxhash64(*DIVE_KEY), col("files"))
    file_name = format_string(
        "%.7s/profiles_%d_%05d.nc",
        col("month").cast("string"),
        "length_class",
        file_index,
    )
    with_file_names = (
        bucketed.join(file_counts, list(group_columns))
        .withColumn("name", file_name)
        .drop(*group_columns, "files")
    )
    return editions.publish(
        records.sparkSession, folder, lambda path: _write_files(with_file_names, path)
    ).path


def _write_files(records: DataFrame, folder: str) -> int:
    """Stream the records to one file per ``name`` and return the number of files written."""
    make_folder(records.sparkSession, folder)
    target_uri = qualify_path(records.sparkSession, folder)

    def write_file(profiles: pa.Table) -> pa.Table:
        file_system, root = resolve_arrow_file_system(target_uri)
        path = posixpath.join(root, profiles["name"][0].as_py())
        file_system.create_dir(posixpath.dirname(path))
        write_atomically(file_system, path, _encode_file(profiles))
        return pa.table({"path": [path]})

    return (
        repartition_across_cores(records, "name")
        .groupBy("name")
        .applyInArrow(write_file, "path string")
        .count()
    )


def read_netcdf(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.nc`` files under ``path`` with ``decode_files``, using modification time as ``received_at``."""
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.nc", recursiveFileLookup="true"
    )
    metadata_columns = {
        "file_id": xxhash64("path"),
        "received_at": to_utc_ntz(col("modificationTime")),
    }
    return decode_files(files.withColumns(metadata_columns))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode rows with the ``netcdf_files`` schema into annotated profile records, materialized to decode only once.

    An invalid file produces one row with its ``error``; a file without profiles produces one row with no profile and
    no error. Pressure is converted to depth if depth is missing, and oxygen in micromoles per kilogram to mg/L.
    """
    contents = files.select(
        "file_id", col("path").alias("file_name"), "received_at", "content"
    )
    return materialize(contents.mapInArrow(_decode_batches, _DECODED_SCHEMA))


def extract_readings(records: DataFrame) -> DataFrame:
    """Explode decoded records into long-format readings with flag and pressure, dropping null keys, depths and values."""

    def build_reading_struct(name: str) -> Column:
        level = col("at")
        pressure = (
            col("at.pressures") if name == "temperature" else lit(None).cast("double")
        )
        fields = {
            "value": level[PARAMETERS[name].array_column],
            "quality_flag": level[FLAG_COLUMNS[name]],
            "extra": pressure,
        }
        return struct(
            *alias_columns(
                {"parameter": lit(name), "depth_meters": level["depths"]} | fields
            )
        )

    id_columns = ["file_id", "received_at", "profile_no", *DIVE_KEY]
    arrays = {
        name: coalesce(name, F.array()) for name in (*LEVEL_VARIABLES, *FLAG_VARIABLES)
    }
    profiles = records.dropna(subset=DIVE_KEY).withColumns(arrays)
    levels = profiles.select(
        *id_columns, posexplode(arrays_zip(*arrays)).alias("level", "at")
    )
    readings = levels.select(
        *id_columns, "level", inline(F.array(*map(build_reading_struct, PARAMETERS)))
    )
    return readings.select("parameter", *readings.drop("parameter").columns).dropna(
        subset=["depth_meters", "value"]
    )


def build_file_report(records: DataFrame) -> DataFrame:
    """Summarize ``read_netcdf`` output per file: counts and date range, or the ``error``."""
    reading_count = sum(
        greatest(size(array_compact(name)), lit(0)) for name in ARRAY_COLUMNS[1:]
    )
    return records.groupBy("file_name", "error").agg(
        count("measurement_date").alias("profiles"),
        count_distinct("float_id").alias("floats"),
        F.sum(reading_count).alias("readings"),
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
    )


def _pressure_to_depth(pressure: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    """Convert decibars to metres (Fofonoff and Millard, UNESCO technical paper 44, 1983). Latitude defaults to 45."""
    sin_squared = np.sin(np.radians(np.where(np.isfinite(latitude), latitude, 45))) ** 2
    gravity = (
        9.780318 * (1 + (5.2788e-3 + 2.36e-5 * sin_squared) * sin_squared)
        + 1.092e-6 * pressure
    )
    return (
        (
            ((-1.82e-15 * pressure + 2.279e-10) * pressure - 2.2512e-5) * pressure
            + 9.72659
        )
        * pressure
        / gravity
    )


def _parse_time_origin(units: str) -> np.datetime64:
    origin_match = re.match(r"days since (\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?)", units)
    if not origin_match:
        raise ValueError(f"unknown time units {units!r}")
    return np.datetime64(origin_match[1], "us")


def _encode_file(profiles: pa.Table) -> Iterator[bytes]:
    profiles = profiles.sort_by([(name, "ascending") for name in DIVE_KEY])
    ids = np.array(
        [float_id.encode() for float_id in profiles["float_id"].to_pylist()], dtype="S"
    )
    days = (
        profiles["measurement_date"].to_numpy() - _parse_time_origin(TIME_UNITS)
    ) / np.timedelta64(1, "D")
    cycles = profiles["cycle_number"].fill_null(_INT_FILL).to_numpy().astype(np.int32)
    variables = {
        "PLATFORM_NUMBER": Variable(
            ("N_PROF", "STRING"), ids.view("S1").reshape(len(ids), -1), {}
        ),
        "CYCLE_NUMBER": Variable(("N_PROF",), cycles, {"_FillValue": _INT_FILL}),
        "JULD": Variable(
            ("N_PROF",),
            days,
            {"units": TIME_UNITS, "resolution": np.float64(1 / MICROS_PER_DAY)},
        ),
    }
    num_levels = max(
        pc.max(pc.list_value_length(profiles[column])).as_py() or 1
        for column in LEVEL_VARIABLES
    )
    shape = {"N_PROF": len(profiles), "N_LEVELS": num_levels}
    profiles_per_chunk = max(CHUNK_CELLS // num_levels, 1)

    def iter_padded_chunks(column: str) -> Iterator[np.ndarray]:
        for start in range(0, len(profiles), profiles_per_chunk):
            lists = profiles[column].slice(start, profiles_per_chunk)
            lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
            padded = np.full((len(lists), num_levels), np.nan)
            padded[np.arange(num_levels) < lengths[:, None]] = pc.list_flatten(
                lists
            ).to_numpy()
            yield padded

    def fill_missing(values: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(values), FILL_VALUE, values)

    def encode_flags(flags: np.ndarray) -> np.ndarray:
        return (
            np.where((flags >= 0) & (flags <= 9), flags + ord("0"), ord(" "))
            .astype(np.uint8)
            .view("S1")
        )

    for column, (name, units) in (POSITION_VARIABLES | LEVEL_VARIABLES).items():
        attributes = {"units": units, "_FillValue": np.float64(FILL_VALUE)}
        if column in POSITION_VARIABLES:
            variables[name] = Variable(
                ("N_PROF",),
                fill_missing(profiles[column].to_numpy().astype(float)),
                attributes,
            )
        else:
            variables[name] = ChunkedVariable(
                shape,
                np.dtype(float),
                map(fill_missing, iter_padded_chunks(column)),
                attributes,
            )
    for column, name in FLAG_VARIABLES.items():
        variables[name] = ChunkedVariable(
            shape,
            np.dtype("S1"),
            map(encode_flags, iter_padded_chunks(column)),
            {"_FillValue": " "},
        )
    return encode_chunks(
        variables, {"title": "Ocean float profiles", "featureType": "profile"}
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield decoded batches of about CHUNK_CELLS cells, combining small files and splitting large ones."""
    for batch in batches:
        file_metadata = batch.drop_columns("content")
        buffer = []
        buffered_cells = 0
        for row_index, content in enumerate(batch["content"]):
            for chunk in _decode_chunks(content.as_py()):
                buffer.append((row_index, chunk))
                buffered_cells += max(values.size for values in chunk.values())
                if buffered_cells >= CHUNK_CELLS:
                    yield _build_record_batch(file_metadata, *zip(*buffer))
                    buffer, buffered_cells = [], 0
        if buffer:
            yield _build_record_batch(file_metadata, *zip(*buffer))


def _decode_chunks(content: bytes | None) -> Iterator[Chunk]:
    """Yield a file's profiles in bounded-size chunks, or a single ``error`` row (null if the file has no profiles)."""
    try:
        if content is None:
            raise ValueError("missing")
        variables = decode(content)
        first_slice, *remaining_slices = _compute_chunk_slices(variables)
        first_chunk = _decode_profiles(variables, first_slice) or {
            "error": np.array([None])
        }
        # Decoding is all-or-nothing per file, so validate every chunk before yielding any.
        for chunk_slice in remaining_slices:
            _decode_profiles(variables, chunk_slice)
    except KeyError as missing_key:
        first_chunk, remaining_slices = {
            "error": np.array([f"no variable {missing_key}"], object)
        }, []
    except ValueError as error:
        first_chunk, remaining_slices = {"error": np.array([str(error)], object)}, []
    yield first_chunk
    for chunk_slice in remaining_slices:
        yield _decode_profiles(variables, chunk_slice)


def _compute_chunk_slices(variables: dict[str, Variable]) -> list[slice]:
    """Return one profile slice per chunk. The last is open-ended so that variables with extra rows are detected."""
    max_cells = (
        max(variable.values.size for variable in variables.values()) if variables else 0
    )
    num_profiles = variables["JULD"].values.size if "JULD" in variables else 0
    profiles_per_chunk = max(CHUNK_CELLS * num_profiles // max(max_cells, 1), 1)
    starts = range(0, max(num_profiles, 1), profiles_per_chunk)
    return list(map(slice, starts, [*starts[1:], None]))


def _build_record_batch(
    file_metadata: pa.RecordBatch,
    row_indices: tuple[int, ...],
    chunks: tuple[Chunk, ...],
) -> pa.RecordBatch:
    """Concatenate the chunks, each with its ``file_metadata`` row. Columns missing from a chunk are null."""
    schema = to_arrow_schema(_DECODED_SCHEMA)
    row_counts = [len(next(iter(chunk.values()))) for chunk in chunks]
    file_metadata = file_metadata.take(np.repeat(row_indices, row_counts))

    def build_column(name: str, data_type: pa.DataType) -> pa.Array:
        if name in file_metadata.schema.names:
            return file_metadata[name].cast(data_type)
        arrays = [chunk[name] for chunk in chunks if name in chunk]
        if not arrays:
            return pa.nulls(len(file_metadata), data_type)
        values = pa.array(
            np.concatenate([array.ravel() for array in arrays]), from_pandas=True
        )
        if pa.types.is_list(data_type):
            profile_counts, level_counts = np.array([array.shape for array in arrays]).T
            offsets = np.append(0, np.repeat(level_counts, profile_counts).cumsum())
            values = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        is_present = np.repeat([name in chunk for chunk in chunks], row_counts)
        return values.cast(data_type).take(
            pa.array(is_present.cumsum() - 1, mask=~is_present)
        )

    return pa.record_batch(
        [build_column(field.name, field.type) for field in schema], schema
    )


def _decode_profiles(variables: dict[str, Variable], chunk_slice: slice) -> Chunk:
    """Decode a slice of a file's profiles into columns. Return an empty dict if there are no profiles."""

    def read_raw(name: str) -> np.ndarray:
        values = variables[name].values
        return values[chunk_slice] if values.ndim else values

    def read_numeric(name: str) -> np.ndarray:
        values = read_raw(name)
        attributes = variables[name].attributes
        unpacked = values.astype(float) * attributes.get(
            "scale_factor", 1
        ) + attributes.get("add_offset", 0)
        return np.where(
            values == attributes.get("_FillValue", FILL_VALUE), np.nan, unpacked
        )

    platform = read_raw("PLATFORM_NUMBER")
    days = read_numeric("JULD")
    scalar_columns = {
        column: read_numeric(name) for column, (name, _) in POSITION_VARIABLES.items()
    }
    level_columns = {
        column: read_numeric(name)
        for column, (name, _) in LEVEL_VARIABLES.items()
        if name in variables
    }
    if "depths" not in level_columns:
        level_columns["depths"] = _pressure_to_depth(
            read_numeric("PRES"), scalar_columns["latitude"].reshape(-1, 1)
        )
    if "oxygens" in level_columns and "mol" in variables["DOXY"].attributes.get(
        "units", ""
    ):
        level_columns["oxygens"] *= MG_PER_LITRE_PER_MICROMOLE_PER_KG
    if "CYCLE_NUMBER" in variables:
        scalar_columns["cycle_number"] = read_numeric("CYCLE_NUMBER")
    for column, name in FLAG_VARIABLES.items():
        if name in variables:
            level_columns[column] = _FLAG_BY_BYTE[read_raw(name).view(np.uint8)]
    shapes = {array.shape[:-1] for array in (platform, *level_columns.values())} | set(
        map(np.shape, scalar_columns.values())
    )
    if days.ndim != 1 or shapes != {days.shape}:
        raise ValueError("the variables are not laid out as profiles by levels")
    if not len(days):
        return {}
    timestamps = _decode_timestamps(days, variables["JULD"].attributes)
    if "cycle_number" in scalar_columns:
        # Fail on non-integer values here, while the error can still be attributed to a file.
        pa.array(scalar_columns["cycle_number"], pa.int32(), from_pandas=True)
    return {
        "profile_no": np.arange(chunk_slice.start, chunk_slice.start + len(days)),
        "float_id": _decode_strings(platform, variables["PLATFORM_NUMBER"].attributes),
        "measurement_date": timestamps,
        **scalar_columns,
        **level_columns,
    }


def _decode_strings(characters: np.ndarray, attributes: Attributes) -> np.ndarray:
    """Decode each character row to a string, stripping padding. Rows with only the declared fill value become None."""
    fill_value = attributes.get("_FillValue", "").encode()
    strings = [
        row.tobytes().rstrip(b"\0" + fill_value).decode(errors="replace")
        for row in characters
    ]
    return np.array(
        [None if fill_value and not text else text for text in strings], object
    )


def _decode_timestamps(days: np.ndarray, attributes: Attributes) -> np.ndarray:
    """Convert day offsets to timestamps, with NaT outside years 1 to 9999.

    Round to the second, or to the microsecond if the file declares that resolution. Data providers round day offsets
    differently, and all versions of a dive must still get the same timestamp.
    """
    origin = _parse_time_origin(attributes.get("units", TIME_UNITS))
    resolution_micros = (
        1
        if np.array_equal(attributes.get("resolution"), [1 / MICROS_PER_DAY])
        else 1_000_000
    )
    min_days, max_days = (_DATE_BOUNDS - origin) / np.timedelta64(1, "D")
    in_range = (days >= min_days) & (days <= max_days)
    # Scale whole and fractional days separately to preserve microsecond precision.
    whole, fraction = (
        np.rint(part * MICROS_PER_DAY / resolution_micros) * resolution_micros
        for part in np.divmod(np.where(in_range, days, 0), 1)
    )
    timestamps = (
        origin + whole.astype("timedelta64[us]") + fraction.astype("timedelta64[us]")
    )
    return np.where(in_range, timestamps, np.datetime64("NaT", "us"))
