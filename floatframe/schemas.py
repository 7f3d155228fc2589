"""Table schemas and definitions of the three measured parameters.

Timestamps are stored as TIMESTAMP_NTZ in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT, BOOLEAN = StringType(), BooleanType()
DATE, TIME = DateType(), TimestampNTZType()
DOUBLES = ArrayType(DOUBLE)

POSITIONS = "argo_floats"
PREDICTION_CACHE = "prediction_cache"
IMPORT_LOG = "import_log"

# A dive is keyed by float and time. A profile is one parameter of a dive, and a level is one depth of a dive.
DIVE_KEY = ["float_id", "measurement_date"]
PROFILE_KEY = ["parameter", *DIVE_KEY]
LEVEL_KEY = [*DIVE_KEY, "depth_meters"]


def record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_reading_schema(**fields: DataType) -> StructType:
    return record(
        id=BIGINT, float_id=TEXT, measurement_date=TIME, depth_meters=DOUBLE, **fields
    )


STORED_TABLES = {
    POSITIONS: record(
        id=BIGINT,
        float_id=TEXT,
        platform_number=TEXT,
        cycle_number=INT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        measurement_date=TIME,
        ocean_region=TEXT,
        status=TEXT,
        created_at=TIME,
        updated_at=TIME,
    ),
    "temperature_data": _build_reading_schema(
        temperature_celsius=DOUBLE, quality_flag=INT, pressure_dbar=DOUBLE
    ),
    "salinity_data": _build_reading_schema(
        salinity_psu=DOUBLE, quality_flag=INT, conductivity=DOUBLE
    ),
    "oxygen_data": _build_reading_schema(
        oxygen_mg_per_l=DOUBLE, oxygen_saturation=DOUBLE, quality_flag=INT
    ),
    PREDICTION_CACHE: record(
        id=BIGINT,
        prediction_type=TEXT,
        ocean_region=TEXT,
        time_range=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        prediction_data=TEXT,
        confidence_percentage=INT,
        model_accuracy=INT,
        created_at=TIME,
        expires_at=TIME,
    ),
}

INPUT_TABLES = {
    "import_files": record(
        file_id=BIGINT,
        file_name=TEXT,
        data_type=TEXT,
        tag_regions=BOOLEAN,
        header_line=TEXT,
        received_at=TIME,
    ),
    "import_lines": record(file_id=BIGINT, line_no=BIGINT, line_text=TEXT),
    "profile_records": record(
        record_id=BIGINT,
        float_id=TEXT,
        cycle_number=INT,
        measurement_date=TIME,
        latitude=DOUBLE,
        longitude=DOUBLE,
        depths=DOUBLES,
        temperatures=DOUBLES,
        salinities=DOUBLES,
        oxygens=DOUBLES,
        received_at=TIME,
    ),
    "prediction_requests": record(
        request_id=BIGINT,
        prediction_type=TEXT,
        time_range=TEXT,
        ocean_region=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        requested_at=TIME,
    ),
    "search_requests": record(
        search_id=BIGINT,
        question=TEXT,
        data_type=TEXT,
        float_id=TEXT,
        lat_min=DOUBLE,
        lat_max=DOUBLE,
        lon_min=DOUBLE,
        lon_max=DOUBLE,
        start_date=TIME,
        end_date=TIME,
        depth_min=DOUBLE,
        depth_max=DOUBLE,
        row_limit=INT,
        asked_at=TIME,
    ),
    "region_boxes": record(
        box_id=BIGINT,
        region_name=TEXT,
        lat_min=DOUBLE,
        lat_max=DOUBLE,
        lon_min=DOUBLE,
        lon_max=DOUBLE,
    ),
    "netcdf_files": record(
        file_id=BIGINT, path=TEXT, content=BinaryType(), received_at=TIME
    ),
    "chat_questions": record(question_id=BIGINT, question=TEXT, asked_at=TIME),
    "embeddings": record(vec_id=BIGINT, embedding=ArrayType(FloatType()), label=INT),
}

# One row per processed file, committed atomically with the file's data so the log reflects what is loaded.
LOAD_REPORT_SCHEMA = record(
    file_id=BIGINT,
    file_name=TEXT,
    data_type=TEXT,
    outcome=TEXT,
    lines_read=BIGINT,
    rows_imported=BIGINT,
    floats=BIGINT,
    first_date=TIME,
    last_date=TIME,
    received_at=TIME,
    loaded_at=TIME,
)

TABLES = STORED_TABLES | INPUT_TABLES | {IMPORT_LOG: LOAD_REPORT_SCHEMA}

SERIES = ArrayType(record(date=DATE, value=DOUBLE))
PREDICTION_RECORD = record(
    type=TEXT,
    region=TEXT,
    timeRange=TEXT,
    confidence=INT,
    accuracy=INT,
    historicalData=SERIES,
    forecastData=SERIES,
    coordinates=record(lat=DOUBLE, lon=DOUBLE),
    predictionType=TEXT,
)


@dataclass(frozen=True)
class Parameter:
    """A measured quantity and its column mapping in the reading tables and profile records."""

    name: str
    table: str
    value_column: str
    extra_column: str
    array_column: str
    unit: str


PARAMETERS = {
    parameter.name: parameter
    for parameter in (
        Parameter(
            "temperature",
            "temperature_data",
            "temperature_celsius",
            "pressure_dbar",
            "temperatures",
            "°C",
        ),
        Parameter(
            "salinity",
            "salinity_data",
            "salinity_psu",
            "conductivity",
            "salinities",
            "PSU",
        ),
        Parameter(
            "oxygen",
            "oxygen_data",
            "oxygen_mg_per_l",
            "oxygen_saturation",
            "oxygens",
            "mg/L",
        ),
    )
}

# Loadable data types and their target tables.
FLOATS = "floats"
TABLE_BY_DATA_TYPE = {FLOATS: POSITIONS} | {
    name: parameter.table for name, parameter in PARAMETERS.items()
}

# Clustering columns of the month-partitioned tables. Parquet statistics then enable data skipping without indexes.
CLUSTER_ORDER = {POSITIONS: ["ocean_region", "latitude", "longitude"]} | {
    parameter.table: LEVEL_KEY for parameter in PARAMETERS.values()
}


def get_parameter(name: str) -> Parameter:
    if name not in PARAMETERS:
        raise ValueError(
            f"unknown parameter {name!r}; choose from {', '.join(PARAMETERS)}"
        )
    return PARAMETERS[name]
