"""Parse raw CSV text into typed rows and validate each file.

All files of all four data types are processed in a single query plan, with no per-file loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    nullif,
    size,
    transform,
    try_element_at,
    when,
)

from floatframe.functions.columns import (
    alias_columns,
    with_optimizer_barrier,
    map_lookup,
)
from floatframe.functions.csv_cells import parse_as, read_text, split_cells, unquote
from floatframe.functions.geo import is_valid_coordinate
from floatframe.functions.regions import (
    OCEAN_BOXES,
    UNKNOWN_REGION,
    RegionBox,
    region_of,
)
from floatframe.operators.skew import LookupTable
from floatframe.schemas import (
    DIVE_KEY,
    FLOATS,
    PARAMETERS,
    STORED_TABLES,
    TABLE_BY_DATA_TYPE,
)
from floatframe.workspace import materialize

IMPORTED = "imported"
# Defaults for columns that are missing from a file. They do not apply to empty cells.
DEFAULTS = {
    "ocean_region": UNKNOWN_REGION,
    "status": "active",
    "depth_meters": 0.0,
    "quality_flag": 1,
}
GENERATED_COLUMNS = ("id", "created_at", "updated_at")

# Key columns are needed to identify a line. A file that lacks any required column is rejected.
KEY_COLUMNS = {FLOATS: [*DIVE_KEY, "latitude", "longitude"]} | dict.fromkeys(
    PARAMETERS, DIVE_KEY
)
REQUIRED_COLUMNS = KEY_COLUMNS | {
    name: [*DIVE_KEY, parameter.value_column] for name, parameter in PARAMETERS.items()
}

_FIELD_TYPES = {
    field.name: field.dataType
    for table in TABLE_BY_DATA_TYPE.values()
    for field in STORED_TABLES[table]
    if field.name not in GENERATED_COLUMNS
}
# Per-file statistics and the aggregate function for each.
_VALID_LINE_AGGREGATES = {
    "rows_imported": F.sum,
    "first_date": F.min,
    "last_date": F.max,
    "first_line": F.min,
    "last_line": F.max,
}
_FILE_AGGREGATES = {
    "lines_read": F.sum,
    "malformed": bool_or,
    "has_gaps": bool_or,
} | _VALID_LINE_AGGREGATES


@dataclass(frozen=True)
class ImportBatch:
    """A batch of CSV files, held as two DataFrames with the ``import_files`` and ``import_lines`` schemas.

    ``loose_times`` allows date formats beyond the few agreed with data providers. ``lines`` may have an
    ``unclosed`` flag marking an unterminated quote, which causes the file to be rejected.
    """

    files: DataFrame
    lines: DataFrame
    loose_times: bool = False

    def only(self, condition: Column) -> ImportBatch:
        return replace(self, files=self.files.filter(condition))


def read_headers(files: DataFrame) -> DataFrame:
    """Parse each header into ``names`` and flag whether it has all key (``identifiable``) and required (``complete``) columns."""

    def has_all_columns(columns_by_type: dict[str, list[str]]) -> Column:
        expected_columns = map_lookup(
            col("data_type"),
            {name: lit(columns) for name, columns in columns_by_type.items()},
        )
        return size(array_except(expected_columns, "names")) == 0

    headers = files.withColumn(
        "names", transform(split_cells(col("header_line")), unquote)
    )
    return headers.withColumns(
        {
            "identifiable": has_all_columns(KEY_COLUMNS),
            "complete": has_all_columns(REQUIRED_COLUMNS),
        }
    )


def _header_position(column: str) -> Column:
    """Return the column's 1-based header index, or null if it is absent from the file or from the target table's schema."""
    data_types = [
        name
        for name, table in TABLE_BY_DATA_TYPE.items()
        if column in STORED_TABLES[table].names
    ]
    return when(
        col("data_type").isin(data_types),
        nullif(array_position("names", column), lit(0)),
    ).cast("int")


def parse_lines(batch: ImportBatch) -> DataFrame:
    """Parse each non-empty line into typed columns, with a ``malformed`` flag and a nullable ``drop_reason``."""
    column_indexes = {
        f"at_{column}": _header_position(column) for column in _FIELD_TYPES
    }
    headers = read_headers(batch.files).withColumns(
        {**column_indexes, "width": size("names")}
    )
    layouts = headers.select(
        "file_id", "data_type", "tag_regions", "identifiable", "width", *column_indexes
    )
    lines = batch.lines.filter(col("line_text") != "")
    # Distribute a large file's lines across partitions, both for the join and for parsing, which is the expensive step.
    joined = LookupTable(layouts, ["file_id"]).join(
        lines, row_id=["file_id", "line_no"], weight=10
    )
    tokenized = joined.withColumn("cells", split_cells(col("line_text")))
    raw_fields = tokenized.withColumns(
        {
            name: read_text(try_element_at("cells", col(f"at_{name}")))
            for name in _FIELD_TYPES
        }
    )
    typed_columns = {
        name: parse_as(col(name), data_type, batch.loose_times)
        for name, data_type in _FIELD_TYPES.items()
    }
    for name, default in DEFAULTS.items():
        typed_columns[name] = when(col(f"at_{name}").isNull(), default).otherwise(
            typed_columns[name]
        )
    has_unclosed_quote = col("unclosed") if "unclosed" in lines.columns else lit(False)
    parsed = raw_fields.withColumns(
        {
            **typed_columns,
            "malformed": has_unclosed_quote | (size("cells") > col("width")),
        }
    )
    return parsed.withColumn("drop_reason", _drop_reason()).drop(
        "cells", "width", "unclosed", *column_indexes
    )


def _drop_reason() -> Column:
    latitude = col("latitude")
    longitude = col("longitude")
    is_position = col("data_type") == FLOATS
    return (
        when(col("float_id").isNull(), "no_float_id")
        .when(is_position & (latitude.isNull() | longitude.isNull()), "no_coordinates")
        .when(
            is_position & ~is_valid_coordinate(latitude, longitude), "bad_coordinates"
        )
        .when(col("measurement_date").isNull(), "no_date")
    )


def get_dropped_lines(batch: ImportBatch) -> DataFrame:
    """Return the lines dropped during cleaning, with the reason, for files that have all their key columns."""
    reason = with_optimizer_barrier(
        when(col("identifiable"), col("drop_reason"))
    ).alias("reason")
    return (
        parse_lines(batch)
        .select("file_id", "line_no", "data_type", reason, "line_text")
        .dropna(subset="reason")
    )


def validate_files(
    files: DataFrame,
    parsed: DataFrame,
    known_floats: DataFrame,
    admit_new_floats: bool = True,
) -> DataFrame:
    """Return one row per file with its ``outcome``, ``lines_read`` and statistics on its imported rows.

    A reading's float must be in ``known_floats`` or, with ``admit_new_floats``, in an accepted position file.
    """
    file_float_stats = materialize(_aggregate_by_file_and_float(parsed))
    agg_exprs = {name: agg_func(name) for name, agg_func in _FILE_AGGREGATES.items()}
    file_stats = file_float_stats.groupBy("file_id").agg(
        count("float_id").alias("floats"), *alias_columns(agg_exprs)
    )
    checked_files = (
        read_headers(files)
        .join(file_stats, "file_id", "left")
        .withColumn("fault", _rejection_reason())
    )
    file_lookup = LookupTable(
        checked_files.select(
            *file_stats.columns, "file_name", "data_type", "received_at", "fault"
        ),
        ["file_id"],
    )

    float_refs = file_float_stats.dropna(subset="float_id")
    is_position = col("data_type") == FLOATS
    known_ids = known_floats.select("float_id")
    if admit_new_floats:
        position_refs = file_lookup.join(
            float_refs.filter(is_position).select("file_id", "float_id"),
            row_id=["float_id"],
        )
        known_ids = known_ids.union(
            position_refs.filter(col("fault").isNull()).select("float_id")
        )
    unmatched_refs = LookupTable(known_ids.distinct(), ["float_id"]).join(
        float_refs.filter(~is_position), "left_anti", ["file_id"]
    )
    unknown_float_files = unmatched_refs.select(
        "file_id", lit("unknown_float").alias("stranger")
    ).distinct()

    outcome = coalesce("fault", "stranger", lit(IMPORTED))
    import_stats = {
        name: when(outcome == IMPORTED, col(name))
        for name in ("floats", *_VALID_LINE_AGGREGATES)
    }
    validated = file_lookup.table.join(
        unknown_float_files, "file_id", "left"
    ).withColumns({"outcome": outcome, **import_stats})
    results = validated.select(
        "file_id",
        "file_name",
        "data_type",
        "received_at",
        "outcome",
        "lines_read",
        *import_stats,
    )
    return results.fillna(0, ["lines_read", "rows_imported", "floats"])


def _aggregate_by_file_and_float(parsed: DataFrame) -> DataFrame:
    """Aggregate line statistics per file and float, grouping dropped lines under a null ``float_id``.

    This is the only scan of the lines during validation.
    """
    is_valid = col("drop_reason").isNull()
    value = coalesce(*[parameter.value_column for parameter in PARAMETERS.values()])
    agg_inputs = {
        "lines_read": lit(1),
        "malformed": col("malformed"),
        "has_gaps": is_valid
        & (col("data_type") != FLOATS)
        & (value.isNull() | col("depth_meters").isNull()),
        "rows_imported": is_valid.cast("long"),
        **dict.fromkeys(
            ("first_date", "last_date"), when(is_valid, col("measurement_date"))
        ),
        **dict.fromkeys(("first_line", "last_line"), when(is_valid, col("line_no"))),
    }
    grouped = parsed.groupBy(
        "file_id", "data_type", when(is_valid, col("float_id")).alias("float_id")
    )
    return grouped.agg(
        *[
            agg_func(agg_inputs[name]).alias(name)
            for name, agg_func in _FILE_AGGREGATES.items()
        ]
    )


def _rejection_reason() -> Column:
    """Return a file's first rejection reason, or null. Checks that depend on other files are not included."""
    return (
        when(~col("data_type").isin(*TABLE_BY_DATA_TYPE), "unknown_type")
        .when(col("header_line").isNull(), "missing")
        .when(~col("complete"), "missing_column")
        .when(col("malformed"), "malformed")
        .when(col("has_gaps"), "null_required")
    )


def with_tagged_regions(
    df: DataFrame, boxes: Sequence[RegionBox] = OCEAN_BOXES
) -> DataFrame:
    """Overwrite ``ocean_region`` with the region derived from the coordinates where ``tag_regions`` is true."""
    derived_region = when(
        col("tag_regions"), region_of(col("latitude"), col("longitude"), boxes)
    )
    return df.withColumn("ocean_region", coalesce(derived_region, "ocean_region"))
