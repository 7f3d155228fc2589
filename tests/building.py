"""Helpers for building small test tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from floatframe.schemas import PARAMETERS, TABLES

Row = dict[str, Any]
START = dt.datetime(2023, 1, 1)


def day(number: float) -> dt.datetime:
    return START + dt.timedelta(days=number)


def report(
    float_id: str,
    timestamp: dt.datetime,
    latitude: float = 0.0,
    longitude: float = 0.0,
    **extras: Any,
) -> Row:
    return {
        "float_id": float_id,
        "measurement_date": timestamp,
        "latitude": latitude,
        "longitude": longitude,
        **extras,
    }


def reading(
    float_id: str,
    timestamp: dt.datetime,
    value: float,
    depth: float = 0.0,
    **extras: Any,
) -> Row:
    """Build a row that is compatible with all three reading table schemas."""
    values = {parameter.value_column: value for parameter in PARAMETERS.values()}
    return {
        "float_id": float_id,
        "measurement_date": timestamp,
        "depth_meters": depth,
        "quality_flag": 1,
        **values,
        **extras,
    }


def make_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table. Missing columns default to null, except the first, which auto-increments from 1."""
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist(
        [{schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)], schema
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Row]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write every table to ``folder`` as Parquet; tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
