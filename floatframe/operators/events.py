"""Cluster anomalies that are adjacent in space and time into events."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    pmod,
)

from floatframe.operators.locate import locate_readings
from floatframe.operators.skew import LookupTable
from floatframe.workspace import materialize

CELL_DEGREES = 2
PARTITION_WEEKS = 32
_GRID_COLUMNS = 360 // CELL_DEGREES
_CORNER_ROWS = 180 // CELL_DEGREES + 2
_EPOCH_MONDAY = "1970-01-05"


def cluster_anomaly_events(
    anomalies: DataFrame, positions: DataFrame, slab_weeks: int = PARTITION_WEEKS
) -> DataFrame:
    """Return one row per event: a connected component of a parameter's anomalies across adjacent grid cells and weeks.

    Two cells are adjacent if and only if they share a corner, so each cell only adds edges between its own eight
    corners. This avoids a self-join of either cells or anomalies.
    """
    projected = materialize(
        anomalies.select(
            "parameter", "id", "float_id", "measurement_date", "date", "severity"
        )
    )
    located = locate_readings(projected, positions, ["latitude", "longitude"]).where(
        col("latitude").isNotNull()
    )
    cell_columns = {
        "row": floor(col("latitude") / CELL_DEGREES),
        "column": floor(col("longitude") / CELL_DEGREES),
        "week": floor(datediff("date", lit(_EPOCH_MONDAY)) / 7),
    }
    gridded = materialize(
        located.withColumns(cell_columns).withColumn("node", _corner_id(0, 0, 0))
    )
    corners = array(
        *[
            _corner_id(*offsets)
            for offsets in itertools.product((0, 1), repeat=3)
            if any(offsets)
        ]
    )
    cells = gridded.select("parameter", "node", *cell_columns).distinct()
    time_partition = (col("week") / slab_weeks).cast("long").alias("slab")
    edges = cells.select(
        "parameter", time_partition, col("node").alias("a"), explode(corners).alias("b")
    )

    labelled = LookupTable(
        _connected_components(edges, slab_weeks), ["node", "parameter"]
    ).join(gridded)
    events = labelled.groupBy("parameter", "label").agg(
        F.min("id").alias("event_id"),
        count("*").alias("findings"),
        count_if(col("severity") == "High").alias("high_findings"),
        count_distinct("float_id").alias("floats"),
        count_distinct("node").alias("cells"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return events.drop("label")


def _corner_id(row_offset: int, column_offset: int, week_offset: int) -> Column:
    """Return the node id of the cell corner at the given offsets. Grid columns wrap at the antimeridian."""
    row_index = (col("week") + week_offset) * _CORNER_ROWS + col("row") + row_offset
    return row_index * _GRID_COLUMNS + pmod(
        col("column") + column_offset, _GRID_COLUMNS
    )


def _connected_components(edges: DataFrame, fan_in: int) -> DataFrame:
    """Label the connected components of a graph partitioned by time (``slab``), where only adjacent partitions share nodes.

    Each partition is labelled in one task; its size is bounded by the grid, regardless of the number of anomalies.
    A node labelled by two partitions becomes an edge between those labels, and the much smaller label graph is solved
    recursively with partitions ``fan_in`` times as long. The number of passes is logarithmic in a component's time span.
    """
    nodes = materialize(
        edges.groupBy("parameter", "slab")
        .applyInPandas(
            _label_partition_components,
            "parameter string, slab bigint, node bigint, label bigint",
        )
        .groupBy("parameter", "node")
        .agg(
            F.min("slab").alias("slab"),
            F.min("label").alias("a"),
            F.max("label").alias("b"),
        )
    )
    parent_partition = (col("slab") / fan_in).cast("long").alias("slab")
    label_edges = nodes.where(col("a") != col("b")).select(
        "parameter", parent_partition, "a", "b"
    )
    if label_edges.isEmpty():
        return nodes.select("parameter", "node", col("a").alias("label"))
    merged_labels = _connected_components(
        label_edges.distinct(), fan_in
    ).withColumnRenamed("node", "a")
    relabelled = nodes.join(merged_labels, ["parameter", "a"], "left")
    return relabelled.select("parameter", "node", coalesce("label", "a").alias("label"))


def _label_partition_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the smallest node id in its component, using union-find with pointer jumping."""
    nodes, endpoints = np.unique(edges[["a", "b"]].to_numpy(), return_inverse=True)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoints], axis=1).any():
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    first_row = edges.iloc[0]
    return pd.DataFrame(
        {
            "parameter": first_row["parameter"],
            "slab": first_row["slab"],
            "node": nodes,
            "label": nodes[parent],
        }
    )
