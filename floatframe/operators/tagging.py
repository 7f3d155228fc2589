"""Region tagging of positions from a user-supplied table of ordered bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    struct,
)

from floatframe.functions.geo import in_bounding_box, tile_id, covering_tile_ids
from floatframe.functions.regions import UNKNOWN_REGION
from floatframe.operators.skew import LookupTable

BOX_EDGES = ("lat_min", "lat_max", "lon_min", "lon_max")


def tag_with_boxes(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add the lowest ``box_id`` among the boxes containing each position, and that box's name as ``new_region``.

    A spatial index maps each tile to the sorted boxes that intersect it. A position is tested only against its
    tile's boxes, so the join never duplicates positions and shuffles them only if the index cannot be broadcast.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    boxes_by_tile = (
        boxes.withColumn("tile", explode(covering_tile_ids(*map(col, BOX_EDGES))))
        .groupBy("tile")
        .agg(
            sort_array(collect_list(struct("box_id", "region_name", *BOX_EDGES))).alias(
                "boxes"
            )
        )
    )
    tile_index = LookupTable(boxes_by_tile, ["tile"])
    matches = F.filter(
        "boxes",
        lambda box: in_bounding_box(
            latitude, longitude, *[box[edge] for edge in BOX_EDGES]
        ),
    )
    joined = tile_index.join(
        positions.withColumn("tile", tile_id(latitude, longitude)), "left"
    )
    return joined.withColumn("box", get(matches, 0)).select(
        *positions.columns,
        coalesce("box.region_name", lit(UNKNOWN_REGION)).alias("new_region"),
        "box.box_id",
    )
