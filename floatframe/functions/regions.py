"""Ocean regions defined as ordered bounding boxes. The first match takes precedence."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from floatframe.functions.geo import in_bounding_box

UNKNOWN_REGION = "Unknown"


class RegionBox(NamedTuple):
    """Inclusive bounds in degrees; ``lon_min > lon_max`` crosses the antimeridian."""

    region_name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Built-in regions. The boxes are coarse and overlaps resolve by order, not geography: (0, 80) is tagged Pacific.
OCEAN_BOXES = (
    RegionBox("Atlantic Ocean", -30, 60, -180, -30),
    RegionBox("Pacific Ocean", -30, 60, 30, 180),
    RegionBox("Indian Ocean", -30, 30, 20, 120),
    RegionBox("Arctic Ocean", 60, 90, -180, 180),
    RegionBox("Southern Ocean", -90, -30, -180, 180),
)


def region_of(
    latitude: Column, longitude: Column, boxes: Sequence[RegionBox] = OCEAN_BOXES
) -> Column:
    """Return the name of the first box containing the point. Intended for a short list of boxes."""
    matches = [
        when(in_bounding_box(latitude, longitude, *map(lit, bounds)), name)
        for name, *bounds in boxes
    ]
    return coalesce(*matches, lit(UNKNOWN_REGION))
