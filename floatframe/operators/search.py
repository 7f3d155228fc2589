"""Search readings by area, time range, depth and float."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnan,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floatframe.functions.columns import alias_columns, map_lookup
from floatframe.functions.geo import in_bounding_box, tile_id, covering_tile_ids
from floatframe.functions.times import DateTimeLike, epoch_micros, timestamp_literal
from floatframe.operators.locate import (
    TIME_FLOAT_KEYS,
    count_by_dive,
    locate_readings,
    locate_dives,
)
from floatframe.operators.search_shards import MATCHES_SCHEMA, search_shards
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import LookupTable, repartition_across_cores
from floatframe.operators.unions import union_all
from floatframe.schemas import PARAMETERS
from floatframe.workspace import materialize

# Filterable columns, mapped to the names of their inclusive bounds.
BOUNDS = {
    "latitude": ("lat_min", "lat_max"),
    "longitude": ("lon_min", "lon_max"),
    "measurement_date": ("start_date", "end_date"),
    "depth_meters": ("depth_min", "depth_max"),
}
# Average number of readings per shard. The largest shard has fewer than three times as many.
SHARD_READINGS = 250_000
ROUTING_DEGREES = 20

_FILTER = [
    "parameter",
    "asked_float",
    *(bound for pair in BOUNDS.values() for bound in pair),
]
_GLOBE = {"lat_min": -90.0, "lat_max": 90.0, "lon_min": -180.0, "lon_max": 180.0}
_NUMERIC_BOUNDS = [*_GLOBE, *BOUNDS["depth_meters"]]
_ROUTED = ["latitude", "longitude", "measurement_date"]
_PLACE = ["float_id", *_ROUTED, "count", "first_shard", "shards"]


def find_readings_in_box(
    readings: DataFrame,
    positions: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    latitudes: tuple[float, float] = (-90, 90),
    longitudes: tuple[float, float] = (-180, 180),
    depths: tuple[float, float] | None = None,
) -> DataFrame:
    """Return located readings in ``[start, end)`` within inclusive latitude, longitude and depth ranges.

    The area filter runs after the position join, because the matching report may be older or lie outside the area.
    """
    time = col("measurement_date")
    filtered = readings.where(
        (time >= timestamp_literal(start)) & (time < timestamp_literal(end))
    )
    if depths:
        filtered = filtered.where(col("depth_meters").between(*depths))
    located = locate_readings(
        filtered,
        positions.where(time < timestamp_literal(end)),
        since=timestamp_literal(start),
    )
    return located.where(
        in_bounding_box(
            col("latitude"), col("longitude"), *map(lit, (*latitudes, *longitudes))
        )
    )


def compute_search_stats(
    searches: DataFrame, readings: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute the reading count, float count, min, max and mean for each search on a known parameter."""
    valid_searches, filters = deduplicate_filters(searches)
    totals = aggregate_matches(compute_matches_by_float(filters, readings, positions))
    stats = LookupTable(totals, ["filter_id"]).join(
        valid_searches.select("search_id", "filter_id"), "left", ["search_id"]
    )
    return stats.drop("filter_id").fillna(0, ["readings", "floats"])


def deduplicate_filters(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the searches on a known parameter, each with a ``filter_id``, and their distinct filters."""
    valid_searches = searches.where(col("data_type").isin(*PARAMETERS)).withColumns(
        {"parameter": col("data_type"), "asked_float": nullif("float_id", lit(""))}
    )
    filters = LookupTable(
        valid_searches.groupBy(*_FILTER).agg(F.min("search_id").alias("filter_id")),
        _FILTER,
    )
    return filters.join(valid_searches, row_id=["search_id"]), filters.table


def aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_matches_by_float`` to one row per filter."""
    return matches.groupBy("filter_id").agg(
        F.sum("count").alias("readings"),
        F.sum("floats").alias("floats"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        (F.sum("total") / F.sum("count")).alias("mean_value"),
    )


def compute_matches_by_float(
    filters: DataFrame, readings: DataFrame, positions: DataFrame, leading: int = 0
) -> DataFrame:
    """Compute the ``count``, ``total``, ``low``, ``high`` and number of ``floats`` for each filter's matching values.

    At least the top ``leading`` floats by match count (ties broken by smallest ID) get their own rows. The rest may be
    aggregated into a row with a null ``float_id``.

    Nearby floats are packed into shards of bounded size, and each filter is routed to the shards it can match. Sharding
    by float makes distinct float counts additive, so a shard returns only a few rows however many floats match. A float
    is split only if it exceeds the shard size, in which case it always gets its own row.
    """
    dives = materialize(
        locate_dives(count_by_dive(readings), positions, ["latitude", "longitude"])
    )
    floats = LookupTable(
        _assign_floats_to_shards(dives), ["float_id"], counted_in="dives"
    )
    locations = LookupTable(
        floats.join(dives, row_id=["measurement_date"]).select(*_PLACE),
        TIME_FLOAT_KEYS,
        counted_in="count",
    )
    fields = {
        "float_id": col("float_id"),
        "is_split": col("shards") > 1,
        "time": epoch_micros(),
        "lat": col("latitude"),
        "lon": col("longitude"),
        "depth": col("depth_meters"),
        "value": col("value"),
    }
    period = alias_columns(
        {"start": epoch_micros("start_date"), "end": epoch_micros("end_date")}
    )
    shard = col("first_shard") + pmod(xxhash64("id"), col("shards"))
    reading_rows = locations.join(readings).select(
        _parameter_shard_id(shard), struct(*alias_columns(fields)).alias("reading")
    )
    filter_rows = _route_filters_to_shards(filters, floats, locations.table).select(
        _parameter_shard_id(col("shard")),
        struct("filter_id", "asked_float", *period, *_NUMERIC_BOUNDS).alias("filter"),
    )
    rows = repartition_across_cores(
        union_all([reading_rows, filter_rows]), "shard"
    ).sortWithinPartitions("shard", isnotnull("filter"))
    matches = rows.mapInArrow(
        partial(search_shards, leading=leading), from_arrow_schema(MATCHES_SCHEMA)
    )
    return matches.groupBy("filter_id", "float_id").agg(
        when(isnull("float_id"), F.sum("floats")).otherwise(1).alias("floats"),
        *alias_columns(
            {
                "count": F.sum("count"),
                "total": F.sum("total"),
                "low": F.min("low"),
                "high": F.max("high"),
            }
        ),
    )


def _parameter_shard_id(shard: Column) -> Column:
    """Combine the shard and parameter into one ID so that each parameter is searched separately."""
    parameter_indices = {name: index for index, name in enumerate(PARAMETERS)}
    return (
        shard * len(parameter_indices) + map_lookup(col("parameter"), parameter_indices)
    ).alias("shard")


def _assign_floats_to_shards(dives: DataFrame) -> DataFrame:
    """Assign each float a ``first_shard`` and number of ``shards``, ordering floats by their latest dive's tile."""
    floats = dives.groupBy("float_id").agg(
        count("*").alias("dives"),
        F.sum("count").alias("readings"),
        max_by(tile_id(col("latitude"), col("longitude")), "measurement_date").alias(
            "home"
        ),
    )
    offsets = (
        Sequences.of(floats, [], ["home", "float_id"])
        .with_sum_before(before=col("readings"))
        .rows()
    )
    first_shard = floor(col("before") / SHARD_READINGS)
    n_shards = ceil(col("readings") / SHARD_READINGS)
    return offsets.select(
        "float_id", "dives", first_shard.alias("first_shard"), n_shards.alias("shards")
    )


def _route_filters_to_shards(
    filters: DataFrame, floats: LookupTable, locations: DataFrame
) -> DataFrame:
    """Return one row per filter and candidate ``shard``, routing by float ID if set, otherwise by area and time."""
    valid_filters = filters.where(~reduce(operator.or_, map(isnan, _NUMERIC_BOUNDS)))
    id_filters = valid_filters.dropna(subset="asked_float").withColumn(
        "float_id", col("asked_float")
    )

    tile = tile_id(col("latitude"), col("longitude"), ROUTING_DEGREES).alias("tile")
    bbox = [
        bound
        for name in _ROUTED
        for bound in alias_columns(
            {f"min_{name}": F.min(name), f"max_{name}": F.max(name)}
        )
    ]
    shard_index = LookupTable(
        locations.groupBy(tile, "first_shard", "shards").agg(*bbox), ["tile"]
    )
    tiles = covering_tile_ids(
        *[coalesce(bound, lit(default)) for bound, default in _GLOBE.items()],
        ROUTING_DEGREES,
    )
    # Dives without coordinates are indexed under the null tile.
    tiles = when(
        coalesce(*_GLOBE).isNull(), array_append(tiles, lit(None).cast("int"))
    ).otherwise(tiles)
    probes = valid_filters.where(isnull("asked_float")).withColumn(
        "tile", explode(tiles)
    )

    by_area = shard_index.join(probes, row_id=["filter_id"], weight=20).where(
        _overlaps_bounding_box()
    )
    shard = explode(
        sequence("first_shard", col("first_shard") + col("shards") - 1)
    ).alias("shard")
    return (
        union_all([floats.join(id_filters, row_id=["filter_id"]), by_area])
        .select(*filters.columns, shard)
        .distinct()
    )


def _overlaps_bounding_box() -> Column:
    """Check whether a filter overlaps the bounding box of a group of dives."""
    conditions = []
    for name in _ROUTED:
        lower, upper = map(col, BOUNDS[name])
        satisfies_lower = lower.isNull() | (col(f"max_{name}") >= lower)
        satisfies_upper = upper.isNull() | (col(f"min_{name}") <= upper)
        condition = satisfies_lower & satisfies_upper
        if name == "longitude":
            condition = when(
                lower > upper, satisfies_lower | satisfies_upper
            ).otherwise(condition)
        conditions.append(condition)
    return reduce(operator.and_, conditions)
