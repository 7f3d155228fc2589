"""Radius and nearest-neighbour searches that scale with the size of both tables.

Points are converted to unit vectors and joined on their 3D grid cell (cube), so the date line and the poles need
no special cases. Only dense cubes are subdivided, which keeps the work per query small regardless of point
density.

Queries have ``point_lat`` and ``point_lon``; the points searched have ``latitude`` and ``longitude``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    sqrt,
    when,
)

from floatframe.functions.geo import chord_length, distance_km, unit_vector
from floatframe.functions.numbers import round_half_up
from floatframe.operators.skew import LookupTable, top_k_per_key
from floatframe.operators.unions import union_all
from floatframe.workspace import materialize

POINT = ["point_lat", "point_lon"]
AXES = ("x", "y", "z")
# Each axis is divided into 2**bits intervals; the finest cubes are 12 m wide.
FINEST_BITS = 20
# Distances are ranked to the millimetre. SLACK is a chord tolerance (6 mm) that prevents pruning tied points.
RANKING_DECIMALS = 6
SLACK = 1e-9
# Cubes with more than LEAF_POINTS points are subdivided, unless they total at most CHEAP_PAIRS query-point pairs.
LEAF_POINTS = 128
CHEAP_PAIRS = 2_000_000
_ANYWHERE = 0


def _axis_index(coordinate: Column, bits: int) -> Column:
    return greatest(
        least(floor((coordinate + 1) * 2 ** (bits - 1)), lit(2**bits - 1)), lit(0)
    )


def _encode_cube_id(steps: Sequence[Column], bits: int) -> Column:
    """Pack the axis indices into a cube ID. A leading 1 bit keeps IDs unique across grid resolutions."""
    return sum(
        (shiftleft(index, bits * dim) for dim, index in enumerate(steps)), lit(8**bits)
    )


def cube_id(bits: int) -> Column:
    """Compute the cube ID from a row's unit vector columns."""
    return _encode_cube_id([_axis_index(col(axis), bits) for axis in AXES], bits)


def grid_bits_for_radius(radius_km: float) -> int:
    """Return the grid resolution, in bits, whose cube size is closest to the search diameter."""
    return min(max(round(-math.log2(chord_length(radius_km))), 1), FINEST_BITS)


def with_unit_vector(points: DataFrame) -> DataFrame:
    return points.withColumns(unit_vector(col("latitude"), col("longitude")))


def explode_nearby_cubes(queries: DataFrame, max_chord: float, bits: int) -> DataFrame:
    """Explode each query to one row per ``cube`` within ``max_chord``, adding its vector as ``qx``, ``qy``, ``qz``."""
    vector = unit_vector(col("point_lat"), col("point_lon"))
    df = queries.withColumns({f"q{axis}": vector[axis] for axis in AXES})
    for axis in AXES:
        centre = col(f"q{axis}")
        indices = sequence(
            _axis_index(centre - (max_chord + SLACK), bits),
            _axis_index(centre + (max_chord + SLACK), bits),
        )
        df = df.withColumn(f"_{axis}", explode(indices))
    indices = [f"_{axis}" for axis in AXES]
    return df.withColumn(
        "cube", _encode_cube_id([col(index) for index in indices], bits)
    ).drop(*indices)


def _euclidean_norm(component_fn: Callable[[Column, str], Column]) -> Column:
    components = [component_fn(col(f"q{axis}"), axis) for axis in AXES]
    return sqrt(sum(component * component for component in components))


def chord_to_query() -> Column:
    return _euclidean_norm(lambda q, axis: q - col(axis))


def bounding_box() -> list[Column]:
    """Return the per-axis min and max aggregates of the unit vectors, as required by ``chord_to_box``."""
    return [F.min(axis).alias(f"min_{axis}") for axis in AXES] + [
        F.max(axis).alias(f"max_{axis}") for axis in AXES
    ]


def chord_to_box() -> Column:
    return _euclidean_norm(
        lambda q, axis: greatest(
            col(f"min_{axis}") - q, q - col(f"max_{axis}"), lit(0.0)
        )
    )


def _max_chord_to_box() -> Column:
    return _euclidean_norm(
        lambda q, axis: greatest(q - col(f"min_{axis}"), col(f"max_{axis}") - q)
    )


def _split_by_point(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split queries into those with and without coordinates, assigning the wildcard cube to the latter."""
    is_unlocated = col("point_lat").isNull()
    return queries.filter(~is_unlocated), queries.filter(is_unlocated).withColumn(
        "cube", lit(_ANYWHERE)
    )


def _index_by_cube(points: DataFrame, cubes: Sequence[Column]) -> DataFrame:
    return points.withColumn("cube", explode(array(*cubes)))


def join_within_radius(
    queries: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    point_id: str,
) -> DataFrame:
    """Join queries to points on ``keys`` within ``radius_km``. Queries without coordinates join on ``keys`` alone."""
    bits = grid_bits_for_radius(radius_km)
    max_chord = chord_length(radius_km)
    located, unlocated = _split_by_point(queries)
    query_lookup = LookupTable(
        union_all([explode_nearby_cubes(located, max_chord, bits), unlocated]),
        [*keys, "cube"],
    )
    indexed_points = _index_by_cube(
        materialize(with_unit_vector(points)), [cube_id(bits), lit(_ANYWHERE)]
    )
    pairs = query_lookup.join(indexed_points, row_id=[point_id], weight=100)
    columns = dict.fromkeys([*queries.columns, *points.columns])
    return pairs.filter(
        (col("cube") == _ANYWHERE) | (chord_to_query() <= max_chord)
    ).select(*columns)


def sum_within_radius(
    queries: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    by: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` per query and ``by`` value over the points that ``join_within_radius`` would match.

    Cubes fully inside the radius contribute pre-aggregated totals; individual points are checked only in boundary
    cubes. ``points`` is read several times and should be materialized.
    """
    max_chord = chord_length(radius_km)
    points = with_unit_vector(points)
    sums = [F.sum(name).alias(name) for name in measures]

    def prune_cubes(df: DataFrame) -> DataFrame:
        return df.filter(col("near") <= max_chord + SLACK).withColumn(
            "whole", col("far") <= max_chord - SLACK
        )

    located, unlocated = _split_by_point(queries)
    query_cubes, cubes = _descend(
        located, points, keys, max_chord, grid_bits_for_radius(radius_km), prune_cubes
    )
    totals = (
        _index_by_cube(points, [*cubes, lit(_ANYWHERE)])
        .groupBy(*keys, "cube", by)
        .agg(*sums)
    )
    indexed_points = _index_by_cube(points, cubes).select(
        *totals.columns, *AXES, lit(False).alias("whole")
    )
    probes = union_all([query_cubes, unlocated.withColumn("whole", lit(True))])
    cube_contents = union_all([indexed_points, totals.withColumn("whole", lit(True))])
    joined = probes.join(cube_contents, ["cube", "whole", *keys])
    return (
        joined.filter(col("whole") | (chord_to_query() <= max_chord))
        .groupBy(*queries.columns, by)
        .agg(*sums)
    )


def nearest(queries: DataFrame, points: DataFrame, k: int, tie_break: str) -> DataFrame:
    """Return the ``k`` nearest points per distinct query point, at any distance, with ``distance_km`` and ``rank``.

    Uses branch and bound: the nearest cubes that together contain ``k`` points give an upper bound on the distance,
    and cubes beyond that bound are pruned without checking their points.
    """
    # Among points with identical coordinates, only the first k can appear in the result.
    eligible = materialize(
        with_unit_vector(
            top_k_per_key(points, ["latitude", "longitude"], [tie_break], k).drop(
                "rank"
            )
        )
    )

    def prune_cubes(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*POINT).orderBy("far")
        bound = when(F.sum("size").over(window) >= k, col("far"))
        min_bound = F.min("enough").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        bounded = (
            df.withColumn("enough", bound)
            .withColumn("limit", least("limit", min_bound))
            .drop("enough")
        )
        return bounded.filter(col("near") <= col("limit") + SLACK).withColumn(
            "whole", lit(False)
        )

    diameter = 2.0
    query_points = queries.select(*POINT).distinct().withColumn("limit", lit(diameter))
    query_cubes, cubes = _descend(query_points, eligible, [], diameter, 2, prune_cubes)
    distance = distance_km(
        col("point_lat"), col("point_lon"), col("latitude"), col("longitude")
    )
    pairs = query_cubes.join(_index_by_cube(eligible, cubes), "cube")
    candidates = pairs.select(*POINT, *points.columns, distance.alias("distance_km"))
    return top_k_per_key(
        candidates,
        POINT,
        [round_half_up(col("distance_km"), RANKING_DECIMALS), tie_break],
        k,
    )


def _descend(
    queries: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    max_chord: float,
    bits: int,
    prune_cubes: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, list[Column]]:
    """Return each query's disjoint candidate cubes, and the cube ID expression for each grid resolution used.

    ``prune_cubes`` receives query-cube pairs with the cube's ``size`` and the ``near`` and ``far`` chord distances to
    the bounding box of its points. It filters the pairs and sets ``whole`` on those that need no further inspection.
    """
    chords = [chord_to_box().alias("near"), _max_chord_to_box().alias("far")]
    cube_stats = [count("*").alias("size"), *bounding_box()]
    frontier = explode_nearby_cubes(queries, max_chord, bits)
    query_columns = frontier.columns
    leaves, cubes = [], [cube_id(bits)]
    needs_split = (col("size") > LEAF_POINTS) & ~col("whole")
    while True:
        parent = cubes[-2] if leaves else cubes[0]
        children = points.groupBy(
            *keys, parent.alias("parent"), cubes[-1].alias("cube")
        ).agg(*cube_stats)
        joined = frontier.withColumnRenamed("cube", "parent").join(
            children, ["parent", *keys]
        )
        candidates = materialize(
            prune_cubes(joined.select(*query_columns, "size", *chords))
        )
        (pair_count,) = candidates.filter(needs_split).agg(F.sum("size")).first()
        if bits == FINEST_BITS or (pair_count or 0) <= CHEAP_PAIRS:
            return (
                union_all([*leaves, candidates]).select(*query_columns, "whole"),
                cubes,
            )
        leaves.append(candidates.filter(~needs_split))
        frontier = candidates.filter(needs_split).select(*query_columns)
        bits = min(bits + 2, FINEST_BITS)
        cubes.append(cube_id(bits))
