"""Match each report to the nearest report from another float within a time window."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from floatframe.functions.columns import alias_columns
from floatframe.functions.geo import chord_length, distance_km, wrap_longitude
from floatframe.functions.numbers import round_half_up
from floatframe.functions.times import MICROS_PER_HOUR, epoch_micros
from floatframe.operators.proximity import (
    AXES,
    FINEST_BITS,
    RANKING_DECIMALS,
    SLACK,
    grid_bits_for_radius,
    bounding_box,
    chord_to_box,
    cube_id,
    explode_nearby_cubes,
    with_unit_vector,
)
from floatframe.operators.skew import (
    LookupTable,
    repartition_across_cores,
    top_k_per_key,
)
from floatframe.operators.tile_search import find_nearest_pairs
from floatframe.operators.unions import union_all
from floatframe.workspace import materialize, materialize_with_metrics

PILE_FLOATS = 32
# The initial grid is fine enough that a match group's cube typically holds at most this many match groups.
CUBE_PARTIES = 6
# Groups with more than LEAF_FIXES position fixes are split into DIVISIONS bins along each axis.
LEAF_FIXES, DIVISIONS = 32, 4
# Maximum fixes in a tile searched by one task. A tile is four search diameters wide and two time windows long.
TILE_FIXES = 500_000
_FIX = ["time", "float_id", "latitude", "longitude"]
_TILE = ["cube", "block"]


def find_closest_matches(
    positions: DataFrame, radius_km: float = 200.0, hours: float = 120.0
) -> DataFrame:
    """Return each report's closest match from another float within ``radius_km`` and ``hours``.

    Unmatched reports are omitted and ties are broken by smallest id. The result is exact, and the search avoids
    quadratic cost on skewed data:

    * Reports are deduplicated before the search.
    * Most reports are searched in spatiotemporal tiles, with a single shuffle regardless of float density.
    * Reports from high-volume floats and oversized tiles are searched with joins instead.
    * Only different match groups (``party``) are paired, so a moored float's reports are never self-joined.
    * More than PILE_FLOATS floats at identical coordinates (e.g. bad fixes at 0, 0) form one match group, within
      which only time is compared.
    * A high-volume neighbour's reports are split recursively, pruning groups that cannot contain the match.
    * In dense areas the search starts with a small radius and expands it only for unmatched reports.
    """
    span = round(hours * MICROS_PER_HOUR)
    reports = positions.select(
        "id", "float_id", epoch_micros().alias("time"), "latitude", "longitude"
    )
    fixes = materialize(with_unit_vector(_with_match_groups(reports)))
    colocated = fixes.filter(col("piled"))
    candidates = (
        [] if colocated.isEmpty() else [_find_colocated_matches(colocated, span)]
    )

    tile_candidates, skewed_fixes = _find_candidates_by_tile(fixes, radius_km, span)
    candidates.append(tile_candidates)
    if not skewed_fixes.isEmpty():
        candidates += _find_candidates_by_join(fixes, skewed_fixes, radius_km, span)

    matched = LookupTable(_best(union_all(candidates)), _FIX).join(reports)
    return matched.select(
        "id",
        "float_id",
        col("match.id").alias("match_id"),
        col("match.float_id").alias("match_float_id"),
        "match.distance_km",
        ((col("match.time") - col("time")) / MICROS_PER_HOUR).alias("hours_apart"),
    )


def _with_match_groups(reports: DataFrame) -> DataFrame:
    """Deduplicate fixes and add their match group key, ``party``.

    The key is a hash of the location if more than PILE_FLOATS floats share it (``piled``), otherwise of the float id.
    """
    normalised_lon = when(F.abs("latitude") == 90, 0.0).otherwise(
        wrap_longitude(col("longitude"))
    )
    normalised = reports.withColumn("meridian", normalised_lon)
    location_keys = ["latitude", "meridian"]
    hotspots = (
        normalised.groupBy(*location_keys)
        .agg((count_distinct("float_id") > PILE_FLOATS).alias("piled"))
        .filter("piled")
    )
    fixes = normalised.groupBy(*_FIX, "meridian").agg(F.min("id").alias("id"))
    match_group = when(col("piled"), xxhash64(*location_keys)).otherwise(
        xxhash64("float_id")
    )
    return (
        LookupTable(hotspots, location_keys)
        .join(fixes, "left")
        .select("id", *_FIX, "piled", match_group.alias("party"))
    )


def _time_bucket(time: Column, span: int) -> Column:
    return floor(time / max(2 * span, 1))


def _explode_nearby_time_buckets(span: int, bucket_span: int) -> Column:
    return explode(
        sequence(
            _time_bucket(col("time") - span, bucket_span),
            _time_bucket(col("time") + span, bucket_span),
        )
    )


def _as_queries(fixes: DataFrame) -> DataFrame:
    return fixes.withColumns(
        {"point_lat": col("latitude"), "point_lon": col("longitude")}
    )


def _find_candidates_by_tile(
    fixes: DataFrame, radius_km: float, span: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fix's nearest non-skewed candidates, and the skewed fixes that remain to be searched.

    Each fix is a query in its own tile. Unless skewed, it is also a candidate there and in every tile within range.
    A fix is skewed if its match group has more than LEAF_FIXES fixes nearby, or if its tile is oversized. Queries in
    oversized tiles are salted across partitions.
    """
    reach = chord_length(radius_km)
    bits = max(grid_bits_for_radius(radius_km) - 2, 1)
    tile_cols = {"cube": cube_id(bits), "block": _time_bucket(col("time"), 2 * span)}
    density_key = xxhash64(
        "party",
        cube_id(grid_bits_for_radius(radius_km)),
        _time_bucket(col("time"), span),
    )
    tiled = fixes.dropna(subset=[*_FIX, *AXES]).withColumns(
        tile_cols | {"stay": density_key}
    )
    hot_keys = LookupTable(
        tiled.groupBy("stay").count().filter(col("count") > LEAF_FIXES),
        ["stay"],
        counted_in="count",
    )
    tile_sizes = tiled.groupBy(*_TILE).agg(ceil(count("*") / TILE_FIXES).alias("parts"))
    oversized_tiles = LookupTable(tile_sizes.filter("parts > 1"), _TILE)
    flagged = oversized_tiles.join(hot_keys.join(tiled, "left"), "left")
    flagged = flagged.withColumn(
        "offered", col("count").isNull() & col("parts").isNull()
    )

    num_salts = coalesce("parts", lit(1))
    payload_cols = ["id", *_FIX, "party", "offered"]
    queries = flagged.select(
        *payload_cols, *_TILE, pmod(xxhash64("id"), num_salts).alias("part")
    )
    non_skewed = _as_queries(
        flagged.filter("offered").select(*payload_cols, struct(*_TILE).alias("home"))
    )
    exploded = explode_nearby_cubes(non_skewed, reach, bits).withColumn(
        "block", _explode_nearby_time_buckets(span, 2 * span)
    )
    in_adjacent_tiles = oversized_tiles.join(
        exploded.filter(struct(*_TILE) != col("home")), "left"
    )
    replicas = in_adjacent_tiles.select(
        *payload_cols, *_TILE, explode(sequence(lit(0), num_salts - 1)).alias("part")
    )
    tile_rows = union_all(
        [
            queries.withColumn("seeks", lit(True)),
            replicas.withColumn("seeks", lit(False)),
        ]
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        query_idx, candidate_idx = find_nearest_pairs(tile, reach, span)
        fields = {
            name: tile[name].combine_chunks().take(candidate_idx)
            for name in ("id", *_FIX)
        }
        return (
            tile.select(_FIX)
            .take(query_idx)
            .append_column("other", pa.record_batch(fields).to_struct_array())
        )

    schema = fixes.select(*_FIX, struct("id", *_FIX).alias("other")).schema.toNullable()
    pairs = (
        repartition_across_cores(tile_rows, *_TILE, "part")
        .groupBy(*_TILE, "part")
        .applyInArrow(search_tile, schema)
    )
    return _pairs_to_candidates(pairs, radius_km), materialize(
        flagged.filter("NOT offered").select(*fixes.columns)
    )


def _find_candidates_by_join(
    seekers: DataFrame, fixes: DataFrame, radius_km: float, span: int
) -> list[DataFrame]:
    candidates = []
    unmatched = seekers
    coarsest_bits = grid_bits_for_radius(radius_km)
    for bits in range(_choose_grid_bits(fixes, coarsest_bits, span), coarsest_bits, -2):
        radius = radius_km / 2 ** (bits - coarsest_bits)
        best_matches = _best(
            _find_candidates_in_radius(unmatched, fixes, radius, bits, span)
        )
        # A match on the boundary could tie with one just outside it, so defer it to the next radius.
        resolved = materialize(
            best_matches.filter(
                col("match.distance_km") < radius - 10**-RANKING_DECIMALS
            )
        )
        candidates.append(resolved)
        unmatched = materialize(unmatched.join(resolved, _FIX, "left_anti"))
    return [
        *candidates,
        _find_candidates_in_radius(unmatched, fixes, radius_km, coarsest_bits, span),
    ]


def _choose_grid_bits(fixes: DataFrame, bits: int, span: int) -> int:
    while bits < FINEST_BITS:
        cubes = fixes.groupBy(cube_id(bits), _time_bucket(col("time"), span))
        group_counts = cubes.agg(
            count_distinct("party").cast("double").alias("parties")
        )
        (groups_per_cube,) = group_counts.agg(
            F.sum(F.pow("parties", 2)) / F.sum("parties")
        ).first()
        if (groups_per_cube or 0) <= CUBE_PARTIES:
            break
        # Each additional bit divides the sea surface area per cube by four.
        bits += math.ceil(math.log(groups_per_cube / CUBE_PARTIES, 4))
    return min(bits, FINEST_BITS)


def _candidate_struct(distance: Column) -> Column:
    """Build a ``match`` struct from ``other``, with fields ordered so that the best match sorts first."""
    other_fields = [
        col("other")[name].alias(name) for name in ("id", "float_id", "time")
    ]
    rounded_distance = round_half_up(distance, RANKING_DECIMALS).alias("ranked")
    return struct(rounded_distance, *other_fields, distance.alias("distance_km")).alias(
        "match"
    )


def _best(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*_FIX).agg(F.min("match").alias("match"))


def _pairs_to_candidates(pairs: DataFrame, radius_km: float) -> DataFrame:
    distance = distance_km(
        col("latitude"), col("longitude"), col("other.latitude"), col("other.longitude")
    )
    return pairs.filter(distance <= radius_km).select(
        *_FIX, _candidate_struct(distance)
    )


def _find_candidates_in_radius(
    seekers: DataFrame, fixes: DataFrame, radius_km: float, bits: int, span: int
) -> DataFrame:
    pairs = _candidates(seekers, fixes, chord_length(radius_km), bits, span)
    eligible_pairs = pairs.filter(
        _is_eligible_match("other", span) & (_chord_to("other") <= col("limit") + SLACK)
    )
    return _pairs_to_candidates(eligible_pairs, radius_km)


def _is_eligible_match(fix_col: str, span: int) -> Column:
    return (F.abs(col(fix_col)["time"] - col("time")) <= span) & (
        col(fix_col)["float_id"] != col("float_id")
    )


def _chord_to(fix_col: str) -> Column:
    deltas = [col(fix_col)[axis] - col(f"q{axis}") for axis in AXES]
    return sqrt(sum(delta * delta for delta in deltas))


def _is_group_in_range(span: int) -> Column:
    in_time_range = col("time").between(
        col("first.time") - span, col("last.time") + span
    )
    return in_time_range & (chord_to_box() <= col("limit") + SLACK)


def _is_single_location() -> Column:
    return sum(col(f"max_{axis}") - col(f"min_{axis}") for axis in AXES) == 0


def _summarise_groups(members: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each ``group`` to its size, bounding box, and earliest, latest and smallest-id fixes."""
    time_order = struct("other.time", "other.id")
    return members.groupBy(*keys, "group").agg(
        count("*").alias("size"),
        min_by("other", time_order).alias("first"),
        max_by("other", time_order).alias("last"),
        F.min("other").alias("lowest"),
        *bounding_box(),
    )


def _split_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Split ``groups`` by location, falling back to time if all locations are equal, then to a hash of the id."""

    def bucketize(value: Column, low: Column, high: Column) -> Column:
        return least(
            floor(DIVISIONS * try_divide(value - low, high - low)), lit(DIVISIONS - 1)
        )

    by_location = xxhash64(
        *[bucketize(col(axis), col(f"min_{axis}"), col(f"max_{axis}")) for axis in AXES]
    )
    time = col("other.time")
    first_time = col("first.time")
    last_time = col("last.time")
    by_time = floor(DIVISIONS**2 * ((time - first_time) / (last_time - first_time + 1)))
    by_id = pmod(xxhash64("group", "other.id"), lit(DIVISIONS**2))
    split_key = (
        when(~_is_single_location(), by_location)
        .when(first_time < last_time, by_time)
        .otherwise(by_id)
    )
    group_bounds = LookupTable(groups, ["group"], counted_in="size")
    with_bounds = group_bounds.join(
        members.select("group", "other", *AXES), row_id=["other"]
    )
    return with_bounds.select(
        col("group").alias("parent"),
        xxhash64("group", split_key).alias("group"),
        "other",
        *AXES,
    )


def _candidates(
    seekers: DataFrame, fixes: DataFrame, reach: float, bits: int, span: int
) -> DataFrame:
    """Use branch and bound to pair each query in ``seekers`` with every ``other`` fix that could be its best match.

    Fixes are initially grouped by match group, cube and time bucket. A query's time window covers the start or end
    of each bucket it overlaps, so if any fix in a group is eligible, its first or last fix is too. The nearest of
    these sets the query's upper bound on distance, ``limit``.
    """
    queries = _as_queries(
        repartition_across_cores(seekers.select("id", *_FIX, "party"), "id")
    )
    probes = explode_nearby_cubes(queries, reach, bits).withColumn(
        "block", _explode_nearby_time_buckets(span, span)
    )
    query_cols = ["id", *_FIX, *(f"q{axis}" for axis in AXES), "limit"]

    group_keys = {
        "cube": cube_id(bits),
        "block": _time_bucket(col("time"), span),
        "other_party": col("party"),
    }
    members = fixes.select(
        *alias_columns(group_keys), struct("id", *_FIX, *AXES).alias("other"), *AXES
    )
    members = members.withColumn("group", xxhash64(*group_keys))
    groups = LookupTable(_summarise_groups(members, *group_keys), ["cube", "block"])
    in_range = (
        groups.join(probes.withColumn("limit", lit(reach)))
        .filter("party != other_party")
        .filter(_is_group_in_range(span))
    )

    # No need to expand a group with one fix, or a single-location group whose smallest-id fix is eligible.
    is_resolved = (col("size") == 1) | (
        _is_single_location() & _is_eligible_match("lowest", span)
    )
    is_leaf, results = col("size") <= LEAF_FIXES, []
    while True:
        state = (
            when(is_resolved, "decided")
            .when(is_leaf, "leaf")
            .otherwise("crowded")
            .alias("state")
        )
        classified = in_range.select(
            *query_cols, "group", state, when(is_resolved, col("lowest")).alias("other")
        )
        pairs, metrics = materialize_with_metrics(
            classified, crowded=count_if(col("state") == "crowded")
        )
        leaves = LookupTable(
            pairs.filter("state = 'leaf'").select("group").distinct(), ["group"]
        )
        leaf_members = LookupTable(
            leaves.join(members.select("group", "other"), "left_semi", ["other"]),
            ["group"],
        )
        results += [
            pairs.filter("state = 'decided'"),
            leaf_members.join(pairs.drop("other").filter("state = 'leaf'")),
        ]
        if not metrics["crowded"]:
            return union_all(results)

        frontier = pairs.filter("state = 'crowded'").select(
            *query_cols, col("group").alias("parent")
        )
        groups_to_split = groups.table.join(
            frontier.select(col("parent").alias("group")).distinct(),
            "group",
            "left_semi",
        )
        members = materialize(_split_groups(members, groups_to_split))
        groups = LookupTable(_summarise_groups(members, "parent"), ["parent"])
        upper_bounds = [
            when(_is_eligible_match(fix_col, span), _chord_to(fix_col))
            for fix_col in ("first", "last", "lowest")
        ]
        tightest_bound = F.min(least("limit", *upper_bounds)).alias("limit")
        limits = (
            groups.join(frontier, weight=DIVISIONS**2).groupBy("id").agg(tightest_bound)
        )
        in_range = groups.join(
            frontier.drop("limit").join(limits, "id"), weight=DIVISIONS**2
        ).filter(_is_group_in_range(span))


def _find_colocated_matches(colocated: DataFrame, span: int) -> DataFrame:
    """Return zero-distance candidates: the smallest-id fixes of other floats at the same location within ``span``.

    Time is bucketed at every power-of-two size, as in a segment tree, so any time window decomposes into at most two
    buckets per size. Each bucket keeps the smallest ids from two distinct floats, so at least one is not from the
    query's own float.
    """

    def to_bucket(time: Column) -> Column:
        return call_function("shiftright", time, col("size"))

    bucket_keys = ["party", "size", "bucket"]
    with_levels = colocated.withColumn(
        "size", explode(sequence(lit(0), lit((2 * span + 1).bit_length())))
    )
    per_float = with_levels.groupBy(
        "party", "size", to_bucket(col("time")).alias("bucket"), "float_id"
    ).agg(F.min("id").alias("id"), min_by("time", "id").alias("time"))
    other = struct("id", "float_id", "time").alias("other")
    top_per_bucket = top_k_per_key(per_float, bucket_keys, ["id"], 2).select(
        *bucket_keys, other
    )

    start = -to_bucket(span - col("time"))
    stop = to_bucket(col("time") + span + 1)
    boundary_buckets = array(
        when(start.bitwiseAND(1) == 1, start), when(stop.bitwiseAND(1) == 1, stop - 1)
    )
    probes = (
        with_levels.filter(start < stop)
        .withColumn("bucket", explode(boundary_buckets))
        .dropna(subset="bucket")
    )
    candidates = (
        LookupTable(top_per_bucket, bucket_keys)
        .join(probes)
        .filter(col("other.float_id") != col("float_id"))
    )
    return candidates.select(*_FIX, _candidate_struct(lit(0.0)))
