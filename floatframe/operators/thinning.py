"""Track simplification for display, with a guaranteed error bound for every report."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pandas_udf,
    shiftright,
    sort_array,
    struct,
    when,
)

from floatframe.functions.geo import EARTH_RADIUS_KM, distance_km, wrap_longitude
from floatframe.functions.times import epoch_micros
from floatframe.operators.fleet import REPORT_ORDER
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import (
    LookupTable,
    repartition_across_cores,
    top_k_per_key,
)
from floatframe.operators.tracks import FIX_COLUMNS
from floatframe.workspace import materialize, materialize_with_metrics

CHUNK_REPORTS = 4096
# Number of kept reports on each side of a chunk boundary that are candidate endpoints for a leg across it.
BOUNDARY_REPORTS = 4
_SEGMENT_KEYS = ["float_id", "stretch"]


def thin_tracks(
    positions: DataFrame, tolerance_km: float = 25.0, piece_reports: int = CHUNK_REPORTS
) -> DataFrame:
    """Flag a small subset of reports as ``kept`` so that all others are within tolerance of the simplified track.

    Each report is compared with the position interpolated at its timestamp. Tracks are split into chunks of
    ``piece_reports``, and each chunk is simplified optimally, as a shortest path over the valid shortcuts (Imai and
    Iri, 1988). Adjacent chunks are then merged in rounds that double their length, so no task holds a long track.
    """
    # Tighten the tolerance slightly, so rounding in another implementation never puts a report just outside it.
    tolerance_km *= 1 - 1e-9
    tolerance_degrees = math.degrees(tolerance_km / EARTH_RADIUS_KM)

    @pandas_udf("array<boolean>")
    def thin_chunk(time: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.Series:
        tracks = (
            _Track(*columns, tolerance_degrees) for columns in zip(time, lat, lon)
        )
        return pd.Series(
            [
                np.isin(np.arange(len(track.time)), _find_shortest_path(track))
                for track in tracks
            ]
        )

    reports = positions.select("id", "float_id", *FIX_COLUMNS)
    numbered = (
        Sequences.of(reports, ["float_id"], REPORT_ORDER)
        .with_sum_before(seq=lit(1))
        .rows()
    )
    point = struct("seq", "id", *FIX_COLUMNS, epoch_micros().alias("micros"))
    chunks, metrics = materialize_with_metrics(
        repartition_across_cores(
            numbered.withColumn("piece", floor(col("seq") / piece_reports)),
            "float_id",
            "piece",
        )
        .groupBy("float_id", "piece")
        .agg(sort_array(collect_list(point)).alias("point"))
        .withColumn(
            "kept", thin_chunk("point.micros", "point.latitude", "point.longitude")
        ),
        last_piece=F.max("piece"),
    )
    points = chunks.select("float_id", "piece", inline(arrays_zip("point", "kept")))
    points = points.select("float_id", "piece", "point.*", "kept")
    if metrics["last_piece"]:
        multi_chunk_floats = LookupTable(
            chunks.where("piece = 1").select("float_id"), ["float_id"]
        )
        multi_chunk_points = multi_chunk_floats.join(points, "left_semi")
        retained = multi_chunk_points.where("kept")
        for level in range(metrics["last_piece"].bit_length()):
            retained = materialize(
                _merge_adjacent_chunks(
                    retained, multi_chunk_points, level, tolerance_km
                )
            )
        merged = (
            multi_chunk_points.drop("kept")
            .join(retained.select("id", "kept"), "id", "left")
            .fillna({"kept": False})
        )
        points = multi_chunk_floats.join(points, "left_anti").unionByName(merged)
    return points.select(*reports.columns, "kept")


def _merge_adjacent_chunks(
    retained: DataFrame, points: DataFrame, level: int, tolerance_km: float
) -> DataFrame:
    """Merge groups of 2**level chunks pairwise, using the boundary-crossing leg that drops the most retained reports.

    Legs are validated against all the original ``points`` they span, so errors never accumulate across rounds.
    """
    segment = shiftright("piece", level + 1)
    is_left = shiftright("piece", level) % 2 == 0
    segmented = retained.withColumns({"stretch": segment, "on_left": is_left})
    boundary_order = when(is_left, -col("seq")).otherwise(col("seq"))
    boundary_points = top_k_per_key(
        segmented, [*_SEGMENT_KEYS, "on_left"], [boundary_order], BOUNDARY_REPORTS
    )
    fix = struct("seq", "rank", "micros", "latitude", "longitude")
    endpoints = boundary_points.groupBy(*_SEGMENT_KEYS).agg(
        collect_list(when(is_left, fix)).alias("start"),
        collect_list(when(~is_left, fix)).alias("end"),
    )
    legs = endpoints.withColumn("start", explode("start")).withColumn(
        "end", explode("end")
    )

    in_leg = (col("seq") > col("start.seq")) & (col("seq") < col("end.seq"))
    leg_points = (
        LookupTable(legs, _SEGMENT_KEYS)
        .join(points.withColumn("stretch", segment), weight=BOUNDARY_REPORTS**2)
        .where(in_leg)
    )
    leg_errors = leg_points.groupBy(*_SEGMENT_KEYS, "start", "end").agg(
        F.max(_interpolation_error_km()).alias("miss")
    )
    score = struct(col("start.rank") + col("end.rank"), -col("miss"), "start", "end")
    best_legs = (
        leg_errors.where(col("miss") <= tolerance_km)
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.max(score).alias("leg"))
    )
    joined = LookupTable(
        best_legs.select(*_SEGMENT_KEYS, "leg.start", "leg.end"), _SEGMENT_KEYS
    ).join(segmented, "left")
    return joined.where(~in_leg.eqNullSafe(True)).select(*retained.columns)


def _interpolation_error_km() -> Column:
    """Return the distance from a report to the position interpolated at its timestamp between ``start`` and ``end``."""
    start, end = col("start"), col("end")
    fraction = (col("micros") - start["micros"]) / greatest(
        end["micros"] - start["micros"], lit(1)
    )
    latitude = start["latitude"] + fraction * (end["latitude"] - start["latitude"])
    longitude = start["longitude"] + fraction * wrap_longitude(
        end["longitude"] - start["longitude"]
    )
    return distance_km(col("latitude"), col("longitude"), latitude, longitude)


class _Track(NamedTuple):
    """A track as NumPy arrays. ``leeway`` is the simplification tolerance in degrees."""

    time: np.ndarray
    lat: np.ndarray
    lon: np.ndarray
    leeway: float

    def seen_from(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the elapsed time and north/east offset from ``start`` to each later point before ``stop``."""
        time, lat, lon = (
            column[start + 1 : stop] - column[start] for column in self[:3]
        )
        return time.astype(float), np.array([lat, (lon + 180) % 360 - 180])

    def spare(self, start: int, end: int) -> float:
        """Return the tolerance minus the largest great-circle error along a leg; negative if out of tolerance."""
        elapsed, offset = self.seen_from(start, end + 1)
        actual = np.radians(offset[:, :-1])
        interpolated = np.radians(offset[:, -1:]) * (elapsed[:-1] / max(elapsed[-1], 1))
        lat_term, lon_term = np.sin((actual - interpolated) / 2) ** 2
        start_lat = np.radians(self.lat[start])
        haversine = (
            lat_term
            + np.cos(start_lat + actual[0])
            * np.cos(start_lat + interpolated[0])
            * lon_term
        )
        errors = np.degrees(2 * np.arcsin(np.sqrt(haversine.clip(0, 1))))
        return (self.leeway - errors).min(initial=np.inf)


def _find_shortest_path(track: _Track) -> list[int]:
    """Find the path with the fewest legs from the first point to the last, by breadth-first search."""
    predecessors = np.full(len(track.time), -1)
    predecessors[0] = 0
    queue = [0]
    for start in queue:
        if predecessors[-1] >= 0:
            break
        reachable = _find_reachable_points(track, start, predecessors)
        predecessors[reachable] = start
        queue.extend(reversed(reachable))
    path = [len(predecessors) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return path[::-1]


def _find_reachable_points(
    track: _Track, start: int, predecessors: np.ndarray
) -> list[int]:
    """Return the unvisited points that one straight leg from ``start`` can reach within tolerance.

    Each intermediate point constrains the leg's velocity. The square circumscribing its tolerance circle rejects
    endpoints and bounds the lookahead, the inscribed square accepts endpoints, and only the rest need an exact check.
    """
    lookahead = 16
    while True:
        window = slice(start + 1, start + lookahead)
        elapsed, offset = track.seen_from(start, window.stop)
        radius = np.full(len(elapsed), track.leeway)
        latitude = np.abs(track.lat[window])
        low, high = _velocity_limits(
            elapsed, offset, radius, latitude + radius, may_wrap=True
        )
        if window.stop >= len(predecessors) or (low[:, -1] > high[:, -1]).any():
            break
        lookahead *= 8
    velocity = offset / np.maximum(elapsed, 1)
    indices = np.flatnonzero(
        (predecessors[window] < 0)
        & ((low <= velocity) & (velocity <= high)).all(axis=0)
    ).tolist()
    if any(indices):
        low, high = _velocity_limits(
            elapsed, offset, radius / 2**0.5, latitude - radius, may_wrap=False
        )
        in_inner_bounds = ((low <= velocity) & (velocity <= high)).all(axis=0)
        indices = [
            i
            for i in indices
            if in_inner_bounds[i] or track.spare(start, window.start + i) >= 0
        ]
    return [window.start + i for i in indices]


def _velocity_limits(
    elapsed: np.ndarray,
    offset: np.ndarray,
    half_side: np.ndarray,
    latitude: np.ndarray,
    may_wrap: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each point, the velocity bounds that keep a leg within all earlier points' tolerance squares."""
    margin = np.array([half_side, half_side / np.cos(np.radians(latitude.clip(0, 90)))])
    if may_wrap:
        margin[1, np.abs(offset[1]) + margin[1] >= 180] = np.inf
    low = np.full_like(offset, -np.inf)
    high = np.full_like(offset, np.inf)
    duration = np.maximum(elapsed, 1e-30)
    low[:, 1:] = np.maximum.accumulate((offset - margin) / duration, axis=1)[:, :-1]
    high[:, 1:] = np.minimum.accumulate((offset + margin) / duration, axis=1)[:, :-1]
    return low, high
