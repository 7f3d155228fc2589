"""Nearest-neighbour search between fixes of different floats in one space-time tile, run inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from floatframe.operators.proximity import SLACK

# A query point with more than FEW_FIXES candidates is first searched at a smaller radius, down to a 6 cm chord.
FEW_FIXES, SMALLEST_RADIUS = 48, 1e-8
MAX_PAIRS_PER_BATCH = 2**18


def find_nearest_pairs(
    tile: pa.Table, max_chord: float, max_time_diff: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices pairing each query row (``seeks``) with its nearest candidate rows (``offered``).

    Paired rows differ in both ``party`` and ``float_id``, and are at most ``max_chord`` apart in chord distance and
    ``max_time_diff`` apart in ``time``. Ties within ``SLACK`` are included.
    """
    lat, lon = (np.radians(tile[name].to_numpy()) for name in ("latitude", "longitude"))
    axes = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    _, strip_axis, sort_axis = sorted(axes, key=np.ptp)
    times = tile["time"].to_numpy()
    parties = tile["party"].to_numpy()
    float_codes = (
        tile["float_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    candidates = np.flatnonzero(tile["offered"].to_numpy())
    min_chords = np.full(len(tile), np.inf)
    matches = []

    def search(queries: np.ndarray, radius: float) -> None:
        # Sort candidates into strips, so a query's neighbours form one contiguous range in each of three strips.
        # Sort keys of adjacent strips are offset by 8.
        width = radius + 2 * SLACK
        keys = 8 * np.floor(strip_axis[candidates] / width) + sort_axis[candidates]
        order = np.argsort(keys)
        keys = keys[order]
        sorted_candidates = candidates[order]
        strips = 8 * (np.floor(strip_axis[queries, None] / width) + np.arange(-1, 2))
        starts = np.searchsorted(keys, strips + (sort_axis[queries, None] - width))
        lengths = (
            np.searchsorted(keys, strips + (sort_axis[queries, None] + width), "right")
            - starts
        )
        if (
            radius > SMALLEST_RADIUS
            and (is_dense := lengths.sum(axis=1) > FEW_FIXES).any()
        ):
            search(queries[is_dense], radius / 3)

        unmatched = np.flatnonzero(np.isinf(min_chords[queries]))
        batch_ids = np.cumsum(lengths[unmatched].sum(axis=1)) // MAX_PAIRS_PER_BATCH
        for batch in np.split(unmatched, np.flatnonzero(np.diff(batch_ids)) + 1):
            counts = lengths[batch].ravel()
            left = np.repeat(queries[batch], lengths[batch].sum(axis=1))
            right = sorted_candidates[
                np.repeat(starts[batch].ravel() - (np.cumsum(counts) - counts), counts)
                + np.arange(len(left))
            ]
            is_eligible = (parties[left] != parties[right]) & (
                float_codes[left] != float_codes[right]
            )
            pairs = np.stack([left, right])[
                :, is_eligible & (np.abs(times[left] - times[right]) <= max_time_diff)
            ]
            chords = np.sqrt(
                sum((axis[pairs[0]] - axis[pairs[1]]) ** 2 for axis in axes)
            )
            np.minimum.at(
                min_chords, pairs[0], np.where(chords <= radius, chords, np.inf)
            )
            matches.append(
                pairs[
                    :,
                    np.isfinite(min_chords[pairs[0]])
                    & (chords <= min_chords[pairs[0]] + SLACK),
                ]
            )

    search(np.flatnonzero(tile["seeks"].to_numpy()), max_chord + SLACK)
    return tuple(np.concatenate(matches, axis=1))
