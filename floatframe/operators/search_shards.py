"""Executor-side batch search: load one shard of readings into memory and evaluate its filters batch by batch."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCHES_SCHEMA = pa.schema(
    {
        "filter_id": pa.int64(),
        "float_id": pa.string(),
        "floats": pa.int64(),
        "count": pa.int64(),
        "total": pa.float64(),
        "low": pa.float64(),
        "high": pa.float64(),
    }
)


def search_shards(
    batches: Iterable[pa.RecordBatch], leading: int
) -> Iterator[pa.RecordBatch]:
    """Evaluate each shard's filters. Input must be sorted by ``shard``, with ``reading`` before ``filter`` rows."""
    for _, shard_chunks in itertools.groupby(
        _split_batches(batches), key=itemgetter(0)
    ):
        shard = None
        for row_type, chunks in itertools.groupby(shard_chunks, key=itemgetter(1)):
            sub_batches = map(itemgetter(2), chunks)
            if row_type == "reading":
                shard = _Shard(pa.Table.from_batches(sub_batches))
            elif shard:
                for filters in sub_batches:
                    matches = [
                        row
                        for filter_row in filters.to_pylist()
                        for row in shard.answer(filter_row, leading)
                    ]
                    yield pa.RecordBatch.from_pylist(matches, MATCHES_SCHEMA)


def _split_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, str, pa.RecordBatch]]:
    """Split the batches wherever the shard or row type changes."""
    for batch in filter(len, batches):
        shards = batch["shard"].to_numpy()
        is_filter = np.asarray(batch["filter"].is_valid())
        boundaries = np.flatnonzero((np.diff(shards) != 0) | np.diff(is_filter)) + 1
        for start, stop in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
            row_type = "filter" if is_filter[start] else "reading"
            yield shards[start], row_type, pa.RecordBatch.from_struct_array(
                batch[row_type][start:stop]
            )


def _between(
    values: np.ndarray, lower: float | None, upper: float | None, wraps: bool
) -> np.ndarray:
    """Return a mask of values within the inclusive bounds. Missing coordinates are NaN, so they never match."""
    lower = -np.inf if lower is None else lower
    upper = np.inf if upper is None else upper
    combine = np.logical_or if wraps and lower > upper else np.logical_and
    return combine(values >= lower, values <= upper)


class _Shard:
    """In-memory readings for one parameter, sorted by time, with float IDs dictionary-encoded in ascending order."""

    def __init__(self, readings: pa.Table):
        readings = readings.sort_by("time")
        float_ids = pc.unique(readings["float_id"]).sort()
        self._float_ids = float_ids.to_pylist()
        self._numbers = {
            float_id: code for code, float_id in enumerate(self._float_ids)
        }
        self._floats = pc.index_in(readings["float_id"], float_ids).to_numpy()
        self._columns = {
            name: readings[name].to_numpy()
            for name in readings.column_names
            if name != "float_id"
        }
        self._is_split = np.bincount(self._floats, self._columns["is_split"]) > 0

    def answer(
        self, filter_row: dict[str, Any], leading: int
    ) -> Iterator[dict[str, Any]]:
        """Yield stats per split float, per top-``leading`` unsplit float by match count, and for the rest combined."""
        indices = self._matching(filter_row)
        float_codes = self._floats[indices]
        values = self._columns["value"][indices]
        counts = np.bincount(float_codes)
        matched = np.flatnonzero(counts)
        split = matched[self._is_split[matched]]
        unsplit = matched[~self._is_split[matched]]
        selected = [
            *split,
            *unsplit[np.argsort(-counts[unsplit], kind="stable")[:leading]],
        ]
        groups = [
            (self._float_ids[code], 1, values[float_codes == code]) for code in selected
        ]
        if len(selected) < len(matched):
            groups.append(
                (
                    None,
                    len(matched) - len(selected),
                    values[~np.isin(float_codes, selected)],
                )
            )
        for float_id, n_floats, group in groups:
            stats = (
                filter_row["filter_id"],
                float_id,
                n_floats,
                len(group),
                group.sum(),
                group.min(),
                group.max(),
            )
            yield dict(zip(MATCHES_SCHEMA.names, stats))

    def _matching(self, filter_row: dict[str, Any]) -> np.ndarray:
        times = self._columns["time"]
        start = (
            0
            if filter_row["start"] is None
            else times.searchsorted(filter_row["start"])
        )
        stop = (
            len(times)
            if filter_row["end"] is None
            else times.searchsorted(filter_row["end"], "right")
        )
        if filter_row["asked_float"] is None:
            indices = np.arange(start, stop)
        else:
            indices = start + np.flatnonzero(
                self._floats[start:stop]
                == self._numbers.get(filter_row["asked_float"], -1)
            )
        for name in ("lat", "lon", "depth"):
            lower = filter_row[f"{name}_min"]
            upper = filter_row[f"{name}_max"]
            if lower is not None or upper is not None:
                indices = indices[
                    _between(
                        self._columns[name][indices], lower, upper, wraps=name == "lon"
                    )
                ]
        return indices
