"""Exact and approximate k-nearest-neighbour vector search without materializing all pairs.

A bounded sample of pivots partitions the space into Voronoi cells. Each query first probes its nearest cells to get
an upper bound on neighbour distance, then searches only the cells whose boundary is within that bound. Cells are
searched in bounded-size tiles, each using matrix multiplication and returning at most ``k`` rows per query.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pandas_udf,
    pmod,
    rint,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from floatframe.operators.skew import (
    LookupTable,
    repartition_across_cores,
    top_k_per_key,
)
from floatframe.workspace import materialize, materialize_with_metrics

Metric = Literal["euclidean", "cosine"]
Pivots = dict[int, np.ndarray]

MAX_PIVOTS = 32_768
# Approximate minimum number of vectors per cell when using fine-grained cells.
FINE_CELL_ROWS = 64
TILE_ROWS = 8192
# Neighbours are ranked to nine decimal places. MARGIN keeps pruning conservative under ties and rounding error.
RANKING_DECIMALS = 9
MARGIN = 1e-8
_CELL = ["length", "cell"]
_MATRIX_ROWS = 512


def find_nearest_neighbours(
    items: DataFrame, k: int, metric: Metric, num_probes: int = 1, exact: bool = True
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query item among the other items of the same dimension.

    ``items`` has an ``id``, a ``vector`` of doubles and an ``asked`` flag that marks the queries. The result has
    ``id``, ``rank``, ``neighbour`` and ``cost``. ``cost`` is the distance, or the negated similarity for ``cosine``
    (which expects unit vectors). Ties are broken by smallest id.

    Each query first searches its ``num_probes`` nearest cells, and stops there unless ``exact`` is set. Using more
    than one probe also makes the cells much finer. This helps in low dimensions; in high dimensions no cell can be
    pruned and coarse cells are cheaper.
    """
    items, stats = materialize_with_metrics(
        items.select("id", "vector", "asked"), total=F.count("*")
    )
    total = max(stats["total"], 1)
    num_cells = (
        min(4 * math.sqrt(total), total / FINE_CELL_ROWS)
        if num_probes > 1
        else math.sqrt(total) / 8
    )
    pivots = items.sparkSession.sparkContext.broadcast(
        _sample_pivots(items, total, min(math.ceil(num_cells), MAX_PIVOTS))
    )

    @pandas_udf("array<int>")
    def nearest_cells_udf(vectors: pd.Series) -> pd.Series:
        return pd.Series(_find_nearest_cells(vectors, pivots.value, num_probes))

    @pandas_udf("array<int>")
    def cells_in_radius_udf(
        vectors: pd.Series, probed_cells: pd.Series, radii: pd.Series
    ) -> pd.Series:
        return pd.Series(
            _find_cells_in_radius(vectors, probed_cells, radii.to_numpy(), pivots.value)
        )

    indexed = materialize(
        items.withColumns(
            {"length": size("vector"), "cells": nearest_cells_udf("vector")}
        )
    )
    queries = indexed.where("asked")
    # Only the first k + 1 duplicates of a vector can be selected, so drop the rest to limit skew.
    candidates = top_k_per_key(
        indexed.withColumn("cell", col("cells")[0]).drop("cells"),
        ["vector"],
        ["id"],
        k + 1,
    )
    members = materialize(candidates.drop("rank", "asked"))
    unbounded_queries = (
        queries.withColumn("radius", lit(math.inf))
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    first_pass = materialize(
        _rank_neighbours(_search(unbounded_queries, members, k, metric), k)
    )
    if not exact:
        return first_pass.select("id", "rank", "neighbour", "cost")

    sq_dist = (
        col("cost") * col("cost") if metric == "euclidean" else 2 + 2 * col("cost")
    )
    radii = first_pass.where(col("rank") == k).select(
        "id", sqrt(sq_dist * (1 + MARGIN) + MARGIN).alias("radius")
    )
    bounded_queries = queries.join(radii, "id", "left").fillna({"radius": math.inf})
    routed_queries = materialize(
        bounded_queries.withColumn(
            "cells", cells_in_radius_udf("vector", "cells", "radius")
        )
    )
    second_pass = _search(
        routed_queries.withColumn("cell", explode("cells")).drop("cells"),
        members,
        k,
        metric,
    )
    return _rank_neighbours(first_pass.drop("rank").unionByName(second_pass), k).select(
        "id", "rank", "neighbour", "cost"
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(
        candidates, ["id"], [rint(col("cost") * 10.0**RANKING_DECIMALS), "neighbour"], k
    )


def _sample_pivots(items: DataFrame, total: int, wanted: int) -> Pivots:
    """Sample up to ``wanted`` distinct vectors, keyed by dimension. In exact search, the choice only affects speed."""
    sample_key = xxhash64("id") / 2.0**64 + 0.5
    by_dim = defaultdict(list)
    for (vector,) in (
        items.where(sample_key <= 4 * wanted / total)
        .orderBy(sample_key)
        .limit(wanted)
        .select("vector")
        .collect()
    ):
        by_dim[len(vector)].append(vector)
    return {
        dim: np.unique(np.array(vectors), axis=0) for dim, vectors in by_dim.items()
    }


def _search(
    seekers: DataFrame, members: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Search the ``cell`` of each query in ``seekers``, salting both sides to at most about TILE_ROWS rows per tile."""
    both_sides = seekers.select(*_CELL, lit(True).alias("seeks")).union(
        members.select(*_CELL, lit(False))
    )
    cell_sizes = both_sides.groupBy(*_CELL).agg(
        F.count("*").alias("count"),
        ceil(count_if("seeks") / TILE_ROWS).alias("seeker_part"),
        ceil(count_if(~col("seeks")) / TILE_ROWS).alias("member_part"),
    )
    active_cells = LookupTable(
        cell_sizes.where(least("seeker_part", "member_part") > 0),
        _CELL,
        counted_in="count",
    )
    tile_keys = [*_CELL, "seeker_part", "member_part"]

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = active_cells.join(df).withColumn(
            salt_col, pmod(F.hash("id"), col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup share lineage.
        return repartition_across_cores(
            replicated.toDF(*replicated.columns), *tile_keys
        ).groupBy(*tile_keys)

    id_type = members.schema["id"].dataType.simpleString()
    tiles = group_by_tile(seekers, "seeker_part", "member_part").cogroup(
        group_by_tile(members, "member_part", "seeker_part")
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, metric),
        f"id {id_type}, neighbour {id_type}, cost double",
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _pivot_distances(
    vectors: pd.Series, pivots: Pivots
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, pivot matrix, squared distances) for each batch of vectors with the same dimension."""
    dims = vectors.map(len).to_numpy()
    for dim, pivot_matrix in pivots.items():
        rows = np.flatnonzero(dims == dim)
        for start in range(0, len(rows), _MATRIX_ROWS):
            batch = rows[start : start + _MATRIX_ROWS]
            yield batch, pivot_matrix, _squared_distances(
                np.stack(vectors.iloc[batch].to_list()), pivot_matrix
            )


def _find_nearest_cells(
    vectors: pd.Series, pivots: Pivots, count: int
) -> list[np.ndarray]:
    """Return the indices of each vector's ``count`` nearest pivots, with the closest in first position.

    Vectors whose dimension has no sampled pivot are all assigned to cell 0.
    """
    cell_ids = [np.zeros(1, dtype=np.int32)] * len(vectors)
    for rows, pivot_matrix, sq_dists in _pivot_distances(vectors, pivots):
        nearest = np.argpartition(
            sq_dists, [0, min(count, len(pivot_matrix)) - 1], axis=1
        )[:, :count].astype(np.int32)
        for row, cells in zip(rows, nearest):
            cell_ids[row] = cells
    return cell_ids


def _find_cells_in_radius(
    vectors: pd.Series, probed_cells: pd.Series, radii: np.ndarray, pivots: Pivots
) -> list[np.ndarray]:
    """Return the unprobed cells that may contain a neighbour within each vector's radius.

    A cell qualifies if the hyperplane midway between its pivot and the vector's nearest pivot is within the radius.
    """
    cell_ids = [np.empty(0, dtype=np.int32)] * len(vectors)
    for rows, pivot_matrix, sq_dists in _pivot_distances(vectors, pivots):
        probed_idx = (
            np.arange(len(rows))[:, None],
            np.stack(probed_cells.iloc[rows].to_list()),
        )
        pivot_dists = np.sqrt(
            np.abs(_squared_distances(pivot_matrix[probed_idx[1][:, 0]], pivot_matrix))
            + MARGIN
        )
        in_radius = sq_dists - sq_dists[probed_idx][:, :1] <= 2 * pivot_dists * radii[
            rows, None
        ] + MARGIN * (1 + sq_dists)
        in_radius[probed_idx] = False
        for row, mask in zip(rows, in_radius):
            cell_ids[row] = np.flatnonzero(mask).astype(np.int32)
    return cell_ids


def _search_tile(
    seekers: pa.Table, members: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """Return the ``k`` nearest members for each query in a tile.

    Candidates are selected by matrix multiplication, which is fast but imprecise near zero, then re-ranked by
    directly computed distances.
    """
    members = members.sort_by("id")
    results = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    if seekers.num_rows and members.num_rows:
        query_vectors, member_vectors = (
            pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
            for table in (seekers, members)
        )
        self_idx = pc.index_in(seekers["id"], members["id"]).fill_null(-1).to_numpy()
        radii = seekers["radius"].to_numpy()
        kth = min(k, len(member_vectors) - 1)
        for start in range(0, len(query_vectors), _MATRIX_ROWS):
            batch = slice(start, start + _MATRIX_ROWS)
            sq_dists = _squared_distances(query_vectors[batch], member_vectors)
            threshold = np.minimum(
                np.partition(sq_dists, kth, axis=1)[:, kth], radii[batch] ** 2
            )
            threshold += MARGIN * (
                1 + np.abs(threshold) + (query_vectors[batch] ** 2).sum(axis=1)
            )
            query_idx, member_idx = np.nonzero(sq_dists <= threshold[:, None])
            not_self = member_idx != self_idx[start + query_idx]
            query_idx = start + query_idx[not_self]
            member_idx = member_idx[not_self]
            results.append(
                _select_top_k_pairs(
                    query_idx,
                    member_idx,
                    _compute_pair_distances(
                        query_vectors, member_vectors, query_idx, member_idx, metric
                    ),
                    k,
                )
            )
    query_idx, member_idx, cost = (np.concatenate(column) for column in zip(*results))
    return pa.table(
        {
            "id": seekers["id"].take(query_idx),
            "neighbour": members["id"].take(member_idx),
            "cost": cost,
        }
    )


def _compute_pair_distances(
    asked: np.ndarray,
    member_vectors: np.ndarray,
    query_idx: np.ndarray,
    member_idx: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Compute each pair's cost one dimension at a time, so memory use does not grow with vector length."""
    total = np.zeros(len(query_idx))
    for left, right in zip(asked.T, member_vectors.T):
        total += (
            left[query_idx] * right[member_idx]
            if metric == "cosine"
            else (left[query_idx] - right[member_idx]) ** 2
        )
    return -total if metric == "cosine" else np.sqrt(total)


def _select_top_k_pairs(
    query_idx: np.ndarray, member_idx: np.ndarray, cost: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((member_idx, np.rint(cost * 10.0**RANKING_DECIMALS), query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return query_idx[top_k], member_idx[top_k], cost[top_k]
