"""Exact top-k search by inner product, with cover trees over blocks of queries and blocks of data."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    ifnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from floatframe.llm import arrays
from floatframe.llm.columns import select_with_barrier
from floatframe.llm.cover_tree import (
    NO_SCORE,
    BoundingBall,
    CoverTree,
    DualTreeSearch,
    farthest_first_traversal,
)
from floatframe.operators.skew import (
    LookupTable,
    repartition_across_cores,
    top_k_per_key,
)
from floatframe.workspace import materialize, materialize_with_metrics

# Maximum number of top-level centres shared by both indexes, and the size of the sample they are chosen from.
MAX_CELLS, SAMPLE_VECTORS = 1024, 8192
# The inner product of two vectors fits in a long if both squared norms are below this limit.
MAX_SQUARED_NORM = 9.2e18
BLOCK_KEY = ("is_query", "cell", "part")
BLOCK_SCHEMA = "is_query boolean, cell long, part long, ball array<double>, tree binary"


def quantise_vector(vector: str | Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is null, non-finite or would overflow a long."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = select_with_barrier(
        df.select("id", col("vector").alias("given")), "id", vector=col("given")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.filter(col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    return valid_df.select(col("id").cast("long"), col("vector").cast("array<long>"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = arrays.from_lists(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _assign_cells(df: DataFrame, num_rows: int, dim: int, block_rows: int) -> DataFrame:
    """Assign each vector to its nearest top-level centre. Sampling affects only search speed, not results."""
    row_hash = xxhash64("id", "vector")
    sampled_df = df.filter(
        pmod(row_hash, lit(math.ceil(num_rows / SAMPLE_VECTORS))) == 0
    )
    sample = (
        sampled_df.orderBy(row_hash).limit(SAMPLE_VECTORS).select("vector").toArrow()
    )
    points = (
        _to_matrix(sample["vector"], dim).astype(np.float64)
        if len(sample)
        else np.zeros((1, dim))
    )
    centres = points[
        farthest_first_traversal(
            points, min(math.ceil(num_rows / block_rows), MAX_CELLS)
        )[0]
    ]

    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (
                _to_matrix(vectors, dim) @ centres.T - (centres**2).sum(axis=1) / 2
            ).argmax(axis=1)
        )

    return df.withColumn("cell", arrow_udf(find_nearest_centre, "long")("vector"))


def _build_index(df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return a cover tree per block and the highest cell id. Large cells split into blocks of about ``block_rows``."""
    df, metrics = materialize_with_metrics(
        df, count=count("*"), width=F.max(size("vector"))
    )
    num_rows = metrics["count"] or 1
    dim = metrics["width"] or 1
    assigned_df = _assign_cells(df, num_rows, dim, block_rows)
    cell_sizes = LookupTable(
        assigned_df.groupBy("is_query", "cell").count(),
        ["is_query", "cell"],
        counted_in="count",
    )
    salted_df = cell_sizes.join(assigned_df).withColumn(
        "part", pmod(xxhash64("id"), ceil(col("count") / block_rows))
    )

    def build_tree(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        tree = CoverTree.build(block["id"].to_numpy(), _to_matrix(block["vector"], dim))
        key_columns = {name: [value.as_py()] for name, value in zip(BLOCK_KEY, key)}
        return pa.table(
            key_columns | {"ball": [np.hstack(tree.ball(0))], "tree": [tree.to_bytes()]}
        )

    trees_df = (
        repartition_across_cores(salted_df, *BLOCK_KEY)
        .groupBy(*BLOCK_KEY)
        .applyInArrow(build_tree, BLOCK_SCHEMA)
    )
    blocks_df, metrics = materialize_with_metrics(
        trees_df, count=count("*"), last_cell=F.max("cell")
    )
    # The blocks are read several times, so coalesce to avoid running more tasks than there are blocks.
    return blocks_df.coalesce(metrics["count"] or 1), metrics["last_cell"] or 0


def _survives_pruning(
    query_balls: pa.Array, data_balls: pa.Array, floors: pa.Array
) -> pa.Array:
    """Return whether each block pair's root bounding balls allow a score that reaches the pruning threshold."""

    def parse_balls(column: pa.Array) -> Iterator[BoundingBall]:
        return (
            BoundingBall(row[:-2], row[-2], row[-1])
            for row in column.to_numpy(zero_copy_only=False)
        )

    upper_bounds = [
        query.highest_score(data)
        for query, data in zip(parse_balls(query_balls), parse_balls(data_balls))
    ]
    return pa.array(np.array(upper_bounds) >= floors.to_numpy(), pa.bool_())


def _iter_searches(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[tuple[dict, DualTreeSearch]]:
    for batch in batches:
        for i in range(len(batch)):
            (pair,) = batch[i : i + 1].to_pylist()
            query_tree = CoverTree.from_bytes(pair["query_tree"])
            data_tree = CoverTree.from_bytes(pair["tree"])
            lower_bounds = np.array(
                pair.get("floors") or [NO_SCORE] * len(query_tree.ids)
            )
            yield pair | {"query_ids": query_tree.ids}, DualTreeSearch(
                query_tree, data_tree, k, lower_bounds, skip_own_id
            )


def top_k_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for each query's ``k`` largest inner products with the data.

    Both inputs have an ``id`` and an integer ``vector``. They are partitioned into the same spatial cells, and each
    block of a cell is indexed by a cover tree. A first pass within each query's own cell finds a lower bound on its kth
    score. A pair of blocks is then searched only if their covering radii allow a score that reaches the query block's
    smallest lower bound, and the same rule prunes node pairs within them. Unstructured high-dimensional vectors allow
    little pruning; the result is still exact, and no task holds more than two blocks.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all. Rows are dropped if their
    id or vector is null, or if the vector contains a null or has a norm large enough to overflow a score. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Empty input
    returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    combined_df = (
        _filter_valid_vectors(queries_df)
        .select("*", lit(True).alias("is_query"))
        .union(_filter_valid_vectors(data_df).select("*", lit(False)))
    )
    query_id = when(col("is_query"), col("id")).alias("asker")
    deduplicated_df = combined_df.groupBy("is_query", "id").agg(
        F.min("vector").alias("vector"), query_id
    )
    # Identical vectors tie, so keep only the first k, plus one in case the query's own id is among them.
    candidates_df = top_k_per_key(deduplicated_df, ["asker", "vector"], ["id"], k + 1)
    blocks_df, last_cell = _build_index(candidates_df.drop("asker", "rank"), block_rows)
    block_columns = ("cell", "part", "ball", "tree")
    query_blocks_df = blocks_df.filter("is_query").select(
        *(col(name).alias(f"query_{name}") for name in block_columns)
    )
    data_blocks_df = blocks_df.filter("NOT is_query").select(*block_columns)
    query_key = ["query_cell", "query_part"]
    data_key = ["cell", "part"]

    def find_lower_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair, search in _iter_searches(batches, k, skip_own_id):
            search.run()
            yield pa.record_batch(
                {name: [pair[name]] for name in query_key} | {"floors": [search.floors]}
            )

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, search in _iter_searches(batches, k, skip_own_id):
            positions, ids, scores = search.run()
            yield pa.record_batch(
                {"query_id": pair["query_ids"][positions], "id": ids, "score": scores}
            )

    block_counts_df = data_blocks_df.groupBy("cell").agg(
        (F.max("part") + 1).alias("parts")
    )
    same_cell_df = query_blocks_df.withColumn("cell", col("query_cell")).join(
        block_counts_df, "cell"
    )
    same_cell_df = same_cell_df.withColumn(
        "part", col("query_part") % col("parts")
    ).join(data_blocks_df, data_key)
    lower_bounds_df = repartition_across_cores(same_cell_df, *query_key).mapInArrow(
        find_lower_bounds, "query_cell long, query_part long, floors array<long>"
    )
    query_blocks_df = materialize(
        query_blocks_df.join(lower_bounds_df, query_key, "left")
    ).coalesce(blocks_df.rdd.getNumPartitions())

    # Prune block pairs using only their root bounding balls, then join the full trees to the remaining pairs.
    min_lower_bound = ifnull(array_min("floors"), lit(NO_SCORE))
    roots_df = query_blocks_df.select(
        *query_key, "query_ball", min_lower_bound.alias("floor")
    )
    roots_df = roots_df.withColumn("cell", explode(sequence(lit(0), lit(last_cell))))
    is_candidate = arrow_udf(_survives_pruning, "boolean").asNondeterministic()(
        "query_ball", "ball", "floor"
    )
    pairs_df = (
        roots_df.join(data_blocks_df.drop("tree"), "cell")
        .filter(is_candidate)
        .select(*query_key, *data_key)
    )
    tree_pairs_df = repartition_across_cores(
        pairs_df.join(query_blocks_df, query_key).join(data_blocks_df, data_key),
        *query_key,
        *data_key,
    )
    matches_df = tree_pairs_df.select("query_tree", "floors", "tree").mapInArrow(
        find_top_k, "query_id long, id long, score long"
    )
    return top_k_per_key(matches_df, ["query_id"], [desc("score"), "id"], k).select(
        "query_id", "rank", "id", "score"
    )
