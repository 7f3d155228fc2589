"""Similarity search over float profile vectors and caller-supplied embeddings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    sqrt,
    stddev_samp,
    struct,
    transform,
)

from floatframe.functions.columns import with_optimizer_barrier
from floatframe.functions.numbers import array_sum
from floatframe.operators.fleet import VECTOR_LAYERS
from floatframe.operators.neighbours import find_nearest_neighbours
from floatframe.schemas import PARAMETERS
from floatframe.workspace import materialize

# In 12 dimensions, probing this many of the nearest cells gives well over 90% recall.
PROBED_CELLS = 32


def standardise_vectors(summaries: DataFrame) -> DataFrame:
    """Convert profile vectors to fleet-wide z-scores, using 0 for missing or zero-variance features."""
    vectors = materialize(summaries.select("float_id", "profile_vector"))
    features = [
        col("profile_vector")[index]
        for index in range(len(PARAMETERS) * len(VECTOR_LAYERS))
    ]
    stats = vectors.agg(
        *[struct(avg(feature), stddev_samp(feature)) for feature in features]
    ).first()
    z_scores = [
        (
            coalesce((feature - mean) / stddev, lit(0.0))
            if stddev and math.isfinite(stddev)
            else lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return vectors.select(col("float_id").alias("id"), array(*z_scores).alias("vector"))


def find_similar_floats(
    summaries: DataFrame, asked: DataFrame | None = None, k: int = 5, exact: bool = True
) -> DataFrame:
    """Return the ``k`` floats with the most similar profiles for each ``float_id`` in ``asked`` (default: all)."""
    vectors = standardise_vectors(summaries)
    query_flag = lit(True).alias("asked")
    if asked is None:
        items = vectors.select("*", query_flag)
    else:
        items = vectors.join(
            asked.select(col("float_id").alias("id"), query_flag).distinct(),
            "id",
            "left",
        )
    neighbours = find_nearest_neighbours(items, k, "euclidean", PROBED_CELLS, exact)
    return neighbours.toDF("float_id", "rank", "similar_float_id", "distance")


def find_similar_embeddings(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` items by cosine similarity for each finite, non-zero embedding with no null elements."""
    vectors = embeddings.select(
        col("vec_id").alias("id"), col("embedding").cast("array<double>").alias("raw")
    )
    # Null and non-finite elements propagate to the norm, so checking the norm validates every element.
    norm = with_optimizer_barrier(
        sqrt(array_sum(col("raw"), lambda element: element * element))
    )
    valid = vectors.withColumn("norm", norm).filter(
        (col("norm") > 0) & (col("norm") < math.inf)
    )
    normalised = transform("raw", lambda element: element / col("norm"))
    neighbours = find_nearest_neighbours(
        valid.withColumns({"vector": normalised, "asked": lit(True)}), k, "cosine"
    )
    return neighbours.withColumn("cost", 0.0 - col("cost")).toDF(
        "vec_id", "rank", "neighbour_id", "similarity"
    )
