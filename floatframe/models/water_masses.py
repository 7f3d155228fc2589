"""Identify water masses using k-means clustering on standardised temperature and salinity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_samp,
    struct,
)

from floatframe.operators.profiles import levels
from floatframe.operators.readings import filter_by_parameter, filter_by_quality
from floatframe.schemas import LEVEL_KEY
from floatframe.sources import editions

FEATURE_COLUMNS = ("temperature_celsius", "salinity_psu")
# The fit has converged once every centroid is within this many standard deviations of its cluster mean.
TOLERANCE = 0.02
# Number of restarts on the histogram, and maximum iterations for each. The best run is then refined to convergence.
STARTS, TRIAL_PASSES = 16, 100
_CELLS_PER_DEVIATION = 20

Scaling = list[tuple[float, float]]


def pair_temperature_salinity(readings: DataFrame) -> DataFrame:
    """Return the quality-filtered levels that have both temperature and salinity."""
    return (
        levels(
            filter_by_quality(filter_by_parameter(readings, "temperature", "salinity"))
        )
        .select(*LEVEL_KEY, *FEATURE_COLUMNS)
        .dropna()
    )


def train(train_df: DataFrame, model_dir: str, k: int = 6) -> None:
    """Fit at most ``k`` centroids and save them with the scaling parameters. ``train_df`` should be materialized.

    A single k-means run can end in a poor local optimum, and each restart would scan the table many times. Restarts
    therefore run on a histogram of bounded size, and only the best result is refined on the full dataset.
    """
    moments = train_df.agg(
        *[struct(avg(name), stddev_samp(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaling = [(mean or 0.0, stddev or 0.0) for mean, stddev in moments]
    z_scores = _standardise_features(scaling)

    def collect_group_means(*keys: Column) -> np.ndarray:
        groups = train_df.groupBy(*keys).agg(*[avg(z) for z in z_scores], count("*"))
        return np.array(sorted(groups.collect())).reshape(
            -1, len(keys) + len(FEATURE_COLUMNS) + 1
        )[:, len(keys) :]

    # Bins widen exponentially away from the mean, so even a trillion rows span only about 600 bins per axis.
    histogram = collect_group_means(
        *[floor(asinh(z) * _CELLS_PER_DEVIATION) for z in z_scores]
    )
    centroids = (
        _best_initial_centroids(histogram[:, :-1], histogram[:, -1], k)
        if len(histogram)
        else np.zeros((1, len(FEATURE_COLUMNS)))
    )
    # The loop terminates because every iteration that moves a centroid lowers the within-cluster sum of squares.
    while len(histogram):
        means = collect_group_means(_nearest_centroid(z_scores, centroids.tolist()))[
            :, :-1
        ]
        if (
            means.shape == centroids.shape
            and np.linalg.norm(means - centroids, axis=1).max() <= TOLERANCE
        ):
            break
        centroids = means
    editions.publish(
        train_df.sparkSession,
        model_dir,
        lambda path: None,
        scaling=scaling,
        centres=centroids.tolist(),
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the nearest saved centroid's index as ``cluster``, and its coordinates in original units."""
    metadata = editions.get_current_edition(df.sparkSession, model_dir).details
    scaling = metadata["scaling"]
    centroids = metadata["centres"]
    centroid_columns = {
        name: lit([mean + stddev * centroid[axis] for centroid in centroids])[
            col("cluster")
        ]
        for axis, (name, (mean, stddev)) in enumerate(
            zip(("centre_temperature", "centre_salinity"), scaling)
        )
    }
    return df.withColumn(
        "cluster", _nearest_centroid(_standardise_features(scaling), centroids)
    ).withColumns(centroid_columns)


def _standardise_features(scaling: Scaling) -> list[Column]:
    factors = [(mean, 1 / stddev if stddev else 0.0) for mean, stddev in scaling]
    return [
        (col(name) - mean) * factor
        for name, (mean, factor) in zip(FEATURE_COLUMNS, factors)
    ]


def _nearest_centroid(z_scores: list[Column], centroids: list[list[float]]) -> Column:
    squared_distances = array(
        *[
            sum((z - coord) * (z - coord) for z, coord in zip(z_scores, centroid))
            for centroid in centroids
        ]
    )
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )


def _best_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the centroids of the best of several weighted k-means++ runs, sorted by ascending temperature."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, axis, None] - centroids[:, axis]) ** 2
            for axis in range(points.shape[1])
        )

    def run_kmeans() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while (
            len(centroids) < k
            and (
                sampling_weights := weights * squared_distances(centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(TRIAL_PASSES):
            _, assignments = np.unique(
                squared_distances(centroids).argmin(axis=1), return_inverse=True
            )
            sums = np.column_stack(
                [np.bincount(assignments, weights * column) for column in points.T]
            )
            previous = centroids
            centroids = sums / np.bincount(assignments, weights)[:, None]
            if previous.shape == centroids.shape and np.allclose(
                previous, centroids, atol=TOLERANCE / 10
            ):
                break
        return centroids

    best = min(
        (run_kmeans() for _ in range(STARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return best[best[:, 0].argsort()]
