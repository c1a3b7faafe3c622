"""k-means for points on a bounded integer grid, such as incomes and scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    assert_true,
    col,
    element_at,
    explode,
    lit,
    sequence,
)

MAX_GRID_CELLS = 1_000_000


def grid_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    grid: range,
    n_init: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Cluster the rows, adding ``segment_no`` (1-based) and the cluster's ``center`` (an array).

    Every feature must lie in ``grid``. The input is first aggregated to a count per grid cell,
    which is lossless and bounded by the grid size regardless of row count. ``n_init`` independent
    k-means++ initializations then run to convergence on those counts as parallel tasks, and the
    centers with the lowest squared error are used to label the rows. The input is thus scanned
    twice in total, rather than once per iteration of each run, and the result is deterministic
    for a given ``seed``.
    """
    if len(grid) ** len(features) > MAX_GRID_CELLS:
        raise ValueError(
            "the grid is too large to count cell by cell; use pyspark.ml's KMeans"
        )
    features = list(features)

    def fit(cell_counts: pd.DataFrame) -> pd.DataFrame:
        cell_counts = cell_counts.sort_values(features)
        run_id = int(cell_counts["start"].iloc[0])
        points = cell_counts[features].to_numpy(float)
        weights = cell_counts["count"].to_numpy(float)
        centers = _init_centers(
            points, weights, k, np.random.default_rng([seed, run_id])
        )
        centers, error = _run_lloyd(points, weights, centers)
        return pd.DataFrame(
            {"error": [error], "start": [run_id], "centers": [centers.tolist()]}
        )

    in_bounds = (array_min(array(*features)) >= grid[0]) & (
        array_max(array(*features)) <= grid[-1]
    )
    best_run = (
        df.groupBy(*features)
        .count()
        .where(assert_true(in_bounds, f"a feature lies outside {grid}").isNull())
        .withColumn("start", explode(sequence(lit(1), lit(n_init))))
        .groupBy("start")
        .applyInPandas(fit, "error double, start int, centers array<array<double>>")
        .orderBy("error", "start")
        .first()
    )
    centers = sorted(best_run.centers) if best_run else [[0.0] * len(features)]
    return _label(df, features, centers)


def _label(df: DataFrame, features: list[str], centers: list[list[float]]) -> DataFrame:
    distances = array(
        *[
            sum((col(name) - coord) ** 2 for name, coord in zip(features, center))
            for center in centers
        ]
    )
    nearest = array_position(distances, array_min(distances)).cast("int")
    return df.withColumn("segment_no", nearest).withColumn(
        "center", element_at(lit(centers), col("segment_no"))
    )


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per center and one column per point."""
    return sum(
        (points[:, axis] - centers[:, [axis]]) ** 2 for axis in range(points.shape[1])
    )


def _init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centers, weighted by squared distance to the nearest existing center."""
    center_indices, sampling_weights = [], weights
    for _ in range(min(k, len(points))):
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[center_indices]
        ).min(axis=0)
    return points[center_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm to convergence and return the centers and their squared error.

    The loop terminates because every iteration that moves a center lowers the error. A run that
    produces an empty cluster returns an infinite error.
    """
    previous_error = np.inf
    while True:
        distances = _squared_distances(points, centers)
        labels, error = distances.argmin(axis=0), float(
            (weights * distances.min(axis=0)).sum()
        )
        cluster_weights = np.bincount(labels, weights, len(centers))
        if not cluster_weights.all():
            return centers, np.inf
        if error >= previous_error:
            return centers, error
        sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        centers = sums / cluster_weights[:, None]
        previous_error = error
