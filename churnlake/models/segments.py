"""K-means customer segmentation by tenure and spending.

Spark first bins the points into a grid of bounded size. Clustering the grid cells gives good
initial centroids, so k-means usually converges in two passes over the points. Unlike MLlib's
estimator, initialisation is deterministic: the same rows always produce the same segments.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnlake.functions.numbers import clamp, is_finite
from churnlake.schemas import MEASURE_COLUMNS
from churnlake.sources.scratch import cached

Centroids = Sequence[Sequence[float]]

_Z_SCORE_COLUMNS = tuple(f"_{name}_score" for name in MEASURE_COLUMNS)
# Grid extent in standard deviations from the mean, and cells per standard deviation on each axis.
_GRID_MAX_Z_SCORE = 4.0
_GRID_STEPS = (32, 4, 4)
# K-means has converged once at most this fraction of points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_PASSES = 200


def with_segments(gold_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a 1-based `segment_no`, by ascending mean tenure; null if a charge is not finite."""
    has_finite_charges = is_finite(F.col("monthlycharges")) & is_finite(
        F.col("totalcharges")
    )
    with cached(
        gold_df.filter(has_finite_charges).select(*MEASURE_COLUMNS)
    ) as measures_df:
        z_scores = _compute_z_scores(measures_df)
        segment_no = _fit_segments(
            measures_df.withColumns(z_scores).select(*_Z_SCORE_COLUMNS), num_segments
        )
    standardised_df = gold_df.withColumns(z_scores)
    return standardised_df.withColumn(
        "segment_no", F.when(has_finite_charges, segment_no)
    ).drop(*_Z_SCORE_COLUMNS)


def _compute_z_scores(measures_df: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each measure, or 0 for a constant measure."""
    means, stddevs = measures_df.agg(
        F.array(*map(F.avg, MEASURE_COLUMNS)), F.array(*map(F.stddev, MEASURE_COLUMNS))
    ).first()
    return {
        axis: (
            (F.col(name) - mean) / stddev if 0 < (stddev or 0) < np.inf else F.lit(0.0)
        )
        for axis, name, mean, stddev in zip(
            _Z_SCORE_COLUMNS, MEASURE_COLUMNS, means, stddevs
        )
    }


def _fit_segments(points_df: DataFrame, num_clusters: int) -> Column:
    """Run k-means and return an expression for each point's segment number."""
    cell_keys = [
        F.floor(clamp(F.col(axis), _GRID_MAX_Z_SCORE) * n)
        for axis, n in zip(_Z_SCORE_COLUMNS, _GRID_STEPS)
    ]
    cells = _summarise_clusters(points_df, cell_keys)
    if not cells:
        return F.lit(None).cast("int")
    assignment = _nearest_centroid(_cluster_cells(cells, num_clusters))
    clusters = _summarise_clusters(points_df, [assignment.alias("cluster")])
    for _ in range(_MAX_PASSES):
        segment_no = F.array_position(F.lit([c.cluster for c in clusters]), assignment)
        centroids = [cluster.centre for cluster in clusters]
        while len(centroids) < num_clusters and (
            new_centroid := _find_farthest_point(points_df, centroids)
        ):
            centroids.append(new_centroid)
        next_assignment = _nearest_centroid(centroids)
        next_clusters = _summarise_clusters(
            points_df.withColumn("cluster", next_assignment),
            ["cluster"],
            F.count_if(F.col("cluster") != segment_no).alias("moved"),
        )
        reassigned_fraction = sum(c.moved for c in next_clusters) / sum(
            c.size for c in next_clusters
        )
        if (
            len(clusters) == len(centroids)
            and reassigned_fraction <= _CONVERGENCE_TOLERANCE
        ):
            return segment_no.cast("int")
        assignment, clusters = next_assignment, next_clusters
    raise ArithmeticError(f"the segments did not settle in {_MAX_PASSES} passes")


def _summarise_clusters(
    points_df: DataFrame, group_keys: Sequence[Column | str], *extra_aggs: Column
) -> list[Row]:
    """Collect the `centre` and `size` of each group of points, sorted by ascending mean tenure."""
    centroid = F.array(*map(F.avg, _Z_SCORE_COLUMNS)).alias("centre")
    summary_df = points_df.groupBy(*group_keys).agg(
        centroid, F.count("*").alias("size"), *extra_aggs
    )
    return sorted(
        summary_df.collect(), key=lambda row: np.round(row.centre, 9).tolist()
    )


def _cluster_cells(cells: Sequence[Row], num_clusters: int) -> Centroids:
    """Run Lloyd's algorithm on the cells from a quantile split of each axis; keep the best run."""
    coordinates = np.array([c.centre for c in cells])
    sizes = np.array([c.size for c in cells])
    candidates = []
    for order in np.argsort(coordinates.round(9).T, kind="stable"):
        assignments = np.empty(len(cells), dtype=int)
        assignments[order] = (
            num_clusters * (np.cumsum(sizes[order]) - sizes[order] / 2) // sizes.sum()
        )
        for _ in range(_MAX_PASSES):
            cluster_masks = [
                assignments == cluster_id for cluster_id in np.unique(assignments)
            ]
            centroids = np.array(
                [
                    np.average(coordinates[mask], 0, sizes[mask])
                    for mask in cluster_masks
                ]
            )
            distances = ((coordinates[:, None] - centroids) ** 2).sum(axis=2)
            previous_assignments, assignments = assignments, distances.argmin(axis=1)
            if np.array_equal(previous_assignments, assignments):
                break
        candidates.append((sizes @ distances.min(axis=1), centroids.tolist()))
    return min(candidates)[1]


def _squared_distances(centroids: Centroids) -> Column:
    squared_diffs = [
        [f"power({a} - {x!r}D, 2)" for a, x in zip(_Z_SCORE_COLUMNS, centroid)]
        for centroid in centroids
    ]
    return F.array(*(F.expr(" + ".join(terms)) for terms in squared_diffs))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the 1-based index of the centroid nearest to each point."""
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances))


def _find_farthest_point(
    points_df: DataFrame, centroids: Centroids
) -> list[float] | None:
    """Return the point farthest from the centroids; None unless distinct points outnumber them."""
    if points_df.distinct().limit(len(centroids) + 1).count() <= len(centroids):
        return None
    distance = F.array_min(_squared_distances(centroids))
    return (
        points_df.agg(
            F.max(F.struct(distance, F.array(*_Z_SCORE_COLUMNS).alias("point")))
        )
        .first()[0]
        .point
    )
