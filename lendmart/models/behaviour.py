"""Customer segmentation and principal component analysis on the anonymous clickstream features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, total
from lendmart.operators.moments import compute_pairwise_moments
from lendmart.runtime import (
    coalesce_for_iteration,
    create_local_dataframe,
    materialize_with_count,
)
from lendmart.schemas import CLICK_MEASURES

MAX_ITERATIONS = 200

# K-means has converged once no centroid moves by more than this.
TOLERANCE = 1e-4

# Loadings this close in magnitude are treated as tied when choosing a component's sign.
TIE_TOLERANCE = 1e-9

Centroids = Sequence[Sequence[float]]


def segment_customers(
    clickstream_df: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers by k-means on their feature means, returning each one's segment and distance to its centroid.

    Customers with a feature that is null in all their rows are excluded.
    """
    means_expr = (
        f"array({', '.join(f'avg({name})' for name in CLICK_MEASURES)}) AS point"
    )
    points_df = (
        clickstream_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS row_count"), F.expr(means_expr))
        .filter("array_size(array_compact(point)) = array_size(point)")
    )
    points_df, customer_count = materialize_with_count(points_df, "points")
    if customer_count == 0:
        return points_df.selectExpr(
            "customer_id", "row_count", "1 AS segment", "0D AS distance"
        )

    points_df = coalesce_for_iteration(points_df, customer_count)
    # MLlib's block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        initSteps=3,
        solver="row",
    )
    initial_centroids = kmeans.fit(
        points_df.select(array_to_vector(F.col("point")).alias("features"))
    ).clusterCenters()
    centroids, segment_means = _refine_centroids(
        points_df,
        sorted(centroid.tolist() for centroid in initial_centroids),
        num_segments,
    )
    return _assign_segments(points_df, centroids).selectExpr(
        "customer_id",
        "row_count",
        "segment",
        f"sqrt(element_at({_squared_distances_sql(segment_means)}, segment)) AS distance",
    )


def compute_principal_components(
    clickstream_df: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute the top principal components of the rows with no missing features, centred but not scaled.

    Each component's sign is chosen so its largest loading is positive. Returns no rows if total variance is zero.
    """
    covariance = np.zeros((len(CLICK_MEASURES), len(CLICK_MEASURES)))
    rows_used = 0
    for pair in compute_pairwise_moments(
        clickstream_df.dropna(subset=list(CLICK_MEASURES)), CLICK_MEASURES
    ).collect():
        i = CLICK_MEASURES.index(pair.column_a)
        j = CLICK_MEASURES.index(pair.column_b)
        rows_used = pair.pair_rows
        covariance[i, j] = covariance[j, i] = (
            pair.products / (rows_used - 1) if pair.varies else 0.0
        )

    loadings = []
    if total_variance := float(covariance.trace()):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component in range(1, num_components + 1):
            variance = max(float(eigenvalues[-component]), 0.0)
            vector = eigenvectors[:, -component]
            largest_index = np.argmax(
                np.abs(vector) >= np.abs(vector).max() - TIE_TOLERANCE
            )
            for name, loading in zip(
                CLICK_MEASURES, vector * np.sign(vector[largest_index])
            ):
                loadings.append(
                    (
                        component,
                        name,
                        float(loading),
                        variance,
                        variance / total_variance,
                        rows_used,
                    )
                )
    schema = "component int, feature string, loading double, variance double, variance_share double, rows_used bigint"
    return create_local_dataframe(clickstream_df.sparkSession, loadings, schema)


def _refine_centroids(
    points_df: DataFrame, centroids: Centroids, num_segments: int
) -> tuple[Centroids, Centroids]:
    """Iterate to convergence and return the final centroids and the mean of the points assigned to each.

    MLlib can leave a segment empty. It is then reinitialised at the point farthest from its nearest centroid.
    """
    mean_expr = F.expr(
        f"array({', '.join(f'avg(point[{index}])' for index in range(len(CLICK_MEASURES)))}) AS mean"
    )
    for _ in range(MAX_ITERATIONS):
        summary_df = (
            _assign_segments(points_df, centroids)
            .groupBy("segment")
            .agg(mean_expr, F.expr("max(struct(gap, point)) AS worst"))
        )
        non_empty_segments = sorted(summary_df.collect())
        means = [row.mean for row in non_empty_segments]
        farthest = max(row.worst for row in non_empty_segments)
        if len(non_empty_segments) < num_segments and farthest.gap > TOLERANCE**2:
            centroids = [*means, farthest.point]
        elif (
            len(non_empty_segments) == len(centroids)
            and np.abs(np.subtract(means, centroids)).max() <= TOLERANCE
        ):
            return centroids, means
        else:
            centroids = means
    raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} iterations")


def _assign_segments(points_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add `segment`, the 1-based index of the nearest centroid, and `gap`, the squared distance to it."""
    return points_df.withColumn(
        "gaps", F.expr(_squared_distances_sql(centroids))
    ).selectExpr(
        "* EXCEPT (gaps)",
        "array_min(gaps) AS gap",
        "int(array_position(gaps, array_min(gaps))) AS segment",
    )


def _squared_distances_sql(centroids: Centroids) -> str:
    distance_exprs = (
        total(
            f"pow(point[{index}] - ({literal(coordinate)}), 2)"
            for index, coordinate in enumerate(centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"
