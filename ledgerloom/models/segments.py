"""Cluster customers by recency, frequency and monetary value (RFM).

Runs k-means from several initializations at once, with one aggregation over all points per iteration. MLlib's
initialization depends on partitioning and may leave clusters empty. This implementation uses hash-based seeding and
exact sums, so the segments depend only on the data.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import quantity_sum
from ledgerloom.workspace import materialize

FEATURE_EXPRESSIONS = {
    "x": "log1p(recency_days)",
    "y": "log1p(frequency)",
    "z": "log1p(greatest(double(monetary), 0))",
}

NUM_TRIALS = 12
MAX_ITERATIONS = 30
# Stop iterating when the relative decrease in the sum of squared distances falls below this threshold.
TOLERANCE = 0.005


def _standardize_features(rfm_df: DataFrame) -> DataFrame:
    points = rfm_df.withColumns(
        {feature: F.expr(formula) for feature, formula in FEATURE_EXPRESSIONS.items()}
    )
    agg_exprs = [
        F.array(
            quantity_sum(feature),
            quantity_sum(F.pow(feature, 2)),
            F.max(feature) - F.min(feature),
        )
        for feature in FEATURE_EXPRESSIONS
    ]
    count, *feature_stats = points.agg(
        F.expr("greatest(count(1), 1)"), *agg_exprs
    ).first()
    scaled_columns = {}
    for feature, (total, sum_squares, value_range) in zip(
        FEATURE_EXPRESSIONS, feature_stats, strict=True
    ):
        mean = total / count
        stddev = max(sum_squares / count - mean**2, 0) ** 0.5 or value_range
        scaled_columns[feature] = F.expr(
            f"({feature} - {mean}D) / {stddev}D" if value_range else "0D"
        )
    return points.withColumns(scaled_columns)


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per point and trial, with the nearest centroid as ``segment`` and its squared ``distance``."""
    centroids_column = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    distance_expr = " + ".join(
        f"({feature} - centre[{i}]) * ({feature} - centre[{i}])"
        for i, feature in enumerate(FEATURE_EXPRESSIONS)
    )
    return points.select(
        "*", F.posexplode(centroids_column).alias("trial", "centres")
    ).selectExpr(
        "*",
        f"transform(centres, centre -> {distance_expr}) AS distances",
        "array_min(distances) AS distance",
        "CAST(array_position(distances, distance) - 1 AS INT) AS segment",
    )


def _init_centroids(points: DataFrame, num_segments: int) -> np.ndarray:
    """Initialize each trial with k-means++, weighting all points by squared distance to their nearest centroid."""
    centroids = np.empty((NUM_TRIALS, 0, len(FEATURE_EXPRESSIONS)))
    for centroid_index in range(num_segments):
        uniform_expr = f"(shiftrightunsigned(xxhash64(trial, {centroid_index}, {', '.join(FEATURE_EXPRESSIONS)}), 11) + 1) / pow(2, 53)"
        sampled_point = F.expr(
            f"min(struct(-ln({uniform_expr}) / coalesce(distance, 1), array({', '.join(FEATURE_EXPRESSIONS)}) AS point)).point"
        )
        samples = (
            _assign_clusters(points, centroids)
            .filter("NOT distance <=> 0")
            .groupBy("trial")
            .agg(sampled_point)
            .collect()
        )
        if not samples:
            break
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sorted(samples)]], axis=1
        )
    return centroids


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all trials and return the lowest-cost centroids that leave no cluster empty."""
    best_centroids, best_cost = centroids[0], np.inf
    agg_exprs = [
        F.count("*"),
        quantity_sum("distance"),
        *map(quantity_sum, FEATURE_EXPRESSIONS),
    ]
    for _ in range(MAX_ITERATIONS if centroids.size else 0):
        totals = np.zeros((*centroids.shape[:2], len(agg_exprs)))
        for trial, segment, *cluster_stats in (
            _assign_clusters(points, centroids)
            .groupBy("trial", "segment")
            .agg(*agg_exprs)
            .collect()
        ):
            totals[trial, segment] = cluster_stats
        valid_trials = totals[..., 0].all(axis=1)
        centroids = centroids[valid_trials]
        totals = totals[valid_trials]
        costs = totals[..., 1].sum(axis=1)
        if not valid_trials.any() or costs.min() >= best_cost * (1 - TOLERANCE):
            break
        best_centroids = centroids[costs.argmin()]
        best_cost = costs.min()
        centroids = totals[..., 2:] / totals[..., :1]
    return best_centroids


def segment_customers(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` to the output of :func:`~ledgerloom.analytics.customers.compute_rfm_metrics`.

    Distances are computed on the log-transformed, standardized RFM metrics.
    """
    points = _standardize_features(materialize(rfm_df))
    clustered_df = _assign_clusters(
        points,
        _refine_centroids(points, _init_centroids(points, num_segments))[np.newaxis],
    )
    return clustered_df.select(*rfm_df.columns, "segment").withColumn(
        "monetary", F.expr("double(monetary)")
    )
