"""Segment centers by their distribution of menu usage."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.counting import filter_not_null
from rollcall.runtime import run_concurrently, stage
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables

# k-means can converge to a poor local optimum, so run it with several seeds and keep the best model.
_KMEANS_RESTARTS = 4


def center_usage_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    num_segments: int = 4,
    min_events: int = 30,
    max_iterations: int = 300,
) -> DataFrame:
    """Return the per-menu event shares and ``segment`` of each center with at least ``min_events`` events.

    Runs k-means until the centroids converge, and warns if ``max_iterations`` is reached first.
    """
    events = filter_not_null(Tables(spark, source).log, "center", "menu").select(
        "event_id", "center", "menu"
    )
    menu_conditions = {
        f"{menu}_share": F.col("menu") == menu for menu in settings.post_menus
    }
    menu_conditions["other_share"] = ~F.col("menu").isin(*settings.post_menus)
    centers = stage(
        events.distinct()
        .groupBy(F.col("center").alias("center_id"))
        .agg(
            F.count("*").alias("event_count"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in menu_conditions.items()
            ),
        )
        .filter(F.col("event_count") >= min_events)
    )
    share_cols = list(menu_conditions)
    return centers.withColumn(
        "segment",
        _nearest_centroid(
            share_cols,
            _fit_centroids(centers, share_cols, num_segments, max_iterations),
        ),
    )


def _fit_centroids(
    centers: DataFrame, share_cols: Sequence[str], k: int, max_iterations: int
) -> list[list[float]]:
    """Run k-means on the distinct feature vectors, each weighted by its number of centers."""
    vector_counts = centers.groupBy(*share_cols).count()
    vectors = stage(
        vector_counts.select(
            array_to_vector(F.array(*share_cols)).alias("features"), "count"
        )
    )
    sample_rows = vectors.take(k + 1)
    if len(sample_rows) <= k:
        # Each distinct vector can be its own centroid, which gives zero cost.
        return sorted(row.features.toArray().tolist() for row in sample_rows)
    models = run_concurrently(
        centers.sparkSession,
        lambda seed: KMeans(
            k=k, weightCol="count", seed=seed, maxIter=max_iterations, tol=1e-9
        ).fit(vectors),
        range(_KMEANS_RESTARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        warnings.warn(
            f"The segments had not settled after {max_iterations} iterations",
            stacklevel=2,
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(
    share_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(share_cols, mean, strict=True)
            )
            for mean in centroids
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
