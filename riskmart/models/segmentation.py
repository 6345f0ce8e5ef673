"""Customer segmentation by k-means clustering of web activity."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.frames import run_concurrently, filter_without_pushdown
from riskmart.sources.feeds import CLICK_MEASURES
from riskmart.sources.workspace import materialize

_RESTARTS = 3
"""A poor initialization can merge two real segments, so the best of several runs is kept."""

Centres = Sequence[Sequence[float]]


def _squared_distances(centres: Centres) -> Column:
    """Return an array column of a customer's squared distance to each centre."""
    distance_exprs = (
        " + ".join(
            f"({m} - {x}D) * ({m} - {x}D)" for m, x in zip(CLICK_MEASURES, centre)
        )
        for centre in centres
    )
    return F.array(*map(F.expr, distance_exprs))


def _assign_segments(points_df: DataFrame, centres: Centres) -> DataFrame:
    nearest_index = F.array_position("squares", F.array_min("squares")) - 1
    return points_df.withColumn("squares", _squared_distances(centres)).withColumn(
        "segment", nearest_index.cast("int")
    )


def _fit_kmeans_centres(points_df: DataFrame, num_segments: int) -> Centres:
    vectors_df = points_df.select(
        array_to_vector(F.array(*CLICK_MEASURES)).alias("features")
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, initSteps=3, maxIter=40)
        for seed in range(_RESTARTS)
    ]
    models = run_concurrently(
        points_df.sparkSession,
        [partial(kmeans.fit, vectors_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _relocate_empty_clusters(
    points_df: DataFrame, centres: Centres, num_segments: int
) -> tuple[Centres, Centres]:
    """Return the centres and means of up to ``num_segments`` non-empty clusters, as the data allows.

    K-means may leave a cluster empty. Its centre is then moved to the point farthest from its
    nearest centre.
    """
    while True:
        assigned_df = _assign_segments(points_df, centres)
        means = (
            assigned_df.groupBy("segment").agg(*map(F.mean, CLICK_MEASURES)).collect()
        )
        non_empty_clusters = sorted(means, key=lambda row: row.segment)
        centres = [centres[row.segment] for row in non_empty_clusters]
        if len(non_empty_clusters) < num_segments:
            min_sq_distance = F.array_min("squares")
            farthest = (
                assigned_df.filter(min_sq_distance > 0)
                .orderBy(min_sq_distance.desc())
                .select(*CLICK_MEASURES)
                .first()
            )
            if farthest:
                centres.append(list(farthest))
                continue
        return centres, [row[1:] for row in non_empty_clusters]


def segment_customers(clickstream_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each online customer's segment and their distance from the segment mean.

    Each customer is one point, the mean of their complete rows, regardless of their row count.
    """
    points_df = materialize(
        filter_without_pushdown(clickstream_df, F.col("clickstream_total").isNotNull())
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("row_count"),
            *(F.mean(m).alias(m) for m in CLICK_MEASURES),
        )
    )
    if points_df.isEmpty():
        centres = means = [[0.0] * len(CLICK_MEASURES)]
    else:
        centres, means = _relocate_empty_clusters(
            points_df, _fit_kmeans_centres(points_df, num_segments), num_segments
        )
    distance = F.sqrt(_squared_distances(means)[F.col("segment")]).alias("distance")
    return _assign_segments(points_df, centres).select(
        "customer_id", "row_count", "segment", distance
    )
