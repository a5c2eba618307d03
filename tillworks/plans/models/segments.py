"""Customer segmentation using k-means clustering on the customer summary measures."""

from collections.abc import Sequence
from functools import partial
from operator import itemgetter

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
)

from tillworks.concurrency import run_concurrently
from tillworks.plans.reports.customers import compute_customer_measures
from tillworks.sources.tables import TableSource
from tillworks.storage.workspace import materialize

MEASURES = ("order_num", "total_spend", "product_num")
SCALED_COLUMNS = tuple(f"{measure}_z" for measure in MEASURES)
RESTARTS = 4


def customer_segments(
    spark: SparkSession, source: TableSource, segments: int = 5
) -> DataFrame:
    """Return the customer summary with a `segment` column, numbered from 0 by ascending spend.

    The features are ln(1 + max(x, 0)) of each measure, standardised across all customers.
    """
    customers = materialize(
        compute_customer_measures(spark, source), "customer-measures"
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    points = _standardise(customers)
    centres = _find_centres(
        materialize(points.groupBy(*SCALED_COLUMNS).count(), "points"), segments
    )
    centres.sort(key=itemgetter(MEASURES.index("total_spend")))
    distances = array(*map(_squared_distance, centres))
    nearest_centre_index = array_position(distances, array_min(distances)) - 1
    return points.select(
        *customers.columns, nearest_centre_index.cast("int").alias("segment")
    )


def _standardise(customers: DataFrame) -> DataFrame:
    log_features = {
        name: expr(f"log1p(greatest({measure}, 0))")
        for name, measure in zip(SCALED_COLUMNS, MEASURES)
    }
    stats = customers.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features.values())
    )
    scaled_features = {
        name: (log_features[name] - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(SCALED_COLUMNS, stats.first())
    }
    return customers.withColumns(scaled_features)


def _find_centres(points: DataFrame, segments: int) -> list[Sequence[float]]:
    """Return the centres of the lowest-cost k-means run on distinct points weighted by `count`."""
    sample_points = points.select(*SCALED_COLUMNS).take(segments + 1)
    if len(sample_points) <= segments:
        return sample_points
    features = points.select(
        array_to_vector(array(*SCALED_COLUMNS)).alias("features"), "count"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, weightCol="count", maxIter=100, tol=0.005, seed=seed
        )
        return kmeans.fit(features)

    models = run_concurrently(
        points.sparkSession, [partial(fit_kmeans, seed) for seed in range(RESTARTS)]
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _squared_distance(centre: Sequence[float]) -> Column:
    return sum(
        (col(name) - float(coordinate)) ** 2
        for name, coordinate in zip(SCALED_COLUMNS, centre)
    )
