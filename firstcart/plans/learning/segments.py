"""Behavioral segmentation of store-only customers, as an alternative to ID-based audiences."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from firstcart.plans.analytics.spending import store_only_customers
from firstcart.settings import AS_OF
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize

FEATURE_COLUMNS = ("spend", "visits", "recency_days")

_POINTS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def non_buyer_segments(
    spark: SparkSession, source: Source, as_of: date = AS_OF, segments: int = 5
) -> DataFrame:
    """Assign each store-only customer a k-means ``segment``, numbered by ascending spend.

    The three features are log-transformed and standardized so that they have equal weight.
    """
    customers = store_only_customers(Tables(spark, source), as_of).filter(
        "recency_days IS NOT NULL"
    )
    customers = materialize(customers, "store-only")
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    ]
    customer_count, means, stddevs = customers.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not customer_count:
        return customers.withColumn("segment", lit(1))
    scaled = [
        (x - mean) / (stddev or 1.0)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]
    features = array_to_vector(array(*scaled))

    # K-means initialization samples by row position, so partition and sort by feature values for
    # deterministic results. Customers with identical features collapse into one weighted point.
    points = (
        customers.groupBy(*FEATURE_COLUMNS)
        .count()
        .repartition(
            max(_MIN_TASKS, customer_count // _POINTS_PER_TASK), *FEATURE_COLUMNS
        )
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .withColumn("features", features)
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=segments, weightCol="count", seed=0, maxIter=100, tol=0.01, solver="row"
    )
    model = kmeans.fit(points)

    centers = [tuple(center) for center in model.clusterCenters()]
    segment_numbers = [sorted(centers).index(center) + 1 for center in centers]
    predictions = model.transform(customers.withColumn("features", features))
    return predictions.select(
        *customers.columns, lit(segment_numbers)[col("prediction")].alias("segment")
    )
