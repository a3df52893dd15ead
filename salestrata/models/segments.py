"""Segment customers by purchase recency, frequency and volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from salestrata.models.training import MODEL_PARAM_DECIMALS, build_weighted_examples
from salestrata.reports.buyers import filter_attributed_sales
from salestrata.sources.scratch import materialize

FEATURES = ("recency_days", "active_days", "total_quantity")


def segment_customers(
    sales_df: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each customer's features and `segment`, numbered by ascending purchase volume.

    Segments are k-means clusters of the log-transformed features, each scaled to unit variance.
    """
    customers_df = materialize(
        filter_attributed_sales(sales_df)
        .groupBy("customer_id")
        .agg(
            F.max("sales_date").alias("last_date"),
            count_distinct("sales_date").cast("int").alias("active_days"),
            F.sum("total_quantity").alias("total_quantity"),
        )
    )
    latest_date = lit(customers_df.agg(F.max("last_date")).first()[0]).cast("date")
    features_df = customers_df.withColumn(
        "recency_days", datediff(latest_date, "last_date")
    )
    scaled_features = _scale_features(features_df)
    centroids = _fit_centroids(features_df, scaled_features, num_segments, seed)
    return features_df.select(
        "customer_id",
        *FEATURES,
        _nearest_centroid(scaled_features, centroids).alias("segment")
    )


def _scale_features(features_df: DataFrame) -> list[Column]:
    log_features = [log1p(name) for name in FEATURES]
    moments = [struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    scaled_features = []
    for feature, (mean, stddev) in zip(
        log_features, features_df.agg(*moments).first(), strict=True
    ):
        stddev = round(stddev or 0, MODEL_PARAM_DECIMALS)
        scaled_features.append(
            (feature - round(mean, MODEL_PARAM_DECIMALS)) / stddev
            if stddev
            else lit(0.0)
        )
    return scaled_features


def _fit_centroids(
    features_df: DataFrame, scaled_features: list[Column], num_segments: int, seed: int
) -> list[list[float]]:
    examples_df, num_examples = build_weighted_examples(features_df, FEATURES)
    if num_examples < 2:
        return [[0.0] * len(FEATURES)]
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="weight", maxIter=100, tol=0.005
    )
    model = kmeans.fit(
        examples_df.withColumn("features", array_to_vector(array(*scaled_features)))
    )
    centroids = [
        centroid.round(MODEL_PARAM_DECIMALS).tolist()
        for centroid in model.clusterCenters()
    ]
    return sorted(centroids, key=lambda centroid: centroid[::-1])


def _nearest_centroid(
    scaled_features: list[Column], centroids: list[list[float]]
) -> Column:
    def distance_struct(index: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            (x - c) ** 2 for x, c in zip(scaled_features, centroid, strict=True)
        )
        return struct(squared_distance.alias("distance"), lit(index).alias("number"))

    return array_min(array(*[distance_struct(*pair) for pair in enumerate(centroids)]))[
        "number"
    ]
