"""Cluster sellers into segments by order volume, on-time rate and delivery time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    log,
    stddev_pop,
    when,
)

from sellerhouse.ml.linear import load_parameters, save_parameters
from sellerhouse.model.parcels import mean_fulfillment_days, on_time_share
from sellerhouse.sources.parquet import pin


def build_seller_profiles(parcels: DataFrame, min_orders: int = 5) -> DataFrame:
    """Materialize order count, on-time rate and mean delivery days for sellers with enough history."""
    profiles = (
        parcels.where(isnotnull("seller_id"))
        .groupBy("seller_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            on_time_share().alias("on_time_rate"),
            mean_fulfillment_days().alias("avg_fulfillment_days"),
        )
    )
    return pin(
        profiles.where(
            (col("order_count") >= min_orders) & isnotnull("avg_fulfillment_days")
        )
    )


def fit_segments(
    profiles: DataFrame, model_dir: str, num_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means on standardised profiles and save the centroids in ascending order of volume."""
    moments = [
        array(avg(feature), _stable_stddev(feature)) for feature in _feature_columns()
    ]
    seller_count, *scaling = profiles.agg(count("*"), *moments).first()
    centroids = []
    if seller_count:
        training_data = profiles.select(
            array_to_vector(array(*_standardise_features(scaling))).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-2).fit(
            training_data
        )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    save_parameters(
        profiles.sparkSession, model_dir, scaling=scaling, centres=centroids
    )


def assign_segments(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Assign each profile to the ``segment`` with the nearest saved centroid."""
    parameters = load_parameters(profiles.sparkSession, model_dir)
    scaled_features = _standardise_features(parameters["scaling"])
    squared_distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid, strict=True))
            for centroid in parameters["centres"]
        )
    ).cast("array<double>")
    nearest_index = array_position(squared_distances, array_min(squared_distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def _feature_columns() -> list[Column]:
    return [log("order_count"), col("on_time_rate"), col("avg_fulfillment_days")]


def _stable_stddev(feature: Column) -> Column:
    """Return a population standard deviation aggregate that is exactly 0 for a constant column."""
    return when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)


def _standardise_features(scaling: list[list[float]]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_feature_columns(), scaling, strict=True)
    ]
