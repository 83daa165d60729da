"""Station clustering and rider segmentation with k-means."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import is_weekend
from mobility_mart.operators.clustering import k_means
from mobility_mart.sources.scratch import materialize


def cluster_stations(trips: DataFrame, k: int = 4) -> DataFrame:
    """Cluster start stations by hourly trip distribution, weighted by trip count."""
    hour = F.col("hour")
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")) - 1
    profiles = (
        drop_nulls(trips, "start_station_id", "started_at")
        .withColumn("hour", F.hour("started_at"))
        .groupBy("start_station_id")
        .agg(
            F.count("*").alias("n_trips"),
            F.array([F.count_if(hour == h) for h in range(24)]).alias("by_hour"),
        )
        .select(
            "start_station_id",
            "n_trips",
            peak_hour.cast("int").alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("n_trips")).alias(
                "features"
            ),
        )
    )
    return k_means(materialize(profiles, "station-profiles"), k, F.col("n_trips")).drop(
        "features"
    )


def segment_riders(
    trips: DataFrame, payments: DataFrame, as_of: date, k: int = 5
) -> DataFrame:
    """Cluster riders by trip count, weekend share, recency and spend."""
    usage = (
        drop_nulls(trips, "rider_id", "started_at")
        .groupBy("rider_id")
        .agg(
            F.count("*").alias("n_trips"),
            (F.count_if(is_weekend("started_at")) / F.count("*")).alias(
                "weekend_share"
            ),
            F.datediff(F.lit(as_of), F.max("started_at")).alias("idle_days"),
        )
    )
    spend = payments.groupBy("rider_id").agg(F.sum("payment_amount").alias("spend"))
    profiles = materialize(
        usage.join(spend, "rider_id", "left").fillna(0, "spend"), "rider-habits"
    )
    features = [
        F.log("n_trips"),
        F.col("weekend_share"),
        F.col("idle_days"),
        F.log1p(F.greatest("spend", F.lit(0))),
    ]
    features_df = profiles.withColumn(
        "features", _standardize_features(profiles, features)
    )
    return k_means(features_df, k).select(
        *profiles.columns, F.col("cluster").alias("segment")
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of features scaled to mean 0 and variance 1. Constant features become 0."""
    moments = df.agg(*[F.array(F.avg(f), F.stddev_pop(f)) for f in features]).first()
    return F.array(
        [
            (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
            for feature, (mean, stddev) in zip(features, moments)
        ]
    )
