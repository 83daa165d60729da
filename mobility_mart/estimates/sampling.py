"""Random trip sampling and sample-based estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.measures import trip_seconds
from mobility_mart.operators.quantiles import exact_percentiles


def sample_trips(trips: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Take a Bernoulli sample of trips with a start time. Duplicates are sampled independently."""
    return drop_nulls(trips.sample(fraction, seed), "started_at")


def estimate_weekday_stats(sample: DataFrame, fraction: float) -> DataFrame:
    """Estimate the trip count and median duration in seconds per day of week."""
    durations = sample.select(
        F.dayofweek("started_at").alias("DayOfWeek"), trip_seconds().alias("seconds")
    )
    estimated_count = F.round(F.count("*") / fraction).cast("long")
    counts = durations.groupBy("DayOfWeek").agg(estimated_count.alias("approx_trips"))
    medians = exact_percentiles(
        durations, ["DayOfWeek"], "seconds", {"approx_median_seconds": 50}
    )
    return counts.join(medians.drop("n_rows"), "DayOfWeek", "left").orderBy("DayOfWeek")
