"""The gold trip table and the denormalized tables used by reports.

Facts are inner-joined to riders and the calendar, so facts with an unknown rider or a date outside
the calendar are dropped, and a duplicated rider id counts its facts once per rider row. Tables
repeat those facts. Reports store the multiplicity in a ``copies`` column instead, which avoids
many-to-many fan-out when an id is duplicated on both sides.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.functions.measures import (
    age_at_account_start,
    age_on,
    relation_type,
    trip_minutes,
)
from mobility_mart.operators.skew import estimated_bytes, lookup_join
from mobility_mart.schemas import GOLD_TRIPS, PAYMENTS
from mobility_mart.sources.scratch import materialize

# Calendar size is independent of fact volume, so always broadcast up to about a century of dates.
_SMALL_CALENDAR_BYTES = 2 << 20
_SENTINEL_DATE_SQL = "DATE '0000-01-01'"


def rider_age(as_of: date | None) -> Column:
    """Return ``rider_age``, computed on ``as_of`` (default today) rather than the trip date."""
    return age_on(F.lit(as_of) if as_of else F.current_date()).alias("rider_age")


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min`` to typed trips."""
    return trips.withColumn("trip_duration_min", trip_minutes())


def build_gold_trips(
    trips: DataFrame, riders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Enrich typed trips with duration and rider age, emitting one row per matching rider row."""
    ages = riders.select("rider_id", rider_age(as_of))
    joined = lookup_join(trips, ages, ["rider_id"], spread_by="trip_id")
    return with_duration(joined).select(GOLD_TRIPS.fieldNames())


def count_rider_rows(riders: DataFrame, *attributes: Column) -> DataFrame:
    """Count rows as ``rider_rows``, grouped by rider id and the named ``attributes``."""
    return riders.groupBy("rider_id", *attributes).agg(F.count("*").alias("rider_rows"))


def weight_by_rider_rows(
    facts: DataFrame, riders: DataFrame, *attributes: Column
) -> DataFrame:
    """Join facts to riders, adding named rider ``attributes`` and the match count as ``copies``."""
    joined = lookup_join(facts, count_rider_rows(riders, *attributes), ["rider_id"])
    return joined.withColumnRenamed("rider_rows", "copies")


def scale_by_rider_rows(
    totals: DataFrame, riders: DataFrame, sum_columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Multiply typed-trip ``sum_columns`` by each rider's row count to match gold's fan-out.

    ``totals`` has few rows per rider, so this join has no hot keys and shuffles no trip rows.
    """
    joined = totals.join(count_rider_rows(riders), "rider_id", how)
    scaled = joined.withColumns(
        {name: F.col(name) * F.col("rider_rows") for name in sum_columns}
    )
    return scaled.select(totals.columns)


def build_weighted_trips(
    trips: DataFrame, riders: DataFrame, *attributes: Column
) -> DataFrame:
    """Build a weighted substitute for gold trips, for reports run directly on typed trips."""
    return with_duration(weight_by_rider_rows(trips, riders, *attributes))


def counted_minutes(trips: DataFrame) -> Column:
    """Return the weighted minutes of each gold trip row, including rows with a null trip id."""
    return F.zeroifnull("trip_duration_min") * _row_weight(trips)


def counted_trips(trips: DataFrame) -> Column:
    """Return the weighted trip count of each gold trip row, or 0 if its trip id is null."""
    return F.when(F.col("trip_id").isNotNull(), _row_weight(trips)).otherwise(0)


def sum_trip_minutes(trips: DataFrame) -> Column:
    """Return an aggregate expression that sums :func:`counted_minutes`."""
    return F.sum(counted_minutes(trips))


def sum_trip_counts(trips: DataFrame) -> Column:
    """Return an aggregate expression that sums :func:`counted_trips`."""
    return F.sum(counted_trips(trips))


def join_calendar(
    facts: DataFrame, timestamp_column: str, dates: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join facts to the calendar by date, adding ``CalendarDate`` and ``columns``."""
    # For a nullable join key, Spark adds a not-null filter that would parse every timestamp twice.
    date_key = F.coalesce(F.to_date(timestamp_column), F.expr(_SENTINEL_DATE_SQL))
    dated_facts = facts.withColumn("CalendarDate", date_key)
    date_dim = dates.select("CalendarDate", *columns)
    if estimated_bytes(date_dim) <= _SMALL_CALENDAR_BYTES:
        return dated_facts.join(F.broadcast(date_dim), "CalendarDate")
    return lookup_join(dated_facts, date_dim, ["CalendarDate"])


def trip_star(
    trips: DataFrame, dates: DataFrame, riders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build gold rows from typed trips, enriched with calendar day, start hour and membership.

    Gold has one row per age record of a rider id, and the star repeats each per membership record.
    Ages and memberships are paired on the rider side first, so trips are joined only once.
    """
    ages, memberships = (
        riders.select("rider_id", column) for column in (rider_age(as_of), "is_member")
    )
    rider_pairs = materialize(
        lookup_join(ages, memberships, ["rider_id"]), "rider-pairs"
    )
    enriched_trips = with_duration(
        lookup_join(trips, rider_pairs, ["rider_id"], spread_by="trip_id")
    )
    return join_calendar(
        enriched_trips, "started_at", dates, "DayOfWeek", "CalendarDay"
    ).select(
        "trip_id",
        "rider_id",
        "started_at",
        "trip_duration_min",
        "rider_age",
        "CalendarDate",
        "DayOfWeek",
        "CalendarDay",
        F.hour("started_at").alias("start_hour"),
        "is_member",
        relation_type().alias("relation_type"),
    )


def payment_star(payments: DataFrame, dates: DataFrame, riders: DataFrame) -> DataFrame:
    """Enrich payments with calendar periods and the rider's age at sign-up."""
    period_columns = ["CalendarYear", "CalendarMonth", "MonthOfYear", "QuarterOfYear"]
    dated_payments = join_calendar(payments, "payment_date", dates, *period_columns)
    ages = riders.select(
        "rider_id", age_at_account_start().alias("age_at_account_start")
    )
    joined = lookup_join(
        dated_payments, ages, ["rider_id"], skewed_like=payments, spread_by="payment_id"
    )
    return joined.select(*PAYMENTS.columns, *period_columns, "age_at_account_start")


def _row_weight(facts: DataFrame) -> Column:
    """Return each row's weight: ``copies`` if that column exists, otherwise 1."""
    return F.col("copies") if "copies" in facts.columns else F.lit(1)
