"""Data quality jobs that run on a directory of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.frames import union_by_name
from mobility_mart.model.dataset import Dataset
from mobility_mart.quality import anomalies, keys, profile, reconcile, validation
from mobility_mart.schemas import EXTRACTS, TRIPS
from mobility_mart.session import run_concurrently
from mobility_mart.sources.scratch import scratch_folder


def validate_extract_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return CSV lines that violate their schema; write valid lines separately."""
    lines = Dataset(spark, data_dir).extract_lines
    return validation.validate_and_write_lines(
        lines, f"{out_dir or scratch_folder(spark, 'audit')}/lines"
    )


def quarantine_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return trips the load would drop or miscount; write valid trips separately."""
    data = Dataset(spark, data_dir)
    trips_dir = f"{out_dir or scratch_folder(spark, 'audit')}/trips"
    return validation.validate_and_write_trips(
        data.raw(TRIPS), data.riders, data.stations, trips_dir
    )


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, unparseable and distinct value counts, and maximum length."""
    data = Dataset(spark, data_dir)
    jobs = [
        partial(profile.profile_columns, data.raw(extract), extract)
        for extract in EXTRACTS
    ]
    return union_by_name(run_concurrently(spark, jobs))


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate typed trips on all columns and count the occurrences of each row."""
    return keys.deduplicate_with_counts(Dataset(spark, data_dir).trips)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique ids in each extract, whether from exact duplicates or conflicting rows."""
    data = Dataset(spark, data_dir)
    jobs = [
        partial(keys.repeated_ids, data.raw(extract), extract) for extract in EXTRACTS
    ]
    return union_by_name(run_concurrently(spark, jobs))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rider and station ids in the fact tables with no matching dimension row."""
    data = Dataset(spark, data_dir)
    return keys.find_orphan_ids(data.trips, data.payments, data.riders, data.stations)


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and payments that the report joins drop, keep and duplicate."""
    data = Dataset(spark, data_dir)
    return reconcile.reconcile(data.trips, data.payments, data.riders)


def activity_outside_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips and payments dated before their account opened or after it closed."""
    data = Dataset(spark, data_dir)
    return anomalies.activity_outside_account(data.trips, data.payments, data.riders)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that a rider appears to have paid more than once."""
    return anomalies.find_double_charges(Dataset(spark, data_dir).payments)


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that started while the same account had another trip in progress."""
    return anomalies.find_overlapping_trips(Dataset(spark, data_dir).trips)
