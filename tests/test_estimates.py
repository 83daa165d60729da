"""Test that estimates match exact results within their documented error bounds."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from mobility_mart.estimates import jobs, sketches
from mobility_mart.model.dataset import Dataset
from mobility_mart.schemas import ROUTE_KEYS
from tests.compare import collect_rows, load_trips_as_pandas


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def trips(spark, folder):
    return load_trips_as_pandas(spark, folder)


def assert_close_counts(estimates, exact_counts):
    error = np.abs(np.subtract(estimates, exact_counts))
    exact_counts = np.array(exact_counts)
    assert np.mean(error <= np.maximum(0.05 * exact_counts, 2)) >= 0.95
    assert np.all(error <= np.maximum(0.2 * exact_counts, 3))


def rank_error(values, estimate, quantile):
    """Return the distance between the target quantile's rank and the estimate's nearest rank."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    assert min_rank <= max_rank, "the estimate is not among the values"
    return max(min_rank - quantile * len(values), quantile * len(values) - max_rank, 0)


def test_station_riders(spark, folder, trips):
    valid_trips = trips.dropna(subset=["started_at", "rider_id"])
    grouped = valid_trips.groupby(
        ["start_station_id", valid_trips.started_at.dt.year]
    ).rider_id
    result = {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_station_riders(spark, folder))
    }
    assert {
        key: counts[0] for key, counts in result.items()
    } == grouped.size().to_dict()
    exact_counts = grouped.nunique()
    assert_close_counts([result[key][1] for key in exact_counts.index], exact_counts)


def test_rolling_active_riders_from_stored_sketches(spark, folder, trips, tmp_path):
    valid_trips = trips.dropna(subset=["started_at", "rider_id"])
    daily = valid_trips.groupby(valid_trips.started_at.dt.date).rider_id
    riders_by_day = daily.agg(set).to_dict()

    def count_active_riders(end_date, days):
        return len(
            set().union(
                *[riders_by_day.get(end_date - timedelta(n), ()) for n in range(days)]
            )
        )

    result = collect_rows(
        jobs.approx_rolling_active_riders(spark, folder, str(tmp_path))
    )
    assert {row[0]: row[1] for row in result} == daily.size().to_dict()
    for column, days in enumerate((1, 7, 30), start=2):
        exact_counts = [count_active_riders(row[0], days) for row in result]
        assert_close_counts([row[column] for row in result], exact_counts)

    sketches_df = spark.read.parquet(f"{tmp_path}/daily_riders")
    annual = sketches.estimate_riders_between(
        sketches_df, date(2021, 1, 1), date(2021, 12, 31)
    ).first()
    assert_close_counts(
        [annual.approx_riders], [count_active_riders(date(2021, 12, 31), 365)]
    )


def test_duration_quantiles(spark, folder, trips):
    durations = dict(
        iter(trips.dropna(subset="seconds").groupby("start_station_id").seconds)
    )
    result = collect_rows(jobs.approx_duration_quantiles(spark, folder))
    assert {row[0]: row[1] for row in result} == {
        key: len(rows) for key, rows in durations.items()
    }
    for station, n_trips, *estimates in result:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert (
                rank_error(durations[station], estimate, quantile)
                <= 0.005 * n_trips + 1
            )


@pytest.mark.parametrize("one_in", [100, 1_000])
def test_frequent_routes(spark, folder, trips, no_broadcast, one_in):
    exact_counts = trips.groupby(ROUTE_KEYS).size()
    threshold = exact_counts.sum() / one_in
    result = collect_rows(
        sketches.find_frequent_routes(Dataset(spark, folder).trips, one_in)
    )
    assert {row[:2] for row in result} >= set(
        exact_counts[exact_counts >= threshold].index
    )
    for start, end, estimate, total in result:
        assert total == exact_counts.sum()
        assert exact_counts[start, end] >= threshold / 2
        assert abs(estimate - exact_counts[start, end]) <= threshold / 2


def test_sampled_ride_time(spark, folder, trips, tmp_path):
    durations_by_weekday = dict(
        iter(trips.groupby((trips.started_at.dt.weekday + 1) % 7 + 1).seconds)
    )
    result = collect_rows(jobs.sampled_ride_time(spark, folder, str(tmp_path)))
    sample = spark.read.parquet(f"{tmp_path}/sampled_trips")
    assert sum(row[1] for row in result) == 10 * sample.count()
    for weekday, estimate, median in result:
        durations = durations_by_weekday[weekday]
        assert abs(estimate - len(durations)) <= 20 + 15 * math.sqrt(len(durations))
        error = rank_error(durations.dropna(), median, 0.5) / durations.count()
        assert error <= 2.5 / math.sqrt(estimate / 10)
