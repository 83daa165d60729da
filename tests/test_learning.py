"""Tests that models outperform simple baselines on held-out data and have no target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mobility_mart.learning import closure, demand, destination, jobs, member_trips
from mobility_mart.learning.segments import segment_riders
from mobility_mart.learning.trip_duration import predict_durations
from mobility_mart.model.dataset import Dataset
from mobility_mart.schemas import PAYMENTS, ROUTE_KEYS, TRIPS
from mobility_mart.settings import FORECAST_START, TRAINING_CUTOFF
from tests.compare import assert_same_rows, collect_rows, load_trips_as_pandas
from tests.tables import trip, typed

CUTOFF = pd.Timestamp(TRAINING_CUTOFF)
SUPPLIED_DATASETS = ["sf0.01", "sf0.1"]

parametrize_with_edge_cases = pytest.mark.parametrize(
    "folder", [*SUPPLIED_DATASETS, "awkward"], indirect=True
)


@pytest.fixture(scope="module", params=SUPPLIED_DATASETS)
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def trips(spark, folder):
    return load_trips_as_pandas(spark, folder).dropna(subset="started_at")


@pytest.fixture(scope="module")
def awkward(spark, folders):
    return Dataset(spark, folders["awkward"])


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def override_values_from_date(df, date_column, start_date, **overrides):
    """Override the given columns in rows dated on or after ``start_date``."""
    should_override = F.col(date_column) >= start_date
    return df.withColumns(
        {
            name: F.when(should_override, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def distances_to_means(features, clusters, weights):
    centroids = [
        np.average(
            features[clusters == cluster], axis=0, weights=weights[clusters == cluster]
        )
        for cluster in range(clusters.max() + 1)
    ]
    distances = np.linalg.norm(features[:, None] - np.array(centroids), axis=2)
    return distances[np.arange(len(features)), clusters], distances.min(axis=1)


def test_duration_predictions_beat_median_baseline(spark, folder, trips):
    valid_trips = trips[trips.seconds > 0]
    result = jobs.predict_trip_duration(spark, folder).toPandas()
    assert sorted(result.actual_seconds) == sorted(
        valid_trips.seconds[valid_trips.started_at >= CUTOFF]
    )
    median = valid_trips.seconds[valid_trips.started_at < CUTOFF].median()
    error = np.abs(np.log(result.predicted_seconds / result.actual_seconds)).mean(
        skipna=False
    )
    assert error <= 0.75 * np.abs(np.log(median / result.actual_seconds)).mean()


def test_duration_predictions_ignore_holdout_end_times(awkward):
    delayed_end = F.col("started_at") + (F.col("ended_at") - F.col("started_at")) * 3
    valid_trips = awkward.trips.where(
        F.unix_millis("ended_at") - F.unix_millis("started_at") >= 1000
    )
    original, altered = (
        collect_rows(
            predict_durations(df, awkward.stations, TRAINING_CUTOFF).drop(
                "actual_seconds"
            )
        )
        for df in (
            valid_trips,
            override_values_from_date(
                valid_trips, "started_at", TRAINING_CUTOFF, ended_at=delayed_end
            ),
        )
    )
    assert_same_rows(altered, original)
    assert all(0 < row[-1] < np.inf for row in original)


def test_member_scores_meet_auc_threshold(spark, folder, trips):
    known_rider_ids = (
        Dataset(spark, folder).riders.select("rider_id").toPandas().rider_id.dropna()
    )
    result = jobs.classify_member_trips(spark, folder).toPandas()
    assert (
        len(result)
        == ((trips.started_at >= CUTOFF) & trips.rider_id.isin(known_rider_ids)).sum()
    )
    assert result.member_score.between(0, 1).all()
    assert area_under_curve(result.member_score, result.is_member) >= 0.68


def test_member_scores_ignore_holdout_rider_ids(awkward):
    matched_trips = awkward.trips.join(awkward.riders, "rider_id", "left_semi")
    columns = ("trip_id", "member_score")
    original, altered = (
        collect_rows(
            member_trips.score_trips(df, awkward.riders, TRAINING_CUTOFF), *columns
        )
        for df in (
            matched_trips,
            override_values_from_date(
                matched_trips, "started_at", TRAINING_CUTOFF, rider_id="5"
            ),
        )
    )
    assert_same_rows(altered, original)
    assert all(0 <= score <= 1 for _, score in original)


def test_forecast_beats_recent_mean_baseline(spark, folder, trips):
    start = pd.Timestamp(FORECAST_START)
    history = trips[trips.started_at < start]
    recent_counts = history[
        history.started_at >= start - pd.Timedelta(days=56)
    ].start_station_id.value_counts()
    holdout = trips[
        trips.started_at.between(start, start + pd.Timedelta(days=28), inclusive="left")
    ]

    result = jobs.forecast_station_demand(spark, folder).toPandas()
    assert len(result) == 28 * history.start_station_id.nunique()
    assert (
        result.actual_trips.sum()
        == holdout.start_station_id.isin(result.start_station_id).sum()
    )
    assert (result.forecast_trips >= 0).all()
    baseline = result.start_station_id.map(recent_counts / 56).fillna(0)
    error, baseline_error = (
        np.linalg.norm(forecast - result.actual_trips)
        for forecast in (result.forecast_trips, baseline)
    )
    assert error < baseline_error


def test_forecast_ignores_trips_in_forecast_horizon(awkward):
    original, altered = (
        collect_rows(
            demand.forecast_departures(df, date(2021, 8, 15)).drop("actual_trips")
        )
        for df in (
            awkward.trips,
            awkward.trips.where(F.col("started_at") < date(2021, 8, 15)),
        )
    )
    assert_same_rows(altered, original)
    assert any(row[-1] > 0 for row in original)


def test_closure_scores_meet_auc_threshold(spark, folders):
    result = jobs.predict_account_closure(spark, folders["sf0.1"]).toPandas()
    assert result.rider_id.is_unique and result.closure_score.between(0, 1).all()
    assert area_under_curve(result.closure_score, result.closed) >= 0.65


def test_closure_scores_cover_exactly_the_accounts_open_at_cutoff(awkward):
    account_dates = {}
    for rider in awkward.riders.where("rider_id IS NOT NULL").collect():
        starts, ends = account_dates.setdefault(rider.rider_id, ([], []))
        starts += filter(None, [rider.account_start_date])
        ends += filter(None, [rider.account_end_date])
    expected = [
        (rider_id, max(ends, default=date.max) <= date(2022, 2, 28))
        for rider_id, (starts, ends) in account_dates.items()
        if min(starts, default=date.max)
        < TRAINING_CUTOFF
        <= max(ends, default=date.max)
    ]
    tables = (awkward.riders, awkward.trips, awkward.payments)
    scored = closure.score_accounts(*tables, TRAINING_CUTOFF)
    assert_same_rows(collect_rows(scored, "rider_id", "closed"), expected)


def test_closure_scores_ignore_post_cutoff_data(awkward):
    pre_cutoff_tables = (
        override_values_from_date(
            awkward.riders, "account_end_date", TRAINING_CUTOFF, account_end_date=None
        ),
        awkward.trips.where(F.col("started_at") < TRAINING_CUTOFF),
        awkward.payments.where(F.col("payment_date") < TRAINING_CUTOFF),
    )
    original, altered = (
        dict(
            collect_rows(
                closure.score_accounts(*tables, TRAINING_CUTOFF).drop("closed")
            )
        )
        for tables in (
            (awkward.riders, awkward.trips, awkward.payments),
            pre_cutoff_tables,
        )
    )
    # An account with end dates on both sides of the cutoff counts as closed once the later date
    # is nulled, so compare only the accounts that are still scored.
    assert len(altered) > 5
    assert {rider_id: original[rider_id] for rider_id in altered} == pytest.approx(
        altered, abs=1e-9
    )


def test_destination_predictions_beat_station_popularity_baseline(spark, folder, trips):
    valid_trips = trips.dropna(subset=ROUTE_KEYS)
    route_counts = (
        valid_trips[valid_trips.started_at < CUTOFF].groupby(ROUTE_KEYS).size()
    )
    top_routes = (
        route_counts.sort_values(ascending=False, kind="stable")
        .groupby(level=0)
        .head(3)
        .index
    )

    result = jobs.predict_destination(spark, folder).toPandas()
    predictions = result[["guess_1", "guess_2", "guess_3"]]
    assert len(result) == (valid_trips.started_at >= CUTOFF).sum()
    assert all(len(set(row)) == 3 for row in predictions.to_numpy())
    assert predictions.isin(set(route_counts.index.get_level_values(1))).all(axis=None)
    hits = predictions.eq(result.end_station_id, axis=0).any(axis=1).sum()
    assert hits > result.set_index(ROUTE_KEYS).index.isin(top_routes).sum()


def test_destination_predictions_ignore_holdout_end_stations(awkward, no_broadcast):
    valid_trips = awkward.trips.dropna(subset=ROUTE_KEYS)
    rerouted_trips = override_values_from_date(
        valid_trips, "started_at", TRAINING_CUTOFF, end_station_id="X"
    )
    original, altered = (
        collect_rows(
            destination.predict_destinations(df, TRAINING_CUTOFF).drop("end_station_id")
        )
        for df in (valid_trips, rerouted_trips)
    )
    assert_same_rows(altered, original)


def test_predicts_only_destinations_seen_in_training(spark):
    rows = [
        trip("old", "2021-01-01"),
        trip("new", "2021-10-01", rider=None, route=("Y", "Z")),
    ]
    predictions = destination.predict_destinations(
        typed(spark, TRIPS, rows), TRAINING_CUTOFF
    )
    assert collect_rows(predictions, "guess_1", "guess_2", "guess_3") == [
        ("B", None, None)
    ]


@parametrize_with_edge_cases
def test_station_clusters_converge(spark, folder, trips):
    result = jobs.cluster_stations(spark, folder).toPandas()
    counts = pd.crosstab(trips.start_station_id, trips.started_at.dt.hour)
    assert len(result) == len(counts) and set(result.cluster) == {0, 1, 2, 3}
    counts = counts.loc[result.start_station_id]
    assert list(result.peak_hour) == list(counts.idxmax(axis=1))
    assert list(result.n_trips) == list(counts.sum(axis=1))

    weights = result.n_trips.to_numpy()
    profiles = counts.to_numpy() / weights[:, None]
    assigned_dist, nearest_dist = distances_to_means(
        profiles, result.cluster.to_numpy(), weights
    )
    assert list(result.distance) == pytest.approx(assigned_dist, abs=1e-9)
    assert np.average(assigned_dist <= nearest_dist, weights=weights) >= 0.98
    assert result.groupby("cluster").n_trips.sum().min() >= 0.01 * weights.sum()


@parametrize_with_edge_cases
def test_rider_segments_converge(spark, folder, trips):
    result = (
        jobs.segment_riders(spark, folder).toPandas().set_index("rider_id").sort_index()
    )
    start_times = trips.groupby("rider_id").started_at
    assert result.n_trips.to_dict() == start_times.size().to_dict()
    assert list(result.weekend_share) == list(
        start_times.agg(lambda ts: (ts.dt.weekday > 4).mean())
    )
    idle_time = pd.Timestamp("2022-03-01") - start_times.max().dt.normalize()
    assert list(result.idle_days) == list(idle_time.dt.days)
    assert set(result.segment) == {0, 1, 2, 3, 4}

    log_spend = np.log1p(result.spend.astype(float).clip(lower=0))
    unscaled = np.column_stack(
        [np.log(result.n_trips), result.weekend_share, result.idle_days, log_spend]
    )
    features = (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0)
    assigned_dist, nearest_dist = distances_to_means(
        features, result.segment.to_numpy(), np.ones(len(unscaled))
    )
    assert np.mean(assigned_dist <= nearest_dist) >= 0.98


def test_single_rider_produces_one_segment(spark):
    trips = typed(spark, TRIPS, [trip("t", "2021-07-03")])
    payments = typed(spark, PAYMENTS, [])
    assert collect_rows(segment_riders(trips, payments, date(2021, 7, 10))) == [
        ("1", 1, 1.0, 7, 0, 0)
    ]
