"""Tests that totals reconcile across reports that group the same facts by different dimensions."""

import pytest
from pyspark.sql import functions as F

from mobility_mart.jobs import get_all_jobs
from mobility_mart.model.dataset import Dataset
from mobility_mart.model.facts import build_gold_trips
from mobility_mart.reports import ride_time, rider_months
from tests.compare import collect_rows

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def reconciled(spark, folders) -> dict[str, float]:
    reported = JOBS["reconcile_load"](spark, folders["awkward"]).filter(
        "outcome = 'reported'"
    )
    return {
        fact: float(total)
        for fact, total in collect_rows(reported, "fact", "total_joined")
    }


def total_of(report, column: str) -> float:
    return report.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize(
    "name", ["ride_time_by_weekday", "ride_time_by_hour", "weekly_ride_time"]
)
def test_minutes_reconcile(spark, folders, reconciled, name):
    report = JOBS[name](spark, folders["awkward"])
    assert total_of(report, "trip_duration_min") == reconciled["trips"]


@pytest.mark.parametrize(
    "name", ["spend_by_month", "spend_by_quarter", "spend_by_year"]
)
def test_spend_reconciles(spark, folders, reconciled, name):
    report = JOBS[name](spark, folders["awkward"])
    assert total_of(report, "payment_amount") == pytest.approx(
        reconciled["payments"], abs=1e-6
    )


def test_membership_total_reconciles_after_deduplicating_riders(spark, folders):
    dataset = Dataset(spark, folders["awkward"])
    riders = dataset.riders.dropDuplicates(["rider_id"])
    trips = build_gold_trips(dataset.trips, riders)
    reports = ride_time.RideTimeReports(trips, dataset.dates)
    by_membership = reports.by_membership(riders)
    by_hour = reports.by_hour()
    assert total_of(by_membership, "trip_duration_min") == total_of(
        by_hour, "trip_duration_min"
    )


def test_unit_costs_do_not_depend_on_partitioning(spark, folders):
    dataset = Dataset(spark, folders["awkward"])
    facts = (dataset.payments, build_gold_trips(dataset.trips, dataset.riders))
    repartitioned_costs = rider_months.compute_unit_cost(
        *[df.repartition(13) for df in facts]
    )
    assert collect_rows(repartitioned_costs) == collect_rows(
        rider_months.compute_unit_cost(*facts)
    )
