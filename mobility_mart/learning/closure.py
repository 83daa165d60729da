"""Predict the probability that an open account closes within six months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.functions.dates import calendar_months_between
from mobility_mart.functions.measures import age_on
from mobility_mart.functions.numbers import total
from mobility_mart.learning.linear import fit_logistic_regression, indicator, one_hot
from mobility_mart.model.activity import compute_monthly_activity
from mobility_mart.model.dimensions import build_accounts
from mobility_mart.sources.scratch import materialize

HORIZON_MONTHS = 6
# Training snapshot offsets in months, far enough back that labels are known by the cutoff.
_SNAPSHOT_MONTHS_BACK = (6, 9, 12, 15)
_REG_PARAM = 0.01
_PLAUSIBLE_AGES = (14, 90)
_DEFAULT_AGE = 35


def score_accounts(
    riders: DataFrame, trips: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Return accounts open at ``cutoff`` with their ``closed`` label and ``closure_score``.

    The model is trained on earlier account snapshots. Data dated on or after the cutoff is
    excluded to prevent leakage, so scores are point-in-time correct.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first of a month, not {cutoff}")
    snapshots = materialize(
        _build_snapshots(riders, trips, payments, cutoff), "account-snapshots"
    )
    as_of = F.col("as_of")
    train_df = snapshots.filter((as_of < cutoff) & _is_open(as_of))
    score = fit_logistic_regression(
        train_df,
        _build_features(cutoff),
        _closes_within_horizon(as_of),
        F.lit(1),
        _REG_PARAM,
    )
    scores = snapshots.filter(as_of == cutoff).select(
        "rider_id", score.alias("closure_score")
    )
    return (
        build_accounts(riders)
        .filter(_is_open(F.lit(cutoff)))
        .select("rider_id", _closes_within_horizon(F.lit(cutoff)).alias("closed"))
        .join(scores, "rider_id")
    )


def _is_open(as_of: Column) -> Column:
    return (F.col("opened_on") < as_of) & (F.coalesce("closed_on", as_of) >= as_of)


def _closes_within_horizon(as_of: Column) -> Column:
    return F.coalesce(
        F.col("closed_on") < F.add_months(as_of, HORIZON_MONTHS), F.lit(False)
    )


def _snapshot_days(cutoff: date) -> list[Column]:
    return [F.add_months(F.lit(cutoff), -months) for months in _SNAPSHOT_MONTHS_BACK]


def _build_snapshots(
    riders: DataFrame, trips: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate each account's prior activity as of the cutoff and each training snapshot date."""
    date_cols = ("birthday_date", "account_end_date")
    existing_riders = riders.filter(
        ~(F.col("account_start_date") >= cutoff).eqNullSafe(True)
    )
    masked = existing_riders.withColumns(
        {c: F.when(F.col(c) < cutoff, F.col(c)) for c in date_cols}
    )
    accounts = build_accounts(masked)

    months_ago = calendar_months_between("as_of", "month_start")

    def trailing_sum(months: int, measure: str) -> Column:
        return total(F.when(months_ago.between(1, months), F.col(measure)))

    def months_since(measure: str) -> Column:
        return F.least(
            F.min(F.when((months_ago > 0) & (F.col(measure) > 0), months_ago)), F.lit(6)
        )

    return (
        accounts.join(compute_monthly_activity(trips, payments), "rider_id", "left")
        .withColumn("as_of", F.explode(F.array(F.lit(cutoff), *_snapshot_days(cutoff))))
        .filter(F.col("opened_on") < F.col("as_of"))
        .groupBy(*accounts.drop("rider_address").columns, "as_of")
        .agg(
            trailing_sum(1, "n_trips").alias("trips_1_month"),
            trailing_sum(3, "n_trips").alias("trips_3_months"),
            trailing_sum(12, "n_trips").alias("trips_12_months"),
            trailing_sum(3, "spend").alias("spend_3_months"),
            months_since("n_trips").alias("months_since_trip"),
            months_since("n_payments").alias("months_since_payment"),
        )
    )


def _build_features(cutoff: date) -> list[Column]:
    age = age_on("as_of")
    days_open = F.datediff("as_of", "opened_on")
    return [
        indicator(F.col("is_member")),
        F.when(age.between(*_PLAUSIBLE_AGES), age).otherwise(_DEFAULT_AGE),
        F.log1p(days_open),
        # A low trip count is a weaker signal for a new account than for an established one.
        F.log1p(F.least(days_open, F.lit(90))),
        F.log1p("trips_1_month"),
        F.log1p("trips_3_months"),
        F.log1p("trips_12_months"),
        F.log1p(F.greatest("spend_3_months", F.lit(0))),
        F.col("months_since_trip"),
        F.col("months_since_payment"),
        # Ridership drops in winter, so fit an intercept per snapshot date to absorb seasonality.
        *one_hot(F.col("as_of"), _snapshot_days(cutoff)),
    ]
