"""Business definitions for trip duration, age, membership and bike type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobility_mart.functions.numbers import round_half_even

MEMBER = "Member"
CASUAL = "Casual"
BIKE_TYPES = ("classic_bike", "electric_bike", "docked_bike")


def trip_seconds() -> Column:
    """Return ``ended_at - started_at``, each first truncated to whole seconds. May be negative."""
    return F.unix_seconds("ended_at") - F.unix_seconds("started_at")


def trip_minutes() -> Column:
    """Return trip duration in whole minutes as a double, rounding ties away from zero."""
    seconds = trip_seconds()
    # Equivalent to round(seconds / 60), but avoids allocating a BigDecimal per row.
    return ((seconds + 30 * F.signum(seconds)) / 60).cast("long").cast("double")


def minutes_to_hours(minutes: Column, decimals: int) -> Column:
    """Convert minutes to hours, rounded half to even for reporting."""
    return round_half_even(minutes / 60, decimals)


def age_on(date_col: Column | str, days_per_year: float = 365) -> Column:
    """Return whole years from ``birthday_date`` to ``date_col``, using a fixed year length."""
    return F.floor(F.datediff(date_col, "birthday_date") / days_per_year).cast("int")


def age_at_account_start() -> Column:
    """Return age at sign-up. Spend reports use 365.25-day years, unlike age at trip time."""
    return age_on("account_start_date", days_per_year=365.25)


def relation_type() -> Column:
    """Return ``Member`` if ``is_member`` is true, or ``Casual`` if it is false or null."""
    return F.when(F.col("is_member"), MEMBER).otherwise(CASUAL)


def bike_type() -> Column:
    """Return ``rideable_type`` if it exactly matches a known type, otherwise ``other``."""
    raw_type = F.col("rideable_type")
    return F.when(raw_type.isin(*BIKE_TYPES), raw_type).otherwise("other")
