"""Calendar periods, fiscal periods and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
MICROS_PER_MINUTE = 60_000_000
# A 52-week offset keeps weekdays aligned in year-over-year comparisons.
DAYS_IN_52_WEEKS = 364

UNKNOWN_PERIOD = "unknown"
_PERIOD_PATTERNS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date or timestamp."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def period_label(date_col: Column | str, period: str) -> Column:
    """Format a date as a non-null ``month`` or ``day`` partition value, such as ``2021-07``."""
    if period not in _PERIOD_PATTERNS:
        raise ValueError(f"A period is a month or a day, not {period!r}")
    return F.coalesce(
        F.date_format(date_col, _PERIOD_PATTERNS[period]), F.lit(UNKNOWN_PERIOD)
    )


def month_label(date_col: Column | str) -> Column:
    """Return the monthly :func:`period_label` for a date."""
    return period_label(date_col, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.dayofweek(date_col).isin(1, 7)


def to_yn_flag(condition: Column) -> Column:
    """Convert a condition to the ``Y``/``N`` flag used in the date dimension."""
    return F.when(condition, "Y").otherwise("N")


def fiscal_year(date_col: Column | str, start_month: int) -> Column:
    """Return the fiscal year starting in ``start_month``, labelled by the year it ends in."""
    return F.year(F.add_months(date_col, (13 - start_month) % 12))


def fiscal_month(date_col: Column | str, start_month: int) -> Column:
    """Return the month number (1-12) within a fiscal year starting in ``start_month``."""
    return F.pmod(F.month(date_col) - start_month, F.lit(12)) + 1
