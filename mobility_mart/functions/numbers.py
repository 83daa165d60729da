"""Sums, ratios and the rounding used in reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Scale as a double, round ties to even and scale back, as NumPy does.

    ``bround`` works on the decimal expansion instead, and differs on values such as 0.165.
    """
    scale = 10**decimals
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return F.rint(value.cast("double") * scale) / scale + 0.0


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded to two decimal places for reporting."""
    return round_half_even(ratio(numerator, denominator), 2)


def percent_of_total(value: Column) -> Column:
    """Return each row's percentage of the column total.

    Uses an unpartitioned window, so it is intended for small, aggregated reports.
    """
    return rounded_ratio(100 * value, F.sum(value).over(Window.partitionBy()))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform integer division, which stays exact beyond a double's 53-bit precision."""
    return F.call_function("div", numerator, denominator)
