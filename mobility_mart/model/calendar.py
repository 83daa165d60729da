"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.functions.dates import (
    fiscal_month,
    fiscal_year,
    is_weekend,
    to_yn_flag,
)
from mobility_mart.settings import CALENDAR_BEGIN, CALENDAR_END

# Start month of each fiscal calendar.
FISCAL_CALENDARS = {"OctToSep": 10, "JulToJun": 7}


def build_calendar(
    spark: SparkSession, begin: date = CALENDAR_BEGIN, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from ``begin`` to ``end`` inclusive, in date order."""
    if end < begin:
        raise ValueError(f"The calendar ends on {end}, before it begins on {begin}")
    offsets = spark.range(0, (end - begin).days + 1, numPartitions=1)
    day = F.date_add(F.lit(begin), F.col("id").cast("int"))
    return add_calendar_columns(offsets.select(day.alias("CalendarDate")))


def covering_calendar(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Build a calendar for every year with a trip or payment, so joins drop no dated facts.

    Other years are excluded so that a single placeholder date cannot add thousands of years.
    """
    years = trips.select(F.year("started_at")).union(
        payments.select(F.year("payment_date"))
    )
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    days = F.explode(
        F.sequence(year_start, F.date_sub(F.add_months(year_start, 12), 1))
    )
    return add_calendar_columns(
        years.distinct().toDF("year").select(days.alias("CalendarDate"))
    )


def add_calendar_columns(days: DataFrame) -> DataFrame:
    """Derive the 18 date dimension columns from ``CalendarDate``."""
    day = F.col("CalendarDate")
    # Dimension columns, in stored schema order.
    columns = {
        "dateInt": F.date_format(day, "yyyyMMdd").cast("int"),
        "CalendarDate": day,
        "CalendarYear": F.year(day),
        "CalendarMonth": F.date_format(day, "MMMM"),
        "MonthOfYear": F.month(day),
        "CalendarDay": F.date_format(day, "EEEE"),
        "DayOfWeek": F.dayofweek(day),
        "DayOfWeekStartMonday": F.extract(F.lit("DAYOFWEEK_ISO"), day),
        "IsWeekDay": to_yn_flag(~is_weekend(day)),
        "DayOfMonth": F.dayofmonth(day),
        "IsLastDayOfMonth": to_yn_flag(day == F.last_day(day)),
        "DayOfYear": F.dayofyear(day),
        "WeekOfYearIso": F.weekofyear(day),
        "QuarterOfYear": F.quarter(day),
    }
    for name, start_month in FISCAL_CALENDARS.items():
        columns[f"FiscalYear{name}"] = fiscal_year(day, start_month)
        columns[f"FiscalMonth{name}"] = fiscal_month(day, start_month)
    return days.select([value.alias(name) for name, value in columns.items()])
