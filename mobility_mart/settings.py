"""Default business dates for jobs, used unless the caller overrides them."""

from datetime import date

# Start and end dates of the reporting calendar, both inclusive.
CALENDAR_BEGIN = date(2013, 2, 1)
CALENDAR_END = date(2022, 2, 1)

# As-of date for ages and idle times, fixed so that reruns are reproducible.
REPORTING_DATE = date(2022, 3, 1)

# Train/test split dates: models train on earlier data and are evaluated from these dates onward.
TRAINING_CUTOFF = date(2021, 9, 1)
FORECAST_START = date(2022, 2, 1)
