SELECT * FROM gold_trips WHERE in_calendar(started_at)
