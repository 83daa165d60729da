SELECT *, trip_seconds() AS secs, trip_minutes() AS mins,
       year(started_at)::INTEGER AS year, month(started_at)::INTEGER AS month
FROM typed_trips
