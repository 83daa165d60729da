SELECT rider_id, year(started_at)::INTEGER AS year, month(started_at)::INTEGER AS month,
       count(trip_id) AS n_of_trips, coalesce(sum(trip_duration_min), 0) AS time_of_trips
FROM gold_trips
WHERE started_at IS NOT NULL
GROUP BY ALL
