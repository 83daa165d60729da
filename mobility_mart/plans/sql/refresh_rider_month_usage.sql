SELECT rider_id, year(started_at)::INTEGER AS year, month(started_at)::INTEGER AS month,
       count(*) AS n_trips, coalesce(sum(trip_minutes()), 0) AS trip_minutes
FROM merge_trip_updates
WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY ALL
