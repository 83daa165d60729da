SELECT hour(started_at)::INTEGER AS start_hour,
       coalesce(sum(t.trip_duration_min), 0) AS trip_duration_min,
       count(trip_id) AS number_of_trips,
       two_decimals(coalesce(sum(t.trip_duration_min), 0) / nullif(count(trip_id), 0))
           AS Avg_time_spent
FROM reported_trips t
GROUP BY ALL
