SELECT (dayofweek(started_at) + 1)::INTEGER AS DayOfWeek,
       coalesce(sum(t.trip_duration_min), 0) AS trip_duration_min,
       count(trip_id) AS number_of_trips,
       two_decimals(coalesce(sum(t.trip_duration_min), 0) / nullif(count(trip_id), 0))
           AS trips_avg_time_min,
       dayname(started_at) AS CalendarDay
FROM reported_trips t
GROUP BY ALL
