SELECT rider_age, coalesce(sum(t.trip_duration_min), 0) AS trip_duration_min,
       two_decimals(coalesce(sum(t.trip_duration_min), 0) / 60) AS trip_duration_hour
FROM reported_trips t
WHERE rider_age IS NOT NULL
GROUP BY rider_age
