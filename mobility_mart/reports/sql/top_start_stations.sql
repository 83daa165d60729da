SELECT start_station_id, coalesce(sum(t.trip_duration_min), 0) AS trip_duration_min,
       two_decimals(coalesce(sum(t.trip_duration_min), 0) / 60) AS trip_duration_hour
FROM reported_trips t
WHERE start_station_id IS NOT NULL
GROUP BY start_station_id
ORDER BY 2 DESC, 1
LIMIT 10
