SELECT trip_id, start_station_id, end_station_id, secs AS trip_seconds,
       quantile_disc(secs, 0.25) OVER route AS q1_seconds,
       quantile_disc(secs, 0.75) OVER route AS q3_seconds
FROM timed_trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND secs > 0
WINDOW route AS (PARTITION BY start_station_id, end_station_id)
QUALIFY secs > q3_seconds + 3 * (q3_seconds - q1_seconds)
