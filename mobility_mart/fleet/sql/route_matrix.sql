WITH routes AS (
    SELECT start_station_id, end_station_id, count(*) AS n_trips, avg(mins) AS avg_minutes
    FROM timed_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT start_station_id, end_station_id,
       (SELECT min(station_name) FROM stations WHERE station_id = start_station_id) AS start_name,
       (SELECT min(station_name) FROM stations WHERE station_id = end_station_id) AS end_name,
       n_trips, avg_minutes, km_from_a_to_b() AS distance_km
FROM routes
LEFT JOIN station_places a ON a.station_id = start_station_id
LEFT JOIN station_places b ON b.station_id = end_station_id
