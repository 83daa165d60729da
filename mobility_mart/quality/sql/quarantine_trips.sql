WITH known_riders AS (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL),
known_stations AS (SELECT station_id FROM stations WHERE station_id IS NOT NULL),
checked AS (
    SELECT *, CASE
        WHEN trip_id IS NULL THEN 'missing_id'
        WHEN as_timestamp(started_at) IS NULL THEN 'bad_start'
        WHEN as_timestamp(ended_at) IS NULL THEN 'bad_end'
        WHEN as_timestamp(ended_at) < as_timestamp(started_at) THEN 'ends_before_start'
        WHEN rider_id IS NULL OR rider_id NOT IN (FROM known_riders) THEN 'unknown_rider'
        WHEN start_station_id IS NOT NULL AND start_station_id NOT IN (FROM known_stations)
          OR end_station_id IS NOT NULL AND end_station_id NOT IN (FROM known_stations)
            THEN 'unknown_station'
    END AS reason
    FROM trips
)
SELECT * FROM checked WHERE reason IS NOT NULL
