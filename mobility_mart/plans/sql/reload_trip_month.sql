WITH reloaded AS (
    SELECT * FROM typed_trips WHERE strftime(started_at, '%Y-%m') IS DISTINCT FROM '2021-07'
    UNION ALL
    SELECT * FROM delivered_trips WHERE strftime(started_at, '%Y-%m') = '2021-07'
)
SELECT coalesce(strftime(started_at, '%Y-%m'), 'unknown') AS start_month, count(*) AS n_trips,
       count(DISTINCT rider_id) AS n_riders, coalesce(sum(trip_minutes()), 0) AS trip_minutes
FROM reloaded
GROUP BY ALL
