WITH totals AS (
    SELECT year, month, start_station_id, coalesce(sum(mins), 0) AS trip_minutes
    FROM timed_trips
    WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER by_minutes)::INTEGER AS place
    FROM totals
    WINDOW by_minutes AS (PARTITION BY year, month ORDER BY trip_minutes DESC, start_station_id)
)
SELECT r.year, r.month, r.place, r.start_station_id, r.trip_minutes, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p
    ON p.start_station_id = r.start_station_id AND p.year * 12 + p.month + 1 = r.year * 12 + r.month
WHERE r.place <= 10
