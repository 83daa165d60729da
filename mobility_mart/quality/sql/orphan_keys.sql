WITH orphans AS (
    SELECT fact AS table_name, 'rider_id' AS column_name, rider_id AS missing_id, day
    FROM all_facts ANTI JOIN riders USING (rider_id)
    UNION ALL
    SELECT 'trips', 'start_station_id', start_station_id, started_at::DATE
    FROM typed_trips ANTI JOIN stations ON start_station_id = station_id
    UNION ALL
    SELECT 'trips', 'end_station_id', end_station_id, started_at::DATE
    FROM typed_trips ANTI JOIN stations ON end_station_id = station_id
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows,
       min(day) AS first_day, max(day) AS last_day
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
