WITH events AS (
    SELECT start_station_id AS station_id, started_at AS instant, -1 AS step FROM typed_trips
    UNION ALL
    SELECT end_station_id, ended_at, 1 FROM typed_trips
),
balances AS (
    SELECT station_id, instant::DATE AS day,
           sum(step) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant) AS balance
    FROM events
    WHERE station_id IS NOT NULL AND instant IS NOT NULL
),
days AS (
    SELECT station_id, greatest(-min(balance), 0)::BIGINT AS bikes,
           greatest(max(balance), 0)::BIGINT AS docks
    FROM balances
    GROUP BY station_id, day
)
SELECT station_id, count(*) AS active_days,
       list(bikes ORDER BY bikes)[(count(*) * 95 + 99) // 100] AS bikes_needed,
       list(docks ORDER BY docks)[(count(*) * 95 + 99) // 100] AS free_docks_needed
FROM days
GROUP BY station_id
