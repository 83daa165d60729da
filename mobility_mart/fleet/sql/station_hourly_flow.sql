WITH moves AS (
    SELECT start_station_id AS station_id, started_at AS instant, -1 AS bikes FROM typed_trips
    UNION ALL
    SELECT end_station_id, ended_at, 1 FROM typed_trips
),
hours AS (
    SELECT station_id, date_trunc('hour', instant) AS hour_start,
           count(*) FILTER (bikes < 0) AS departures, count(*) FILTER (bikes > 0) AS arrivals,
           sum(bikes)::BIGINT AS net_flow
    FROM moves
    WHERE station_id IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_flow) OVER day_so_far)::BIGINT AS day_balance
FROM hours
WINDOW day_so_far AS (PARTITION BY station_id, hour_start::DATE ORDER BY hour_start)
