WITH daily AS (
    SELECT start_station_id, started_at::DATE AS day, count(*) AS n
    FROM typed_trips
    WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
),
network AS (SELECT day, sum(n) AS n FROM daily GROUP BY day),
gaps AS (
    SELECT start_station_id, day + 1 AS quiet_from,
           lead(day) OVER (station ORDER BY day) AS resumed_on,
           min(day) OVER station AS first_day, sum(n) OVER station AS own
    FROM daily
    WINDOW station AS (PARTITION BY start_station_id)
),
expectations AS (
    SELECT start_station_id, quiet_from, resumed_on,
           own / (SELECT sum(n) FROM network WHERE day >= first_day) * (
               SELECT sum(n) FROM network
               WHERE day >= quiet_from AND day < coalesce(resumed_on, DATE 'infinity')
           ) AS expected_trips
    FROM gaps
)
SELECT * FROM expectations
WHERE expected_trips >= (SELECT ln(greatest(count(*), 1) / 0.05) FROM daily)
