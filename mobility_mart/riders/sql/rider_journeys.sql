WITH starts AS (
    SELECT rider_id, started_at, max(ended_at) AS ended_at, count(*) AS n, sum(mins) AS mins
    FROM timed_trips t
    WHERE rider_id IS NOT NULL AND t.ended_at >= started_at
    GROUP BY rider_id, started_at
),
stops AS (
    SELECT *, started_at > max(ended_at) OVER earlier + INTERVAL 30 MINUTE AS is_new
    FROM starts
    WINDOW earlier AS (
        PARTITION BY rider_id ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY rider_id ORDER BY started_at) AS journey
    FROM stops
)
SELECT rider_id, min(started_at) AS journey_start, max(ended_at) AS journey_end,
       sum(n)::BIGINT AS n_trips, sum(mins) AS trip_minutes
FROM numbered
GROUP BY rider_id, journey
