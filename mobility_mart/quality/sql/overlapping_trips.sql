WITH rides AS (
    SELECT DISTINCT trip_id, rider_id, started_at, ended_at
    FROM typed_trips
    WHERE rider_id IS NOT NULL AND ended_at > started_at
),
begun AS (SELECT *, count(*) OVER (PARTITION BY rider_id ORDER BY started_at) AS n FROM rides),
ended AS (
    SELECT DISTINCT rider_id, ended_at, count(*) OVER (PARTITION BY rider_id ORDER BY ended_at) AS n
    FROM rides
)
SELECT b.* EXCLUDE (n), b.n - coalesce(e.n, 0) - 1 AS n_open
FROM begun b ASOF LEFT JOIN ended e ON b.rider_id = e.rider_id AND b.started_at >= e.ended_at
WHERE n_open > 0
