-- Each trip is cut at midnights, and each day is then swept on its own.
WITH pieces AS (
    SELECT started_at, ended_at,
           unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
    FROM typed_trips
    WHERE ended_at > started_at
),
steps AS (
    SELECT midnight, greatest(started_at, midnight) AS instant, 1 AS step FROM pieces
    UNION ALL
    SELECT midnight, ended_at, -1 FROM pieces WHERE ended_at < midnight + INTERVAL 1 DAY
),
levels AS (SELECT *, sum(step) OVER (PARTITION BY midnight ORDER BY instant) AS n FROM steps)
SELECT midnight::DATE AS ride_date, n::BIGINT AS peak_trips, instant AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY n DESC, instant) = 1
