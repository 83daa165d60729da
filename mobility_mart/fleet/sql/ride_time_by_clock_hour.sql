WITH pieces AS (
    SELECT date_trunc('second', started_at) AS began, date_trunc('second', ended_at) AS ended,
           unnest(range(date_trunc('hour', started_at), date_trunc('second', ended_at),
                        INTERVAL 1 HOUR)) AS hour_start
    FROM timed_trips
    WHERE secs > 0
)
SELECT hour_start, count(*) AS n_trips,
       sum(epoch(least(ended, hour_start + INTERVAL 1 HOUR))
           - epoch(greatest(began, hour_start)))::BIGINT AS ride_seconds
FROM pieces
GROUP BY hour_start
