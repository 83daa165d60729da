SELECT * REPLACE (as_timestamp(started_at) AS started_at, as_timestamp(ended_at) AS ended_at)
FROM trip_updates
