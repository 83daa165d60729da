WITH working_day_trips AS (
    SELECT *, started_at::DATE AS day FROM typed_trips WHERE isodow(started_at) <= 5
)
SELECT rider_id, there.start_station_id AS home_station_id, there.end_station_id AS work_station_id,
       count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day
FROM working_day_trips there JOIN working_day_trips back USING (rider_id, day)
WHERE hour(there.started_at) < 12 AND hour(back.started_at) >= 12
  AND back.start_station_id = there.end_station_id AND back.end_station_id = there.start_station_id
  AND there.start_station_id <> there.end_station_id
GROUP BY ALL
HAVING n_days >= 2
