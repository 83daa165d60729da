SELECT floor((started_at::DATE - birthday_date) / 365)::INTEGER AS age_at_ride, count(*) AS n_trips,
       count(DISTINCT rider_id) AS n_riders, coalesce(sum(mins), 0) AS trip_minutes
FROM timed_trips JOIN rider_accounts USING (rider_id)
WHERE started_at IS NOT NULL AND birthday_date IS NOT NULL
GROUP BY ALL
