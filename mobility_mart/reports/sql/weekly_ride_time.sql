SELECT date_trunc('week', started_at)::DATE AS week_start,
       if(isodow(started_at) <= 5, 'Y', 'N') AS IsWeekDay,
       week(started_at)::INTEGER AS WeekOfYearIso,
       count(trip_id) AS number_of_trips,
       coalesce(sum(trip_duration_min), 0) AS trip_duration_min
FROM reported_trips
GROUP BY ALL
